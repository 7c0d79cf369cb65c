"""The whole screen against a plain-Python version of it, on the copy of the tables with
nulls, repeated rows and repeated keys."""

import datetime as dt
import hashlib
import re
from decimal import Decimal

import pyarrow.parquet as pq

from tollgate.functions.rules import RULES
from tollgate.plans import screening

RX = [(r.label, re.compile(r.pattern, re.IGNORECASE if r.ignore_case else 0)) for r in RULES]
NOT_SENT = "BLOCKED — not sent to AI"


def _low(v):
    """Sort key with None lowest."""
    return (v is not None, v if v is not None else "")


def python_firsts(requests):
    """Earliest copy per request id, copies stamped alike ordered by content."""
    by_id = {}
    for r in requests:
        by_id.setdefault(r["request_id"], []).append(r)
    firsts = []
    for copies in by_id.values():
        def order(r):
            md5 = hashlib.md5(r["message"].encode("utf-8")).hexdigest() if r["message"] is not None else None
            return (r["received_at"], _low(md5), _low(r["user_code"]), _low(r["department"]), _low(r["use_case"]))
        firsts.append(min(copies, key=order))
    return firsts


def python_latest(usage):
    latest = {}
    for u in usage:
        key = (u["recorded_at"], u["output_tokens"] or 0, u["input_tokens"] or 0, _low(u["ai_response"]))
        if u["request_id"] not in latest or key > latest[u["request_id"]][0]:
            latest[u["request_id"]] = (key, u)
    return {k: u for k, (_, u) in latest.items()}


def python_screen(requests, usage, last_id):
    firsts = [r for r in python_firsts(requests) if r["message"] is not None]
    latest = python_latest(usage)
    rows = {}
    for k, r in enumerate(sorted(firsts, key=lambda r: (r["received_at"], r["request_id"])), 1):
        labels = [label for label, rx in RX if rx.search(r["message"])]
        action = "BLOCKED" if labels else "CLEARED"
        reply, tin, tout = None, 0, 0
        if action == "CLEARED" and r["request_id"] in latest:
            u = latest[r["request_id"]]
            reply, tin, tout = u["ai_response"], u["input_tokens"] or 0, u["output_tokens"] or 0
        rows[r["request_id"]] = (
            last_id + k, r["request_id"], r["received_at"].replace(microsecond=0), r["user_code"],
            r["department"], r["use_case"], r["message"], ", ".join(labels) if labels else "none",
            len(labels), action, tin, tout, tin + tout,
            (Decimal(3 * tin + 15 * tout) / Decimal(1_000_000)).quantize(Decimal("0.000001")),
            reply if reply else NOT_SENT)
    return rows


def test_screen_matches_python(spark, odd):
    requests = pq.read_table(f"{odd}/prompt_requests.parquet").to_pylist()
    usage = pq.read_table(f"{odd}/usage_records.parquet").to_pylist()
    last_id = max(r["id"] for r in pq.read_table(f"{odd}/gate_log.parquet", columns=["id"]).to_pylist())
    want = python_screen(requests, usage, last_id)
    got = {r.request_id: tuple(r) for r in screening.screen_requests(spark, odd).collect()}
    assert got.keys() == want.keys()
    bad = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not bad, bad[:3]
    assert isinstance(next(iter(got.values()))[2], dt.datetime)


def test_narrow_path_queries_match_python(spark, odd):
    requests = pq.read_table(f"{odd}/prompt_requests.parquet").to_pylist()
    usage = python_latest(pq.read_table(f"{odd}/usage_records.parquet").to_pylist())
    firsts = python_firsts(requests)
    labels = {r["request_id"]: (None if r["message"] is None else
                                [label for label, rx in RX if rx.search(r["message"])]) for r in firsts}
    assert {r.request_id: r.labels for r in screening.pii_scan(spark, odd).collect()} == labels
    actions = {k: ("BLOCKED" if v else "CLEARED") for k, v in labels.items() if v is not None}
    assert {r.request_id: r.action for r in screening.route_requests(spark, odd).collect()} == actions
    want = {}
    for k, a in actions.items():
        if a == "CLEARED":
            u = usage.get(k)
            want[k] = (u["ai_response"], u["input_tokens"] or 0, u["output_tokens"] or 0) if u else (None, 0, 0)
    got = {r.request_id: (r.ai_response, r.input_tokens, r.output_tokens)
           for r in screening.respond_cleared(spark, odd).collect()}
    assert got == want
    combos = {}
    for v in labels.values():
        if v is not None:
            key = ", ".join(v) if v else "none"
            combos[key] = combos.get(key, 0) + 1
    assert {r.label_set: r.requests for r in screening.label_combinations(spark, odd).collect()} == combos


def test_daily_gate_summary_matches_python(spark, odd):
    requests = pq.read_table(f"{odd}/prompt_requests.parquet").to_pylist()
    usage = pq.read_table(f"{odd}/usage_records.parquet").to_pylist()
    rows = python_screen(requests, usage, 0).values()
    want = {}
    for r in rows:
        day = r[2].date()
        n, b, c, t, cost = want.get(day, (0, 0, 0, 0, Decimal(0)))
        want[day] = (n + 1, b + (r[9] == "BLOCKED"), c + (r[9] == "CLEARED"), t + r[12], cost + r[13])
    got = {r.event_date: (r.requests, r.blocked, r.cleared, r.total_tokens, r.total_cost)
           for r in screening.daily_gate_summary(spark, odd).collect()}
    assert got == want


def test_scan_jobs_keep_every_row(spark, odd):
    docs = pq.read_table(f"{odd}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    got = {r.doc_id: r.labels for r in screening.scan_documents(spark, odd).collect()}
    assert len(got) == len(docs)
    for d in docs[:200]:
        want = None if d["text"] is None else [label for label, rx in RX if rx.search(d["text"])]
        assert got[d["doc_id"]] == want
    turns = pq.read_table(f"{odd}/conversations.parquet").to_pylist()
    rows = screening.scan_conversation_turns(spark, odd).collect()
    assert len(rows) == len(turns)
    want = sorted([(t["conv_id"], t["turn"], str(t["role"]),
                    None if t["text"] is None else tuple(lbl for lbl, rx in RX if rx.search(t["text"])))
                   for t in turns], key=repr)
    assert sorted(((r.conv_id, r.turn, str(r.role), None if r.labels is None else tuple(r.labels))
                   for r in rows), key=repr) == want
