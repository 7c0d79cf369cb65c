"""Profiles of the log and the prompts, checked against plain-Python versions."""

import re

import pyarrow.parquet as pq
import pytest

from tollgate.functions.rules import RULES
from tollgate.plans import normalize, screening


def read(folder, table, columns=None):
    return pq.read_table(f"{folder}/{table}.parquet", columns=columns).to_pylist()


def fold(text):
    return re.sub(r"\s+", " ", text.upper().lower()).strip()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_department_variants(spark, request, folder):
    path = request.getfixturevalue(folder)
    texts = [r["department"] for r in read(path, "gate_log", ["department"])]
    texts += [r["department"] for r in read(path, "prompt_requests", ["department"])]
    counts = {}
    for t in texts:
        counts[t] = counts.get(t, 0) + 1
    groups = {}
    for t in counts:
        groups.setdefault(fold(t), set()).add(t)
    want = sorted((t, fold(t), counts[t]) for f, ts in groups.items() if len(ts) > 1 for t in ts)
    got = sorted(tuple(r) for r in normalize.department_variants(spark, path).collect())
    assert got == want


def pieces(text):
    core = (text or "").strip()
    if not core or core.lower() == "none":
        return []
    return [p.strip() for p in text.split(",") if p.strip()]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_count_flag_mismatch(spark, request, folder):
    path = request.getfixturevalue(folder)
    want = sorted((r["id"], r["pii_detected"], r["pii_count"], len(pieces(r["pii_detected"])))
                  for r in read(path, "gate_log") if r["pii_count"] != len(pieces(r["pii_detected"])))
    got = sorted(tuple(r) for r in normalize.count_flag_mismatch(spark, path).collect())
    assert got == want


def test_stored_label_drift(spark, odd):
    rules = [(r.label, re.compile(r.pattern, re.IGNORECASE if r.ignore_case else 0)) for r in RULES]
    want = []
    for r in read(odd, "gate_log"):
        labels = [lbl for lbl, rx in rules if rx.search(r["original_input"])]
        cur = ", ".join(labels) if labels else "none"
        act = "BLOCKED" if labels else "CLEARED"
        if r["pii_detected"] != cur or r["action"] != act:
            want.append((r["id"], r["pii_detected"], cur, r["action"], act))
    got = sorted(tuple(r) for r in normalize.stored_label_drift(spark, odd).collect())
    assert got == sorted(want)


def test_label_drift_summary_adds_up(spark, odd):
    drift = normalize.stored_label_drift(spark, odd).collect()
    summary = normalize.label_drift_summary(spark, odd).collect()
    assert sum(r.log_rows for r in summary) == len(drift)
    counts = {}
    for r in drift:
        key = (r.stored_labels, r.current_labels, r.stored_action, r.current_action)
        counts[key] = counts.get(key, 0) + 1
    assert {(r.stored_labels, r.current_labels, r.stored_action, r.current_action): r.log_rows
            for r in summary} == counts


def test_label_combinations_add_up(spark, odd):
    combos = screening.label_combinations(spark, odd).collect()
    routed = screening.route_requests(spark, odd).count()
    assert sum(r.requests for r in combos) == routed
    hits = {r.label: r.requests for r in screening.rule_hit_counts(spark, odd).collect()}
    assert len(hits) == 7
    for label, n in hits.items():
        assert n == sum(r.requests for r in combos if label in r.label_set.split(", "))


def test_entry_blocked_departments_brute_force(spark, odd):
    rules = [re.compile(r.pattern, re.IGNORECASE if r.ignore_case else 0) for r in RULES]
    rows = read(odd, "prompt_requests")
    first = {}
    for r in sorted(rows, key=lambda r: r["received_at"]):
        first.setdefault(r["request_id"], r)
    per = {}
    for r in first.values():
        if r["message"] is None:
            continue
        tot, blk = per.get(r["department"], (0, 0))
        per[r["department"]] = (tot + 1, blk + any(rx.search(r["message"]) for rx in rules))
    want = sorted(per.items(), key=lambda kv: (-kv[1][1], kv[0].encode("utf-8")))[:5]
    got = [(r.department, (r.total_requests, r.blocked_count)) for r in
           screening.entry_blocked_departments(spark, odd).collect()]
    assert got == want


def test_reply_gaps_daily(spark, odd):
    rows = {r.event_date: r for r in screening.reply_gaps_daily(spark, odd).collect()}
    usage = {}
    for r in read(odd, "usage_records"):
        usage.setdefault(r["request_id"], []).append(r)
    log = screening.screen_requests(spark, odd).filter("action = 'CLEARED'").collect()
    want = {}
    for r in log:
        day = r.timestamp.date()
        c, g = want.get(day, (0, 0))
        want[day] = (c + 1, g + (r.ai_response == "BLOCKED — not sent to AI"))
    assert {d: (r.cleared, r.without_reply) for d, r in rows.items()} == want
    # a cleared request without any usage record is one of the gaps
    assert any(r.request_id not in usage for r in log)
