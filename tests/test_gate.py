"""The gate: intake, copies, routing, replies, prices, log rows and log ids."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tollgate.operators import gate
from tollgate.plans import screening
from tollgate.sources.schemas import PROMPT_REQUESTS, USAGE_RECORDS
from tollgate.sources.store import RequestLog

T0 = dt.datetime(2026, 7, 1, 9, 0, 0, 123456)


def requests(spark, rows):
    """Received prompts built by the tests; their texts, numbers and codes are made up."""
    return spark.createDataFrame(rows, PROMPT_REQUESTS)


def usage(spark, rows):
    return spark.createDataFrame(rows, USAGE_RECORDS)


def test_intake_quarantines_first_missing_field(spark):
    df = requests(spark, [
        (1, T0, "E1", "Tax", "Claim summary", "hello"),
        (2, T0, "E1", "Tax", None, None),
        (3, T0, None, "Tax", "x", "hi"),
        (4, T0, "E1", "Tax", "x", "   "),
    ])
    complete, quarantine = gate.intake(df)
    assert sorted(r.request_id for r in complete.collect()) == [1, 4]
    assert sorted((r.request_id, r.missing_field) for r in quarantine.collect()) == \
        [(2, "use_case"), (3, "user_code")]


def test_first_copy_is_earliest_and_reproducible(spark):
    later = T0 + dt.timedelta(minutes=3)
    df = requests(spark, [
        (1, later, "E1", "Tax", "u", "retry text"),
        (1, T0, "E1", "Tax", "u", "first text"),
        (2, T0, "E2", "Tax", "u", "b"),
        (2, T0, "E2", "Tax", "u", "a"),
        (3, T0, "E3", "Tax", "u", "text"),
        (3, T0, "E3", "Tax", "u", None),
    ])
    got = {r.request_id: r.message for r in gate.first_copies(df).collect()}
    again = {r.request_id: r.message for r in gate.first_copies(df.repartition(3)).collect()}
    assert got == again
    assert got[1] == "first text"
    assert got[3] is None  # a copy without text never stands in for a cleared one
    narrow = {r.request_id: r.labels for r in gate.scanned_first_copies(df).collect()}
    assert narrow[3] is None


def test_latest_usage_tie_breaks(spark):
    u = usage(spark, [
        (1, T0, "old", 5, 5),
        (1, T0 + dt.timedelta(seconds=1), "a", 1, 10),
        (1, T0 + dt.timedelta(seconds=1), "b", 2, 10),
        (2, T0, None, None, None),
        (3, T0, "x", 1, 1), (3, T0, None, 1, 1),
    ])
    got = {r.request_id: (r.ai_response, r.input_tokens, r.output_tokens)
           for r in gate.latest_usage(u).collect()}
    assert got[1] == ("b", 2, 10)
    assert got[2] == (None, 0, 0)
    assert got[3] == ("x", 1, 1)


def test_screen_rows(spark):
    # Made-up prompts and usage records.
    df = requests(spark, [
        (10, T0, "E1", "Tax", "Claim summary", "Call 212-555-0147"),
        (11, T0 + dt.timedelta(seconds=1), "E2", "Tax", None, "Summarize the report"),
        (12, T0 + dt.timedelta(seconds=2), "E3", "Tax", "x", "no usage for me"),
        (13, T0 + dt.timedelta(seconds=3), "E4", "Tax", "x", None),
        (14, T0 + dt.timedelta(seconds=4), "E4", "Tax", "x", "empty reply"),
    ])
    u = usage(spark, [(10, T0, "should never be used", 99, 99), (11, T0, "ok", 100, 200),
                      (14, T0, "", 1, 1), (99, T0, "orphan", 1, 1)])
    rows = {r.request_id: r for r in gate.screen(df, u, last_id=41).collect()}
    assert sorted(rows) == [10, 11, 12, 14]
    b = rows[10]
    assert (b.id, b.action, b.pii_detected, b.pii_count, b.input_tokens, b.cost_usd, b.ai_response) == \
        (42, "BLOCKED", "Phone, Bank account", 2, 0, Decimal("0"), gate.NOT_SENT_REPLY)
    assert b.timestamp == dt.datetime(2026, 7, 1, 9, 0, 0)
    c = rows[11]
    assert (c.id, c.action, c.pii_detected, c.total_tokens, c.cost_usd, c.ai_response) == \
        (43, "CLEARED", "none", 300, Decimal("0.003300"), "ok")
    assert (rows[12].input_tokens, rows[12].ai_response) == (0, gate.NOT_SENT_REPLY)
    assert rows[14].ai_response == gate.NOT_SENT_REPLY and rows[14].action == "CLEARED"


def test_no_blocked_prompt_is_answered(spark, odd):
    routed = gate.route(screening.screened_requests(spark, odd))
    blocked = routed.filter(F.col("action") == "BLOCKED").select("request_id")
    answered = screening.respond_cleared(spark, odd)
    assert answered.join(blocked, "request_id").count() == 0


def test_log_ids_continue_across_runs(spark, scratch):
    log = RequestLog(spark, f"{scratch}/log")
    df = requests(spark, [(i, T0 + dt.timedelta(seconds=i), "E1", "Tax", "u", f"text {i}")
                          for i in range(5)])
    u = usage(spark, [])
    first = screening.screen_into_log(spark, df, u, log)
    assert sorted(r.id for r in first.collect()) == [1, 2, 3, 4, 5]
    second = screening.screen_into_log(spark, df, u, log)
    assert sorted(r.id for r in second.collect()) == [6, 7, 8, 9, 10]
    assert log.read().count() == 10


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_log_ids_dense_in_arrival_order(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = screening.log_ids(spark, path).join(
        screening.screened_requests(spark, path).select("request_id", "received_at"), "request_id")
    rows = sorted(got.collect(), key=lambda r: (r.received_at, r.request_id))
    start = rows[0].log_id
    assert [r.log_id for r in rows] == list(range(start, start + len(rows)))
    assert start == 6002


def test_responder_answers_cleared_prompts_only(spark):
    import re as pyre

    import pandas as pd

    from tollgate.functions.rules import RULES

    rules = [pyre.compile(r.pattern, pyre.IGNORECASE if r.ignore_case else 0) for r in RULES]

    def responder(asked: pd.DataFrame) -> pd.DataFrame:
        # A stand-in model made up for the test: it fails if a prompt with personal data
        # reaches it, and otherwise answers with the prompt's length.
        for text in asked["message"]:
            if any(rx.search(text) for rx in rules):
                raise AssertionError(f"blocked prompt reached the responder: {text}")
        return pd.DataFrame({"request_id": asked["request_id"],
                             "ai_response": "len " + asked["message"].str.len().astype(str),
                             "input_tokens": asked["message"].str.len(), "output_tokens": 7})

    df = requests(spark, [
        (1, T0, "E1", "Tax", "u", "Call 212-555-0147"),
        (2, T0, "E2", "Tax", "u", "Summarize the report"),
        (3, T0, "E3", "Tax", "u", "mail a@example.org"),
        (4, T0, "E4", "Tax", "u", ""),
    ])
    rows = {r.request_id: r for r in gate.screen_rows(df, None, 10, responder=responder).collect()}
    assert (rows[2].ai_response, rows[2].input_tokens, rows[2].output_tokens) == ("len 20", 20, 7)
    assert rows[2].cost_usd == Decimal("0.000165")
    assert rows[4].ai_response == "len 0"
    for blocked in (1, 3):
        assert (rows[blocked].action, rows[blocked].ai_response, rows[blocked].input_tokens) == \
            ("BLOCKED", gate.NOT_SENT_REPLY, 0)


def test_screens_on_one_log_continue_its_ids(spark, sf0001, scratch):
    from tollgate.plans import screening

    first, second = ({r.id for r in screening.screen_requests(spark, sf0001, f"{scratch}/log").collect()}
                     for _ in range(2))
    assert len(first) == len(second) and max(first) < min(second)
