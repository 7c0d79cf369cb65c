"""Reused replies, charges by month, live spend and the rescreened log against plain Python."""

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tollgate.operators import profiling, reports
from tollgate.plans import normalize, screening
from tollgate.plans.screening import gate_log
from tollgate.sources import tables
from tollgate.sources.store import StarStore
from tollgate.streaming import spend


def price(record):
    return Decimal(3 * (record.input_tokens or 0) + 15 * (record.output_tokens or 0)) / 1_000_000 if record else Decimal(0)


def latest_records(spark, folder):
    """The usage record of each request that counts."""
    latest = {}
    for r in tables.usage_records(spark, folder).collect():
        rank = (r.recorded_at, r.output_tokens or 0, r.input_tokens or 0, r.ai_response is not None, r.ai_response or "")
        latest[r.request_id] = max(latest.get(r.request_id, (rank, r)), (rank, r), key=lambda x: x[0])
    return {k: r for k, (_, r) in latest.items()}


def test_reused_replies(spark, odd, sf0001):
    for folder in (odd, sf0001):
        usage = latest_records(spark, folder)
        log = [r for r in screening.screen_requests(spark, folder).collect() if r.action == "CLEARED"]
        received = {r.request_id: r.at for r in tables.prompt_requests(spark, folder)
                    .groupBy("request_id").agg(F.min("received_at").alias("at")).collect()}
        source = {}
        for r in log:
            record = usage.get(r.request_id)
            if record and record.ai_response:
                offer = (record.recorded_at, r.request_id, record.ai_response)
                source[r.original_input] = min(source.get(r.original_input, offer), offer)
        want = []
        for r in log:
            record, shared = usage.get(r.request_id), source.get(r.original_input)
            if shared and shared[1] != r.request_id and received[r.request_id] > shared[0]:
                want.append((r.request_id, shared[1], shared[2], price(record)))
            else:
                want.append((r.request_id, None, record and record.ai_response, Decimal(0)))
        got = sorted((tuple(r) for r in screening.reuse_replies(spark, folder).collect()), key=lambda r: r[0])
        assert got == sorted(want, key=lambda r: r[0])
    assert any(r[1] for r in got)


def test_charge_for_department_spellings(spark):
    log = spark.createDataFrame([(" Fraud\tOPS ", 3), ("Straße", None), ("Réassurance", 1), ("Reassurance", 1), (None, 1)],
                                "department string, total_tokens long").withColumns(
        {"timestamp": F.lit("2026-01-31 23:59:59").cast("timestamp_ntz"), "cost_usd": F.lit(None).cast("decimal(18,6)")})
    feed = spark.createDataFrame([(7, "fraud ops", "A"), (5, "Fraud Ops", "B"), (6, "STRASSE", "C"), (8, "Réassurance", "D")],
                                 "department_id long, department_name string, cost_center string")
    got = sorted((tuple(r) for r in reports.monthly_chargeback(log, feed).collect()), key=str)
    assert got == [("2026-01", 5, "B", 1, 3, 0), ("2026-01", 6, "C", 1, 0, 0), ("2026-01", 8, "D", 1, 1, 0),
                   ("2026-01", None, None, 2, 2, 0)]


def spend_of_log(log):
    totals = defaultdict(lambda: [0, 0, Decimal(0)])
    for r in log:
        sums = totals[r.department, r.timestamp.date()]
        sums[0] += 1
        sums[1] += r.action == "BLOCKED"
        sums[2] += r.cost_usd
    return dict(totals)


def totals_of(df):
    return {(r.department, r.event_date): [r.requests, r.blocked_count, r.total_cost] for r in df.collect()}


def test_live_spend_in_any_order_of_arrival(spark, odd, scratch):
    """Rows land in parts, later copies and usage first, and the stream restarts after each."""
    requests = tables.prompt_requests(spark, odd).orderBy(F.desc("received_at")).collect()
    usage = tables.usage_records(spark, odd).orderBy("recorded_at").collect()
    schemas = tables.prompt_requests(spark, odd).schema, tables.usage_records(spark, odd).schema
    for step in range(3):
        for name, rows, schema, at in (("prompt_requests", requests, schemas[0], step), ("usage_records", usage, schemas[1], 2 - step)):
            part = spark.createDataFrame(rows[at::3] if name == "usage_records" else rows[at * len(rows) // 3:(at + 1) * len(rows) // 3], schema)
            part.coalesce(1).write.mode("append").parquet(f"{scratch}/{name}.parquet")
        got = spend.run_spend_stream(spark, scratch, f"{scratch}/totals", f"{scratch}/checkpoint")
    assert totals_of(got) == spend_of_log(screening.screen_requests(spark, odd).collect())


def test_live_spend_state_runs_without_python(spark, odd):
    """The state has a row for every request, so a Python call for each would take most of the time."""
    changes = spend.changes(spend.arrivals(tables.prompt_requests(spark, odd), tables.usage_records(spark, odd)))
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Python" not in plan and "Pandas" not in plan
    want = spend_of_log(screening.screen_requests(spark, odd).collect())
    assert changes.agg(F.sum("requests")).first()[0] == sum(n for n, _, _ in want.values())


def test_rescreened_log(spark, odd, scratch):
    before = {r.id: r.asDict() for r in normalize.log_scan(spark, odd).collect()}
    log = normalize.rescreen_log(spark, odd, f"{scratch}/log", f"{scratch}/star")
    assert log.schema == normalize.log_scan(spark, odd).schema
    verdict = ("pii_detected", "pii_count", "action")
    for r in log.collect():
        old = before.pop(r.id)
        assert {c: v for c, v in r.asDict().items() if c not in verdict} == {c: v for c, v in old.items() if c not in verdict}
    assert not before
    assert profiling.stored_label_drift(log).isEmpty() and profiling.count_flag_mismatch(log).isEmpty()
    assert profiling.rescreened(log).exceptAll(log).isEmpty()
    events = StarStore(spark, f"{scratch}/star").read()["audit_events"]
    assert events.where("routing_decision = 'BLOCKED'").count() == log.where("pii_count > 0").count()


def test_rejected_rescreen_keeps_the_star(spark, odd, scratch):
    normalize.rescreen_log(spark, odd, f"{scratch}/log", f"{scratch}/star")
    version = StarStore(spark, f"{scratch}/star").current_version()
    log = tables.gate_log_raw(spark, odd)
    log.unionByName(log.limit(1)).write.parquet(f"{scratch}/gate_log.parquet")      # one id twice
    with pytest.raises(normalize.StarValidationError):
        normalize.rescreen_log(spark, scratch, f"{scratch}/log2", f"{scratch}/star")
    assert StarStore(spark, f"{scratch}/star").current_version() == version
