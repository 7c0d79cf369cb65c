"""Properties that hold whatever the data: rule implications, partition invariance, plans
that stay in the JVM, and write-once batches."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tollgate.functions.rules import RULES_BY_NAME, rule_fires
from tollgate.operators import reports
from tollgate.plans import normalize, quality, reporting, screening
from tollgate.plans.inputs import feed_star
from tollgate.sources.store import BatchSink


def test_bank_account_implies_phone(spark, odd):
    texts = spark.read.parquet(f"{odd}/prompt_requests.parquet").select("message").filter("message is not null")
    flags = texts.select(rule_fires("message", RULES_BY_NAME["pii_bank_account"]).alias("bank"),
                         rule_fires("message", RULES_BY_NAME["pii_phone"]).alias("phone"))
    assert flags.filter(F.col("bank") & ~F.col("phone")).count() == 0
    assert flags.filter("bank").count() > 0


def test_reports_survive_repartitioning(spark, odd):
    star = feed_star(spark, odd)
    again = {k: v.repartition(7, F.rand(seed=1)) for k, v in star.items()}
    for build in (lambda s: reports.daily_usage(s["audit_events"]),
                  lambda s: reports.cost_outliers(s["audit_events"], s["users"], s["departments"]),
                  lambda s: reports.cost_per_user_ranked(s["audit_events"], s["users"], s["departments"]),
                  lambda s: reports.pii_rate_mom_trend(s["audit_events"])):
        assert [tuple(r) for r in build(star).collect()] == [tuple(r) for r in build(again).collect()]


def test_fact_rows_equal_log_rows(spark, odd):
    assert normalize.fact_audit_events(spark, odd).count() == spark.read.parquet(f"{odd}/gate_log.parquet").count()


JOBS = [screening.pii_scan, screening.route_requests, screening.respond_cleared, screening.log_ids,
        screening.scan_documents, normalize.fact_audit_events, normalize.stored_label_drift,
        reporting.cost_outliers, reporting.cost_per_user_ranked, reporting.cost_quantiles_by_department,
        quality.fk_violations, quality.star_health_report]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plans_have_no_python_evaluation(spark, sf0001, job):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        job(spark, sf0001).explain("formatted")
    plan = out.getvalue()
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, node


def test_batch_sink_writes_each_batch_once(spark, scratch):
    sink = BatchSink(spark, f"{scratch}/sink")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    first = sink.write(df, "000001")
    again = sink.write(df.union(df), "000001")
    assert first == again and sink.read(df.schema).count() == 2
    sink.write(df, "000002")
    assert sink.read(df.schema).count() == 4 and sink.batch_ids() == ["000001", "000002"]


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue().split("\n\n")[0]


@pytest.mark.parametrize("job", [reporting.daily_usage, reporting.top_blocked_departments,
                                 reporting.block_ratio_by_pii_type, reporting.pii_rate,
                                 reporting.repeat_offenders_7d, reporting.cost_outliers,
                                 reporting.cost_outliers_all, reporting.cost_outlier_sample,
                                 reporting.cost_per_department, reporting.daily_block_ratio,
                                 quality.star_health_report],
                         ids=lambda j: j.__name__)
def test_fact_reports_use_no_window(spark, sf0001, job):
    assert "Window" not in _plan(job(spark, sf0001))


def test_ranking_window_runs_on_the_top_rows_only(spark, sf0001):
    tree = _plan(reporting.cost_per_user_ranked(spark, sf0001))
    lines = tree.splitlines()
    window_at = next(i for i, line in enumerate(lines) if "Window" in line)
    assert any("TakeOrderedAndProject" in line for line in lines[window_at:])


def test_hot_caller_meets_hash_aggregates_only(spark):
    from tollgate.operators import star
    from tollgate.sources.schemas import GATE_LOG_RAW

    # Made-up log: one service caller sends a third of all rows.
    rows = []
    for i in range(1, 3001):
        caller = "svc-bot" if i % 3 == 0 else f"E{i % 97:04d}"
        dept = ["Tax", "Audit", "Claims"][i % 3 if caller != "svc-bot" else (i // 3) % 3]
        rows.append((i, "2026-07-01 10:00:00", caller, dept, None, "x", "none", 0, "CLEARED",
                     1, 1, 2, 0.000018, "ok"))
    log = star.typed_log(spark.createDataFrame(rows, GATE_LOG_RAW).repartition(6))
    depts = star.dim_departments(log)
    users = star.dim_users(log, depts)
    by_name = {r.department_name: r.department_id for r in depts.collect()}
    got = {r.username: r.department_id for r in users.collect()}
    assert got["svc-bot"] == by_name["Audit"]  # its first row (id 3) is in Audit
    assert len(got) == 98
    tree = _plan(users)
    assert "SortAggregate" not in tree and tree.count("HashAggregate") >= 2
