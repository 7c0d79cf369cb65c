"""Reports: boundary cases derived by hand, and agreement with the reference SQL (DuckDB)
on the shared tables and on the copy with nulls, repeats and repeated keys."""

import datetime as dt

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from tollgate.operators import reports
from tollgate.plans import normalize, quality, reporting, screening
from tollgate.plans.inputs import typed_events
from tollgate.sources.schemas import AUDIT_FEED, DEPARTMENT_FEED, STAFF_FEED

# (job, reference SQL, whether the SQL's row order is part of the result)
ORACLES = {
    "daily_usage": (reporting.daily_usage, reporting.DAILY_USAGE_SQL, True),
    "cost_by_role": (reporting.cost_by_role, reporting.COST_BY_ROLE_SQL, False),
    "top_blocked_departments": (reporting.top_blocked_departments, reporting.TOP_BLOCKED_DEPARTMENTS_SQL, True),
    "cost_per_user_ranked": (reporting.cost_per_user_ranked, reporting.COST_PER_USER_RANKED_SQL, True),
    "block_ratio_by_pii_type": (reporting.block_ratio_by_pii_type, reporting.BLOCK_RATIO_BY_PII_TYPE_SQL, True),
    "pii_rate": (reporting.pii_rate, reporting.PII_RATE_SQL, True),
    "repeat_offenders_7d": (reporting.repeat_offenders_7d, reporting.REPEAT_OFFENDERS_7D_SQL, True),
    "cost_outliers": (reporting.cost_outliers, reporting.COST_OUTLIERS_SQL, True),
    "cost_outliers_all": (reporting.cost_outliers_all, reporting.COST_OUTLIERS_ALL_SQL, False),
    "cost_outlier_sample": (reporting.cost_outlier_sample, reporting.COST_OUTLIER_SAMPLE_SQL, True),
    "pii_rate_mom_trend": (reporting.pii_rate_mom_trend, reporting.PII_RATE_MOM_TREND_SQL, True),
    "cost_per_department": (reporting.cost_per_department, reporting.COST_PER_DEPARTMENT_SQL, True),
    "daily_block_ratio": (reporting.daily_block_ratio, reporting.DAILY_BLOCK_RATIO_SQL, True),
    "monthly_cost_trend": (reporting.monthly_cost_trend, reporting.MONTHLY_COST_TREND_SQL, True),
    "blocked_share_by_hour": (reporting.blocked_share_by_hour, reporting.BLOCKED_SHARE_BY_HOUR_SQL, True),
    "orphan_check": (quality.orphan_check, quality.ORPHAN_CHECK_SQL, False),
    "impossible_blocks": (quality.impossible_blocks, quality.IMPOSSIBLE_BLOCKS_SQL, False),
    "cost_sanity": (quality.cost_sanity, quality.COST_SANITY_SQL, False),
    "blocked_with_tokens": (quality.blocked_with_tokens, quality.BLOCKED_WITH_TOKENS_SQL, False),
    "key_violations": (quality.key_violations, quality.KEY_VIOLATIONS_SQL, False),
    "fk_violations": (quality.fk_violations, quality.FK_VIOLATIONS_SQL, False),
    "table_counts": (quality.table_counts, quality.TABLE_COUNTS_SQL, False),
    "retry_duplicates": (screening.retry_duplicates, screening.RETRY_DUPLICATES_SQL, False),
    "usage_reconciliation": (screening.usage_reconciliation, screening.USAGE_RECONCILIATION_SQL, False),
    "use_case_block_rate": (normalize.use_case_block_rate, normalize.USE_CASE_BLOCK_RATE_SQL, True),
    "user_department_moves": (normalize.user_department_moves, normalize.USER_DEPARTMENT_MOVES_SQL, False),
    "cost_by_use_case": (normalize.cost_by_use_case, normalize.COST_BY_USE_CASE_SQL, True),
    "null_violations": (quality.null_violations, quality.NULL_VIOLATIONS_SQL, False),
    "log_scan": (normalize.log_scan, normalize.LOG_SCAN_SQL, False),
    "log_readback": (normalize.log_readback, normalize.LOG_READBACK_SQL, False),
    "dim_departments": (normalize.dim_departments, normalize.DIM_DEPARTMENTS_SQL, False),
    "dim_users": (normalize.dim_users, normalize.DIM_USERS_SQL, False),
    "fact_audit_events": (normalize.fact_audit_events, normalize.FACT_AUDIT_EVENTS_SQL, False),
    "child_pii_events": (normalize.child_pii_events, normalize.CHILD_PII_EVENTS_SQL, False),
    "log_daily_usage": (normalize.log_daily_usage, normalize.LOG_DAILY_USAGE_SQL, True),
    "request_intake": (screening.request_intake, screening.REQUEST_INTAKE_SQL, False),
    "token_cost": (screening.token_cost, screening.TOKEN_COST_SQL, False),
    "log_ids": (screening.log_ids, screening.LOG_IDS_SQL, False),
    "request_quarantine": (screening.request_quarantine, screening.REQUEST_QUARANTINE_SQL, False),
    "count_flag_mismatch": (normalize.count_flag_mismatch, normalize.COUNT_FLAG_MISMATCH_SQL, False),
    "log_block_ratio_by_pii_type": (normalize.log_block_ratio_by_pii_type,
                                    normalize.LOG_BLOCK_RATIO_BY_PII_TYPE_SQL, True),
    "build_star": (normalize.build_star, normalize.BUILD_STAR_SQL, False),
    "department_variants": (normalize.department_variants, normalize.DEPARTMENT_VARIANTS_SQL, False),
    "star_health_report": (quality.star_health_report, quality.STAR_HEALTH_REPORT_SQL, False),
    "load_star_from_feeds": (quality.load_star_from_feeds, quality.LOAD_STAR_FROM_FEEDS_SQL, False),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    job, sql, ordered = ORACLES[name]
    problems = diff(rows_of_spark(job(spark, path)), rows_of_duck(duck(path), sql), ordered=ordered)
    assert not problems, problems


T = dt.datetime(2026, 9, 1, 12, 0, 0)


def events(spark, rows):
    """Made-up audit rows: (event_id, user_id, department_id, decision, cost, flag, when)."""
    full = [(e, w.isoformat(sep=" "), u, d, f, rd, 10, 10, c) for e, u, d, rd, c, f, w in rows]
    return typed_events(spark.createDataFrame(full, AUDIT_FEED))


def dims(spark, users, depts):
    return (spark.createDataFrame(users, STAFF_FEED), spark.createDataFrame(depts, DEPARTMENT_FEED))


def test_rank_ties_and_mean(spark):
    ev = events(spark, [(1, 1, 1, "CLEARED", 5.0, 0, T), (2, 2, 1, "CLEARED", 5.0, 0, T),
                        (3, 3, 1, "CLEARED", 2.0, 0, T)])
    users, depts = dims(spark, [(1, "a", 1, "x"), (2, "b", 1, "x"), (3, "c", 1, "x")], [(1, "D", "c")])
    got = [(r.username, r.spend_rank, r.avg_user_cost) for r in
           reports.cost_per_user_ranked(ev, users, depts).collect()]
    assert got == [("a", 1, 4.0), ("b", 1, 4.0), ("c", 3, 4.0)]


def test_repeat_offenders_cutoff(spark):
    as_of = dt.datetime(2026, 10, 1)
    cut = as_of - dt.timedelta(days=7)
    rows = [(i, 1, 1, "BLOCKED", 0.0, 1, cut + dt.timedelta(hours=i)) for i in range(1, 4)]
    rows += [(10, 2, 1, "BLOCKED", 0.0, 1, cut)] + [(10 + i, 2, 1, "BLOCKED", 0.0, 1, as_of + dt.timedelta(days=i))
                                                    for i in range(1, 4)]
    rows += [(20, 2, 1, "BLOCKED", 0.0, 1, cut - dt.timedelta(seconds=1))]
    users, depts = dims(spark, [(1, "three", 1, "x"), (2, "four", 1, "x")], [(1, "D", "c")])
    got = [tuple(r) for r in reports.repeat_offenders(events(spark, rows), users, depts, as_of).collect()]
    assert got == [("four", "D", 4)]


@pytest.mark.parametrize("costs,want", [
    ([1.0, 1.0, 4.0], []),
    ([0.0, 0.0, 3.0], [(3.0, 1.0, 3.0)]),
    ([0.0, 0.0, 0.0], []),
])
def test_outlier_boundaries(spark, costs, want):
    ev = events(spark, [(i, 1, 1, "CLEARED", c, 0, T) for i, c in enumerate(costs)])
    users, depts = dims(spark, [(1, "a", 1, "x")], [(1, "D", "c")])
    got = [(r.cost_usd, r.dept_avg_cost, r.multiple_of_avg)
           for r in reports.cost_outliers(ev, users, depts).collect()]
    assert got == want


def test_trend_skips_missing_month_and_is_exact(spark):
    jan, mar = dt.datetime(2026, 1, 5), dt.datetime(2026, 3, 5)
    rows = [(1, 1, 1, "CLEARED", 0.0, 1, jan), (2, 1, 1, "CLEARED", 0.0, 0, jan), (3, 1, 1, "CLEARED", 0.0, 0, jan),
            (4, 1, 1, "CLEARED", 0.0, 1, mar), (5, 1, 1, "CLEARED", 0.0, 1, mar), (6, 1, 1, "CLEARED", 0.0, 0, mar)]
    got = [tuple(r) for r in reports.pii_rate_mom_trend(events(spark, rows)).collect()]
    assert got == [("2026-01", 3, 33.33, None, None), ("2026-03", 3, 66.67, 33.33, 33.34)]


def test_top_blocked_merges_names_and_breaks_ties(spark):
    rows = [(1, 1, 1, "BLOCKED", 0.0, 1, T), (2, 1, 2, "BLOCKED", 0.0, 1, T), (3, 1, 3, "BLOCKED", 0.0, 1, T),
            (4, 1, 4, "blocked", 0.0, 1, T), (5, 1, 9, "BLOCKED", 0.0, 1, T)]
    _, depts = dims(spark, [], [(1, "Fraud", "c"), (2, "Fraud", "d"), (3, "Audit", "e"), (4, "Zed", "f")])
    got = [tuple(r) for r in reports.top_blocked_departments(events(spark, rows), depts).collect()]
    assert got == [("Fraud", 2, 2, 100.0), ("Audit", 1, 1, 100.0), ("Zed", 1, 0, 0.0)]


def test_quantiles_within_rank_tolerance(spark, odd):
    import math

    import pyarrow.parquet as pq
    got = {r.department_id: r for r in reporting.cost_quantiles_by_department(spark, odd).collect()}
    rows = pq.read_table(f"{odd}/audit_feed.parquet", columns=["department_id", "cost_usd"]).to_pylist()
    by = {}
    for r in rows:
        by.setdefault(r["department_id"], []).append(r["cost_usd"])
    for d, costs in by.items():
        costs.sort()
        n = len(costs)
        assert got[d].events == n
        for q, v in ((0.5, got[d].p50), (0.9, got[d].p90), (0.99, got[d].p99)):
            exact = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, c in enumerate(costs) if c == v]
            assert ranks, (d, q, v)
            tol = 0 if n <= 100 else 0.01 * n
            assert min(abs(r - exact) for r in ranks) <= tol, (d, q)


def test_approx_users_within_five_percent(spark, odd):
    approx = {r.event_date: r for r in reporting.approx_distinct_users_daily(spark, odd).collect()}
    exact = {r.event_date: r.users for r in screening.approx_users_exact(spark, odd).collect()}
    assert approx.keys() == exact.keys()
    for day, users in exact.items():
        assert abs(approx[day].approx_users - users) <= 0.05 * users


def test_adhoc_sql_with_parameters(spark, odd):
    statement = """
        SELECT d.department_name, COUNT(*) AS events
        FROM audit_events e JOIN departments d ON e.department_id = d.department_id
        WHERE e.routing_decision = :decision
        GROUP BY d.department_name"""
    got = rows_of_spark(reporting.run_adhoc_sql(spark, odd, statement, {"decision": "BLOCKED"}))
    want = rows_of_duck(duck(odd), """
        SELECT d.department_name, COUNT(*) FROM audit_feed e
        JOIN department_feed d ON e.department_id = d.department_id
        WHERE e.routing_decision = 'BLOCKED' GROUP BY 1""")
    assert not diff(got, want)
    default = reporting.run_adhoc_sql(spark, odd)
    assert default.columns == ["department_name", "routing_decision", "events", "cost_usd"]
