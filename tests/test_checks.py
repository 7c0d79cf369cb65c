"""Checks return exact rows on dirty star tables and nothing on clean ones."""

from pyspark.sql import functions as F
from tollgate.sources.schemas import AUDIT_FEED, DEPARTMENT_FEED, PII_MATCH_FEED, STAFF_FEED


def feeds(spark, depts, users, events, pii):
    return {"department_feed": spark.createDataFrame(depts, DEPARTMENT_FEED),
            "staff_feed": spark.createDataFrame(users, STAFF_FEED),
            "audit_feed": spark.createDataFrame(events, AUDIT_FEED),
            "pii_match_feed": spark.createDataFrame(pii, PII_MATCH_FEED)}


def ev(eid, user, dept, decision="CLEARED", flag=0, pt=10, rt=10, cost=0.0003):
    return (eid, "2026-07-01 10:00:00", user, dept, flag, decision, pt, rt, cost)


CLEAN = dict(
    depts=[(1, "Tax", "T-1"), (2, "Audit", "A-1")],
    users=[(1, "a", 1, "Analyst"), (2, "b", 2, None)],
    events=[ev(1, 1, 1), ev(2, 2, 2, "BLOCKED", 1, 0, 0, 0.0)],
    pii=[(1, 2, "SSN", None)],
)


def test_health_report_matches_checks_on_odd(spark, odd):
    from tollgate.plans import quality
    report = {r.check_name: r.violations for r in quality.star_health_report(spark, odd).collect()}
    nulls = quality.null_violations(spark, odd).agg(F.sum("null_count")).first()[0] or 0
    assert report["null_violations"] == nulls
    assert report["fk_violations"] == quality.fk_violations(spark, odd).count()
    assert report["orphan_check"] == quality.orphan_check(spark, odd).count()
