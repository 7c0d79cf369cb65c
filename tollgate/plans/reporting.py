"""Report jobs over the star loaded from the exported feeds.

Each ``*_SQL`` constant states the same report in DuckDB SQL over the raw tables (views
named like the tables); the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tollgate.operators import profiling, reports
from tollgate.plans.inputs import feed_star, raw_events_since, typed_events
from tollgate.sources import tables

# Shared DuckDB building blocks: typed events with exact money in micro-dollars.
_EVENTS = """
events AS (
  SELECT event_id, CAST(event_timestamp AS TIMESTAMP) AS ts, user_id, department_id,
         pii_detected, routing_decision, prompt_tokens, response_tokens,
         CAST(ROUND(cost_usd * 1000000) AS HUGEINT) AS micros
  FROM audit_feed)"""


def _half_up(num: str, den: str, places: int, factor: int = 1) -> str:
    """DuckDB text for factor*num/den rounded half up (non-negative), as a double."""
    scale = factor * 10 ** places
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
            f"CAST(((2 * CAST({num} AS HUGEINT) * {scale} + CAST({den} AS HUGEINT)) // "
            f"(2 * CAST({den} AS HUGEINT))) AS DOUBLE) / {10 ** places} END)")


def daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Daily request volume, tokens and spend from the audit events, newest day first."""
    return reports.daily_usage(feed_star(spark, folder)["audit_events"])


DAILY_USAGE_SQL = f"""
WITH {_EVENTS}
SELECT CAST(ts AS DATE) AS event_date, COUNT(*) AS total_requests,
       CAST(SUM(prompt_tokens + response_tokens) AS BIGINT) AS total_tokens,
       {_half_up('SUM(micros)', '1000000', 2)} AS total_cost
FROM events GROUP BY 1 ORDER BY 1 DESC"""


def top_blocked_departments(spark: SparkSession, folder: str) -> DataFrame:
    """The five department names with the most blocked events, with totals and rate."""
    s = feed_star(spark, folder)
    return reports.top_blocked_departments(s["audit_events"], s["departments"])


TOP_BLOCKED_DEPARTMENTS_SQL = f"""
WITH {_EVENTS},
per AS (
  SELECT d.department_name, COUNT(*) AS total_events,
         COUNT(*) FILTER (WHERE e.routing_decision = 'BLOCKED') AS blocked_count
  FROM events e JOIN department_feed d ON e.department_id = d.department_id
  GROUP BY 1)
SELECT department_name, total_events, blocked_count,
       {_half_up('blocked_count', 'total_events', 2, 100)} AS block_rate_pct
FROM per ORDER BY blocked_count DESC, department_name ASC LIMIT 5"""


def cost_per_user_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Top twenty (username, department) spenders with rank and the mean over all groups."""
    s = feed_star(spark, folder)
    return reports.cost_per_user_ranked(s["audit_events"], s["users"], s["departments"])


COST_PER_USER_RANKED_SQL = f"""
WITH {_EVENTS},
g AS (
  SELECT u.username, d.department_name, SUM(e.micros) AS micros
  FROM events e JOIN staff_feed u ON e.user_id = u.user_id
  JOIN department_feed d ON e.department_id = d.department_id
  GROUP BY 1, 2),
r AS (
  SELECT *, RANK() OVER (ORDER BY micros DESC) AS spend_rank,
         SUM(micros) OVER () AS all_micros, COUNT(*) OVER () AS n FROM g)
SELECT username, department_name, {_half_up('micros', '100', 0)} / 10000 AS total_cost,
       CAST(spend_rank AS INTEGER) AS spend_rank,
       {_half_up('all_micros', 'n * 100', 0)} / 10000 AS avg_user_cost
FROM r ORDER BY spend_rank, username, department_name LIMIT 20"""


def block_ratio_by_pii_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per PII type: label rows on known events, those on blocked events, and the share."""
    s = feed_star(spark, folder)
    return reports.block_ratio_by_pii_type(s["pii_events"], s["audit_events"])


BLOCK_RATIO_BY_PII_TYPE_SQL = f"""
WITH per AS (
  SELECT p.pii_type, COUNT(*) AS total_matches,
         COUNT(*) FILTER (WHERE e.routing_decision = 'BLOCKED') AS blocked_matches
  FROM pii_match_feed p JOIN audit_feed e ON p.event_id = e.event_id GROUP BY 1)
SELECT pii_type, total_matches, blocked_matches,
       {_half_up('blocked_matches', 'total_matches', 2, 100)} AS block_pct
FROM per ORDER BY block_pct DESC, pii_type"""


def pii_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of events flagged for personal data, per department id."""
    return reports.pii_rate(feed_star(spark, folder)["audit_events"])


PII_RATE_SQL = f"""
WITH per AS (
  SELECT department_id, COUNT(*) AS total_events, CAST(SUM(pii_detected) AS BIGINT) AS pii_events
  FROM audit_feed GROUP BY 1)
SELECT department_id, total_events, pii_events,
       {_half_up('pii_events', 'total_events', 3)} AS pii_rate
FROM per ORDER BY pii_rate DESC, department_id"""


def repeat_offenders_7d(spark: SparkSession, folder: str,
                        as_of: dt.datetime = reports.DEFAULT_AS_OF) -> DataFrame:
    """Users with more than three blocked prompts in the seven days before ``as_of``."""
    s = feed_star(spark, folder)
    recent = typed_events(raw_events_since(tables.audit_feed(spark, folder), as_of - dt.timedelta(days=7)))
    return reports.repeat_offenders(recent, s["users"], s["departments"], as_of)


REPEAT_OFFENDERS_7D_SQL = f"""
WITH {_EVENTS}
SELECT u.username, d.department_name, COUNT(*) AS blocked_count
FROM events e JOIN staff_feed u ON e.user_id = u.user_id
JOIN department_feed d ON e.department_id = d.department_id
WHERE e.routing_decision = 'BLOCKED' AND e.ts >= TIMESTAMP '2026-10-01 00:00:00' - INTERVAL 7 DAY
GROUP BY 1, 2 HAVING COUNT(*) > 3
ORDER BY blocked_count DESC, username, department_name"""


_OUTLIERS = f"""
WITH {_EVENTS},
stats AS (SELECT department_id, SUM(micros) AS s, COUNT(*) AS n FROM events GROUP BY 1),
o AS (
  SELECT e.*, stats.s, stats.n FROM events e JOIN stats USING (department_id)
  WHERE e.micros * stats.n > 2 * stats.s)"""


def cost_outliers_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every event costing more than twice its department's mean, for a full audit list."""
    s = feed_star(spark, folder)
    return reports.cost_outliers_all(s["audit_events"], s["users"], s["departments"])


COST_OUTLIERS_ALL_SQL = f"""
{_OUTLIERS}
SELECT d.department_name, u.username, o.event_id,
       {_half_up('o.micros', '100', 0)} / 10000 AS cost_usd,
       {_half_up('o.s', 'o.n * 100', 0)} / 10000 AS dept_avg_cost,
       {_half_up('o.micros * o.n', 'o.s', 2)} AS multiple_of_avg
FROM o JOIN staff_feed u ON o.user_id = u.user_id
JOIN department_feed d ON o.department_id = d.department_id"""


def cost_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty events furthest above twice their department's mean cost."""
    s = feed_star(spark, folder)
    return reports.cost_outliers(s["audit_events"], s["users"], s["departments"])


COST_OUTLIERS_SQL = f"""
SELECT * FROM ({COST_OUTLIERS_ALL_SQL}) t
ORDER BY multiple_of_avg DESC, event_id ASC, username, department_name LIMIT 20"""


def cost_outlier_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Ten outliers with the smallest event ids and their exact department mean."""
    return reports.cost_outlier_sample(feed_star(spark, folder)["audit_events"])


COST_OUTLIER_SAMPLE_SQL = f"""
{_OUTLIERS}
SELECT event_id, department_id, CAST(micros AS DOUBLE) / 1000000 AS cost_usd,
       CAST(CAST(s AS DECIMAL(38,6)) / 1000000 / n AS DOUBLE) AS dept_avg_cost
FROM o ORDER BY event_id, cost_usd LIMIT 10"""


def pii_rate_mom_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly flagged share in percent, the previous month's rate and the change."""
    return reports.pii_rate_mom_trend(feed_star(spark, folder)["audit_events"])


PII_RATE_MOM_TREND_SQL = f"""
WITH {_EVENTS},
m AS (
  SELECT strftime(ts, '%Y-%m') AS month, COUNT(*) AS total_events,
         CAST({_half_up('SUM(pii_detected)', 'COUNT(*)', 0, 10000)} AS BIGINT) AS r
  FROM events GROUP BY 1)
SELECT month, total_events, r / 100.0 AS pii_rate_pct,
       LAG(r) OVER (ORDER BY month) / 100.0 AS prev_month_rate,
       (r - LAG(r) OVER (ORDER BY month)) / 100.0 AS delta
FROM m ORDER BY month"""


def cost_per_department(spark: SparkSession, folder: str) -> DataFrame:
    """Total spend and events per department name, highest spend first."""
    s = feed_star(spark, folder)
    return reports.cost_per_department(s["audit_events"], s["departments"])


COST_PER_DEPARTMENT_SQL = f"""
WITH {_EVENTS}
SELECT d.department_name, COUNT(*) AS total_events,
       {_half_up('SUM(e.micros)', '100', 0)} / 10000 AS total_cost
FROM events e JOIN department_feed d ON e.department_id = d.department_id
GROUP BY 1 ORDER BY SUM(e.micros) DESC, 1"""


def cost_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Spend, events and block rate per staff role, to see which job functions paste personal
    data."""
    s = feed_star(spark, folder)
    return reports.cost_by_role(s["audit_events"], s["users"])


COST_BY_ROLE_SQL = f"""
WITH {_EVENTS}
SELECT u.role, COUNT(*) AS total_events, {_half_up('SUM(e.micros)', '100', 0)} / 10000 AS total_cost,
       COUNT(*) FILTER (WHERE e.routing_decision = 'BLOCKED') AS blocked_count,
       {_half_up("100 * COUNT(*) FILTER (WHERE e.routing_decision = 'BLOCKED')", 'COUNT(*)', 2)} AS block_rate_pct
FROM events e JOIN (SELECT DISTINCT user_id, role FROM staff_feed) u ON e.user_id = u.user_id
GROUP BY 1"""


def department_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Every department day by day, with alerts on unusual spend or blocked prompts."""
    return reports.department_monitor(feed_star(spark, folder)["audit_events"])


DEPARTMENT_MONITOR_SQL = f"""
WITH {_EVENTS},
daily AS (
  SELECT department_id, CAST(ts AS DATE) AS event_date, SUM(micros) AS micros,
         COUNT(*) FILTER (WHERE routing_decision = 'BLOCKED') AS blocked
  FROM events GROUP BY 1, 2),
known AS (
  SELECT d.*, (SELECT COALESCE(SUM(b.micros), 0) FROM daily b
               WHERE b.department_id = d.department_id AND b.event_date < d.event_date
                 AND b.event_date >= d.event_date - 7) AS micros_7d,
         (SELECT COALESCE(SUM(b.blocked), 0) FROM daily b
          WHERE b.department_id = d.department_id AND b.event_date < d.event_date
            AND b.event_date >= d.event_date - 7) AS blocked_7d,
         d.event_date - 7 >= (SELECT MIN(event_date) FROM daily) AS complete
  FROM daily d)
SELECT department_id, event_date, {_half_up('micros', '1000000', 4)} AS total_cost, blocked AS blocked_count,
       CASE WHEN complete THEN {_half_up('micros_7d', '7000000', 4)} END AS avg_cost_7d,
       CASE WHEN complete THEN {_half_up('blocked_7d', '7', 2)} END AS avg_blocked_7d,
       CASE WHEN complete THEN 7 * micros > 2 * micros_7d END AS cost_alert,
       CASE WHEN complete THEN 7 * blocked > 2 * blocked_7d END AS blocked_alert
FROM known"""


def daily_block_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Blocked, cleared and other events per day, with the block rate."""
    return reports.daily_block_ratio(feed_star(spark, folder)["audit_events"])


DAILY_BLOCK_RATIO_SQL = f"""
WITH {_EVENTS},
per AS (
  SELECT CAST(ts AS DATE) AS event_date, COUNT(*) AS total_events,
         COUNT(*) FILTER (WHERE routing_decision = 'BLOCKED') AS blocked,
         COUNT(*) FILTER (WHERE routing_decision = 'CLEARED') AS cleared
  FROM events GROUP BY 1)
SELECT event_date, total_events, blocked, cleared, total_events - blocked - cleared AS other,
       {_half_up('blocked', 'total_events', 2, 100)} AS block_rate_pct
FROM per ORDER BY event_date"""


def monthly_cost_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly spend with the previous month's spend and the change."""
    return reports.monthly_cost_trend(feed_star(spark, folder)["audit_events"])


MONTHLY_COST_TREND_SQL = f"""
WITH {_EVENTS},
m AS (
  SELECT strftime(ts, '%Y-%m') AS month, COUNT(*) AS total_events,
         CAST({_half_up('SUM(micros)', '10000', 0)} AS BIGINT) AS c
  FROM events GROUP BY 1)
SELECT month, total_events, c / 100.0 AS total_cost,
       LAG(c) OVER (ORDER BY month) / 100.0 AS prev_month_cost,
       (c - LAG(c) OVER (ORDER BY month)) / 100.0 AS delta
FROM m ORDER BY month"""


def blocked_share_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Blocked share of audit events per weekday and hour of day."""
    return reports.blocked_share_by_hour(feed_star(spark, folder)["audit_events"])


BLOCKED_SHARE_BY_HOUR_SQL = f"""
WITH {_EVENTS},
per AS (
  SELECT CAST(isodow(ts) - 1 AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour,
         COUNT(*) AS total_events, COUNT(*) FILTER (WHERE routing_decision = 'BLOCKED') AS blocked
  FROM events GROUP BY 1, 2)
SELECT weekday, hour, total_events, blocked,
       {_half_up('blocked', 'total_events', 2, 100)} AS block_rate_pct
FROM per ORDER BY weekday, hour"""


def cost_quantiles_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of event cost per department id."""
    return reports.cost_quantiles_by_department(feed_star(spark, folder)["audit_events"])


def approx_distinct_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Request rows and an estimate of distinct callers per day of arrival."""
    return profiling.approx_distinct_users_daily(tables.prompt_requests(spark, folder))


# The statement the ad hoc job runs when none is given: spend per department and decision.
DEFAULT_ADHOC_STATEMENT = """
SELECT d.department_name, e.routing_decision, COUNT(*) AS events,
       CAST(SUM(e.cost_usd) AS DECIMAL(28,6)) AS cost_usd
FROM audit_events e JOIN departments d ON e.department_id = d.department_id
GROUP BY d.department_name, e.routing_decision
ORDER BY d.department_name, e.routing_decision
"""


def run_sql(spark: SparkSession, star: dict[str, DataFrame], statement: str,
            args: dict | None = None) -> DataFrame:
    """Run one SQL statement against the star tables, registered as temporary views named
    departments, users, audit_events and pii_events; ``args`` binds named parameters."""
    for name, df in star.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=args) if args else spark.sql(statement)


def run_adhoc_sql(spark: SparkSession, folder: str, statement: str = DEFAULT_ADHOC_STATEMENT,
                  args: dict | None = None) -> DataFrame:
    """Run a caller's SQL statement against the star loaded from the feeds."""
    return run_sql(spark, feed_star(spark, folder), statement, args)
