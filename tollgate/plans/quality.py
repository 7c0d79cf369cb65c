"""Quality jobs on the exported feeds, the feed loader, and the staff CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgate.operators import checks
from tollgate.plans.inputs import FEEDS, FEED_TO_STAR, raw_feeds, typed_events
from tollgate.plans.normalize import row_counts
from tollgate.session import fresh_dir, work_dir
from tollgate.sources import tables
from tollgate.sources.csv import export_csv, read_export
from tollgate.sources.store import StarStore


def orphan_check(spark: SparkSession, folder: str) -> DataFrame:
    """Audit events whose user is missing from the staff list."""
    f = raw_feeds(spark, folder)
    return checks.orphan_check(f["audit_feed"], f["staff_feed"])


ORPHAN_CHECK_SQL = """
SELECT e.* FROM audit_feed e
WHERE NOT EXISTS (SELECT 1 FROM staff_feed u WHERE u.user_id = e.user_id)"""


def impossible_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Blocked audit events without a personal-data flag."""
    return checks.impossible_blocks(tables.audit_feed(spark, folder))


IMPOSSIBLE_BLOCKS_SQL = """
SELECT event_id, routing_decision, pii_detected FROM audit_feed
WHERE routing_decision = 'BLOCKED' AND pii_detected = 0"""


def cost_sanity(spark: SparkSession, folder: str) -> DataFrame:
    """Cleared audit events whose cost is zero or negative."""
    return checks.cost_sanity(tables.audit_feed(spark, folder))


COST_SANITY_SQL = """
SELECT event_id, routing_decision, prompt_tokens, response_tokens, cost_usd FROM audit_feed
WHERE routing_decision = 'CLEARED' AND cost_usd <= 0"""


def blocked_with_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Blocked audit events that still consumed tokens or cost money."""
    return checks.blocked_with_tokens(tables.audit_feed(spark, folder))


BLOCKED_WITH_TOKENS_SQL = """
SELECT event_id, prompt_tokens, response_tokens, cost_usd FROM audit_feed
WHERE routing_decision = 'BLOCKED' AND (prompt_tokens > 0 OR response_tokens > 0 OR cost_usd > 0)"""


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated key values in the feeds' primary keys and department names."""
    return checks.key_violations(raw_feeds(spark, folder))


KEY_VIOLATIONS_SQL = """
SELECT 'department_feed' AS table_name, 'department_id' AS column_name,
       CAST(department_id AS VARCHAR) AS key_value, COUNT(*) AS row_count
FROM department_feed WHERE department_id IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
UNION ALL
SELECT 'department_feed', 'department_name', department_name, COUNT(*)
FROM department_feed WHERE department_name IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
UNION ALL
SELECT 'staff_feed', 'user_id', CAST(user_id AS VARCHAR), COUNT(*)
FROM staff_feed WHERE user_id IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
UNION ALL
SELECT 'audit_feed', 'event_id', CAST(event_id AS VARCHAR), COUNT(*)
FROM audit_feed WHERE event_id IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1
UNION ALL
SELECT 'pii_match_feed', 'pii_event_id', CAST(pii_event_id AS VARCHAR), COUNT(*)
FROM pii_match_feed WHERE pii_event_id IS NOT NULL GROUP BY 3 HAVING COUNT(*) > 1"""


def null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Required feed columns that hold nulls, with their counts."""
    return checks.null_violations(raw_feeds(spark, folder))


def _null_counts_sql() -> str:
    from tollgate.operators.checks import OPTIONAL
    from tollgate.sources.schemas import TABLE_SCHEMAS
    parts = []
    for table in ("department_feed", "staff_feed", "audit_feed", "pii_match_feed"):
        for col in TABLE_SCHEMAS[table].fieldNames():
            if (table, col) not in OPTIONAL:
                parts.append(f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
                             f"COUNT(*) FILTER (WHERE {col} IS NULL) AS null_count FROM {table}")
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) t WHERE null_count > 0"


# Null counts of every required feed column, one SELECT per column.
NULL_VIOLATIONS_SQL = _null_counts_sql()


def fk_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows whose reference matches no parent row."""
    return checks.fk_violations(raw_feeds(spark, folder))


FK_VIOLATIONS_SQL = """
SELECT 'staff_feed' AS table_name, 'department_id' AS column_name, user_id AS row_key,
       department_id AS missing_value
FROM staff_feed s WHERE department_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM department_feed d WHERE d.department_id = s.department_id)
UNION ALL
SELECT 'audit_feed', 'user_id', event_id, user_id FROM audit_feed e WHERE user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM staff_feed s WHERE s.user_id = e.user_id)
UNION ALL
SELECT 'audit_feed', 'department_id', event_id, department_id FROM audit_feed e
WHERE department_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM department_feed d WHERE d.department_id = e.department_id)
UNION ALL
SELECT 'pii_match_feed', 'event_id', pii_event_id, event_id FROM pii_match_feed p
WHERE event_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM audit_feed e WHERE e.event_id = p.event_id)"""


def star_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """One line per star check with its number of violations."""
    return checks.health_report(raw_feeds(spark, folder))


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the four feeds the star is loaded from."""
    return row_counts(raw_feeds(spark, folder), FEEDS)


TABLE_COUNTS_SQL = """
SELECT 'department_feed' AS table_name, COUNT(*) AS row_count FROM department_feed
UNION ALL SELECT 'staff_feed', COUNT(*) FROM staff_feed
UNION ALL SELECT 'audit_feed', COUNT(*) FROM audit_feed
UNION ALL SELECT 'pii_match_feed', COUNT(*) FROM pii_match_feed"""


LOAD_STAR_FROM_FEEDS_SQL = """
SELECT 'departments' AS table_name, COUNT(*) AS row_count FROM department_feed
UNION ALL SELECT 'users', COUNT(*) FROM staff_feed
UNION ALL SELECT 'audit_events', COUNT(*) FROM audit_feed
UNION ALL SELECT 'pii_events', COUNT(*) FROM pii_match_feed"""


def load_star_from_feeds_into(spark: SparkSession, folder: str, store: StarStore,
                              report_dir: str) -> DataFrame:
    """Load the four feeds as star tables (typed, rows as given), write the violation
    report next to them, publish, and count the loaded rows."""
    feeds = raw_feeds(spark, folder)
    star_tables = {FEED_TO_STAR[n]: df for n, df in feeds.items()}
    star_tables["audit_events"] = typed_events(feeds["audit_feed"])
    version = store.stage(star_tables)
    report = {"key_violations": checks.key_violations(feeds),
              "null_violations": checks.null_violations(feeds),
              "fk_violations": checks.fk_violations(feeds)}
    for name, df in report.items():
        df.write.mode("errorifexists").parquet(f"{report_dir}/{version}/{name}")
    store.publish(version)
    return row_counts(store.read(version))


def load_star_from_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exported feeds into the star tables and report row counts per feed."""
    store = StarStore(spark, work_dir(spark, "star_from_feeds"))
    return load_star_from_feeds_into(spark, folder, store, work_dir(spark, "star_from_feeds_report"))


STAFF_EXPORT_COLUMNS = ["user_id", "username", "department_id", "role"]


def csv_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Export the staff feed as CSV (fixed header order, replacing any earlier export) and
    return the export read back as text."""
    path = target or fresh_dir(spark, "staff_export")
    export_csv(tables.staff_feed(spark, folder), path, STAFF_EXPORT_COLUMNS)
    return read_export(spark, path).select(*STAFF_EXPORT_COLUMNS)


STAR_HEALTH_REPORT_SQL = f"""
SELECT 'orphan_check' AS check_name, (SELECT COUNT(*) FROM ({ORPHAN_CHECK_SQL})) AS violations
UNION ALL SELECT 'impossible_blocks', (SELECT COUNT(*) FROM ({IMPOSSIBLE_BLOCKS_SQL}))
UNION ALL SELECT 'cost_sanity', (SELECT COUNT(*) FROM ({COST_SANITY_SQL}))
UNION ALL SELECT 'key_violations', (SELECT COUNT(*) FROM ({KEY_VIOLATIONS_SQL}))
UNION ALL SELECT 'null_violations', (SELECT COALESCE(SUM(null_count), 0) FROM ({NULL_VIOLATIONS_SQL}))
UNION ALL SELECT 'fk_violations', (SELECT COUNT(*) FROM ({FK_VIOLATIONS_SQL}))
UNION ALL SELECT 'blocked_with_tokens', (SELECT COUNT(*) FROM ({BLOCKED_WITH_TOKENS_SQL}))"""
