"""Jobs that normalize the gate's flat log into the star, and profiles of that log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import checks, profiling, reports, star
from tollgate.plans.inputs import FEED_TO_STAR
from tollgate.session import fresh_dir, work_dir
from tollgate.sources import tables
from tollgate.sources.schemas import REQUEST_LOG, STAR_SCHEMAS, STAR_TABLES
from tollgate.sources.store import StarStore


class StarValidationError(RuntimeError):
    """A built star breaks a key, required-column or reference rule; nothing is published."""


def log_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The whole flat gate log with typed time and money columns."""
    return star.typed_log(tables.gate_log_raw(spark, folder))


LOG_SCAN_SQL = """
SELECT id, CAST("timestamp" AS TIMESTAMP) AS "timestamp", user_id, department, use_case,
       original_input, pii_detected, pii_count, action, input_tokens, output_tokens,
       total_tokens, CAST(cost_usd AS DECIMAL(18,6)) AS cost_usd, ai_response
FROM gate_log"""


def log_readback(spark: SparkSession, folder: str) -> DataFrame:
    """Caller, action and detected labels for every logged request."""
    return tables.gate_log_raw(spark, folder).select("user_id", "action", "pii_detected")


LOG_READBACK_SQL = "SELECT user_id, action, pii_detected FROM gate_log"


def _star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return star.build_star(log_scan(spark, folder))


def dim_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Department dimension: distinct department texts numbered in name order."""
    return star.dim_departments(log_scan(spark, folder))


DIM_DEPARTMENTS_SQL = """
WITH names AS (SELECT DISTINCT department AS department_name FROM gate_log),
n AS (SELECT ROW_NUMBER() OVER (ORDER BY department_name) AS department_id, department_name FROM names)
SELECT department_id, department_name, 'CC' || CAST(1000 + department_id AS VARCHAR) AS cost_center FROM n"""


def dim_users(spark: SparkSession, folder: str) -> DataFrame:
    """User dimension: one row per user code, owned by the department of its first row."""
    log = log_scan(spark, folder)
    return star.dim_users(log, star.dim_departments(log))


DIM_USERS_SQL = f"""
WITH d AS ({DIM_DEPARTMENTS_SQL}),
firsts AS (SELECT user_id AS username, arg_min(department, id) AS department FROM gate_log GROUP BY 1),
n AS (SELECT ROW_NUMBER() OVER (ORDER BY username) AS user_id, username, department FROM firsts)
SELECT n.user_id, n.username, d.department_id, 'Unknown' AS role
FROM n JOIN d ON d.department_name = n.department"""


def fact_audit_events(spark: SparkSession, folder: str) -> DataFrame:
    """One audit event per log row, keyed to the dimensions, without prompt text."""
    return _star(spark, folder)["audit_events"]


FACT_AUDIT_EVENTS_SQL = f"""
WITH d AS ({DIM_DEPARTMENTS_SQL}), u AS ({DIM_USERS_SQL})
SELECT g.id AS event_id, CAST(g."timestamp" AS TIMESTAMP) AS event_timestamp, u.user_id,
       d.department_id, CASE WHEN g.pii_count > 0 THEN 1 ELSE 0 END AS pii_detected,
       g.action AS routing_decision, COALESCE(g.input_tokens, 0) AS prompt_tokens,
       COALESCE(g.output_tokens, 0) AS response_tokens,
       COALESCE(CAST(g.cost_usd AS DECIMAL(18,6)), 0) AS cost_usd
FROM gate_log g JOIN u ON u.username = g.user_id JOIN d ON d.department_name = g.department"""


def child_pii_events(spark: SparkSession, folder: str) -> DataFrame:
    """One child row per stored label piece of each log row."""
    return star.child_pii_events(log_scan(spark, folder))


CHILD_PII_EVENTS_SQL = r"""
WITH kept AS (
  SELECT id, string_split(pii_detected, ',') AS parts FROM gate_log
  WHERE pii_detected IS NOT NULL
    AND regexp_replace(pii_detected, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') <> ''
    AND lower(regexp_replace(pii_detected, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) <> 'none'),
pieces AS (
  SELECT id, unnest(parts) AS raw, generate_subscripts(parts, 1) AS pos FROM kept),
clean AS (
  SELECT id, pos, regexp_replace(raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS pii_type FROM pieces)
SELECT ROW_NUMBER() OVER (ORDER BY id, pos) AS pii_event_id, id AS event_id, pii_type,
       '[REDACTED]' AS matched_text
FROM clean WHERE pii_type <> ''"""


# Checks of a built star, in star table names.
STAR_KEYS = tuple((FEED_TO_STAR[t], c) for t, c in checks.KEYS)
STAR_REFERENCES = tuple((FEED_TO_STAR[c], col, FEED_TO_STAR[p], pcol, key)
                        for c, col, p, pcol, key in checks.REFERENCES)
STAR_OPTIONAL = {(FEED_TO_STAR[t], c) for t, c in checks.OPTIONAL}

REQUIRED_LOG_COLUMNS = ("user_id", "department", "timestamp", "pii_count")


def require_log_columns(log: DataFrame, columns=REQUIRED_LOG_COLUMNS) -> None:
    """Fail, naming the column, when a column the star needs holds nulls (one narrow scan)."""
    counts = log.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    bad = [c for c in columns if counts[c]]
    if bad:
        raise StarValidationError(f"request log has nulls in required column(s): {', '.join(bad)}")


def star_violations(tables_: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Key, null and reference violations of star tables (empty when healthy)."""
    return {
        "key_violations": checks.key_violations(tables_, STAR_KEYS),
        "null_violations": checks.null_violations(tables_, STAR_OPTIONAL),
        "fk_violations": checks.fk_violations(tables_, STAR_REFERENCES),
    }


def failing_checks(tables_: dict[str, DataFrame]) -> list[str]:
    """Names of the star checks that find violations, computed in one job."""
    parts = [df.limit(1).select(F.lit(name).alias("check")) for name, df in star_violations(tables_).items()]
    return [r.check for r in reduce(DataFrame.unionByName, parts).collect()]


def row_counts(tables_: dict[str, DataFrame], names=STAR_TABLES) -> DataFrame:
    """One row per table: table_name, row_count."""
    parts = [tables_[n].agg(F.count(F.lit(1)).alias("row_count"))
                        .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    return reduce(DataFrame.unionByName, parts)


def build_star_into(spark: SparkSession, log: DataFrame, store: StarStore, make_reports=None) -> DataFrame:
    """Build the star from a typed log, validate it, publish it and count its rows.

    ``make_reports`` takes the new star and returns reports by name, which are published with it.

    The new version is written in full first and checked where it was written; only a
    clean version is published, so a rejected build leaves the previous star current.
    """
    require_log_columns(log)
    version = store.stage(star.build_star(log))
    written = store.read(version)
    bad = failing_checks(written)
    if bad:
        raise StarValidationError(f"star version {version} fails: {', '.join(bad)}")
    for name, report in (make_reports(written) if make_reports else {}).items():
        report.write.mode("errorifexists").parquet(store.report_path(version, name))
    store.publish(version)
    return row_counts(store.read(version))


def build_star(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Normalize the whole gate log into the star, validate, replace it and count rows."""
    store = StarStore(spark, root or work_dir(spark, "star_from_log"))
    return build_star_into(spark, log_scan(spark, folder), store)


def rescreen_log(spark: SparkSession, folder: str, target: str | None = None, root: str | None = None) -> DataFrame:
    """Bring the gate log up to the current rules and rebuild the star at ``root`` from it.

    The corrected log is written to ``target``, a new folder, and returned; the gate log stays as it is.
    If the new star fails a check, the one published before stays current.
    """
    path = target or fresh_dir(spark, "rescreened_log")
    profiling.rescreened(log_scan(spark, folder)).write.mode("errorifexists").parquet(path)
    log = spark.read.schema(REQUEST_LOG).parquet(path)
    build_star_into(spark, log, StarStore(spark, root or work_dir(spark, "star_from_rescreened_log")))
    return log


def log_daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Daily volume, tokens and spend of the events in the gate log."""
    return reports.daily_usage(star.event_rows(log_scan(spark, folder)))


LOG_DAILY_USAGE_SQL = f"""
WITH f AS ({FACT_AUDIT_EVENTS_SQL})
SELECT CAST(event_timestamp AS DATE) AS event_date, COUNT(*) AS total_requests,
       CAST(SUM(prompt_tokens + response_tokens) AS BIGINT) AS total_tokens,
       CAST(ROUND(SUM(cost_usd), 2) AS DOUBLE) AS total_cost
FROM f GROUP BY 1 ORDER BY 1 DESC"""


def log_block_ratio_by_pii_type(spark: SparkSession, folder: str) -> DataFrame:
    """Block share per stored PII label in the gate log."""
    labels = log_scan(spark, folder).select(
        F.explode(star.label_pieces()).alias("pii_type"), F.col("action").alias("routing_decision"))
    return reports.block_ratio(labels)


LOG_BLOCK_RATIO_BY_PII_TYPE_SQL = f"""
WITH c AS ({CHILD_PII_EVENTS_SQL}), f AS ({FACT_AUDIT_EVENTS_SQL}),
per AS (
  SELECT c.pii_type, COUNT(*) AS total_matches,
         COUNT(*) FILTER (WHERE f.routing_decision = 'BLOCKED') AS blocked_matches
  FROM c JOIN f ON f.event_id = c.event_id GROUP BY 1)
SELECT pii_type, total_matches, blocked_matches,
       CAST((2 * CAST(blocked_matches AS HUGEINT) * 10000 + total_matches) // (2 * total_matches) AS DOUBLE) / 100
         AS block_pct
FROM per ORDER BY block_pct DESC, pii_type"""


def count_flag_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows whose stored label count disagrees with their label string."""
    return profiling.count_flag_mismatch(tables.gate_log_raw(spark, folder))


COUNT_FLAG_MISMATCH_SQL = r"""
WITH p AS (
  SELECT id, pii_detected, pii_count,
         CASE WHEN pii_detected IS NULL
                OR regexp_replace(pii_detected, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = ''
                OR lower(regexp_replace(pii_detected, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) = 'none' THEN 0
              ELSE len(list_filter(list_transform(string_split(pii_detected, ','),
                                                  lambda x: regexp_replace(x, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')),
                                   lambda x: x <> '')) END AS piece_count
  FROM gate_log)
SELECT id, pii_detected, pii_count, CAST(piece_count AS INTEGER) AS piece_count
FROM p WHERE pii_count IS DISTINCT FROM piece_count"""


def stored_label_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows whose stored labels or decision differ from the current rules' verdict."""
    return profiling.stored_label_drift(tables.gate_log_raw(spark, folder))


def label_drift_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows per (stored verdict, current verdict) pair where the two differ."""
    return profiling.label_drift_summary(stored_label_drift(spark, folder))


def use_case_block_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Block rate per use case label of the gate log."""
    return profiling.use_case_block_rate(tables.gate_log_raw(spark, folder))


USE_CASE_BLOCK_RATE_SQL = """
WITH per AS (
  SELECT use_case, COUNT(*) AS total, COUNT(*) FILTER (WHERE action = 'BLOCKED') AS blocked
  FROM gate_log GROUP BY 1)
SELECT use_case, total, blocked,
       CAST((2 * CAST(blocked AS HUGEINT) * 10000 + total) // (2 * total) AS DOUBLE) / 100 AS block_rate_pct
FROM per ORDER BY block_rate_pct DESC, use_case ASC NULLS FIRST"""


def cost_by_use_case(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, tokens, spend and block rate per use case label of the gate log."""
    return profiling.cost_by_use_case(log_scan(spark, folder))


COST_BY_USE_CASE_SQL = """
WITH per AS (
  SELECT use_case, COUNT(*) AS requests,
         CAST(SUM(COALESCE(input_tokens, 0) + COALESCE(output_tokens, 0)) AS BIGINT) AS total_tokens,
         SUM(COALESCE(CAST(ROUND(cost_usd * 1000000) AS HUGEINT), 0)) AS micros,
         COUNT(*) FILTER (WHERE action = 'BLOCKED') AS blocked
  FROM gate_log GROUP BY 1)
SELECT use_case, requests, total_tokens,
       CAST((2 * micros + 100) // 200 AS DOUBLE) / 10000 AS total_cost,
       CAST((2 * CAST(blocked AS HUGEINT) * 10000 + requests) // (2 * requests) AS DOUBLE) / 100 AS block_rate_pct
FROM per ORDER BY micros DESC, use_case ASC NULLS FIRST"""


BUILD_STAR_SQL = f"""
SELECT 'departments' AS table_name, COUNT(DISTINCT department) AS row_count FROM gate_log
UNION ALL SELECT 'users', COUNT(DISTINCT user_id) FROM gate_log
UNION ALL SELECT 'audit_events', COUNT(*) FROM gate_log
UNION ALL SELECT 'pii_events', (SELECT COUNT(*) FROM ({CHILD_PII_EVENTS_SQL}) c)"""


def user_department_moves(spark: SparkSession, folder: str) -> DataFrame:
    """User codes logged under several department texts, with the one that owns them."""
    return profiling.user_department_moves(tables.gate_log_raw(spark, folder))


USER_DEPARTMENT_MOVES_SQL = """
SELECT user_id, COUNT(DISTINCT department) AS departments,
       arg_min(department, id) AS first_department, COUNT(*) AS log_rows
FROM gate_log GROUP BY 1 HAVING COUNT(DISTINCT department) > 1"""


def department_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Department texts of the log and of received prompts that differ only in case or
    white space."""
    texts = (tables.gate_log_raw(spark, folder).select("department")
             .unionByName(tables.prompt_requests(spark, folder).select("department")))
    return profiling.department_variants(texts)


DEPARTMENT_VARIANTS_SQL = r"""
WITH texts AS (SELECT department FROM gate_log UNION ALL SELECT department FROM prompt_requests),
per AS (SELECT department, COUNT(*) AS rows FROM texts GROUP BY 1),
f AS (SELECT department, rows,
             regexp_replace(regexp_replace(lower(upper(department)), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '^ | $', '', 'g')
               AS folded
      FROM per),
shared AS (SELECT folded FROM f GROUP BY 1 HAVING COUNT(*) > 1)
SELECT department AS variant, folded, rows FROM f JOIN shared USING (folded)"""


def merge_into_store(spark: SparkSession, store: StarStore, new_log: DataFrame) -> str:
    """Merge newly logged rows into the published star and publish the result; returns its version.

    Only days with new or replaced events are written, and only what is new is checked; the folders of
    all other days are used as they are.
    """
    before = store.current_version()
    old = store.read(before)
    folder = fresh_dir(spark, "star_merge")
    merged = star.merge_parts(old, new_log)
    for name in STAR_TABLES:
        merged[name].select(*STAR_SCHEMAS[name].fieldNames()).write.parquet(f"{folder}/{name}")
    new = {name: spark.read.schema(STAR_SCHEMAS[name]).parquet(f"{folder}/{name}") for name in STAR_TABLES}

    ids = new["audit_events"].select("event_id")
    changed = new["audit_events"].unionByName(old["audit_events"].join(ids, "event_id", "left_semi"))
    days = {r.day for r in changed.select(F.to_date("event_timestamp").cast("string").alias("day")).distinct().collect()}
    touched = store.events(before, days).join(ids, "event_id", "left_anti").unionByName(new["audit_events"])
    labels = old["pii_events"].join(ids, "event_id", "left_anti").unionByName(new["pii_events"])
    version = store.stage(new | {"audit_events": touched, "pii_events": labels}, kept_days={
        day: writer for day, writer in store.event_days(before).items() if day not in days})
    bad = failing_checks(new | {"audit_events": store.events(version, days)})
    if bad:
        raise StarValidationError(f"merged star version {version} fails: {', '.join(bad)}")
    store.publish(version)
    return version


def incremental_star_merge(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge newly screened requests into the star built from the gate log, in place of a
    rebuild, and return the merged events.

    The star at ``root`` is built from the gate log if there is none yet.
    """
    from tollgate.plans.screening import screen_into_log
    from tollgate.sources.store import RequestLog

    store = StarStore(spark, root or fresh_dir(spark, "star_incremental"))
    log = log_scan(spark, folder)
    if store.current_version() is None:
        build_star_into(spark, log, store)
    request_log = RequestLog(spark, fresh_dir(spark, "request_log"), base=log)
    new_rows = screen_into_log(spark, tables.prompt_requests(spark, folder),
                               tables.usage_records(spark, folder), request_log)
    return store.read(merge_into_store(spark, store, new_rows.drop("request_id")))["audit_events"]
