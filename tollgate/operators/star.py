"""Normalize the flat request log into a star: departments, users, audit events, PII events.

Dimension ids follow the sort order of the names (code-point order) and are dense from 1;
the child ids follow (log id, position in the label string).  A null in a column the star
needs stops the job with an error naming the column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.functions.money import MONEY, to_money
from tollgate.functions.text import strip
from tollgate.functions.times import parse_local_time
from tollgate.operators.numbering import number_rows
from tollgate.sources.schemas import STAR_SCHEMAS

REDACTED = "[REDACTED]"


def required(col: str, table: str = "request_log"):
    """The column, or a job failure naming it when a row holds null."""
    return (F.when(F.col(col).isNull(), F.raise_error(F.lit(f"{table}.{col} is null")))
             .otherwise(F.col(col)))


def typed_log(raw: DataFrame) -> DataFrame:
    """The stored log with typed time and money: ``timestamp`` as timestamp_ntz from either
    text shape, ``cost_usd`` as decimal(18,6) rounded half up.  Nulls stay null."""
    return raw.select(
        "id",
        parse_local_time("timestamp").alias("timestamp"),
        "user_id", "department", "use_case", "original_input", "pii_detected", "pii_count",
        "action", "input_tokens", "output_tokens", "total_tokens",
        to_money("cost_usd").alias("cost_usd"),
        "ai_response")


def dim_departments(log: DataFrame) -> DataFrame:
    """One row per distinct department text, numbered in code-point order; cost center
    'CC' + (1000 + id)."""
    names = log.select(required("department").alias("department_name")).distinct()
    numbered = number_rows(names, ["department_name"], "department_id")
    return numbered.select(
        "department_id", "department_name",
        F.concat(F.lit("CC"), (F.lit(1000) + F.col("department_id")).cast("string"))
         .alias("cost_center"))


def dim_users(log: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per distinct user code, numbered in code-point order, owned by the department
    of the user's row with the smallest log id; role 'Unknown'."""
    rows = log.select("id", required("user_id").alias("username"),
                      required("department").alias("department_name"))
    keyed = rows.join(departments.select("department_name", "department_id"), "department_name")
    # min_by over two longs stays a hash aggregate with map-side combining, so a caller
    # holding a large share of the log does not end up in one task.
    firsts = keyed.groupBy("username").agg(F.min_by("department_id", "id").alias("department_id"))
    numbered = number_rows(firsts, ["username"], "user_id")
    return numbered.select("user_id", "username", "department_id",
                           F.lit("Unknown").alias("role"))


def event_rows(log: DataFrame) -> DataFrame:
    """One audit event per row of the typed log, with the names of its user and department.

    Flag = pii_count > 0; null tokens and cost become 0; no text but the decision is kept.  Reports
    that need no dimension can take these rows and spare the numbering of users and departments.
    """
    return log.select(
        F.col("id").alias("event_id"),
        required("timestamp").alias("event_timestamp"),
        required("user_id").alias("username"),
        required("department").alias("department_name"),
        F.when(required("pii_count") > 0, 1).otherwise(0).cast("int").alias("pii_detected"),
        F.col("action").alias("routing_decision"),
        F.coalesce("input_tokens", F.lit(0)).cast("long").alias("prompt_tokens"),
        F.coalesce("output_tokens", F.lit(0)).cast("long").alias("response_tokens"),
        F.coalesce("cost_usd", F.lit(0)).cast(MONEY).alias("cost_usd"))


def fact_audit_events(log: DataFrame, users: DataFrame, departments: DataFrame) -> DataFrame:
    """``event_rows`` keyed to the user and the row's own department."""
    joined = (event_rows(log).join(users.select("username", "user_id"), "username")
              .join(departments.select("department_name", "department_id"), "department_name"))
    return joined.select("event_id", "event_timestamp", "user_id", "department_id", "pii_detected",
                         "routing_decision", "prompt_tokens", "response_tokens", "cost_usd")


def label_pieces(stored: str = "pii_detected"):
    """The labels a stored label string stands for: split on commas, strip each piece, drop
    empty ones, keep order, case and repeats.  Null, blank or 'none' (any case) gives []."""
    text = F.col(stored)
    core = strip(text)
    pieces = F.filter(F.transform(F.split(text, ","), lambda p: strip(p)), lambda p: p != "")
    empty = text.isNull() | (core == "") | (F.lower(core) == "none")
    return F.when(empty, F.array().cast("array<string>")).otherwise(pieces)


def child_pii_events(log: DataFrame) -> DataFrame:
    """One row per stored label piece; ids run in (log id, position) order."""
    pieces = log.select(F.col("id").alias("event_id"),
                        F.posexplode(label_pieces()).alias("_pos", "pii_type"))
    numbered = number_rows(pieces, ["event_id", "_pos"], "pii_event_id")
    return numbered.select("pii_event_id", "event_id", "pii_type",
                           F.lit(REDACTED).alias("matched_text"))


def build_star(log: DataFrame) -> dict[str, DataFrame]:
    """All four star tables from the typed log."""
    departments = dim_departments(log)
    users = dim_users(log, departments)
    return {
        "departments": departments,
        "users": users,
        "audit_events": fact_audit_events(log, users, departments),
        "pii_events": child_pii_events(log),
    }


def merge_parts(star: dict[str, DataFrame], new_log: DataFrame) -> dict[str, DataFrame]:
    """What newly logged rows add to an existing star, without renumbering it.

    New department texts and user codes get ids after the current largest, in name order; existing
    ids never change.  Returns all ``departments`` and ``users``, and of ``audit_events`` and
    ``pii_events`` only the new rows, with PII ids after the current largest.  ``new_log`` is typed
    like ``typed_log``.
    """
    departments, users = star["departments"], star["users"]
    new_names = (new_log.select(required("department").alias("department_name")).distinct()
                        .join(departments.select("department_name"), "department_name", "left_anti"))
    max_dept = departments.select(F.max("department_id")).first()[0] or 0
    added_depts = number_rows(new_names, ["department_name"], "department_id", start=max_dept + 1)
    added_depts = added_depts.select(
        "department_id", "department_name",
        F.concat(F.lit("CC"), (F.lit(1000) + F.col("department_id")).cast("string")).alias("cost_center"))
    all_depts = departments.unionByName(added_depts)

    rows = new_log.select("id", required("user_id").alias("username"),
                          required("department").alias("department_name"))
    new_users = (rows.join(users.select("username"), "username", "left_anti")
                     .join(all_depts.select("department_name", "department_id"), "department_name")
                     .groupBy("username").agg(F.min_by("department_id", "id").alias("department_id")))
    max_user = users.select(F.max("user_id")).first()[0] or 0
    added_users = number_rows(new_users, ["username"], "user_id", start=max_user + 1)
    all_users = users.unionByName(added_users.select("user_id", "username", "department_id",
                                                     F.lit("Unknown").alias("role")))
    max_pii = star["pii_events"].select(F.max("pii_event_id")).first()[0] or 0
    return {
        "departments": all_depts,
        "users": all_users,
        "audit_events": fact_audit_events(new_log, all_users, all_depts),
        "pii_events": child_pii_events(new_log).withColumn(
            "pii_event_id", F.col("pii_event_id") + F.lit(max_pii)),
    }


def merge_into_star(star: dict[str, DataFrame], new_log: DataFrame) -> dict[str, DataFrame]:
    """The star with newly logged rows merged in (see ``merge_parts``).

    Events are upserted on event_id: a new row replaces an old one with the same id, and so do its
    PII rows.
    """
    merged = merge_parts(star, new_log)
    replaced = merged["audit_events"].select("event_id")
    for name in ("audit_events", "pii_events"):
        merged[name] = star[name].join(replaced, "event_id", "left_anti").unionByName(merged[name])
    return {name: df.select(*STAR_SCHEMAS[name].fieldNames()) for name, df in merged.items()}
