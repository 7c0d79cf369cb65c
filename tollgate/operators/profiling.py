"""Profiles of the raw inputs: retries, usage records, department spellings, label drift,
rule hit rates and quick approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.functions.rules import LABELS, label_string, scan_labels
from tollgate.functions.money import ratio_half_up
from tollgate.functions.text import fold
from tollgate.operators.star import label_pieces


def retry_duplicates(requests: DataFrame) -> DataFrame:
    """Requests received more than once: copies, first and last arrival, and whether the
    copies differ in caller, department, use case or message (null equals null).

    Messages are compared through their MD5 digest, so only 16 bytes per copy move."""
    content = F.struct("user_code", "department", "use_case", F.md5("message").alias("m"),
                       F.col("message").isNull().alias("null_message"))
    per = requests.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.min(content).alias("_lo"), F.max(content).alias("_hi"))
    return (per.filter(F.col("copies") > 1)
               .select("request_id", "copies", "first_received_at", "last_received_at",
                       (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("content_differs")))


def usage_reconciliation(usage: DataFrame, requests: DataFrame) -> DataFrame:
    """Usage request ids with a problem: 'orphan' (no such request), else 'conflict'
    (several records that differ), else 'duplicate' (several equal records)."""
    record = F.struct("input_tokens", "output_tokens", "ai_response")
    per = usage.groupBy("request_id").agg(F.count(F.lit(1)).alias("records"),
                                          F.min(record).alias("_lo"), F.max(record).alias("_hi"))
    known = requests.select("request_id").distinct().withColumn("_known", F.lit(True))
    tagged = per.join(known, "request_id", "left")
    issue = (F.when(F.col("_known").isNull(), F.lit("orphan"))
              .when((F.col("records") > 1) & ~F.col("_lo").eqNullSafe(F.col("_hi")), F.lit("conflict"))
              .when(F.col("records") > 1, F.lit("duplicate")))
    return (tagged.select("request_id", issue.alias("issue"), "records")
                  .filter(F.col("issue").isNotNull()))


def department_variants(texts: DataFrame) -> DataFrame:
    """Raw department texts whose folded form (case folded, white space squeezed and
    stripped, accents kept) is shared with another raw text, with their row counts.

    ``texts`` holds one ``department`` column, one row per source row."""
    per_text = texts.groupBy("department").agg(F.count(F.lit(1)).alias("rows"))
    folded = per_text.withColumn("folded", fold("department"))
    shared = (folded.groupBy("folded").agg(F.count(F.lit(1)).alias("_variants"))
                    .filter(F.col("_variants") > 1))
    return (folded.join(shared, "folded")
                  .select(F.col("department").alias("variant"), "folded",
                          F.col("rows").cast("long").alias("rows")))


def user_department_moves(log: DataFrame) -> DataFrame:
    """User codes logged under more than one department text, with the department of their
    earliest log row (the one the user dimension assigns) and their row count.

    Rows are first combined per (user code, department) in a hash aggregate, so a caller with
    a large share of the log reaches the per-user step as a few rows."""
    pairs = log.groupBy("user_id", "department").agg(F.count(F.lit(1)).alias("_rows"),
                                                     F.min("id").alias("_first_id"))
    per = pairs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("departments"),
        F.min_by("department", "_first_id").alias("first_department"),
        F.sum("_rows").alias("log_rows"))
    return per.filter(F.col("departments") > 1).select(
        "user_id", F.col("departments").cast("long").alias("departments"), "first_department",
        F.col("log_rows").cast("long").alias("log_rows"))


def count_flag_mismatch(log: DataFrame) -> DataFrame:
    """Log rows whose stored label count differs from the pieces of their label string."""
    pieces = F.size(label_pieces()).cast("int")
    return (log.select("id", "pii_detected", "pii_count", pieces.alias("piece_count"))
               .filter(~F.col("pii_count").eqNullSafe(F.col("piece_count"))))


def stored_label_drift(log: DataFrame) -> DataFrame:
    """Log rows whose stored labels or decision differ from what the current rules give."""
    labels = scan_labels("original_input")
    current = log.select("id", F.col("pii_detected").alias("stored_labels"),
                         F.col("action").alias("stored_action"), labels.alias("_l"))
    current = current.select(
        "id", "stored_labels", label_string("_l").alias("current_labels"), "stored_action",
        F.when(F.size("_l") > 0, F.lit("BLOCKED")).otherwise(F.lit("CLEARED")).alias("current_action"))
    differs = (~F.col("stored_labels").eqNullSafe(F.col("current_labels"))
               | F.col("stored_labels").isNull()
               | ~F.col("stored_action").eqNullSafe(F.col("current_action")))
    return current.filter(differs).select("id", "stored_labels", "current_labels",
                                          "stored_action", "current_action")


def rescreened(log: DataFrame) -> DataFrame:
    """The log with the labels, label count and decision that the current rules give.

    What happened at the time stays: tokens, cost and reply.  A row without a prompt keeps its verdict.
    """
    scanned = log.withColumn("_labels", scan_labels("original_input"))
    now = {"pii_detected": label_string("_labels"), "pii_count": F.size("_labels"),
           "action": F.when(F.size("_labels") > 0, F.lit("BLOCKED")).otherwise(F.lit("CLEARED"))}
    return scanned.select(*[F.when(F.col("_labels").isNotNull(), now[c]).otherwise(F.col(c)).alias(c)
                            if c in now else c for c in log.columns])


def use_case_block_rate(log: DataFrame) -> DataFrame:
    """Per use case (null its own group): rows, blocked rows and the block rate."""
    per = log.groupBy("use_case").agg(F.count(F.lit(1)).alias("total"),
                                      F.count_if(F.col("action") == "BLOCKED").alias("blocked"))
    return (per.withColumn("block_rate_pct", ratio_half_up("blocked", "total", 2, 100))
               .orderBy(F.col("block_rate_pct").desc(), F.col("use_case").asc_nulls_first()))


def approx_distinct_users_daily(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day of arrival: all request rows and an estimate of distinct callers.

    HyperLogLog++ sketches merge map-side, so the day with the most traffic is never one
    task's whole input; ``rsd`` is the relative standard deviation of the estimate."""
    per = requests.groupBy(F.to_date("received_at").alias("event_date")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("user_code", rsd).alias("_u"))
    return per.select("event_date", "requests", F.col("_u").cast("double").alias("approx_users"))


def rule_hit_counts(screened: DataFrame) -> DataFrame:
    """Per rule label (all seven, zero included): requests it fires on and their share.

    ``screened`` has one row per request with its ``labels`` array; null arrays don't count.  One
    aggregate counts all labels, so the texts are read and matched once."""
    counts = screened.agg(F.count("labels").alias("n"), *(
        F.count_if(F.array_contains("labels", label)).alias(f"hits_{i}") for i, label in enumerate(LABELS)))
    return (counts.select("n", F.inline(F.array(*(
                F.struct(F.lit(label).alias("label"), F.col(f"hits_{i}").alias("requests"))
                for i, label in enumerate(LABELS)))))
            .select("label", "requests", ratio_half_up("requests", "n", 2, 100).alias("share_pct")))


def label_combinations(screened: DataFrame) -> DataFrame:
    """Requests per exact label combination (rule order), 'none' for clean prompts."""
    return (screened.groupBy(label_string("labels").alias("label_set"))
                    .agg(F.count(F.lit(1)).alias("requests"))
                    .orderBy(F.col("requests").desc(), "label_set"))


def blocked_departments(screened: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` department texts with the most blocked requests, with totals and rate."""
    per = screened.groupBy("department").agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(F.size("labels") > 0).alias("blocked_count"))
    return (per.select("department", "total_requests", "blocked_count",
                       ratio_half_up("blocked_count", "total_requests", 2, 100).alias("block_rate_pct"))
               .orderBy(F.col("blocked_count").desc(), F.col("department").asc())
               .limit(k))


def daily_gate_summary(log_rows: DataFrame) -> DataFrame:
    """Per day of the log stamp: requests, blocked, cleared, tokens and exact spend."""
    per = log_rows.groupBy(F.to_date("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("action") == "BLOCKED").alias("blocked"),
        F.count_if(F.col("action") == "CLEARED").alias("cleared"),
        F.sum("total_tokens").cast("long").alias("total_tokens"),
        F.sum("cost_usd").cast("decimal(28,6)").alias("total_cost"))
    return per.orderBy("event_date")


def cost_by_use_case(log: DataFrame) -> DataFrame:
    """Per use case of the typed log (null its own group): requests, tokens, exact spend to
    4 places and the block rate, highest spend first."""
    per = log.groupBy("use_case").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.coalesce("input_tokens", F.lit(0)) + F.coalesce("output_tokens", F.lit(0)))
         .cast("long").alias("total_tokens"),
        F.sum(F.coalesce("cost_usd", F.lit(0).cast("decimal(18,6)"))).alias("_cost"),
        F.count_if(F.col("action") == "BLOCKED").alias("blocked"))
    return (per.orderBy(F.col("_cost").desc(), F.col("use_case").asc_nulls_first())
               .select("use_case", "requests", "total_tokens",
                       F.round("_cost", 4).cast("double").alias("total_cost"),
                       ratio_half_up("blocked", "requests", 2, 100).alias("block_rate_pct")))


def reply_gaps_daily(log_rows: DataFrame) -> DataFrame:
    """Per day of the log stamp: cleared requests, those logged without a model reply, and
    their share, to watch the model service."""
    from tollgate.operators.gate import NOT_SENT_REPLY
    cleared = log_rows.filter(F.col("action") == "CLEARED")
    per = cleared.groupBy(F.to_date("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("cleared"),
        F.count_if(F.col("ai_response") == NOT_SENT_REPLY).alias("without_reply"))
    return (per.withColumn("gap_pct", ratio_half_up("without_reply", "cleared", 2, 100))
               .orderBy("event_date"))


def label_drift_summary(drift: DataFrame) -> DataFrame:
    """How many log rows move from each stored verdict to each current one (rows from
    ``stored_label_drift``), most rows first: the size of a rules change."""
    return (drift.groupBy("stored_labels", "current_labels", "stored_action", "current_action")
                 .agg(F.count(F.lit(1)).alias("log_rows"))
                 .orderBy(F.col("log_rows").desc(), F.col("stored_labels").asc_nulls_first(),
                          "current_labels", "stored_action", "current_action"))
