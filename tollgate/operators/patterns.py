"""Prompt patterns: prompts that are alike but for personal data, numbers and spacing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.functions.money import ratio_half_up
from tollgate.functions.rules import redact
from tollgate.operators.gate import BLOCKED
from tollgate.operators.star import REDACTED


def pattern(text: Column | str) -> Column:
    """``text`` with personal data blacked out, each number as '#' and white space squeezed."""
    numberless = F.regexp_replace(redact(text, REDACTED), "[0-9]+", "#")
    return F.trim(F.regexp_replace(numberless, "[ \t\r\n]+", " "))


def recurring_patterns(log: DataFrame, at_least: int = 2) -> DataFrame:
    """Patterns that ``at_least`` log rows have, with their callers, block rate and exact cost.

    Most prompts are unlike all others, so rows are counted by the digest of their pattern, and only
    for digests that recur is the pattern made again, from the first log row.
    """
    rows = log.select(F.sha2(pattern("original_input").cast("binary"), 256).alias("digest"), "id", "user_id",
                      (F.col("action") == BLOCKED).cast("long").alias("blocked"),
                      F.coalesce("cost_usd", F.lit(0)).alias("cost"))
    per_caller = rows.where(F.col("digest").isNotNull()).groupBy("digest", "user_id").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("rows"), F.sum("blocked").alias("blocked"),
        F.sum("cost").alias("cost"))
    recurring = per_caller.groupBy("digest").agg(
        F.min("id").alias("id"), F.sum("rows").alias("log_rows"), F.count("user_id").alias("callers"),
        F.sum("blocked").alias("blocked_count"), F.sum("cost").cast("decimal(28,6)").alias("total_cost"),
    ).where(F.col("log_rows") >= at_least)
    return log.select("id", "original_input").join(recurring, "id").select(
        pattern("original_input").alias("pattern"), "log_rows", "callers", "blocked_count",
        ratio_half_up("blocked_count", "log_rows", 2, 100).alias("block_rate_pct"), "total_cost")
