"""Personal data found in a log: what was pasted, how often and by how many callers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.functions.rules import RULES, Rule, found_texts, redact
from tollgate.operators.star import REDACTED


def redacted_log(log: DataFrame, columns: tuple[str, ...] = ("original_input", "ai_response")) -> DataFrame:
    """The log with '[REDACTED]' in place of the personal data in its texts."""
    return log.withColumns({c: redact(c, REDACTED) for c in columns})


def _values(text: str, rule: Rule) -> Column:
    """The label and the digest of each different text that ``rule`` matches."""
    return F.transform(F.array_distinct(found_texts(text, rule)), lambda found: F.struct(
        F.lit(rule.label).alias("pii_type"), F.sha2(found.cast("binary"), 256).alias("value_sha256")))


def exposures(log: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per label and matched text, which is shown as its SHA-256 digest only.

    Rows are counted per value and caller first and then per value, so a value that everybody
    pastes is spread over many tasks.
    """
    values = F.flatten(F.array(*[_values("original_input", rule) for rule in rules]))
    found = log.select("user_id", "timestamp", F.inline(values))
    per_caller = found.groupBy("pii_type", "value_sha256", "user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    return per_caller.groupBy("pii_type", "value_sha256").agg(
        F.sum("rows").alias("log_rows"), F.count("user_id").alias("callers"),
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
