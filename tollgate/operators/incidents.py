"""Incidents: log rows that share personal data, directly or through other rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.functions.rules import RULES, Rule, found_texts
from tollgate.operators.components import connected_components

_NAMES_SOMEBODY = r"(?U)[\d@]"        # a bare phrase such as 'routing number' names nobody


def exposed_values(log: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(id, value): the digest of each different text that a rule matches in the prompt of a log row.

    Texts with neither a digit nor '@' are left out.
    """
    found = F.array_distinct(F.flatten(F.array(*[found_texts("original_input", rule) for rule in rules])))
    named = F.filter(found, lambda text: text.rlike(_NAMES_SOMEBODY))
    return log.select("id", F.explode(F.transform(named, lambda text: F.sha2(text.cast("binary"), 256))).alias("value"))


def first_rows(values: DataFrame) -> DataFrame:
    """(value, first): the smallest id of the log rows that hold each value."""
    return values.groupBy("value").agg(F.min("id").alias("first"))


def incident_members(values: DataFrame) -> DataFrame:
    """(id, incident_id) for each log row with a value; an incident is named by its smallest id.

    Each row is linked to the first row of each of its values, not to all rows that share one, so a value
    that everybody pastes makes one link a row.
    """
    links = values.join(first_rows(values), "value").where("id <> first").select(
        F.col("id").alias("a"), F.col("first").alias("b"))
    return (values.select("id").distinct().join(connected_components(links), "id", "left")
            .select("id", F.coalesce("component", "id").alias("incident_id")))


def incidents(log: DataFrame, values: DataFrame, members: DataFrame) -> DataFrame:
    """One row per incident: its log rows, different values and callers, and its time span."""
    # All rows with a value are in one incident, so the first one tells where the value belongs.
    exposed = (first_rows(values).join(members, F.col("first") == F.col("id"))
               .groupBy("incident_id").agg(F.count(F.lit(1)).alias("exposed_values")))
    per_caller = (log.select("id", "user_id", "timestamp").join(members, "id").groupBy("incident_id", "user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last")))
    spans = per_caller.groupBy("incident_id").agg(
        F.sum("rows").alias("log_rows"), F.count("user_id").alias("callers"),
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
    return spans.join(exposed, "incident_id").select(
        "incident_id", "log_rows", "exposed_values", "callers", "first_seen", "last_seen")
