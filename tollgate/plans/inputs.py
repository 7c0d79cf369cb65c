"""Bindings from a folder of tables to the inputs the operators take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.money import to_money
from tollgate.functions.times import parse_local_time
from tollgate.sources import tables

FEEDS = ("department_feed", "staff_feed", "audit_feed", "pii_match_feed")
FEED_TO_STAR = {"department_feed": "departments", "staff_feed": "users",
                "audit_feed": "audit_events", "pii_match_feed": "pii_events"}


def raw_feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four exported star feeds as stored."""
    return {name: tables.read_table(spark, folder, name) for name in FEEDS}


def typed_events(audit: DataFrame) -> DataFrame:
    """Audit feed rows with star types: zoneless timestamp and decimal(18,6) cost."""
    return audit.select(
        "event_id", parse_local_time("event_timestamp").alias("event_timestamp"),
        "user_id", "department_id", "pii_detected", "routing_decision",
        "prompt_tokens", "response_tokens", to_money("cost_usd").alias("cost_usd"))


def feed_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The star as the feeds give it, typed, rows as given (repeats and dirt included)."""
    feeds = raw_feeds(spark, folder)
    return {
        "departments": feeds["department_feed"],
        "users": feeds["staff_feed"],
        "audit_events": typed_events(feeds["audit_feed"]),
        "pii_events": feeds["pii_match_feed"],
    }


def raw_events_since(audit: DataFrame, cutoff) -> DataFrame:
    """Audit rows that can be at or after ``cutoff``, selected on the stored text so that the
    filter reaches the Parquet scan (row groups wholly before the cutoff day are skipped).

    Both stored shapes start with 'YYYY-MM-DD', so comparing the text with the cutoff's day
    keeps every row at or after the cutoff (and a few earlier that day, which the exact
    filter on the parsed time then drops)."""
    return audit.filter(F.col("event_timestamp") >= F.lit(cutoff.strftime("%Y-%m-%d")))


def with_event_day(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", F.to_date("event_timestamp"))
