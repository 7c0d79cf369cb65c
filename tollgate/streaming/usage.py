"""Daily usage kept current while audit events stream in, late events included.

The day totals are streaming state (one row per day, so it stays small); no watermark is
set, so an event counts however late it arrives.  Each micro-batch emits the complete set of
day totals, committed under its batch id; the newest committed batch is the result, and a
replayed batch that is already committed is not written again.  Money is summed exactly as decimals and rounded when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.money import round_money
from tollgate.plans.inputs import typed_events
from tollgate.sources.store import BatchSink
from tollgate.streaming.sources import computed, stream_table


def day_totals(events: DataFrame) -> DataFrame:
    """Running totals per calendar day of typed events (streaming or not)."""
    return (events.groupBy(F.to_date("event_timestamp").alias("event_date"))
                  .agg(F.count(F.lit(1)).alias("total_requests"),
                       F.sum(F.col("prompt_tokens") + F.col("response_tokens")).alias("total_tokens"),
                       F.sum("cost_usd").alias("cost_exact")))


def start_daily_usage_stream(audit: DataFrame, result_path: str, checkpoint: str,
                             available_now: bool = True):
    """Start the stream over ``audit`` (a streaming audit feed) writing day totals."""
    totals = day_totals(typed_events(audit))

    sink = BatchSink(audit.sparkSession, result_path)

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        with computed(batch):
            sink.write(batch, f"{batch_id:012d}")

    writer = (totals.writeStream.outputMode("complete").foreachBatch(write_totals)
                    .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_totals(spark: SparkSession, result_path: str) -> DataFrame:
    """The day totals of the last committed batch, rounded for reporting."""
    paths = BatchSink(spark, result_path).paths()
    df = spark.read.parquet(paths[-1])
    return df.select("event_date", "total_requests",
                     F.col("total_tokens").cast("long").alias("total_tokens"),
                     round_money("cost_exact", 2).alias("total_cost"))


def run_daily_usage_stream(spark: SparkSession, folder: str, result_path: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available in ``folder``'s audit_feed, then return the day totals."""
    audit = stream_table(spark, folder, "audit_feed", max_files_per_trigger=max_files_per_trigger)
    start_daily_usage_stream(audit, result_path, checkpoint).awaitTermination()
    return latest_totals(spark, result_path)
