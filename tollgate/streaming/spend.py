"""Live spend: each department's requests, blocks and cost by day, from two streams.

Prompts and usage records arrive on their own, in any order, and more than once.  The state of a request
holds its different copies and usage records, without any text, each with the micro-batch it came in.  So
what the request adds to its day is known as of now and as of before the micro-batch.  When this changes,
the change is passed on: the old part is taken off and the new one added.  Each micro-batch commits the sum
of its changes once, so the totals are the sum of all committed changes.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from tollgate.functions.money import MICROS_PER_USD, to_micros, token_cost
from tollgate.functions.rules import scan_labels
from tollgate.operators.gate import BLOCKED, CLEARED
from tollgate.sources.store import BatchSink
from tollgate.streaming.sources import computed, stream_table

CHANGES = StructType([StructField("department", StringType()), StructField("event_date", DateType()),
                      StructField("requests", LongType()), StructField("blocked_count", LongType()),
                      StructField("cost_micros", LongType())])
_SUMS = ("requests", "blocked_count", "cost_micros")
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def arrivals(requests: DataFrame, usage: DataFrame, price_in: int | float = 3,
             price_out: int | float = 15) -> DataFrame:
    """(request_id, copy, record): both streams as one, without any text; one of the two structs is null.

    The first copy and the last record by the order of their fields are those that count.  ``action`` is ''
    for a request without a prompt; the tie-break puts it first among copies received at the same time."""
    arrived = F.current_timestamp().alias("arrived")         # in a stream, the time of the micro-batch
    labels = F.size(scan_labels("message"))
    copies = requests.select("request_id", F.struct(
        F.col("received_at").alias("at"),
        F.concat_ws(" ", F.coalesce(F.md5("message"), F.lit("")), "user_code", "department", "use_case").alias("tie"),
        "department", F.to_date("received_at").alias("event_date"),
        F.when(F.col("message").isNull(), "").when(labels > 0, BLOCKED).otherwise(CLEARED).alias("action"),
        arrived).alias("copy"))
    tokens = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("output_tokens", "input_tokens")}
    cost = to_micros(token_cost("input_tokens", "output_tokens", price_in, price_out)).cast("long")
    records = usage.withColumns(tokens).select("request_id", F.struct(
        F.col("recorded_at").alias("at"), *tokens, cost.alias("cost_micros"), arrived).alias("record"))
    return copies.unionByName(records, allowMissingColumns=True)


def _part(copies: Column, records: Column) -> Column:
    """What a request adds to the totals: department, day, requests, blocked requests and cost."""
    copy, record = F.array_min(copies), F.array_max(records)
    cleared = copy["action"] == CLEARED
    return F.when(copy["action"] != "", F.struct(
        copy["department"].alias("department"), copy["event_date"].alias("event_date"),
        F.lit(1).cast("long").alias("requests"), F.when(cleared, 0).otherwise(1).cast("long").alias("blocked_count"),
        F.when(cleared, F.coalesce(record["cost_micros"], F.lit(0))).otherwise(0).cast("long").alias("cost_micros")))


def changes(arrived: DataFrame) -> DataFrame:
    """How the rows of each micro-batch change what their requests add to the totals."""
    earlier = lambda rows: F.filter(rows, lambda row: row["arrived"] != F.current_timestamp())
    parts = (arrived.groupBy("request_id")
             .agg(F.collect_set("copy").alias("copies"), F.collect_set("record").alias("records"))
             .select(_part(earlier(F.col("copies")), earlier(F.col("records"))).alias("before"),
                     _part(F.col("copies"), F.col("records")).alias("after"))
             .where(~F.col("before").eqNullSafe(F.col("after"))))
    taken_off = F.when(F.col("before").isNotNull(), F.struct(
        "before.department", "before.event_date", *((-F.col(f"before.{c}")).alias(c) for c in _SUMS)))
    return (parts.select(F.explode(F.array(taken_off, "after")).alias("change"))
                 .where(F.col("change").isNotNull()).select("change.*"))


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started meanwhile keep their state on disk, as there is a row for every request ever seen."""
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ON_DISK)
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, before)


def start_spend_stream(requests: DataFrame, usage: DataFrame, totals_root: str, checkpoint: str,
                       available_now: bool = True):
    """Start following streaming ``requests`` and ``usage``; changes are kept under ``totals_root``."""
    sink = BatchSink(requests.sparkSession, totals_root)

    def commit(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("department", "event_date").agg(*(F.sum(c).alias(c) for c in _SUMS))
        with computed(sums):
            sink.write(sums, f"{batch_id:012d}")

    writer = (changes(arrivals(requests, usage)).writeStream.outputMode("update").foreachBatch(commit)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    with _state_on_disk(requests.sparkSession):
        return writer.start()


def live_spend(spark: SparkSession, totals_root: str) -> DataFrame:
    """The totals as of the last committed batch."""
    totals = (BatchSink(spark, totals_root).read(CHANGES).groupBy("department", "event_date")
              .agg(*(F.sum(c).alias(c) for c in _SUMS)).where("requests > 0"))
    cost = (F.col("cost_micros").cast("decimal(28,0)") / F.lit(MICROS_PER_USD)).cast("decimal(28,6)")
    return totals.select("department", "event_date", "requests", "blocked_count", cost.alias("total_cost"))


def run_spend_stream(spark: SparkSession, folder: str, totals_root: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all prompts and usage records that ``folder`` holds by now; return the totals."""
    requests, usage = (stream_table(spark, folder, name, max_files_per_trigger=max_files_per_trigger)
                       for name in ("prompt_requests", "usage_records"))
    start_spend_stream(requests, usage, totals_root, checkpoint).awaitTermination()
    return live_spend(spark, totals_root)
