"""The screen as a stream: prompts are scanned, routed, priced and logged as they arrive.

Each micro-batch is screened like a batch of its own and committed to the request log under its batch
id.  A batch replayed after a restart finds itself committed and is not written again, so a restart from
the checkpoint neither loses nor repeats a row.  Ids continue after those of the batch before.

Copies of one request can arrive in different micro-batches and in any order.  The stream logs them all
and keeps no state about requests; ``logged_requests`` reads the log with the copy that was received first,
so an earlier copy takes the place of a later one as soon as it is logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import gate
from tollgate.sources.schemas import PROMPT_REQUESTS
from tollgate.sources.store import BatchSink, RequestLog, Versions
from tollgate.streaming.sources import computed, stream_table


def screen_stream(requests: DataFrame, usage: DataFrame, log: RequestLog, checkpoint: str,
                  quarantine_path: str, last_id: int = 0, price_in: int | float = 3,
                  price_out: int | float = 15, trigger_available_now: bool = True):
    """Start the streaming screen of ``requests`` (a streaming DataFrame) into ``log``.

    ``usage`` is a static table of recorded usage.  Returns the started query."""
    spark = requests.sparkSession
    # One usage record per request, reduced once per stream rather than once per batch;
    # a restarted stream reuses the published reduction.
    reduced = Versions(spark, checkpoint.rstrip("/") + "_usage")
    version = reduced.current()
    if version is None:
        version = reduced.new_version()
        gate.latest_usage(usage).write.mode("errorifexists").parquet(reduced.path(version))
        reduced.publish(version)
    latest = spark.read.parquet(reduced.path(version))
    quarantine = BatchSink(spark, quarantine_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        me = f"{batch_id:012d}"
        with computed(batch):
            quarantine.write(batch.filter(F.col("message").isNull())
                                  .withColumn("missing_field", F.lit("message")), me)
            rows = gate.screen_rows(batch, latest, log.last_id_before(me, last_id), price_in, price_out)
            log.append(rows, me)

    writer = requests.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def logged_requests(spark: SparkSession, log: RequestLog, quarantine_path: str) -> DataFrame:
    """What the stream has logged, with one row per request."""
    untexted = BatchSink(spark, quarantine_path).read(PROMPT_REQUESTS)
    return gate.first_logged(log.appended(), untexted).select("id", "request_id", *gate.LOG_COLUMNS[1:])


def run_screen_stream(spark: SparkSession, folder: str, log: RequestLog, checkpoint: str,
                      last_id: int, max_files_per_trigger: int | None = None) -> DataFrame:
    """Screen everything available in ``folder``'s prompt_requests, then stop; returns the
    rows the stream logged."""
    from tollgate.sources import tables

    requests = stream_table(spark, folder, "prompt_requests",
                            max_files_per_trigger=max_files_per_trigger)
    query = screen_stream(requests, tables.usage_records(spark, folder), log, checkpoint,
                          log.path + "_quarantine", last_id)
    query.awaitTermination()
    return logged_requests(spark, log, log.path + "_quarantine")
