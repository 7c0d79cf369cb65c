"""Tables that jobs write, stored write-once: nothing is ever overwritten or removed.

* ``BatchSink``: a folder of batches.  Batch ``b`` is written to a new attempt folder and
  committed by a new marker file naming that folder; a batch that is already committed is not
  written again.  A stream replaying a batch after a restart therefore neither repeats nor
  loses it, and a crashed attempt is simply never committed.
* ``Versions``: whole versions of a dataset, each in its own folder, published by a marker
  inside the folder; the current version is the newest published one.
* ``RequestLog``: the append-only request log, a ``BatchSink`` optionally on top of an older,
  read-only log; new ids continue after the largest id of both.
* ``StarStore``: the four star tables as ``Versions``.  A version is written in full, checked,
  and only then published, so a failed or rejected load leaves the previous star current.  A
  version can hold days of events that an earlier one wrote.
"""

from __future__ import annotations

import time
import uuid
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from tollgate.sources.schemas import REQUEST_LOG, STAR_SCHEMAS, STAR_TABLES


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def create_marker(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file that must not exist yet; False if it already does."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        return False
    try:
        out = fs.create(hpath, False)
    except Py4JJavaError:
        if fs.exists(hpath):  # created meanwhile by another attempt
            return False
        raise
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


class BatchSink:
    """Write-once batches under ``root``; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _marker(self, batch_id: str) -> str:
        return f"{self.root}/_commit-{batch_id}"

    def committed(self, batch_id: str) -> str | None:
        """The folder holding committed batch ``batch_id``, or None."""
        name = read_text(self.spark, self._marker(batch_id))
        return f"{self.root}/{name}" if name else None

    def write(self, df: DataFrame, batch_id: str) -> str:
        """Write ``df`` as batch ``batch_id`` unless that batch is committed; return its folder."""
        done = self.committed(batch_id)
        if done:
            return done
        name = f"batch-{batch_id}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(f"{self.root}/{name}")
        create_marker(self.spark, self._marker(batch_id), name)
        return self.committed(batch_id)

    def batch_ids(self) -> list[str]:
        return sorted(n.removeprefix("_commit-") for n in list_names(self.spark, self.root)
                      if n.startswith("_commit-"))

    def paths(self) -> list[str]:
        return [self.committed(b) for b in self.batch_ids()]

    def read(self, schema: StructType) -> DataFrame:
        """All committed batches (empty with ``schema`` when there are none)."""
        paths = self.paths()
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


class Versions:
    """Whole versions under ``root``: ``<root>/v=<version>/`` published by a marker inside."""

    MARKER = "_PUBLISHED"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_version(self) -> str:
        # Sortable by time of creation; the suffix keeps concurrent versions apart.
        return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"

    def path(self, version: str) -> str:
        return f"{self.root}/v={version}"

    def publish(self, version: str) -> None:
        """Make a complete version current; an error if its marker can't be written."""
        if not create_marker(self.spark, f"{self.path(version)}/{self.MARKER}", version):
            raise FileExistsError(f"version {version} is already published")

    def current(self) -> str | None:
        published = [n.removeprefix("v=") for n in list_names(self.spark, self.root)
                     if n.startswith("v=") and path_exists(self.spark, f"{self.root}/{n}/{self.MARKER}")]
        return max(published) if published else None


_APPENDED = StructType([*REQUEST_LOG.fields, StructField("request_id", LongType(), True),
                        StructField("received_at", TimestampNTZType(), True)])


class RequestLog:
    """An append-only request log at ``path``, optionally on top of an older log."""

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = base
        self.sink = BatchSink(spark, self.path)

    def appended(self) -> DataFrame:
        """The rows this log received, with request_id (empty before the first append)."""
        return self.sink.read(_APPENDED)

    def read(self) -> DataFrame:
        """The whole log: the older log's rows, then the appended ones (request_id dropped)."""
        mine = self.appended().select(*REQUEST_LOG.fieldNames())
        return mine if self.base is None else self.base.select(*REQUEST_LOG.fieldNames()).unionByName(mine)

    def last_id(self) -> int:
        """The largest id in the log, 0 when it is empty (a one-row aggregate)."""
        top = self.read().select(F.max("id")).first()[0]
        return int(top or 0)

    def last_id_before(self, batch_id: str, otherwise: int) -> int:
        """The largest id of the newest batch before ``batch_id`` that has rows."""
        for earlier in reversed([b for b in self.sink.batch_ids() if b < batch_id]):
            top = self.spark.read.schema(_APPENDED).parquet(self.sink.committed(earlier)).agg(F.max("id"))
            if (last := top.first()[0]) is not None:
                return int(last)
        return otherwise

    def append(self, rows: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Append rows in log form plus ``request_id`` and ``received_at`` as one batch and return it as
        written.  A batch id that is already committed is not written again, so a retried
        stream batch never logs a row twice; without an id every call appends anew."""
        path = self.sink.write(rows.select(*_APPENDED.fieldNames()), batch_id or new_batch_id())
        return self.spark.read.schema(_APPENDED).parquet(path)


def new_batch_id() -> str:
    """A batch id that sorts after earlier ones (time) and is unique (random suffix)."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


_KEPT_DAYS = "event_date string, version string"


class StarStore:
    """Versioned star tables under ``root``; ``publish`` makes all four current together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.versions = Versions(spark, root)

    def current_version(self) -> str | None:
        return self.versions.current()

    def stage(self, tables: dict[str, DataFrame], partition_fact_by_day: bool = True,
              kept_days: dict[str, str] | None = None) -> str:
        """Write a complete new version, parents first, and return its name (not published).

        ``kept_days`` are days of events that stay as an earlier version wrote them: ``event_days`` of
        that version, without the days in ``tables``.
        """
        version = self.versions.new_version()
        if kept_days:
            kept = self.spark.createDataFrame(sorted(kept_days.items()), _KEPT_DAYS)
            kept.coalesce(1).write.mode("errorifexists").parquet(f"{self.versions.path(version)}/kept_days")
        for name in STAR_TABLES:
            df = tables[name].select(*STAR_SCHEMAS[name].fieldNames())
            writer = df.write.mode("errorifexists")
            if name == "audit_events" and partition_fact_by_day:
                # Rebalance on the day so that each task writes one or two day folders with
                # files of the advisory size, instead of every task writing every day.
                df = (df.withColumn("event_date", F.to_date("event_timestamp"))
                        .hint("rebalance", "event_date"))
                writer = df.write.mode("errorifexists").partitionBy("event_date")
            writer.parquet(self.table_path(version, name))
        return version

    def publish(self, version: str) -> None:
        self.versions.publish(version)

    def table_path(self, version: str, name: str) -> str:
        return f"{self.versions.path(version)}/{name}"

    def event_days(self, version: str) -> dict[str, str]:
        """The version that wrote the events of each day which ``version`` holds."""
        kept = f"{self.versions.path(version)}/kept_days"
        days = ({r.event_date: r.version for r in self.spark.read.schema(_KEPT_DAYS).parquet(kept).collect()}
                if path_exists(self.spark, kept) else {})
        written = list_names(self.spark, self.table_path(version, "audit_events"))
        return days | {n.removeprefix("event_date="): version for n in written if n.startswith("event_date=")}

    def events(self, version: str, days: Iterable[str]) -> DataFrame:
        """The events of the given days; only their folders are read."""
        writers = defaultdict(list)
        held = self.event_days(version)
        for day in days:
            if day in held:
                writers[held[day]].append(day)
        schema = STAR_SCHEMAS["audit_events"]
        found = [self.spark.createDataFrame([], schema)]
        for writer, its_days in sorted(writers.items()):
            root = self.table_path(writer, "audit_events")
            found.append(self.spark.read.schema(schema).option("basePath", root)
                         .parquet(*(f"{root}/event_date={day}" for day in sorted(its_days)))
                         .select(*schema.fieldNames()))
        return reduce(DataFrame.unionByName, found)

    def report_path(self, version: str, name: str) -> str:
        return f"{self.versions.path(version)}/reports/{name}"

    def read_report(self, name: str, version: str | None = None) -> DataFrame:
        """A report as it was published with the star."""
        return self.spark.read.parquet(self.report_path(version or self.current_version(), name))

    def read(self, version: str | None = None) -> dict[str, DataFrame]:
        version = version or self.current_version()
        if version is None:
            raise FileNotFoundError(f"no published star under {self.root}")
        out = {}
        for name in STAR_TABLES:
            if name == "audit_events" and path_exists(self.spark, f"{self.versions.path(version)}/kept_days"):
                out[name] = self.events(version, self.event_days(version))
                continue
            df = self.spark.read.parquet(self.table_path(version, name))
            out[name] = df.select(*[F.col(f.name).cast(f.dataType) for f in STAR_SCHEMAS[name].fields])
        return out
