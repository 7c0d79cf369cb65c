"""Web archives: write pages as WARC records and read records back from any byte range.

Writing is plain DataFrame work: a record is a string, and the blank lines that end it are the
line separator of Spark's text writer.  Payloads that repeat are stored once; the other records
of the same payload are revisits that refer to it.

Reading splits the files into byte ranges.  Each task looks for the version line that opens a
record and emits the offset of that candidate together with the offset of its successor, which
follows from its content length.  A payload can hold the same line, even a whole archive, so a
candidate proves nothing: only those reachable from the start of the file are records.  Pointer
jumping finds them in a logarithmic number of steps.  Only offsets are grouped by file, never
payloads.  A file that is cut off or damaged gives the records before the damage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.joins import salted_join
from tollgate.session import fresh_dir

MAGIC = b"WARC/1.1\r\n"
HEADER_END = b"\r\n\r\n"
RECORD_END = "\r\n\r\n"
RANGE_BYTES = 8 << 20
AHEAD_BYTES = 64 << 10           # read past a range for headers that begin in it; more if needed
BATCH_BYTES = 16 << 20           # payloads read before a batch is handed on
REVISIT_BYTES = 1000             # shorter payloads are always stored

RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, "
           "payload_digest string, payload_bytes long, payload binary")

_LENGTH = re.compile(rb"(?i)(?<=\r\n)[ \t]*content-length[ \t]*:([^\r\n]*)(?=\r\n)")


def _revisits(payloads: DataFrame, least_bytes: int) -> DataFrame:
    """(id, refers_to) of each payload that another record with a larger id holds as well."""
    narrow = (payloads.where(F.octet_length("payload") >= least_bytes)
                      .select("id", F.sha1(F.col("payload").cast("binary")).alias("digest")))
    stored = (narrow.groupBy("digest")
                    .agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").drop("n"))
    return (salted_join(narrow, stored, ["digest"], "id")
            .where("id <> refers_to").select("id", "refers_to"))


def _field(name: str, value: Column) -> Column:
    """One header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", least_revisit_bytes: int = REVISIT_BYTES,
                   records_per_file: int = 20_000) -> None:
    """Write one record per page into new WARC files in ``folder``.

    ``id_col`` is unique and names the record.  A null payload is stored as an empty one, a null
    address is left out, and white space in an address is written as %20.  Of equal payloads of
    at least ``least_revisit_bytes`` the record with the largest id stores the text.
    """
    spark = pages.sparkSession
    records = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                           F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    # Written first, so that Spark knows the size of this narrow table when it joins it to the
    # pages: a small one is broadcast, a large one is shuffled.
    revisits = fresh_dir(spark, "warc-revisits")
    _revisits(records, least_revisit_bytes).write.parquet(revisits)
    records = records.join(spark.read.parquet(revisits), "id", "left")
    name = lambda id_: F.concat(F.lit("<urn:page:"), id_.cast("string"), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                          "Content-Length: "),
                    F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"))
    stored = F.col("refers_to").isNull()
    body = F.concat(http, F.when(stored, F.col("payload")).otherwise(""))
    record = F.concat(
        F.lit(MAGIC.decode()),
        _field("WARC-Type", F.when(stored, "response").otherwise("revisit")),
        _field("WARC-Record-ID", name(F.col("id"))),
        _field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Target-URI", F.regexp_replace("url", r"[\s\p{Cntrl}]", "%20")),
        _field("WARC-Refers-To", name(F.col("refers_to"))),
        _field("WARC-Payload-Digest",
               F.concat(F.lit("sha1:"), F.sha1(F.col("payload").cast("binary")))),
        _field("Content-Type", F.lit("application/http;msgtype=response")),
        _field("Content-Length", F.octet_length("body").cast("string")),
        F.lit("\r\n"), F.col("body"))
    (records.withColumn("body", body).select(record.alias("value"))
            .write.option("lineSep", RECORD_END).option("maxRecordsPerFile", records_per_file)
            .text(folder))


def _open(path: str):
    """A random-access file in any store that Arrow reads (file, hdfs, s3, gs)."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    store, inner = fs.FileSystem.from_uri(path)
    return store.open_input_file(inner)


def _fields(header: bytes) -> dict[str, str]:
    """Header lines by lower-case name."""
    lines = (line.partition(":") for line in header.decode("utf-8", "replace").split("\r\n"))
    return {key.strip().lower(): value.strip() for key, colon, value in lines if colon}


def _candidates(ranges: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Offsets of possible records in each byte range, with that of the record after it."""
    for batch in ranges:
        for path, start in zip(batch["path"], batch["start"]):
            with _open(path) as file:
                file.seek(start)
                data = file.read(RANGE_BYTES + AHEAD_BYTES)
                # A header can have any length, so the last one may end much later.
                last = data.rfind(MAGIC, 0, RANGE_BYTES + len(MAGIC) - 1)
                searched = last
                while last >= 0 and data.find(HEADER_END, searched) < 0:
                    searched = max(last, len(data) - len(HEADER_END) + 1)
                    more = file.read(len(data))
                    if not more:
                        break
                    data += more
            found, at, end, length_at, length = [], data.find(MAGIC), -1, -1, b""
            while 0 <= at <= last:
                if end < at:
                    end = data.find(HEADER_END, at)
                    if end < 0:
                        break
                    # Version lines without a blank line between them share the end, and this field.
                    for field in _LENGTH.finditer(data, at, end + 2):
                        length_at, length = field.start(), field[1].strip()
                if at < length_at and length.isdigit():
                    body = start + end + len(HEADER_END)
                    found.append((path, start + at, body, body + int(length) + len(RECORD_END)))
                at = data.find(MAGIC, at + 1)
            yield pd.DataFrame(found, columns=["path", "offset", "body", "successor"])


def reachable(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Which candidates, in the order of their offsets, a chain from offset 0 reaches."""
    n = len(offsets)
    jump = np.append(np.searchsorted(offsets, successors), n)    # n: no such candidate
    found = np.append(offsets, -1)[jump[:n]] == successors
    jump[:n][~found] = n
    reached = np.append(offsets == 0, False)
    while (jump[:n] < n).any():
        reached[jump[reached]] = True
        jump = jump[jump]
    return reached[:n]


def _chain(candidates: pd.DataFrame) -> pd.DataFrame:
    rows = candidates.sort_values("offset")
    return rows[reachable(rows["offset"].to_numpy(), rows["successor"].to_numpy())]


def _records(kept: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Read and parse the records at verified offsets."""
    for batch in kept:
        out, held = [], 0
        for path, rows in batch.sort_values(["path", "offset"]).groupby("path"):
            with _open(path) as file:
                for offset, body, successor in zip(rows["offset"], rows["body"], rows["successor"]):
                    file.seek(offset)
                    data = file.read(successor - offset - len(RECORD_END))
                    warc = _fields(data[:body - offset])
                    http, _, payload = data[body - offset:].partition(b"\r\n\r\n")
                    stored = warc.get("warc-type") != "revisit"
                    length = len(payload) if stored else int(_fields(http)["content-length"])
                    out.append((warc.get("warc-record-id"), warc.get("warc-type"),
                                warc.get("warc-target-uri"), warc.get("warc-refers-to"),
                                warc.get("warc-payload-digest"), length,
                                payload if stored else None))
                    held += len(data)
                    if held >= BATCH_BYTES:
                        yield pd.DataFrame(out, columns=_COLUMNS)
                        out, held = [], 0
        yield pd.DataFrame(out, columns=_COLUMNS)


_COLUMNS = [field.split()[0] for field in RECORDS.split(", ")]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the uncompressed WARC files in ``folder``, in no particular order.

    ``payload_digest`` is as the header has it, with its algorithm.  A revisit has no payload of
    its own; its ``payload_bytes`` are those of the page it stands for.
    """
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = spark.read.format("binaryFile").load(folder).where("length > 0")
    # The number of tasks is given, because these rows are few and small but their work isn't.
    ranges = files.select("path", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(RANGE_BYTES).cast("long")
    )).alias("start")).repartition(tasks, "path", "start")
    offsets = "path string, offset long, body long, successor long"
    kept = ranges.mapInPandas(_candidates, offsets).groupBy("path").applyInPandas(_chain, offsets)
    spread = kept.repartition(tasks, F.col("path"), F.expr(f"offset div {RANGE_BYTES // 8}"))
    return spread.mapInPandas(_records, RECORDS)
