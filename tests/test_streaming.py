"""Streams give the batch result over the whole stream and survive a restart."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from tollgate.sources.store import RequestLog
from tollgate.streaming import screen


def arrival_folder(src, dst, table, parts, order_by):
    """A folder where ``table`` arrives as ``parts`` files in ``order_by`` order; the other
    tables are linked from ``src``.  Returns a function that lands files up to a count."""
    os.makedirs(f"{dst}/{table}.parquet", exist_ok=True)
    for name in os.listdir(src):
        if name != f"{table}.parquet" and not os.path.exists(f"{dst}/{name}"):
            os.symlink(f"{src}/{name}", f"{dst}/{name}")
    data = pq.read_table(f"{src}/{table}.parquet").sort_by(order_by)
    size = -(-data.num_rows // parts)

    def land(upto):
        for i in range(upto):
            path = f"{dst}/{table}.parquet/part-{i:04d}.parquet"
            if not os.path.exists(path):
                pq.write_table(data.slice(i * size, size), path)
    return land


def test_stream_ids_continue_after_any_batch_number(spark, scratch):
    log = RequestLog(spark, f"{scratch}/log")
    late = f"{9_000_000:012d}"
    assert log.last_id_before(late, 5) == 5
    rows = spark.createDataFrame([], log.appended().schema)
    log.append(rows.unionByName(spark.createDataFrame([(77,)], "id long"), allowMissingColumns=True), late)
    log.append(rows, f"{9_000_001:012d}")
    assert log.last_id_before(f"{9_000_002:012d}", 5) == 77
