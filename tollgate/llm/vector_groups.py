"""Link vectors of high cosine by iterative quantisation and Hamming tables.

A rotation of the principal components is learned so that the signs of a vector's components lose as
little as possible.  Each sign is a bit, and the bits of a code are cut into parts, one for each table.
Near vectors differ in few bits, so they agree in all bits of at least one part, and meet in that table.
The links of all vectors that meet are then decided by the original vectors.

The parts have so many bits that about BLOCK_ROWS vectors meet, however many there are.  The number of
tables follows from that and the wanted recall; further rotations give the bits.  Vectors that meet in
larger numbers are compared block by block, and only the number of links of each vector leaves a task,
never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.joins import salted_join
from tollgate.operators.components import connected_components
from tollgate.session import fresh_dir

MIN_COSINE = 0.9
RECALL = 0.98                    # of vectors that are only just near enough
FIT_ROWS = 20_000                # vectors from which the rotations are learned
ROUNDS = 50
BLOCK_ROWS = 1_000


def learn_rotation(sample: np.ndarray, seed: int) -> np.ndarray:
    """A matrix with a column for each bit: rotated principal components of centred rows.

    Starting at random, the rotation and the signs it gives are fitted to each other in turns.
    """
    spread, components = np.linalg.eigh(np.cov(sample, rowvar=False).reshape(2 * [sample.shape[1]]))
    components = components[:, spread > spread.max() * 1e-9]
    if not components.size:
        components = np.eye(sample.shape[1])
    projected = sample @ components
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=2 * [projected.shape[1]]))
    for _ in range(ROUNDS):
        left, _, right = np.linalg.svd(np.where(projected @ rotation > 0, 1.0, -1.0).T @ projected)
        rotation = (left @ right).T
    return components @ rotation


def _tables(rows: int, least: float) -> tuple[int, int]:
    """(bits of a part, number of tables) for so many vectors."""
    bits = max(0, math.ceil(math.log2(max(1, rows) / BLOCK_ROWS)))
    together = (1 - math.acos(least) / math.pi) ** bits
    return bits, 1 if together == 1 else math.ceil(math.log(1 - RECALL) / math.log(1 - together))


def _unit(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of length 1.  Shorter vectors are filled up with zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    rows /= np.abs(rows).max(axis=1, keepdims=True)        # no squares too large or too small
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def hamming_keys(vectors: DataFrame, rows: int, width: int, least: float):
    """A function of a column of vectors that gives the key of each table, learned from ``vectors``."""
    bits, tables = _tables(rows, least)
    sample = vectors.orderBy(F.xxhash64("id")).limit(FIT_ROWS).select("vector").toPandas()
    points = _unit(sample["vector"], width)
    centre = points.mean(axis=0)
    planes, seed = np.empty((width, 0)), 0
    while planes.shape[1] < bits * tables:
        planes = np.hstack([planes, learn_rotation(points - centre, seed)])
        seed += 1
    planes = planes[:, :bits * tables]
    middle = np.median((points - centre) @ planes, axis=0)      # as many vectors on either side
    powers = 1 << np.arange(bits)

    @F.pandas_udf("array<long>")
    def keys(batch: pd.Series) -> pd.Series:
        signs = (_unit(batch, width) - centre) @ planes > middle
        return pd.Series(list((signs.reshape(len(batch), tables, bits) * powers).sum(axis=2)))

    return keys


def connected(ids: np.ndarray, near: np.ndarray, other_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and each column of a matrix of links is connected with."""
    largest = np.iinfo(np.int64).max
    while True:
        over = np.minimum(ids, np.where(near, other_ids, largest).min(axis=1))
        other = np.minimum(other_ids, np.where(near.T, over, largest).min(axis=1))
        if (over == ids).all() and (other == other_ids).all():
            return ids, other_ids
        ids, other_ids = over, other


def _compare(width: int, least: float):
    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        table, _, low, high = key
        sides = [rows[rows["block"] == block] for block in (low, high)]
        (a, b), (x, y) = sides, (_unit(side["vector"], width) for side in sides)
        near = x @ y.T >= least
        if low == high:
            np.fill_diagonal(near, False)
        (a_keys, b_keys) = (np.array(side["keys"].tolist()).reshape(len(side), -1) for side in sides)
        new = near.copy()                      # not met in an earlier table
        for earlier in range(table):
            new &= a_keys[:, earlier, None] != b_keys[None, :, earlier]
        a_least, b_least = connected(a["id"].to_numpy(), near, b["id"].to_numpy())
        found = [pd.DataFrame({"id": a["id"], "links": new @ b["copies"].to_numpy(), "linked_to": a_least})]
        if low != high:
            found.append(pd.DataFrame({"id": b["id"], "links": new.T @ a["copies"].to_numpy(),
                                       "linked_to": b_least}))
        return pd.concat([side[near.any(axis=axis)] for side, axis in zip(found, (1, 0))])
    return compare


def near_vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                       least: float = MIN_COSINE) -> DataFrame:
    """(id_col, n_links, component_id): for each row how many others have a cosine of ``least`` or more with
    it, and the smallest id that such links lead to, its own included.

    Few links are missed, and none is found below ``least``.  Vectors that are null, empty, zero, or hold
    null or non-finite components have no links.  Shorter vectors count as filled up with zeros.  Equal
    vectors are compared once.  Each row counts as a vector of its own, even if ids repeat.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    folder = fresh_dir(spark, "vectors")
    (rows.where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
     .groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
     .write.parquet(f"{folder}/distinct"))
    distinct = spark.read.parquet(f"{folder}/distinct")
    n, width = distinct.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if not n:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"))

    keys = hamming_keys(distinct, n, width, least)
    entries = (distinct.withColumn("keys", keys("vector"))
               .select("*", F.posexplode("keys").alias("table", "key")))
    sizes = (entries.groupBy("table", "key").agg(F.count(F.lit(1)).alias("met")).where("met > 1")
             .select("table", "key", F.ceil(F.col("met") / BLOCK_ROWS).cast("int").alias("blocks")))
    met = (salted_join(entries, sizes, ["table", "key"], "id")
           .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
           .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))))
    (met.groupBy("table", "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
     .applyInPandas(_compare(width, least), "id long, links long, linked_to long")
     .write.parquet(f"{folder}/links"))
    found = spark.read.parquet(f"{folder}/links")

    component = connected_components(found.select(F.col("id").alias("a"), F.col("linked_to").alias("b")))
    groups = (distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
              .join(component, "id", "left")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    return (rows.join(groups, "vector", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id")))
