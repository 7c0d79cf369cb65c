"""Exact nearest vectors by integer inner product, searched with MaxScore.

Each dimension is a query term, and its posting list holds the vectors' values in that dimension.
The vectors are dealt into large groups, and the few queries are repeated for each group.  A task
keeps the lists of its group in shards and takes the queries in blocks.  For a query and a shard,
the least and greatest value of a list bound what a term can add.  Terms are taken by how much they
can change the scores of a block.  The lists of the first, essential ones are traversed for the
whole shard.  The other lists are probed only for vectors that can still reach the k-th best score
so far.  The best of each group are then merged.

Every query meets every vector; nothing is approximated.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 4096
FIRST_ROWS = 64                  # the first shard is small: all its vectors compete
QUERY_ROWS = 512
PIECE_ROWS = 1024                # vectors dealt to a group at a time
GROUP_BYTES = 32 << 20           # what a task keeps of its vectors, at 4 bytes a value
PROBED_TERMS = 8                 # lists probed before vectors are dropped again
PROBED_SHARE = 0.02              # with more competing vectors, traversing the lists is faster
_FOUND = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])


def quantize(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """(id, values): each component x as floor(scale * x).  Null vectors, and those that hold
    null or non-finite components, are left out."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
            .where(F.col("v").isNotNull() & F.forall("v", finite))
            .select("id", F.transform("v", lambda x: F.floor(x.cast("double") * scale))
                           .alias("values")))


def _packed(values: pa.ListArray) -> bytes:
    """One row per vector; missing components of shorter vectors count as 0."""
    sizes = values.value_lengths().to_numpy()
    rows = np.zeros((len(sizes), sizes.max()), np.int64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = values.flatten().to_numpy()
    small = np.abs(rows).max(initial=0) < 1 << 15
    packed = io.BytesIO()
    np.save(packed, rows.astype(np.int16 if small else np.float64))
    return packed.getvalue()


def _pieces(groups: int):
    """Pack vectors piece by piece and deal the pieces to the groups in turn."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for batch in batches:
            for i in range(0, len(batch), PIECE_ROWS):
                piece = batch.slice(i, PIECE_ROWS)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part % groups], pa.int32()),
                    "ids": [piece["id"].to_numpy().tobytes()], "rows": [_packed(piece["values"])]})
                part += 1
    return pack


def _joined(pieces: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Ids and rows of all pieces, by ascending id."""
    width = max(rows.shape[1] for _, rows in pieces)
    ids = np.concatenate([ids for ids, _ in pieces])
    rows = np.concatenate([np.pad(rows, ((0, 0), (0, width - rows.shape[1]))) for _, rows in pieces])
    order = np.argsort(ids, kind="stable")
    return ids[order], rows[order]


def _exact(rows: np.ndarray) -> np.ndarray:
    """Single precision where it holds every value exactly, else double."""
    return rows.astype(np.float32 if rows.dtype == np.int16 else np.float64)


def _shards(ids: np.ndarray, rows: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """(ids, lists, least value and greatest value of each list, greatest norm) of each shard."""
    shards, at, size = [], 0, FIRST_ROWS
    while at < len(ids):
        lists = np.ascontiguousarray(_exact(rows[at:at + size]).T)
        norm = np.sqrt(np.square(lists, dtype=np.float64).sum(axis=0).max(initial=0))
        shards.append((ids[at:at + size], lists, lists.min(axis=1), lists.max(axis=1), norm))
        at, size = at + size, min(8 * size, SHARD_ROWS)
    return shards


def competitors(queries: np.ndarray, lists: np.ndarray, low: np.ndarray, high: np.ndarray,
                least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query positions, vector positions, scores) of the pairs that score their query's ``least`` or more.

    ``low`` and ``high`` bound the values of each posting list.  Queries and lists must have one
    type, in which all their scores and parts of scores are exact.
    """
    wide = queries.astype(np.float64)
    ends = wide * low, wide * high
    order = np.argsort(-np.abs(ends[1] - ends[0]).sum(axis=0), kind="stable")
    best = np.maximum(*ends)[:, order]
    rest = np.zeros((len(queries), len(order) + 1))      # the most that the terms from here on can add
    rest[:, :-1] = best[:, ::-1].cumsum(axis=1)[:, ::-1]

    def reach(scores: np.ndarray, at: int) -> np.ndarray:
        bound = np.nextafter((least - rest[:, at]).astype(scores.dtype), scores.dtype.type(-np.inf))
        return scores >= bound[:, None]

    few_left = (2 * rest <= least[:, None]).mean(axis=0) > 0.9
    essential = int(np.argmax(few_left)) if few_left.any() else len(order)
    scores = queries[:, order[:essential]] @ lists[order[:essential]]
    alive = reach(scores, essential)
    if essential < len(order) and np.count_nonzero(alive) > PROBED_SHARE * alive.size:
        scores += queries[:, order[essential:]] @ lists[order[essential:]]
        essential = len(order)
        alive = reach(scores, essential)
    q, v = np.nonzero(alive)
    scores = scores[q, v].astype(np.float64)
    for at in range(essential, len(order), PROBED_TERMS):
        terms = order[at:at + PROBED_TERMS]
        scores += (wide[q[:, None], terms] * lists[terms, v[:, None]]).sum(axis=1)
        keep = scores + rest[q, min(at + PROBED_TERMS, len(order))] >= least[q]
        q, v, scores = q[keep], v[keep], scores[keep]
    keep = scores >= least[q]
    return q[keep], v[keep], scores[keep]


def _best(q_ids: np.ndarray, queries: np.ndarray, shards: list[tuple[np.ndarray, ...]], k: int,
          skip_same_id: bool) -> pa.RecordBatch:
    """The ``k`` best vectors of all shards for each query of a block."""
    queries = _exact(queries)
    q_norm = np.sqrt(np.square(queries, dtype=np.float64).sum(axis=1).max(initial=0))
    least = np.full(len(q_ids), -np.inf)
    best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)     # query position, id, score
    for ids, lists, low, high, norm in shards:
        width = min(queries.shape[1], len(lists))
        # no part of a score is greater than the product of the norms
        exact = np.float32 if q_norm * norm < 1 << 24 else np.float64
        q, v, scores = competitors(queries[:, :width].astype(exact, copy=False),
                                   lists[:width].astype(exact, copy=False), low[:width], high[:width], least)
        if skip_same_id:
            other = ids[v] != q_ids[q]
            q, v, scores = q[other], v[other], scores[other]
        q, found, scores = (np.concatenate(both) for both in zip(best, (q, ids[v], scores)))
        order = np.lexsort((found, -scores, q))
        rank = np.arange(len(q)) - np.searchsorted(q[order], q[order])
        order, rank = order[rank < k], rank[rank < k]
        best = q[order], found[order], scores[order]
        last = order[rank == k - 1]
        least[q[last]] = scores[last] + 1        # ids ascend, so later vectors lose ties
    return pa.RecordBatch.from_arrays(
        [pa.array(q_ids[best[0]]), pa.array(best[1]), pa.array(best[2].astype(np.int64))], schema=_FOUND)


def _search(k: int, skip_same_id: bool):
    """Search one group: its vectors come first, then all queries."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, shards, block = [], None, []
        for batch in batches:
            for asked, ids, rows in zip(*(batch[c].to_pylist() for c in ("asked", "ids", "rows"))):
                piece = np.frombuffer(ids, np.int64), np.load(io.BytesIO(rows))
                if not asked:
                    vectors.append(piece)
                    continue
                if shards is None:
                    shards, vectors = _shards(*_joined(vectors)) if vectors else [], []
                block.append(piece)
                if sum(len(ids) for ids, _ in block) >= QUERY_ROWS:
                    yield _best(*_joined(block), shards, k, skip_same_id)
                    block = []
        if block:
            yield _best(*_joined(block), shards, k, skip_same_id)
    return search


def deal(vectors: DataFrame, queries: DataFrame, groups: int) -> DataFrame:
    """(part, ids, rows, asked): packed pieces, each vector in one group and each query in every group."""
    packed = "part int, ids binary, rows binary"
    asked = (queries.select("id", "values").mapInArrow(_pieces(groups), packed)
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    return (vectors.select("id", "values").mapInArrow(_pieces(groups), packed)
            .withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True))))


def top_k(vectors: DataFrame, queries: DataFrame, k: int, skip_same_id: bool = True) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` vectors of greatest inner product for each query.

    Both inputs have columns id and values, as ``quantize`` gives them.  Equal scores are ranked
    by the smaller id.  With ``skip_same_id`` a vector isn't a result of the query with its id.
    Fewer than ``k`` vectors give fewer rows.  Scores are exact up to 2^53.
    """
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count, values = vectors.agg(F.count("id"), F.sum(F.size("values"))).first()
    groups = max(1, min(tasks, math.ceil(count / PIECE_ROWS)), math.ceil(4 * (values or 0) / GROUP_BYTES))
    found = (deal(vectors, queries, groups)
             .repartitionById(groups, "part").sortWithinPartitions("asked")
             .mapInArrow(_search(k, skip_same_id), "query_id long, id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                 .select("query_id", "rank", "id", "score"))
