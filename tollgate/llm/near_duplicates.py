"""Near-duplicate documents: links between texts whose word shingles overlap enough.

A document's set holds its distinct shingles of five words.  Documents are linked if their sets
have a Jaccard similarity of at least 0.75, and linked documents form groups.

Each set is summed up in a SetSketch: for every register, the least of its shingles' random values,
rounded to exponentially spaced steps and cut off at both ends, so two bytes hold it.  The registers
of a union are the register-wise maxima.  Documents with the same set are one from then on.  Those
that agree in all registers of a band become candidates; a maximum-likelihood estimate of their
similarity from all registers together sorts out chance hits; the rest are compared on full sets.

Large groups of different near copies don't produce all their pairs.  Shingles that no other candidate
has bound how similar a document can be to any other, and those that can't reach the least similarity
are left out.  First each document of a band is only compared to the one with the smallest share of
such shingles, and what is linked counts as one group.  After that, only members of different groups
are still candidates, if their bound allows it.  Bands miss a pair of similarity 0.75 with probability
0.00002, and more similar pairs less often.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tollgate.llm.joins import salt, salted_join
from tollgate.operators.components import connected_components
from tollgate.session import fresh_dir

WORDS = 5
SIMILAR = (75, 100)              # least similarity, as a fraction
BANDS, ROWS = 40, 5
REGISTERS = BANDS * ROWS
BASE, TOP = 1.001, (1 << 16) - 1  # spacing of register values and the largest one
SLACK = 0.2                       # estimates this far below the least similarity are compared
MOST_DIFFERENT_BITS = 40          # of 128; pairs at the least similarity differ in 16 +- 4
MAP_WORDS = 8                     # 64-bit words of the map of a set
_BLOCK = 2048

_random = np.random.Generator(np.random.PCG64(5))
_SHINGLE = _random.integers(1, 1 << 63, WORDS, np.uint64) | np.uint64(1)
_FLIP = _random.integers(0, 1 << 32, (REGISTERS, 1), np.uint32)
_FACTOR = _random.integers(0, 1 << 32, (REGISTERS, 1), np.uint32) | np.uint32(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles.  Only A-Z are lower-cased, and words are
    separated by ASCII white space.  Fewer than five words are one shingle, no words are none."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) < WORDS:
        return np.array([xxhash.xxh3_64_intdigest(hashes.tobytes())], np.uint64)
    n = len(words) - WORDS + 1
    mixed = np.zeros(n, np.uint64)
    for i, factor in enumerate(_SHINGLE):
        mixed += hashes[i:i + n] * factor
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed * _SHINGLE[0])


def registers(shingle_hashes: np.ndarray) -> np.ndarray:
    """The SetSketch of a set that isn't empty."""
    short = (shingle_hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), _BLOCK):
        np.minimum(least, ((short[i:i + _BLOCK] ^ _FLIP) * _FACTOR).min(axis=1), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2.0**32)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP).astype(np.uint16)


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sets, given their registers (one row each) and
    sizes, among steps of 0.02."""
    share_a, share_b = size_a / (size_a + size_b), size_b / (size_a + size_b)
    steps = np.arange(0, 1.001, 0.02)
    # No similarity is possible above the ratio of the sizes.
    j = np.minimum(steps[None, :], (np.minimum(share_a, share_b) / np.maximum(share_a, share_b))
                   [:, None])
    above = lambda x: -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)
    greater = above(share_a[:, None] - share_b[:, None] * j)
    less = above(share_b[:, None] - share_a[:, None] * j)
    log = lambda p: np.log(np.maximum(p, 1e-9))
    likelihood = ((a > b).sum(axis=1)[:, None] * log(greater)
                  + (a < b).sum(axis=1)[:, None] * log(less)
                  + (a == b).sum(axis=1)[:, None] * log(1 - greater - less))
    return j[np.arange(len(j)), likelihood.argmax(axis=1)]


def band_keys(values: np.ndarray) -> np.ndarray:
    """One hash for the registers of each band."""
    bands = (values.reshape(BANDS, ROWS).astype(np.uint64) + np.uint64(1)) * _SHINGLE
    bands = (bands.sum(axis=1) + np.arange(BANDS, dtype=np.uint64)) * _SHINGLE[0]
    return (bands ^ bands >> np.uint64(32)).view(np.int64)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    names, types = zip(*(field.split() for field in schema.split(", ")))
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], list(names))


_SKETCH = "id long, n_shingles long, same binary, bands array<long>"


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for id_, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = shingles(text.as_py())
            if not len(found):
                rows.append((id_, 0, None, None))
                continue
            rows.append((id_, len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                         band_keys(registers(found))))
        yield _batch(rows, _SKETCH)


_SET = ("id long, n_shingles long, shingles array<long>, map array<long>, registers binary, "
        "bands array<long>, low_bits long, high_bits long")


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets with all that pairs are compared by.  Their map has one bit for each shingle, which several
    may share.  Few texts get here, so sketching them again is cheaper than shuffling all sketches."""
    for batch in batches:
        rows = []
        for id_, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = shingles(text.as_py())
            map_ = np.zeros(64 * MAP_WORDS, np.uint8)
            map_[found % np.uint64(64 * MAP_WORDS)] = 1
            values = registers(found)
            bits = np.packbits((values[:128] * np.uint16(40503) >> np.uint16(7)) & 1).view(np.int64)
            rows.append((id_, len(found), found.view(np.int64), np.packbits(map_).view(np.int64),
                         values.tobytes(), band_keys(values), *bits.tolist()))
        yield _batch(rows, _SET)


def _estimated(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
    rows = lambda column: np.frombuffer(b"".join(column.to_pylist()), np.uint16
                                        ).reshape(-1, REGISTERS)
    return pa.array(estimate(rows(a), rows(b), size_a.to_numpy(), size_b.to_numpy()))


_estimate = F.arrow_udf(_estimated, DoubleType())


def _write(df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, "near-duplicates", name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _attach(pairs: DataFrame, features: DataFrame, names: list[str]) -> DataFrame:
    """Join features of both documents of each pair (a, b), as a_<name> and b_<name>."""
    for side in "ab":
        pairs = pairs.join(features.select(F.col("id").alias(side),
                                           *(F.col(n).alias(f"{side}_{n}") for n in names)), side)
    return pairs


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    likely = _attach(pairs, sets, ["registers", "n_shingles"]).where(
        _estimate("a_registers", "b_registers", "a_n_shingles", "b_n_shingles")
        >= SIMILAR[0] / SIMILAR[1] - SLACK)
    compared = _attach(likely.select("a", "b"), sets, ["shingles"])
    common = F.size(F.array_intersect("a_shingles", "b_shingles"))
    union = F.size("a_shingles") + F.size("b_shingles") - common
    return compared.where(_reaches(common, union)).select("a", "b")


def _with_group(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members of bands with the group they belong to so far, for bands with several groups.

    Each document has one link at most, from ``b`` to ``a``, and takes the name of the document
    that two links lead to.
    """
    up = links.select(F.col("b").alias("a"), F.col("a").alias("top"))
    groups = links.join(up, "a", "left").select(F.col("b").alias("id"),
                                                F.coalesce("top", "a").alias("component"))
    grouped = members.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id"))
    mixed = (grouped.groupBy("band").agg(F.min("group").alias("x"), F.max("group").alias("y"))
                    .where("x < y").select("band"))
    return grouped.drop("component").join(mixed, "band", "left_semi")


def _reaches(common: Column, union: Column) -> Column:
    return common * SIMILAR[1] >= union * SIMILAR[0]


def _linkable(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Members of bands that can be similar enough to another one, with the ``size`` of their sets
    and how many of its shingles are their ``own``, in no other set."""
    own = (sets.select("id", F.explode("shingles").alias("shingle"))
           .groupBy("shingle").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")).where("n = 1")
           .groupBy("id").agg(F.count(F.lit(1)).alias("own")))
    sizes = (sets.select("id", F.size("shingles").cast("long").alias("size")).join(own, "id", "left")
             .select("id", "size", F.coalesce("own", F.lit(0)).alias("own")))
    return members.join(sizes.where(_reaches(F.col("size") - F.col("own"), F.col("size"))), "id")


def _one_link_each(members: DataFrame) -> DataFrame:
    """Each document with the one that comes first in most of its bands.

    First comes the smallest share of own shingles: such a text is in the middle of its near copies,
    and most of them are similar to it.
    """
    first = (members.groupBy("band").agg(F.min(F.struct(F.col("own") / F.col("size"), "id")).alias("first"))
             .select("band", F.col("first.id").alias("a")))
    votes = (members.select("band", F.col("id").alias("b")).join(first, "band").where("a <> b")
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("bands")))
    return votes.groupBy("b").agg(F.max_by("a", F.struct("bands", "a")).alias("a")).select("a", "b")


def _all_links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs of a band that lie in different groups and can be similar enough.

    A bit that only one of two maps has stands for a shingle that the other set lacks, so maps bound
    the similarity of texts that aren't very long; sketches sort out most other pairs.  A pair comes
    from the first band that it shares.
    """
    maps = (F.col("map")[i].alias(f"map{i}") for i in range(MAP_WORDS))
    members = members.join(sets.select("id", "bands", "low_bits", "high_bits", *maps), "id")
    other = members.select(*(F.col(c).alias(f"_{c}") for c in members.columns))
    different = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"_{c}"))) for c in ("low_bits", "high_bits"))

    def lacking(a: str, b: str) -> Column:
        """Shingles of ``a`` that are not in ``b``, at least."""
        bits = sum(F.bit_count(F.col(f"{a}map{i}").bitwiseAND(F.bitwise_not(f"{b}map{i}")))
                   for i in range(MAP_WORDS))
        return F.greatest(F.col(f"{a}own"), bits)

    common = F.least(F.col("size") - lacking("", "_"), F.col("_size") - lacking("_", ""))
    union = F.col("size") + F.col("_size") - common
    return (members.join(other, (F.col("band") == F.col("_band")) & (F.col("group") < F.col("_group"))
                         & (different <= MOST_DIFFERENT_BITS) & _reaches(common, union)
                         & (F.col("band") == F.array_min(F.array_intersect("bands", "_bands"))))
                   .select(F.col("id").alias("a"), F.col("_id").alias("b")))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for each document.

    ``component_id`` is the smallest id that links lead to, the document's own included.  Ids are
    unique integers.  Null texts and texts without words have no shingles and no links.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = _write(texts.mapInArrow(_sketches, _SKETCH), "sketches")
    # One document stands for all with the same set.
    classes = _write(sketches.where("n_shingles > 0").groupBy("same").agg(
        F.min("id").alias("id"), F.collect_set(salt("id")).alias("salts")), "classes")
    distinct = sketches.join(classes.select("id"), "id", "left_semi")
    bands = distinct.select("id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    members = _write(bands.join(shared, "band", "left_semi"), "members")
    candidates = _write(members.select("id").distinct(), "candidates")
    sets = _write(texts.join(candidates, "id", "left_semi").mapInArrow(_shingle_sets, _SET), "sets")
    members = _write(_linkable(members, sets), "linkable")
    links = _write(_linked(_one_link_each(members), sets), "links")
    rest = _write(_linked(_all_links(_with_group(members, links), sets), sets), "rest")
    groups = _write(connected_components(links.union(rest)), "groups")
    named = classes.join(groups, "id", "left").select(
        "same", "salts", F.coalesce("component", "id").alias("component"))
    return (salted_join(sketches.select("id", "n_shingles", "same"), named, ["same"], "id", "left", only="salts")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component", "id").alias("component_id")))
