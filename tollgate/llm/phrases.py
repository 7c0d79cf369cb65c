"""Find the phrases of a corpus: words that stand together more often than their parts would suggest.

Every word starts a sequence that goes on for as long as it can be frequent, up to the longest phrase.  Only
these sequences are counted and shuffled.  How often a phrase occurs is the sum of those that begin with it.

Most sequences of words occur once.  So hashes of words and pairs of words are counted first, then those
of longer sequences whose parts are frequent, and the frequent ones are marked in a bitmap of fixed size.
What isn't marked can't be frequent, and ends a sequence.  Hashes that share a bit only make it longer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.session import fresh_dir

MAX_WORDS = 4
MIN_COUNT = 30
SUBSUMED_PCT = 80
TOP = 2_000
FILTER_BITS = 26                 # 8 MB
CHUNK_BYTES = 4 << 20            # of text whose words are counted at a time
_BREAK = "\n"                    # the one word that stands for the end of a piece
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _chunks(texts: pa.Array) -> Iterator[pa.Array]:
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // CHUNK_BYTES
    starts = [0, *(np.flatnonzero(np.diff(ends)) + 1), len(texts)]
    for start, end in zip(starts, starts[1:]):
        yield texts.slice(start, end - start)


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(codes, vocabulary): the words of all texts in order as positions in the vocabulary, and -1 at
    the end of each piece."""
    pieces = pc.replace_substring_regex(pc.ascii_lower(texts), "[.,;:!?\n-\r]+", f" {_BREAK} ")
    pieces = pc.binary_join_element_wise(pc.replace_substring(pieces, "\t", " "), _BREAK, " ")
    found = pc.split_pattern(pieces.cast(pa.large_string()), " ").flatten().dictionary_encode()
    codes, vocabulary = found.indices.to_numpy(), found.dictionary.to_numpy(zero_copy_only=False)
    codes = codes[(vocabulary != "")[codes]].astype(np.int64)
    codes[(vocabulary == _BREAK)[codes]] = -1
    return codes, vocabulary


def _sequences(lang: str, codes: np.ndarray, vocabulary: np.ndarray,
               bitmap: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For 1, 2, … words: which positions start a sequence whose shorter parts are all marked, which of
    those are marked themselves, and the hashes, the same in every task.  Without a bitmap all are."""
    seed = pd.util.hash_array(np.array([lang], dtype=object), categorize=False)[0]
    one = (pd.util.hash_array(vocabulary, categorize=False) ^ seed)[codes]
    possible, hashes = codes >= 0, one
    while True:
        marked = possible
        if bitmap is not None:
            place = (hashes // np.uint64(2**64 // (64 * len(bitmap)))).astype(np.int64)
            marked = possible & (bitmap[place >> 6] >> (place & 63) & 1 == 1)
        yield possible, marked, hashes
        possible = np.append(marked[:-1] & marked[1:], False)
        one = np.roll(one, -1)
        hashes = (hashes * _MIX ^ one) * _MIX
        hashes ^= hashes >> np.uint64(32)


def _per_language(count: Callable[[str, np.ndarray, np.ndarray], Iterator[pa.RecordBatch]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang")
            for lang in pc.unique(langs).to_pylist():
                for texts in _chunks(batch.filter(pc.equal(langs, lang)).column("text")):
                    yield from count(lang, *words(texts))
            pa.default_memory_pool().release_unused()       # else the worker keeps it for the stages that follow
    return run


def _marks(docs: DataFrame, least: int, lengths: range, known) -> np.ndarray:
    """A bitmap of the sequences of so many words that occur ``least`` times or more."""
    def count(lang: str, codes: np.ndarray, vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
        levels = islice(_sequences(lang, codes, vocabulary, known and known.value), lengths.stop - 1)
        found, n = np.unique(np.concatenate(
            [hashes[possible] for possible, _, hashes in list(levels)[lengths.start - 1:]]), return_counts=True)
        yield pa.RecordBatch.from_arrays([found.view(np.int64), n], ["hash", "n"])

    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    bits = (docs.mapInArrow(_per_language(count), "hash long, n long")
            .groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
            .groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits"))
            .toPandas())                            # one row for each 64 bits at most
    bitmap = np.zeros(1 << FILTER_BITS - 6, np.int64)
    bitmap[bits["at"].to_numpy(np.int64)] = bits["bits"]
    return bitmap


def frequent_bitmap(docs: DataFrame, least: int, most: int) -> np.ndarray:
    """A bitmap that marks each sequence of fewer than ``most`` words that occurs ``least`` times or more.

    ``docs`` has lang and text.  Other sequences may share a bit.  Words and pairs are counted first, then
    longer sequences one length at a time, as only those with marked parts can be frequent.
    """
    bitmap = _marks(docs, least, range(1, 3), None)
    for length in range(3, most):
        known = docs.sparkSession.sparkContext.broadcast(bitmap)
        bitmap = bitmap | _marks(docs, least, range(length, length + 1), known)
    return bitmap


def _longest(lang: str, codes: np.ndarray, vocabulary: np.ndarray, bitmap: np.ndarray,
             most: int) -> Iterator[pa.RecordBatch]:
    """How often each sequence of up to ``most`` words occurs that can't be frequent with one word more.

    The phrase '' counts all words.
    """
    levels = list(islice(_sequences(lang, codes, vocabulary, bitmap), most))
    starts = np.flatnonzero(levels[0][1])
    sequence, place = [codes[starts]], codes[starts]                 # place: a number for each sequence so far
    for length in range(1, most):
        possible, marked, _ = levels[length]
        goes_on = (marked if length < most - 1 else possible)[starts]
        follower = np.full(len(starts), -1)
        follower[goes_on] = codes[starts[goes_on] + length]
        sequence.append(follower)
        place = pd.factorize(place)[0] * (len(vocabulary) + 1) + follower + 1
    _, first, n = np.unique(place, return_index=True, return_counts=True)
    texts = pa.array(vocabulary, pa.string())
    found = [texts.take(pa.array(word[first], mask=word[first] < 0)) for word in sequence]
    phrases = pc.binary_join_element_wise(*found, " ", null_handling="skip")
    for phrase, count in ((pa.array([""]), [np.count_nonzero(codes >= 0)]), (phrases, n)):
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(phrase), pa.string()), phrase,
                                          pa.array(count, pa.int64())], ["lang", "phrase", "n"])


def phrase_counts(docs: DataFrame, least: int = MIN_COUNT, most: int = MAX_WORDS) -> DataFrame:
    """(lang, phrase, f): how often each phrase of up to ``most`` words occurs, if ``least`` times or more.

    ``docs`` has lang and text.  The phrase '' counts all words, however few.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent_bitmap(docs, least, most))
    count = lambda lang, codes, vocabulary: _longest(lang, codes, vocabulary, shared.value, most)
    beginnings = "transform(sequence(1, size(split(phrase, ' '))), k -> substring_index(phrase, ' ', k))"
    return (docs.mapInArrow(_per_language(count), "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            .select("lang", F.explode(F.expr(beginnings)).alias("phrase"), "n")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("f"))
            .where((F.col("f") >= least) | (F.col("phrase") == "")))


def collocations(docs: DataFrame, least: int = MIN_COUNT, most: int = MAX_WORDS,
                 top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language, of 2 to ``most`` words that occur ``least`` times or more.

    ``docs`` has lang (null: 'und') and text (null: empty); other columns are ignored.  Only A to Z are
    lower-cased, and phrases don't cross punctuation or line breaks.  A phrase scores
    2000000 * a / (l + r), rounded down, where a, l and r count the phrase and its two parts, cut where
    that is lowest, and first among equal cuts.  A phrase goes if a longer one takes up 80% of its
    occurrences.  Equal scores are ranked by a, then by phrase.  No words give no rows.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    folder = fresh_dir(spark, "phrases")
    phrase_counts(docs, least, most).withColumn("words", F.split("phrase", " ")).write.parquet(folder)
    counted = spark.read.parquet(folder)
    frequent = counted.where("phrase <> ''")

    # Of all longer phrases, one with a single word more is the most frequent.
    inside = F.expr("array(slice(words, 1, size(words) - 1), slice(words, 2, size(words) - 1))")
    longer = (frequent.where(F.size("words") > 2)
              .select("lang", F.explode(inside).alias("words"), "f")
              .groupBy("lang", F.array_join("words", " ").alias("phrase")).agg(F.max("f").alias("longer")))
    phrases = (frequent.where(F.size("words") > 1).join(longer, ["lang", "phrase"], "left")
               .where(100 * F.coalesce("longer", F.lit(0)).cast("decimal(38,0)") < SUBSUMED_PCT * F.col("f")))
    part = lambda name, count: frequent.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    cuts = (phrases.select("lang", "phrase", F.col("f").alias("a"), "words",
                           F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
            .withColumn("first", F.expr("array_join(slice(words, 1, k), ' ')"))
            .withColumn("rest", F.expr("array_join(slice(words, k + 1, size(words)), ' ')"))
            .join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
            .withColumn("score", F.expr("cast(2000000 as decimal(20,0)) * a div (cast(l as decimal(20,0)) + r)")))
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    total = counted.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase",
                                        "a", "l", "r", "n", "score"))
