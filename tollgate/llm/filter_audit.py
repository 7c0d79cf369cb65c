"""Show how the filters of a corpus overlap, in every order in which they could be applied.

A filter that comes later finds fewer documents, so the number it removes depends on the order.  Each
document is reduced to the set of filters it fails, as bits.  The report needs only how many documents
have each combination of bits: whatever the order, a filter removes those that fail it and nothing
before it.

Everything is built-in Spark SQL.
"""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm.mixing import WORD

FILTERS = "ABCDE"
SHORT, REPETITIVE, CAPITALS, SYMBOLS, COPY = (1 << i for i in range(len(FILTERS)))
GOOD, TOXIC = 1 << len(FILTERS), 2 << len(FILTERS)
MIN_WORDS = 200
MIN_DISTINCT_PCT = 50
MAX_CAPITALS_PCT = 2
SYMBOL = "[#$%&*|]"


def text_failures(text: Column) -> Column:
    """Bits of the filters that a text fails on its own: too few words, too few different words, too
    many capital letters, or a symbol of markup and tables."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = {
        SHORT: F.size(words) < MIN_WORDS,
        REPETITIVE: 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PCT * F.size(words),
        CAPITALS: 100 * capitals.cast("long") > MAX_CAPITALS_PCT * F.length(text),
        SYMBOLS: text.rlike(SYMBOL),
    }
    return sum((F.when(failed, bit).otherwise(0) for bit, failed in fails.items()), F.lit(0))


def copies(texts: DataFrame) -> DataFrame:
    """Ids of the rows of (id, text) whose text is also that of a smaller id.

    Every text is looked up among the first of each text, by hash and then exactly.
    """
    texts = texts.withColumn("hash", F.xxhash64("text"))
    firsts = texts.groupBy("hash", "text").agg(F.min("id").alias("first"))
    same = (texts["hash"] == firsts["hash"]) & (texts["text"] == firsts["text"])
    return texts.join(firsts, same & (texts["id"] > firsts["first"]), "left_semi").select("id")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, bits, n): documents of each source with each combination of failures and labels."""
    texts = docs.select(F.col("doc_id").alias("id"), F.coalesce("source", F.lit("")).alias("part"),
                        F.coalesce("text", F.lit("")).alias("text"))
    nowhere = F.lit(None).cast("string").alias("part")
    marks = F.when(F.col("quality") == 1, GOOD).otherwise(0) + F.when(F.col("toxic") == 1, TOXIC).otherwise(0)
    bits = (texts.select("id", "part", text_failures(F.col("text")).alias("bits"))
            .union(copies(texts.select("id", "text")).select("id", nowhere, F.lit(COPY)))
            .union(labels.select("doc_id", nowhere, marks)))
    return (bits.groupBy("id").agg(F.max("part").alias("part"), F.bit_or("bits").alias("bits"))
            .where(F.col("part").isNotNull())                  # else a label without a document
            .groupBy("part", "bits").agg(F.count(F.lit(1)).alias("n")))


def _steps() -> Column:
    """Every step of every order: the order, the step, its filter's bit and those before it."""
    bit = {name: 1 << i for i, name in enumerate(FILTERS)}
    steps = [{"filter_order": "".join(order), "step": i + 1, "own": bit[name],
              "before": sum(bit[earlier] for earlier in order[:i])}
             for order in permutations(FILTERS) for i, name in enumerate(order)]
    return F.from_json(F.lit(json.dumps(steps)),
                       "array<struct<filter_order:string,step:int,own:int,before:int>>")


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, per source.

    ``docs`` has doc_id (unique), source and text, ``labels`` doc_id, quality and toxic; other columns
    are ignored.  A null text counts as empty and a null source as ''.  Unlabelled documents count as
    neither good nor toxic.  No documents give no rows.

    Returns part, filter_order, step and the documents that are kept after the step, removed by it,
    redundant (fail its filter, but are gone already), unique_fails (fail only its filter), good_lost and
    toxic_lost (removed here), and shapley: what its filter removes over all orders taken together.
    """
    # At most one entry for each combination of bits.
    sources = (failure_counts(docs, labels).groupBy("part")
               .agg(F.collect_list(F.struct("bits", "n")).alias("counts")))
    steps = sources.select("part", "counts", F.inline(_steps()))
    own, before, every = F.col("own"), F.col("before"), F.lit((1 << len(FILTERS)) - 1)
    has = lambda bits, some: bits.bitwiseAND(some) != 0
    removed = lambda bits: has(bits, own) & ~has(bits, before)

    def total(counts_if, share=lambda bits: F.lit(1)) -> Column:
        return F.aggregate("counts", F.lit(0).cast("long"), lambda sum_, c: sum_ + F.when(
            counts_if(c["bits"]), c["n"] * share(c["bits"])).otherwise(0))

    # Of the filters that a document fails, each comes first in the same number of orders.
    orders_first = lambda bits: (F.lit(factorial(len(FILTERS)))
                                 / F.bit_count(bits.bitwiseAND(every))).cast("long")
    return steps.select(
        "part", "filter_order", "step",
        total(lambda bits: ~has(bits, own.bitwiseOR(before))).alias("kept"),
        total(removed).alias("removed"),
        total(lambda bits: has(bits, own) & has(bits, before)).alias("redundant"),
        total(lambda bits: bits.bitwiseAND(every) == own).alias("unique_fails"),
        total(lambda bits: removed(bits) & has(bits, F.lit(GOOD))).alias("good_lost"),
        total(lambda bits: removed(bits) & has(bits, F.lit(TOXIC))).alias("toxic_lost"),
        total(lambda bits: has(bits, own), orders_first).alias("shapley"))
