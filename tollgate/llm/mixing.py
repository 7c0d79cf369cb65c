"""Mix the sources of a corpus to target weights by repeating or thinning out their documents.

The mix is as large as the corpus.  Each source gets a share of it by its weight, but no source
is repeated more than a maximum number of epochs: what exceeds that is shared among the others
by weight, until none is above (capped water-filling).

A source whose target is r times its size gives floor(r) whole repetitions of each document, and
one more of as many words as are still missing.  Documents are taken for that in a seeded random
order, and the last one only in part, so a source meets its target to the word.  Large sources are
cut into groups by the same hash, each with its own part of the target.

Everything is built-in Spark SQL.  The same rows and seed give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.llm.joins import salted_join

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
GROUP_DOCUMENTS = 2_000


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of (source, size, weight): shares of the total size by weight, none
    above ``max_epochs`` times its size.  One row per source; their order doesn't matter."""
    # At water level x a source takes min(cap, x * weight).  Sources reach their caps in the order
    # of cap / weight, so one is capped if the level of its own cap already holds no more than all.
    cap, everything = F.col("size") * F.lit(float(max_epochs)), Window.partitionBy()
    before = (Window.partitionBy().orderBy("_full_at", "source")
              .rowsBetween(Window.unboundedPreceding, -1))
    filled = (sources.withColumn("_cap", cap).withColumn("_full_at", F.col("_cap") / F.col("weight"))
              .withColumn("_total", F.sum("size").over(everything))
              .withColumn("_caps", F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
              .withColumn("_rest", F.sum("weight").over(everything)
                          - F.coalesce(F.sum("weight").over(before), F.lit(0)))
              .withColumn("_capped", F.col("_caps") + F.col("_full_at") * F.col("_rest")
                          <= F.col("_total")))
    sum_if = lambda keep, value: F.coalesce(
        F.sum(F.when(keep, F.col(value))).over(everything), F.lit(0.0))
    level = (F.col("_total") - sum_if(F.col("_capped"), "_cap")) / sum_if(~F.col("_capped"), "weight")
    return (filled.withColumn("target", F.when(F.col("_capped"), F.col("_cap"))
                                         .otherwise(F.least("_cap", level * F.col("weight"))))
                  .drop("_cap", "_full_at", "_total", "_caps", "_rest", "_capped"))


def alternating_weights(sources: DataFrame, pattern: int = 3) -> DataFrame:
    """Weigh sources 1, 2, …, ``pattern``, 1, 2, … in the order of their code points, null last."""
    by_name = Window.partitionBy().orderBy(F.asc_nulls_last("source"))
    return sources.withColumn("weight", F.pmod(F.row_number().over(by_name) - 1, F.lit(pattern)) + 1)


def plan_mix(docs: DataFrame, weigh=alternating_weights, max_epochs: float = 3.0, seed: int = 0,
             id_col: str = "doc_id") -> DataFrame:
    """How many words of each document the mix takes: (id, source, size, source_size, target, taken).

    ``docs`` has a unique id, source and text; ``weigh`` adds a positive ``weight`` to rows of
    (source, size).  Size is the number of words; a null text has none.  A null source is a source
    of its own.  No document gives more than ``max_epochs`` times its size, rounded up.
    """
    # A null source becomes a key of its own, so that joins keep it.
    sized = docs.select(
        F.col(id_col).alias("id"), F.struct(F.col("source").isNull().alias("none"),
                                            F.coalesce("source", F.lit("")).alias("name")).alias("key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("draw"))
    sources = (sized.groupBy("key").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("docs"))
               .withColumn("source", F.when(~F.col("key.none"), F.col("key.name"))))
    targets = water_fill(weigh(sources), max_epochs).select(
        "key", "source", "target", F.col("size").alias("source_size"),
        F.ceil(F.col("docs") / GROUP_DOCUMENTS).alias("groups"))
    rows = (salted_join(sized, targets, ["key"], "id")
            .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                                 .otherwise(0.0))
            .withColumn("group", F.pmod("draw", "groups")))
    group = Window.partitionBy("key", "group")
    upto = (group.orderBy(F.xxhash64("draw"), "id")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole = F.floor("rate")
    missing = F.round((F.col("rate") - whole) * F.sum("size").over(group))
    more = F.least(F.col("size"), F.greatest(
        F.lit(0), missing - (F.sum("size").over(upto) - F.col("size")))).cast("long")
    return rows.select(F.col("id").alias(id_col), "source", "size", "source_size", "target",
                       (whole * F.col("size") + more).alias("taken"))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word."""
    # Splitting at most n times leaves all that follows the n-th word in the last part.
    start = F.regexp_replace(text, f"^{SPACE}", "")
    rest = F.element_at(F.split(start, SPACE, (n + 1).cast("int")), -1)
    return F.rtrim(F.substring(start, F.lit(1), F.length(start) - F.length(rest)),
                   F.lit(" \t\n\u000b\f\r"))


def mix(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents as often as ``plan_mix`` takes them, with all their columns.

    A document that is taken in part comes cut after the last word that is taken.
    """
    plan = plan_mix(docs, id_col=id_col, **options).select(
        id_col, F.col("size").alias("_size"), F.col("taken").alias("_taken")).where("_taken > 0")
    copies = F.ceil(F.col("_taken") / F.col("_size")).cast("int")
    words = F.least(F.col("_size"), F.col("_taken") - F.col("_copy") * F.col("_size"))
    return (docs.join(plan, id_col)
            .withColumn("_copy", F.explode(F.sequence(F.lit(0), copies - 1)))
            .withColumn("text", F.when(words == F.col("_size"), F.col("text"))
                                 .otherwise(first_words(F.col("text"), words)))
            .drop("_size", "_taken", "_copy"))
