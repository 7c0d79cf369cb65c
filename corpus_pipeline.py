"""From raw documents to training tokens: filter, deduplicate, mix and encode a corpus.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes the result of every
stage as Parquet and hands the written table to the next.  All stages but the last return the columns
of ``documents``.  ``folder`` holds the tables, here ``documents`` and the ``labels`` that the quality
classifier learns from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm import byte_bpe, line_dedup, mixing, near_duplicates, quality
from tollgate.llm.queries import MULTILINGUAL_RANKS
from tollgate.session import fresh_dir


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length of each text as it is now."""
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    score = "_".join(["score", *docs.columns])             # longer than the name of any column
    good = quality.score(docs, model, score_col=score)
    return good.where(F.col(f"`{score}`") >= quality.KEEP_SCORE).drop(score)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that occur earlier in the corpus; those with nothing left go."""
    counts = "_".join(["lines", *docs.columns])            # longer than the name of any column
    lines = line_dedup.remove_repeated_lines(docs, counts_col=counts)
    left = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False)) | (F.col(f"`{counts}`.removed") == 0)
    return _like(docs, lines.where(left))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    groups = near_duplicates.near_duplicate_groups(docs)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or thinned out to the weights of their sources."""
    return _like(docs, mixing.mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    codec = byte_bpe.ByteBpe.from_file(byte_bpe.vocabulary_path(MULTILINGUAL_RANKS))
    encode, decode = byte_bpe.encoder(spark, codec), byte_bpe.decoder(spark, codec)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return (docs.withColumn("ids", encode("text"))
                .select("doc_id", "source", "ids", F.size("ids").alias("n_tokens"),
                        (decode("ids") == text).alias("round_trip")))


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``; returns the last one's table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{written}/{name}")
        docs = spark.read.parquet(f"{written}/{name}")
    return docs
