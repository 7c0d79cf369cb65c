"""Corpus jobs of (spark, folder): each reads the tables of a folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm import (byte_bpe, filter_audit, html_extraction, line_dedup, mixing, near_duplicates,
                          phrases, quality, top_k, toxicity, vector_groups, warc)
from tollgate.session import fresh_dir

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def web_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and report each record's payload.

    Returns page_id, payload_bytes, payload_digest (SHA-1 of the text that was read back, or for
    a revisit the digest in its header), record_type and refers_to, the page a revisit refers to.
    """
    archives = fresh_dir(spark, "warc")
    warc.write_archives(_table(spark, folder, "pages"), archives)
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    return warc.read_archives(spark, archives).select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha1("payload"), F.substring_index("payload_digest", ":", -1))
         .alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the multilingual byte-level BPE vocabulary and decode it again.

    Returns doc_id, n_tokens, and SHA-256 digests of the ids and of the decoded bytes.
    """
    codec = byte_bpe.ByteBpe.from_file(byte_bpe.vocabulary_path(MULTILINGUAL_RANKS))
    encode, decode = byte_bpe.encoder(spark, codec), byte_bpe.decoder(spark, codec)
    return (_table(spark, folder, "documents")
            .select("doc_id", encode("text").alias("ids"))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    byte_bpe.ids_digest(F.col("ids")).alias("ids_sha256"),
                    F.sha2(decode("ids"), 256).alias("decoded_sha256")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3, 1, … takes."""
    return mixing.plan_mix(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, by integer inner product."""
    vectors = top_k.quantize(_table(spark, folder, "embeddings"), "vec_id", "embedding")
    found = top_k.top_k(vectors, vectors.where("id % 50 = 0"), k=5)
    return found.withColumnRenamed("id", "vec_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, and whether it is the one to keep."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return (html_extraction.extract(_table(spark, folder, "pages").select("page_id", "url", "html"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, with a fifth of the ids held out from training to measure accuracy."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.fit(docs, _table(spark, folder, "labels").where(~held_out))
    return quality.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= quality.KEEP_SCORE).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of each category of toxicity for every document.

    Returns doc_id, predicted (1 if toxicity as a whole is likelier than not) and the categories.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    chain = toxicity.fit(docs, _table(spark, folder, "labels"))
    return toxicity.score(docs, chain).select(
        "doc_id", (F.col("toxicity.toxic") >= 0.5).cast("int").alias("predicted"), "toxicity.*")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat or nearly repeat an earlier line.

    Returns doc_id, text, n_lines and n_removed.
    """
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "text", F.col("lines.n").alias("n_lines"), F.col("lines.removed").alias("n_removed"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many vectors are near each embedding, its group, and whether it is the one to keep."""
    groups = vector_groups.near_vector_groups(_table(spark, folder, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five corpus filters remove in each order in which they could be applied, per source."""
    return filter_audit.audit(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two to four words in each language."""
    return phrases.collocations(_table(spark, folder, "documents"))
