"""Scans of the input tables in a folder, with fixed schemas.

Every table is read as ``<folder>/<name>.parquet`` (a file or a folder of parts) with its
declared schema, so column pruning and filter pushdown reach the Parquet reader and a
changed file type fails loudly instead of being inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tollgate.sources.schemas import TABLE_SCHEMAS
from tollgate.sources.store import path_exists


class MissingSourceError(FileNotFoundError):
    """An input table does not exist."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``folder`` with its fixed schema; a missing table is an error."""
    path = table_path(folder, name)
    if not path_exists(spark, path):
        raise MissingSourceError(f"table {name!r} not found at {path}")
    return spark.read.schema(schema or TABLE_SCHEMAS[name]).parquet(path)


def prompt_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prompt_requests")


def usage_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "usage_records")


def gate_log_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "gate_log")


def department_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "department_feed")


def staff_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staff_feed")


def audit_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "audit_feed")


def pii_match_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pii_match_feed")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def conversations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "conversations")
