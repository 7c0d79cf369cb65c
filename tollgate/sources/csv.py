"""CSV load and export.

Loading binds columns by the header of each file, not by position: every column is read as text,
the wanted ones are selected by name (a missing one is an error naming it) and cast.  Empty
text fields load as empty strings, as the exporting tools meant them.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tollgate.sources.store import Versions


class MissingColumnError(ValueError):
    """A CSV lacks a column the load needs."""


def _headers(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """(file, header) for each CSV file whose first lines name any wanted column."""
    named = reduce(Column.__or__, (F.col("value").contains(name) for name in names))
    lines = (spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), "value")
             .withColumn("at", F.monotonically_increasing_id()).where(named))
    return lines.groupBy("file").agg(F.min_by("value", "at").alias("header"))


def read_csv_by_name(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """The columns ``names`` of UTF-8 CSV files as text, found by the header of each file.

    Files may order their columns differently and have others besides.  An empty field is null.
    A file without one of the columns is an error.
    """
    headers = _headers(spark, path, names)
    # One for each way in which files order their columns.
    orders = {line: next(csv.reader([line.removeprefix("\ufeff")]))
              for line in (r.header for r in headers.select("header").distinct().collect())}
    for order in orders.values() or [[]]:
        missing = [name for name in names if name not in order]
        if missing:
            raise MissingColumnError(f"CSV at {path} lacks column(s): {', '.join(missing)}")
    widths = {len(order) for order in orders.values()}
    schema = StructType([StructField(f"_{i}", StringType()) for i in range(max(widths))])
    rows = (spark.read.schema(schema).option("header", True).option("encoding", "UTF-8")
                 .option("quote", '"').option("escape", '"').option("multiLine", True)
                 .option("mode", "FAILFAST" if len(widths) == 1 else "PERMISSIVE").csv(path))
    if len(orders) == 1:
        order, = orders.values()
        return rows.select(*[F.col(f"_{order.index(name)}").alias(name) for name in names])
    known = rows.select("*", F.col("_metadata.file_path").alias("file")).join(headers, "file", "left")
    unnamed = F.raise_error(F.concat(F.lit("no known header in "), "file"))
    return known.select(*[reduce(
        lambda found, line: found.when(F.col("header") == line, F.col(f"_{orders[line].index(name)}")),
        orders, F.when(F.col("header").isNull(), unnamed)).alias(name) for name in names])


def load_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load UTF-8 CSV with headers; pick ``schema``'s columns by name and cast them."""
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType):
            # CSV cannot tell an empty text from a missing one; both mean "".
            cols.append(F.coalesce(c, F.lit("")).alias(f.name))
        else:
            cols.append(F.nullif(c, F.lit("")).cast(f.dataType).alias(f.name))
    return read_csv_by_name(spark, path, schema.fieldNames()).select(*cols)


def export_csv(df: DataFrame, target: str, columns: list[str]) -> str:
    """Export ``columns`` of ``df`` in that order as UTF-8 CSV with a header under ``target``.

    Each export is a new version folder published when complete; it replaces the earlier
    export as the one ``read_export`` returns, and nothing earlier is deleted.  Null text is
    an empty field; fields are quoted where needed.  Returns the version's folder.
    """
    versions = Versions(df.sparkSession, target)
    version = versions.new_version()
    path = versions.path(version)
    (df.select(*columns).write.mode("errorifexists")
       .option("header", True).option("encoding", "UTF-8")
       .option("quote", '"').option("escape", '"').option("emptyValue", '""')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))
    versions.publish(version)
    return path


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files back with every column as text."""
    return (spark.read.option("header", True).option("encoding", "UTF-8")
                 .option("quote", '"').option("escape", '"').option("multiLine", True)
                 .option("inferSchema", False).csv(path))


def read_export(spark: SparkSession, target: str) -> DataFrame:
    """The current export under ``target``, every column as text."""
    version = Versions(spark, target).current()
    if version is None:
        raise FileNotFoundError(f"no export under {target}")
    return read_csv_text(spark, Versions(spark, target).path(version))
