"""Load the star from CSV exports, with each row accounted for.

A row gets the first outcome that applies: ``invalid`` (an id, number or time is missing or can't be read),
``orphan`` (a row it refers to was not loaded), ``repeated`` (another row with its id, or with its department
name, was loaded instead) or ``loaded``.  Rows are written with their outcome, so those that were not loaded
can be mended and loaded later.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tollgate.plans.normalize import STAR_REFERENCES, StarValidationError, failing_checks
from tollgate.sources.csv import read_csv_by_name
from tollgate.sources.schemas import STAR_SCHEMAS, STAR_TABLES
from tollgate.sources.store import StarStore, new_batch_id

OUTCOMES = ("invalid", "orphan", "repeated", "loaded")


def with_outcomes(name: str, received: DataFrame, loaded: dict[str, DataFrame]) -> DataFrame:
    """Rows of star table ``name`` with their ``outcome``, and as ``received`` if they weren't loaded.

    ``received`` has the table's columns as text.  ``loaded`` holds the tables it refers to.
    """
    schema = STAR_SCHEMAS[name]
    key = schema.fieldNames()[0]
    typed = received.select(
        *[F.coalesce(f.name, F.lit("")).alias(f.name) if isinstance(f.dataType, StringType)
          else F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields],
        F.struct(*schema.fieldNames()).alias("received"))
    any_of = lambda flags: reduce(Column.__or__, flags, F.lit(False))
    invalid = any_of(F.col(f.name).isNull() for f in schema.fields if not isinstance(f.dataType, StringType))
    parents = [(column, parent, parent_key) for child, column, parent, parent_key, _ in STAR_REFERENCES if child == name]
    for column, parent, parent_key in parents:
        typed = typed.join(loaded[parent].select(F.col(parent_key).alias(column), F.lit(True).alias(f"_{parent}")),
                           column, "left")
    orphan = any_of(F.col(f"_{parent}").isNull() for _, parent, _ in parents)
    judged = typed.withColumn("outcome", F.when(invalid, "invalid").when(orphan, "orphan"))
    # Rows that have an outcome are spread by their content: many can lack an id.
    rest = F.when(F.col("outcome").isNotNull(), F.xxhash64("received"))
    first = lambda *by: F.row_number().over(Window.partitionBy("outcome", rest, by[0]).orderBy(*by[1:])) == 1
    judged = judged.withColumn("outcome", F.when(F.col("outcome").isNull() & ~first(
        key, F.xxhash64("received")), "repeated").otherwise(F.col("outcome")))
    if name == "departments":
        judged = judged.withColumn("outcome", F.when(F.col("outcome").isNull() & ~first(
            "department_name", key), "repeated").otherwise(F.col("outcome")))
    return judged.select(*schema.fieldNames(), F.when(F.col("outcome").isNotNull(), F.col("received")).alias("received"),
                         F.coalesce("outcome", F.lit("loaded")).alias("outcome"))


def load_star_from_csv(spark: SparkSession, exports: dict[str, str], store: StarStore) -> DataFrame:
    """Replace the star in ``store`` by the CSV exports: a folder of files for each star table.

    Returns table_name, outcome and row_count for every table and outcome.  The rows and their outcomes
    are kept in a new folder beside the store.  The old star stays if the load fails.
    """
    folder, loaded, counts = f"{store.root}_received/{new_batch_id()}", {}, []
    for name in STAR_TABLES:
        received = read_csv_by_name(spark, exports[name], STAR_SCHEMAS[name].fieldNames())
        rows = with_outcomes(name, received, loaded)
        rows.write.mode("errorifexists").partitionBy("outcome").parquet(f"{folder}/{name}")
        rows = spark.read.schema(rows.schema).parquet(f"{folder}/{name}")
        loaded[name] = rows.where("outcome = 'loaded'").select(*STAR_SCHEMAS[name].fieldNames())
        counts.append(rows.agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES])
                      .unpivot([], list(OUTCOMES), "outcome", "row_count")
                      .select(F.lit(name).alias("table_name"), "outcome", "row_count"))
    version = store.stage(loaded)
    bad = failing_checks(store.read(version))
    if bad:
        raise StarValidationError(f"star version {version} fails: {', '.join(bad)}")
    store.publish(version)
    return reduce(DataFrame.unionByName, counts)
