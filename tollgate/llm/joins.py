"""Joins that stay even when a few keys hold a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 32


def salt(spread_by: str, salts: int = SALTS) -> Column:
    """The part, of ``salts``, that a row of a key goes to."""
    return F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int")


def salted_join(rows: DataFrame, lookup: DataFrame, on: Sequence[str], spread_by: str,
                how: str = "inner", salts: int = SALTS, only: str | None = None) -> DataFrame:
    """Join many narrow ``rows`` to a ``lookup`` with one row per key.

    The rows of a key are dealt over ``salts`` partitions by a hash of ``spread_by``, and the
    lookup is repeated for each, so a key that a third of all rows share doesn't end in one task.
    If most keys have few rows, a column ``only`` of the lookup can list the salts of those rows, and it is
    repeated for these alone.
    """
    salted = rows.withColumn("_salt", salt(spread_by, salts))
    each = F.col(only) if only else F.sequence(F.lit(0), F.lit(salts - 1))
    repeated = lookup.withColumn("_salt", F.explode(each)).drop(*([only] if only else []))
    return salted.join(repeated, [*on, "_salt"], how).drop("_salt")
