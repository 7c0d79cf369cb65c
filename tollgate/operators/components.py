"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.session import fresh_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for each node of edges (a, b); a component is named by its smallest id.

    Alternates two steps until nothing changes: every node links its larger neighbours to its
    smallest neighbour, then every node links its smaller neighbours to the smallest of them.
    Long chains shrink to stars in a logarithmic number of rounds.  Each round is written
    as a table, which cuts the lineage.
    """
    edges = _written(_ordered(edges))
    before = None
    while before != (now := edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b")
                                      .cast("decimal(38,0)"))).first()):
        before = now
        edges = _written(_small_star(_large_star(edges)))
    members = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.union(edges.select("b", "b")).distinct()


def _written(edges: DataFrame) -> DataFrame:
    folder = fresh_dir(edges.sparkSession, "components")
    edges.write.parquet(folder)
    return edges.sparkSession.read.parquet(folder)


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges with a > b."""
    return (edges.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return _ordered(both.join(least, "a").where("b > a").select(F.col("b").alias("a"),
                                                                F.col("least").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    linked = edges.join(least, "a")
    return _ordered(linked.select(F.col("b").alias("a"), F.col("least").alias("b"))
                    .union(least.select("a", "least")))
