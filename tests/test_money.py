"""Exact money and half-up rounding."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tollgate.functions.money import ratio_half_up, round_money, token_cost


def test_token_cost_example(spark):
    df = spark.createDataFrame([(100, 200), (None, 5), (0, 0)], "i long, o long")
    got = [r.c for r in df.select(token_cost("i", "o").alias("c")).collect()]
    assert got == [Decimal("0.003300"), Decimal("0.000075"), Decimal("0.000000")]


def test_token_cost_other_prices(spark):
    df = spark.createDataFrame([(1000, 1000)], "i long, o long")
    assert df.select(token_cost("i", "o", 0.25, 1.25).alias("c")).first().c == Decimal("0.001500")


def test_round_money_half_up(spark):
    df = spark.createDataFrame([("1.005",), ("2.344999",), ("-1.005",)], "s string")
    got = [r.v for r in df.select(round_money(F.col("s").cast("decimal(18,6)"), 2).alias("v")).collect()]
    assert got == [1.01, 2.34, -1.01]


def _expected(n, d, places, factor):
    if d == 0:
        return None
    exact = Decimal(factor * n) / Decimal(d)
    return float(exact.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**6, 10**6)),
                min_size=1, max_size=20),
       st.sampled_from([0, 2, 3]), st.sampled_from([1, 100]))
def test_ratio_half_up_matches_decimal(spark, pairs, places, factor):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.v for r in df.select(ratio_half_up("n", "d", places, factor).alias("v")).collect()]
    assert got == [_expected(n, d, places, factor) for n, d in pairs]


def test_ratio_half_up_ties(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (1, 200), (0, 5)], "n long, d long")
    got = [r.v for r in df.select(ratio_half_up("n", "d", 2, 100).alias("v")).collect()]
    assert got == [12.5, 33.33, 66.67, 0.5, 0.0]
