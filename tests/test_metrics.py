"""Rounding, truncating division and correlation on known vectors."""

import pytest
from pyspark.sql import functions as F

from clickmart.functions.metrics import percent, ratio, unit_metric_columns
from clickmart.functions.stats import pearson


def one(spark, column):
    return spark.range(1).select(column.alias("v")).first()["v"]


def test_decimal_rounding_half_away_from_zero(spark):
    assert one(spark, percent(F.lit(23), F.lit(160))) == 14.38
    assert one(spark, ratio(F.lit(201), F.lit(200))) == 1.01
    assert one(spark, ratio(F.lit(-201), F.lit(200))) == -1.01
    assert one(spark, ratio(F.lit(1), F.lit(0))) is None
    assert one(spark, ratio(F.lit(None).cast("bigint"), F.lit(3))) is None


@pytest.mark.parametrize("division, expected", [
    ("exact", (7542.05, 210.23, 216.54, 866.16, 16548.10, 0.0, 66192.40)),
    ("integer", (7500.0, 210.0, 216.0, 866.0, 16548.0, 0.0, 66192.0)),
])
def test_unit_metric_vectors(spark, division, expected):
    row = spark.createDataFrame(
        [(103, 21654, 100, 25, 1654810)],
        "visitors_count bigint, total_cost bigint, leads_count bigint, purchases_count bigint, revenue bigint")
    got = row.select(*unit_metric_columns(division)).first()
    assert tuple(got) == pytest.approx(expected)


def test_integer_division_truncates_toward_zero(spark):
    row = spark.createDataFrame([(50, 100, 1, 1, 1)],
                                "total_cost bigint, revenue bigint, visitors_count bigint, "
                                "leads_count bigint, purchases_count bigint")
    loss = spark.createDataFrame([(300, 100, 1, 1, 1)], row.schema)
    assert row.select(*unit_metric_columns("integer")).first()["roi"] == 100.0
    # (100 - 300) / 300 = -0.67 truncates to 0, not -1
    assert loss.select(*unit_metric_columns("integer")).first()["roi"] == 0.0


def test_pearson_pairs_and_degenerate_series(spark):
    pairs = spark.createDataFrame([(1, 1), (2, 3), (4, 4), (90, None)], "x bigint, y bigint")
    assert pairs.agg(pearson("x", "y")).first()[0] == pytest.approx(0.928571, abs=1e-6)
    constant = spark.createDataFrame([(5, 1), (5, 3), (5, 4)], "x bigint, y bigint")
    assert constant.agg(pearson("x", "y")).first()[0] is None
    single = spark.createDataFrame([(1, 2)], "x bigint, y bigint")
    assert single.agg(pearson("x", "y")).first()[0] is None
    empty = spark.createDataFrame([], "x bigint, y bigint")
    assert empty.agg(pearson("x", "y")).first()[0] is None
