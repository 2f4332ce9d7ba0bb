"""Organic traffic series and its lagged correlation with ad spend.

The series has one element per observed day (days are not filled in), so a
lag of k means k elements later, not k calendar days. Organic visits without
a time form one extra element at the end, with no spend.

The lag step orders the series globally. The series holds one row per
calendar day (per platform), so that ordering stays small however large the
visit log grows; all heavy work happens in the aggregations before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.functions.predicates import is_organic_source, to_day
from clickmart.functions.stats import pearson
from clickmart.rules import DEFAULT_RULES, Rules

DEFAULT_MAX_LAG = 7


def organic_sessions(sessions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Visits whose source is present and is not an ad platform."""
    return sessions.where(is_organic_source("source", rules)).select(
        "visitor_id", "visit_date", "source", "medium", "campaign",
        to_day("visit_date").alias("visit_day"))


def daily_organic_users(sessions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Exact distinct organic visitors per day.

    Deduplicates (day, visitor) first with a partial aggregation, then counts,
    which keeps one hot visitor from landing in a single task.
    """
    pairs = organic_sessions(sessions, rules).select("visit_day", "visitor_id").distinct()
    return pairs.groupBy("visit_day").agg(F.count("visitor_id").alias("organic_users"))


def organic_spend_daily(organic: DataFrame, spend: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Organic users beside the day's spend; spend 0 where none was recorded.

    ``spend`` has ``visit_day``, ``total_spent`` and any extra ``keys``.
    """
    keys = keys or []
    joined = organic.join(spend, [*keys, "visit_day"], "left")
    return joined.select(*keys, "visit_day", "organic_users",
                         F.coalesce(F.col("total_spent"), F.lit(0).cast("bigint")).alias("ad_spent"))


def shift_organic_users(daily: DataFrame, max_lag: int = DEFAULT_MAX_LAG,
                        keys: list[str] | None = None) -> DataFrame:
    """Add ld_1..ld_k: organic users 1..k elements later, null past the end."""
    keys = keys or []
    window = Window.orderBy(F.col("visit_day").asc_nulls_last())
    if keys:
        window = Window.partitionBy(*keys).orderBy(F.col("visit_day").asc_nulls_last())
    shifted = [F.lead("organic_users", k).over(window).alias(f"ld_{k}") for k in range(1, max_lag + 1)]
    return daily.select(*keys, "visit_day", "organic_users", "ad_spent", *shifted)


def lag_correlations(shifted: DataFrame, spark: SparkSession, max_lag: int = DEFAULT_MAX_LAG,
                     keys: list[str] | None = None, key_values: list[tuple] | None = None) -> DataFrame:
    """Pearson correlation of ad_spent with ld_k, one row per lag (and key).

    Always returns every lag 1..max_lag (for every key in ``key_values``),
    with a null coefficient where fewer than two pairs exist or a side is
    constant.
    """
    keys = keys or []
    lag_cols = [f"ld_{k}" for k in range(1, max_lag + 1)]
    long = shifted.unpivot([*keys, "ad_spent"], lag_cols, "lag", "organic_later")
    long = long.withColumn("lag_day", F.substring("lag", 4, 9).cast("int"))
    coeffs = long.groupBy(*keys, "lag_day").agg(pearson("ad_spent", "organic_later").alias("correlation"))
    lags = spark.range(1, max_lag + 1).select(F.col("id").cast("int").alias("lag_day"))
    if keys:
        labels = spark.createDataFrame(key_values or [], ", ".join(f"{k} string" for k in keys))
        frame = labels.withColumn("lag_day", F.explode(F.sequence(F.lit(1), F.lit(max_lag))))
    else:
        frame = lags
    return (frame.join(coeffs, [*keys, "lag_day"], "left")
            .select(*keys, "lag_day", "correlation")
            .orderBy(*[F.col(k).asc_nulls_last() for k in keys], "lag_day"))
