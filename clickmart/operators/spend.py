"""Ad spend: union of the platform exports and its daily rollups.

Exports are unioned with ``UNION ALL`` semantics: a day exported twice counts
twice. Every rollup is a partial + final hash aggregation, so the spend
tables are pre-aggregated before any shuffle or join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.sources.schemas import UTM

SPEND_COLUMNS = ["campaign_date", *UTM, "daily_spent"]


def union_ad_spend(*platforms: DataFrame) -> DataFrame:
    """All platforms' spend rows together, repeats kept."""
    if not platforms:
        raise ValueError("at least one spend export is needed")
    parts = [p.select(*SPEND_COLUMNS) for p in platforms]
    return reduce(DataFrame.unionByName, parts)


def campaign_daily_costs(ads: DataFrame, with_rows: bool = False) -> DataFrame:
    """Spend per day and utm triple; the cost side of the campaign mart.

    ``total_cost`` is null when every spend value of the group is null.
    """
    aggs = [F.sum("daily_spent").alias("total_cost")]
    if with_rows:
        aggs.append(F.count(F.lit(1)).alias("ad_rows"))
    return ads.groupBy(F.col("campaign_date").alias("visit_date"), *UTM).agg(*aggs)


def daily_total_spend(ads: DataFrame) -> DataFrame:
    """Spend per day over all platforms; 0 when every value is null."""
    return ads.groupBy(F.col("campaign_date").alias("visit_day")).agg(
        F.coalesce(F.sum("daily_spent"), F.lit(0).cast("bigint")).alias("total_spent"))


def channel_spend_daily(ads: DataFrame) -> DataFrame:
    """Spend per source per day, ordered by day then source."""
    daily = ads.groupBy("utm_source", F.col("campaign_date").alias("visit_date")).agg(
        F.sum("daily_spent").alias("cost"))
    return daily.orderBy(F.col("visit_date").asc_nulls_last(), F.col("utm_source").asc_nulls_last())


def channel_spend_monthly(ads: DataFrame) -> DataFrame:
    """Spend and active days per source per calendar month."""
    return ads.groupBy("utm_source", F.trunc("campaign_date", "month").alias("month")).agg(
        F.sum("daily_spent").alias("cost"),
        F.count_distinct("campaign_date").alias("active_days"))


def spend_tags(ads: DataFrame) -> DataFrame:
    """Distinct utm triples that appear in any spend export."""
    return ads.select(*UTM).distinct()
