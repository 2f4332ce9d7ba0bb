"""Views over the campaign mart: unit economics, rollups and running totals.

The mart has one row per day and utm triple, so everything here works on a
small, already aggregated table. The payback report works on the same grain,
from the funnel counts and the full spend rather than the mart's cost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.metrics import (
    metric_aov, metric_cpl, metric_cppu, metric_cpu, metric_roi, percent, unit_metric_columns,
)
from clickmart.functions.predicates import is_attributed_purchase, to_day, week_start
from clickmart.operators.funnel import converting_campaign_days
from clickmart.operators.quality import leads_current_state
from clickmart.rules import DEFAULT_RULES, Rules
from clickmart.sources.schemas import MART_KEY, UTM

COUNT_SUMS = ["visitors_count", "leads_count", "purchases_count", "revenue"]


def unit_economics(mart: DataFrame, division: str = "exact") -> DataFrame:
    """Seven ratios per converting campaign-day; the day itself is not output."""
    return converting_campaign_days(mart).select(*UTM, *unit_metric_columns(division))


def campaign_unit_metrics_all(mart: DataFrame) -> DataFrame:
    """The seven ratios for every mart row, day included."""
    return mart.select("visit_date", *UTM, *unit_metric_columns("exact"))


def _sum_counts(mart: DataFrame, keys: list) -> DataFrame:
    return mart.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in COUNT_SUMS],
                                   F.sum("total_cost").alias("total_cost"))


def campaign_totals(mart: DataFrame) -> DataFrame:
    """Whole-period totals and ratios per utm triple."""
    totals = _sum_counts(mart, UTM)
    return totals.select(
        *UTM, *COUNT_SUMS, "total_cost",
        metric_roi("revenue", "total_cost").alias("roi"),
        metric_cpl("total_cost", "leads_count").alias("cpl"),
        metric_cppu("total_cost", "purchases_count").alias("cppu"),
        metric_aov("revenue", "purchases_count").alias("aov"))


def source_unit_economics(mart: DataFrame) -> DataFrame:
    """Whole-period funnel and ratios per utm_source."""
    totals = _sum_counts(mart, ["utm_source"])
    return totals.select(
        "utm_source", *COUNT_SUMS, "total_cost",
        metric_cpu("total_cost", "visitors_count").alias("cpu"),
        metric_cpl("total_cost", "leads_count").alias("cpl"),
        metric_cppu("total_cost", "purchases_count").alias("cppu"),
        metric_roi("revenue", "total_cost").alias("roi"))


def source_daily_roi(mart: DataFrame) -> DataFrame:
    """Funnel, cost, ROI and cost per paying user per day and utm_source."""
    totals = _sum_counts(mart, ["visit_date", "utm_source"])
    return totals.select(
        "visit_date", "utm_source", *COUNT_SUMS, "total_cost",
        metric_roi("revenue", "total_cost").alias("roi"),
        metric_cppu("total_cost", "purchases_count").alias("cppu"))


def campaign_payback_days(funnel_counts: DataFrame, costs: DataFrame) -> DataFrame:
    """Days from each campaign's first spend until its revenue covers its cost.

    The daily series of a utm triple joins attributed revenue (on the click
    day) with all of its spend, including days without attributed visitors, so
    no cost is left out. Running sums go over days in order; the payback day
    is the first day on or after the first day with spend where cumulative
    revenue reaches cumulative cost. ``payback_date`` and ``payback_days`` are
    null for a campaign that has not paid back. Only triples with spend above
    zero appear. A row with an unknown day or label cannot be placed on a
    campaign's timeline and is left out of the series.
    """
    # A null key matches nothing in the full join, so such rows come out
    # unmatched and are dropped after it. Filtering there rather than on the
    # inputs keeps the attribution plan identical to the mart's, so Spark can
    # reuse its visit-log exchange.
    placed = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in MART_KEY])
    zero = F.lit(0).cast("bigint")
    daily = funnel_counts.select(*MART_KEY, "revenue").join(
        costs.select(*MART_KEY, "total_cost"), MART_KEY, "full").where(placed).select(
        *MART_KEY,
        F.coalesce("revenue", zero).alias("revenue"),
        F.coalesce("total_cost", zero).alias("cost"))
    campaign = Window.partitionBy(*UTM)
    running = campaign.orderBy("visit_date").rowsBetween(Window.unboundedPreceding,
                                                         Window.currentRow)
    series = daily.select(
        *MART_KEY, "revenue", "cost",
        F.sum("revenue").over(running).alias("cumulative_revenue"),
        F.sum("cost").over(running).alias("cumulative_cost"),
        F.min(F.when(F.col("cost") > 0, F.col("visit_date"))).over(campaign)
        .alias("first_spend_date"))
    covered = ((F.col("visit_date") >= F.col("first_spend_date"))
               & (F.col("cumulative_cost") > 0)
               & (F.col("cumulative_revenue") >= F.col("cumulative_cost")))
    per_campaign = series.groupBy(*UTM).agg(
        F.min("first_spend_date").alias("first_spend_date"),
        F.min(F.when(covered, F.col("visit_date"))).alias("payback_date"),
        F.sum("cost").alias("total_cost"),
        F.sum("revenue").alias("total_revenue"))
    return per_campaign.where(F.col("first_spend_date").isNotNull()).select(
        *UTM, "first_spend_date", "payback_date",
        F.datediff("payback_date", "first_spend_date").alias("payback_days"),
        "total_cost", "total_revenue")


def weekly_campaign_funnel(mart: DataFrame) -> DataFrame:
    """The mart rolled up to Monday-started weeks."""
    totals = _sum_counts(mart, [week_start("visit_date").alias("week_start"), *UTM])
    return totals.select("week_start", *UTM, *COUNT_SUMS, "total_cost")


def campaign_cumulative_revenue(mart: DataFrame) -> DataFrame:
    """Running revenue, cost and purchases per utm triple over days."""
    running = (Window.partitionBy(*UTM).orderBy(F.col("visit_date").asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return mart.select(
        "visit_date", *UTM,
        F.sum("revenue").over(running).alias("cumulative_revenue"),
        F.sum("total_cost").over(running).alias("cumulative_cost"),
        F.sum("purchases_count").over(running).alias("cumulative_purchases"))


def campaign_rolling_unit_economics(mart: DataFrame, costs: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-calendar-day sums and ratios per campaign-day of the mart.

    Each mart row sums the rows of the same utm triple (null labels grouped
    together, as in the mart) dated from ``days - 1`` days before it up to it.
    Spend comes from ``costs``, so days without a credited visitor count too;
    as in the mart, spend without a full triple matches nothing. Rows with an
    unknown day are left out, as they have no place in a trailing window.
    """
    day_number = F.unix_date("visit_date")
    trailing = (Window.partitionBy(*UTM).orderBy(day_number)
                .rangeBetween(-(days - 1), Window.currentRow))
    suffix = f"_{days}d"
    counts = mart.where(F.col("visit_date").isNotNull()).select("visit_date", *UTM, *COUNT_SUMS)
    spent = costs.select("visit_date", *UTM, "total_cost").dropna(subset=["visit_date", *UTM])
    # Both sides have one row per campaign-day; visitors_count marks the days of the mart.
    daily = counts.unionByName(spent, allowMissingColumns=True).groupBy("visit_date", *UTM).agg(
        *[F.sum(c).alias(c) for c in [*COUNT_SUMS, "total_cost"]])
    rolled = daily.select(
        "visit_date", *UTM, F.col("visitors_count").isNotNull().alias("_in_mart"),
        *[F.sum(c).over(trailing).alias(f"{c}{suffix}") for c in [*COUNT_SUMS, "total_cost"]]
    ).where("_in_mart").drop("_in_mart")
    return rolled.select(
        "*",
        metric_cpl(f"total_cost{suffix}", f"leads_count{suffix}").alias(f"cpl{suffix}"),
        metric_cppu(f"total_cost{suffix}", f"purchases_count{suffix}").alias(f"cppu{suffix}"),
        metric_roi(f"revenue{suffix}", f"total_cost{suffix}").alias(f"roi{suffix}"))


def campaign_daily_conversion(mart: DataFrame) -> DataFrame:
    """Visitor-to-lead and lead-to-purchase rates per campaign-day."""
    return mart.select(
        "visit_date", *UTM,
        percent("leads_count", "visitors_count").alias("visitor_to_lead_cr"),
        percent("purchases_count", "leads_count").alias("lead_to_purchase_cr"))


def first_click_cohorts(first_visits: DataFrame, leads: DataFrame, ads: DataFrame,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Visitors grouped by the week and source of their first paid click.

    ``first_visits`` has one row per visitor (the earliest paid visit). Every
    lead of a visitor created at or after that click counts for the cohort,
    not only the credited one, so this is the cohort's whole later value. A lead
    that was exported several times counts once, in its latest state.
    Weekly spend of the same source (both platforms, by spend day) sits beside
    it; it is null where the source spent nothing that week.

    Each lead meets at most one first visit, so rows never multiply; leads are
    reduced per visitor before they are joined back to the cohort table.
    """
    visits = first_visits.select("visitor_id", "visit_date", "utm_source")
    matched = leads_current_state(leads, rules).where(F.col("visitor_id").isNotNull()).join(
        visits.select(F.col("visitor_id").alias("_v"), F.col("visit_date").alias("_first")),
        (F.col("visitor_id") == F.col("_v")) & (F.col("created_at") >= F.col("_first")))
    per_visitor = matched.groupBy("visitor_id").agg(
        F.count("lead_id").alias("leads_count"),
        F.count(F.when(is_attributed_purchase(rules), True)).alias("purchases_count"),
        F.sum(F.when(is_attributed_purchase(rules), F.col("amount"))).alias("revenue"))
    zero = F.lit(0).cast("bigint")
    cohorts = visits.join(per_visitor, "visitor_id", "left").groupBy(
        week_start(to_day("visit_date")).alias("cohort_week"), "utm_source").agg(
        F.count(F.lit(1)).alias("visitors_count"),
        F.coalesce(F.sum("leads_count"), zero).alias("leads_count"),
        F.coalesce(F.sum("purchases_count"), zero).alias("purchases_count"),
        F.coalesce(F.sum("revenue"), zero).alias("revenue"))
    weekly_spend = ads.groupBy(week_start("campaign_date").alias("cohort_week"), "utm_source").agg(
        F.sum("daily_spent").alias("spend"))
    return cohorts.join(weekly_spend, ["cohort_week", "utm_source"], "left").select(
        "cohort_week", "utm_source", "visitors_count", "leads_count", "purchases_count",
        "revenue", "spend", metric_roi("revenue", "spend").alias("roi"))
