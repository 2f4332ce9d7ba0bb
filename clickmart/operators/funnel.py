"""Daily series and the day x campaign mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.metrics import percent
from clickmart.functions.predicates import is_attributed_purchase, is_purchase, is_successful_sale, to_day
from clickmart.rules import DEFAULT_RULES, Rules
from clickmart.sources.schemas import MART_KEY, UTM

MART_COLUMNS = ["utm_source", "utm_medium", "utm_campaign", "total_cost", "visitors_count",
                "visit_date", "leads_count", "purchases_count", "revenue"]
TOP_COLUMNS = ["visit_date", *UTM, "visitors_count", "total_cost", "leads_count",
               "purchases_count", "revenue"]


def daily_visits(sessions: DataFrame) -> DataFrame:
    """Visit rows per calendar day (not distinct visitors)."""
    return sessions.groupBy(to_day("visit_date").alias("visit_date")).agg(
        F.count(F.lit(1)).alias("visits_count"))


def daily_leads(leads: DataFrame) -> DataFrame:
    """Lead rows per creation day, whatever their lead_id."""
    return leads.groupBy(to_day("created_at").alias("visit_date")).agg(
        F.count(F.lit(1)).alias("leads_count"))


def daily_lead_outcomes(leads: DataFrame, rules: Rules = DEFAULT_RULES,
                        with_any_rule: bool = True) -> DataFrame:
    """Leads with an id, their successful sales and (optionally) purchases by either rule."""
    has_id = F.col("lead_id").isNotNull()
    aggs = [
        F.count("lead_id").alias("leads_count"),
        F.count(F.when(has_id & is_successful_sale(rules=rules), True)).alias("purchases_count"),
    ]
    if with_any_rule:
        aggs.append(F.count(F.when(has_id & is_purchase(rules=rules), True))
                    .alias("purchases_any_rule"))
    return leads.groupBy(to_day("created_at").alias("visit_date")).agg(*aggs)


def join_daily_visits_leads(visits: DataFrame, leads: DataFrame) -> DataFrame:
    """Daily visits with the same day's lead count.

    A day without leads keeps a null count (not 0); a day without visits is
    absent; the null-date visit row matches nothing.
    """
    return visits.join(leads, "visit_date", "left").select("visit_date", "visits_count", "leads_count")


def click_to_lead_conversion(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Leads created per day over visits that day, in percent.

    Visits and leads are not matched, so the rate can exceed 100.
    """
    joined = join_daily_visits_leads(daily_visits(sessions), daily_leads(leads))
    return joined.withColumn("cr", percent("leads_count", "visits_count"))


def order_by_day(series: DataFrame, key: str = "visit_date", *then: str) -> DataFrame:
    """A chart series in ascending day order (unknown day last), then ``then`` keys."""
    return series.orderBy(F.col(key).asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in then])


def lead_to_payment_conversion(leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Successful sales over leads per creation day, in percent, ordered by day."""
    outcomes = daily_lead_outcomes(leads, rules, with_any_rule=False)
    return order_by_day(outcomes.select(
        "visit_date", "leads_count", "purchases_count",
        percent("purchases_count", "leads_count").alias("leads_to_payment_cr")))


def campaign_funnel_counts(attributed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Attributed visitors, leads, purchases and revenue per click day and utm triple.

    Revenue lands on the click's day, not the sale's.
    """
    purchase = is_attributed_purchase(rules)
    return attributed.groupBy(to_day("visit_date").alias("visit_date"), *UTM).agg(
        F.count("visitor_id").alias("visitors_count"),
        F.count("lead_id").alias("leads_count"),
        F.count(F.when(purchase, True)).alias("purchases_count"),
        F.coalesce(F.sum(F.when(purchase, F.col("amount"))), F.lit(0).cast("bigint"))
        .alias("revenue"),
    )


def join_campaign_costs(funnel: DataFrame, costs: DataFrame) -> DataFrame:
    """Attach spend to funnel groups by day and exact utm triple.

    A null key matches nothing, so its cost stays null; spend without a funnel
    group is dropped. Both sides are one row per key, so adaptive execution
    can broadcast whichever side is measured small at run time.
    """
    return funnel.join(costs.select(*MART_KEY, "total_cost"), MART_KEY, "left").select(
        *MART_COLUMNS)


def campaign_mart(attributed: DataFrame, costs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The day x campaign mart (unordered)."""
    return join_campaign_costs(campaign_funnel_counts(attributed, rules), costs)


def mart_order() -> list:
    """Revenue descending, day ascending, visitors descending, utm ascending; nulls last."""
    return [
        F.col("revenue").desc_nulls_last(),
        F.col("visit_date").asc_nulls_last(),
        F.col("visitors_count").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in UTM],
    ]


def rank_campaigns_by_revenue(mart: DataFrame, n: int | None = None) -> DataFrame:
    """Mart rows by revenue, then day, visitors and utm triple; optionally the first n."""
    ordered = mart.orderBy(*mart_order())
    return ordered.limit(n) if n is not None else ordered


def converting_campaign_days(mart: DataFrame) -> DataFrame:
    """Mart rows with at least one purchase (hence a visitor and a lead)."""
    return mart.where(F.col("purchases_count") > 0)
