"""Campaign tags: their spellings, and the campaigns that carried them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.operators.attribution import project_utm
from clickmart.operators.funnel import campaign_funnel_counts
from clickmart.rules import DEFAULT_RULES, Rules
from clickmart.sources.schemas import UTM

CLEAN = {"utm_source": "clean_source", "utm_medium": "clean_medium", "utm_campaign": "clean_campaign"}
FUNNEL_SUMS = ["visitors_count", "leads_count", "purchases_count", "revenue"]


def clean_tag(value: Column | str) -> Column:
    """Without spaces at the ends, in lower case; null stays null."""
    return F.lower(F.trim(value))


def utm_tag_spellings(sessions: DataFrame, ads: DataFrame) -> DataFrame:
    """Tag triples that differ from their clean form, with the visits and spend under each.

    clean_visits and clean_cost count all triples with the same clean form, so they show
    what would match if tags were cleaned. Visits and ads are counted per exact triple
    first; only distinct triples meet in a window.
    """
    zero = F.lit(0).cast("bigint")
    visits = project_utm(sessions).groupBy(*UTM).agg(F.count("*").alias("visits")).withColumn("total_cost", zero)
    costs = ads.groupBy(*UTM).agg(F.coalesce(F.sum("daily_spent"), zero).alias("total_cost")).withColumn("visits", zero)
    tags = visits.unionByName(costs).groupBy(*UTM).agg(F.sum("visits").alias("visits"), F.sum("total_cost").alias("total_cost"))
    alike = Window.partitionBy(*CLEAN.values())
    cleaned = tags.select(*UTM, *[clean_tag(c).alias(clean) for c, clean in CLEAN.items()], "visits", "total_cost").withColumns(
        {"clean_visits": F.sum("visits").over(alike), "clean_cost": F.sum("total_cost").over(alike)})
    source, medium, campaign = (F.col(c).eqNullSafe(F.col(clean)) for c, clean in CLEAN.items())
    return cleaned.where(~(source & medium & campaign))


def campaign_mart_by_id(attributed: DataFrame, ads: DataFrame, campaign_tags: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Attributed funnel and spend per day and campaign id, whatever the campaign's tags.

    A visit belongs to the campaign that carried its source and campaign tag on that day;
    case and outer spaces don't matter. Of several, the tag that began last counts, then
    the lowest id. Visits of no campaign have a null id; spend without visits stays.
    Visitors are counted per day and tag before they meet the few campaign tags.
    """
    tagged = campaign_funnel_counts(attributed, rules).groupBy(
        "visit_date", clean_tag("utm_source").alias("source"), clean_tag("utm_campaign").alias("campaign")).agg(
        *[F.sum(c).alias(c) for c in FUNNEL_SUMS])
    tags = campaign_tags.select(clean_tag("utm_source").alias("source"), clean_tag("utm_campaign").alias("campaign"),
                                "valid_from", "valid_to", F.col("campaign_id").alias("id"))
    held = (F.col("visit_date") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("visit_date") < F.col("valid_to")))
    owners = tagged.join(tags, ["source", "campaign"]).where(held).groupBy("visit_date", "source", "campaign").agg(
        F.max(F.struct("valid_from", (-F.col("id")).alias("id"))).alias("owner"))
    none = F.lit(None).cast("bigint")
    visitors = tagged.join(owners, ["visit_date", "source", "campaign"], "left").select(
        "visit_date", (-F.col("owner.id")).alias("campaign_id"), *FUNNEL_SUMS, none.alias("total_cost"))
    spend = ads.select(F.col("campaign_date").alias("visit_date"), "campaign_id",
                       *[F.lit(0).cast("bigint").alias(c) for c in FUNNEL_SUMS], F.col("daily_spent").alias("total_cost"))
    return visitors.unionByName(spend).groupBy("visit_date", "campaign_id").agg(
        *[F.sum(c).alias(c) for c in [*FUNNEL_SUMS, "total_cost"]])
