"""What attribution showed in the past, and what recent clicks may still bring.

Both follow each visitor through the days on which they clicked: at the end of such
a day its last paid click holds the credit, until the end of the next such day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.predicates import is_attributed_purchase, to_day
from clickmart.operators.attribution import (
    LEAD_COLUMNS, attribute_last_paid_click, join_visits_to_leads, lead_key, paid_sessions, visit_order)
from clickmart.rules import DEFAULT_RULES, Rules
from clickmart.sources.schemas import MART_KEY, UTM

COUNTS = ["visitors_count", "leads_count", "purchases_count", "revenue"]

# Days after a click in which its lead is expected.
FORECAST_DAYS = 14


def last_clicks_of_days(sessions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The last paid click of each visitor and day, with the visitor's next day of such a
    click in next_day, null after the last. Visits without a time are left out."""
    paid = paid_sessions(sessions, rules).where("visitor_id is not null and visit_date is not null")
    paid = paid.withColumn("click_day", to_day("visit_date"))
    last = Window.partitionBy("visitor_id", "click_day").orderBy(*visit_order())
    days = paid.withColumn("_place", F.row_number().over(last)).where("_place = 1").drop("_place")
    return days.withColumn("next_day", F.lead("click_day").over(Window.partitionBy("visitor_id").orderBy("click_day")))


def campaign_mart_history(sessions: DataFrame, leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The funnel counts of each click day and utm triple at the end of every day on which
    they changed (as_of_date).

    A click adds a visitor on its own day and its lead on the day the lead came; both go
    once a later click takes the credit. These changes are summed per day before they are
    added up over time, so the work grows with the clicks and not with the days looked back on.
    """
    clicks = last_clicks_of_days(sessions, rules)
    # A lead falls between two clicks of its visitor, so it meets one click at most.
    credited = join_visits_to_leads(clicks, leads, "inner").where("next_day is null or to_date(created_at) < next_day")
    credited = credited.groupBy("visitor_id", "click_day", "next_day", *UTM).agg(F.min(lead_key()).alias("_lead")).select(
        "click_day", "next_day", *UTM, *[f"_lead.{c}" for c in LEAD_COLUMNS])

    none, purchase = F.lit(0).cast("bigint"), is_attributed_purchase(rules)
    one_if = lambda condition: F.when(condition, 1).otherwise(0).cast("bigint")
    gained = clicks.select("click_day", "next_day", *UTM, F.col("click_day").alias("from_day"),
                           F.lit(1).cast("bigint").alias("visitors_count"), *[none.alias(c) for c in COUNTS[1:]])
    gained = gained.unionByName(credited.select(
        "click_day", "next_day", *UTM, to_day("created_at").alias("from_day"), none.alias("visitors_count"),
        one_if(F.col("lead_id").isNotNull()).alias("leads_count"), one_if(purchase).alias("purchases_count"),
        F.when(purchase, F.coalesce("amount", none)).otherwise(none).alias("revenue")))
    each = gained.select(F.col("click_day").alias("visit_date"), *UTM, F.explode(F.array(
        F.struct(F.col("from_day").alias("as_of_date"), *COUNTS),
        F.struct(F.col("next_day").alias("as_of_date"), *[(-F.col(c)).alias(c) for c in COUNTS]))).alias("change"))
    changes = each.select(*MART_KEY, "change.*").where("as_of_date is not null").groupBy(*MART_KEY, "as_of_date").agg(
        *[F.sum(c).alias(c) for c in COUNTS]).where(" or ".join(f"{c} != 0" for c in COUNTS))
    so_far = Window.partitionBy(*MART_KEY).orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(*MART_KEY, "as_of_date", *[F.sum(c).over(so_far).alias(c) for c in COUNTS])


def later_lead_rates(clicks: DataFrame, leads: DataFrame, last_day: Column) -> DataFrame:
    """How often a click without a lead ``age`` days after its day still brings one within
    FORECAST_DAYS of the click: rows (age, rate), one per age at most.

    Learns from clicks of at least FORECAST_DAYS before the last day, each as long as no
    later click of the visitor took its place, which is how recent clicks are seen too.
    """
    known = clicks.where(F.date_add("click_day", FORECAST_DAYS) <= last_day)
    found = join_visits_to_leads(known.select("visitor_id", "visit_date", "click_day"), leads, "inner").where(
        F.col("created_at") < F.col("visit_date") + F.expr(f"interval '{24 * FORECAST_DAYS}' hour"))
    first = found.groupBy("visitor_id", "click_day").agg(F.min(to_day("created_at")).alias("lead_day"))
    # Clicks that fared alike are counted together before they are laid out over the ages.
    kinds = known.join(first, ["visitor_id", "click_day"], "left").groupBy(
        F.least(F.datediff("next_day", "click_day"), F.lit(FORECAST_DAYS)).alias("replaced_after"),
        F.datediff("lead_day", "click_day").alias("lead_after")).agg(F.count("*").alias("n"))
    aged = kinds.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(FORECAST_DAYS - 1)))).where(
        "(replaced_after is null or replaced_after > age) and (lead_after is null or lead_after > age)")
    return aged.groupBy("age").agg((F.sum(F.when(F.col("lead_after").isNotNull(), F.col("n")).otherwise(0)) / F.sum("n")).alias("rate"))


def recent_click_lead_forecast(sessions: DataFrame, leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Credited clicks of the last FORECAST_DAYS days per day and utm triple, with the leads
    they have brought and an estimate of those still to come within FORECAST_DAYS of the click.

    Time stands at the end of the last day with a visit; later leads are not looked at.
    Where the visit log is too short to learn from, no further leads are expected.
    """
    last_day = sessions.agg(F.max(to_day("visit_date"))).scalar()
    so_far = leads.where(to_day("created_at") <= last_day)
    rates = later_lead_rates(last_clicks_of_days(sessions, rules), so_far, last_day)
    recent = attribute_last_paid_click(sessions, so_far, rules).withColumn(
        "age", F.datediff(last_day, "visit_date")).where(F.col("age") < FORECAST_DAYS)
    counted = recent.groupBy(to_day("visit_date").alias("visit_date"), *UTM, "age").agg(
        F.count("*").alias("visitors_count"), F.count("created_at").alias("known_leads"))
    waiting = F.col("visitors_count") - F.col("known_leads")
    # One rate per age, so at most FORECAST_DAYS rows are broadcast.
    return counted.join(F.broadcast(rates), "age", "left").select(
        *MART_KEY, "visitors_count", "known_leads", (waiting * F.coalesce("rate", F.lit(0.0))).alias("expected_leads"))
