"""Data-quality views of the raw exports: copies, conflicts, heavy visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.predicates import is_paid, is_purchase, is_successful_sale, to_day, week_start
from clickmart.rules import DEFAULT_RULES, Rules


def collapse_copies(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """One row per distinct row (nulls equal), with how often it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def lead_id_conflicts(leads: DataFrame) -> DataFrame:
    """Lead ids carried by at least two different rows."""
    distinct_rows = collapse_copies(leads.where(F.col("lead_id").isNotNull()))
    per_id = distinct_rows.groupBy("lead_id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_id.where(F.col("distinct_rows") >= 2)


def lead_purchase_flags(leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each lead row with both purchase rules evaluated (never null)."""
    return leads.select(
        "lead_id", "visitor_id", "created_at",
        is_purchase(rules=rules).alias("is_purchase"),
        is_successful_sale(rules=rules).alias("is_successful_sale"))


def lead_status_distribution(leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Leads per status and closing reason, flagging where the two rules disagree."""
    counted = leads.groupBy("status_id", "closing_reason").agg(
        F.count(F.lit(1)).alias("leads_count"),
        F.count_distinct("lead_id").alias("distinct_leads"),
        F.sum("amount").alias("amount_total"))
    sale = is_successful_sale(rules=rules)
    won = F.coalesce(F.col("status_id") == F.lit(rules.purchase_status), F.lit(False))
    return counted.withColumn("rules_disagree", sale != won)


def top_visitors_by_visits(sessions: DataFrame, n: int = 20, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The ``n`` visitor ids with the most visit rows, ties by id.

    Aggregates per (visitor, day) first so that a bot with most of the
    traffic is reduced map-side before the shuffle, then per visitor.
    """
    per_day = sessions.groupBy("visitor_id", to_day("visit_date").alias("day")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count(F.when(is_paid("medium", rules), True)).alias("paid_visits"))
    per_visitor = per_day.groupBy("visitor_id").agg(
        F.sum("visits").alias("visits"), F.sum("paid_visits").alias("paid_visits"),
        F.count("day").alias("active_days"))
    return per_visitor.orderBy(F.col("visits").desc(), F.col("visitor_id").asc_nulls_last()).limit(n)


def automated_visitors(sessions: DataFrame, day_visits: int = 100, week_hours: int = 20) -> DataFrame:
    """Visitor ids that behave like automated clients, with what gave them away.

    People sleep and tire. An id counts as automated if it made ``day_visits`` visits on
    some day, or came at ``week_hours`` different hours of the clock within some week.
    Visits without a time or a visitor id tell nothing. Visits are counted per day and
    hours kept as bits, so an id with most of the traffic is small before it is shuffled.
    """
    hour = F.expr("shiftleft(1, hour(visit_date))")
    days = sessions.where("visitor_id is not null and visit_date is not null").groupBy(
        "visitor_id", to_day("visit_date").alias("day")).agg(F.count("*").alias("visits"), F.bit_or(hour).alias("hours"))
    weeks = days.groupBy("visitor_id", week_start("day").alias("week")).agg(
        F.max("visits").alias("visits"), F.bit_count(F.bit_or("hours")).alias("hours"))
    return weeks.groupBy("visitor_id").agg(
        F.max("visits").alias("most_visits_a_day"), F.max("hours").alias("most_hours_a_week")).where(
        (F.col("most_visits_a_day") >= day_visits) | (F.col("most_hours_a_week") >= week_hours))


def leads_current_state(leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One whole row per lead_id: the latest state that the export shows.

    The export has no time of change, but a lead is exported again once it is won.
    So rows that look won by reason and by status come first, then those won by one
    of them; then a known reason, the largest amount and the latest creation. The
    remaining columns only settle ties. Repeated rows change nothing.
    """
    won = [F.coalesce(c, F.lit(False)).cast("int") for c in (
        is_successful_sale(rules=rules), F.col("status_id") == rules.purchase_status)]
    latest = Window.partitionBy("lead_id").orderBy(
        (won[0] + won[1]).desc(), F.col("closing_reason").isNull(), F.col("amount").desc_nulls_last(),
        F.col("created_at").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in ("visitor_id", "closing_reason", "status_id", "learning_format")])
    return leads.withColumn("_place", F.row_number().over(latest)).where("_place = 1").select(
        "lead_id", "visitor_id", "created_at", "amount", "closing_reason", "status_id", "learning_format")
