"""Where attribution and spend disagree, and how credit is distributed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.predicates import (
    is_attributed_purchase, is_organic_source, is_paid, is_purchase, to_day,
)
from clickmart.operators.attribution import paid_sessions
from clickmart.rules import DEFAULT_RULES, Rules
from clickmart.sources.schemas import MART_KEY, UTM


def _zero():
    return F.lit(0).cast("bigint")


def leads_by_learning_format(attributed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Attributed leads per source, one count column per course format.

    A fixed-value pivot written as conditional counts, so a source without
    leads gets zeros and unlisted formats are ignored.
    """
    has_lead = F.col("lead_id").isNotNull()
    counts = [
        F.count(F.when(has_lead & (F.col("learning_format") == F.lit(fmt)), True)).alias(f"{fmt}_format")
        for fmt in rules.learning_formats
    ]
    return attributed.groupBy("utm_source").agg(*counts)


def learning_format_revenue_by_source(attributed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Attributed purchases and their revenue per source and course format."""
    purchases = attributed.where(is_attributed_purchase(rules))
    return purchases.groupBy("utm_source", "learning_format").agg(
        F.count(F.lit(1)).alias("purchases_count"),
        F.coalesce(F.sum("amount"), _zero()).alias("revenue"))


def days_to_lead_distribution(attributed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Days from the credited click to its lead, per source."""
    with_lead = attributed.where(F.col("lead_id").isNotNull()).withColumn(
        "days_to_lead", F.datediff(to_day("created_at"), to_day("visit_date")).cast("int"))
    return with_lead.groupBy("utm_source", "days_to_lead").agg(
        F.count(F.lit(1)).alias("leads_count"),
        F.count(F.when(is_purchase(rules=rules), True)).alias("purchases_count"))


def unattributed_spend(costs: DataFrame, mart: DataFrame) -> DataFrame:
    """Spend groups that no mart row matches exactly (a null key never matches)."""
    return costs.join(mart.select(*MART_KEY), MART_KEY, "left_anti").select(*MART_KEY, "total_cost")


def spend_reconciliation_daily(spend: DataFrame, mart: DataFrame) -> DataFrame:
    """Per spend day: all spend, the part the mart attributes, and the gap.

    ``spend`` is the output of ``daily_total_spend``.
    """
    attributed = mart.groupBy(F.col("visit_date").alias("visit_day")).agg(
        F.sum("total_cost").alias("attributed_cost"))
    joined = spend.join(attributed, "visit_day", "left")
    attributed_cost = F.coalesce(F.col("attributed_cost"), _zero())
    return joined.select(
        F.col("visit_day").alias("visit_date"), "total_spent",
        attributed_cost.alias("attributed_cost"),
        (F.col("total_spent") - attributed_cost).alias("unmatched_cost"))


def unmatched_paid_tags(attributed: DataFrame, spend_tags: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Attributed utm triples that no spend export carries on any date."""
    per_tag = attributed.groupBy(*UTM).agg(
        F.count(F.lit(1)).alias("visitors_count"),
        F.coalesce(F.sum(F.when(is_attributed_purchase(rules), F.col("amount"))), _zero()).alias("revenue"))
    return per_tag.join(spend_tags, UTM, "left_anti")


def lost_purchases_by_later_click(sessions: DataFrame, leads: DataFrame,
                                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Purchases preceded by a paid click whose credit moved to a later paid click.

    Needs only each visitor's first and last paid visit time, so the visit log
    is reduced with a hash aggregation before it meets the leads.
    """
    paid = sessions.where(is_paid("medium", rules))
    span = paid.groupBy("visitor_id").agg(
        F.min("visit_date").alias("first_paid"),
        F.max("visit_date").alias("credited_visit_date"),
        F.max(F.col("visit_date").isNull()).alias("has_untimed"))
    purchases = leads.where(F.col("lead_id").isNotNull() & F.col("visitor_id").isNotNull()
                            & is_purchase(rules=rules))
    joined = purchases.join(span, "visitor_id")
    lost = joined.where(~F.col("has_untimed")
                        & (F.col("first_paid") <= F.col("created_at"))
                        & (F.col("created_at") < F.col("credited_visit_date")))
    return lost.select("visitor_id", "lead_id", "created_at", "amount", "credited_visit_date")


def organic_share_daily(sessions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Share of each day's distinct visitors that came through organic sources.

    One (day, visitor) row with an "ever organic that day" flag first, then
    plain counts: two hash aggregations instead of two distinct counts.
    """
    per_visitor = (sessions.where(F.col("visit_date").isNotNull())
                   .groupBy(to_day("visit_date").alias("visit_date"), "visitor_id")
                   .agg(F.max(is_organic_source("source", rules)).alias("organic")))
    per_day = per_visitor.groupBy("visit_date").agg(
        F.count("visitor_id").alias("all_users"),
        F.count(F.when(F.col("organic") & F.col("visitor_id").isNotNull(), True)).alias("organic_users"))
    return per_day.withColumn("organic_share",
                              F.col("organic_users").cast("double") / F.col("all_users").cast("double"))


def lead_attribution_coverage(leads: DataFrame, attributed: DataFrame) -> DataFrame:
    """Per lead-creation day: distinct leads and how many got credit."""
    created = (leads.where(F.col("lead_id").isNotNull())
               .select(to_day("created_at").alias("created_day"), "lead_id").distinct())
    credited = (attributed.where(F.col("lead_id").isNotNull())
                .select("lead_id").distinct().withColumn("credited", F.lit(True)))
    flagged = created.join(credited, "lead_id", "left")
    per_day = flagged.groupBy("created_day").agg(
        F.count(F.lit(1)).alias("leads_count"),
        F.count(F.when(F.col("credited"), True)).alias("credited_leads"))
    return per_day.withColumn("credited_share",
                              F.col("credited_leads").cast("double") / F.col("leads_count").cast("double"))


TOUCH_COUNTS = ["visits_before", "paid_visits_before", "organic_visits_before"]


def touches_before_lead(sessions: DataFrame, leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For every lead row, the visits of its visitor at or before the lead's creation.

    ``visits_before`` counts every visit, ``paid_visits_before`` the paid ones
    (by medium) and ``organic_visits_before`` the organic ones (by source).
    A visit without a time never counts; a lead without a visitor has 0, one
    without a time has null counts. Repeated lead rows each get their row.

    The counts are prefix sums over each visitor's timeline, taken in two
    levels: the lead's own day comes from that day's visits, whole earlier days
    from one row per visitor and day. The visit log is read and shuffled once,
    by visitor and day and before anything joins it, so a visitor with a large
    share of the log is spread over tasks, and no window holds more of them
    than one day's visits. Each lead joins exactly one row of each level.
    """
    zero = _zero()
    flags = [F.lit(1), F.when(is_paid("medium", rules), 1).otherwise(0),
             F.when(is_organic_source("source", rules), 1).otherwise(0)]
    timed = sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
    known = leads.where(F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull())
    lead_times = known.select("visitor_id", F.col("created_at").alias("t")).distinct()

    # One timeline of visits and lead markers per visitor and day; at equal
    # times visits sort before the marker, so they count.
    timeline = timed.select(
        "visitor_id", F.col("visit_date").alias("t"),
        *[flag.alias(c) for flag, c in zip(flags, TOUCH_COUNTS)], F.lit(0).alias("_kind")).unionByName(
        lead_times.select("visitor_id", "t", *[F.lit(0).alias(c) for c in TOUCH_COUNTS],
                          F.lit(1).alias("_kind"))).withColumn("day", to_day("t"))
    by_day = Window.partitionBy("visitor_id", "day").orderBy("t", "_kind")
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole_day = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cells = timeline.select(
        "visitor_id", "t", "day", "_kind",
        F.row_number().over(by_day).alias("_first"),
        *[F.sum(c).over(running).alias(f"_s_{c}") for c in TOUCH_COUNTS],
        *[F.sum(c).over(whole_day).alias(f"_day_{c}") for c in TOUCH_COUNTS])

    # Level 2: the lead's own day, read at each lead marker.
    before_time = cells.where(F.col("_kind") == 1).select(
        F.col("visitor_id").alias("_tv"), F.col("t").alias("_tt"),
        *[f"_s_{c}" for c in TOUCH_COUNTS])

    # Level 1: whole days strictly before, from one row per visitor and day.
    earlier = (Window.partitionBy("visitor_id").orderBy(F.unix_date("day"))
               .rangeBetween(Window.unboundedPreceding, -1))
    before_day = cells.where(F.col("_first") == 1).select(
        F.col("visitor_id").alias("_dv"), F.col("day").alias("_dd"),
        *[F.coalesce(F.sum(f"_day_{c}").over(earlier), zero).alias(f"_d_{c}")
          for c in TOUCH_COUNTS])

    rows = leads.select("visitor_id", "lead_id", "created_at",
                        is_purchase(rules=rules).alias("purchase"),
                        to_day("created_at").alias("_day"))
    joined = rows.join(
        before_day, (F.col("visitor_id") == F.col("_dv")) & (F.col("_day") == F.col("_dd")), "left",
    ).join(
        before_time, (F.col("visitor_id") == F.col("_tv")) & (F.col("created_at") == F.col("_tt")),
        "left")
    timed_lead = F.col("created_at").isNotNull()
    return joined.select(
        "visitor_id", "lead_id", "created_at", "purchase",
        *[F.when(timed_lead, F.coalesce(F.col(f"_d_{c}"), zero) + F.coalesce(F.col(f"_s_{c}"), zero))
          .alias(c) for c in TOUCH_COUNTS])


def campaign_assists(sessions: DataFrame, attributed: DataFrame,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Purchases each utm triple was credited with, and those it only assisted.

    A triple assists a credited purchase when the buyer also clicked it on a
    paid visit but the credit went to another triple. The credited click is
    the buyer's latest paid visit, so every other paid click came before it.
    Labels compare null-safely; null labels group together.

    A visitor has at most one credited purchase, and the visit log is reduced
    to distinct (visitor, triple) pairs before it meets the purchases, so a
    buyer's rows grow with the campaigns they clicked, not with their visits.
    """
    purchases = attributed.where(is_attributed_purchase(rules)).select(
        "visitor_id", *[F.col(c).alias(f"_c_{c}") for c in UTM], "amount")
    clicked = (paid_sessions(sessions, rules).where(F.col("visitor_id").isNotNull())
               .select("visitor_id", *UTM).distinct())
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_c_{c}")) for c in UTM])
    assists = clicked.join(purchases, "visitor_id").where(~same).select(
        *UTM, F.lit(1).alias("_assist"), F.col("amount").alias("_assist_amount"),
        F.lit(0).alias("_credit"), F.lit(None).cast("bigint").alias("_credit_amount"))
    credits = purchases.select(
        *[F.col(f"_c_{c}").alias(c) for c in UTM], F.lit(0).alias("_assist"),
        F.lit(None).cast("bigint").alias("_assist_amount"), F.lit(1).alias("_credit"),
        F.col("amount").alias("_credit_amount"))
    zero = _zero()
    return assists.unionByName(credits).groupBy(*UTM).agg(
        F.sum("_credit").cast("bigint").alias("credited_purchases"),
        F.coalesce(F.sum("_credit_amount"), zero).alias("credited_revenue"),
        F.sum("_assist").cast("bigint").alias("assisted_purchases"),
        F.coalesce(F.sum("_assist_amount"), zero).alias("assisted_revenue"))


DEFAULT_HALF_LIFE_DAYS = 7.0


def time_decay_attribution(sessions: DataFrame, attributed: DataFrame,
                           half_life_days: float = DEFAULT_HALF_LIFE_DAYS,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each credited purchase shared over the buyer's paid clicks by recency.

    A click made d days before the credited (last) click weighs
    2 ** (-d / half_life_days), and each purchase is split over the buyer's
    clicks in proportion to their weights, so the last click keeps the largest
    share and every earlier campaign gets some. The shares of one purchase
    add up to 1, and decay revenue adds up to the credited revenue. Measuring
    from the last click rather than the sale gives the same shares, and keeps
    every weight in (0, 1]. Last-click counts sit beside it for comparison.

    A buyer has one credited purchase, so the join yields one row per click
    of a buyer, reduced per (visitor, triple) before the per-visitor sum; that
    window holds at most the campaigns one buyer clicked.
    """
    purchases = attributed.where(is_attributed_purchase(rules) & F.col("visit_date").isNotNull()).select(
        "visitor_id", F.col("visit_date").alias("_last"),
        *[F.col(c).alias(f"_c_{c}") for c in UTM], "amount")
    clicks = (paid_sessions(sessions, rules)
              .where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
              .select("visitor_id", "visit_date", *UTM))
    half_life_micros = float(half_life_days) * 86400 * 1_000_000
    age = F.timestamp_diff("MICROSECOND", F.col("visit_date"), F.col("_last"))
    weighted = clicks.join(purchases, "visitor_id").where(F.col("visit_date") <= F.col("_last")).select(
        "visitor_id", *UTM, "amount", F.pow(F.lit(2.0), -age / F.lit(half_life_micros)).alias("_w"))
    per_campaign = weighted.groupBy("visitor_id", *UTM).agg(
        F.sum("_w").alias("_w"), F.max("amount").alias("amount"))
    share = F.col("_w") / F.sum("_w").over(Window.partitionBy("visitor_id"))
    shares = per_campaign.select(
        *UTM, F.lit(0).alias("_credit"), F.lit(None).cast("bigint").alias("_credit_amount"),
        share.alias("_share"), (share * F.col("amount")).alias("_share_amount"))
    credits = purchases.select(
        *[F.col(f"_c_{c}").alias(c) for c in UTM], F.lit(1).alias("_credit"),
        F.col("amount").alias("_credit_amount"), F.lit(0.0).alias("_share"),
        F.lit(None).cast("double").alias("_share_amount"))
    return credits.unionByName(shares).groupBy(*UTM).agg(
        F.sum("_credit").cast("bigint").alias("credited_purchases"),
        F.coalesce(F.sum("_credit_amount"), _zero()).alias("credited_revenue"),
        F.sum("_share").alias("decay_purchases"),
        F.coalesce(F.sum("_share_amount"), F.lit(0.0)).alias("decay_revenue"))


def leads_by_click_hour(attributed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Credited leads and purchases per weekday (1 is Monday) and hour of the click."""
    return attributed.where(F.col("lead_id").isNotNull()).groupBy(
        (F.weekday("visit_date") + 1).alias("click_weekday"), F.hour("visit_date").alias("click_hour")).agg(
        F.count(F.lit(1)).alias("leads_count"),
        F.count(F.when(is_attributed_purchase(rules), True)).alias("purchases_count"))


def reactivated_buyers(attributed: DataFrame, visits: DataFrame, days: int = 30,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Purchases whose credited click came ``days`` or more after the visitor's last visit.

    ``visits`` has all visits, archived ones too. Buyers without an earlier visit are
    new, not reactivated. Each visit meets at most one purchase, and only the latest
    earlier visit is kept while visits are still where they were read.
    """
    buyers = attributed.where(F.col("lead_id").isNotNull() & is_attributed_purchase(rules)).select(
        "visitor_id", "visit_date", *UTM, "lead_id", "amount")
    clicks = buyers.select("visitor_id", F.col("visit_date").alias("_click"))
    previous = visits.join(clicks, "visitor_id").where(F.col("visit_date") < F.col("_click")).groupBy("visitor_id").agg(
        F.max("visit_date").alias("previous_visit_date"))
    away = F.floor(F.expr("timestampdiff(SECOND, previous_visit_date, visit_date)") / 86_400).cast("int")
    return buyers.join(previous, "visitor_id").select(
        "visitor_id", "previous_visit_date", "visit_date", away.alias("days_away"), *UTM, "lead_id", "amount").where(
        F.col("days_away") >= days)
