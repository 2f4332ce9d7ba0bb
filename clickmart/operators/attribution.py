"""Last-paid-click attribution, and first-paid-click for comparison.

Each visitor who has a paid visit is credited to the latest of those visits,
and that visit receives at most one of the visitor's leads created at or after
it. Attribution is per visitor, not per lead: a later paid click takes the
credit even when only an earlier click preceded the lead. The first-click
model applies the same rule to the visitor's earliest paid visit instead.

Plan shape: the latest visit is picked before any join (a ``row_number``
window that Spark pre-limits per map partition, so a visitor with a huge
number of visits ships one row per partition). Leads are then matched with an
inner equi-join on the visitor plus a range condition, reduced to one lead per
visitor with a grouped minimum, and joined back to the visits. Both joins have
one side unique per visitor, so nothing multiplies, and the inner join lets
adaptive execution split a visitor with very many leads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.predicates import is_paid
from clickmart.rules import DEFAULT_RULES, Rules
from clickmart.sources.schemas import UTM

VISIT_COLUMNS = ["visitor_id", "visit_date", *UTM]
LEAD_COLUMNS = ["lead_id", "created_at", "amount", "closing_reason", "status_id", "learning_format"]
ATTRIBUTED_COLUMNS = [*VISIT_COLUMNS, *LEAD_COLUMNS]


def visit_order() -> list:
    """Order of visits, best first: latest time (an unknown time counts as
    latest), then channel labels ascending."""
    return [
        F.col("visit_date").desc_nulls_first(),
        F.col("utm_source").asc_nulls_last(),
        F.col("utm_medium").asc_nulls_last(),
        F.col("utm_campaign").asc_nulls_last(),
    ]


def visit_key(prefix: str = "") -> Column:
    """A visit's time and labels as a struct whose minimum comes first under ``visit_order``.

    ``prefix`` stands before the column names, as in ``"row."``.
    """
    date = F.col(f"{prefix}visit_date")
    age = F.lit("1970-01-01").cast("timestamp_ntz") - date
    return F.struct(age.isNotNull().alias("timed"), age.alias("age"), date.alias("visit_date"), *[
        column for c in UTM for column in (F.col(f"{prefix}{c}").isNull().alias(f"no_{c}"), F.col(f"{prefix}{c}").alias(c))])


def first_visit_order() -> list:
    """Order of visits for first-click credit, best first: earliest time (an
    unknown time counts as latest, so it wins only when no visit has a time),
    then channel labels ascending."""
    return [
        F.col("visit_date").asc_nulls_last(),
        F.col("utm_source").asc_nulls_last(),
        F.col("utm_medium").asc_nulls_last(),
        F.col("utm_campaign").asc_nulls_last(),
    ]


def project_utm(sessions: DataFrame) -> DataFrame:
    """Name the channel columns as the spend exports do."""
    return sessions.withColumnsRenamed(
        {"source": "utm_source", "medium": "utm_medium", "campaign": "utm_campaign"})


def paid_sessions(sessions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Paid visits (medium present and not organic), repeats kept."""
    return project_utm(
        sessions.where(is_paid("medium", rules)).select("visitor_id", "visit_date", "source",
                                                        "medium", "campaign"))


def latest_paid_visit_for_attribution(sessions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The latest paid visit of each identified visitor.

    A visit without a visitor id belongs to nobody. Dropping it before the
    ranking also makes both uses of this frame in ``attribute_visits`` the
    same plan, so Spark shuffles the visit log once and reuses the exchange.
    """
    return latest_visit(paid_sessions(sessions, rules).where(F.col("visitor_id").isNotNull()))


def first_paid_visit_for_attribution(sessions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The earliest paid visit of each identified visitor."""
    return best_visit(paid_sessions(sessions, rules).where(F.col("visitor_id").isNotNull()),
                      first_visit_order())


def best_visit(paid: DataFrame, order: list) -> DataFrame:
    """One row per visitor: the first visit under ``order``."""
    ranked = paid.select(*VISIT_COLUMNS).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("visitor_id").orderBy(*order)))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def latest_visit(paid: DataFrame) -> DataFrame:
    """One row per visitor: the best visit under ``visit_order``."""
    return best_visit(paid, visit_order())


def latest_paid_visit_with_count(sessions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The latest paid visit of each visitor plus the visitor's paid visit count.

    The visit is the one with the least ``visit_key``, so one aggregation, partly
    done before the shuffle, gives both.
    """
    best = paid_sessions(sessions, rules).groupBy("visitor_id").agg(
        F.min(visit_key()).alias("_visit"), F.count(F.lit(1)).alias("paid_visits"))
    return best.select("visitor_id", *[f"_visit.{c}" for c in VISIT_COLUMNS[1:]], "paid_visits")


def join_visits_to_leads(visits: DataFrame, leads: DataFrame, how: str = "left") -> DataFrame:
    """Each visit with every lead of the same visitor created at or after it.

    Equality on the visitor plus a range condition; a lead without a visitor
    or a visit without a time matches nothing. With ``how="left"`` a visit
    without a match keeps one row with null lead columns.
    """
    v = visits.alias("v")
    lead = leads.where(F.col("visitor_id").isNotNull()).select(
        F.col("visitor_id").alias("_lead_visitor"), *LEAD_COLUMNS).alias("l")
    cond = (F.col("v.visitor_id") == F.col("l._lead_visitor")) & (
        F.col("l.created_at") >= F.col("v.visit_date"))
    return v.join(lead, cond, how).select(
        *[F.col(f"v.{c}") for c in visits.columns], *[F.col(f"l.{c}") for c in LEAD_COLUMNS])


def lead_key() -> Column:
    """All lead columns as a struct whose minimum is the lead that gets the credit."""
    return F.struct("created_at", *[
        column for c in LEAD_COLUMNS if c != "created_at" for column in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])


def first_lead_after_visit(visits: DataFrame, leads: DataFrame) -> DataFrame:
    """For each visitor in ``visits`` (one row each), the first lead at or after the visit.

    First means earliest created_at, then lowest lead_id, then amount,
    closing_reason, status_id and learning_format ascending, nulls last.
    Visitors without such a lead are absent.
    """
    matched = join_visits_to_leads(visits.select("visitor_id", "visit_date"), leads, how="inner")
    best = matched.groupBy("visitor_id").agg(F.min(lead_key()).alias("_lead"))
    return best.select("visitor_id", *[F.col(f"_lead.{c}").alias(c) for c in LEAD_COLUMNS])


def attribute_visits(visits: DataFrame, leads: DataFrame) -> DataFrame:
    """Attach the first eligible lead to one chosen visit per visitor."""
    chosen = first_lead_after_visit(visits, leads)
    return visits.select(*VISIT_COLUMNS).join(chosen, "visitor_id", "left").select(
        *ATTRIBUTED_COLUMNS)


def attribute_last_paid_click(sessions: DataFrame, leads: DataFrame,
                              rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The attributed-visitor table: one row per visitor with a paid visit."""
    return attribute_visits(latest_paid_visit_for_attribution(sessions, rules), leads)


def attribute_first_paid_click(sessions: DataFrame, leads: DataFrame,
                               rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per visitor with a paid visit, credited to the earliest paid
    visit and the first lead at or after it."""
    return attribute_visits(first_paid_visit_for_attribution(sessions, rules), leads)


def top_visitors_by_amount(attributed: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` attributed visitors with the largest deals, in report order."""
    order = [
        F.col("amount").desc_nulls_last(),
        F.col("visit_date").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in UTM],
        F.col("visitor_id").asc_nulls_last(),
    ]
    return attributed.orderBy(*order).limit(n)
