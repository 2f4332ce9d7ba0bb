"""Attribution per person, who may visit under several visitor ids.

A lead ties its visitor id to its lead id, and a payment ties a lead id to the
account that paid. Ids connected by any chain of such links are one person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.operators.attribution import (
    LEAD_COLUMNS, VISIT_COLUMNS, latest_paid_visit_for_attribution, lead_key, visit_order)
from clickmart.rules import DEFAULT_RULES, Rules
from clickmart.sources.sinks import written_once

# First letter of an id in the graph of links. Visitors sort first, so the smallest
# id of a group that has any visitor is its lowest visitor id.
VISITOR, LEAD, PAYER = "a", "b", "c"


def _node(kind: str, column: str) -> Column:
    return F.concat(F.lit(kind), F.col(column).cast("string"))


def smallest_connected(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node with a link to another one, where root is the
    smallest node connected to it. ``links`` has text columns a and b.

    Each round ties the larger neighbours of every node to its smallest neighbour, then
    the smaller ones, until every group is a star. The number of rounds grows with the
    logarithm of a group's size. A node with very many links is one row on one side of
    each join, so adaptive execution can split its links over tasks.
    """
    links = written_once(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "person_links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.union(links.select("b", "b").distinct()).toDF("node", "root")
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(
            F.col("a").alias("b"), F.least("a", "least").alias("least"))
        # Repeated links change no minimum; the end of the round drops them.
        nearer = written_once(links.join(least, "b").select("a", F.col("least").alias("b")), "person_links")
        least = nearer.groupBy("a").agg(F.min("b").alias("least"))
        moved = nearer.join(least, "a").where("b != least").select("b", "least")
        links = written_once(moved.union(least).distinct().toDF("a", "b"), "person_links")


def people_of(leads: DataFrame, payments: DataFrame) -> DataFrame:
    """Rows (node, person_id) for all linked visitors and leads that belong to a person.

    person_id is the lowest visitor id of the person. Null ids link nothing.
    """
    links = leads.select(_node(VISITOR, "visitor_id").alias("a"), _node(LEAD, "lead_id").alias("b")).unionByName(
        payments.select(_node(LEAD, "lead_id").alias("a"), _node(PAYER, "payer_id").alias("b")))
    found = smallest_connected(links.where("a is not null and b is not null"))
    return found.where(F.col("root").startswith(VISITOR) & ~F.col("node").startswith(PAYER)).select(
        "node", F.expr("substring(root, 2)").alias("person_id"))


def attribute_people(sessions: DataFrame, leads: DataFrame, payments: DataFrame,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per person with a paid visit: the latest one under any of the person's
    visitor ids, with the person's first lead at or after it.

    Visits at the same time are settled as for a single visitor, then by the lowest
    visitor id. A lead without a visitor id belongs to the person whose payments name it.
    visitor_ids_count counts the person's visitor ids. Each visitor's visits are reduced
    to one before they meet the links.
    """
    people = written_once(people_of(leads, payments), "people")
    visitors = people.where(F.col("node").startswith(VISITOR)).select(F.expr("substring(node, 2)").alias("visitor_id"), "person_id")
    own_ids = visitors.groupBy("person_id").agg(F.count("*").alias("visitor_ids_count"))

    latest = Window.partitionBy("person_id").orderBy(*visit_order(), "visitor_id")
    visits = latest_paid_visit_for_attribution(sessions, rules).join(visitors, "visitor_id", "left").withColumn(
        "person_id", F.coalesce("person_id", "visitor_id"))
    visits = visits.withColumn("_place", F.row_number().over(latest)).where("_place = 1").drop("_place")

    own_leads = leads.withColumn("node", _node(LEAD, "lead_id")).join(people, "node").select(
        F.col("person_id").alias("_lead_person"), *LEAD_COLUMNS)
    # Visits meet the leads once: a person's rows all carry the same visit.
    after = (F.col("person_id") == F.col("_lead_person")) & (F.col("created_at") >= F.col("visit_date"))
    credited = visits.join(own_leads, after, "left").groupBy("person_id").agg(
        F.first(F.struct(*VISIT_COLUMNS)).alias("_visit"),
        F.min(F.when(F.col("created_at").isNotNull(), lead_key())).alias("_lead"))
    return credited.join(own_ids, "person_id", "left").select(
        "person_id", F.coalesce("visitor_ids_count", F.lit(1).cast("bigint")).alias("visitor_ids_count"),
        *[F.col(f"_visit.{c}").alias(c) for c in VISIT_COLUMNS], *[F.col(f"_lead.{c}").alias(c) for c in LEAD_COLUMNS])
