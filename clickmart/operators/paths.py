"""Paths of visits that lead to a purchase, and data-driven credit for their sources."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.predicates import is_paid, is_purchase
from clickmart.operators.quality import leads_current_state
from clickmart.rules import DEFAULT_RULES, Rules

# States of the chain besides sources, which carry a mark in front.
START, SALE, NONE, NULL_SOURCE, MARK = "start", "sale", "none", "null", "="

# The driver solves the chain, so it must hold a matrix of all sources and their moves.
MAX_SOURCES, MAX_MOVES = 4000, 250_000


def conversion_paths(sessions: DataFrame, leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Purchases, buyers and revenue per sequence of sources that the buyers came through.

    A path lists each source of the buyer's visits up to the purchase once, in the order
    of first visits (ties: source ascending, null last), paid or not. Visits are first
    reduced to the earliest one per visitor and source, so a visitor's list is as short
    as the list of sources, and a purchase meets one row.
    """
    first = sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull()).groupBy(
        "visitor_id", "source").agg(F.min("visit_date").alias("first_visit"))
    seen = first.groupBy("visitor_id").agg(
        F.sort_array(F.collect_list(F.struct("first_visit", F.col("source").isNull().alias("unknown"), "source"))).alias("seen"))
    purchases = leads_current_state(leads, rules).where(F.col("visitor_id").isNotNull() & is_purchase(rules=rules))
    before = F.filter(F.col("seen"), lambda v: v["first_visit"] <= F.col("created_at"))
    path = F.coalesce(F.transform(before, lambda v: v["source"]), F.array().cast("array<string>"))
    return purchases.join(seen, "visitor_id", "left").groupBy(path.alias("path")).agg(
        F.count("*").alias("purchases_count"), F.count_distinct("visitor_id").alias("buyers_count"),
        F.coalesce(F.sum("amount"), F.lit(0).cast("bigint")).alias("revenue"))


def _state(source: str) -> Column:
    return F.coalesce(F.concat(F.lit(MARK), source), F.lit(NULL_SOURCE))


def path_moves(sessions: DataFrame, leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows (origin, target, n): how often visitors' paths of paid clicks moved from one
    state to the next.

    A path runs from the start over the sources clicked, one after the other, to a sale
    or to none. Clicks after a buyer's first sale are left out, and staying with a source
    is no move. Clicks are put in order within each hour first; then the hours of a
    visitor are joined up. So no task sorts all clicks of one visitor.
    """
    clicks = sessions.where(
        is_paid("medium", rules) & F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull()).select(
        "visitor_id", "visit_date", "source").distinct()
    firsts = clicks.groupBy("visitor_id").agg(F.min("visit_date").alias("first_click"))
    sales = leads.where(is_purchase(rules=rules)).join(firsts, "visitor_id").where("created_at >= first_click").groupBy(
        "visitor_id").agg(F.min("created_at").alias("sold_at"))
    kept = clicks.join(sales, "visitor_id", "left").where("sold_at is null or visit_date <= sold_at").select(
        "visitor_id", F.col("sold_at").isNotNull().alias("sold"), "visit_date", F.col("source").isNull().alias("unknown"),
        _state("source").alias("state"), F.expr("timestampdiff(HOUR, timestamp_ntz'1970-01-01 00:00:00', visit_date)").alias("hour"))

    in_hour = Window.partitionBy("visitor_id", "hour").orderBy("visit_date", "unknown", "state")
    within = kept.select(F.lag("state").over(in_hour).alias("origin"), F.col("state").alias("target"))
    place = F.struct("visit_date", "unknown", "state")
    hours = kept.groupBy("visitor_id", "sold", "hour").agg(
        F.min(place)["state"].alias("entry"), F.max(place)["state"].alias("exit"))
    by_hour = Window.partitionBy("visitor_id").orderBy("hour")
    linked = hours.select("sold", "entry", "exit", F.coalesce(F.lag("exit").over(by_hour), F.lit(START)).alias("origin"),
                          F.lead("hour").over(by_hour).isNull().alias("ends"))
    between = linked.select("origin", F.col("entry").alias("target"))
    last = linked.where("ends").select(F.col("exit").alias("origin"), F.when(F.col("sold"), SALE).otherwise(NONE).alias("target"))
    return within.unionByName(between).unionByName(last).where("origin != target").groupBy("origin", "target").agg(
        F.count("*").alias("n"))


def removal_effects(moves: list[tuple[str, str, int]]) -> tuple[dict[str, float], int]:
    """For each source, the share of sales that would be lost without it; and the buyers.

    ``inverse[i, j]`` is how often a path from state i is expected to pass state j. A
    source takes with it the sales of all paths that ever reach it.
    """
    states = [START, *sorted({s for origin, target, _ in moves for s in (origin, target)} - {START, SALE, NONE})]
    place = {s: k for k, s in enumerate(states)}
    counts, sold = np.zeros((len(states), len(states))), np.zeros(len(states))
    total = np.zeros(len(states))
    for origin, target, n in moves:
        total[place[origin]] += n
        if target in place:
            counts[place[origin], place[target]] += n
        elif target == SALE:
            sold[place[origin]] += n
    if not moves or not sold.any():
        return dict.fromkeys(states[1:], 0.0), 0
    inverse = np.linalg.inv(np.eye(len(states)) - counts / total[:, None])
    chance = inverse @ (sold / total)
    reached = inverse[0] / np.diag(inverse)
    return {s: float(reached[k] * chance[k] / chance[0]) for s, k in place.items() if k}, int(sold.sum())


def markov_channel_attribution(sessions: DataFrame, leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sales credited to each source by how many would be lost without it.

    Paths of paid clicks form a Markov chain (see ``path_moves``). removal_effect is the
    share of sales lost if every move to the source ended the path instead; the buyers
    are shared out in proportion. Both are null where nobody bought. The moves are
    counted in Spark; only one count for each pair of sources comes to the driver.
    """
    moves = path_moves(sessions, leads, rules).limit(MAX_MOVES + 1).collect()
    if len(moves) > MAX_MOVES or len({m.target for m in moves}) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; bring their spellings together first")
    effects, buyers = removal_effects([tuple(m) for m in moves])
    whole = sum(effects.values())
    rows = [(None if state == NULL_SOURCE else state[len(MARK):], round(effect, 6) if buyers else None,
             round(buyers * effect / whole, 6) if buyers else None) for state, effect in effects.items()]
    return sessions.sparkSession.createDataFrame(rows, "utm_source string, removal_effect double, credited_sales double")
