"""Approximate distinct counts with HyperLogLog sketches.

Each group keeps a sketch of bounded size (about 8 KB at the default accuracy)
that merges across partitions, so memory does not grow with the visitors. Small
groups are counted almost exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.predicates import to_day
from clickmart.operators.attribution import paid_sessions
from clickmart.operators.timeseries import organic_sessions
from clickmart.rules import DEFAULT_RULES, Rules
from clickmart.sources.schemas import UTM

# Base-two logarithm of a sketch's slots; the standard error is about 0.7%.
LOG_SLOTS = 14


def approx_distinct(df: DataFrame, keys: list, column: str, alias: str,
                    log_slots: int = LOG_SLOTS) -> DataFrame:
    # Sketches pass over empty text, so they count hashes; null ids still don't count.
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_sketch_agg(hashed, F.lit(log_slots))).cast("double").alias(alias))


def approx_daily_organic_users(sessions: DataFrame, rules: Rules = DEFAULT_RULES,
                               log_slots: int = LOG_SLOTS) -> DataFrame:
    return approx_distinct(organic_sessions(sessions, rules), ["visit_day"], "visitor_id",
                           "organic_users_estimate", log_slots)


def approx_daily_unique_visitors(sessions: DataFrame, log_slots: int = LOG_SLOTS) -> DataFrame:
    return approx_distinct(sessions, [to_day("visit_date").alias("visit_date")], "visitor_id",
                           "unique_visitors_estimate", log_slots)


def approx_campaign_daily_clickers(sessions: DataFrame, rules: Rules = DEFAULT_RULES,
                                   log_slots: int = LOG_SLOTS) -> DataFrame:
    """Distinct visitors per paid campaign and day, credited or not."""
    paid = paid_sessions(sessions, rules)
    return approx_distinct(paid, [to_day("visit_date").alias("visit_date"), *UTM], "visitor_id",
                           "clickers_estimate", log_slots)
