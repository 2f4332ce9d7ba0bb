"""How likely a lead ends in a sale, from what is known when it is created."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions.predicates import is_purchase
from clickmart.operators.diagnostics import TOUCH_COUNTS, touches_before_lead
from clickmart.operators.quality import leads_current_state
from clickmart.rules import DEFAULT_RULES, Rules

FOLDS = 3
LOST_STATUS = 143  # CRM status id of a lost deal
REGULARISATION = 0.01
SURE = 1e-6  # no score is nearer to 0 or 1


def lead_outcome(rules: Rules = DEFAULT_RULES, lost_status: int = LOST_STATUS) -> Column:
    """``sale``, ``lost`` or, while nothing is decided, ``open``."""
    lost = F.col("closing_reason").isNotNull() | F.coalesce(F.col("status_id") == lost_status, F.lit(False))
    return F.when(is_purchase(rules=rules), "sale").when(lost, "lost").otherwise("open")


def lead_features(sessions: DataFrame, leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per lead: lead_id, visitor_id, outcome, and numeric features.

    Only what is known at created_at counts: the course format, the time, how many
    visits of each kind came before, and how long ago the first one was.
    """
    state = leads_current_state(leads, rules)
    touches = touches_before_lead(sessions, state, rules).select(
        "lead_id", *[F.log1p(F.coalesce(c, F.lit(0)).cast("double")).alias(c) for c in TOUCH_COUNTS])
    first = sessions.groupBy("visitor_id").agg(F.min("visit_date").alias("first_visit"))
    days = F.timestamp_diff("HOUR", F.col("first_visit"), F.col("created_at")) / 24
    taken = F.lower(F.trim("learning_format"))
    flag = lambda condition: F.coalesce(condition.cast("double"), F.lit(0.0))
    return state.join(touches, "lead_id", "left").join(first, "visitor_id", "left").select(
        "lead_id", "visitor_id", lead_outcome(rules).alias("outcome"), *TOUCH_COUNTS,
        F.coalesce(F.when(days >= 0, F.log1p(days)), F.lit(0.0)).alias("days_known"),
        flag(F.weekday("created_at") >= 5).alias("weekend"), flag(F.hour("created_at") >= 18).alias("evening"),
        taken.isNull().cast("double").alias("no_format"),
        *[flag(taken == name).alias(f"format_{k}") for k, name in enumerate(rules.learning_formats)])


def score_leads(features: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Rows (lead_id, outcome, sale_probability), one for each row of ``lead_features``,
    which is read several times and should be stored.

    Visitors are dealt over ``folds``, and each fold is scored by a logistic regression
    fitted on the closed leads of all others, so no model has seen a lead of a visitor it
    scores. Leads without a visitor are dealt by their own id. Where there is nothing to
    learn from, the share of sales is the score.
    """
    names = [c for c in features.columns if c not in ("lead_id", "visitor_id", "outcome")]
    fold = F.pmod(F.xxhash64(F.coalesce("visitor_id", "lead_id")), F.lit(folds)).cast("int")
    known = VectorAssembler(inputCols=names, outputCol="features").transform(features).select(
        "lead_id", "outcome", fold.alias("fold"), (F.col("outcome") == "sale").cast("double").alias("label"), "features")
    closed = known.where("outcome != 'open'")
    counts = {r.fold: (r.n, r.sales) for r in closed.groupBy("fold").agg(F.count("*").alias("n"), F.sum("label").alias("sales")).collect()}
    scored = []
    for own in range(folds):
        n, sales = (sum(c[k] for f, c in counts.items() if f != own) for k in (0, 1))
        part, chance = known.where(F.col("fold") == own), F.lit((sales + 1) / (n + 2))
        if 0 < sales < n:
            part = LogisticRegression(regParam=REGULARISATION).fit(closed.where(F.col("fold") != own)).transform(part)
            chance = vector_to_array("probability")[1]
        scored.append(part.select("lead_id", "outcome", F.greatest(F.lit(SURE), F.least(F.lit(1 - SURE), chance)).alias("sale_probability")))
    return reduce(DataFrame.unionByName, scored)


def log_loss(scored: DataFrame) -> DataFrame:
    """One row: closed leads, the mean log loss of their scores, and that of the overall share of sales."""
    sale = F.col("outcome") == "sale"
    loss = -F.log(F.when(sale, F.col("sale_probability")).otherwise(1 - F.col("sale_probability")))
    share = F.avg(sale.cast("double"))
    entropy = lambda p: F.when(p > 0, -p * F.log(p)).otherwise(0.0)
    return scored.where("outcome != 'open'").agg(
        F.count("*").alias("closed_leads"), F.avg(loss).alias("log_loss"), (entropy(share) + entropy(1 - share)).alias("share_log_loss"))
