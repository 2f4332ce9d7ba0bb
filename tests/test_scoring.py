"""Scores of leads: how good they are on unseen leads, and what they may not depend on."""

import math

from pyspark.sql import functions as F

from clickmart.operators import scoring
from clickmart.plans import reports
from clickmart.sources.schemas import LEADS, SESSIONS


def test_scores_are_as_good_as_the_share_of_sales(spark, data_root, scratch):
    scores = reports.lead_sale_scoring(spark, str(data_root / "sf0.1"), scratch)
    leads = spark.read.parquet(str(data_root / "sf0.1" / "leads.parquet"))
    assert scores.columns == ["lead_id", "outcome", "sale_probability"]
    assert scores.count() == scores.select("lead_id").distinct().count() == leads.select("lead_id").distinct().count()
    assert scores.where("sale_probability > 0 and sale_probability < 1").count() == scores.count()
    report = spark.read.parquet(f"{scratch}/evaluation").first()
    assert report.closed_leads > 1000 and report.log_loss <= 1.05 * report.share_log_loss


def test_models_find_what_drives_sales_without_looking_at_the_outcome(spark):
    # made-up leads: the course "premium" sells four times out of five, "base" once
    rows = [(f"v{k // 2}", str(k), None, 10, "Успешная продажа" if (k % 5 > 0) == (k % 2 > 0) else "lost", 1, ("base", "premium")[k % 2])
            for k in range(2000)]
    rows += [(None, "open", None, None, None, 5, "premium"), ("v3", "late", None, None, None, None, "base")]
    leads = spark.createDataFrame(rows, LEADS).withColumn("created_at", F.lit("2025-03-05 10:00:00").cast("timestamp_ntz"))
    scored = {r.lead_id: r for r in scoring.score_leads(scoring.lead_features(spark.createDataFrame([], SESSIONS), leads)).collect()}
    assert scored["open"].outcome == scored["late"].outcome == "open"
    assert scored["open"].sale_probability > 0.7 and scored["late"].sale_probability < 0.3
    # leads of one visitor are scored by one model, which saw neither
    assert math.isclose(scored["late"].sale_probability, scored["6"].sale_probability)


def test_without_closed_leads_every_score_is_even(spark):
    leads = spark.createDataFrame([("a", "1", None, None, None, None, None)], LEADS)
    features = scoring.lead_features(spark.createDataFrame([], SESSIONS), leads)
    assert [r.sale_probability for r in scoring.score_leads(features).collect()] == [0.5]
    assert scoring.score_leads(features.limit(0)).count() == 0
