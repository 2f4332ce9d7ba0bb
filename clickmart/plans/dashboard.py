"""Refresh all seven dashboard reports from one shared attribution.

The attributed-visitor table is computed once and written to the output
folder; the reports that need it read that table back, so their lineage
starts at a file rather than at the raw visit log, and a lost executor costs
at most the report being written.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.operators import diagnostics as diag
from clickmart.operators import economics as econ
from clickmart.operators import funnel
from clickmart.operators import spend
from clickmart.plans.reports import lag_correlation_from, mart_from
from clickmart.session import new_output_dir
from clickmart.sources.readers import load_tables
from clickmart.sources.schemas import ATTRIBUTION, MART
from clickmart.sources.sinks import publish, read_table, write_table
from clickmart.operators.attribution import attribute_last_paid_click

DASHBOARD_REPORTS = [
    "click_to_lead_conversion",
    "lead_to_payment_conversion",
    "campaign_performance_mart",
    "channel_spend_daily",
    "unit_economics",
    "spend_organic_lag_correlation",
    "leads_by_learning_format",
]


def dashboard_refresh(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the seven dashboard reports under ``output``, replacing an earlier set.

    The set is written aside and moved into place when it is complete, so a run that
    stops leaves the earlier reports as they were. Returns one row per report: its
    name, folder and row count.
    """
    dest = (output or new_output_dir(spark, "dashboard_refresh")).rstrip("/")
    root = f"{dest}.inprogress-{uuid.uuid4().hex}"
    t = load_tables(spark, data_dir)
    ads = spend.union_ad_spend(t.vk_ads, t.ya_ads)

    shared = f"{root}/_attribution"
    write_table(attribute_last_paid_click(t.sessions, t.leads), shared)
    attributed = read_table(spark, shared, ATTRIBUTION)

    paths: dict[str, str] = {name: f"{root}/{name}" for name in DASHBOARD_REPORTS}
    write_table(funnel.click_to_lead_conversion(t.sessions, t.leads), paths["click_to_lead_conversion"])
    write_table(funnel.lead_to_payment_conversion(t.leads), paths["lead_to_payment_conversion"])
    write_table(mart_from(attributed, ads), paths["campaign_performance_mart"])
    mart = read_table(spark, paths["campaign_performance_mart"], MART)
    write_table(spend.channel_spend_daily(ads), paths["channel_spend_daily"])
    write_table(econ.unit_economics(mart), paths["unit_economics"])
    write_table(lag_correlation_from(spark, t.sessions, ads), paths["spend_organic_lag_correlation"])
    write_table(diag.leads_by_learning_format(attributed), paths["leads_by_learning_format"])

    publish(spark, root, dest)
    paths = {name: f"{dest}/{name}" for name in DASHBOARD_REPORTS}
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("report"), F.lit(path).alias("path"), "rows")
        for name, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, counts)
