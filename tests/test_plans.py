"""Physical-plan properties that matter at scale."""

import re
from types import SimpleNamespace

import pytest

from clickmart.operators.diagnostics import touches_before_lead
from clickmart.operators.scoring import lead_features
from clickmart.plans import reports as r
from clickmart.sources.readers import load_tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    df.collect()
    return plan_text(df)


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return load_tables(spark, str(data_root / "sf0.01"))


@pytest.mark.parametrize("name", [
    "attributed", "mart",
])
def test_no_python_or_cartesian_operators(spark, tables, name):
    text = plan_text(getattr(r, name)(tables))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text


def test_latest_visit_is_limited_before_the_shuffle(spark, tables):
    text = plan_text(r.attributed(tables))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_visit_log_is_shuffled_once(spark, tables):
    text = final_plan(r.attributed(tables))
    assert "ReusedExchange" in text


@pytest.mark.parametrize("report", [touches_before_lead, lead_features])
def test_a_visitor_is_spread_by_day_before_visits_meet_leads(spark, tables, report):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = plan_text(report(tables.sessions, tables.leads)).splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Each scan of the log with the steps above it, up to the first shuffle.
    scans = [i for i, line in enumerate(lines) if "FileScan" in line and "sessions.parquet" in line]
    starts = [max(i for i in range(scan) if "Exchange hashpartitioning" in lines[i]) for scan in scans]
    # Visits that are reduced to one row per visitor before the shuffle may go by visitor.
    whole = [lines[start] for start, scan in zip(starts, scans) if "partial_min" not in "".join(lines[start:scan])]
    assert whole
    for shuffle in whole:
        assert re.search(r"hashpartitioning\(visitor_id#\d+, day#\d+", shuffle), shuffle


def test_filters_and_columns_reach_the_scan(spark, tables):
    text = plan_text(r.attributed(tables))
    assert "PushedFilters: [IsNotNull(medium), Not(EqualTo(medium,organic))" in text
    assert "landing_page" not in text


def test_reports_do_not_depend_on_partitioning(spark, data_root):
    from compare import same_rows
    t = load_tables(spark, str(data_root / "odd"))
    shuffled = SimpleNamespace(sessions=t.sessions.repartition(7), leads=t.leads.repartition(3),
                               vk_ads=t.vk_ads, ya_ads=t.ya_ads)
    ok, why = same_rows(r.mart(shuffled).collect(), r.mart(t).collect())
    assert ok, why


def test_mart_invariants(spark, data_root):
    t = load_tables(spark, str(data_root / "sf0.01"))
    rows = r.mart(t).collect()
    assert all(row.purchases_count <= row.leads_count <= row.visitors_count for row in rows)
    total_cost = sum(row.total_cost or 0 for row in rows)
    total_spend = sum(row.total_spent for row in r.spend.daily_total_spend(r.ad_spend(t)).collect())
    assert total_cost <= total_spend
    attributed = r.attributed(t)
    assert attributed.count() == attributed.select("visitor_id").distinct().count()
