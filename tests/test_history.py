"""The mart's past figures by hand, and the forecast against the leads that really came."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from clickmart.operators import history
from clickmart.operators.attribution import attribute_last_paid_click
from clickmart.operators.funnel import campaign_funnel_counts
from clickmart.rules import DEFAULT_RULES
from clickmart.sources.schemas import LEADS, MART_KEY, SESSIONS

DAY = dt.datetime(2025, 3, 1)


def test_a_later_click_takes_the_figures_of_an_earlier_one(spark):
    day = lambda n, hour=0: DAY + dt.timedelta(days=n, hours=hour)
    visits = [("v", day(0, 9), "/", "vk", "cpc", "a", None), ("v", day(0, 8), "/", "vk", "cpc", "early", None),
              ("v", day(5, 9), "/", "vk", "cpc", None, None), ("v", None, "/", "vk", "cpc", "untimed", None)]
    leads = [("v", "1", day(2), 70, DEFAULT_RULES.success_reason, 1, None), ("v", "2", day(3), 5, None, 142, None),
             ("v", "3", day(5, 1), 5, None, 142, None), ("v", "4", day(7), None, None, 142, None)]
    found = history.campaign_mart_history(spark.createDataFrame(visits * 2, SESSIONS), spark.createDataFrame(leads * 2, LEADS))
    shown = [((r.visit_date - DAY.date()).days, r.utm_campaign, (r.as_of_date - DAY.date()).days, *r[5:])
             for r in found.orderBy("visit_date", "as_of_date").collect()]
    assert shown == [(0, "a", 0, 1, 0, 0, 0), (0, "a", 2, 1, 1, 1, 70), (0, "a", 5, 0, 0, 0, 0),
                     (5, None, 5, 1, 0, 0, 0), (5, None, 7, 1, 1, 1, 0)]


def test_the_last_figures_are_those_of_the_mart(spark, data_root):
    sessions, leads = [spark.read.parquet(str(data_root / "sf0.01" / f"{name}.parquet")) for name in ("sessions", "leads")]
    timed = sessions.where("visit_date is not null")
    past = history.campaign_mart_history(timed, leads)
    last = past.groupBy(*MART_KEY).agg(F.max_by(F.struct(*history.COUNTS), "as_of_date").alias("now")).select(*MART_KEY, "now.*")
    mart = campaign_funnel_counts(attribute_last_paid_click(timed, leads)).select(*MART_KEY, *history.COUNTS)
    assert mart.count() > 0 and mart.exceptAll(last.where("visitors_count > 0")).count() == 0
    assert last.where("visitors_count > 0").exceptAll(mart).count() == 0


def test_forecast_is_near_the_leads_that_came(spark, data_root):
    sessions, leads = [spark.read.parquet(str(data_root / "sf0.1" / f"{name}.parquet")) for name in ("sessions", "leads")]
    found = history.recent_click_lead_forecast(sessions, leads).collect()
    end = max(r.visit_date for r in found) + dt.timedelta(days=1)
    expected, came = Counter(), Counter()
    for r in found:
        assert 0 <= r.expected_leads <= r.visitors_count - r.known_leads
        expected[r.visit_date] += r.expected_leads
    later = attribute_last_paid_click(sessions, leads).where(
        (F.col("created_at") >= F.lit(end)) & (F.col("created_at") < F.col("visit_date") + F.expr("interval 336 hours")))
    came.update(r.visit_date.date() for r in later.select("visit_date").collect())
    assert len(expected) == 14 and came.total() >= 500
    assert sum(abs(expected[d] - came[d]) for d in expected | came) <= 0.3 * came.total()

    known = history.recent_click_lead_forecast(sessions, leads.where(F.col("created_at") < F.lit(end))).collect()
    assert sorted(map(str, known)) == sorted(map(str, found))


def test_forecast_without_enough_history(spark):
    visits = spark.createDataFrame([("v", DAY, "/", "vk", "cpc", "a", None)], SESSIONS)
    none = spark.createDataFrame([], LEADS)
    assert [tuple(r)[4:] for r in history.recent_click_lead_forecast(visits, none).collect()] == [(1, 0, 0.0)]
    assert history.recent_click_lead_forecast(visits.limit(0), none).count() == 0
