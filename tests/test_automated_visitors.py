"""Which visitor ids count as automated clients."""

import datetime as dt

from clickmart.operators.quality import automated_visitors
from clickmart.sources.schemas import SESSIONS

MONDAY = dt.datetime(2025, 3, 3)


def test_many_visits_a_day_or_no_sleep_give_a_client_away(spark):
    visits = lambda visitor, hours: [(visitor, h if h is None else MONDAY + dt.timedelta(hours=h), "/", "vk", "cpc", "c", None) for h in hours]
    rows = (visits("burst", [9 + k / 200 for k in range(100)]) + visits("keen", [9 + k / 200 for k in range(99)])
            + visits("sleepless", [25 * k for k in range(6)] + [24 + k for k in range(6, 20)])
            + visits("months", [24 * 7 * k + k for k in range(24)])  # every hour of the clock, but over half a year
            + visits("untimed", [None] * 300) + visits(None, range(200)))
    found = {r.visitor_id: tuple(r)[1:] for r in automated_visitors(spark.createDataFrame(rows, SESSIONS)).collect()}
    assert found == {"burst": (100, 1), "sleepless": (15, 20)}


def test_the_visit_log_has_one_automated_client(spark, data_root):
    for size in ("sf0.01", "sf0.1"):
        sessions = spark.read.parquet(str(data_root / size / "sessions.parquet"))
        busiest = sessions.groupBy("visitor_id").count().orderBy("count", ascending=False).first()
        assert [r.visitor_id for r in automated_visitors(sessions).collect()] == [busiest.visitor_id]
