"""Every estimate stays within 5% of the exact count, small groups included."""

import pytest
from pyspark.sql import functions as F

from clickmart.functions.predicates import to_day
from clickmart.operators import sketches
from clickmart.operators.attribution import paid_sessions
from clickmart.operators.timeseries import organic_sessions
from clickmart.sources.readers import scan_sessions
from clickmart.sources.schemas import UTM


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1", "odd"])
def test_estimates_are_close_on_every_row(spark, data_root, dataset):
    sessions = scan_sessions(spark, str(data_root / dataset))
    day = to_day("visit_date").alias("visit_date")
    cases = [
        (sketches.approx_daily_organic_users(sessions), organic_sessions(sessions), ["visit_day"]),
        (sketches.approx_daily_unique_visitors(sessions), sessions, [day]),
        (sketches.approx_campaign_daily_clickers(sessions), paid_sessions(sessions), [day, *UTM]),
    ]
    for estimated, rows, keys in cases:
        exact = {tuple(r)[:-1]: r[-1] for r in rows.groupBy(*keys).agg(F.countDistinct("visitor_id")).collect()}
        found = {tuple(r)[:-1]: r[-1] for r in estimated.collect()}
        assert found.keys() == exact.keys()
        assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def test_empty_ids_count_and_null_ids_do_not(spark):
    rows = spark.createDataFrame([(1, ""), (1, ""), (2, None), (3, ""), (3, "a")], "day int, visitor string")
    found = sketches.approx_distinct(rows, ["day"], "visitor", "n").collect()
    assert {r.day: round(r.n) for r in found} == {1: 1, 2: 0, 3: 2}
