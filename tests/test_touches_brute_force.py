"""Touches before each lead against a direct count on random inputs.

The visit and lead rows are made up: two visitors, times that tie and cross
day boundaries, unknown times and visitors, repeated rows.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickmart.operators.diagnostics import touches_before_lead
from clickmart.sources.schemas import LEADS, SESSIONS

BASE = dt.datetime(2025, 3, 1, 22)
times = st.one_of(st.none(), st.integers(0, 5).map(lambda h: BASE + dt.timedelta(hours=h)))
visitors = st.sampled_from(["a", "b"])

visit_rows = st.lists(st.tuples(st.one_of(st.none(), visitors), times, st.just("/"),
                                st.sampled_from([None, "vk", "google", "telegram"]),
                                st.sampled_from([None, "organic", "cpc"]),
                                st.just(None), st.just(None)), max_size=14)
lead_rows = st.lists(st.tuples(st.one_of(st.none(), visitors), st.sampled_from(["1", "2", None]),
                               times, st.just(10), st.sampled_from([None, "Успешная продажа"]),
                               st.sampled_from([None, 142]), st.just(None)), max_size=8)


def brute_force(visits, leads):
    out = []
    for vid, lead_id, created, _, reason, status, _ in leads:
        purchase = reason == "Успешная продажа" or status == 142
        if created is None:
            out.append((vid, lead_id, created, purchase, None, None, None))
            continue
        before = [v for v in visits if vid is not None and v[0] == vid and v[1] is not None
                  and v[1] <= created]
        paid = [v for v in before if v[4] is not None and v[4] != "organic"]
        organic = [v for v in before if v[3] is not None and v[3] not in ("yandex", "vk")]
        out.append((vid, lead_id, created, purchase, len(before), len(paid), len(organic)))
    return sorted(out, key=str)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(visits=visit_rows, leads=lead_rows)
def test_touches_equal_brute_force(spark, visits, leads):
    got = touches_before_lead(spark.createDataFrame(visits, SESSIONS), spark.createDataFrame(leads, LEADS))
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(visits, leads)
