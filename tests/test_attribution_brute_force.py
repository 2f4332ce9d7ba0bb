"""Last- and first-click attribution against a direct Python reading of the
rule on random inputs.

Inputs are small made-up visit and lead tables with many ties, repeated
rows, unknown times and null labels.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickmart.operators.attribution import attribute_first_paid_click, attribute_last_paid_click
from clickmart.sources.schemas import LEADS, SESSIONS

BASE = dt.datetime(2025, 3, 1)
times = st.one_of(st.none(), st.integers(0, 6).map(lambda h: BASE + dt.timedelta(hours=h)))
visitors = st.sampled_from(["a", "b", "c"])
labels = st.sampled_from([None, "vk", "yandex", "Yandex"])
mediums = st.sampled_from([None, "organic", "cpc", "cpm", "ORGANIC"])

visit_rows = st.lists(st.tuples(visitors, times, st.just("/"), labels, mediums,
                                st.sampled_from([None, "x", "y"]), st.just(None)), max_size=12)
lead_rows = st.lists(st.tuples(st.one_of(st.none(), visitors), st.sampled_from(["1", "2", "10"]),
                               times.filter(lambda t: t is not None),
                               st.sampled_from([None, 0, 5]),
                               st.sampled_from([None, "Успешная продажа", "lost"]),
                               st.sampled_from([None, 142, 143]),
                               st.sampled_from([None, "base", "group"])), max_size=8)


def nulls_last(value):
    return (value is None, value if value is not None else 0)


def latest_first(v):
    """Latest time first (unknown time counts as latest), then labels ascending."""
    return (v[1] is not None, -(v[1] - BASE).total_seconds() if v[1] else 0,
            nulls_last(v[3]), nulls_last(v[4]), nulls_last(v[5]))


def earliest_first(v):
    """Earliest time first (unknown time counts as latest), then labels ascending."""
    return (v[1] is None, (v[1] - BASE).total_seconds() if v[1] else 0,
            nulls_last(v[3]), nulls_last(v[4]), nulls_last(v[5]))


def brute_force(visits, leads, order=latest_first):
    out = {}
    for vid in {v[0] for v in visits}:
        paid = [v for v in visits if v[0] == vid and v[4] is not None and v[4] != "organic"]
        if not paid:
            continue
        paid.sort(key=order)
        best = paid[0]
        eligible = [l for l in leads if l[0] == vid and best[1] is not None and l[2] >= best[1]]
        eligible.sort(key=lambda l: (l[2], nulls_last(l[1]), nulls_last(l[3]), nulls_last(l[4]),
                                     nulls_last(l[5]), nulls_last(l[6])))
        lead = eligible[0][1:] if eligible else (None,) * 6
        out[vid] = (vid, best[1], best[3], best[4], best[5], *lead)
    return sorted(out.values(), key=str)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(visits=visit_rows, leads=lead_rows)
def test_attribution_equals_brute_force(spark, visits, leads):
    got = attribute_last_paid_click(spark.createDataFrame(visits, SESSIONS),
                                    spark.createDataFrame(leads, LEADS))
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(visits, leads)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(visits=visit_rows, leads=lead_rows)
def test_first_click_attribution_equals_brute_force(spark, visits, leads):
    got = attribute_first_paid_click(spark.createDataFrame(visits, SESSIONS),
                                     spark.createDataFrame(leads, LEADS))
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(visits, leads, earliest_first)
