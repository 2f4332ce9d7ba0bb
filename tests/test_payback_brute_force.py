"""Campaign payback against a direct Python reading of the rule on random inputs.

The funnel and spend rows are made up: few campaigns and days, zero and
negative spend, null spend, unknown days and labels, campaigns with revenue
but no spend and spend but no revenue.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from clickmart.operators.economics import campaign_payback_days

KEY = [StructField("visit_date", DateType()), StructField("utm_source", StringType()),
       StructField("utm_medium", StringType()), StructField("utm_campaign", StringType())]
FUNNEL = StructType([*KEY, StructField("revenue", LongType())])
COSTS = StructType([*KEY, StructField("total_cost", LongType())])

BASE = dt.date(2025, 3, 1)
days = st.one_of(st.none(), st.integers(0, 5).map(lambda n: BASE + dt.timedelta(days=n)))
sources = st.sampled_from([None, "vk", "yandex"])
campaigns = st.sampled_from(["a", "b", None])


def unique_by_key(rows):
    """The funnel and the costs both have one row per day and campaign."""
    seen, out = set(), []
    for row in rows:
        if row[:4] not in seen:
            seen.add(row[:4])
            out.append(row)
    return out


funnel_rows = st.lists(st.tuples(days, sources, st.just("cpc"), campaigns,
                                 st.sampled_from([0, 30, 100, 250])), max_size=10).map(unique_by_key)
cost_rows = st.lists(st.tuples(days, sources, st.just("cpc"), campaigns,
                               st.sampled_from([None, -20, 0, 40, 120])), max_size=10).map(unique_by_key)


def brute_force(funnel, costs):
    daily = {}
    for day, src, med, camp, revenue in funnel:
        if None not in (day, src, med, camp):
            daily.setdefault((src, med, camp), {}).setdefault(day, [0, 0])[0] += revenue
    for day, src, med, camp, cost in costs:
        if None not in (day, src, med, camp):
            daily.setdefault((src, med, camp), {}).setdefault(day, [0, 0])[1] += cost or 0
    out = []
    for triple, by_day in daily.items():
        spend_days = [d for d, (_, c) in by_day.items() if c > 0]
        if not spend_days:
            continue
        first = min(spend_days)
        revenue_so_far = cost_so_far = 0
        payback = None
        for day in sorted(by_day):
            revenue_so_far += by_day[day][0]
            cost_so_far += by_day[day][1]
            if payback is None and day >= first and cost_so_far > 0 and revenue_so_far >= cost_so_far:
                payback = day
        total_cost = sum(c for _, c in by_day.values())
        total_revenue = sum(r for r, _ in by_day.values())
        out.append((*triple, first, payback, (payback - first).days if payback else None,
                    total_cost, total_revenue))
    return sorted(out, key=str)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(funnel=funnel_rows, costs=cost_rows)
def test_payback_equals_brute_force(spark, funnel, costs):
    got = campaign_payback_days(spark.createDataFrame(funnel, FUNNEL),
                                spark.createDataFrame(costs, COSTS))
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(funnel, costs)
