"""People found through shared leads and paying accounts, and whose click gets the credit."""

import datetime as dt
import random

from clickmart.operators import people
from clickmart.sources.readers import load_tables
from clickmart.sources.schemas import LEADS, PAYMENTS, SESSIONS

DAY = dt.datetime(2025, 3, 1)


def visit(visitor, hours, source="vk"):
    return (visitor, DAY + dt.timedelta(hours=hours), "/", source, "cpc", "c", None)


def lead(visitor, lead_id, hours=100):
    return (visitor, lead_id, DAY + dt.timedelta(hours=hours), 10, None, 1, None)


def payment(lead_id, payer):
    return (1, lead_id, payer, DAY, 10)


def test_groups_match_a_search_from_every_node(spark):
    rng = random.Random(4)
    names = [f"n{k:03}" for k in range(150)]
    links = [(rng.choice(names), rng.choice(names)) for _ in range(90)]
    links += [(f"chain{k:03}", f"chain{k + 1:03}") for k in range(70)] + [("hub", f"spoke{k}") for k in range(300)]
    rng.shuffle(links)
    near = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    expected = {}
    for node in sorted(near):
        todo = [] if node in expected else [node]
        while todo:
            at = todo.pop()
            if at not in expected:
                expected[at] = node
                todo += near[at]
    found = people.smallest_connected(spark.createDataFrame(links, "a string, b string")).collect()
    assert len(found) == len(expected) and {r.node: r.root for r in found} == expected


def test_credit_goes_to_the_last_click_on_any_device(spark):
    visits = [visit("phone", 1), visit("laptop", 9, "yandex"), visit("tablet", 9, "yandex"), visit("alone", 3), visit("other", 2),
              (None, DAY, "/", "vk", "cpc", "c", None)]
    leads = [lead("phone", "L1", 5), lead("tablet", "L2", 20), lead(None, "L3", 12), lead("laptop", "L4", 30),
             lead("other", "L5", 1), lead(None, "L6", 10)]
    payments = [payment(x, 7) for x in ("L1", "L2", "L3", "L4")] + [payment("L5", None), payment("L6", None), payment(None, 7)]
    found = people.attribute_people(*[spark.createDataFrame(rows * 2, schema) for rows, schema in (
        (visits, SESSIONS), (leads, LEADS), (payments, PAYMENTS))]).collect()
    assert {r.person_id: (r.visitor_ids_count, r.visitor_id, r.lead_id) for r in found} == {
        "laptop": (3, "laptop", "L3"), "alone": (1, "alone", None), "other": (1, "other", None)}
    assert len(found) == 3


def test_without_links_every_visitor_is_a_person(spark):
    none = [spark.createDataFrame([], schema) for schema in (LEADS, PAYMENTS)]
    found = people.attribute_people(spark.createDataFrame([visit("a", 1), visit("b", 1)], SESSIONS), *none).collect()
    assert sorted((r.person_id, r.visitor_ids_count) for r in found) == [("a", 1), ("b", 1)]


def test_the_visit_log_is_read_once(spark, data_root):
    t = load_tables(spark, str(data_root / "sf0.001"))
    plan = people.attribute_people(t.sessions, t.leads, t.payments)._jdf.queryExecution().executedPlan().toString()
    assert sum("FileScan" in line and "sessions.parquet" in line for line in plan.splitlines()) == 1
