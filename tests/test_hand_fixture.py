"""Golden results on the hand-sized tables: ties, gaps, NULL versus 0."""

import datetime as dt

import pytest

from clickmart.plans import reports as r
from clickmart.plans.oracle import oracle_queries

from compare import duckdb_rows, same_rows
from fixture_tables import SUCCESS, d, t, write_fixture


@pytest.fixture(scope="module")
def fixture_dir(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("fixture")))


def rows(df):
    return [tuple(row) for row in df.collect()]


def test_last_paid_click_top10(spark, fixture_dir):
    got = rows(r.last_paid_click_top10(spark, fixture_dir))
    assert got == [
        ("v1", t(1, 10), "yandex", "cpc", "a", "L1", t(2, 12), 1000, SUCCESS, 142),
        ("v4", t(2, 9), "telegram", "cpp", "b", "L5", t(2, 15), 500, None, 142),
        ("v8", t(4, 10), "vk", "cpc", "a", "L7", t(4, 11), 200, SUCCESS, 1),
        ("v3", t(1, 12), "yandex", "cpc", "a", "L3", t(1, 12), 50, None, 143),
        ("v7", t(2, 12), "vk", "cpc", None, None, None, None, None, None),
        ("v2", t(4, 9), "vk", "cpc", "a", None, None, None, None, None),
    ]


def test_first_paid_click_attribution(spark, fixture_dir):
    got = {row[0]: row[1:7] for row in rows(r.first_paid_click_attribution(spark, fixture_dir))}
    assert got == {
        "v1": (t(1, 9), "vk", "cpc", "a", "L1", t(2, 12)),        # the earlier click wins now
        "v2": (t(1, 11), "yandex", "cpc", "a", "L2", t(2, 13)),   # keeps the purchase
        "v3": (t(1, 12), "yandex", "cpc", "a", "L3", t(1, 12)),
        "v4": (t(2, 9), "telegram", "cpp", "b", "L5", t(2, 15)),
        "v7": (t(2, 12), "vk", "cpc", None, None, None),
        "v8": (t(4, 10), "vk", "cpc", "a", "L7", t(4, 11)),       # simultaneous: labels decide
    }


def test_first_click_cohorts(spark, fixture_dir):
    got = sorted(rows(r.first_click_cohorts(spark, fixture_dir)), key=str)
    week = dt.date(2023, 5, 29)  # the Monday before June 1 to 4
    assert got == sorted([
        (week, "vk", 3, 2, 2, 1200, 90, 1233.33),       # v1, v7, v8; spend includes the null tag
        (week, "yandex", 2, 3, 2, 1600, 230, 595.65),   # v3's later purchase counts too
        (week, "telegram", 1, 1, 1, 500, None, None),   # no spend that week
    ], key=str)


def test_touches_before_lead(spark, fixture_dir):
    got = sorted(rows(r.touches_before_lead(spark, fixture_dir)), key=str)
    assert got == sorted([
        ("v1", "L1", t(2, 12), True, 3, 2, 1),    # two paid clicks and a later organic visit
        ("v2", "L2", t(2, 13), True, 1, 1, 0),    # the later click does not count
        ("v3", "L3", t(1, 12), False, 1, 1, 0),   # a visit at the same instant counts
        ("v3", "L4", t(3, 9), True, 1, 1, 0),
        ("v4", "L5", t(2, 15), True, 1, 1, 1),    # paid by medium and organic by source
        ("v5", "L6", t(2, 16), True, 1, 0, 0),    # neither paid nor organic
        ("v8", "L7", t(4, 11), True, 2, 2, 0),    # simultaneous visits both count
    ], key=str)


def test_campaign_assists(spark, fixture_dir):
    got = sorted(rows(r.campaign_assists(spark, fixture_dir)), key=str)
    assert got == sorted([
        ("yandex", "cpc", "a", 1, 1000, 1, 200),    # v1's purchase; assists v8's vk purchase
        ("vk", "cpc", "a", 1, 200, 1, 1000),        # v8's purchase; v1 clicked vk before yandex
        ("telegram", "cpp", "b", 1, 500, 0, 0),     # no other campaign clicked
    ], key=str)


def test_time_decay_attribution(spark, fixture_dir):
    got = {row[:3]: row[3:] for row in rows(r.time_decay_attribution(spark, fixture_dir))}
    earlier = 2 ** (-1 / (7 * 24))      # v1's vk click, one hour before the credited one
    vk_share = earlier / (1 + earlier)  # v8's two clicks at the same instant split evenly
    assert set(got) == {("yandex", "cpc", "a"), ("vk", "cpc", "a"), ("telegram", "cpp", "b")}
    assert got[("yandex", "cpc", "a")] == pytest.approx((1, 1000, 1 - vk_share + 0.5,
                                                         1000 * (1 - vk_share) + 100))
    assert got[("vk", "cpc", "a")] == pytest.approx((1, 200, vk_share + 0.5, 1000 * vk_share + 100))
    assert got[("telegram", "cpp", "b")] == pytest.approx((1, 500, 1.0, 500.0))


def test_campaign_payback_days(spark, fixture_dir):
    got = sorted(rows(r.campaign_payback_days(spark, fixture_dir)), key=str)
    assert got == sorted([
        # spend on day 1 is covered the same day; day 3 spend has no visitors but counts
        ("yandex", "cpc", "a", d(1), d(1), 0, 230, 1000),
        # 50 spent on day 1 without credited visitors, paid back by day 4's purchase
        ("vk", "cpc", "a", d(1), d(4), 3, 50, 200),
    ], key=str)


def test_source_daily_roi(spark, fixture_dir):
    got = sorted(rows(r.source_daily_roi(spark, fixture_dir)), key=str)
    assert got == sorted([
        (d(1), "yandex", 2, 2, 1, 1000, 160, 525.0, 160.0),
        (d(2), "telegram", 1, 1, 1, 500, None, None, None),
        (d(2), "vk", 1, 0, 0, 0, None, None, None),
        (d(4), "vk", 2, 1, 1, 200, 0, None, 0.0),
    ], key=str)


def test_top15_mart(spark, fixture_dir):
    got = rows(r.campaign_top15_by_revenue(spark, fixture_dir))
    assert got == [
        (d(1), "yandex", "cpc", "a", 2, 160, 2, 1, 1000),
        (d(2), "telegram", "cpp", "b", 1, None, 1, 1, 500),
        (d(4), "vk", "cpc", "a", 2, 0, 1, 1, 200),
        (d(2), "vk", "cpc", None, 1, None, 0, 0, 0),
    ]


def test_click_to_lead_conversion(spark, fixture_dir):
    got = sorted(rows(r.click_to_lead_conversion(spark, fixture_dir)))
    assert got == [(d(1), 5, 1, 20.0), (d(2), 4, 4, 100.0), (d(4), 3, 1, 33.33), (d(5), 2, None, None)]


def test_lead_to_payment_conversion(spark, fixture_dir):
    got = rows(r.lead_to_payment_conversion(spark, fixture_dir))
    assert got == [(d(1), 1, 0, 0.0), (d(2), 4, 3, 75.0), (d(3), 1, 1, 100.0), (d(4), 1, 1, 100.0)]


def test_channel_spend_daily(spark, fixture_dir):
    got = rows(r.channel_spend_daily(spark, fixture_dir))
    assert got == [("vk", d(1), 50), ("yandex", d(1), 160), ("vk", d(2), 40),
                   ("yandex", d(3), 70), ("vk", d(4), 0)]


def test_unit_economics(spark, fixture_dir):
    got = sorted(rows(r.unit_economics(spark, fixture_dir)), key=str)
    assert got == sorted([
        ("yandex", "cpc", "a", 525.0, 80.0, 80.0, 160.0, 500.0, 0.01, 1000.0),
        ("telegram", "cpp", "b", None, None, None, None, 500.0, None, 500.0),
        ("vk", "cpc", "a", None, 0.0, 0.0, 0.0, 200.0, None, 200.0),
    ], key=str)


def test_unit_economics_integer(spark, fixture_dir):
    got = sorted(rows(r.unit_economics_integer(spark, fixture_dir)), key=str)
    assert got == sorted([
        ("yandex", "cpc", "a", 500.0, 80.0, 80.0, 160.0, 500.0, 0.0, 1000.0),
        ("telegram", "cpp", "b", None, None, None, None, 500.0, None, 500.0),
        ("vk", "cpc", "a", None, 0.0, 0.0, 0.0, 200.0, None, 200.0),
    ], key=str)


def test_spend_organic_lag_correlation(spark, fixture_dir):
    got = rows(r.spend_organic_lag_correlation(spark, fixture_dir))
    assert [lag for lag, _ in got] == [1, 2, 3, 4, 5, 6, 7]
    assert got[0][1] == pytest.approx(1.0)
    assert all(c is None for _, c in got[1:])


def test_leads_by_learning_format(spark, fixture_dir):
    got = sorted(rows(r.leads_by_learning_format(spark, fixture_dir)))
    assert got == [("telegram", 0, 0, 0, 1), ("vk", 0, 0, 0, 0), ("yandex", 1, 1, 0, 0)]


def test_lost_purchases_by_later_click(spark, fixture_dir):
    got = rows(r.lost_purchases_by_later_click(spark, fixture_dir))
    assert got == [("v2", "L2", t(2, 13), 700, t(4, 9))]


def test_unattributed_spend(spark, fixture_dir):
    got = sorted(rows(r.unattributed_spend(spark, fixture_dir)), key=str)
    assert got == sorted([(d(1), "vk", "cpc", "a", 50), (d(2), "vk", "cpc", None, 40),
                          (d(3), "yandex", "cpc", "a", 70)], key=str)


def test_spend_reconciliation_daily(spark, fixture_dir):
    got = sorted(rows(r.spend_reconciliation_daily(spark, fixture_dir)))
    assert got == [(d(1), 210, 160, 50), (d(2), 40, 0, 40), (d(3), 70, 0, 70), (d(4), 0, 0, 0)]


@pytest.mark.parametrize("name", sorted(set(oracle_queries()) & set(dir(r))))
def test_fixture_matches_reference_sql(spark, fixture_dir, name):
    result = getattr(r, name)(spark, fixture_dir)
    cols, expected = duckdb_rows(fixture_dir, oracle_queries()[name])
    assert result.columns == cols
    ok, why = same_rows(result.collect(), expected)
    assert ok, why
