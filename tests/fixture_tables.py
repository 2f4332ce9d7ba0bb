"""A hand-sized set of input tables covering the attribution edge cases.

All rows are made up for the tests. Dates are in June 2023.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from clickmart.sources.schemas import AD_SPEND, CAMPAIGN_TAGS, LEADS, PAST_SESSIONS, PAYMENTS, SESSIONS

SUCCESS = "Успешная продажа"


def t(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2023, 6, day, hour, minute)


def d(day: int) -> dt.date:
    return dt.date(2023, 6, day)


# visitor_id, visit_date, landing_page, source, medium, campaign, content
SESSION_ROWS = [
    ("v1", t(1, 9), "/a", "vk", "cpc", "a", None),          # an earlier paid click loses
    ("v1", t(1, 10), "/a", "yandex", "cpc", "a", None),     # the last paid click wins
    ("v1", t(2, 8), "/", "google", "organic", None, None),  # a later organic visit is ignored
    ("v2", t(1, 11), "/a", "yandex", "cpc", "a", None),     # precedes a purchase
    ("v2", t(4, 9), "/a", "vk", "cpc", "a", None),          # a later click loses that purchase
    ("v3", t(1, 12), "/a", "yandex", "cpc", "a", None),     # two eligible leads
    ("v4", t(2, 9), "/b", "telegram", "cpp", "b", None),    # paid by medium, organic by source
    ("v5", t(2, 10), "/", "yandex", "organic", None, None),  # neither paid nor organic
    ("v6", t(1, 13), "/", "google", None, None, None),      # a null medium is not paid
    ("v7", t(2, 12), "/", "vk", "cpc", None, None),         # a null key matches no cost
    ("v8", t(4, 10), "/a", "yandex", "cpc", "a", None),     # simultaneous visits: loses
    ("v8", t(4, 10), "/a", "vk", "cpc", "a", None),         # simultaneous visits: wins
    ("v9", t(5, 9), "/", "google", "organic", None, None),  # a day without leads
    ("v9", t(5, 10), "/", "google", "organic", None, None),  # two visits, one distinct user
]

# visitor_id, lead_id, created_at, amount, closing_reason, status_id, learning_format
LEAD_ROWS = [
    ("v1", "L1", t(2, 12), 1000, SUCCESS, 142, "base"),   # an ordinary purchase
    ("v2", "L2", t(2, 13), 700, SUCCESS, 142, "group"),   # lost to the later click
    ("v3", "L3", t(1, 12), 50, None, 143, "group"),       # same instant as the click
    ("v3", "L4", t(3, 9), 900, SUCCESS, 142, "premium"),  # loses the tie; a day without visits
    ("v4", "L5", t(2, 15), 500, None, 142, "bootcamp"),   # a purchase by status only
    ("v5", "L6", t(2, 16), 300, SUCCESS, 142, "base"),    # no paid visit
    ("v8", "L7", t(4, 11), 200, SUCCESS, 1, "other"),     # purchase by reason; unlisted format
]


def _ad(day, source, campaign, spent):
    return (1, 1, "ad", source, "cpc", campaign, None, d(day), spent)


VK_ROWS = [
    _ad(1, "vk", "a", 50),    # no attributed visitor
    _ad(2, "vk", None, 40),   # null key
    _ad(4, "vk", "a", 0),     # zero denominator
]
YA_ROWS = [
    _ad(1, "yandex", "a", 80),  # exact duplicates both count
    _ad(1, "yandex", "a", 80),
    _ad(3, "yandex", "a", 70),  # a day without organic users
]


PAST_ROWS = [
    ("v1", dt.datetime(2023, 4, 1, 9), "dzen", "organic", None),  # long before v1's purchase
    ("v1", dt.datetime(2023, 3, 1, 9), "dzen", "organic", None),
    ("v4", dt.datetime(2023, 5, 20, 9), "vk", "cpc", "a"),        # not long enough away
]


PAYMENT_ROWS = [
    (1, "L5", 10, dt.datetime(2023, 6, 5, 9), 300),
    (1, "L5", 10, dt.datetime(2023, 6, 5, 9), 300),   # a notice delivered twice
    (2, "L5", 10, dt.datetime(2023, 6, 9, 9), -100),  # a refund
    (3, None, 11, dt.datetime(2023, 6, 5, 9), 50),    # no lead
    (4, "unknown", None, dt.datetime(2023, 6, 5, 9), None),
]

TAG_ROWS = [
    (1, "yandex", "A", dt.date(2023, 5, 1), dt.date(2023, 6, 2)),  # matches whatever the case
    (2, "yandex", "a", dt.date(2023, 6, 1), None),                 # began later, so it wins
    (3, "vk", "a", dt.date(2023, 5, 1), None),
]


def write_fixture(spark: SparkSession, folder: str) -> str:
    """Write the input tables as Parquet files into ``folder``; return it."""
    for name, rows, schema in (("sessions", SESSION_ROWS, SESSIONS),
                               ("past_sessions", PAST_ROWS, PAST_SESSIONS), ("leads", LEAD_ROWS, LEADS),
                               ("vk_ads", VK_ROWS, AD_SPEND), ("ya_ads", YA_ROWS, AD_SPEND),
                               ("payments", PAYMENT_ROWS, PAYMENTS), ("campaign_tags", TAG_ROWS, CAMPAIGN_TAGS)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
