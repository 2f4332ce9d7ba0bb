"""Declared schemas of the input tables and of the written tables.

Inputs are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType, LongType, StringType, StructField, StructType, TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One tracked visit. visit_date is a timestamp without zone despite its name.
SESSIONS = _struct(
    ("visitor_id", StringType()),
    ("visit_date", TimestampNTZType()),
    ("landing_page", StringType()),
    ("source", StringType()),
    ("medium", StringType()),
    ("campaign", StringType()),
    ("content", StringType()),
)

# One CRM lead. lead_id is text so that leading zeros survive.
LEADS = _struct(
    ("visitor_id", StringType()),
    ("lead_id", StringType()),
    ("created_at", TimestampNTZType()),
    ("amount", LongType()),
    ("closing_reason", StringType()),
    ("status_id", LongType()),
    ("learning_format", StringType()),
)

# One ad on one day, as both ad platforms export it.
AD_SPEND = _struct(
    ("ad_id", LongType()),
    ("campaign_id", LongType()),
    ("campaign_name", StringType()),
    ("utm_source", StringType()),
    ("utm_medium", StringType()),
    ("utm_campaign", StringType()),
    ("utm_content", StringType()),
    ("campaign_date", DateType()),
    ("daily_spent", LongType()),
)

INPUT_SCHEMAS = {
    "sessions": SESSIONS,
    "leads": LEADS,
    "vk_ads": AD_SPEND,
    "ya_ads": AD_SPEND,
}

# Ad platform label of each spend export.
AD_PLATFORMS = {"vk_ads": "vk", "ya_ads": "ya"}

# Visits archived before the visit log begins.
PAST_SESSIONS = _struct(
    ("visitor_id", StringType()),
    ("visit_date", TimestampNTZType()),
    ("source", StringType()),
    ("medium", StringType()),
    ("campaign", StringType()),
)

# One payment or refund (a negative amount), as the payment provider reports it.
PAYMENTS = _struct(
    ("payment_id", LongType()),
    ("lead_id", StringType()),
    ("payer_id", LongType()),
    ("paid_at", TimestampNTZType()),
    ("amount", LongType()),
)

# One tag that a campaign carried from valid_from up to, but not on, valid_to.
CAMPAIGN_TAGS = _struct(
    ("campaign_id", LongType()),
    ("utm_source", StringType()),
    ("utm_campaign", StringType()),
    ("valid_from", DateType()),
    ("valid_to", DateType()),
)

UTM = ["utm_source", "utm_medium", "utm_campaign"]

# The attributed-visitor table: one row per visitor with a paid visit.
ATTRIBUTION = _struct(
    ("visitor_id", StringType()),
    ("visit_date", TimestampNTZType()),
    ("utm_source", StringType()),
    ("utm_medium", StringType()),
    ("utm_campaign", StringType()),
    ("lead_id", StringType()),
    ("created_at", TimestampNTZType()),
    ("amount", LongType()),
    ("closing_reason", StringType()),
    ("status_id", LongType()),
    ("learning_format", StringType()),
)

# The day x campaign mart, in its report column order.
MART = _struct(
    ("utm_source", StringType()),
    ("utm_medium", StringType()),
    ("utm_campaign", StringType()),
    ("total_cost", LongType()),
    ("visitors_count", LongType()),
    ("visit_date", DateType()),
    ("leads_count", LongType()),
    ("purchases_count", LongType()),
    ("revenue", LongType()),
)

MART_KEY = ["visit_date", *UTM]


def with_field(schema: StructType, name: str, dtype) -> StructType:
    return StructType([*schema.fields, StructField(name, dtype, True)])
