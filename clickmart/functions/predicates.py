"""Channel and purchase rules as Column expressions.

All comparisons are exact: case and white space matter, and a null value never
satisfies a rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickmart.rules import DEFAULT_RULES, Rules


def is_paid(medium: Column | str = "medium", rules: Rules = DEFAULT_RULES) -> Column:
    """A visit is paid when its medium is present and not the organic medium."""
    medium = F.col(medium) if isinstance(medium, str) else medium
    return medium.isNotNull() & (medium != F.lit(rules.organic_medium))


def is_organic_source(source: Column | str = "source", rules: Rules = DEFAULT_RULES) -> Column:
    """Organic traffic by source: present and none of the ad platforms.

    Not the complement of ``is_paid``: a paid telegram visit is organic here.
    """
    source = F.col(source) if isinstance(source, str) else source
    return source.isNotNull() & ~source.isin(*rules.ad_sources)


def is_successful_sale(reason: Column | str = "closing_reason",
                       rules: Rules = DEFAULT_RULES) -> Column:
    """The conversion report's rule: the closing reason alone. Never null."""
    reason = F.col(reason) if isinstance(reason, str) else reason
    return F.coalesce(reason == F.lit(rules.success_reason), F.lit(False))


def is_purchase(reason: Column | str = "closing_reason", status: Column | str = "status_id",
                rules: Rules = DEFAULT_RULES) -> Column:
    """The mart's rule: a successful sale or the won status. Never null."""
    status = F.col(status) if isinstance(status, str) else status
    won = F.coalesce(status == F.lit(rules.purchase_status), F.lit(False))
    return is_successful_sale(reason, rules) | won


def is_attributed_purchase(rules: Rules = DEFAULT_RULES) -> Column:
    """An attributed row that carries a lead which is a purchase."""
    return F.col("lead_id").isNotNull() & is_purchase(rules=rules)


def to_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp without zone (no session-zone shift)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(ts)


def week_start(day: Column | str) -> Column:
    """The Monday on or before ``day``."""
    day = F.col(day) if isinstance(day, str) else day
    # dayofweek: Sunday = 1 ... Saturday = 7, so Monday maps to 0 days back.
    return F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))
