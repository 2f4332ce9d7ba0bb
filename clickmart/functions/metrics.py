"""Rates and unit-economics metrics.

``ratio`` divides in exact decimal arithmetic and rounds half away from zero to
two places, so 23 * 100 / 160 gives 14.38 (binary doubles would give 14.37).
Every metric is null when its divisor is 0 or an operand is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(20,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str, scale: int = 2) -> Column:
    """numerator / denominator rounded half away from zero, as double."""
    quotient = F.try_divide(_col(numerator).cast(_EXACT), _col(denominator).cast(_EXACT))
    return F.round(quotient, scale).cast("double")


def truncated_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Whole-number division truncating toward zero, as double."""
    quotient = F.try_divide(_col(numerator).cast(_EXACT), _col(denominator).cast(_EXACT))
    whole = F.when(quotient >= 0, F.floor(quotient)).otherwise(F.ceil(quotient))
    return whole.cast("double")


def percent(part: Column | str, whole: Column | str) -> Column:
    """part * 100 / whole, rounded to two places."""
    return ratio(_col(part).cast(_EXACT) * F.lit(100), whole)


def conversion_rate(converted: Column | str, total: Column | str) -> Column:
    return percent(converted, total)


def metric_roi(revenue: Column | str, cost: Column | str) -> Column:
    """Return on spend in percent; negative when revenue is below cost."""
    gain = _col(revenue).cast(_EXACT) - _col(cost).cast(_EXACT)
    return ratio(gain * F.lit(100), cost)


def metric_cpu(cost, visitors) -> Column:
    """Cost per user."""
    return ratio(cost, visitors)


def metric_cpl(cost, leads) -> Column:
    """Cost per lead."""
    return ratio(cost, leads)


def metric_cppu(cost, purchases) -> Column:
    """Cost per paying user."""
    return ratio(cost, purchases)


def metric_rpl(revenue, leads) -> Column:
    """Revenue per lead."""
    return ratio(revenue, leads)


def metric_cpo(purchases, cost) -> Column:
    """Purchases per unit of cost (the dashboard's definition, not cost per order)."""
    return ratio(purchases, cost)


def metric_aov(revenue, purchases) -> Column:
    """Average order value."""
    return ratio(revenue, purchases)


def unit_metric_columns(division: str = "exact", cost: str = "total_cost",
                        revenue: str = "revenue", visitors: str = "visitors_count",
                        leads: str = "leads_count", purchases: str = "purchases_count") -> list[Column]:
    """roi, cpu, cpl, cppu, rpl, cpo, aov for one row of counts.

    ``division="integer"`` truncates every quotient to a whole number before
    anything else, as an integer-typed database does: roi becomes
    trunc((revenue - cost) / cost) * 100.
    """
    if division == "exact":
        return [
            metric_roi(revenue, cost).alias("roi"),
            metric_cpu(cost, visitors).alias("cpu"),
            metric_cpl(cost, leads).alias("cpl"),
            metric_cppu(cost, purchases).alias("cppu"),
            metric_rpl(revenue, leads).alias("rpl"),
            metric_cpo(purchases, cost).alias("cpo"),
            metric_aov(revenue, purchases).alias("aov"),
        ]
    if division == "integer":
        gain = F.col(revenue).cast(_EXACT) - F.col(cost).cast(_EXACT)
        return [
            (truncated_ratio(gain, cost) * F.lit(100.0)).alias("roi"),
            truncated_ratio(cost, visitors).alias("cpu"),
            truncated_ratio(cost, leads).alias("cpl"),
            truncated_ratio(cost, purchases).alias("cppu"),
            truncated_ratio(revenue, leads).alias("rpl"),
            truncated_ratio(purchases, cost).alias("cpo"),
            truncated_ratio(revenue, purchases).alias("aov"),
        ]
    raise ValueError(f"division must be 'exact' or 'integer', not {division!r}")
