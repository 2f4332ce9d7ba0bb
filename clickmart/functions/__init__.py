"""Column-level rules and metrics."""

from clickmart.functions.metrics import (
    conversion_rate, metric_aov, metric_cpl, metric_cpo, metric_cppu, metric_cpu,
    metric_roi, metric_rpl, percent, ratio, truncated_ratio, unit_metric_columns,
)
from clickmart.functions.predicates import (
    is_attributed_purchase, is_organic_source, is_paid, is_purchase, is_successful_sale,
    to_day, week_start,
)
from clickmart.functions.stats import pearson

__all__ = [
    "conversion_rate", "is_attributed_purchase", "is_organic_source", "is_paid", "is_purchase",
    "is_successful_sale", "metric_aov", "metric_cpl", "metric_cpo", "metric_cppu", "metric_cpu",
    "metric_roi", "metric_rpl", "pearson", "percent", "ratio", "to_day", "truncated_ratio",
    "unit_metric_columns", "week_start",
]
