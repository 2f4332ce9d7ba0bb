"""Statistics that stay defined on degenerate input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation over the rows where both x and y are present.

    Null for fewer than two pairs or a constant side, where a plain
    division would fail or give NaN.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    x = x.cast("double")
    y = y.cast("double")
    spread = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    return F.try_divide(F.regr_sxy(y, x), F.when(spread > 0, spread))
