"""Time-decay credit only redistributes: its totals equal the last-click totals."""

import pytest

from clickmart.plans import reports as r


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_decay_totals_equal_credited_totals(spark, data_root, dataset):
    rows = r.time_decay_attribution(spark, str(data_root / dataset)).collect()
    assert rows
    assert sum(row.decay_purchases for row in rows) == pytest.approx(
        sum(row.credited_purchases for row in rows))
    assert sum(row.decay_revenue for row in rows) == pytest.approx(
        sum(row.credited_revenue for row in rows))
    assert all(0 <= row.decay_purchases for row in rows)
