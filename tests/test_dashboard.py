"""The dashboard refresh writes the reports' own rows and replaces a set as a whole."""

import pytest

from clickmart.plans import dashboard
from clickmart.plans import reports as r

from compare import same_rows


def test_refresh_replaces_the_earlier_set(spark, data_root, tmp_path, monkeypatch):
    data_dir, output = str(data_root / "sf0.001"), str(tmp_path / "dashboard")
    dashboard.dashboard_refresh(spark, str(data_root / "odd"), output)
    written = {row.report: row for row in dashboard.dashboard_refresh(spark, data_dir, output).collect()}
    assert sorted(written) == sorted(dashboard.DASHBOARD_REPORTS)
    for name, row in written.items():
        rows = spark.read.parquet(f"{output}/{name}").collect()
        assert row.rows == len(rows) > 0
        ok, why = same_rows(rows, getattr(r, name)(spark, data_dir).select(*rows[0].__fields__).collect())
        assert ok, f"{name}: {why}"

    def stop(*args):
        raise RuntimeError("stopped half way")

    monkeypatch.setattr(dashboard.spend, "channel_spend_daily", stop)
    with pytest.raises(RuntimeError, match="half way"):
        dashboard.dashboard_refresh(spark, str(data_root / "odd"), output)
    for name, row in written.items():
        assert spark.read.parquet(f"{output}/{name}").count() == row.rows
