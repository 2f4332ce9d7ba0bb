"""Declared-schema reading, schema rejection and the CSV round trip."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from clickmart.plans import reports
from clickmart.sources import ingest, readers
from clickmart.sources.readers import SchemaMismatchError, scan_leads, scan_sessions
from clickmart.sources.schemas import MART
from clickmart.sources.sinks import export_csv, read_csv


def test_reads_declared_types(spark, data_root):
    sessions = scan_sessions(spark, str(data_root / "sf0.001"))
    assert sessions.schema["visit_date"].dataType.simpleString() == "timestamp_ntz"
    leads = scan_leads(spark, str(data_root / "sf0.001"))
    assert leads.schema["lead_id"].dataType.simpleString() == "string"


def test_rejects_a_file_with_other_types(spark, scratch):
    # lead_id stored as a number and amount as text: must not be coerced
    bad = spark.createDataFrame(
        [("v", 7, dt.datetime(2025, 3, 1), "12", None, 142, "base")],
        "visitor_id string, lead_id bigint, created_at timestamp_ntz, amount string, "
        "closing_reason string, status_id bigint, learning_format string")
    bad.write.parquet(f"{scratch}/leads.parquet")
    with pytest.raises(SchemaMismatchError, match="lead_id"):
        scan_leads(spark, scratch)


def test_rejects_a_file_with_missing_columns(spark, scratch):
    spark.createDataFrame([("v",)], "visitor_id string").write.parquet(f"{scratch}/sessions.parquet")
    with pytest.raises(SchemaMismatchError, match="missing column visit_date"):
        scan_sessions(spark, scratch)


def test_rejects_a_folder_with_one_unfit_file(spark, data_root, scratch):
    leads = spark.read.parquet(str(data_root / "sf0.001" / "leads.parquet"))
    folder = f"{scratch}/leads.parquet"
    leads.repartition(3).write.parquet(folder)
    assert scan_leads(spark, scratch).count() == leads.count()
    leads.limit(5).coalesce(1).drop("amount").withColumn("status_id", F.col("status_id").cast("int")).write.mode(
        "append").parquet(folder)
    with pytest.raises(SchemaMismatchError, match="part-.*(missing column amount|status_id is int)"):
        scan_leads(spark, scratch)


def test_rejects_a_file_without_a_column_in_stores_that_arrow_cannot_open(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(readers, "_arrow_opens", lambda path: False)
    leads = spark.read.parquet(str(data_root / "sf0.001" / "leads.parquet"))
    folder = f"{scratch}/leads.parquet"
    leads.repartition(3).write.parquet(folder)
    assert scan_leads(spark, scratch).count() == leads.count()
    leads.limit(5).coalesce(1).drop("amount").write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatchError, match="part-.*missing column amount"):
        scan_leads(spark, scratch)


def test_csv_round_trip_keeps_text_nulls_and_empty_strings(spark, scratch):
    # made-up labels with separators, quotes, line breaks and non-ASCII text
    rows = [
        ("vk", "cpc", 'say "hi", then\nleave', 10, 2, dt.date(2025, 3, 1), 1, 0, 0),
        ("", None, "Успешная продажа", None, 1, dt.date(2025, 3, 2), 0, 0, 0),
        (" vk ", "CPC", "a,b", -5, 3, None, 2, 1, 99),
    ]
    mart = spark.createDataFrame(rows, MART)
    dest = f"{scratch}/export"
    export_csv(mart, dest)
    back = read_csv(spark, dest, MART)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    parts = [p for p in glob.glob(f"{dest}/part-*.csv") if os.path.getsize(p) > 0]
    with open(parts[0], encoding="utf-8") as handle:
        assert handle.readline().strip() == ",".join(MART.fieldNames())


def test_export_replaces_folder_only_when_complete(spark, scratch):
    first = spark.createDataFrame([("a", None, None, 1, 1, dt.date(2025, 3, 1), 0, 0, 0)], MART)
    second = spark.createDataFrame([("b", None, None, 2, 1, dt.date(2025, 3, 1), 0, 0, 0)], MART)
    dest = f"{scratch}/report"
    export_csv(first, dest)
    export_csv(second, dest)
    assert [r.utm_source for r in read_csv(spark, dest, MART).collect()] == ["b"]


def test_reports_open_only_the_tables_they_read(spark, data_root, tmp_path):
    for name in ("vk_ads", "ya_ads"):
        (tmp_path / f"{name}.parquet").write_bytes((data_root / "sf0.001" / f"{name}.parquet").read_bytes())
    assert reports.channel_spend_daily(spark, str(tmp_path)).count() > 0


def test_files_follow_days_not_input_tasks(spark, data_root, tmp_path):
    rows = spark.read.parquet(str(data_root / "sf0.01" / "sessions.parquet"))
    rows.repartition(40).write.parquet(str(tmp_path / "sessions.parquet"))
    table = ingest.ingest_sessions(spark, str(tmp_path), str(tmp_path / "table"))
    assert table.count() == rows.count()
    files, days = len(table.inputFiles()), table.select("visit_day").distinct().count()
    assert files <= 2 * days
