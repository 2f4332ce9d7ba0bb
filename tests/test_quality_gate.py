"""Clean and quarantined rows together are the input, with every fault named."""

from collections import Counter

from clickmart.plans import quality_gate
from clickmart.plans.quality_gate import check_table, input_quality_gate
from clickmart.plans.reports import campaign_funnel_counts
from clickmart.sources.schemas import LEADS


def test_clean_and_faulty_rows_add_up(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(quality_gate, "COPIES_AT_ONCE", 2)  # so that copies span blocks
    data_dir = str(data_root / "odd")
    counts = input_quality_gate(spark, data_dir, scratch).collect()
    assert len(counts) == 11
    for name in ("sessions", "leads", "vk_ads", "ya_ads"):
        rows = Counter(spark.read.parquet(f"{data_dir}/{name}.parquet").collect())
        clean = Counter(spark.read.parquet(f"{scratch}/clean/{name}.parquet").collect())
        faulty = spark.read.parquet(f"{scratch}/quarantine/{name}.parquet")
        assert faulty.columns[:2] == ["table_name", "faults"] and faulty.where(f"table_name != '{name}'").count() == 0
        quarantined = Counter(row[2:] for row in faulty.collect())
        assert Counter({tuple(k): n for k, n in clean.items()}) + quarantined == Counter({tuple(k): n for k, n in rows.items()})
        assert set(clean.values()) == {1}
        repeated = faulty.where("array_contains(faults, 'repeated_row')").count()
        assert repeated == rows.total() - len(rows) == next(r.failed_rows for r in counts if r[:2] == (name, "repeated_row"))
    assert campaign_funnel_counts(spark, f"{scratch}/clean").count() > 0


def test_a_row_repeated_very_often(spark):
    table = spark.createDataFrame([("a", None)] * 250 + [("b", 1)], "x string, y int")
    rows = quality_gate.with_faults(table, {"missing_key": table.y.isNull()}).collect()
    assert Counter(tuple(r.faults) for r in rows) == {(): 1, ("missing_key",): 1, ("missing_key", "repeated_row"): 249}


def test_each_output_reads_the_table_once(spark, scratch, monkeypatch):
    rows = [("v1", "l1", None, 5, None, 142, None)] * 3 + [(None, "l2", None, None, None, 142, None), ("v2", None, None, None, None, None, None)]
    spark.createDataFrame(rows, LEADS).write.parquet(f"{scratch}/leads")
    plans, write = [], quality_gate.write_table

    def noted(df, path):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write(df, path)

    monkeypatch.setattr(quality_gate, "write_table", noted)
    assert check_table(spark.read.schema(LEADS).parquet(f"{scratch}/leads"), "leads", f"{scratch}/out") == [
        ("leads", "missing_key", 1, 5), ("leads", "missing_amount", 1, 5), ("leads", "repeated_row", 2, 5)]
    assert [plan.count("Relation [") for plan in plans] == [1, 1]
    assert spark.read.parquet(f"{scratch}/out/clean/leads.parquet").count() == 2
    assert spark.read.parquet(f"{scratch}/out/quarantine/leads.parquet").count() == 3


def test_an_empty_table(spark, scratch):
    assert check_table(spark.createDataFrame([], LEADS), "leads", scratch) == [
        ("leads", "missing_key", 0, 0), ("leads", "missing_amount", 0, 0), ("leads", "repeated_row", 0, 0)]
    assert spark.read.parquet(f"{scratch}/clean/leads.parquet").columns == LEADS.names
