"""Check the input tables before the reports run, and set faulty rows aside.

The clean rows are written as a folder of tables that every report can read instead of
the raw one. Faulty rows go to a quarantine with all their faults, and nothing is lost:
the job fails if clean and quarantined rows don't add up to the input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickmart.functions.predicates import is_purchase
from clickmart.operators.quality import collapse_copies
from clickmart.rules import DEFAULT_RULES, Rules
from clickmart.session import new_output_dir
from clickmart.sources.readers import load_tables, table_path
from clickmart.sources.sinks import write_table

MISSING_KEY, MISSING_AMOUNT, REPEATED_ROW = "missing_key", "missing_amount", "repeated_row"

# Copies of a row that are written by one task.
COPIES_AT_ONCE = 100_000


def row_faults(name: str, rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """The faults that a single row of an input table can have, and when it has them."""
    missing = lambda *columns: reduce(Column.__or__, [F.col(c).isNull() for c in columns])
    if name == "sessions":
        return {MISSING_KEY: missing("visit_date", "medium")}
    if name == "leads":
        return {MISSING_KEY: missing("visitor_id"), MISSING_AMOUNT: missing("amount") & is_purchase(rules=rules)}
    return {MISSING_KEY: missing("utm_medium", "utm_campaign"), MISSING_AMOUNT: missing("daily_spent")}


def with_faults(table: DataFrame, faults: dict[str, Column]) -> DataFrame:
    """Every row of ``table``, with its faults in the array column ``faults``, and ``_clean`` if there are none.

    Rows that are equal in all columns are counted before they are dealt out again, and
    each after the first is a repeated row. A row repeated without end is written by many tasks.
    The first of equal rows has their number in ``_copies``, the others 0, so these add up to the input.
    """
    own = F.array_compact(F.array(*[F.when(when, F.lit(fault)) for fault, when in faults.items()]))
    counted = collapse_copies(table, "_copies").select(*table.columns, own.alias("faults"), "_copies")
    sound = F.size("faults") == 0
    # All copies have a fault, except the first one of a row without a fault of its own.
    faulty = counted.withColumn("_first", F.when(sound, 2).otherwise(1)).where("_first <= _copies")
    blocks = faulty.withColumn("_block", F.explode(F.sequence("_first", "_copies", F.lit(COPIES_AT_ONCE))))
    dealt = blocks.repartition(F.xxhash64(*table.columns, "_block")).withColumn(
        "_copy", F.explode(F.sequence("_block", F.least(F.col("_block") + COPIES_AT_ONCE - 1, "_copies"))))
    return counted.where(sound).withColumn("_clean", F.lit(True)).unionByName(dealt.select(
        *table.columns,
        F.when(F.col("_copy") > 1, F.array_append("faults", F.lit(REPEATED_ROW))).otherwise(F.col("faults")).alias("faults"),
        F.when(F.col("_copy") > 1, 0).otherwise(F.col("_copies")).alias("_copies"), F.lit(False).alias("_clean")))


def write_checked(rows: DataFrame, columns: list[str], kinds: list[str], path: str) -> dict[str, int]:
    """Write ``columns`` of rows from ``with_faults``; return the rows written, the input rows they stand for and the rows of each fault.

    They are counted while they are written, so nothing is read again.
    """
    counts = Observation()
    write_table(rows.observe(counts, F.count("*").alias("rows"), F.sum("_copies").alias("input_rows"), *[
        F.count_if(F.array_contains("faults", kind)).alias(kind) for kind in kinds]).select(*columns), path)
    return {name: number or 0 for name, number in counts.get.items()}


def check_table(table: DataFrame, name: str, output: str, rules: Rules = DEFAULT_RULES) -> list[tuple[str, str, int, int]]:
    """Split one table into ``output``/clean and ``output``/quarantine; return (table, fault, rows, all rows).

    Writing each of the two reads and shuffles the table once.
    """
    faults = row_faults(name, rules)
    kinds = [*faults, REPEATED_ROW]
    checked = with_faults(table, faults).withColumn("table_name", F.lit(name))
    clean = write_checked(checked.where("_clean"), table.columns, kinds, table_path(f"{output}/clean", name))
    faulty = write_checked(checked.where("not _clean"), ["table_name", "faults", *table.columns], kinds, table_path(f"{output}/quarantine", name))
    total = clean["input_rows"] + faulty["input_rows"]
    if clean["rows"] + faulty["rows"] != total:
        raise RuntimeError(f"{name}: {clean['rows']} clean and {faulty['rows']} quarantined rows don't add up to {total}")
    return [(name, kind, faulty[kind], total) for kind in kinds]


def input_quality_gate(spark: SparkSession, data_dir: str, output: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Faulty rows per input table and fault, zeros included.

    Writes the tables ``clean/<name>.parquet``, which reports can read, and
    ``quarantine/<name>.parquet``, with the columns table_name and faults in front, under
    ``output``. Of repeated rows without another fault, one is clean.
    """
    path, t = output or new_output_dir(spark, "input_quality_gate"), load_tables(spark, data_dir)
    tables = {"sessions": t.sessions, "leads": t.leads, "vk_ads": t.vk_ads, "ya_ads": t.ya_ads}
    rows = [row for name, table in tables.items() for row in check_table(table, name, path, rules)]
    return spark.createDataFrame(rows, "table_name string, fault string, failed_rows bigint, total_rows bigint")
