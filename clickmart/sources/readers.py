"""Readers for the four input tables.

A table is ``<data_dir>/<name>.parquet`` (one file or a folder of files). It is
read with its declared schema; a file whose columns do not have the declared
types is rejected instead of coerced, and missing columns are an error rather
than silent nulls. This holds for every file of a folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property, reduce

import pandas as pd
import pyarrow as pa
from pyarrow import parquet
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from clickmart.sources.schemas import (
    AD_PLATFORMS, AD_SPEND, CAMPAIGN_TAGS, INPUT_SCHEMAS, LEADS, PAST_SESSIONS, PAYMENTS, SESSIONS)


class SchemaMismatchError(ValueError):
    """A source does not carry the declared columns with the declared types."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Files named in the error about a folder with unfit files.
MAX_NAMED_FILES = 10

# Footers that one task reads.
FILES_PER_TASK = 500

# Footers read at the same time where tasks can't read them.
FOOTERS_AT_ONCE = 32


def schema_problems(found: StructType, declared: StructType) -> str:
    """What keeps a file with the schema ``found`` from being read as ``declared``; empty if nothing."""
    present = {field.name: field.dataType for field in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in present:
            problems.append(f"missing column {field.name}")
        elif present[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {present[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    return "; ".join(problems)


def check_schema(found: StructType, declared: StructType, source: str) -> None:
    problems = schema_problems(found, declared)
    if problems:
        raise SchemaMismatchError(f"{source}: {problems}")


def _arrow_opens(path: str) -> bool:
    try:
        FileSystem.from_uri(path)
    except (pa.ArrowInvalid, OSError):
        return False
    return True


def _missing_columns(spark: SparkSession, path: str, declared: StructType) -> list[str]:
    """Declared columns that are neither in the file nor in its path, where folders are partitioned."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    file = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path)), conf)
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(file)
    try:
        columns = reader.getFooter().getFileMetaData().getSchema()
        return [name for name in declared.names if f"/{name}=" not in path and not columns.containsField(name)]
    finally:
        reader.close()


def check_files(table: DataFrame, declared: StructType) -> None:
    """Reject ``table`` if any of its Parquet files does not carry the declared columns.

    Tasks read the footers with Arrow. In a store that Arrow can't open, Spark merges
    the footers, which finds conflicting types, and each file is asked for its columns
    through Hadoop, which opens every store that Spark reads.
    """
    spark, files = table.sparkSession, table.inputFiles()
    if not files:
        return
    if not _arrow_opens(files[0]):
        check_schema(spark.read.option("mergeSchema", True).parquet(*files).schema, declared, files[0])
        with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
            missing = pool.map(lambda path: _missing_columns(spark, path, declared), files)
            found = [f"{path}: missing column {', '.join(names)}" for path, names in zip(files, missing) if names]
        if found:
            raise SchemaMismatchError("\n".join(found[:MAX_NAMED_FILES]))
        return

    def unfit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path in batch["path"]:
                store, name = FileSystem.from_uri(path)
                columns = [StructField(column.name, from_arrow_type(column.type, prefer_timestamp_ntz=True))
                           for column in parquet.read_schema(name, filesystem=store)
                           if column.name in declared.names]
                # a column that partitions the folder is in the path, not in the file
                in_file = StructType([field for field in declared if f"/{field.name}=" not in path])
                problems = schema_problems(StructType(columns), in_file)
                if problems:
                    rows.append((path, problems))
            yield pd.DataFrame(rows, columns=["path", "problems"])

    paths = spark.createDataFrame([(path,) for path in files], "path string")
    found = paths.repartition(-(-len(files) // FILES_PER_TASK)).mapInPandas(
        unfit, "path string, problems string").limit(MAX_NAMED_FILES).collect()
    if found:
        raise SchemaMismatchError("\n".join(f"{row.path}: {row.problems}" for row in found))


def read_declared(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``declared``, after checking the schema of each file."""
    table = spark.read.schema(declared).parquet(path)
    if len(table.inputFiles()) > 1:
        check_files(table, declared)
    else:
        check_schema(spark.read.parquet(path).schema, declared, path)
    return table


def scan_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "sessions"), SESSIONS)


def scan_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "leads"), LEADS)


def scan_ads(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if name not in AD_PLATFORMS:
        raise ValueError(f"unknown ad export {name!r}")
    return read_declared(spark, table_path(data_dir, name), AD_SPEND)


def scan_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both platforms' spend in one frame, with a ``platform`` label first."""
    parts = [
        scan_ads(spark, data_dir, name).select(F.lit(label).alias("platform"), "*")
        for name, label in AD_PLATFORMS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


@dataclass(frozen=True)
class Tables:
    """The input tables of a folder. Each is opened when first used, so a report runs
    where only the tables it reads are present."""

    spark: SparkSession
    data_dir: str

    @cached_property
    def sessions(self) -> DataFrame:
        return scan_sessions(self.spark, self.data_dir)

    @cached_property
    def past_sessions(self) -> DataFrame:
        return read_declared(self.spark, table_path(self.data_dir, "past_sessions"), PAST_SESSIONS)

    @cached_property
    def leads(self) -> DataFrame:
        return scan_leads(self.spark, self.data_dir)

    @cached_property
    def payments(self) -> DataFrame:
        return read_declared(self.spark, table_path(self.data_dir, "payments"), PAYMENTS)

    @cached_property
    def campaign_tags(self) -> DataFrame:
        return read_declared(self.spark, table_path(self.data_dir, "campaign_tags"), CAMPAIGN_TAGS)

    @cached_property
    def vk_ads(self) -> DataFrame:
        return scan_ads(self.spark, self.data_dir, "vk_ads")

    @cached_property
    def ya_ads(self) -> DataFrame:
        return scan_ads(self.spark, self.data_dir, "ya_ads")


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


__all__ = [
    "INPUT_SCHEMAS", "SchemaMismatchError", "Tables", "check_files", "check_schema", "load_tables",
    "read_declared", "scan_ad_spend", "scan_ads", "scan_leads", "scan_sessions", "table_path",
]
