"""Ingest jobs: load the raw exports with their declared schemas and write
them as day-partitioned Parquet tables.

Every input row is kept as it is (no trimming, case folding or dedup); the
readers reject files whose columns do not have the declared types. Rows are
rebalanced by day: small days share a task and write one file each, and a day
with far more rows than others is split over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from clickmart.functions.predicates import to_day
from clickmart.session import new_output_dir
from clickmart.sources.readers import scan_ad_spend, scan_leads, scan_sessions
from clickmart.sources.schemas import AD_SPEND, LEADS, SESSIONS, with_field

# Rows per written file before the writer starts a new one.
MAX_RECORDS_PER_FILE = 5_000_000

SESSIONS_TABLE = with_field(SESSIONS, "visit_day", DateType())
LEADS_TABLE = with_field(LEADS, "created_day", DateType())
AD_SPEND_TABLE = StructType([StructField("platform", StringType(), True), *AD_SPEND.fields])


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> str:
    (df.hint("rebalance", F.col(partition_col)).sortWithinPartitions(partition_col)
       .write.mode("errorifexists")
       .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
       .partitionBy(partition_col)
       .parquet(path))
    return path


def ingest_sessions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the visit log partitioned by visit_day; return the written table."""
    path = output or new_output_dir(spark, "ingest_sessions")
    rows = scan_sessions(spark, data_dir).withColumn("visit_day", to_day("visit_date"))
    write_partitioned(rows, path, "visit_day")
    return spark.read.schema(SESSIONS_TABLE).parquet(path)


def ingest_leads(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the lead export partitioned by created_day; return the written table."""
    path = output or new_output_dir(spark, "ingest_leads")
    rows = scan_leads(spark, data_dir).withColumn("created_day", to_day("created_at"))
    write_partitioned(rows, path, "created_day")
    return spark.read.schema(LEADS_TABLE).parquet(path)


def ingest_ad_spend(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write both platforms' spend as one table with a platform column,
    partitioned by campaign_date; return the written table."""
    path = output or new_output_dir(spark, "ingest_ad_spend")
    write_partitioned(scan_ad_spend(spark, data_dir), path, "campaign_date")
    return spark.read.schema(AD_SPEND_TABLE).parquet(path).select(*AD_SPEND_TABLE.fieldNames())
