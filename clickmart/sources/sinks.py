"""Writers: Parquet tables and CSV report exports.

CSV exports follow RFC 4180: UTF-8, a header line, fields quoted when they hold
a comma, quote or line break, quotes doubled, an empty field for null and a
quoted empty string for the empty text, so text survives a round trip.
A folder is written under a temporary sibling name and renamed into place
only after the write has completed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from clickmart.session import new_output_dir
from clickmart.sources import fs

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
DATE_FORMAT = "yyyy-MM-dd"

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": DATE_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet at ``path`` and return the path."""
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def written_once(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a stored table in the shared folder, for results that are used more than once."""
    return read_table(df.sparkSession, write_table(df, new_output_dir(df.sparkSession, job)), df.schema)


def publish(spark: SparkSession, staged: str, dest: str) -> None:
    """Move a completed folder to ``dest``, keeping any previous one aside."""
    if fs.exists(spark, dest):
        fs.rename(spark, dest, f"{dest}.replaced-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}")
    fs.rename(spark, staged, dest)


def export_csv(df: DataFrame, dest: str, single_file: bool = False) -> str:
    """Write ``df`` as CSV into the folder ``dest``, replacing it only when complete.

    ``single_file`` is for short reports (a top-k); large tables keep one file
    per partition.
    """
    spark = df.sparkSession
    staged = f"{dest.rstrip('/')}.inprogress-{uuid.uuid4().hex}"
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(staged)
    publish(spark, staged, dest.rstrip("/"))
    return dest


# The reader maps an unquoted empty field to null. A quoted empty field would
# map to null as well, so it is read as this marker and turned back into "".
_EMPTY_MARKER = "\u0000empty\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by ``export_csv`` back with the given types."""
    options = dict(CSV_OPTIONS, emptyValue=_EMPTY_MARKER, multiLine="true", mode="FAILFAST",
                   enforceSchema="false")
    raw = spark.read.schema(schema).options(**options).csv(path)
    return raw.select(*[
        F.when(F.col(f.name) == F.lit(_EMPTY_MARKER), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields])
