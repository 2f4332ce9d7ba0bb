"""Intermediate tables and global order, shared by the corpus operators."""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.session import new_output_dir


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a Parquet table in the shared folder, so that later steps neither
    compute it again nor depend on an executor that may be lost."""
    spark = df.sparkSession
    path = new_output_dir(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def parallelism(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_bounds(df: DataFrame, key: str, buckets: int) -> list[int]:
    """At most ``buckets`` - 1 rising values that cut an integer column into ranges
    of about equal row counts."""
    if buckets < 2:
        return []
    cuts = [k / buckets for k in range(1, buckets)]
    found = df.agg(F.percentile_approx(key, cuts, max(10_000, 100 * buckets)).alias("cuts")).first().cuts
    return sorted(set(found or []))


def range_bucket(key: Column, bounds: list[int]) -> Column:
    """Number of ``bounds`` below ``key``; 0 for a null key. Looks up a coarse
    bound first, so that thousands of ranges stay cheap for every row."""
    if not bounds:
        return F.lit(0)
    step = ceil(sqrt(len(bounds)))
    blocks = [bounds[i:i + step] for i in range(0, len(bounds), step)]
    below = lambda values: F.size(F.filter(values, lambda b: b < key))
    block = below(F.lit([b[-1] for b in blocks]))
    inner = F.coalesce(F.get(F.lit([b + b[-1:] * (step - len(b)) for b in blocks]), block), F.lit([]).cast("array<bigint>"))
    return F.when(key.isNull(), 0).otherwise(
        F.least(block * step + below(inner), F.lit(len(bounds)))).cast("int")
