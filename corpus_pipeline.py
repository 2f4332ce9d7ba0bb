"""Prepare a corpus for training: from raw documents to packed token sequences.

Stages run in order. Each takes (spark, docs, sf_dir), works on all documents that
the one before it kept, and returns documents again; the last returns the packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm.languages import UNDETERMINED, add_language, fit_languages
from clickmart.llm.line_dedup import drop_common_lines
from clickmart.llm.near_texts import near_duplicate_classes
from clickmart.llm.packing import pack_documents
from clickmart.llm.storage import written


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter; give unlabelled ones their predicted language.
    Where no document has a label, there is none to predict, and lang stays null."""
    known = F.col("lang_pred") != UNDETERMINED
    found = add_language(docs, fit_languages(docs)).where(known | F.col("text").rlike(r"\p{L}"))
    return found.withColumn("lang", F.coalesce("lang", F.when(known, F.col("lang_pred")))).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that ten or more different texts share from all texts. Exact and near
    copies count as one, so they keep their lines, and the next stage finds them and keeps one."""
    kept = drop_common_lines(docs, count_copies=False)
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates. Ids may
    repeat or be null, so rows get numbers of their own, and one row of a group stays."""
    rows = written(docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct("*").alias("doc")), "numbered_rows")
    classes = near_duplicate_classes(rows.select("doc_id", "doc.text")).where("n_links > 0")
    linked = written(classes.withColumnRenamed("doc_id", "row").join(
        rows.select(F.col("doc_id").alias("row"), "doc.doc_id"), "row"), "linked_rows")
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    kept = linked.groupBy("class_id").agg(smallest.alias("first")).select("first.row")
    others = linked.join(kept, "row", "left_anti").select(F.col("row").alias("doc_id"))
    return rows.join(others, "doc_id", "left_anti").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document, or piece of a long one, in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", keep_one_of_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
