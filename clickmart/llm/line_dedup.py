"""Drop lines that many documents share, such as menus, footers and notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm.groups import join_counted
from clickmart.llm.storage import written

MIN_DOCUMENTS = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lower(line: Column) -> Column:
    ascii_only = F.length(line) == F.octet_length(line)
    return F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))


def line_hashes(text: Column, sized: bool = False) -> Column:
    """For each line of a text, 96 bits of hash of what makes lines alike: no ASCII white
    space at the ends, and A-Z in lower case. Null where nothing is left.

    A stray match among billions of lines is unlikely. Each step is an array of its
    own, so that it is computed once for each line. With ``sized``, the line's length is added.
    """
    bare = F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")))
    return F.transform(F.transform(bare, _lower), lambda key: F.when(F.octet_length(key) > 0, F.struct(
        F.xxhash64(key).alias("high"), F.hash(key).alias("low"), *([F.length(key).alias("size")] if sized else []))))


def _share_of_text(found: DataFrame) -> DataFrame:
    """Rows (doc_id, share) for documents whose text stands in others too.

    ``found`` has each line that a document shares, with its size, the document's total
    size, and n, the number of documents that hold the line. The typical n, which at
    least half of the text reaches, tells how many copies the text has; it counts as one
    of so many. A document whose text is mostly its own is not returned and counts as one.
    """
    lines = F.sort_array(F.collect_list(F.struct("n", "size")), asc=False)
    start = F.struct(F.lit(0).cast("bigint").alias("seen"), F.lit(1).cast("bigint").alias("copies"))
    step = lambda own, line: F.struct(
        (own["seen"] + line["size"]).alias("seen"),
        F.when((own["copies"] == 1) & (2 * (own["seen"] + line["size"]) >= F.col("total")), line["n"]).otherwise(own["copies"]).alias("copies"))
    texts = found.where(F.col("doc_id").isNotNull()).groupBy("doc_id", "total").agg(lines.alias("lines"))
    copies = F.aggregate("lines", start, step)["copies"]
    return texts.groupBy("doc_id").agg(F.min(1 / copies).alias("share")).where(F.col("share") < 1)


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, count_copies: bool = True) -> DataFrame:
    """``docs`` with every line dropped from ``text`` whose key occurs in at least
    ``min_documents`` rows; other lines stay in order, joined by line breaks.

    Adds (or replaces) n_lines, counted before dropping, and n_dropped. Lines of
    white space only always stay. A null or empty text is one empty line and
    becomes empty. Rows may repeat, and each counts as a document. Only hashes of
    lines are grouped, so a line in a third of all documents is summed up before it
    is shuffled, and the rows that hold it stay where they are when it is looked up.

    Without ``count_copies``, exact and near copies of a text together count as about one
    document (see ``_share_of_text``), so that a text does not lose its lines only
    because it was copied often. Rows without an id then count in full.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    # Whole rows travel as one struct, so their other columns may have any names.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"))
    hashes = F.array_compact(F.array_distinct(line_hashes(F.col("doc.text"), not count_copies)))
    if count_copies:
        lines = written(rows.select("doc.doc_id", F.explode(hashes).alias("line")), "line_hashes")
    else:
        total = F.aggregate("lines", F.lit(0).cast("bigint"), lambda sum, line: sum + line["size"])
        sized = rows.select("doc.doc_id", hashes.alias("lines")).select("doc_id", total.alias("total"), F.explode("lines").alias("line"))
        lines = written(sized.select("doc_id", F.struct("line.high", "line.low").alias("line"), "line.size", "total"), "line_hashes")
    n_rows = lines.count()
    counted = lines.groupBy("line").agg(F.count("*").alias("n"))
    if count_copies:
        common = written(counted.where(F.col("n") >= min_documents), "common_lines")
    else:
        repeated = written(counted.where("n > 1"), "repeated_lines")
        found = written(join_counted(lines, repeated.withColumn("holders", F.col("n")), "line", n_rows).withColumnRenamed("holders", "n"), "shared_lines")
        texts = found.where(F.col("n") >= min_documents).join(_share_of_text(found), "doc_id", "left").groupBy("line", "n").agg(
            F.sum(F.coalesce("share", F.lit(1.0))).alias("texts"))
        common = written(texts.where(F.col("texts") >= min_documents - 1e-6).select("line", "n"), "common_lines")
    drops = join_counted(lines, common, "line", n_rows).groupBy("doc_id").agg(F.collect_set("line").alias("common"))
    joined = rows.join(drops, F.col("doc.doc_id").eqNullSafe(F.col("doc_id")), "left")
    all_lines = F.split(F.coalesce("doc.text", F.lit("")), "\n")
    own = F.arrays_zip(all_lines.alias("line"), line_hashes(F.col("doc.text")).alias("hash"))
    uncommon = F.filter(own, lambda x: x["hash"].isNull() | ~F.array_contains("common", x["hash"]))
    kept = F.when(F.col("common").isNull(), all_lines).otherwise(uncommon["line"])
    counted = joined.select("doc", F.size(all_lines).alias("before"), kept.alias("kept"))
    return counted.select(
        *[F.array_join("kept", "\n").alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in columns],
        F.col("before").cast("bigint").alias("n_lines"), (F.col("before") - F.size("kept")).cast("bigint").alias("n_dropped"))


def documents_without_common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line counts of all documents, and the checksum of the text that stays."""
    kept = drop_common_lines(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
