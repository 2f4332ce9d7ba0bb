"""Structured Streaming versions of the daily reports and of attribution.

Sources are folders where export files land; each stream picks the files of
one table by name (``sessions*.parquet`` and so on), with the declared
schema. No watermark is set: late rows are never dropped, and the state is
one row per reported key (day, or day and source), which stays small.
Exact distinct visitors are kept as written (day, visitor) pairs instead, so
their number is not bound by executor memory.

Results go through ``foreachBatch`` into a change log: batch ``n`` writes the
rows it updated to ``result/batch_id=n`` (a rerun of the batch replaces
them), and the current table is the newest row of each key. Progress lives in
the streaming checkpoint, so a restart neither loses nor double-counts rows.

Attribution cannot be a plain streaming aggregation because a later click
retracts earlier credit at any distance in time. Each micro-batch is applied
with the batch-incremental attribution instead, whose snapshot commits make
a re-run batch count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmart.functions.metrics import percent
from clickmart.functions.predicates import is_organic_source, is_successful_sale, to_day
from clickmart.rules import DEFAULT_RULES, Rules
from clickmart.session import new_output_dir
from clickmart.sources import fs
from clickmart.sources.readers import check_files
from clickmart.sources.schemas import AD_SPEND, LEADS, SESSIONS
from clickmart.streaming.incremental import apply_attribution_batch, attribution_target


def read_stream(spark: SparkSession, folder: str, table: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the ``<table>*.parquet`` files landing in ``folder``.

    Every file that is there when the stream starts must fit ``schema``.
    """
    glob = f"{table}*.parquet"
    if fs.list_names(spark, folder):
        check_files(spark.read.schema(schema).option("pathGlobFilter", glob).parquet(folder), schema)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_changelog(updates: DataFrame, result_dir: str, checkpoint_dir: str, distinct: bool = False) -> None:
    """Run the stream ``updates`` until its input is drained, writing what each batch updates.

    ``distinct`` writes equal rows of a batch once.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.distinct() if distinct else batch).write.mode("overwrite").parquet(f"{result_dir}/batch_id={batch_id}")

    query = (updates.writeStream.outputMode("update")
             .foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_changelog(spark: SparkSession, result_dir: str, schema: StructType, keys: list[str]) -> DataFrame:
    """The current rows of a change log: the newest update of each key."""
    if not fs.exists(spark, result_dir):
        return spark.createDataFrame([], schema)
    full = StructType([*schema.fields]).add("batch_id", "long")
    log = spark.read.schema(full).parquet(result_dir)
    newest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (log.withColumn("_rank", F.row_number().over(newest))
            .where(F.col("_rank") == 1).select(*schema.fieldNames()))


def _run(spark: SparkSession, updates: DataFrame, output: str, keys: list[str]) -> DataFrame:
    run_changelog(updates, f"{output}/result", f"{output}/checkpoint")
    return read_changelog(spark, f"{output}/result", updates.schema, keys)


def stream_daily_visits(spark: SparkSession, data_dir: str, output: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running visit count per day; the final table equals the batch report."""
    output = (output or new_output_dir(spark, "stream_daily_visits")).rstrip("/")
    visits = read_stream(spark, data_dir, "sessions", SESSIONS, max_files_per_trigger)
    updates = visits.groupBy(to_day("visit_date").alias("visit_date")).agg(
        F.count(F.lit(1)).alias("visits_count"))
    return _run(spark, updates, output, ["visit_date"])


def stream_channel_spend_daily(spark: SparkSession, data_dir: str, output: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Running spend per source per day over both platforms' export streams."""
    output = (output or new_output_dir(spark, "stream_channel_spend_daily")).rstrip("/")
    parts = [read_stream(spark, data_dir, name, AD_SPEND, max_files_per_trigger)
             .select("utm_source", "campaign_date", "daily_spent") for name in ("vk_ads", "ya_ads")]
    updates = parts[0].unionByName(parts[1]).groupBy(
        "utm_source", F.col("campaign_date").alias("visit_date")).agg(F.sum("daily_spent").alias("cost"))
    result = _run(spark, updates, output, ["utm_source", "visit_date"])
    return result.orderBy(F.col("visit_date").asc_nulls_last(), F.col("utm_source").asc_nulls_last())


def stream_daily_organic_users(spark: SparkSession, data_dir: str, output: str | None = None,
                               max_files_per_trigger: int | None = None,
                               rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Exact distinct organic visitors per day, kept as visits stream in.

    Each batch writes its distinct (day, visitor) pairs. Both the batch and the
    final count collapse pairs before they shuffle, so a visitor with very many
    visits a day sends one row per task.
    """
    output = (output or new_output_dir(spark, "stream_daily_organic_users")).rstrip("/")
    visits = read_stream(spark, data_dir, "sessions", SESSIONS, max_files_per_trigger)
    pairs = visits.where(is_organic_source("source", rules)).select(
        to_day("visit_date").alias("visit_day"), "visitor_id")
    run_changelog(pairs, f"{output}/pairs", f"{output}/checkpoint", distinct=True)
    if not fs.exists(spark, f"{output}/pairs"):
        return spark.createDataFrame([], "visit_day date, organic_users bigint")
    seen = spark.read.schema(pairs.schema).parquet(f"{output}/pairs").select(*pairs.columns).distinct()
    return seen.groupBy("visit_day").agg(F.count("visitor_id").alias("organic_users"))


def stream_lead_to_payment_conversion(spark: SparkSession, data_dir: str, output: str | None = None,
                                      max_files_per_trigger: int | None = None,
                                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lead-to-payment conversion per creation day, kept as leads stream in."""
    output = (output or new_output_dir(spark, "stream_lead_to_payment_conversion")).rstrip("/")
    leads = read_stream(spark, data_dir, "leads", LEADS, max_files_per_trigger)
    has_id = F.col("lead_id").isNotNull()
    updates = leads.groupBy(to_day("created_at").alias("visit_date")).agg(
        F.count("lead_id").alias("leads_count"),
        F.count(F.when(has_id & is_successful_sale(rules=rules), True)).alias("purchases_count"))
    counts = _run(spark, updates, output, ["visit_date"])
    return counts.select("visit_date", "leads_count", "purchases_count",
                         percent("purchases_count", "leads_count").alias("leads_to_payment_cr")
                         ).orderBy(F.col("visit_date").asc_nulls_last())


def stream_last_paid_click_attribution(spark: SparkSession, data_dir: str, output: str | None = None,
                                       max_files_per_trigger: int | None = None,
                                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Attribution kept current as visits and leads stream in, in any interleaving."""
    output = (output or new_output_dir(spark, "stream_last_paid_click_attribution")).rstrip("/")
    state_dir = f"{output}/state"
    visits = read_stream(spark, data_dir, "sessions", SESSIONS, max_files_per_trigger).select(
        F.lit("visit").alias("_kind"), *SESSIONS.fieldNames())
    leads = read_stream(spark, data_dir, "leads", LEADS, max_files_per_trigger).select(
        F.lit("lead").alias("_kind"), *LEADS.fieldNames())
    events = visits.unionByName(leads, allowMissingColumns=True)

    def apply(batch: DataFrame, batch_id: int) -> None:
        sessions = batch.where(F.col("_kind") == "visit").select(*SESSIONS.fieldNames())
        new_leads = batch.where(F.col("_kind") == "lead").select(*LEADS.fieldNames())
        apply_attribution_batch(spark, state_dir, batch_id, sessions, new_leads, rules)

    query = (events.writeStream.foreachBatch(apply)
             .option("checkpointLocation", f"{output}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return attribution_target(spark, state_dir)
