"""Batch-incremental maintenance of the attribution table and the campaign mart.

Inputs arrive in numbered batches (any split of the rows: late rows, repeats
and rows of the same visitor in different batches are all fine). After each
batch the target equals the full recomputation over every row received so far.

State lives under ``state_dir`` and only ever grows by what changed:

* ``parts/<folder>/table=<name>/bucket=<n>`` - the rows that one batch added or
  changed, laid out by a hash of the visitor, or of the day for mart groups;
* ``layout/buckets=<n>`` - how many buckets the state has, fixed by its first batch;
* ``commits/<n>.batch=<id>.at=<folder>`` - a marker written once part ``n`` is
  complete; ``commits/<n>.base.at=<folder>`` marks a part that holds the whole
  state and replaces all parts before it.

Only a batch named by some marker is skipped, so batches may arrive in any
order. A batch that stopped half way leaves a folder that no marker names; it
is redone in a folder of its own, so every batch counts exactly once across
stops and restarts. One job at a time may write to a state folder.

How the parts of a table make up its current rows:

* ``visits`` - each batch's best paid visit per visitor; the best one counts;
* ``leads`` - the leads as they came;
* ``target`` - attributed visitors; the newest row of a visitor counts. For the
  mart, a row also holds the one that it replaced;
* ``costs`` - spend per mart key; all rows add up;
* ``mart`` - mart groups; the newest row of a group counts, and one without
  visitors says that the group is gone.

A batch opens only the buckets of the visitors and days that it touches, and
writes only visitors and groups whose rows it changes.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from clickmart.operators.attribution import (
    LEAD_COLUMNS, VISIT_COLUMNS, latest_visit, lead_key, paid_sessions, visit_key)
from clickmart.operators.funnel import MART_COLUMNS, campaign_funnel_counts, join_campaign_costs
from clickmart.operators.spend import campaign_daily_costs, union_ad_spend
from clickmart.rules import DEFAULT_RULES, Rules
from clickmart.sources import fs
from clickmart.sources.schemas import ATTRIBUTION, LEADS, MART, MART_KEY, UTM, with_field
from clickmart.sources.sinks import write_table

VISITS_STATE = StructType([
    StructField("visitor_id", StringType()), StructField("visit_date", TimestampNTZType()),
    *[StructField(c, StringType()) for c in UTM]])
COSTS_STATE = StructType([StructField("visit_date", DateType()),
                          *[StructField(c, StringType()) for c in UTM],
                          StructField("total_cost", LongType())])

ATTRIBUTION_TABLES = {"visits": VISITS_STATE, "leads": LEADS, "target": ATTRIBUTION}

# The mart also needs to know which row of its visitor a target row replaced.
MART_TABLES = {**ATTRIBUTION_TABLES, "target": with_field(ATTRIBUTION, "replaced", ATTRIBUTION),
               "costs": COSTS_STATE, "mart": MART}

FUNNEL_COUNTS = ["visitors_count", "leads_count", "purchases_count", "revenue"]

# What a batch adds to the counts of mart groups; only the batch itself reads it.
CHANGES = StructType([MART[c] for c in [*MART_KEY, *FUNNEL_COUNTS]])

# Columns that the folders of a part add to its rows.
PLACE = [StructField("part", StringType()), StructField("table", StringType()), StructField("bucket", IntegerType())]

# Parts that may pile up before they are merged into one.
MAX_PARTS = 24

# Bytes of visits and leads from which a batch is matched with the state by hash instead of by
# sorting both. Smaller batches are left to Spark, which can send them to all tasks.
LARGE_BATCH = 32 * 1024 * 1024

# Buckets of a new state. One bucket of all parts should fit a few tasks.
BUCKETS = 16

COMMIT = re.compile(r"(?P<version>\d+)\.(batch=(?P<batch>-?\d+)|base)\.at=(?P<folder>part=\w+)")


class StateLog:
    """The committed parts of a few named tables, and one new part being written."""

    def __init__(self, spark: SparkSession, state_dir: str, tables: dict[str, StructType], buckets: int = BUCKETS):
        self.spark = spark
        self.root = state_dir.rstrip("/")
        self.tables = tables
        found = (COMMIT.fullmatch(name) for name in fs.list_names(spark, f"{self.root}/commits"))
        self.commits = sorted((m for m in found if m), key=lambda m: int(m["version"]))
        self.version = int(self.commits[-1]["version"]) + 1 if self.commits else 0
        self.folder = f"part={uuid.uuid4().hex}"
        layout = self._numbers(f"{self.root}/layout", "buckets=")
        self.buckets, self.laid_out = (layout[0], True) if layout else (buckets, False)

    def _numbers(self, path: str, prefix: str) -> list[int]:
        return [int(name.removeprefix(prefix)) for name in fs.list_names(self.spark, path) if name.startswith(prefix)]

    def applied(self) -> set[int]:
        """Ids of the applied batches."""
        return {int(m["batch"]) for m in self.commits if m["batch"] is not None}

    def live(self) -> list[str]:
        """Folders that make up the current state: the last full one and all after it."""
        bases = [i for i, m in enumerate(self.commits) if m["batch"] is None]
        return [m["folder"] for m in self.commits[bases[-1] if bases else 0:]]

    def _read(self, folders: list[str], table: str) -> DataFrame:
        fields = [*self.tables[table], StructField("_version", LongType())]
        if not folders:
            return self.spark.createDataFrame([], StructType([*fields, *PLACE]))
        return self.spark.read.schema(StructType([*fields, *PLACE])).option("basePath", f"{self.root}/parts").parquet(
            *[f"{self.root}/parts/{folder}/table={table}" for folder in folders])

    def rows(self, table: str, buckets: list[int] | None = None) -> DataFrame:
        """All committed rows of a table, or those in some buckets, with the ``_version`` that wrote them."""
        rows = self._read(self.live(), table)
        if buckets is not None:
            rows = rows.where(F.col("bucket").isin(buckets))
        return rows.drop(*[f.name for f in PLACE])

    def add(self, table: str, rows: DataFrame) -> DataFrame:
        """Write a table of the new part and read it back."""
        if not self.laid_out:
            fs.write_marker(self.spark, f"{self.root}/layout/buckets={self.buckets}")
            self.laid_out = True
        names = self.tables[table].fieldNames()
        key = "visitor_id" if "visitor_id" in names else "visit_date"
        placed = rows.select(*names, F.lit(self.version).cast("bigint").alias("_version"),
                             F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int").alias("bucket"))
        # One task writes a bucket, or several small ones; a large bucket is split.
        write_table(placed.hint("rebalance", "bucket"), f"{self.root}/parts/{self.folder}/table={table}", ["bucket"])
        return self._read([self.folder], table).drop(*[f.name for f in PLACE])

    def touched(self, *tables: str) -> list[int]:
        """The buckets in which the new part has rows of these tables."""
        return sorted({n for table in tables
                       for n in self._numbers(f"{self.root}/parts/{self.folder}/table={table}", "bucket=")})

    def written(self, *tables: str) -> int:
        """Bytes that the new part holds of these tables."""
        return sum(fs.size(self.spark, f"{self.root}/parts/{self.folder}/table={table}") for table in tables)

    def commit(self, batch_id: int | None) -> None:
        """Make the new part count: as a batch, or without an id as the whole state."""
        kind = "base" if batch_id is None else f"batch={batch_id}"
        fs.write_marker(self.spark, f"{self.root}/commits/{self.version}.{kind}.at={self.folder}")


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The last written row of each key."""
    columns = [c for c in rows.columns if c != "_version"]
    return rows.groupBy(*keys).agg(
        F.max_by(F.struct(*columns), "_version").alias("_row")).select("_row.*")


def _current_target(log: StateLog) -> DataFrame:
    return _newest(log.rows("target").select(*ATTRIBUTION.fieldNames(), "_version"), ["visitor_id"])


def _current_mart(log: StateLog) -> DataFrame:
    return _newest(log.rows("mart"), MART_KEY).where("visitors_count > 0")


def _add_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*MART_KEY).agg(*[F.sum(c).alias(c) for c in FUNNEL_COUNTS])


def _costs_per_key(costs: DataFrame) -> DataFrame:
    return costs.groupBy(*MART_KEY).agg(F.sum("total_cost").alias("total_cost"))


def merge_parts(spark: SparkSession, state_dir: str, tables: dict[str, StructType]) -> None:
    """Write the current state as one part, which later batches build on.

    Leads created before their visitor's best visit are left out: that visit
    only ever moves to a later one, so they can never be credited again.
    """
    log = StateLog(spark, state_dir, tables)
    visits = log.add("visits", latest_visit(log.rows("visits")))
    best = visits.select("visitor_id", F.col("visit_date").alias("_visited"), F.lit(True).alias("_known"))
    leads = log.rows("leads").drop("_version").distinct().join(best, "visitor_id", "left")
    log.add("leads", leads.where("_known is null or created_at >= _visited"))
    log.add("target", _current_target(log).withColumn("replaced", F.lit(None).cast(ATTRIBUTION)))
    if "mart" in tables:
        log.add("costs", _costs_per_key(log.rows("costs")))
        log.add("mart", _current_mart(log))
    log.commit(None)


def unused_folders(spark: SparkSession, state_dir: str) -> list[str]:
    """Folders that the current state does not need: merged parts and stopped attempts.

    They can be deleted once no reader uses an older state and no batch is running.
    """
    log = StateLog(spark, state_dir, {})
    return sorted(f"{log.root}/parts/{name}"
                  for name in set(fs.list_names(spark, f"{log.root}/parts")) - set(log.live()))


def _advance_attribution(log: StateLog, sessions: DataFrame, leads: DataFrame, rules: Rules) -> DataFrame:
    """Add a batch's visits and leads, and the target rows that they change; return those rows.

    A visitor's last target row holds the best visit so far, so earlier visits are not
    read again. Every later step joins or groups by the visitor, so the state is
    shuffled once. A large batch is matched by hash, with one row per visitor in
    memory, so the state is not sorted.
    """
    known = F.col("visitor_id").isNotNull()
    new_visits = log.add("visits", latest_visit(paid_sessions(sessions, rules).where(known)))
    new_leads = log.add("leads", leads.where(known).select(*LEADS.fieldNames()).distinct())
    # Some joins below add this filter by themselves; with it here, all of them use one shuffle of the visitors.
    touched = new_visits.select("visitor_id").unionByName(new_leads.select("visitor_id")).where(known).distinct()
    buckets = log.touched("visits", "leads")
    large = log.written("visits", "leads") >= LARGE_BATCH

    def lookup(visitors: DataFrame) -> DataFrame:
        return visitors.hint("shuffle_hash") if large else visitors

    def of_touched(rows: DataFrame) -> DataFrame:
        return rows.join(lookup(touched), "visitor_id", "left_semi")

    row = F.struct(*ATTRIBUTION.fieldNames())
    last = of_touched(log.rows("target", buckets)).groupBy("visitor_id").agg(F.max_by(row, "_version").alias("replaced"))
    clicks = new_visits.select("visitor_id", visit_key().alias("_click"))
    best = F.least("_click", F.when(F.col("replaced").isNotNull(), visit_key("replaced.")))
    visits = touched.join(lookup(last), "visitor_id", "left").join(lookup(clicks), "visitor_id", "left").select(
        "visitor_id", "replaced", best.alias("_visit")).where("_visit is not null")
    pool = of_touched(log.rows("leads", buckets).unionByName(new_leads)).select(
        F.col("visitor_id").alias("_lead_visitor"), lead_key().alias("_lead"))
    eligible = (F.col("visitor_id") == F.col("_lead_visitor")) & (F.col("_lead.created_at") >= F.col("_visit.visit_date"))
    credited = visits.join(pool, eligible, "left").groupBy("visitor_id").agg(
        F.first("replaced").alias("replaced"), F.first("_visit").alias("_visit"), F.min("_lead").alias("_lead"))
    after = credited.select("visitor_id", *[f"_visit.{c}" for c in VISIT_COLUMNS[1:]],
                            *[f"_lead.{c}" for c in LEAD_COLUMNS], "replaced")
    return log.add("target", after.where(~row.eqNullSafe(F.col("replaced"))))


def _finish(log: StateLog, batch_id: int) -> None:
    log.commit(batch_id)
    if len(log.live()) + 1 >= MAX_PARTS:
        merge_parts(log.spark, log.root, log.tables)


def apply_attribution_batch(spark: SparkSession, state_dir: str, batch_id: int,
                            sessions: DataFrame, leads: DataFrame,
                            rules: Rules = DEFAULT_RULES, buckets: int = BUCKETS) -> bool:
    """Apply one batch of visits and leads; False if it was applied before.

    ``buckets`` lays out a new state; an existing one keeps its own number.
    """
    log = StateLog(spark, state_dir, ATTRIBUTION_TABLES, buckets)
    if batch_id in log.applied():
        return False
    _advance_attribution(log, sessions, leads, rules)
    _finish(log, batch_id)
    return True


def attribution_target(spark: SparkSession, state_dir: str) -> DataFrame:
    """The attributed-visitor table after the last committed batch."""
    return _current_target(StateLog(spark, state_dir, ATTRIBUTION_TABLES))


def merge_attribution_batches(spark: SparkSession, batches, state_dir: str,
                              rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Apply ``(batch_id, sessions, leads)`` batches in the given order; return the target."""
    for batch_id, sessions, leads in batches:
        apply_attribution_batch(spark, state_dir, batch_id, sessions, leads, rules)
    return attribution_target(spark, state_dir)


def _of_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of some mart groups, whose labels may be null."""
    wanted = groups.select(*[F.col(c).alias(f"_k_{c}") for c in MART_KEY])
    same = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(wanted[f"_k_{c}"]) for c in MART_KEY])
    return rows.join(wanted, same, "left_semi")


def apply_mart_batch(spark: SparkSession, state_dir: str, batch_id: int, sessions: DataFrame,
                     leads: DataFrame, ads: DataFrame, rules: Rules = DEFAULT_RULES,
                     buckets: int = BUCKETS) -> bool:
    """Apply one batch of visits, leads and spend rows to the campaign mart.

    The funnel counts of a group are sums over its visitors, so a group's new
    counts are its last ones, less what the changed visitors gave before the
    batch, plus what they give now. A group left without visitors disappears.
    ``buckets`` lays out a new state; an existing one keeps its own number.
    """
    log = StateLog(spark, state_dir, {**MART_TABLES, "changes": CHANGES}, buckets)
    if batch_id in log.applied():
        return False
    after = _advance_attribution(log, sessions, leads, rules)
    before = after.where("replaced is not null").select("replaced.*")
    new_costs = log.add("costs", campaign_daily_costs(ads.select("campaign_date", *UTM, "daily_spent")))

    gained = campaign_funnel_counts(after, rules)
    lost = campaign_funnel_counts(before, rules).select(
        *MART_KEY, *[(-F.col(c)).alias(c) for c in FUNNEL_COUNTS])
    changes = log.add("changes", _add_up(gained.unionByName(lost))).drop("_version")
    groups = changes.select(*MART_KEY).unionByName(new_costs.select(*MART_KEY)).distinct()
    days = log.touched("changes", "costs")

    last = _newest(_of_groups(log.rows("mart", days), groups), MART_KEY)
    counts = _add_up(last.select(*MART_KEY, *FUNNEL_COUNTS).unionByName(changes))
    costs = _costs_per_key(_of_groups(log.rows("costs", days).unionByName(new_costs), groups))
    log.add("mart", join_campaign_costs(counts, costs).subtract(last.select(*MART_COLUMNS)))
    _finish(log, batch_id)
    return True


def mart_target(spark: SparkSession, state_dir: str) -> DataFrame:
    """The campaign mart after the last committed batch."""
    return _current_mart(StateLog(spark, state_dir, MART_TABLES))


def upsert_mart_batches(spark: SparkSession, batches, state_dir: str,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Apply ``(batch_id, sessions, leads, vk_ads, ya_ads)`` batches; return the mart."""
    for batch_id, sessions, leads, vk_ads, ya_ads in batches:
        apply_mart_batch(spark, state_dir, batch_id, sessions, leads,
                         union_ad_spend(vk_ads, ya_ads), rules)
    return mart_target(spark, state_dir)
