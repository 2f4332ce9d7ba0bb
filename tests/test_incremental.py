"""Incremental and streaming jobs end equal to the full recomputation,
whatever the batch split, and survive stops and restarts."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickmart.operators.attribution import attribute_last_paid_click
from clickmart.plans import reports as r
from clickmart.sources.readers import load_tables
from clickmart.streaming import continuous as stream
from clickmart.streaming import incremental
from clickmart.streaming.incremental import (
    ATTRIBUTION_TABLES, MART_TABLES, StateLog, _advance_attribution, apply_attribution_batch, apply_mart_batch,
    attribution_target, mart_target, merge_attribution_batches, merge_parts, unused_folders, upsert_mart_batches,
)

from compare import same_rows
from fixture_tables import write_fixture

N_BATCHES = 4


def split(df, seed: int, n: int = N_BATCHES):
    """Assign every row to one of n batches by a seeded hash of the whole row."""
    bucket = F.pmod(F.xxhash64(*df.columns, F.lit(seed)), F.lit(n))
    return [df.where(bucket == i) for i in range(n)]


def tables_dirs(spark, data_root, tmp_path_factory):
    return [str(data_root / "sf0.001"), str(data_root / "odd"),
            write_fixture(spark, str(tmp_path_factory.mktemp("fx")))]


@pytest.fixture(scope="module")
def sources(spark, data_root, tmp_path_factory):
    return tables_dirs(spark, data_root, tmp_path_factory)


@pytest.mark.parametrize("which", [0, 1, 2])
def test_attribution_merge_equals_full_run(spark, sources, scratch, which):
    data_dir = sources[which]
    t = load_tables(spark, data_dir)
    batches = list(zip(range(N_BATCHES), split(t.sessions, 7), split(t.leads, 11)))
    got = merge_attribution_batches(spark, batches, f"{scratch}/state")
    expected = r.attributed(t)
    ok, why = same_rows(got.collect(), expected.collect())
    assert ok, why


def test_batches_count_in_any_order(spark, sources, scratch):
    t = load_tables(spark, sources[2])
    batches = list(zip([7, 0, 9, 3], split(t.sessions, 7), split(t.leads, 11), split(t.vk_ads, 3), split(t.ya_ads, 4)))
    for batch_id, sessions, leads, _, _ in batches:
        assert apply_attribution_batch(spark, f"{scratch}/state", batch_id, sessions, leads)
        assert not apply_attribution_batch(spark, f"{scratch}/state", batch_id, sessions, leads)
    ok, why = same_rows(attribution_target(spark, f"{scratch}/state").collect(), r.attributed(t).collect())
    assert ok, why
    ok, why = same_rows(upsert_mart_batches(spark, batches, f"{scratch}/mart").collect(), r.mart(t).collect())
    assert ok, why


def test_attribution_merge_restarts_without_double_apply(spark, sources, scratch):
    t = load_tables(spark, sources[0])
    batches = list(zip(range(N_BATCHES), split(t.sessions, 3), split(t.leads, 5)))
    state = f"{scratch}/state"
    merge_attribution_batches(spark, batches[:2], state)
    # batch 2 stops after writing its rows, before its commit
    stopped = StateLog(spark, state, ATTRIBUTION_TABLES)
    _advance_attribution(stopped, batches[2][1], batches[2][2], r.DEFAULT_RULES)
    assert StateLog(spark, state, ATTRIBUTION_TABLES).applied() == {0, 1}
    # the restarted job replays every batch; committed ones are skipped
    assert not apply_attribution_batch(spark, state, 0, batches[0][1], batches[0][2])
    got = merge_attribution_batches(spark, batches, state)
    ok, why = same_rows(got.collect(), r.attributed(t).collect())
    assert ok, why
    assert StateLog(spark, state, ATTRIBUTION_TABLES).applied() == {0, 1, 2, 3}
    assert unused_folders(spark, state) == [f"{state}/parts/{stopped.folder}"]


@pytest.mark.parametrize("which", [1, 2])
def test_mart_upsert_equals_full_run(spark, sources, scratch, which):
    data_dir = sources[which]
    t = load_tables(spark, data_dir)
    batches = list(zip(range(N_BATCHES), split(t.sessions, 1), split(t.leads, 2),
                       split(t.vk_ads, 3), split(t.ya_ads, 4)))
    state = f"{scratch}/state"
    upsert_mart_batches(spark, batches[:1], state)
    got = upsert_mart_batches(spark, batches, state)
    ok, why = same_rows(got.collect(), r.mart(t).collect())
    assert ok, why


def test_a_batch_writes_only_what_it_changes(spark, sources, scratch):
    t = load_tables(spark, sources[0])
    state = f"{scratch}/state"
    upsert_mart_batches(spark, [(0, t.sessions, t.leads, t.vk_ads, t.ya_ads)], state)
    credited = mart_target(spark, state).where("visit_date is not null").first()
    visitor = r.attributed(t).where(F.to_date("visit_date") == credited.visit_date).where(
        F.col("utm_campaign").eqNullSafe(credited.utm_campaign)).first()
    click = t.sessions.where(F.col("visitor_id") == visitor.visitor_id).limit(1).withColumns({
        "visit_date": F.lit("2031-01-01 10:00:00").cast("timestamp_ntz"), "medium": F.lit("cpc")})
    none = t.vk_ads.limit(0)
    apply_mart_batch(spark, state, 1, click, t.leads.limit(0), none)
    log = StateLog(spark, state, MART_TABLES)
    written = {name: log.rows(name).where("_version = 1").count() for name in MART_TABLES}
    # the visitor's row, the group that lost the visitor and the one that gained it
    assert written == {"visits": 1, "leads": 0, "target": 1, "costs": 0, "mart": 2}
    # the same click again changes nothing
    apply_mart_batch(spark, state, 2, click, t.leads.limit(0), none)
    log = StateLog(spark, state, MART_TABLES)
    assert log.rows("target").where("_version = 2").count() == log.rows("mart").where("_version = 2").count() == 0


def test_a_batch_opens_only_the_buckets_it_touches(spark, sources, scratch):
    t = load_tables(spark, sources[0])
    state = f"{scratch}/state"
    apply_mart_batch(spark, state, 0, t.sessions, t.leads, t.vk_ads, buckets=5)
    click = t.sessions.where("medium = 'cpc'").limit(1).withColumn("visit_date", F.lit("2031-01-01 10:00:00").cast("timestamp_ntz"))
    log = StateLog(spark, state, MART_TABLES)
    assert log.buckets == 5
    plan = log.rows("target", [2])._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*bucket#\d+ = 2", plan)
    visitor = click.first().visitor_id
    own = spark.range(1).select(F.pmod(F.xxhash64(F.lit(visitor)), F.lit(5)).alias("n")).first().n
    # Damaged on purpose: a batch that opened any of these files would fail.
    others = [f for table in ("visits", "leads", "target") for f in Path(state).glob(f"parts/*/table={table}/bucket=*/*.parquet")
              if f.parent.name != f"bucket={own}"]
    assert len(others) >= 12
    kept = {f: f.read_bytes() for f in others}
    for f in others:
        f.write_bytes(b"damaged")
        f.with_name(f".{f.name}.crc").unlink(missing_ok=True)
    assert apply_mart_batch(spark, state, 1, click, t.leads.limit(0), t.vk_ads.limit(0), buckets=7)
    for f, content in kept.items():
        f.write_bytes(content)
    credited = attribute_last_paid_click(t.sessions.unionByName(click), t.leads)
    ok, why = same_rows(mart_target(spark, state).collect(), r.mart_from(credited, t.vk_ads).collect())
    assert ok, why


def later_click(sessions):
    """A paid visit that takes the credit of one known visitor."""
    return sessions.where("medium = 'cpc' and visitor_id is not null and visit_date is not null").orderBy("visitor_id").limit(1).withColumn(
        "visit_date", F.lit("2031-01-01 10:00:00").cast("timestamp_ntz"))


def test_a_batch_does_not_read_earlier_visits_again(spark, sources, scratch):
    t = load_tables(spark, sources[2])
    state, click = f"{scratch}/state", later_click(t.sessions)
    apply_attribution_batch(spark, state, 0, t.sessions, t.leads)
    # Damaged on purpose: a batch that opened any of these files would fail.
    earlier = list(Path(state).glob("parts/*/table=visits/bucket=*/*.parquet"))
    assert earlier
    for f in earlier:
        f.write_bytes(b"damaged")
        f.with_name(f".{f.name}.crc").unlink(missing_ok=True)
    assert apply_attribution_batch(spark, state, 1, click, t.leads.limit(0))
    expected = attribute_last_paid_click(t.sessions.unionByName(click), t.leads)
    ok, why = same_rows(attribution_target(spark, state).collect(), expected.collect())
    assert ok, why


def test_a_large_batch_is_matched_without_sorting_the_state(spark, sources, scratch, monkeypatch):
    t = load_tables(spark, sources[2])
    plans, add = [], StateLog.add

    def noted(log, table, rows):
        if table == "target":
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return add(log, table, rows)

    monkeypatch.setattr(StateLog, "add", noted)
    monkeypatch.setattr(incremental, "LARGE_BATCH", 0)
    batches = list(zip(range(N_BATCHES), split(t.sessions, 7), split(t.leads, 11)))
    got = merge_attribution_batches(spark, batches, f"{scratch}/state")
    assert len(plans) == N_BATCHES
    assert all(re.search(r"ShuffledHashJoin .*LeftSemi, BuildRight", plan) for plan in plans[1:])
    ok, why = same_rows(got.collect(), r.attributed(t).collect())
    assert ok, why


def test_the_visitors_of_a_batch_are_gathered_once(spark, sources, scratch, monkeypatch):
    t = load_tables(spark, sources[2])
    plans, add = [], StateLog.add

    def noted(log, table, rows):
        if table == "target":
            rows.collect()  # only a plan that has run shows what it used again
            plans.append(rows._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0])
        return add(log, table, rows)

    monkeypatch.setattr(StateLog, "add", noted)
    batches = list(zip(range(N_BATCHES), split(t.sessions, 7), split(t.leads, 11)))
    got = merge_attribution_batches(spark, batches, f"{scratch}/state")
    ids = r"FileScan parquet \[visitor_id#\d+L?(,part#\d+,table#\d+,bucket#\d+)?\]"
    assert [len(re.findall(ids, plan)) for plan in plans[1:]] == [2] * (N_BATCHES - 1)  # new visits and new leads
    ok, why = same_rows(got.collect(), r.attributed(t).collect())
    assert ok, why


def test_a_changed_visitor_keeps_the_row_that_was_replaced(spark, sources, scratch):
    t = load_tables(spark, sources[2])
    state, click = f"{scratch}/state", later_click(t.sessions)
    apply_mart_batch(spark, state, 0, t.sessions, t.leads, t.vk_ads)
    apply_mart_batch(spark, state, 1, click, t.leads.limit(0), t.vk_ads.limit(0))
    changed = StateLog(spark, state, MART_TABLES).rows("target").where("_version = 1").collect()
    before = r.attributed(t).where(F.col("visitor_id") == click.first().visitor_id).collect()
    assert [row.replaced for row in changed] == before


def test_merged_parts_hold_the_same_state(spark, sources, scratch):
    t = load_tables(spark, sources[1])
    batches = list(zip(range(N_BATCHES), split(t.sessions, 1), split(t.leads, 2),
                       split(t.vk_ads, 3), split(t.ya_ads, 4)))
    state = f"{scratch}/state"
    upsert_mart_batches(spark, batches[:2], state)
    merge_parts(spark, state, MART_TABLES)
    assert len(unused_folders(spark, state)) == 2
    got = upsert_mart_batches(spark, batches, state)
    assert len(StateLog(spark, state, MART_TABLES).live()) == 3
    ok, why = same_rows(got.collect(), r.mart(t).collect())
    assert ok, why


def land_files(src_dir: str, dest: str, table: str, parts: int) -> None:
    """Copy a table into ``parts`` export files named <table>-NNN.parquet."""
    data = pq.read_table(f"{src_dir}/{table}.parquet")
    step = -(-data.num_rows // parts)
    for i in range(parts):
        pq.write_table(data.slice(i * step, step), f"{dest}/{table}-{i:03d}.parquet")


@pytest.fixture
def landing(data_root, tmp_path):
    """Export files of every table, and a landing folder that gets them in two waves."""
    src = str(data_root / "odd")
    staged, folder = tmp_path / "staged", tmp_path / "landing"
    staged.mkdir()
    folder.mkdir()
    for table in ("sessions", "leads", "vk_ads", "ya_ads"):
        land_files(src, str(staged), table, 4)

    def deliver(wave: int) -> None:
        for f in sorted(staged.iterdir()):
            part = int(f.name.split("-")[-1].split(".")[0])
            if (part < 2) == (wave == 0):
                (folder / f.name).write_bytes(f.read_bytes())

    return src, str(folder), deliver


@pytest.mark.parametrize("job, report", [
    (stream.stream_daily_visits, r.daily_visits),
    (stream.stream_channel_spend_daily, r.channel_spend_daily),
    (stream.stream_daily_organic_users, r.daily_organic_users),
    (stream.stream_lead_to_payment_conversion, r.lead_to_payment_conversion),
    (stream.stream_last_paid_click_attribution, r.last_paid_click_attribution),
])
def test_stream_restart_equals_batch_report(spark, landing, scratch, job, report):
    src, folder, deliver = landing
    out = f"{scratch}/job"
    deliver(0)
    job(spark, folder, output=out, max_files_per_trigger=1)
    # the job stops, the second half of the files lands, and the job restarts
    deliver(1)
    got = job(spark, folder, output=out, max_files_per_trigger=1)
    ok, why = same_rows(got.collect(), report(spark, src).collect())
    assert ok, why
