"""Groups of linked items, joins on very common keys, and comparing large groups tile by tile."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.storage import written


COMMON_KEYS = 10_000  # keys that can be common at once, and so the bound on what is broadcast


def join_counted(rows: DataFrame, keys: DataFrame, key: str, total: int) -> DataFrame:
    """Inner join of ``rows``, ``total`` of them, with ``keys``, which has one row per key
    and in column n how many of ``rows`` carry it.

    No more than COMMON_KEYS keys can each hold over total / COMMON_KEYS rows. Those are
    broadcast, so their rows stay where they are; only rows of other keys are shuffled.
    """
    common = F.col("n") * COMMON_KEYS > total
    broadcast = F.broadcast(keys.where(common))
    others = rows.join(broadcast.select(key), key, "left_anti")
    return rows.join(broadcast, key).unionByName(others.join(keys.where(~common), key)).drop("n")


def tile_pairs(rows: DataFrame, group: list[str], member: Column, weight: Column, tile_weight: int) -> DataFrame:
    """Rows (group..., low, high, members) that bring any two members of a group together.

    A group whose weights add up to more than ``tile_weight`` is cut into tiles by a
    hash of the member, and each pair of tiles (and each tile with itself, low = high)
    becomes a row of its own, so neither a task nor a row grows with the group. Each
    member is a struct {tile, item}. Compare only members of different tiles where
    low < high. Groups of one member are left out.
    """
    sizes = rows.groupBy(*group).agg(F.count("*").alias("n_members"), F.sum(weight).alias("group_weight"))
    sizes = sizes.where("n_members > 1").select(
        *group, F.ceil(F.greatest("group_weight", F.lit(1)) / tile_weight).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64(member), F.col("tiles")).cast("int")
    placed = rows.join(sizes, group).select(
        *group, member.alias("item"), tile.alias("tile"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
    return placed.groupBy(*group, F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")).agg(
        F.collect_list(F.struct("tile", "item")).alias("members"))


def local_components(n: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For items 0 to n-1 and links between them, the smallest item each is connected to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[first], label[second])
        found = label.copy()
        np.minimum.at(found, first, low)
        np.minimum.at(found, second, low)
        np.minimum.at(found, label[first], low)
        np.minimum.at(found, label[second], low)
        found = found[found]
        if np.array_equal(found, label):
            return label
        label = found


def _toward_smallest(links: DataFrame, larger: bool, total: int) -> DataFrame:
    """One half-step: every item ties its larger (or smaller) neighbours to its smallest one."""
    if larger:
        links = links.union(links.select("b", "a"))
    least = links.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n")).withColumn("least", F.least("a", "least"))
    moved = join_counted(links, least, "a", total).where(F.col("b") > F.col("a") if larger else F.col("b") != F.col("least"))
    moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved if larger else moved.union(least.select("a", "least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (item, component) for all items with a link to another one, where component
    is the smallest item connected to it. ``links`` has integer columns a and b.

    Links are drawn toward the smallest neighbours until each component is a star.
    The number of rounds grows with the logarithm of the size. The centre of a large star
    is a common key, so its neighbours are not brought to one task.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = written(links, "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.union(links.select("b", "b").distinct()).toDF("item", "component")
        state = now
        nearer = written(_toward_smallest(links, True, 2 * now[0]), "links")
        links = written(_toward_smallest(nearer, False, 2 * now[0]).where("a != b").distinct(), "links")
