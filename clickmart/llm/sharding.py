"""Deal documents over shards through a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own.
The shards take turns, each claiming the first free slot of its order, until the
table is full. Slots per shard then differ by one at most, and when a shard is
added or removed nearly all other slots keep their shard.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537  # a prime, and the bound on the broadcast table's rows
SHARDS = 64


def slot_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot, the position in ``shards`` of the shard that claimed it."""
    if not 0 < len(shards) <= slots:
        raise ValueError("there must be at least one shard, and no more shards than slots")
    orders = []
    for name in shards:
        seed = blake2b(name.encode("utf-8"), digest_size=16).digest()
        start, step = int.from_bytes(seed[:8], "big") % slots, int.from_bytes(seed[8:], "big") % (slots - 1) + 1
        orders.append([start, step])
    owner, free = [-1] * slots, slots
    while free:
        for shard, order in enumerate(orders[:free]):
            while owner[order[0]] >= 0:
                order[0] = (order[0] + order[1]) % slots
            owner[order[0]] = shard
            free -= 1
    return owner


def assign_shards(docs: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """All rows and columns of ``docs``, with the name of their shard in column
    ``shard`` (which replaces one of that name).

    Equal keys share a shard. Rows with a null key are dealt by a hash of all their
    columns, so that they don't meet in one shard.
    """
    spark = docs.sparkSession
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "shard"]
    owners = ",".join(map(str, slot_table(shards, slots)))
    table = (spark.range(1)
             .select(F.posexplode(F.split(F.lit(owners), ",").cast("array<int>")).alias("slot", "owner"))
             .select("slot", F.get(F.array(*map(F.lit, shards)), "owner").alias("shard")))
    hashed = F.when(F.col(key).isNull(), F.xxhash64(*columns)).otherwise(F.xxhash64(key))
    placed = docs.select(F.struct(*columns).alias("doc"), F.pmod(hashed, F.lit(slots)).cast("int").alias("slot"))
    return placed.join(F.broadcast(table), "slot").select("doc.*", "shard")


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with their shard, out of 64."""
    return assign_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"), [f"shard-{k:03d}" for k in range(SHARDS)])
