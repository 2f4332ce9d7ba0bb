"""Pack pieces of documents into as few fixed-size training sequences as possible.

A grouping genetic algorithm works on whole bins: a crossover injects
well-filled bins of one packing into another, dissolves the bins that now hold
repeated pieces, and places the displaced pieces where they fit best. Pieces
are dealt into groups of bounded size. Several islands evolve each group on
different machines, and pass their best packing on to the next island.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm.storage import written
from clickmart.llm.tokens import TokenizerFile, chunks, text_encoder, word_bpe

CAPACITY = 2048
GROUP_PIECES = 16_384  # pieces packed together, a bound on a task's memory
ISLANDS = 3
EPOCHS = 2  # times that islands evolve; between them the best packings migrate
POPULATION = 4
GENERATIONS = 8

Packing = list[list[int]]  # pieces in each bin


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on bins: pieces over half a bin can't share one, and smaller
    pieces can only use the room beside them."""
    best = ceil(lengths.sum() / capacity)
    large = lengths[lengths > capacity // 2]
    small = np.sort(lengths[lengths <= capacity // 2])[::-1]
    left = np.cumsum(small)
    for k in range(0, len(small), max(1, len(small) // 64)):
        partners = large[large <= capacity - small[k]]
        over = left[k] - (len(partners) * capacity - partners.sum())
        best = max(best, len(large) + max(0, ceil(over / capacity)))
    return max(best, len(large))


def place(pieces: list[int], bins: Packing, lengths: list[int], capacity: int) -> Packing:
    """Put each piece into the fullest bin that has room, or into a new one."""
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has room r
    for b, inside in enumerate(bins):
        room = capacity - sum(lengths[i] for i in inside)
        with_room[room].append(b)
        rooms |= 1 << room
    for i in pieces:
        fitting = rooms >> lengths[i]
        if fitting:
            room = lengths[i] + (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
            bins[b].append(i)
        else:
            room, b = capacity, len(bins)
            bins.append([i])
        room -= lengths[i]
        with_room[room].append(b)
        rooms |= 1 << room
    return bins


def crossover(first: Packing, second: Packing, lengths: list[int], capacity: int, rng: random.Random) -> Packing:
    """``first`` with some well-filled bins of ``second``, repaired by best fit."""
    filled = [sum(lengths[i] for i in inside) for inside in second]
    good = sorted(range(len(second)), key=lambda b: -filled[b])[:max(1, len(second) // 2)]
    injected = [list(second[b]) for b in rng.sample(good, max(1, len(good) // 2))]
    taken = {i for inside in injected for i in inside}
    fills = sorted((sum(lengths[i] for i in inside), b) for b, inside in enumerate(first))
    worst = {b for _, b in fills[:max(1, len(first) // 50)]}
    kept, displaced = [], []
    for b, inside in enumerate(first):
        if b in worst or not taken.isdisjoint(inside):
            displaced += [i for i in inside if i not in taken]
        else:
            kept.append(list(inside))
    displaced.sort(key=lambda i: -lengths[i])
    return place(displaced, injected + kept, lengths, capacity)


def evolve(lengths: list[int], elites: list[Packing], capacity: int, seed: int) -> Packing:
    """The best packing that one island finds, starting from packings given to it."""
    rng = random.Random(seed)
    fewest = fewest_bins(np.array(lengths, dtype=np.int64), capacity)

    def ranked(packing: Packing) -> tuple[int, int, Packing]:
        """Fewer bins are better, then bins filled less evenly."""
        return len(packing), -sum(sum([lengths[i] for i in inside]) ** 2 for inside in packing), packing

    by_length = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    population = [ranked(p) for p in elites or [place(by_length, [], lengths, capacity)]]
    while len(population) < POPULATION and min(population)[0] > fewest:
        # Blurring the order of lengths gives each island packings of its own.
        order = sorted(by_length, key=lambda i: -lengths[i] + rng.uniform(0, capacity / 8))
        population.append(ranked(place(order, [], lengths, capacity)))
    for _ in range(GENERATIONS):
        if min(population)[0] <= fewest:
            break
        (_, _, first), (_, _, second) = rng.sample(population, 2)
        population.append(ranked(crossover(first, second, lengths, capacity, rng)))
        population = sorted(population)[:POPULATION]
    return min(population)[2]


def _bins_of(packing: Packing, n: int) -> np.ndarray:
    bins = np.empty(n, dtype=np.int32)
    for b, inside in enumerate(packing):
        bins[inside] = b
    return bins


def _packing_of(bins: list[int]) -> Packing:
    packing: Packing = [[] for _ in range(max(bins, default=-1) + 1)]
    for i, b in enumerate(bins):
        packing[b].append(i)
    return packing


def _offsets(bins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Place of each piece in its bin, one after the other without gaps."""
    order = np.argsort(bins, kind="stable")
    before = np.cumsum(lengths[order]) - lengths[order]
    first = np.searchsorted(bins[order], bins[order])
    offsets = np.empty(len(bins), dtype=np.int64)
    offsets[order] = before - before[first]
    return offsets


def _evolved(islands: DataFrame, capacity: int) -> DataFrame:
    """Rows (group, island, lengths, elites) with the elites of an island reduced to
    the best packing it found, and the offsets in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("group", pa.int64()), ("island", pa.int32()), ("lengths", pa.list_(pa.int32())),
                            ("elites", pa.list_(pa.list_(pa.int32()))), ("offsets", pa.list_(pa.int64()))])
        for batch in batches:
            for row in batch.to_pylist():
                lengths = row["lengths"]
                packing = evolve(lengths, [_packing_of(e) for e in row["elites"]], capacity,
                                 row["group"] * ISLANDS + row["island"])
                bins = _bins_of(packing, len(lengths))
                row |= {"elites": [bins.tolist()], "offsets": _offsets(bins, np.array(lengths, np.int64)).tolist()}
                yield pa.RecordBatch.from_pylist([row], schema)

    return islands.mapInArrow(
        run, "group bigint, island int, lengths array<int>, elites array<array<int>>, offsets array<bigint>")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign every row of ``pieces`` a place in a sequence of ``capacity`` tokens.

    Column ``length`` must lie between 0 and ``capacity`` (null counts as 0).
    All other columns are kept, but for sequence_id (any distinct numbers) and
    offset, which are added or replaced. ``pieces`` is read twice, so pass a
    stored table. An empty table gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset").withColumn("length", F.coalesce("length", F.lit(0)))
    groups = max(1, ceil(pieces.count() / GROUP_PIECES))
    inside = F.struct(*[F.col(f"`{c}`") for c in pieces.columns])
    grouped = written(
        pieces.select((F.rand(7) * groups).cast("bigint").alias("group"), inside.alias("piece"))
        .groupBy("group").agg(F.collect_list("piece").alias("pieces")), "packing_groups")
    islands = grouped.select(
        "group", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
        F.col("pieces.length").cast("array<int>").alias("lengths"),
        F.array().cast("array<array<int>>").alias("elites"))
    for epoch in range(EPOCHS):
        if epoch:
            guests = islands.select("group", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"),
                                    F.col("elites").alias("guests"))
            islands = islands.join(guests, ["group", "island"]).select(
                "group", "island", "lengths", F.concat("elites", "guests").alias("elites"))
        # One island is one row; spread them, since evolving takes far longer than moving.
        tasks = min(groups * ISLANDS, 10_000)
        spread = islands.repartitionById(tasks, F.pmod(F.col("group") * ISLANDS + F.col("island"), F.lit(tasks)).cast("int"))
        islands = written(_evolved(spread, capacity), "packing_islands")
    best = islands.groupBy("group").agg(F.min_by(
        F.struct(F.get("elites", F.lit(0)).alias("bins"), "offsets"),
        F.struct(F.array_max(F.get("elites", F.lit(0))), "island")).alias("best"))
    placed = grouped.join(best, "group").select(
        "group", F.explode(F.arrays_zip("pieces", "best.bins", "best.offsets")).alias("row"))
    return placed.select(
        "row.pieces.*", F.shiftleft("group", 32).bitwiseOR(F.col("row.bins").cast("bigint")).alias("sequence_id"),
        F.col("row.offsets").alias("offset"))


def token_pieces(docs: DataFrame, tokenizer: TokenizerFile | None = None, end_id: int = 0,
                 capacity: int = CAPACITY) -> DataFrame:
    """The ids of each document and ``end_id``, cut only where a document is longer
    than ``capacity``: rows of doc_id, piece (from 0), start, length and ids (binary,
    little-endian 32-bit). A null text counts as empty and gives only the end id."""
    file = tokenizer or word_bpe()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(file)
        for batch in batches:
            for first, texts in chunks(batch["text"].to_pylist()):
                ids, counts = encoder.encode(texts)
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, end_id).astype("<u4")
                counts = counts + 1
                edges = np.cumsum(counts) - counts
                n_pieces = -(-counts // capacity)
                doc = np.repeat(np.arange(len(texts)), n_pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
                start = piece * capacity
                length = np.minimum(capacity, counts[doc] - start)
                at = edges[doc] + start
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(texts)).take(pa.array(doc)), pa.array(piece.astype(np.int32)),
                     pa.array(start), pa.array(length),
                     pa.array([ids[a:a + n].tobytes() for a, n in zip(at, length)], pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Each piece of each document with its token ids (see ``token_pieces``), and its
    place in a sequence."""
    pieces = written(token_pieces(docs).withColumn("number", F.monotonically_increasing_id()), "packing_pieces")
    # Ids take no part in packing. Numbers find them again, also where a doc_id repeats.
    return pieces.join(pack(pieces.select("number", "length")).drop("length"), "number").drop("number")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; a checksum stands for the ids of each piece."""
    pieces = token_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(written(pieces, "packing_pieces"))
