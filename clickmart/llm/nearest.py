"""Exact nearest neighbours of many query vectors, by a block matrix join.

Queries and candidates are dealt into tiles, and every query tile meets every
candidate tile once. A pair of tiles is multiplied in 8-bit integers first. How far
each vector is from its quantised form bounds the error of every product, so only
candidates that may be among the nearest are multiplied again in double precision.
Each tile pair gives a short sorted list for each query; heaps merge those lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappush, heappushpop
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm.embeddings import quantised
from clickmart.llm.storage import parallelism, written

NEAREST = 20
QUERY_TILE = 4096  # queries in a tile
CANDIDATE_TILE = 16_384  # candidates in a tile, at most
SMALL_TILE = 1024  # candidates in a tile while there are fewer tiles than tasks
AT_ONCE = 1 << 22  # products held at a time

LISTS = "query_id bigint, near array<struct<score: double, vec_id: bigint>>"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding, width) that can be compared, one for each vec_id."""
    wide = F.col("embedding").cast("array<double>")
    clean = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(wide, lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & clean).groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")).withColumn("width", F.size("embedding"))


def few_copies(ids: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """Which rows are among the ``most`` smallest ids of their vector. ``ids`` ascend."""
    rows = np.ascontiguousarray(vectors + 0.0).view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel()
    _, place, count = np.unique(rows, return_inverse=True, return_counts=True)
    order = np.argsort(place, kind="stable")
    nth = np.empty(len(ids), dtype=np.int64)
    nth[order] = np.arange(len(ids)) - np.repeat(np.cumsum(count) - count, count)
    return nth < most


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                    k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, the ids and inner products of its ``k`` nearest in the tile, nearest
    first; a candidate with the query's id is left out."""
    order = np.argsort(ids)
    ids, vectors = ids[order], vectors[order]
    kept = few_copies(ids, vectors, k + 1)  # the query itself may be one of the copies
    ids, vectors = ids[kept], vectors[kept]
    (a, a_scale, a_error), (b, b_scale, b_error) = quantised(queries), quantised(vectors)
    a_size, b_size = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    # Sums of 8-bit products stay exact in these types.
    kind = np.float32 if queries.shape[1] <= 1024 else np.float64
    wide = b.astype(kind).T
    step = max(1, AT_ONCE // len(ids))
    for start in range(0, len(queries), step):
        rows = slice(start, start + step)
        about = (a[rows].astype(kind) @ wide) * a_scale[rows, None] * b_scale
        bound = (a_size[rows, None] + a_error[rows, None]) * b_error + a_error[rows, None] * b_size
        bound += 1e-9 * a_size[rows, None] * b_size
        own = ids == query_ids[rows, None]
        least = np.where(own, -np.inf, about - bound)
        if len(ids) > k:
            least = np.partition(least, len(ids) - k, axis=1)[:, len(ids) - k]
        else:
            least = np.full(len(least), -np.inf)
        i, j = np.nonzero((about + bound >= least[:, None]) & ~own)
        scores = np.empty(len(i))
        for at in range(0, len(i), 1 << 16):
            part = slice(at, at + (1 << 16))
            scores[part] = np.einsum("ij,ij->i", queries[i[part] + start], vectors[j[part]])
        order = np.lexsort((ids[j], -scores, i))
        edges = np.searchsorted(i[order], np.arange(len(about) + 1))
        for low, high in zip(edges, edges[1:]):
            best = order[low:min(high, low + k)]
            yield ids[j[best]], scores[best]


def merged_by_heap(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Joins the lists of each query, which follow one another, to its ``k`` nearest."""
    current: int | None = None
    heap: list[tuple[float, int]] = []  # the farthest of the nearest is on top

    def ranked() -> tuple[list[int], list[int], list[int], list[float]]:
        best = sorted(heap, reverse=True)
        return [current] * len(best), list(range(1, len(best) + 1)), [-i for _, i in best], [s for s, _ in best]

    for batch in batches:
        out: tuple[list, list, list, list] = ([], [], [], [])
        for query, near in zip(batch["query_id"].to_pylist(), batch["near"].to_pylist()):
            if query != current:
                for column, values in zip(out, ranked()):
                    column.extend(values)
                current, heap = query, []
            for found in near:
                entry = (found["score"], -found["vec_id"])
                if len(heap) < k:
                    heappush(heap, entry)
                elif entry > heap[0]:
                    heappushpop(heap, entry)
                else:
                    break  # the rest of a sorted list is farther still
        yield _ranks(*out)
    if heap:
        yield _ranks(*ranked())


def _ranks(queries: list[int], ranks: list[int], ids: list[int], scores: list[float]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(queries, pa.int64()), pa.array(ranks, pa.int32()), pa.array(ids, pa.int64()), pa.array(scores, pa.float64())],
        ["query_id", "rank", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = NEAREST) -> DataFrame:
    """The ``k`` other vectors with the largest inner product for each row (vec_id,
    embedding) where ``is_query`` holds; all others if there are fewer.

    Rows (query_id, rank, vec_id, score): rank counts from 1, ties go to the smaller
    vec_id, and score is computed in double precision. ``is_query`` may use vec_id only.
    Vectors that are null, zero or hold null or non-finite components take no part, nor
    do rows without an id. Of rows that share an id, the one with the smallest vector
    counts. Vectors of different lengths are not compared.
    """
    clean = written(usable_vectors(vectors).withColumn("is_query", F.coalesce(is_query, F.lit(False))), "usable_vectors")
    n, n_queries = clean.agg(F.count("*"), F.count_if("is_query")).first()
    across = max(1, ceil(n_queries / QUERY_TILE))
    down = max(1, ceil(n / CANDIDATE_TILE), min(parallelism(clean), ceil(n / SMALL_TILE)))
    own = lambda tiles: F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).cast("int")
    every = lambda tiles: F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    sides = [clean.where("is_query").withColumns({"column": own(across), "row": every(down)}),
             clean.withColumns({"is_query": F.lit(False), "column": every(across), "row": own(down)})]
    tiles = sides[0].unionByName(sides[1]).groupBy("width", "column", "row").agg(
        F.collect_list(F.struct("is_query", "vec_id", "embedding")).alias("members"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch["members"]:
                members = members.values
                asks = members.field("is_query").to_numpy(zero_copy_only=False)
                if not asks.any() or asks.all():
                    continue
                ids = members.field("vec_id").to_numpy()
                values = members.field("embedding").flatten().to_numpy().reshape(len(ids), -1).astype(np.float64)
                found = list(nearest_in_tile(ids[asks], values[asks], ids[~asks], values[~asks], k))
                edges = np.cumsum([0, *(len(i) for i, _ in found)])
                near = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate([s for _, s in found])), pa.array(np.concatenate([i for i, _ in found]))],
                    ["score", "vec_id"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[asks]), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), near)], ["query_id", "near"])

    lists = tiles.select("members").mapInArrow(compare, LISTS)
    return lists.repartition("query_id").sortWithinPartitions("query_id").mapInArrow(
        lambda batches: merged_by_heap(batches, k), "query_id bigint, rank int, vec_id bigint, score double")


def neighbours_of_every_twentieth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for each one whose id is divisible by 20."""
    return nearest_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
