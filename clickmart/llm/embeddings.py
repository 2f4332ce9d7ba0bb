"""Near-duplicate embeddings: all pairs above a cosine within each label.

Tiles of vectors are multiplied in 8-bit integers first. Each vector knows how far
its quantised form is from itself, which bounds the error of every product, and
only pairs that could reach the threshold are computed again in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm.groups import connected_components, local_components, tile_pairs
from clickmart.llm.storage import written

MIN_COSINE = 0.93
TILE_VALUES = 1 << 18  # vector components in a tile: 4,096 vectors of 64
EXACT_PAIRS = 1 << 15  # pairs computed again at a time


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit forms of unit vectors, their scales, and the length of what rounding left out."""
    scale = np.abs(unit).max(axis=1) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(unit - small * scale[:, None], axis=1)


def similar_pairs(left: np.ndarray, right: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``left`` and ``right`` (unit vectors) whose cosine is ``least`` or more."""
    (a, a_scale, a_error), (b, b_scale, b_error) = quantised(left), quantised(right)
    # Sums of 8-bit products stay exact in these types.
    kind = np.float32 if left.shape[1] <= 1024 else np.float64
    wide = b.astype(kind).T
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for start in range(0, len(a), 512):
        rows = slice(start, start + 512)
        about = (a[rows].astype(kind) @ wide) * a_scale[rows, None] * b_scale
        bound = a_error[rows, None] + b_error * (1 + a_error[rows, None]) + 1e-6
        i, j = np.nonzero(about + bound >= least)
        for k in range(0, len(i), EXACT_PAIRS):
            x, y = i[k:k + EXACT_PAIRS] + start, j[k:k + EXACT_PAIRS]
            near = np.einsum("ij,ij->i", left[x], right[y]) >= least
            found.append((x[near], y[near]))
    return tuple(np.concatenate([np.zeros(0, np.int64), *side]) for side in zip(*found)) if found else (
        np.zeros(0, np.int64), np.zeros(0, np.int64))


def link_vectors(vectors: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """For each row (vec_id, embedding, label): n_links, the number of other vectors of
    its label at a cosine of ``least`` or more; component_id, the smallest vec_id
    reachable by links; and kept, true for one vector of each component.

    Vectors that are null, zero, or hold null or non-finite components link with
    nothing, nor do vectors without a label or of different lengths. Ids must be
    distinct. Only these columns are returned.
    """
    wide = F.col("embedding").cast("array<double>")
    clean = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(wide, lambda x: x != 0)
    usable = vectors.where(F.col("label").isNotNull() & clean & F.col("vec_id").isNotNull()).select(
        "vec_id", "label", F.col("embedding"), F.size("embedding").alias("width"))
    tiles = tile_pairs(usable, ["label", "width"], F.struct("vec_id", "embedding"), F.col("width"), TILE_VALUES)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                members = batch["members"][k].values
                items = members.field("item")
                ids = items.field("vec_id").to_numpy()
                order = np.argsort(ids)
                ids, tile = ids[order], members.field("tile").to_numpy()[order]
                raw = items.field("embedding").flatten().to_numpy().reshape(len(ids), -1)[order].astype(np.float64)
                raw /= np.abs(raw).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
                unit = raw / np.linalg.norm(raw, axis=1, keepdims=True)
                low, high = batch["low"][k].as_py(), batch["high"][k].as_py()
                left, right = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
                i, j = similar_pairs(unit[left], unit[right], least)
                i, j = left[i], right[j]
                if low == high:
                    i, j = i[i < j], j[i < j]
                links = np.bincount(i, minlength=len(ids)) + np.bincount(j, minlength=len(ids))
                root = ids[local_components(len(ids), i, j)]
                linked = links > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[linked]), pa.array(links[linked]), pa.array(root[linked])], ["vec_id", "n_links", "root"])

    links = written(tiles.select("low", "high", "members").mapInArrow(
        compare, "vec_id bigint, n_links bigint, root bigint"), "vector_links")
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    return (vectors.select("vec_id").join(counts, "vec_id", "left")
            .join(components.withColumnRenamed("item", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def linked_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of all embeddings."""
    return link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
