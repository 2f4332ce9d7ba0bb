"""Join texts whose sets of word n-grams have a Jaccard similarity above a threshold.

Every text gets a MinHash signature, cut into pieces that are the keys of a forest of
prefix tries. Sorted by their key, texts under one node stand side by side. Texts under
the deepest nodes are compared first; then the shared prefix is shortened, value by
value, until pairs at the threshold are found with the target recall. Texts that are
already tied together are not compared again, so near copies cost little on the way up.
Candidates with alike signatures are then verified on their exact n-gram sets.

Texts with equal n-gram sets form a class that is compared once, so a text copied
a million times costs no more than one. No pair of documents is ever a row: large
groups are compared tile by tile, and only counts and group links leave a task.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from math import log, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType
from xxhash import xxh3_64_intdigest

from clickmart.llm.groups import connected_components, local_components, tile_pairs
from clickmart.llm.storage import written
from clickmart.llm.tokens import chunks

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9995  # of pairs exactly at the threshold; nearer pairs are found more surely
TRIES, DEPTH = 16, 8
TILE_TEXTS = 1000
TILE_NGRAMS = 1 << 20  # members of all sets in a tile, which also holds TILE_TEXTS texts at most
SMALL_NODE = 32  # texts under a node that are compared at once

WORD = re.compile(r"\w+")
HASHES = np.random.default_rng(20250302).integers(1, 1 << 63, TRIES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def match_depth(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """How far prefixes are shortened: to the longest one that pairs at ``similarity``
    share in some trie often enough."""
    depth = DEPTH
    while depth > 1 and 1 - (1 - similarity**depth) ** TRIES < recall:
        depth -= 1
    return depth


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def ngrams_of(texts: list[str], words: int = WORDS) -> list[np.ndarray]:
    """The set of each text's word n-grams, as sorted 64-bit hashes. Words are runs of
    letters and digits in lower case; a text of fewer words has one n-gram of all of
    them, and a text without words has none."""
    found = [WORD.findall(text.lower()) for text in texts]
    codes, distinct = pd.factorize(np.array([w for own in found for w in own], dtype=object))
    hashes = _mixed(np.array([xxh3_64_intdigest(w) for w in distinct], dtype=np.uint64))[codes]
    sizes = np.array([len(own) for own in found])
    ends = np.cumsum(sizes)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    rolled = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(words):
        rolled = _mixed(rolled + padded[k:k + len(hashes)])
    out = []
    for own, end, size in zip(found, ends, sizes):
        if size >= words:
            out.append(np.unique(rolled[end - size:end - words + 1]))
        else:
            out.append(np.array([xxh3_64_intdigest(" ".join(own))] if size else [], dtype=np.uint64))
    return out


def signatures_of(ngrams: list[np.ndarray]) -> np.ndarray:
    """For each set (none may be empty), 16 bits of its smallest member under each hash."""
    joined = np.concatenate(ngrams)
    starts = np.cumsum([0, *map(len, ngrams[:-1])])
    out = np.empty((len(ngrams), len(HASHES)), dtype="<u2")
    for k, factor in enumerate(HASHES):
        out[:, k] = np.minimum.reduceat(joined * factor, starts) >> np.uint64(16) & np.uint64(0xFFFF)
    return out


def text_signatures(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, text_hash, class, n_ngrams, signature); class is a hash of the whole
    n-gram set. Texts without words have null there."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch["text"].to_pylist()):
                ngrams = ngrams_of(texts)
                full = [i for i, own in enumerate(ngrams) if len(own)]
                signed: list[bytes | None] = [None] * len(texts)
                classes: list[int | None] = [None] * len(texts)
                if full:
                    for i, row in zip(full, signatures_of([ngrams[i] for i in full])):
                        signed[i], classes[i] = row.tobytes(), _class_of(ngrams[i])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(texts)), batch["text_hash"].slice(first, len(texts)), pa.array(classes, pa.int64()),
                     pa.array([len(own) for own in ngrams], pa.int64()), pa.array(signed, pa.binary())],
                    ["doc_id", "text_hash", "class", "n_ngrams", "signature"])

    return docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        sign, "doc_id bigint, text_hash bigint, class bigint, n_ngrams bigint, signature binary")


def _class_of(ngrams: np.ndarray) -> int:
    return xxh3_64_intdigest(ngrams.tobytes()) - (1 << 63)


def alike(left: np.ndarray, right: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two signature matrices that agree in ``least`` places or more."""
    if len(left) * len(right) <= 4096:
        return np.nonzero((left[:, None] == right[None]).sum(axis=2) >= least)
    same = np.zeros((len(left), len(right)), dtype=np.uint8)
    for a, b in zip(np.ascontiguousarray(left.T), np.ascontiguousarray(right.T)):
        same += a[:, None] == b[None]
    return np.nonzero(same >= least)


def tied_in_trie(keys: np.ndarray, signatures: np.ndarray, shortest: int, least: int) -> np.ndarray:
    """For texts whose keys share their first ``shortest`` values: the first text that each is
    tied to by alike signatures (see ``alike``).

    The keys are sorted into a trie, and its nodes are visited from the deepest up. Under a
    node, texts outside the largest tied group are compared with all; the rest are tied already.
    """
    root = np.arange(len(keys))
    if len(keys) <= SMALL_NODE:
        return local_components(len(keys), *alike(signatures, signatures, least))
    order = np.lexsort(keys.T[::-1])
    shared = (np.cumprod(keys[order][1:] == keys[order][:-1], axis=1)).sum(axis=1)
    for depth in range(keys.shape[1], shortest - 1, -1):
        edges = np.concatenate([[0], np.flatnonzero(shared < depth) + 1, [len(keys)]])
        first, second = [np.arange(len(keys))], [root]
        for low, high in zip(edges, edges[1:]):
            under = order[low:high]
            groups, size = np.unique(root[under], return_counts=True)
            if len(groups) > 1:
                rest = under[root[under] != groups[np.argmax(size)]]
                for start in range(0, len(rest), TILE_TEXTS):
                    i, j = alike(signatures[rest[start:start + TILE_TEXTS]], signatures[under], least)
                    first.append(rest[i + start])
                    second.append(under[j])
        root = local_components(len(keys), np.concatenate(first), np.concatenate(second))
    return root


def candidate_links(classes: DataFrame, similarity: float, recall: float = RECALL) -> DataFrame:
    """Rows (a, b) that tie together any two classes which share a prefix in a trie and whose
    signatures are not too different for ``similarity``."""
    shortest = match_depth(similarity, recall)
    tries = F.explode(F.transform(F.sequence(F.lit(0), F.lit(TRIES - 1)), lambda t: F.struct(
        t.alias("trie"), F.substring("signature", t * (2 * DEPTH) + 1, F.lit(2 * shortest)).alias("prefix"))))
    # Signatures join only the few classes whose prefix is shared.
    keys = classes.select("class", tries.alias("key")).select("class", "key.trie", F.xxhash64("key").alias("prefix"))
    shared = keys.join(keys.groupBy("prefix").count().where("count > 1").select("prefix"), "prefix")
    signed = shared.join(classes.select("class", "signature"), "class")
    tiles = tile_pairs(signed, ["prefix", "trie"], F.struct("class", "signature"), F.lit(1), TILE_TEXTS)
    # Four standard deviations below the threshold, an estimate is off once in 30,000 pairs.
    n = len(HASHES)
    least = int(n * (similarity - 4 * sqrt(similarity * (1 - similarity) / n)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            edges = batch["members"].offsets.to_numpy()
            items = batch["members"].values.field("item")
            ids = items.field("class").to_numpy()
            signatures = np.frombuffer(b"".join(items.field("signature").to_pylist()), "<u2").reshape(-1, n)
            for k, trie in enumerate(batch["trie"].to_pylist()):
                own = slice(edges[k], edges[k + 1])
                root = tied_in_trie(signatures[own, trie * DEPTH:(trie + 1) * DEPTH], signatures[own], shortest, least)
                linked = np.flatnonzero(root != np.arange(len(root)))
                first.append(ids[own][linked])
                second.append(ids[own][root[linked]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (first, second)], ["a", "b"])

    return tiles.select("trie", "members").mapInArrow(compare, "a bigint, b bigint").distinct()


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets in ``left`` with all in ``right``."""
    if len(left) * len(right) <= 4:
        return np.array([[len(np.intersect1d(a, b, assume_unique=True)) for b in right] for a in left])
    sets = [*left, *right]
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = count > 1
    column, owner = (np.cumsum(often) - 1)[place[often[place]]], owner[often[place]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total = np.zeros((len(left), len(right)), dtype=np.float64)
    for start in range(0, int(often.sum()), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        block = np.zeros((len(sets), 4096), dtype=np.float32)
        block[owner[a:b], column[a:b] - start] = 1
        total += block[:len(left)] @ block[len(left):].T
    return total


def comparable_tiles(texts: DataFrame, similarity: float) -> DataFrame:
    """``texts`` (candidate, class, n_ngrams and others), once for every pair of tiles that
    it takes part in: ``pair`` names the tiles, and ``second`` tells which one it is in.

    The texts of a candidate group are cut into tiles by the size of their sets first, since
    a set can only be similar to one of about its size. So tiles meet those of the same
    class of sizes and of the next, no others.
    """
    # A little over the step that similar sets can differ by, so that rounding loses none.
    step = -log(similarity) * (1 + 1e-9) or 1e-9
    sized = written(texts.withColumn("size", F.floor(F.log("n_ngrams") / step).cast("int")), "candidate_texts")
    weight = F.greatest("n_ngrams", F.lit(TILE_NGRAMS // TILE_TEXTS))
    by_size = Window.partitionBy("candidate").orderBy("size")
    beside = lambda at, d: F.when(at("size", 1).over(by_size) == F.col("size") + d, at("parts", 1).over(by_size)).otherwise(0)
    sizes = sized.groupBy("candidate", "size").agg(F.count("*").alias("n"), F.ceil(F.sum(weight) / TILE_NGRAMS).cast("int").alias("parts"))
    sizes = sizes.withColumns({"above": beside(F.lead, 1), "below": beside(F.lag, -1)})
    placed = sized.join(sizes, ["candidate", "size"]).withColumn("part", F.pmod(F.xxhash64("class"), F.col("parts")).cast("int"))

    def pairs(parts: Column, *tiles: Callable[[Column], Column]) -> Column:
        named = lambda other: F.struct(*[tile(other).alias(c) for c, tile in zip(("size", "part", "size_2", "part_2"), tiles)])
        return F.when(parts > 0, F.transform(F.sequence(F.lit(0), parts - 1), named)).otherwise(F.array())

    own, part = F.col("size"), F.col("part")
    met = F.concat(
        pairs(F.when(F.col("n") > 1, F.col("parts")).otherwise(0), lambda o: own, lambda o: F.least(part, o), lambda o: own, lambda o: F.greatest(part, o)),
        pairs(F.col("above"), lambda o: own, lambda o: part, lambda o: own + 1, lambda o: o),
        pairs(F.col("below"), lambda o: own - 1, lambda o: o, lambda o: own, lambda o: part))
    return placed.select(*texts.columns, F.array_distinct(met).alias("pairs"), "size", "part")


def verified_links(texts: DataFrame, similarity: float) -> DataFrame:
    """Exact comparison of all texts in a candidate group: rows (class, n_linked, root)
    for classes with a similar one, where n_linked counts documents of other classes.

    ``texts`` has candidate, class, copies, ngrams and what ``comparable_tiles`` adds; a
    class may repeat in it.
    """
    met = texts.select("candidate", F.explode("pairs").alias("pair"), "class", "copies", "ngrams", "size", "part")
    second = (F.col("pair.size") != F.col("size")) | (F.col("pair.part") != F.col("part"))
    tiles = met.groupBy("candidate", "pair").agg(F.collect_list(F.struct("class", "copies", "ngrams", second.alias("second"))).alias("members"))
    within = (F.col("pair.size") == F.col("pair.size_2")) & (F.col("pair.part") == F.col("pair.part_2"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in range(3)]
            for k, one_tile in enumerate(batch["within"].to_pylist()):
                items = batch["members"][k].values
                ids, first = np.unique(items.field("class").to_numpy(), return_index=True)
                copies = items.field("copies").to_numpy()[first]
                other = items.field("second").to_numpy(zero_copy_only=False)[first]
                ngrams = items.field("ngrams")
                sets = [ngrams[int(i)].values.to_numpy() for i in first]
                sizes = np.array([len(s) for s in sets])
                left, right = (np.arange(len(ids)),) * 2 if one_tile else (np.flatnonzero(~other), np.flatnonzero(other))
                if not len(left) or not len(right):
                    continue
                common = common_counts([sets[i] for i in left], [sets[j] for j in right])
                i, j = np.nonzero(common >= similarity * (sizes[left][:, None] + sizes[right] - common) - 1e-9)
                i, j = left[i], right[j]
                if one_tile:
                    i, j = i[i < j], j[i < j]
                linked = (np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))).astype(np.int64)
                root = ids[local_components(len(ids), i, j)]
                for column, values in zip(out, (ids, linked, root)):
                    column.append(values[linked > 0])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], ["class", "n_linked", "root"])

    return tiles.select(within.alias("within"), "members").mapInArrow(compare, "class bigint, n_linked bigint, root bigint")


def _ngram_sets(texts: DataFrame) -> DataFrame:
    """``texts`` with their n-gram sets in place of the text. A row whose text is of another
    class, but shares id and hash, is dropped."""
    schema = StructType([f for f in texts.schema if f.name != "text"]).add("ngrams", ArrayType(LongType()))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch["text"].to_pylist()):
                ngrams = ngrams_of(texts)
                own = batch.slice(first, len(texts))
                right = [_class_of(s) == c for s, c in zip(ngrams, own["class"].to_pylist())]
                kept = own.filter(pa.array(right, pa.bool_())).drop_columns(["text"])
                sets = pa.array([s.view(np.int64) for s, ok in zip(ngrams, right) if ok], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*kept.columns, sets], names=schema.names)

    return texts.mapInArrow(collect, schema)


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, class_id and n_links.

    n_links counts the other documents whose n-gram set has a Jaccard similarity of at
    least ``similarity`` with this one's, copies included. class_id is the smallest
    doc_id that a document is connected to by such links, or its own. Texts that are
    null or have no words link with nothing. Rows that repeat a doc_id count as
    documents of their own.
    """
    signed = written(text_signatures(docs), "text_signatures")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"))
    classes = written(signed.where(F.col("class").isNotNull()).groupBy("class").agg(
        F.count("*").alias("copies"), first.alias("first"), F.first("n_ngrams").alias("n_ngrams"),
        F.first("signature").alias("signature")).withColumn("first_id", F.col("first.doc_id")), "text_classes")
    candidates = connected_components(candidate_links(classes, similarity))
    wanted = comparable_tiles(classes.join(candidates, classes["class"] == candidates["item"]).select(
        "class", "copies", "first", "n_ngrams", F.col("component").alias("candidate")), similarity)
    # Many rows may have no id, so the text's hash is part of the key. The tables are joined
    # alike at every size; a broadcast would only suit few candidates.
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(
        wanted.hint("merge"), F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.xxhash64("text") == F.col("first.text_hash")))
    texts = texts.select("candidate", "class", "copies", "pairs", "size", "part", "text")
    links = written(verified_links(_ngram_sets(texts), similarity), "text_links")
    linked = links.groupBy("class").agg(F.sum("n_linked").alias("n_linked"))
    groups = connected_components(links.select(F.col("class").alias("a"), F.col("root").alias("b")))
    named = (classes.select("class", "copies", "first_id").join(linked, "class", "left")
             .join(groups.withColumnRenamed("item", "class"), "class", "left")
             .withColumn("component", F.coalesce("component", "class")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("class_id"))
    named = named.join(smallest, "component").select(
        "class", "class_id", (F.col("copies") - 1 + F.coalesce("n_linked", F.lit(0))).alias("n_links"))
    return signed.select("doc_id", "class").join(named, "class", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def documents_with_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of all documents."""
    return near_duplicate_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
