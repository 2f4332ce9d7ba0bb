"""A Merkle manifest of a corpus: one digest for all documents, and a proof for each.

Every document is a leaf. The leaves of a source, in order of doc_id, form a tree in
which up to 16 neighbours share a parent; the roots of all sources form a tree of the
same kind above them. A proof holds the digests that stand beside a leaf and beside
each of its ancestors, so anyone with a document, its proof and the root can tell
whether the document is the one that the manifest was made of.

Proofs are gathered by pointer jumping. At first each node knows what stands beside it
and who its parent is. A self-join then gives it the same of its ancestor, which
doubles the distance, until all nodes have reached the root. Leaves stay out of that:
the up to 16 leaves of a parent share its proof, and only add what stands beside them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.storage import parallelism, written

FAN_OUT = 16
LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]

# What stands before and after a node among the children of its parent.
STEPS = "array<struct<before: string, after: string>>"


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a document's columns: ``-`` for each null, else the length in bytes, a
    colon and the value. Pass a column by name to digest another value in its place."""
    values = [changed.get(c, F.col(c)).cast("string") for c in LEAF_COLUMNS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf's digest leads to by its proof."""
    return F.aggregate(steps, leaf, lambda own, s: F.sha2(F.concat(s["before"], own, s["after"]), 256))


def proof_digest(steps: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf's neighbours up, left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with nth, their place in their group from 0, and total, its size.

    Rows are sorted over all tasks by group and ``order`` and stored, so a group of any
    size spans tasks. Each task's part of a group then only needs the sizes of the parts before it.
    """
    placed = written(rows.repartitionByRange(parallelism(rows), group, *order).sortWithinPartitions(group, *order).withColumn(
        "place", F.monotonically_increasing_id()), "sorted_leaves").withColumn("part", F.shiftright("place", 33))
    parts = Window.partitionBy(group)
    before = F.coalesce(F.sum("n").over(parts.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = placed.groupBy("part", group).agg(F.min("place").alias("first"), F.count("*").alias("n")).select(
        "part", group, "first", before.alias("earlier"), F.sum("n").over(parts).alias("total"))
    return placed.join(sizes, ["part", group]).withColumn("nth", F.col("place") - F.col("first") + F.col("earlier")).drop(
        "part", "place", "first", "earlier")


def _parents(nodes: DataFrame, *carried: str) -> DataFrame:
    """Rows (tree, nth, total, members) that hold each run of neighbours, in order."""
    runs = nodes.groupBy("tree", F.expr(f"nth div {FAN_OUT}").alias("run"), "total").agg(
        F.sort_array(F.collect_list(F.struct("nth", "digest", *carried))).alias("members"))
    return runs.withColumnRenamed("run", "nth")


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def _beside(members: Column, place: Column) -> Column:
    """What stands before and after the member at ``place`` (from 0)."""
    digests = F.transform(members, lambda m: m["digest"])
    return F.struct(_joined(F.slice(digests, F.lit(1), place)).alias("before"),
                    _joined(F.slice(digests, place + 2, F.lit(FAN_OUT))).alias("after"))


def _name(level: int, nth: Column) -> Column:
    return F.concat_ws("/", F.lit(level).cast("string"), nth.cast("string"), F.col("tree"))


def _tree(nodes: DataFrame, level: int) -> tuple[DataFrame, DataFrame]:
    """Build the levels above ``nodes`` (tree, nth, total, digest, name) of all trees at once.

    Returns edges (name, up, steps), one for each node that has a parent, and the roots
    (tree, digest, name). Every level is stored before the next one is built on it.
    """
    edges = nodes.sparkSession.createDataFrame([], f"name string, up string, steps {STEPS}")
    roots = nodes.where("total = 1")
    while nodes.where("total > 1").limit(1).count():
        level += 1
        runs = written(_parents(nodes.where("total > 1"), "name").withColumn(
            "digest", F.sha2(_joined(F.transform("members", lambda m: m["digest"])), 256)).withColumn(
            "name", _name(level, F.col("nth"))), "tree_level")
        children = runs.select(F.col("name").alias("up"), "members", F.posexplode("members").alias("place", "child"))
        edges = edges.unionByName(children.select(
            "child.name", "up", F.array(_beside(F.col("members"), F.col("place"))).alias("steps")))
        nodes = runs.select("tree", "nth", F.ceil(F.col("total") / FAN_OUT).alias("total"), "digest", "name")
        roots = roots.unionByName(nodes.where("total = 1"))
    return edges, roots.select("tree", "digest", "name")


def paths_to_root(edges: DataFrame, root: str) -> DataFrame:
    """For each node below ``root``, its steps to it, by pointer jumping; subroot is the
    digest of the first node on the way that has one.

    ``edges`` has name, up, steps and subroot. The distance doubles each time, so a tree
    over a billion leaves takes four rounds. Nodes that have arrived are not joined again.
    """
    paths = written(edges, "tree_paths")
    while paths.where(F.col("up") != root).limit(1).count():
        upper = paths.select(F.col("name").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"),
                             F.col("subroot").alias("upper_subroot"))
        jumped = paths.where(F.col("up") != root).join(upper, "up").select(
            "name", F.col("next").alias("up"), F.concat("steps", "more").alias("steps"),
            F.coalesce("subroot", "upper_subroot").alias("subroot"))
        paths = written(paths.where(F.col("up") == root).unionByName(jumped), "tree_paths")
    return paths


def merkle_manifest(docs: DataFrame, claimed: Column | None = None) -> DataFrame:
    """Rows (doc_id, leaf, subroot, root, steps, claimed): each document's digest, that of
    its source, that of all documents, and its proof as an array of {before, after}.

    ``claimed`` is the digest of a copy that someone holds (see ``leaf_digest``; where null, the
    document's own). It takes no part in the tree; fold it with ``steps`` to verify the copy.

    Sources are ordered bytewise with null first, documents by doc_id with null first.
    Repeated rows are leaves of their own, and rows that share an id are ordered by their
    digests. A null text differs from an empty one. Other columns are passed over. No
    documents give no rows.
    """
    # A letter in front keeps null apart from the empty name, and first in order.
    tree = F.coalesce(F.concat(F.lit("s"), "source"), F.lit("n"))
    digests = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), tree.alias("tree"), leaf_digest().alias("digest"),
                          (F.lit(None).cast("string") if claimed is None else claimed).alias("claimed"))
    leaves = numbered(digests, "tree", ["doc_id", "digest"])
    runs = written(_parents(leaves, "doc_id", "claimed").withColumn(
        "digest", F.when(F.col("total") == 1, F.col("members")[0]["digest"]).otherwise(
            F.sha2(_joined(F.transform("members", lambda m: m["digest"])), 256))).withColumn(
        "name", _name(1, F.col("nth"))), "leaf_runs")

    nodes = runs.select("tree", "nth", F.ceil(F.col("total") / FAN_OUT).alias("total"), "digest", "name")
    lower, subroots = _tree(nodes, 1)
    ranked = numbered(subroots.select(F.lit("all").alias("forest"), F.col("tree").alias("source"), "digest", "name"), "forest", ["source"])
    tops = written(ranked.withColumnRenamed("forest", "tree").select("tree", "nth", "total", "digest", "name"), "subroots")
    upper, roots = _tree(tops, 1000)  # names apart from those of the sources' levels
    root = roots.first()
    if root is None:
        return runs.select(F.lit(0).cast("bigint").alias("doc_id"), *[F.lit("").alias(c) for c in ("leaf", "subroot", "root")],
                           F.array().cast(STEPS).alias("steps"), F.lit("").alias("claimed"))

    known = tops.select("name", F.col("digest").alias("subroot"))
    paths = paths_to_root(lower.unionByName(upper).join(known, "name", "left"), root.name)

    joined = runs.join(paths.select("name", "steps", "subroot"), "name", "left")
    members = joined.select("members", "total", "steps", "subroot", F.posexplode("members").alias("place", "own"))
    # A source's only document is its subroot: no run to hash, so no step.
    first = F.when(F.col("total") == 1, F.array().cast(STEPS)).otherwise(F.array(_beside(F.col("members"), F.col("place"))))
    return members.select(
        "own.doc_id", F.col("own.digest").alias("leaf"), F.coalesce("subroot", F.lit(root.digest)).alias("subroot"),
        F.lit(root.digest).alias("root"), F.concat(first, F.coalesce("steps", F.array().cast(STEPS))).alias("steps"),
        F.coalesce("own.claimed", "own.digest").alias("claimed"))


def verified_documents(docs: DataFrame, claimed: Column | None = None) -> DataFrame:
    """The manifest with digests of the proofs, and whether each claimed copy leads to the root."""
    own = merkle_manifest(docs, claimed).withColumn("folded_root", folded(F.col("claimed"), F.col("steps")))
    return own.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("steps")).alias("proof_sha256"),
                      "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
