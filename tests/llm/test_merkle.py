"""The Merkle manifest against a plain recursive version, and proofs of changed copies."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from clickmart.llm.merkle import folded, leaf_digest, merkle_manifest, verified_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, name string, total int, up string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The root over ``nodes``, and the siblings of each one, level by level."""
    siblings, under = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 16, len(nodes))) for k in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for leaf in under[k]:
                    siblings[leaf] += [nodes[j] for j in run if j != k]
        under = [sum((under[k] for k in run), []) for run in runs]
        nodes = [digest(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], siblings


def brute_force(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r[0] is not None, r[0] or 0, leaf_of(r[:5])) for r in rows if r[1] == source)
        trees.append((own, *tree([leaf for *_, leaf in own])))
    root, above = tree([subroot for _, subroot, _ in trees])
    return sorted(((i if known else None), leaf, subroot, root, digest(*beside, *upper))
                  for (own, subroot, siblings), upper in zip(trees, above)
                  for (known, i, leaf), beside in zip(own, siblings)), root


@pytest.mark.parametrize("sizes", [[1], [2], [16], [17], [1, 1], [300, 1, 16, 5], [290] + [2] * 20])
def test_manifest_matches_brute_force(spark, sizes):
    rng = random.Random(sum(sizes))
    rows = []
    for source, size in zip([None, "", "ä", "b", *map(str, range(30))], sizes):
        rows += [(rng.randrange(10**6), source, rng.choice([None, "en"]), rng.choice([None, 5]),
                  rng.choice([None, "", "Ünï\nx", "text " * 50]), "n", 1, "u") for _ in range(size)]
    rng.shuffle(rows)
    expected, root = brute_force(rows)
    out = verified_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r)[:5] for r in out) == expected
    assert all(r.folded_root == root and r.verified for r in out)


def test_changed_copies_are_found(spark):
    rows = [(k, f"s{k % 3}", "en", 4, f"Text {k}", "n", 1, "u") for k in range(200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = F.when(F.col("doc_id") % 7 == 0, leaf_digest(text=F.lower("text")))
    assert {r.doc_id for r in verified_documents(docs, changed).where("not verified").collect()} == set(range(0, 200, 7))
    manifest = merkle_manifest(docs)
    assert manifest.where(folded(F.col("leaf"), F.col("steps")) != F.col("root")).count() == 0


def test_odd_documents(spark):
    twice = [(None, None, None, None, None, None, None, None)] * 3 + [(1, "a", "en", 1, "x", "n", 1, "u")] * 2
    out = verified_documents(spark.createDataFrame(twice, SCHEMA)).collect()
    assert len(out) == 5 and all(r.verified for r in out) and len({r.leaf for r in out}) == 2
    assert verified_documents(spark.createDataFrame([], SCHEMA)).count() == 0
