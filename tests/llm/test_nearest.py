"""Nearest vectors against brute force over all pairs, with odd vectors among them."""

import numpy as np
from pyspark.sql import functions as F

from clickmart.llm import nearest
from clickmart.llm.nearest import nearest_vectors, neighbours_of_every_twentieth


def brute_force(rows, k, is_query):
    """Sorted by inner product in double precision, then by id."""
    ids = np.array([i for i, _ in rows])
    values = np.array([v for _, v in rows], dtype=np.float32).astype(float)
    out = {}
    for i, v in zip(ids, values):
        if is_query(i):
            scores = np.einsum("ij,ij->i", np.broadcast_to(v, values.shape), values)
            best = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
            out[int(i)] = [(int(ids[j]), float(scores[j])) for j in best]
    return out


def as_lists(result):
    out = {}
    for r in result.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def same_lists(found, expected):
    assert found.keys() == expected.keys()
    for i, near in expected.items():
        assert [j for j, _ in found[i]] == [j for j, _ in near]
        assert np.allclose([s for _, s in found[i]], [s for _, s in near], rtol=1e-12)


def test_nearest_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SMALL_TILE", 60)
    monkeypatch.setattr(nearest, "QUERY_TILE", 20)
    rng = np.random.default_rng(5)
    values = rng.normal(size=(400, 12)) * rng.choice([0.01, 1, 30], size=(400, 1))
    values[50:170] = values[3]  # many copies: ties go to the smaller id
    rows = [(k, v.tolist()) for k, v in enumerate(values)]
    odd = [(1000, None), (1005, [0.0] * 12), (1010, [float("nan")] * 12), (1015, [None] * 12), (None, rows[0][1]),
           (1020, []), (1025, [float("inf")] + [0.0] * 11), (5, rows[5][1]), (1030, [1.0, 2.0])]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows + odd], "vec_id long, embedding array<float>, label int, members string")
    found = as_lists(nearest_vectors(table, F.col("vec_id") % 5 == 0, 7))
    same_lists(found, brute_force(rows, 7, lambda i: i % 5 == 0))


def test_fewer_candidates_than_asked_for(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, [-1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert as_lists(nearest_vectors(table, F.col("vec_id") == 0)) == {0: [(1, 2.0), (2, -1.0)]}
    assert nearest_vectors(table.limit(1), F.col("vec_id") == 0).count() == 0
    assert nearest_vectors(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_every_twentieth_embedding(spark, data_root):
    for folder in ("sf0.001", "odd"):
        rows = spark.read.parquet(str(data_root / folder / "embeddings.parquet")).select("vec_id", "embedding").collect()
        usable = {i: v for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
        found = neighbours_of_every_twentieth(spark, str(data_root / folder))
        assert found.columns == ["query_id", "rank", "vec_id", "score"]
        if len(usable) == len({i for i, _ in rows}):
            same_lists(as_lists(found), brute_force(sorted(usable.items()), 20, lambda i: i % 20 == 0))
