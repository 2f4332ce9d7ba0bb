"""Line removal, near copies, languages, digests and shards on small tables with odd rows."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickmart.llm import digests, near_texts
from clickmart.llm.digests import digest, likeness
from clickmart.llm.embeddings import link_vectors
from clickmart.llm.groups import connected_components
from clickmart.llm.languages import add_language, fit_languages, held_out
from clickmart.llm.line_dedup import drop_common_lines
from clickmart.llm.near_texts import match_depth, near_duplicate_classes
from clickmart.llm.sharding import assign_shards, slot_table


def test_common_lines_go(documents):
    rows = [(i, f"own {i}\n  Home \nHOME\n\nÄ {i % 2}") for i in range(12)]
    rows += [(20, None), (21, ""), (22, "home"), (23, "ä 0"), (None, "home\nx"), (22, "home")]
    out = {(r.doc_id, r.text): (r.n_lines, r.n_dropped) for r in drop_common_lines(documents(rows)).collect()}
    assert out[0, "own 0\n\nÄ 0"] == (5, 2)  # letters beyond A-Z keep their case: no line "ä 0" is common
    assert out[20, ""] == out[21, ""] == (1, 0) and out[22, ""] == (1, 1)
    assert out[23, "ä 0"] == (1, 0) and out[None, "x"] == (2, 1)
    assert drop_common_lines(documents([])).count() == 0
    kept = drop_common_lines(documents(rows), min_documents=100)
    assert kept.agg(F.sum("n_dropped")).first()[0] == 0 and set(documents([]).columns) < set(kept.columns)


@pytest.mark.parametrize("texts, dropped", [(9, False), (10, True)])
def test_copies_of_a_text_count_once(documents, texts, dropped):
    """Every text has five copies that differ in one line, and all share a last line."""
    rows = [(10 * t + copy, "\n".join([*(f"line {k} of text {t}" for k in range(6)), f"copy {copy}", "share this"]))
            for t in range(texts) for copy in range(5)]
    out = drop_common_lines(documents(rows), count_copies=False).collect()
    assert {r.n_dropped for r in out} == {int(dropped)} and all(("share" in r.text) != dropped for r in out)


def ngrams(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_copies_match_brute_force(documents):
    rng = random.Random(2)
    vocabulary = [f"w{k}" for k in range(500)]
    texts = []
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.choice([3, 8, 60, 200]))
        for _ in range(rng.choice([1, 2, 6])):
            own = list(words)
            for _ in range(rng.choice([0, 0, 1, 3])):
                own[rng.randrange(len(own))] = rng.choice(vocabulary)
            texts.append(" ".join(own))
    rng.shuffle(texts)
    sets = [ngrams(t) for t in texts]
    links = {i: {j for j, b in enumerate(sets) if i != j and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)}
    rows = {r.doc_id: r for r in near_duplicate_classes(documents([*enumerate(texts), (900, None), (901, ""), (902, "..")])).collect()}
    for i in links:
        reached, new = {i}, {i}
        while new:
            new = set().union(*(links[j] for j in new)) - reached
            reached |= new
        assert (rows[i].n_links, rows[i].class_id) == (len(links[i]), min(reached))
    assert all((rows[i].n_links, rows[i].class_id) == (0, i) for i in (900, 901, 902))


@pytest.mark.parametrize("similarity", [0.8, 0.6])
def test_links_found_among_crowded_texts(documents, monkeypatch, similarity):
    """Short notices that differ in a few words: many share prefixes, and tiles are small."""
    monkeypatch.setattr(near_texts, "TILE_TEXTS", 60)
    monkeypatch.setattr(near_texts, "TILE_NGRAMS", 60 * 40)
    rng = random.Random(3)
    words = [f"w{k}" for k in range(40)]
    texts = [" ".join(words[:rng.choice([20, 26, 30, 40])] + [f"x{rng.randrange(30)}" for _ in range(rng.choice([0, 1, 3]))])
             for _ in range(500)]
    sets = [ngrams(t) for t in texts]
    expected = [sum(len(a & b) >= similarity * len(a | b) for b in sets) - 1 for a in sets]
    found = {r.doc_id: r.n_links for r in near_duplicate_classes(documents(list(enumerate(texts))), similarity).collect()}
    assert sum(found.values()) >= 0.9995 * sum(expected) and all(found[k] <= n for k, n in enumerate(expected))


def test_copies_of_null_ids_and_no_documents(documents):
    text = "one two three four five six seven"
    rows = near_duplicate_classes(documents([(5, text), (None, text), (7, text.upper()), (5, text)])).collect()
    assert {r.class_id for r in rows} == {5} and {r.n_links for r in rows} == {3}
    assert near_duplicate_classes(documents([])).count() == 0
    assert match_depth(0.8, 0.9995) < match_depth(0.95, 0.9995)


def test_components_of_chains(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 102), (101, 102), (200, 200)]
    random.Random(1).shuffle(links)
    found = {r.item: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {100: 100, 101: 100, 102: 100}


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[k % 12] + rng.normal(scale=0.22, size=16)).tolist() for k in range(150)]
    rows = [(k, v, k % 2) for k, v in enumerate(vectors)]
    rows += [(200, None, 0), (201, [0.0] * 16, 0), (202, [float("nan")] * 16, 0), (203, vectors[0], None),
             (204, [None] * 16, 0), (205, vectors[0][:8], 0), (206, [x * 1e-30 for x in vectors[0]], 0), (207, [], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    out = {r.vec_id: r for r in link_vectors(table).collect()}
    unit = np.array([*vectors, vectors[0]], dtype=np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    ids = [*range(150), 206]
    near = unit @ unit.T >= 0.93
    for a, i in enumerate(ids):
        expected = [j for b, j in enumerate(ids) if near[a, b] and i != j and i % 2 == j % 2]
        assert out[i].n_links == len(expected)
        assert out[i].component_id <= min([i, *expected]) and out[i].kept == (out[i].component_id == i)
        assert all(out[j].component_id == out[i].component_id for j in expected)
    assert all(out[i].n_links == 0 and out[i].kept for i in (200, 201, 202, 203, 204, 205, 207))
    assert link_vectors(table.limit(0)).count() == 0


def test_languages_on_held_out_documents(spark, sf_dir, documents):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    tested = add_language(docs.where(held_out(F.col("doc_id"))).where("lang is not null"), model)
    right, total = tested.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right >= 0.95 * total
    odd = add_language(documents([(1, None), (2, ""), (3, "12 !?"), (4, "the " * 100_000)]), model).collect()
    assert [r.lang_pred == "und" for r in odd] == [True, True, True, False] and all(0 <= r.score <= 1 for r in odd)


def test_no_language_is_learned_from_no_labels(documents):
    model = fit_languages(documents([(1, "text", None), (2, None, "en")]))
    assert add_language(documents([(1, "text")]), model).first().lang_pred == "und"


def made_up_text(seed, words):
    rng = random.Random(seed)
    own = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(30)]
    return " ".join(rng.choices(own, k=words))


def test_every_labelled_language_is_learned(documents):
    docs = documents([(k, made_up_text(k, 60), f"l{k:03}") for k in range(230)])
    assert add_language(docs, fit_languages(docs)).where("lang = lang_pred").count() == 230


def test_languages_are_learned_from_whole_texts(documents):
    header, body = made_up_text(1, 4000), made_up_text(2, 8000)
    model = fit_languages(documents([(1, header, "a"), (2, f"{header} {body}", "b")]))
    assert [r.lang_pred for r in add_language(documents([(1, header), (2, body)]), model).collect()] == ["a", "b"]


def test_digests_tell_edits_from_other_texts(spark, sf_dir):
    texts = [r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").orderBy("doc_id").limit(60).collect()]
    pairs = [(a, a[:len(a) * 5 // 6] + b[:len(a) // 6], b) for a, b in zip(texts, texts[1:])]
    table = spark.createDataFrame([*pairs, (None, "", "x"), ("ab", "ab", None)], "a string, edited string, other string")
    rows = table.select(likeness(digest("a"), digest("edited")), likeness(digest("a"), digest("other")),
                        likeness(digest("a"), digest("a"))).collect()
    closer = sum(r[0] > r[1] for r in rows[:len(pairs)])
    assert closer >= 0.95 * len(pairs)
    assert all(r[2] == 1 and 0 <= r[0] <= 1 and 0 <= r[1] <= 1 for r in rows) and rows[-2][0] == 1


def test_long_texts_count_alike_in_pieces(monkeypatch):
    texts = [random.Random(n).randbytes(n) for n in (0, 1, 2, 3, 49, 50, 51, 1000, 7)]
    whole = digests.counts_of(texts)
    assert whole.sum(axis=1).tolist() == [max(0, len(t) - 2) for t in texts]
    monkeypatch.setattr(digests, "AT_ONCE", 50)
    assert (digests.counts_of(texts) == whole).all()


def test_shards_are_even_and_stable(documents):
    names = [f"s{k}" for k in range(10)]
    before, after = slot_table(names, 10_007), slot_table(names[:-1], 10_007)
    sizes = Counter(before)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 9) < 0.15 * 10_007
    out = assign_shards(documents([(k, f"t{k}") for k in range(500)] + [(7, "x")] + [(None, f"n{k}") for k in range(50)]), names)
    rows = out.collect()
    assert len(rows) == 551 and all(r.shard in names for r in rows)
    assert len({r.shard for r in rows if r.doc_id == 7}) == 1 and len({r.shard for r in rows if r.doc_id is None}) > 3
    with pytest.raises(ValueError):
        slot_table([])
