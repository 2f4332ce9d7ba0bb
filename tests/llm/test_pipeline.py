"""All pipeline stages on a small corpus whose right result is known."""

import random
from collections import Counter

import corpus_pipeline


def test_stages_keep_clean_documents(spark, documents, tmp_path):
    rng = random.Random(6)
    texts = [" ".join(f"word{rng.randrange(900)}" for _ in range(80)) for _ in range(30)]
    rows = [(k, f"{t}\nSubscribe now", "en") for k, t in enumerate(texts)]
    rows += [(50, texts[3].upper() + " end", "en"), (51, "123 456", None), (52, None, "en"), (53, texts[4], None)]
    docs, seen = documents(rows).selectExpr("*", "length(text) as n_chars"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, str(tmp_path)), name)
        seen[name] = docs
    assert {r.doc_id for r in seen["language_id"].collect()} == {*range(30), 50, 53}
    assert seen["line_dedup"].where("text like '%Subscribe%'").count() == 0
    assert {r.doc_id for r in seen["near_duplicates"].collect()} == {*range(30)}
    assert {r.doc_id for r in docs.collect()} == {*range(30)}


def test_text_copied_often_keeps_its_lines_once(spark, documents, tmp_path):
    copied = "\n".join(f"line {k} of a text that many documents repeat" for k in range(6))
    rows = [(k, f"{copied}\nSubscribe now") for k in range(15)]
    rows += [(100 + k, f"text {k} has words {k * k} of its own\nSubscribe now") for k in range(12)]
    docs = documents(rows).selectExpr("*", "length(text) as n_chars")
    kept = corpus_pipeline.written(corpus_pipeline.drop_shared_lines(spark, docs, str(tmp_path)), "lines")
    assert {r.text for r in kept.where("doc_id < 100").collect()} == {copied}
    assert kept.where("text like '%Subscribe%'").count() == 0
    left = corpus_pipeline.keep_one_of_near_copies(spark, kept, str(tmp_path)).collect()
    assert [r.text for r in left if r.doc_id < 100] == [copied] and len(left) == 13


def test_one_of_many_near_copies_keeps_its_whole_text(spark, documents, tmp_path):
    article = [f"sentence {k} of an article that several sites have posted" for k in range(30)]
    rows = [(k, "\n".join([*article, f"posted by site {k}", "Subscribe now"])) for k in range(12)]
    rows += [(100 + k, f"text {k} has words {k * k} of its own\nSubscribe now") for k in range(12)]
    docs = documents(rows).selectExpr("*", "length(text) as n_chars")
    for name, stage in corpus_pipeline.STAGES[1:3]:
        docs = corpus_pipeline.written(stage(spark, docs, str(tmp_path)), name)
    left = {r.doc_id: r.text for r in docs.collect()}
    assert left.keys() == {0, *range(100, 112)} and left[0] == "\n".join([*article, "posted by site 0"])
    assert not any("Subscribe" in text for text in left.values())


def test_stages_take_an_empty_table(spark, documents, tmp_path):
    docs = documents([]).selectExpr("*", "length(text) as n_chars")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0


def test_documents_without_any_label_stay(spark, documents, tmp_path):
    rows = [(1, "a clean text"), (2, "12 !?\nя"), (3, "12 !?"), (4, ""), (5, None)]
    kept = corpus_pipeline.keep_known_languages(spark, documents(rows), str(tmp_path)).collect()
    assert {(r.doc_id, r.lang) for r in kept} == {(1, None), (2, None)}


def test_one_row_of_near_copies_stays_whatever_its_id(spark, documents, tmp_path):
    a, b, c, d = (" ".join(f"{name}{k}" for k in range(60)) for name in "abcd")
    rows = [(None, a), (2, f"{a} end"), (1, a), (2, b), (None, c), (7, d), (7, d), (8, ""), (8, "")]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, documents(rows), str(tmp_path))
    assert kept.columns == documents([]).columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(8, ""), (8, ""), (1, a), (2, b), (None, c), (7, d)])
