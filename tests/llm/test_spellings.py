"""Spelling variants against brute force over all pairs of words."""

import random
import re
from collections import Counter

import pytest

from clickmart.llm.spellings import letter_runs, spelling_variants


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    rest = same + 1
    return a[rest:] == b[rest:] or a[rest:] == b[same:] or a[same:] == b[rest:]


def brute_force(occurrences, min_length=5, min_count=3):
    n = {w: k for w, k in Counter(occurrences).items() if w is not None and len(w) >= min_length and k >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return sorted((w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n)


def rows_of(spark, occurrences):
    table = spark.createDataFrame([(w, 1, "x") for w in occurrences], "word string, n int, near string")
    return sorted(tuple(r) for r in spelling_variants(table).collect())


def test_variants_match_brute_force(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abÿé", k=rng.choice([4, 5, 6, 7]))) for _ in range(120)]
    words += ["".join(rng.choices("ab", k=n)) for n in (31, 32, 33, 34, 70)]
    for w in list(words):
        k = rng.randrange(len(w))
        words += [w[:k] + w[k + 1:], w[:k] + "b" + w[k + 1:], w[:k] + "a" + w[k:]]
    occurrences = [w for w in words for _ in range(rng.choice([1, 2, 3, 7, 20, 90]))] + [None, ""] * 4
    assert rows_of(spark, occurrences) == brute_force(occurrences)


def test_forms_lead_to_a_root(spark):
    counts = {"letter": 40, "leter": 12, "lter": 9, "leters": 4, "lettter": 3, "other": 9, "x" * 5000: 3, "x" * 4999: 8}
    occurrences = [w for w, n in counts.items() for _ in range(n)]
    found = {r[0]: r for r in rows_of(spark, occurrences)}
    assert found["leters"][1:3] == ("leter", "letter") and found["x" * 5000][1] == "x" * 4999
    assert "lter" not in found and found["other"] == ("other", None, "other", 9, 0, None)
    assert rows_of(spark, []) == []


def test_runs_of_letters(spark, documents):
    texts = ["Straße, ÄPFEL-x2y", None, "", "12 яблоко", "don't"]
    found = Counter((r.doc_id, r.word) for r in letter_runs(documents(list(enumerate(texts)))).collect())
    lower = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})
    expected = [(k, w.translate(lower)) for k, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert found == Counter(expected)


def test_forms_must_be_more_frequent(spark):
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([("words",)], "word string"), times=1)
