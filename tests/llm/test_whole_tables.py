"""The functions that run a corpus operator over a folder of tables, row by row against plain Python."""

import base64
import hashlib
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from clickmart.llm.byte_pairs import encoded_documents
from clickmart.llm.embeddings import linked_embeddings
from clickmart.llm.languages import predicted_languages
from clickmart.llm.line_dedup import documents_without_common_lines
from clickmart.llm.packing import packed_sequences
from clickmart.llm.token_files import corpus_token_files

VOCABULARIES = Path(os.environ["TOKENIZER_DIR"])
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLANK = " \t\n\v\f\r"


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture
def texts(spark, folder):
    """Texts by doc_id, a null one as empty."""
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect()}


def little_endian(ids):
    return np.array(ids, "<u4").tobytes()


def encoded(texts, vocabulary, end):
    tokenizer = Tokenizer.from_file(str(VOCABULARIES / vocabulary))
    tokenizer.encode_special_tokens = True
    return {i: [*e.ids, end] for i, e in zip(texts, tokenizer.encode_batch(list(texts.values()), add_special_tokens=False))}


def test_token_files(spark, folder, texts):
    start, expected = 0, []
    for i, ids in encoded(texts, "byte_bpe_50k.json", 2).items():
        expected.append((i, start, len(ids), zlib.crc32(little_endian(ids))))
        start += len(ids)
    found = corpus_token_files(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert sorted(map(tuple, found)) == expected


def test_packed_sequences(spark, folder, texts):
    expected = set()
    for i, ids in encoded(texts, "word_bpe_49k.json", 0).items():
        for piece, start in enumerate(range(0, len(ids), 2048)):
            own = ids[start:start + 2048]
            expected.add((i, piece, start, len(own), zlib.crc32(little_endian(own))))
    found = packed_sequences(spark, folder).collect()
    assert len(found) == len(expected)
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found} == expected
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 2048
    fewest = -(-sum(r.length for r in found) // 2048)
    assert len(sequences) <= 1.02 * fewest + 1


def test_byte_pairs(spark, folder, texts):
    lines = (VOCABULARIES / "byte_bpe_50k.tiktoken").read_bytes().splitlines()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    expected = []
    for i, text in texts.items():
        ids = encoding.encode_ordinary(text)
        expected.append((i, len(ids), hashlib.sha256(little_endian(ids)).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))
    found = encoded_documents(spark, folder).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256").collect()
    assert sorted(map(tuple, found)) == expected


def test_common_lines(spark, folder, texts):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(BLANK))
    seen = Counter(k for text in texts.values() for k in {key(line) for line in text.split("\n")})
    expected = []
    for i, text in texts.items():
        lines = text.split("\n")
        kept = [line for line in lines if not key(line) or seen[key(line)] < 10]
        expected.append((i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    found = documents_without_common_lines(spark, folder).select("doc_id", "n_lines", "n_dropped", "kept_sha256").collect()
    assert sorted(map(tuple, found)) == expected
    assert any(n for _, _, n, _ in expected)


def test_linked_embeddings(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").orderBy("vec_id").collect()
    usable = lambda r: r.label is not None and r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)
    unit = {r.vec_id: np.array(r.embedding, float) / np.linalg.norm(np.array(r.embedding, float)) for r in rows if usable(r)}
    label = {r.vec_id: r.label for r in rows}
    links = {i: [j for j in unit if i != j and i in unit and label[i] == label[j] and unit[i] @ unit[j] >= 0.93] for i in label}
    component = {}
    for i in label:
        todo = [i]
        while todo:
            at = todo.pop()
            if at not in component:
                component[at] = i
                todo += links[at]
    found = linked_embeddings(spark, folder).select("vec_id", "n_links", "component_id", "kept").collect()
    assert sorted(map(tuple, found)) == [(i, len(links[i]), component[i], component[i] == i) for i in label]


def test_predicted_languages(spark, folder, texts):
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = predicted_languages(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == list(texts)
    right = []
    for r in found:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1
        has_letter = any(c.isalpha() for c in texts[r.doc_id])
        assert (r.lang_pred == "und") != has_letter
        if r.held_out and has_letter and known[r.doc_id]:
            right.append(r.lang_pred == known[r.doc_id])
    assert np.mean(right) >= 0.95
