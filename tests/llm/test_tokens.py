"""Token files, packing, edit-aware counts and byte-level BPE against the public libraries."""

import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickmart.llm import byte_pairs, rans
from clickmart.llm.packing import evolve, fewest_bins, pack, pack_documents, token_pieces
from clickmart.llm.token_counts import EDITS, count_tokens, recount_edited
from clickmart.llm.token_files import read_token_files, write_token_files
from clickmart.llm.tokens import TextEncoder, byte_bpe, word_bpe

TEXTS = [None, "", " ", "Hello  world's <|endoftext|> x\t y\n\n z  ", "ÀÉ İstanbul ΣΑΣ \x85 \xa0x\x1cy 漢字 １ ½",
         "the cat " * 4000, "a" * 3000, "same text", "same text", "don't 12345 !!! été"]


def library(file):
    tokenizer = Tokenizer.from_file(file.path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("file", [byte_bpe(), word_bpe()], ids=["bytes", "words"])
def test_encoder_equals_library(file):
    texts = [t or "" for t in TEXTS]
    ids, counts = TextEncoder(file).encode(texts)
    parts = np.split(ids, np.cumsum(counts)[:-1])
    assert [p.tolist() for p in parts] == [library(file)(t) for t in texts]


@pytest.mark.parametrize("size", [0, 1, rans.LANES, rans.BLOCK, 2 * rans.BLOCK + 77])
@pytest.mark.parametrize("distinct", [1, 3, 50_000])
def test_rans_round_trip(size, distinct):
    rng = np.random.default_rng(size)
    tokens = (rng.pareto(1, size) * 10).astype(np.uint32) % distinct
    table = rans.Table.of(tokens)
    blocks = rans.encode(tokens, table)
    sizes = [min(rans.BLOCK, size - k * rans.BLOCK) for k in range(len(blocks))]
    assert np.array_equal(rans.decode(blocks, sizes, table), tokens)
    if len(blocks) > 1:  # any block decodes alone
        assert np.array_equal(rans.decode(blocks[1:2], sizes[1:2], table), tokens[rans.BLOCK:2 * rans.BLOCK])


def test_token_files_round_trip(spark, documents, tmp_path):
    ids = random.Random(1).sample(range(1000), len(TEXTS))
    path = write_token_files(documents(list(zip(ids, TEXTS))), str(tmp_path / "tokens"))
    read = {r.doc_id: r for r in read_token_files(spark, path).collect()}
    start, encode = 0, library(byte_bpe())
    for doc_id, text in sorted(zip(ids, TEXTS), key=lambda x: x[0]):
        expected = [*encode(text), 2]
        row = read[doc_id]
        assert (row.start, row.n_tokens) == (start, len(expected))
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        start += len(expected)


def test_damaged_token_file_is_refused(spark, documents, tmp_path):
    path = write_token_files(documents([(1, "some text to damage")]), str(tmp_path / "tokens"))
    stored = spark.read.parquet(path)
    damaged = stored.withColumn("payload", F.concat(F.unhex(F.lit("FF")), F.expr("substring(payload, 2)")))
    damaged.write.parquet(str(tmp_path / "damaged"))
    with pytest.raises(Exception, match="damaged block"):
        read_token_files(spark, str(tmp_path / "damaged")).collect()


def test_token_files_of_no_documents(spark, documents, tmp_path):
    path = write_token_files(documents([]), str(tmp_path / "tokens"))
    assert read_token_files(spark, path).count() == 0


def test_packed_pieces_fill_sequences(documents):
    docs = documents([*enumerate(TEXTS)])
    rows = pack_documents(docs).collect()
    encode = library(word_bpe())
    lengths = {}
    for r in rows:
        lengths.setdefault(r.doc_id, {})[r.piece] = r.length
    for doc_id, text in enumerate(TEXTS):
        n, own = len(encode(text)) + 1, lengths[doc_id]
        assert [own[k] for k in sorted(own)] == [2048] * (n // 2048) + [n % 2048] * (n % 2048 > 0)
    check_places(rows, 2048)
    assert token_pieces(docs).where("length * 4 != octet_length(ids)").count() == 0


def test_packed_pieces_hold_their_tokens(documents):
    rows = pack_documents(documents([*enumerate(TEXTS), (0, "another text with the id 0"), (None, "no id")])).collect()
    encode = library(word_bpe())
    found = {}
    for r in sorted(rows, key=lambda r: r.piece):
        if r.doc_id:
            found.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert found == {k: [*encode(text), 0] for k, text in enumerate(TEXTS) if k}
    short = {tuple(np.frombuffer(r.ids, "<u4").tolist()) for r in rows if r.doc_id in (0, None)}
    assert {(*encode("another text with the id 0"), 0), (*encode("no id"), 0)} <= short
    assert all(len(r.ids) == 4 * r.length for r in rows)
    check_places(rows, 2048)


def check_places(rows, capacity):
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_packing_reaches_the_fewest_bins(spark):
    # Each pair of lengths fills one bin of 100, and no other packing is as good.
    lengths = [n for k in range(1, 50) for n in (k, 100 - k)] * 3
    table = spark.createDataFrame([(i, n, 5, 6) for i, n in enumerate(lengths)], "item int, length int, offset int, bins int")
    rows = pack(table, 100).collect()
    assert len(rows) == len(lengths) and {r.bins for r in rows} == {6}
    assert check_places(rows, 100) == 147
    assert pack(table.limit(0), 100).count() == 0


def test_evolution_never_adds_bins():
    rng = random.Random(3)
    lengths = [rng.randint(20, 60) for _ in range(300)]
    first = evolve(lengths, [], 100, seed=0)
    second = evolve(lengths, [first], 100, seed=1)
    assert fewest_bins(np.array(lengths), 100) <= len(second) <= len(first)
    assert sorted(i for b in second for i in b) == list(range(300))


def edited(text, edits):
    text = text or ""
    for start, stop, new in edits or []:
        start = min(max(start, 0), len(text))
        text = text[:start] + new + text[max(stop, start):]
    return text


def test_counts_follow_edits(spark):
    rng = random.Random(5)
    rows, encode = [], library(byte_bpe())
    for i in range(60):
        text = "".join(rng.choice(["word ", "ab", " ", "\n", "1", "'s ", "é", "longer words here "]) for _ in range(rng.choice([0, 3, 900])))
        edits = [(rng.randint(-3, len(text) + 3), rng.randint(0, len(text) + 9), rng.choice(["", " ", "x", "new words " * 40])) for _ in range(4)]
        rows.append((i, text, edits))
    rows += [(100, None, None), (101, None, [(0, 0, "typed")]), (102, "kept", None), (102, "kept too", [(0, 4, "")]), (None, "no id", None)]
    table = spark.createDataFrame(rows, f"doc_id bigint, text string, edits {EDITS}")
    expected = Counter((i, len(encode(text)), edited(text, edits), len(encode(edited(text, edits)))) for i, text, edits in rows)
    found = recount_edited(table).collect()
    assert Counter((r.doc_id, r.n_tokens_before, r.text, r.n_tokens) for r in found) == expected
    assert all((sum(r.leaf_chars), sum(r.leaf_tokens)) == (len(r.text), r.n_tokens) for r in found)
    assert recount_edited(table.limit(0)).count() == 0


def test_stored_counts_encode_only_what_is_edited(spark, documents, tmp_path):
    texts = {k: f"{k} " + "some words of a long text " * 2000 for k in range(4)} | {4: "", 5: None}
    encode, state = library(byte_bpe()), count_tokens(documents([*texts.items()]))
    changes = [[(30_000, 30_005, "other")], [(0, 0, "At first "), (52_000, 60_000, " at last")], [(10, 40_000, "")]]
    for step, edits in enumerate(changes):
        path = str(tmp_path / f"counts{step}")
        state.write.parquet(path)
        stored = spark.read.parquet(path)
        assert {r.doc_id: r.n_tokens for r in stored.collect()} == {k: len(encode(t)) for k, t in texts.items()}
        rows = spark.createDataFrame([(k, edits if k != 3 else None) for k in texts], f"doc_id bigint, edits {EDITS}")
        state = recount_edited(stored.join(rows, "doc_id"))
        texts = {k: edited(t, edits if k != 3 else None) for k, t in texts.items()}
        found = {r.doc_id: r for r in state.collect()}
        assert {k: (r.text, r.n_tokens) for k, r in found.items()} == {k: (t, len(encode(t))) for k, t in texts.items()}
        assert found[3].n_encoded == 0
        assert all(0 < found[k].n_encoded < 1000 for k in range(3))


def test_counts_of_another_text_are_not_used(spark):
    row = (1, "some longer text", None, [4], [1])
    table = spark.createDataFrame([row], f"doc_id bigint, text string, edits {EDITS}, leaf_chars array<int>, leaf_tokens array<int>")
    found = recount_edited(table).first()
    assert (found.n_tokens, found.n_encoded) == (3, 16)


def test_byte_pairs_equal_tiktoken(documents):
    pairs = byte_pairs.BytePairs(byte_pairs.rank_file())
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    expected = tiktoken.Encoding("expected", pat_str=pattern, mergeable_ranks=pairs.ranks, special_tokens={})
    encoded = byte_pairs.decode_ids(byte_pairs.encode_texts(documents([*enumerate(TEXTS)])))
    for r in encoded.collect():
        text = TEXTS[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == expected.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode("utf-8")
    assert byte_pairs.encode_texts(documents([])).count() == 0


def test_perfect_hash_finds_keys_only():
    keys = [str(k).encode() for k in range(3000)]
    table = byte_pairs.PerfectHash(keys)
    assert [table.find(k) for k in keys] == list(range(3000))
    assert table.find(b"x") is None and table.find(b"") is None
