"""Token counts that follow edits without encoding whole texts again.

A document's text is cut into leaves of about a hundred characters, only at spaces
between two words, which no token spans. A segment tree over the leaves keeps
sums of characters and tokens. An edit encodes only the leaves it touches, with
the characters next to it, and updates the sums above them.

The leaves are columns of the counted table, so trees outlive a run: store the result
of ``count_tokens``, and later add a column of edits and give it to ``recount_edited``,
whose result can be stored and edited again in the same way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.tokens import TextEncoder, TokenizerFile, byte_bpe, chunks, text_encoder

LEAF_CHARS = 128
WORD_START = re.compile(r"(?<=\S) (?=\S)")

LEAVES = ["leaf_chars", "leaf_tokens"]
EDITS = "array<struct<start: bigint, stop: bigint, text: string>>"


def leaves_of(text: str) -> list[str]:
    """Cut ``text`` at the first word start after every LEAF_CHARS characters."""
    out, begin = [], 0
    while found := WORD_START.search(text, begin + LEAF_CHARS):
        out.append(text[begin:found.start()])
        begin = found.start()
    return [*out, text[begin:]]


def _filled(chars: list[int], tokens: list[int]) -> tuple[list[int], list[int]]:
    return [n for n in chars if n], [t for n, t in zip(chars, tokens) if n]


class CountTree:
    """Sums over the leaves of one text, as an implicit binary tree: node k has the
    children 2k and 2k+1, and the leaves are the last half of the nodes."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.width = 1 << max(0, len(chars) - 1).bit_length()
        pad = [0] * (self.width - len(chars))
        self.chars = [0] * self.width + list(chars) + pad
        self.tokens = [0] * self.width + list(tokens) + pad
        for k in range(self.width - 1, 0, -1):
            self._add_up(k)

    def _add_up(self, k: int) -> None:
        self.chars[k] = self.chars[2 * k] + self.chars[2 * k + 1]
        self.tokens[k] = self.tokens[2 * k] + self.tokens[2 * k + 1]

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The node of the leaf that holds character ``place``, and where it begins."""
        k, begin = 1, 0
        while k < self.width:
            k *= 2
            if place >= begin + self.chars[k]:
                begin, k = begin + self.chars[k], k + 1
        return k, begin

    def leaves(self) -> tuple[list[int], list[int]]:
        """Characters and tokens of the leaves that hold text."""
        return _filled(self.chars[self.width:], self.tokens[self.width:])

    def set_leaf(self, k: int, chars: int, tokens: int) -> None:
        self.chars[k], self.tokens[k] = chars, tokens
        while k := k // 2:
            self._add_up(k)


def apply_edit(text: str, tree: CountTree, edit: dict, encoder: TextEncoder) -> tuple[str, CountTree, int]:
    """The edited text, its tree, and how many characters were encoded for it."""
    size = len(text)
    start = min(max(edit["start"] or 0, 0), size)
    stop = min(max(edit["stop"] or 0, start), size)
    inserted = edit["text"] or ""
    if not size:
        first, begin, last, end = tree.width, 0, tree.width, 0
    else:
        # Two characters of context: a cut stays valid while its space and both neighbours stay.
        first, begin = tree.leaf_at(max(0, min(start - 2, size - 1)))
        last, last_begin = tree.leaf_at(min(stop + 1, size - 1))
        end = last_begin + tree.chars[last]
    region = text[begin:start] + inserted + text[stop:end]
    parts = leaves_of(region)
    _, counts = encoder.encode(parts)
    if len(parts) <= last - first + 1:
        for k in range(first, last + 1):
            own = k - first
            tree.set_leaf(k, *((len(parts[own]), int(counts[own])) if own < len(parts) else (0, 0)))
    else:
        chars, tokens = tree.chars[tree.width:], tree.tokens[tree.width:]
        at = slice(first - tree.width, last - tree.width + 1)
        chars[at], tokens[at] = [len(p) for p in parts], counts.tolist()
        tree = CountTree(*_filled(chars, tokens))
    return text[:start] + inserted + text[stop:], tree, len(region)


def _fits(text: str, chars: list[int] | None, tokens: list[int] | None) -> bool:
    """Whether stored leaves can belong to ``text``."""
    return None not in (chars, tokens) and len(chars) == len(tokens) and sum(chars) == len(text)


def count_leaves(texts: list[str], chars: list, tokens: list, encoder: TextEncoder) -> list[int]:
    """Fill in the leaves of texts that have none stored, or ones of another length than the
    text. Returns how many characters were encoded for each text."""
    new = {i: leaves_of(text) for i, text in enumerate(texts) if not _fits(text, chars[i], tokens[i])}
    _, counts = encoder.encode([leaf for leaves in new.values() for leaf in leaves])
    end = 0
    for i, leaves in new.items():
        begin, end = end, end + len(leaves)
        chars[i], tokens[i] = [len(leaf) for leaf in leaves], counts[begin:end].tolist()
    return [len(text) if i in new else 0 for i, text in enumerate(texts)]


def count_tokens(docs: DataFrame, tokenizer: TokenizerFile | None = None) -> DataFrame:
    """Count the tokens of every whole text of ``docs``.

    Returns doc_id, text, n_tokens, and the tree's leaves along the text: leaf_chars and
    leaf_tokens. A null text counts as empty. Each row is counted by itself, so ids may
    repeat or be null. Other columns are not kept.
    """
    texts = docs.select("doc_id", "text", F.lit(None).cast(EDITS).alias("edits"))
    return recount_edited(texts, tokenizer).select("doc_id", "text", "n_tokens", "leaf_chars", "leaf_tokens")


def recount_edited(counted: DataFrame, tokenizer: TokenizerFile | None = None) -> DataFrame:
    """Follow the edits in column ``edits`` from the stored counts of each text.

    ``counted`` is a result of this function or of ``count_tokens`` with the same
    tokenizer. Only the edited regions are encoded. A text without leaf_chars and
    leaf_tokens, or whose length differs from theirs, is first counted as a whole.

    Edits are {start, stop, text}: replace the characters from start up to stop, in
    the text that the edits before it left. Positions outside the text are moved to
    its ends. Returns doc_id, the edited text, n_tokens_before, n_tokens, n_encoded
    (all characters that were encoded), leaf_chars and leaf_tokens. A null text counts
    as empty, null edits as none. Each row is followed by itself, so ids may repeat or
    be null. Other columns are not kept.
    """
    file = tokenizer or byte_bpe()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(file)
        for batch in batches:
            for first, texts in chunks(batch["text"].to_pylist()):
                part = batch.slice(first, len(texts))
                chars, tokens = part["leaf_chars"].to_pylist(), part["leaf_tokens"].to_pylist()
                encoded = count_leaves(texts, chars, tokens, encoder)
                before = [sum(own) for own in tokens]
                for i, edits in enumerate(part["edits"].to_pylist()):
                    if not edits:
                        continue
                    tree = CountTree(chars[i], tokens[i])
                    for edit in edits:
                        texts[i], tree, size = apply_edit(texts[i], tree, edit or {"start": 0, "stop": 0, "text": ""}, encoder)
                        encoded[i] += size
                    chars[i], tokens[i] = tree.leaves()
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(texts, pa.string()), pa.array(before, pa.int64()),
                     pa.array([sum(own) for own in tokens], pa.int64()), pa.array(encoded, pa.int64()),
                     pa.array(chars, pa.list_(pa.int32())), pa.array(tokens, pa.list_(pa.int32()))],
                    ["doc_id", "text", "n_tokens_before", "n_tokens", "n_encoded", *LEAVES])

    stored = set(LEAVES) <= set(counted.columns)
    leaves = [(F.col(c) if stored else F.lit(None)).cast("array<int>").alias(c) for c in LEAVES]
    return counted.select(F.col("doc_id").cast("bigint"), "text", F.col("edits").cast(EDITS), *leaves).mapInArrow(
        count, "doc_id bigint, text string, n_tokens_before bigint, n_tokens bigint, n_encoded bigint,"
               "leaf_chars array<int>, leaf_tokens array<int>")
