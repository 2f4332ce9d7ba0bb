"""Byte-level BPE, encoding and decoding, from a file of ranked tokens.

Pieces of text that are tokens themselves are found by a minimal perfect hash
over the vocabulary. Other pieces start as single bytes in a linked list, and a
heap yields the neighbours to merge, lowest rank first.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clickmart.llm.tokens import BYTE_PIECES, PLAIN, PieceIds, chunks, spread

# \s is spelled out as Unicode's white space, since libraries differ on control characters.
SPACE = r"\t-\r\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
PIECES = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
          rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

KEYS_PER_BUCKET = 2
MAX_PIECES = 300_000  # pieces remembered by one Python worker; decoding runs beside it in another
DECODED_ROWS = 500  # rows decoded at a time
MASK = (1 << 64) - 1


class PerfectHash:
    """Maps each of n distinct keys to a place of its own in a table of n places.

    Keys fall into buckets. Each bucket stores a seed that sends its keys to free
    places; a bucket with a single key stores the place itself, as -place - 1.
    """

    def __init__(self, keys: list[bytes]):
        self.size, self.buckets = len(keys), max(1, len(keys) // KEYS_PER_BUCKET)
        members: list[list[int]] = [[] for _ in range(self.buckets)]
        hashes = [xxh3_64_intdigest(key) for key in keys]
        for k, h in enumerate(hashes):
            members[h % self.buckets].append(k)
        self.seeds = [0] * self.buckets
        self.keys: list[bytes | None] = [None] * self.size
        self.values = [0] * self.size
        for bucket in sorted(range(self.buckets), key=lambda b: -len(members[b])):
            inside = members[bucket]
            if len(inside) < 2:
                break
            seed = 1
            while len(places := {self._place(hashes[k], seed) for k in inside}) < len(inside) \
                    or any(self.keys[p] is not None for p in places):
                seed += 1
            self.seeds[bucket] = seed
            for k in inside:
                self._put(self._place(hashes[k], seed), keys[k], k)
        free = (p for p in range(self.size) if self.keys[p] is None)
        for bucket, inside in enumerate(members):
            if len(inside) == 1:
                place = next(free)
                self.seeds[bucket] = -place - 1
                self._put(place, keys[inside[0]], inside[0])

    def _put(self, place: int, key: bytes, value: int) -> None:
        self.keys[place], self.values[place] = key, value

    def _place(self, h: int, seed: int) -> int:
        mixed = (h ^ seed * 0x9E3779B97F4A7C15) * 0xBF58476D1CE4E5B9 & MASK
        return (mixed >> 32) % self.size

    def find(self, key: bytes) -> int | None:
        """The position of ``key`` among the keys given at first, or None."""
        h = xxh3_64_intdigest(key)
        seed = self.seeds[h % self.buckets]
        place = -seed - 1 if seed < 0 else self._place(h, seed)
        return self.values[place] if self.keys[place] == key else None


class BytePairs:
    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
        self.tokens = [token for _, token in ranked]
        self.numbers = [number for number, _ in ranked]
        self.whole = PerfectHash(self.tokens)
        self.ranks = dict(zip(self.tokens, self.numbers))
        self.any_pieces, self.plain_pieces = regex.compile(PIECES), re.compile(BYTE_PIECES)
        self.pieces = PieceIds(self.encode_piece, MAX_PIECES)
        sizes = np.zeros(self.numbers[-1] + 1, dtype=np.int64)
        sizes[self.numbers] = [len(t) for t in self.tokens]
        self.sizes, self.starts = sizes, np.cumsum(sizes) - sizes
        self.bytes = np.frombuffer(b"".join(self.tokens), np.uint8)

    def encode_piece(self, piece: str) -> list[int]:
        raw = piece.encode("utf-8")
        found = self.whole.find(raw)
        return self.merge(raw) if found is None else [self.numbers[found]]

    def merge(self, raw: bytes) -> list[int]:
        """Merge neighbours by rank, leftmost first among equals, until none is a token."""
        ranks, n = self.ranks, len(raw)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))  # begin of the next part, and of the last one
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(raw[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, end = heappop(heap)
            middle = after[i]
            if not middle or middle >= end or after[middle] != end:
                continue  # one of the two parts has changed since
            after[i], after[middle] = end, 0
            if end < n:
                before[end] = i
                if (rank := ranks.get(raw[i:after[end]])) is not None:
                    heappush(heap, (rank, i, after[end]))
            if (last := before[i]) >= 0 and (rank := ranks.get(raw[last:end])) is not None:
                heappush(heap, (rank, last, end))
        out, i = [], 0
        while i < n:
            out.append(ranks[raw[i:after[i]]])
            i = after[i]
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        found = [(self.plain_pieces if PLAIN.fullmatch(text) else self.any_pieces).findall(text) for text in texts]
        ids, sizes = self.pieces.of([piece for own in found for piece in own])
        before = np.concatenate([[0], np.cumsum(sizes)])
        return np.split(ids, before[np.cumsum([len(own) for own in found])][:-1])

    def decode(self, ids: np.ndarray) -> bytes:
        return self.bytes[spread(self.starts[ids], self.sizes[ids])].tobytes()


@functools.lru_cache(maxsize=4)
def byte_pairs(path: str) -> BytePairs:
    """The encoder of this Python worker; it is built once and keeps pieces it has met."""
    return BytePairs(path)


def rank_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_texts(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``docs`` with column ``ids`` added or replaced: the ids of column ``text`` as
    little-endian 32-bit integers (binary). A null or empty text has no ids."""
    ranks = path or rank_file()
    others = docs.drop("ids")
    schema = others.withColumn("ids", F.lit(b"")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pairs(ranks)
        for batch in batches:
            for first, texts in chunks(batch["text"].to_pylist()):
                ids = pa.array([own.astype("<u4").tobytes() for own in encoder.encode(texts)], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.slice(first, len(texts)).columns, ids], names=schema.names)

    return others.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``encoded`` with column ``decoded`` added or replaced: the bytes that ``ids``
    stand for. Null ids decode to no bytes; an unknown id fails."""
    ranks = path or rank_file()
    others = encoded.drop("decoded")
    schema = others.withColumn("decoded", F.lit(b"")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pairs(ranks)
        for batch in (whole.slice(k, DECODED_ROWS) for whole in batches for k in range(0, whole.num_rows, DECODED_ROWS)):
            texts = [encoder.decode(np.frombuffer(ids or b"", "<u4")) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=schema.names)

    return others.mapInArrow(decode, schema)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents and decode them again: token counts and both checksums."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return decode_ids(encode_texts(docs).drop("text")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
