"""Token files: the ids of a whole corpus, entropy-coded, in document order.

A token file set is a Parquet table with one row per segment of about a million
ids. A segment holds whole documents and a frequency table; its ids are coded as
independent blocks (see ``rans``), for each of which a checkpoint keeps the place
in the payload, the number of ids and a checksum. Any segment, or any block of
it, can thus be decoded alone, on any store that Spark reads.

Documents are ordered by an integer id. Null ids come first and equal ids stay
next to each other. A null or empty text gives only the end id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickmart.llm import rans
from clickmart.llm.storage import parallelism, range_bounds, range_bucket
from clickmart.llm.tokens import TokenizerFile, byte_bpe, chunks, text_encoder
from clickmart.session import new_output_dir

SEGMENT = 16 * rans.BLOCK  # ids after which a segment ends with its current document

SEGMENT_SCHEMA = (
    "shard int, segment int, first bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>,"
    "table_ids binary, table_shares binary,"
    "checkpoints array<struct<at: bigint, n_tokens: int, crc32: bigint>>, payload binary")


def encode_documents(docs: DataFrame, tokenizer: TokenizerFile, end_id: int, width: str) -> DataFrame:
    """Rows (shard, doc_id, ids) with ids as little-endian integers of numpy type ``width``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for start, texts in chunks(batch["text"].to_pylist()):
                ids, counts = encoder.encode(texts)
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, end_id).astype(width)
                edges = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
                rows = [ids[a:b].tobytes() for a, b in zip(edges, edges[1:])]
                kept = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [kept["shard"], kept["doc_id"], pa.array(rows, pa.binary())], ["shard", "doc_id", "ids"])

    return docs.mapInArrow(encode, "shard int, doc_id bigint, ids binary")


def _segment(shard: int, number: int, first: int, doc_ids: list, parts: list[np.ndarray]) -> dict:
    tokens = np.concatenate(parts)
    table = rans.Table.of(tokens)
    blocks = rans.encode(tokens, table)
    starts = np.cumsum([0, *map(len, blocks)])
    return {
        "shard": shard, "segment": number, "first": first, "n_tokens": len(tokens),
        "doc_ids": doc_ids, "doc_tokens": [len(p) for p in parts],
        "table_ids": table.ids.tobytes(), "table_shares": table.shares.tobytes(),
        "checkpoints": [{"at": int(at), "n_tokens": min(rans.BLOCK, len(tokens) - k * rans.BLOCK), "crc32": zlib.crc32(b)}
                        for k, (at, b) in enumerate(zip(starts, blocks))],
        "payload": b"".join(blocks)}


def write_token_files(docs: DataFrame, path: str, tokenizer: TokenizerFile | None = None, end_id: int = 2) -> str:
    """Encode column text of ``docs`` and write the ids at ``path`` in doc_id order.

    Texts are encoded where they are read; only ids are shuffled.
    """
    bounds = range_bounds(docs, "doc_id", parallelism(docs))
    placed = docs.select(range_bucket(F.col("doc_id"), bounds).alias("shard"), F.col("doc_id").cast("bigint"), "text")
    tokenizer = tokenizer or byte_bpe()
    # Two bytes hold the ids of small vocabularies, which halves what is shuffled.
    largest = max(Tokenizer.from_file(tokenizer.path).get_vocab_size(), end_id + 1)
    width = "<u2" if largest <= 1 << 16 else "<u4"
    ids = encode_documents(placed, tokenizer, end_id, width)
    ordered = ids.repartitionById(len(bounds) + 1, "shard").sortWithinPartitions("shard", "doc_id", "ids")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = _arrow_schema()
        shard, number, first, size, doc_ids, parts = None, 0, 0, 0, [], []
        for batch in batches:
            for own, doc_id, ids in zip(*(batch[c].to_pylist() for c in ("shard", "doc_id", "ids"))):
                if parts and (own != shard or size >= SEGMENT):
                    yield pa.RecordBatch.from_pylist([_segment(shard, number, first, doc_ids, parts)], schema)
                    number, first, size, doc_ids, parts = number + 1, first + size, 0, [], []
                if own != shard:
                    shard, number, first = own, 0, 0
                doc_ids.append(doc_id)
                parts.append(np.frombuffer(ids, width))
                size += len(parts[-1])
        if parts:
            yield pa.RecordBatch.from_pylist([_segment(shard, number, first, doc_ids, parts)], schema)

    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.option("compression", "none").parquet(path)
    return path


def _arrow_schema() -> pa.Schema:
    checkpoint = pa.struct([("at", pa.int64()), ("n_tokens", pa.int32()), ("crc32", pa.int64())])
    return pa.schema([
        ("shard", pa.int32()), ("segment", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("table_ids", pa.binary()),
        ("table_shares", pa.binary()), ("checkpoints", pa.list_(checkpoint)), ("payload", pa.binary())])


def decode_segment(row: dict) -> np.ndarray:
    """All ids of one segment row; fails if a block does not match its checksum."""
    table = rans.Table(np.frombuffer(row["table_ids"], "<u4"), np.frombuffer(row["table_shares"], "<u4"))
    starts = [c["at"] for c in row["checkpoints"]]
    blocks = [row["payload"][a:b] for a, b in zip(starts, [*starts[1:], len(row["payload"])])]
    for block, checkpoint in zip(blocks, row["checkpoints"]):
        if zlib.crc32(block) != checkpoint["crc32"]:
            raise ValueError(f"damaged block in shard {row['shard']}, segment {row['segment']}")
    return rans.decode(blocks, [c["n_tokens"] for c in row["checkpoints"]], table)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids before it in the corpus), n_tokens
    and ids (binary, little-endian 32-bit)."""
    stored = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row per shard reaches the driver, however many documents there are.
    totals = {r.shard: r.n for r in stored.groupBy("shard").agg(F.sum("n_tokens").alias("n")).collect()}
    before, offset = {}, 0
    for shard in sorted(totals):
        before[shard], offset = offset, offset + totals[shard]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = decode_segment(row)
                sizes = np.array(row["doc_tokens"], dtype=np.int64)
                ends = np.cumsum(sizes)
                starts = before[row["shard"]] + row["first"] + ends - sizes
                parts = [ids[e - n:e].tobytes() for e, n in zip(ends, sizes)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(sizes), pa.array(parts, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return stored.mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def corpus_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and return each document's place, length
    and checksum as read back from them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    path = write_token_files(docs, new_output_dir(spark, "token_files"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
