"""Language identification by prediction by partial matching (PPM).

For each language, a tree of byte contexts of up to two bytes counts which bytes
follow. A byte's probability comes from the longest context that has seen it;
every shorter step costs the escape probability of the context left behind. The
statistics are frozen after training, so the code length of each (context, byte)
is known in advance, and a text's language is the one that would code it in the
fewest bits.

Only what a language has seen is stored: each code length is a sum of what the last
byte costs after no context, and of what longer contexts add to that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickmart.llm.tokens import chunks, spread

TRAINING_DOCUMENTS = 400  # labelled documents read for each language
PAIRS, CONTEXTS = 1 << 24, (1 << 24) + (1 << 16)  # where the keys of other terms than triples start
LETTER = regex.compile(r"\p{L}")
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Terms of code lengths in bits. ``last`` and ``before`` have those of single bytes,
    by byte and language. Term i of the others belongs to the language ``owners[i]``;
    those of ``keys[k]`` are at ``edges[k]`` up to ``edges[k + 1]``."""

    languages: list[str]
    last: np.ndarray
    before: np.ndarray
    keys: np.ndarray
    edges: np.ndarray
    owners: np.ndarray
    bits: np.ndarray


def triples_of(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of three bytes, as numbers, and how often each occurs."""
    s = np.frombuffer(raw, np.uint8).astype(np.int32)
    return np.unique(s[:-2] << 16 | s[1:-1] << 8 | s[2:], return_counts=True)


def _coded(context: np.ndarray, counts: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chances of bytes seen after their context, given their chances after a shorter one.
    Also the distinct contexts, and the factor that each puts on the chances of other bytes."""
    contexts, place = np.unique(context, return_inverse=True)
    total, distinct = np.bincount(place, counts), np.bincount(place)
    escape = np.where(distinct == 256, 0, distinct / (total + distinct))
    # An escape leaves the chances of the bytes that this context has not seen.
    left = np.maximum(1 - np.bincount(place, shorter), 1e-12)
    return counts / total[place] * (1 - escape[place]), contexts, np.maximum(escape / left, 1e-300)


def code_lengths(triples: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One language's terms for single bytes (last, before), and the keys and bits of all others."""
    last = np.bincount(triples & 0xFF, counts, 256)
    seen = np.flatnonzero(last)
    # Below all contexts, every byte is equally likely.
    known, _, rest = _coded(np.zeros(len(seen), np.int64), last[seen], np.full(len(seen), 1 / 256))
    chance = np.full(256, rest[0] / 256)
    chance[seen] = known

    pairs, place = np.unique(triples & 0xFFFF, return_inverse=True)
    after_one, singles, rest = _coded(pairs >> 8, np.bincount(place, counts), chance[pairs & 0xFF])
    factor = np.ones(256)
    factor[singles] = rest
    pair_bits = np.log2(chance[pairs & 0xFF] * factor[pairs >> 8] / after_one)

    after_two, contexts, rest = _coded(triples >> 8, counts, after_one[place])
    triple_bits = np.log2(after_one[place] * rest[np.searchsorted(contexts, triples >> 8)] / after_two)
    return (-np.log2(chance), -np.log2(factor), np.concatenate([triples, PAIRS + pairs, CONTEXTS + contexts]),
            np.concatenate([triple_bits, pair_bits, -np.log2(rest)]))


def train(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModel:
    """A model of languages from the distinct byte triples of each and their counts."""
    languages = sorted(counts)
    learned = [code_lengths(*counts[x]) for x in languages]
    last, before = (np.array([x[i] for x in learned], np.float32).reshape(-1, 256).T for i in (0, 1))
    keys = np.concatenate([np.zeros(0, np.int32), *(x[2].astype(np.int32) for x in learned)])
    bits = np.concatenate([np.zeros(0, np.float32), *(x[3].astype(np.float32) for x in learned)])
    owners = np.repeat(np.arange(len(languages), dtype=np.int32), [len(x[2]) for x in learned])
    order = np.argsort(keys, kind="stable")
    distinct, first = np.unique(keys[order], return_index=True)
    return LanguageModel(languages, last, before, distinct, np.append(first, len(keys)), owners[order], bits[order])


def text_bits(model: LanguageModel, raw: bytes) -> np.ndarray:
    """Bits that each language needs for the bytes after the first two."""
    triples, counts = triples_of(raw)
    total = np.bincount(triples & 0xFF, counts, 256) @ model.last
    total += np.bincount(triples >> 8 & 0xFF, counts, 256) @ model.before
    wanted = np.concatenate([triples, PAIRS + (triples & 0xFFFF), CONTEXTS + (triples >> 8)])
    at = np.minimum(np.searchsorted(model.keys, wanted), len(model.keys) - 1)
    found = model.keys[at] == wanted
    at, times = at[found], np.tile(counts, 3)[found]
    sizes = model.edges[at + 1] - model.edges[at]
    terms = spread(model.edges[at], sizes)
    return total + np.bincount(model.owners[terms], np.repeat(times, sizes) * model.bits[terms], len(total))


def predict(model: LanguageModel, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """The language of each text, and how sure the model is of it against the others."""
    labels, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    for i, text in enumerate(texts):
        if not model.languages or not LETTER.search(text):
            continue
        raw = b"\n\n" + text.encode("utf-8")
        total = sum(text_bits(model, raw[k:k + (1 << 20) + 2]) for k in range(0, len(raw) - 2, 1 << 20))
        best = int(np.argmin(total))
        labels[i] = model.languages[best]
        scores[i] = 1 / np.exp2(np.maximum(total[best] - total, -1000)).sum()
    return labels, scores


def _count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in chunks(batch["text"].to_pylist()):
            for lang, text in zip(batch["lang"].slice(first, len(texts)).to_pylist(), texts):
                triples, counts = triples_of(b"\n\n" + text.encode("utf-8"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(triples), pa.string()), pa.array(triples), pa.array(counts, pa.int64())],
                    ["lang", "triple", "n"])


def fit_languages(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn every language of ``labelled`` (text, lang) from at most ``documents`` different
    texts, chosen by a hash and read whole. Rows without text or language are passed
    over. Texts are counted where they are; only counts come to the driver."""
    known = labelled.where(F.col("lang").isNotNull() & (F.trim("text") != "")).select(
        "lang", "text", F.xxhash64("text").alias("draw"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    drawn = known.select("lang", "draw").distinct().withColumn("place", place).where(F.col("place") <= documents)
    highest = drawn.groupBy("lang").agg(F.max("draw").alias("highest"))
    sample = known.join(F.broadcast(highest), "lang").where("draw <= highest").dropDuplicates(["lang", "draw"])
    counted = sample.select("lang", "text").mapInArrow(_count_triples, "lang string, triple int, n bigint")
    by_language = counted.groupBy("lang", "triple").agg(F.sum("n").alias("n")).groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("triple", "n"))).alias("seen"))
    counts = {}
    for batch in by_language.toArrow().to_batches():
        for lang, seen in zip(batch["lang"].to_pylist(), batch["seen"]):
            counts[lang] = seen.values.field("triple").to_numpy(), seen.values.field("n").to_numpy()
    return train(counts)


def add_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with columns lang_pred and score (0 to 1) added or replaced. A text that is
    null or has no letter is ``und`` with score 0."""
    others = docs.drop("lang_pred", "score")
    schema = others.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch["text"].to_pylist()):
                labels, scores = predict(shared.value, texts)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(first, len(texts)).columns, pa.array(labels, pa.string()), pa.array(scores)],
                    names=schema.names)

    return others.mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """A third of all documents, chosen by id, which no model learns from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn from two thirds of the labelled documents; predict the language of all."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    own = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return add_language(own, model).drop("text")
