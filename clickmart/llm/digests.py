"""Similarity digests: short strings that stay alike when a text changes a little.

A digest counts the byte triplets of a text in hashed buckets and keeps only the
quartile of each bucket's count, and the text's length on a log scale. Equal
texts have equal digests. Any two digests compare by a difference score with a
fixed upper bound, whatever the texts' sizes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

BUCKETS = 256
LENGTH_STEPS = 8  # steps of the length code for each doubling
LENGTH_WEIGHT = 4  # what a step of length counts, in steps of a bucket's quartile
AT_ONCE = 1 << 20  # bytes of text counted at once, which bounds the memory that long texts take

# Each byte value's part of a triplet's bucket, by its place in the triplet.
MIX = np.random.default_rng(20250301).integers(0, BUCKETS, (3, 256), dtype=np.int32)


def counts_of(texts: list[bytes]) -> np.ndarray:
    """Triplets of each text in each bucket."""
    if sum(map(len, texts)) > AT_ONCE:
        if len(texts) > 1:
            half = len(texts) // 2
            return np.concatenate([counts_of(texts[:half]), counts_of(texts[half:])])
        # Pieces overlap by two bytes, so each triplet lies in exactly one.
        starts = range(0, len(texts[0]) - 2, AT_ONCE - 2)
        return sum(counts_of([texts[0][start:start + AT_ONCE]]) for start in starts)
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    joined = np.frombuffer(b"".join(texts), np.uint8)
    if len(joined) < 3:
        return np.zeros((len(texts), BUCKETS), dtype=np.int64)
    bucket = MIX[0][joined[:-2]] ^ MIX[1][joined[1:-1]] ^ MIX[2][joined[2:]]
    owner = np.repeat(np.arange(len(texts)), sizes)
    inside = owner[:-2] == owner[2:]
    slots = owner[:-2][inside] * BUCKETS + bucket[inside]
    return np.bincount(slots, minlength=len(texts) * BUCKETS).reshape(len(texts), BUCKETS)


def digests_of(texts: list[bytes]) -> list[str]:
    """Length code (one byte), then two bits for each bucket, in hexadecimal."""
    counts = counts_of(texts)
    quartiles = np.sort(counts, axis=1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = (counts[:, :, None] > quartiles[:, None, :]).sum(axis=2, dtype=np.uint8)
    packed = codes[:, 0::4] << 6 | codes[:, 1::4] << 4 | codes[:, 2::4] << 2 | codes[:, 3::4]
    lengths = np.minimum(255, np.log2(1 + np.array([len(t) for t in texts])) * LENGTH_STEPS).astype(np.uint8)
    return [bytes([n]).hex() + row.tobytes().hex() for n, row in zip(lengths, packed)]


def difference(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Steps between the digests in the rows of ``a`` and ``b``, 3 * BUCKETS at most."""
    steps = np.zeros(len(a), dtype=np.int64)
    for shift in (0, 2, 4, 6):
        steps += np.abs((a[:, 1:] >> shift & 3).astype(np.int8) - (b[:, 1:] >> shift & 3).astype(np.int8)).sum(axis=1)
    apart = np.abs(a[:, 0].astype(np.int64) - b[:, 0])
    return np.minimum(3 * BUCKETS, steps + LENGTH_WEIGHT * apart)


# Unrelated texts differ by 1.25 steps in each bucket, so likeness is 0 from there on.
UNRELATED = 1.25 * BUCKETS


@F.pandas_udf(StringType())
def digest(text: pd.Series) -> pd.Series:
    """Digest of a text; a null text counts as empty."""
    out: list[str] = []
    for start in range(0, len(text), 256):
        out += digests_of([(t or "").encode("utf-8") for t in text.iloc[start:start + 256]])
    return pd.Series(out, dtype=object)


@F.pandas_udf(DoubleType())
def likeness(first: pd.Series, second: pd.Series) -> pd.Series:
    """1 for equal digests, 0 for digests as far apart as those of unrelated texts; null if one is null."""
    known = (first.notna() & second.notna()).to_numpy()
    out = np.full(len(first), np.nan)
    if known.any():
        a, b = (np.frombuffer(bytes.fromhex("".join(s[known])), np.uint8).reshape(known.sum(), -1) for s in (first, second))
        out[known] = np.maximum(0.0, 1 - difference(a, b) / UNRELATED)
    return pd.Series(out).astype(object).where(known, None)
