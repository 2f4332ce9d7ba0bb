"""Range asymmetric numeral system over token ids, many lanes at a time.

A block of ids is dealt over lanes, each with a state of its own; all lanes of
all blocks of a call advance together as numpy vectors. Blocks share one
frequency table and nothing else, so any block can be decoded alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SCALE = 20  # frequencies of a table sum to 2**SCALE
LOWEST = np.uint64(1 << 31)  # states stay at or above this between ids
LANES = 256
BLOCK = 256 * LANES  # ids in a full block
WORD = np.uint64(32)


@dataclass(frozen=True)
class Table:
    """Ids that occur, and their frequencies scaled to sum to 2**SCALE."""

    ids: np.ndarray
    shares: np.ndarray

    @staticmethod
    def of(tokens: np.ndarray) -> Table:
        counts = np.bincount(tokens)
        ids = np.flatnonzero(counts)
        room = (1 << SCALE) - len(ids)
        if room < 0:
            raise ValueError(f"more than {1 << SCALE} distinct ids in one table")
        shares = 1 + counts[ids] * room // max(1, len(tokens))
        if len(ids):
            shares[np.argmax(shares)] += (1 << SCALE) - shares.sum()
        return Table(ids.astype("<u4"), shares.astype("<u4"))

    @property
    def before(self) -> np.ndarray:
        return np.cumsum(self.shares, dtype=np.uint64) - self.shares


def _encode(places: np.ndarray, table: Table) -> list[bytes]:
    """places: position in the table of each id, shaped (blocks, steps, lanes)."""
    blocks, steps, lanes = places.shape
    shares, before = table.shares.astype(np.uint64), table.before
    state = np.full((blocks, lanes), LOWEST)
    words = np.empty((steps, blocks, lanes), dtype="<u4")
    moved = np.empty((steps, blocks, lanes), dtype=bool)
    for step in range(steps - 1, -1, -1):
        at = places[:, step]
        share = shares[at]
        full = state >= share << np.uint64(63 - SCALE)
        words[step], moved[step] = state & np.uint64(0xFFFFFFFF), full
        state = np.where(full, state >> WORD, state)
        whole = state // share
        state = (whole << np.uint64(SCALE)) + (state - whole * share) + before[at]
    return [state[b].astype("<u8").tobytes() + words[:, b][moved[:, b]].tobytes() for b in range(blocks)]


def encode(tokens: np.ndarray, table: Table) -> list[bytes]:
    """One byte string for every BLOCK ids; the last may hold fewer."""
    place_of = np.zeros(int(table.ids[-1]) + 1 if len(table.ids) else 0, dtype=np.int32)
    place_of[table.ids] = np.arange(len(table.ids))
    places = place_of[tokens]
    full = len(tokens) // BLOCK
    out = _encode(places[:full * BLOCK].reshape(full, -1, LANES), table) if full else []
    if len(rest := places[full * BLOCK:]):
        filler = np.full(-len(rest) % LANES, np.argmax(table.shares))
        out += _encode(np.concatenate([rest, filler]).reshape(1, -1, LANES), table)
    return out


def decode(blocks: list[bytes], sizes: list[int], table: Table) -> np.ndarray:
    """The ids of the given blocks, in order; ``sizes`` has the ids in each."""
    parts: list[np.ndarray] = [np.empty(0, "<u4")]
    symbol = np.repeat(np.arange(len(table.ids), dtype=np.int32), table.shares)
    for first, last in _runs(sizes):
        parts.append(_decode(blocks[first:last], sizes[first], table, symbol))
    return np.concatenate(parts)


def _runs(sizes: list[int]) -> list[tuple[int, int]]:
    """Neighbouring blocks of equal size, which can advance together."""
    edges = [0, *(i for i in range(1, len(sizes)) if sizes[i] != sizes[i - 1]), len(sizes)]
    return [(a, b) for a, b in zip(edges, edges[1:]) if a < b]


def _decode(blocks: list[bytes], size: int, table: Table, symbol: np.ndarray) -> np.ndarray:
    steps, shares, before = -(-size // LANES), table.shares.astype(np.uint64), table.before
    state = np.stack([np.frombuffer(b, "<u8", LANES) for b in blocks]).astype(np.uint64)
    streams = [np.frombuffer(b, "<u4", offset=8 * LANES) for b in blocks]
    words = np.concatenate([*streams, np.zeros(1, "<u4")]).astype(np.uint64)
    lengths = np.array([len(s) for s in streams])
    at = np.cumsum(lengths) - lengths
    out = np.empty((len(blocks), steps, LANES), dtype="<u4")
    for step in range(steps):
        slot = state & np.uint64((1 << SCALE) - 1)
        place = symbol[slot]
        out[:, step] = table.ids[place]
        state = shares[place] * (state >> np.uint64(SCALE)) + slot - before[place]
        low = state < LOWEST
        used = np.cumsum(low, axis=1)
        take = np.minimum(at[:, None] + used - 1, len(words) - 1)
        state = np.where(low, state << WORD | words[take], state)
        at = at + used[:, -1]
    return out.reshape(len(blocks), -1)[:, :size].ravel()
