"""Token ids of whole texts, with each distinct piece of text encoded once.

A byte-level BPE tokenizer first splits a text into pieces (words, numbers,
punctuation) and encodes each piece by itself, so equal pieces always give
equal ids. ``TextEncoder`` therefore splits whole texts, asks the tokenizers
library for the ids of pieces it has not met, and puts texts together from
those. Texts with characters outside the plain Latin range go through the
library's own splitter instead, so results equal the library's for every text.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from tokenizers import Tokenizer

# Characters that every Unicode version classifies alike and that NFC leaves alone.
LETTERS = r"A-Za-zÀ-ÖØ-öø-įı-ž"
PLAIN = re.compile(r"[\t\n\r\x20-\x7EÀ-įı-ž]*")

# How the two kinds of tokenizer file split a text of such characters into pieces.
BYTE_PIECES = rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[0-9]+| ?[^\s{LETTERS}0-9]+|\s+(?!\S)|\s+"
WORD_PIECES = rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^\s{LETTERS}0-9]+"

MAX_PIECES = 1_000_000  # pieces remembered by one Python worker (about 200 MB)
CHUNK_CHARS = 4_000_000  # characters split at a time


@dataclass(frozen=True)
class TokenizerFile:
    """A file of the tokenizers library, and how it splits plain text."""

    path: str
    pieces: str = BYTE_PIECES
    lower: bool = False


def byte_bpe(folder: str | None = None) -> TokenizerFile:
    """The byte-level tokenizer in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return TokenizerFile(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def word_bpe(folder: str | None = None) -> TokenizerFile:
    """The lower-casing tokenizer with word ends in ``folder`` (default as above)."""
    return TokenizerFile(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                         WORD_PIECES, lower=True)


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of all members of the given runs, one run after the other."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(total)


class PieceIds(dict):
    """Numbers text pieces as they are looked up, and keeps the ids of each."""

    def __init__(self, encode_piece: Callable[[str], list[int]], most: int = MAX_PIECES):
        super().__init__()
        self.encode_piece, self.most = encode_piece, most
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.ids, self.ends = array("I"), array("q", [0])  # ids of all pieces in a row; where each ends

    def __missing__(self, piece: str) -> int:
        self.ids.extend(self.encode_piece(piece))
        self.ends.append(len(self.ids))
        self[piece] = number = len(self.ends) - 2
        return number

    def of(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces in a row, and the number of ids of each piece."""
        if len(self) > self.most:
            self._forget()
        numbers = np.fromiter(map(self.__getitem__, pieces), dtype=np.int64, count=len(pieces))
        starts = np.frombuffer(self.ends, np.int64)[numbers]
        sizes = np.frombuffer(self.ends, np.int64)[numbers + 1] - starts
        where = spread(starts, sizes)
        return (np.frombuffer(self.ids, np.uint32)[where] if len(where) else np.empty(0, np.uint32)), sizes


class TextEncoder:
    def __init__(self, file: TokenizerFile):
        self.file = file
        self.library = Tokenizer.from_file(file.path)
        self.library.encode_special_tokens = True
        self.pattern = re.compile(file.pieces)
        self.letters = _byte_letters()
        self.pieces = PieceIds(self._piece_ids)

    def _piece_ids(self, piece: str) -> list[int]:
        word = piece[1:] if piece[0] == " " else piece
        if word.isascii() and word.isalnum():
            shown = piece if word is piece else self.letters[0x20] + word
        else:
            shown = piece.encode("utf-8").decode("latin-1").translate(self.letters)
        return [t.id for t in self.library.model.tokenize(shown)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the number of ids of each text."""
        pieces: list[str] = []
        ends = np.zeros(len(texts) + 1, dtype=np.int64)
        whole: dict[int, np.ndarray] = {}
        for i, text in enumerate(texts):
            if PLAIN.fullmatch(text):
                pieces += self.pattern.findall(text.lower() if self.file.lower else text)
            else:
                whole[i] = np.array(self.library.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
            ends[i + 1] = len(pieces)
        ids, sizes = self.pieces.of(pieces)
        before = np.concatenate([[0], np.cumsum(sizes)])[ends]
        counts = np.diff(before)
        if whole:
            parts = np.split(ids, before[1:-1])
            parts = [whole.get(i, part) for i, part in enumerate(parts)]
            ids, counts = np.concatenate(parts), np.array([len(p) for p in parts], dtype=np.int64)
        return ids, counts


@functools.lru_cache(maxsize=4)
def text_encoder(file: TokenizerFile) -> TextEncoder:
    """The encoder of this Python worker; what it has learned serves later tasks too."""
    return TextEncoder(file)


def chunks(texts: list[str | None], chars: int = CHUNK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Consecutive runs of texts of about ``chars`` characters, with the place of
    their first text. A null text counts as empty."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= chars or i == len(texts) - 1:
            yield start, [t or "" for t in texts[start:i + 1]]
            start, size = i + 1, 0
