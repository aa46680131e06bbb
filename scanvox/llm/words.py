"""Vectorised word splitting and hashing over UTF-8 text.

A word is a maximal run of bytes that are not separators; A-Z count as a-z.
Words are hashed with a polynomial over a random byte table, so all words of
a slice are hashed with a few array operations.  Hashes have 64 bits.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Separators of words made of digits, letters and all non-ASCII characters.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())
#: Separators of words made of anything but white space.
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finaliser)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """Words of a slice of texts; row ``r`` owns ``hashes[first[r]:first[r + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """Row number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the offsets at which each row begins; null is empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


class WordSplitter:
    """Splits slices of texts into hashed words; build one per task."""

    def __init__(self, separators: bytes = NOT_ALPHANUMERIC, piece: int = 1 << 19):
        self.table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
        self.table[65:91] = self.table[97:123]
        self.is_word = np.ones(256, bool)
        self.is_word[list(separators)] = False
        self.piece = piece
        self._powers(piece)

    def _powers(self, n: int) -> None:
        self.up = np.cumprod(np.full(n, _BASE, np.uint64))
        self.down = np.cumprod(np.full(n, _INVERSE, np.uint64))

    def __call__(self, texts: pa.Array) -> Words:
        data, offsets = text_bytes(texts)
        breaks = np.zeros(len(data) + 1, bool)
        breaks[offsets] = True
        hashes, starts, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
        while at < len(data):
            end = self._cut(data, breaks, at)
            h, s = self._piece(data[at:end], breaks[at:end])
            hashes.append(h)
            starts.append(s + at)
            at = end
        return Words(np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets))

    def _cut(self, data: np.ndarray, breaks: np.ndarray, at: int) -> int:
        """End of the piece from ``at``, moved so that it cuts no word."""
        size = self.piece
        while at + size < len(data):
            free = np.flatnonzero(~self.is_word[data[at + 1:at + size]] | breaks[at + 1:at + size])
            if len(free):
                return at + 1 + int(free[-1])
            size *= 2
        return len(data)

    def _piece(self, data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(data) > len(self.up):
            self._powers(len(data))
        inside = self.is_word[data]
        joined = inside[1:] & inside[:-1] & ~breaks[1:]
        starts = np.flatnonzero(inside & ~np.concatenate([[False], joined]))
        ends = np.flatnonzero(inside & ~np.concatenate([joined, [False]]))
        total = np.cumsum(self.table[data] * self.up[:len(data)])
        before = np.where(starts > 0, total[starts - 1], np.uint64(0))
        return mix((total[ends] - before) * self.down[starts]), starts


def grams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the position of each run's first word.

    Runs never leave their row.
    """
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = np.repeat(words.first[1:], words.counts())[:n]
    at = np.flatnonzero(np.arange(n) + size <= last)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words.hashes[k:k + n]
    return mix(total[at]), at


def run_hashes(words: Words, starts: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words at ``starts``, equal to those of :func:`grams`."""
    total = np.zeros(len(starts), np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words.hashes[starts + k]
    return mix(total)
