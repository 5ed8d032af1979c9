"""Hashes of words, lines and word sequences for whole Arrow batches at once.

A word's hash is a polynomial in its bytes with a random 64-bit value for each
byte, modulo 2^64, and doesn't depend on where the word stands. It is the same
in every process.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C1B  # odd; 3 modulo 8, so that its powers differ early
_VALUES = np.random.RandomState(20240229).randint(1, 2 ** 63, 256, "u8") | np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, "u8"), np.ones(1, "u8")]

BLANK = np.zeros(256, bool)
BLANK[[32, *range(9, 14)]] = True


def byte_values(separators: np.ndarray, fold: bool = False) -> np.ndarray:
    """The value of each byte; 0 for separators. ``fold`` treats A-Z as a-z."""
    values = _VALUES.copy()
    if fold:
        values[65:91] = values[97:123]
    values[separators] = 0
    return values


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base, and their inverses."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(1 << n.bit_length(), base, "u8")
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


@dataclass
class Runs:
    """Maximal runs of bytes between separators, in the texts of a batch."""

    hash: np.ndarray
    start: np.ndarray  # of each run, in bytes
    doc: np.ndarray  # of each run
    bounds: np.ndarray  # first run of each text, and their number

    def sequences(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each n runs in a row within a text, and its first run."""
        if len(self.hash) < n:
            return np.zeros(0, "u8"), np.zeros(0, "i8")
        last = len(self.hash) - n + 1
        total = self.hash[:last].copy()
        for i in range(1, n):
            total = mixed(total) + self.hash[i:last + i]
        first = np.flatnonzero(self.doc[:last] == self.doc[n - 1:])
        return mixed(total[first]), first


class Texts:
    """The bytes of a batch of texts; a null is an empty text."""

    def __init__(self, texts: pa.Array):
        texts = texts.fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], "i8" if texts.type == pa.large_string() else "i4")
        offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype("i8")
        data = texts.buffers()[2]
        raw = np.frombuffer(data, "u1") if data else np.zeros(0, "u1")
        self.raw, self.bounds = raw[offsets[0]:offsets[-1]], offsets - offsets[0]

    def total(self, per_byte: np.ndarray) -> np.ndarray:
        """The sum over each text."""
        sums = np.concatenate([[0], np.cumsum(per_byte, dtype="f8" if per_byte.dtype.kind == "f" else "i8")])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def runs(self, separators: np.ndarray, values: np.ndarray) -> Runs:
        inside = ~separators[self.raw]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = self.bounds[:-1][np.diff(self.bounds) > 0]
        begins[edges] = inside[edges]
        start = np.flatnonzero(begins)
        power, inverse = powers(len(self.raw) + 1)
        hashes = np.zeros(0, "u8")
        if len(start):
            hashes = mixed(np.add.reduceat(values[self.raw] * power[:-1], start) * inverse[start])
        bounds = np.searchsorted(start, self.bounds)
        return Runs(hashes, start, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), bounds)
