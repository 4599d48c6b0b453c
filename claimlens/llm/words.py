"""Words and word sequences of many texts at once, as numpy arrays.

Spark hands Python whole Arrow batches of documents.  The functions here find
and hash the words of all texts of a batch together, without a Python object
for each word, so a task costs a few nanoseconds a byte.  Words are compared
through 64-bit hashes of their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute

# Bytes of text worked on at once: hashing needs some 60 bytes of memory for each.
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_NOT_ALNUM = np.ones(256, dtype=bool)
_NOT_ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
#: Bytes that part words: ASCII white space, or all of ASCII but letters and digits.
SEPARATORS = {"space": _SPACE, "not_alnum": _NOT_ALNUM}

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

_rng = np.random.Generator(np.random.PCG64(20250101))
_BYTE_KEYS = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 3
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """The words of some texts: text i has the words first[i] .. first[i + 1] - 1."""

    data: np.ndarray      # bytes of all texts, one after another
    text_at: np.ndarray   # where each text starts in data, and the end
    start: np.ndarray     # first byte of each word
    end: np.ndarray       # byte after each word
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def chunks(batch: pa.RecordBatch, column: str = "text", most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text; a longer text stays whole."""
    if batch.num_rows == 0:
        return
    sizes = np.nan_to_num(pa.compute.binary_length(batch.column(column)).to_numpy(zero_copy_only=False).astype(float))
    total = np.cumsum(sizes)
    at = 0
    while at < batch.num_rows:
        before = total[at - 1] if at else 0.0
        stop = max(at + 1, int(np.searchsorted(total, before + most, "right")))
        yield batch.slice(at, stop - at)
        at = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and where each starts; a null counts as empty."""
    texts = pa.compute.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def find_words(texts: pa.Array, separators: str = "space", lower: bool = False) -> Words:
    """The words of each text; ``lower`` turns A-Z into a-z first."""
    data, at = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = ~SEPARATORS[separators][data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    inner = at[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]   # words never reach over two texts
    opens[inner] = inside[inner]
    closes[inner - 1] = inside[inner - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, at, start, end, np.searchsorted(start, at))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64, and their inverses."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finisher of a common hash function)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, sums: np.ndarray | None = None) -> np.ndarray:
    """Hash of the bytes of each span, by running sums over ``data``."""
    power, inverse = _power_tables(len(data) + 1)
    if sums is None:
        sums = byte_sums(data)
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running sums that ``span_hashes`` can share between several kinds of span."""
    power, _ = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_KEYS[data] * power[:len(data)], out=sums[1:])
    return sums


def word_hashes(words: Words) -> np.ndarray:
    return span_hashes(words.data, words.start, words.end)


def shingles(hashes: np.ndarray, first: np.ndarray, k: int, short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words: (hash, position of its first word, first run of each text).

    ``short`` gives a text of fewer words one run of all its words.
    """
    counts = np.diff(first)
    runs = np.maximum(counts - k + 1, 0)
    few = (counts > 0) & (counts < k)
    if short:
        runs = runs + few
    offsets = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(offsets[-1]) + np.repeat(first[:-1] - offsets[:-1], runs)
    padded = np.concatenate([hashes, np.zeros(k, np.uint64)])
    total = np.full(len(at), k, np.uint64)
    for j in range(k):
        total = total * np.uint64(_BASE) + padded[at + j]
    if short:
        for i in np.flatnonzero(few):
            total_i = int(counts[i])
            for h in hashes[first[i]:first[i + 1]].tolist():
                total_i = (total_i * _BASE + h) % (1 << 64)
            total[offsets[i]] = total_i
    return mix(total), at, offsets


def per_text(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each two of the boundaries ``at``."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(sums[at])
