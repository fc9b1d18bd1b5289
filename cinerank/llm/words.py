"""Vectorised words and word windows of Arrow text columns.

Words are found on the UTF-8 bytes of a whole column slice at once, and every word and
every run of words gets a 64-bit hash, so tasks never loop over words in Python. All bytes
of a multi-byte character are word bytes, which makes byte classes exact for the word
definitions used here (their separators are ASCII).
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Everything ASCII but letters and digits, for text whose upper case is folded.
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
#: Text handled at a time inside a task; one longer document is handled alone.
SLICE_BYTES = 1 << 20

_MASK = (1 << 64) - 1


def release_memory() -> None:
    """Hand freed memory back. Spark reuses Python workers, which would hold on to it through later stages."""
    _powers.cache_clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the C library of Linux has it
    if trim is not None:
        trim(0)


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection for each seed)."""
    h = h + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & _MASK)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd multiplier and of its inverse modulo 2**64."""
    base = (0xD1342543DE82EF95 + 2 * seed * 0x5851F42D4C957F2D) & _MASK | 1
    both = []
    for b in (base, pow(base, -1, 1 << 64)):
        p = np.full(size, b, np.uint64)
        p[0] = 1
        both.append(np.multiply.accumulate(p))
    return both[0], both[1]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash of values[start:end] for each pair, equal for equal runs wherever they stand."""
    size = 1 << max(16, int(len(values) + 1).bit_length())
    up, down = _powers(size, seed)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    lengths = (ends - starts).astype(np.uint64)
    return mix((total[ends] - total[starts]) * down[starts] + lengths, seed)


@dataclass
class Words:
    """Words of some texts. ``offsets[i]:offsets[i + 1]`` are the words of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    fold: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        codes = mix(self.fold.astype(np.uint64), seed + 101)[self.data]
        return run_hashes(codes, self.starts, self.ends, seed)

    def windows(self, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, first word, end word) of every run of ``size`` words inside one text.

        ``short`` adds texts with fewer words, but some, as one run each.
        """
        counts = self.counts
        n = np.maximum(counts - size + 1, 0)
        if short:
            n = np.where((counts > 0) & (counts < size), 1, n)
        text = np.repeat(np.arange(len(counts)), n)
        first = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + self.offsets[text]
        return text, first, np.minimum(first + size, self.offsets[text + 1])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text starts; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False) -> Words:
    """Maximal runs of bytes outside ``separators``; ``lower`` folds A-Z first."""
    data, bounds = text_bytes(texts)
    fold = np.arange(256, dtype=np.uint8)
    if lower:
        fold[65:91] += 32
    inside = np.ones(256, bool)
    inside[np.frombuffer(separators, np.uint8)] = False
    word = np.zeros(len(data) + 1, bool)
    word[:-1] = inside[fold[data]]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = word[:-1]
    before[bounds] = False
    starts = np.flatnonzero(word & ~before)
    after = word.copy()
    after[bounds] = False
    ends = np.flatnonzero(word[:-1] & ~after[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, bounds), fold)


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows of at most ``limit`` text bytes (or one row)."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, at = np.cumsum(sizes.astype(np.int64)), 0
    while at < len(total):
        base = total[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(total, base + limit, "right")))
        yield batch.slice(at, end - at)
        at = end
    release_memory()
