"""Count-min sketch of 64-bit hashes over a whole table, merged from partition sketches.

The top bits of a hash are its cell. Every task counts the cells it meets and sends only
those, as sorted gaps, dealt out by cell range; the ranges are then added up in parallel.
Cell counts never fall below the true counts, so nothing that repeats is ever missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

RANGE_BITS = 22
PEAK_BITS = 24
_PARTS = pa.schema([("cells", pa.int32()), ("gaps", pa.binary()), ("wide", pa.bool_()),
                    ("counts", pa.binary())])


def cells_for(items: int, most_bits: int, per_item: int = 8) -> int:
    """log2 of the number of cells: ``per_item`` for each item, within the memory bound."""
    return min(most_bits, max(16, int(items * per_item).bit_length()))


def _pack(hashes: list[np.ndarray], bits: int) -> Iterator[pa.RecordBatch]:
    cells = np.sort(np.concatenate(hashes) >> np.uint64(64 - bits))
    first = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]]) if len(cells) else np.zeros(0, int)
    counts = np.minimum(np.diff(np.r_[first, len(cells)]), 255).astype(np.uint8)
    cells = cells[first]
    low = min(bits, RANGE_BITS)
    ranges = (cells >> np.uint64(low)).astype(np.int64)
    cells = (cells & np.uint64((1 << low) - 1)).astype(np.uint32)
    cuts = np.flatnonzero(np.r_[True, ranges[1:] != ranges[:-1], True]) if len(cells) else [0]
    for a, b in zip(cuts[:-1], cuts[1:]):
        gaps = np.diff(cells[a:b], prepend=np.uint32(0))
        wide = bool(gaps.max() > 65535)
        some = counts[a:b]
        yield pa.record_batch([pa.array([ranges[a]], pa.int32()),
                               pa.array([gaps.astype(np.uint32 if wide else np.uint16).tobytes()], pa.binary()),
                               pa.array([wide]),
                               pa.array([b"" if (some == 1).all() else some.tobytes()], pa.binary())],
                              schema=_PARTS)


def _merged(bits: int, least: int) -> Callable[[pa.Table], pa.Table]:
    """Add up one cell range; keep a bit a cell, count >= least, and the peaks."""
    size = 1 << min(bits, RANGE_BITS)
    run = 1 << max(0, bits - PEAK_BITS)

    def merge(table: pa.Table) -> pa.Table:
        total = np.zeros(size, np.uint8)
        for row in table.select(["gaps", "wide", "counts"]).to_batches():
            for gaps, wide, counts in zip(*(row.column(i) for i in range(3))):
                cells = np.cumsum(np.frombuffer(gaps.as_buffer(), np.uint32 if wide.as_py() else np.uint16),
                                  dtype=np.int64)
                more = np.frombuffer(counts.as_buffer(), np.uint8) if len(counts.as_buffer()) else np.uint8(1)
                total[cells] = np.minimum(total[cells], 255 - more) + more
        return pa.table({"cells": table["cells"].slice(0, 1),
                         "marked": pa.array([np.packbits(total >= least).tobytes()], pa.binary()),
                         "peaks": pa.array([total.reshape(-1, run).max(1).tobytes()], pa.binary())})
    return merge


@dataclass
class Sketch:
    """What tasks need of a merged sketch: 2**bits cells, marked where counts reach a least one.

    ``peaks`` has the highest count (up to 255) in each of 2**PEAK_BITS equal runs of cells.
    """

    bits: int
    marked: np.ndarray
    peaks: np.ndarray

    def has(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash's cell is marked."""
        cell = hashes >> np.uint64(64 - self.bits)
        return (self.marked[cell >> np.uint64(3)] >> (np.uint8(7) - (cell & np.uint64(7)).astype(np.uint8))) & 1 == 1

    def peak(self, hashes: np.ndarray) -> np.ndarray:
        """A rough upper bound of each hash's count."""
        return self.peaks[hashes >> np.uint64(64 - min(self.bits, PEAK_BITS))]


def count_min(df: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int,
              least: int = 2, flush: int = 4_000_000) -> Sketch:
    """The sketch of all hashes that ``hashes`` yields for the batches of ``df``.

    Marks and peaks are all that reaches the driver, so ``bits`` bounds it whatever the
    size of ``df``.
    """
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for h in hashes(batch):
                held.append(h)
                n += len(h)
                if n >= flush:
                    yield from _pack(held, bits)
                    held, n = [], 0
        if n:
            yield from _pack(held, bits)

    packed = df.mapInArrow(part, "cells int, gaps binary, wide boolean, counts binary")
    rows = packed.groupBy("cells").applyInArrow(_merged(bits, least), "cells int, marked binary, peaks binary")
    ranges = 1 << max(0, bits - RANGE_BITS)
    marked, peaks = np.zeros((1 << bits) // 8, np.uint8), np.zeros(1 << min(bits, PEAK_BITS), np.uint8)
    for row in rows.toLocalIterator():
        for whole, part_ in ((marked, row.marked), (peaks, row.peaks)):
            step = len(whole) // ranges
            whole[row.cells * step:(row.cells + 1) * step] = np.frombuffer(part_, np.uint8)
    return Sketch(bits, marked, peaks)
