"""Work on the distinct pieces of a text column once, and hand results back to each text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cinerank.llm.words import text_bytes


@dataclass
class Distinct:
    """Texts as sequences of distinct pieces: text i is ``pieces[index[offsets[i]:offsets[i + 1]]]``."""

    pieces: pa.Array
    index: np.ndarray
    offsets: np.ndarray


def cut_at_spaces(texts: pa.Array, after: np.ndarray) -> Distinct:
    """Cut texts before each space that follows a byte marked in ``after``; pieces are binary."""
    data, bounds = text_bytes(texts)
    cut = data == 32
    cut[1:] &= after[data[:-1]]
    cut[bounds[:-1][bounds[:-1] < len(data)]] = True  # where texts start
    starts = np.flatnonzero(cut)
    edges = np.r_[starts, len(data)].astype(np.int64)
    found = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))])
    coded = found.dictionary_encode()
    return Distinct(coded.dictionary, coded.indices.to_numpy(), np.searchsorted(starts, bounds))


def gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray, index: np.ndarray) -> np.ndarray:
    """The runs ``values[starts[i]:starts[i] + counts[i]]`` for i in ``index``, one after another."""
    n = counts[index]
    at = np.arange(n.sum()) + np.repeat(starts[index] - (np.cumsum(n) - n), n)
    return values[at]


def sums(counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``counts`` over each run that ``offsets`` delimits."""
    return np.diff(np.r_[0, np.cumsum(counts)][offsets])
