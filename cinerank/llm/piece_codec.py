"""SentencePiece encoding and decoding with a suffix array.

The distinct words of a slice of text are laid end to end and their suffixes sorted. A
binary search for each vocabulary piece gives the range of all its occurrences, and thus
the edges of the segmentation lattice. The edges of a piece, sorted by position, are relaxed
together, best piece first: an edge replaces the two symbols that it spans exactly. That is
byte-pair encoding, so the ids are those of the SentencePiece library.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.distinct import cut_at_spaces, gather, sums
from cinerank.llm.words import text_slices

SPACE = "▁"
#: Text encoded at a time; a suffix array takes some thirty times the size of its distinct words.
SLICE_BYTES = 1 << 20


@dataclass
class Pieces:
    """Vocabulary of a BPE model with byte fallback; pieces hold spaces as spaces."""

    content: list[bytes]
    best_first: list[list[int]]
    byte_ids: np.ndarray


def load_pieces(path: str) -> Pieces:
    """Read a model file. Models that normalise text, or whose pieces reach over words, are refused."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    probe = "ﬁ Å  b "
    if model.normalize(probe) != SPACE + probe.replace(" ", SPACE):
        raise ValueError(f"{path} normalises text")
    content, by_score, byte_ids = [], {}, np.full(256, -1)
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[1:-1], 16)] = i
            content.append(bytes([int(piece[1:-1], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            content.append(b"")
        else:
            if SPACE in piece.lstrip(SPACE) or "\0" in piece:
                raise ValueError(f"piece {i} of {path} reaches over words")
            content.append(piece.replace(SPACE, " ").encode())
            by_score.setdefault(model.get_score(i), []).append(i)
    if (byte_ids < 0).any():
        raise ValueError(f"{path} has no byte fallback")
    return Pieces(content, [by_score[s] for s in sorted(by_score, reverse=True)], byte_ids)


def sorted_suffixes(data: np.ndarray, longest: int) -> np.ndarray:
    """Suffix array of ``data`` by the first ``longest`` bytes, doubling the sorted length."""
    padded = np.r_[data, np.zeros(8, np.uint8)].astype(np.uint64)
    key = np.zeros(len(data), np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | padded[k:len(data) + k]
    known = 8
    while True:
        order = np.argsort(key, kind="stable")
        if known >= longest:
            return order
        rank = np.zeros(len(data) + known, np.uint64)
        rank[order] = np.cumsum(np.r_[True, key[order][1:] != key[order][:-1]][:len(order)])
        key = rank[:len(data)] << np.uint64(32) | rank[known:]
        known *= 2


def _occurrences(data: np.ndarray, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The suffix array and each piece's range in it."""
    longest = max(map(len, pieces))
    order = sorted_suffixes(data, longest)
    padded = np.r_[data, np.zeros(longest, np.uint8)]
    low, high = np.zeros(len(pieces), np.int64), np.full(len(pieces), len(order))
    want = np.array(pieces, f"S{longest}").view(np.uint8).reshape(len(pieces), longest)
    size = np.array([len(p) for p in pieces])

    def compare(at: np.ndarray) -> np.ndarray:
        """-1, 0 or 1: how the start of each suffix compares with its piece."""
        diff = np.zeros(len(at), np.int64)
        for k in range(longest):
            open_ = (diff == 0) & (k < size)
            if not open_.any():
                break
            diff[open_] = padded[at[open_] + k].astype(np.int64) - want[open_, k]
        return diff

    ends = []
    for upper in (False, True):
        a, b = low.copy(), high.copy()
        while (a < b).any():
            middle = (a + b) // 2
            diff = compare(order[np.minimum(middle, len(order) - 1)])
            right = (a < b) & ((diff <= 0) if upper else (diff < 0))
            b = np.where((a < b) & ~right, middle, b)
            a = np.where(right, middle + 1, a)
        ends.append(a)
    return order, ends[0], ends[1]


def _relax(at: np.ndarray, size: int, piece: int, length: np.ndarray, token: np.ndarray) -> None:
    """Replace the two symbols under each edge of a piece, from the left where edges overlap."""
    first = length[at]
    at, first = at[(first > 0) & (first < size)], first[(first > 0) & (first < size)]
    fits = first + length[at + first] == size
    at, first = at[fits], first[fits]
    if len(at) > 1:
        # An edge that starts at the middle of the one before competes with it: take every other one.
        chained = np.r_[False, at[1:] == at[:-1] + first[:-1]]
        if chained.any():
            place = np.arange(len(at))
            place -= np.maximum.accumulate(np.where(chained, 0, place))
            at, first = at[place % 2 == 0], first[place % 2 == 0]
    length[at + first] = 0
    length[at] = size
    token[at] = piece


def _relax_ties(edges: np.ndarray, pieces: dict[bytes, int], data: np.ndarray, length: np.ndarray, token: np.ndarray) -> None:
    """Pieces of one score: the leftmost edge is always next. ``edges`` are places to start from."""
    text, done = data.tobytes(), -1
    for at in edges.tolist():
        if at <= done or not length[at]:
            continue
        passed = [at]
        while True:
            at = passed[-1]
            other = at + int(length[at])
            size = int(length[at]) + (int(length[other]) if other < len(length) else 0)
            piece = pieces.get(text[at:at + size]) if size > length[at] else None
            if piece is not None:
                length[other], length[at], token[at] = 0, size, piece
                if len(passed) > 1:
                    passed.pop()
            elif other < len(length) and text[other] == text[at]:
                passed.append(other)
            else:
                break
        done = at


def encode_pieces(texts: pa.Array, vocabulary: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """All ids, and the number of ids of each text, as the SentencePiece library gives them."""
    texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), SPACE, " ")
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
    words = cut_at_spaces(texts, np.arange(256) != 32)
    if not len(words.pieces):
        return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    # Words end to end, a zero byte after each, which no piece holds.
    sizes = pc.binary_length(words.pieces).to_numpy().astype(np.int64)
    joined = np.frombuffer(b"\0".join(words.pieces.to_pylist()) + b"\0", np.uint8)
    starts = np.cumsum(sizes + 1) - sizes - 1
    char = np.flatnonzero((joined & 0xC0) != 0x80)
    length = np.zeros(len(joined) + 1, np.int64)
    length[char] = np.diff(np.r_[char, len(joined)])
    length[starts + sizes] = 0
    token = np.full(len(joined), -1)
    order = [i for group in vocabulary.best_first for i in group]
    suffixes, low, high = _occurrences(joined, [vocabulary.content[i] for i in order])
    spans = {i: (a, b) for i, a, b in zip(order, low.tolist(), high.tolist()) if a < b}
    for i, (a, b) in spans.items():
        at = suffixes[a:b]
        whole = length[at] == len(vocabulary.content[i])
        token[at[whole]] = i
    for group in vocabulary.best_first:
        group = [i for i in group if i in spans]
        if len(group) == 1:
            a, b = spans[group[0]]
            _relax(np.sort(suffixes[a:b]), len(vocabulary.content[group[0]]), group[0], length, token)
        elif group:
            _relax_ties(np.unique(np.concatenate([suffixes[slice(*spans[i])] for i in group])),
                        {vocabulary.content[i]: i for i in group}, joined, length, token)
    # Characters without a piece become their bytes.
    for at in np.flatnonzero((length[:-1] > 0) & (token < 0)):
        size = length[at]
        token[at:at + size] = vocabulary.byte_ids[joined[at:at + size]]
        length[at:at + size] = 1
    symbol = length[:-1] > 0
    before = np.r_[0, np.cumsum(symbol)]
    counts = before[starts + sizes] - before[starts]
    ids = token[symbol].astype(np.int32)
    return gather(ids, before[starts], counts, words.index), sums(counts[words.index], words.offsets)


def decode_pieces(ids: np.ndarray, counts: np.ndarray, vocabulary: Pieces) -> pa.Array:
    """The texts of id sequences laid end to end."""
    sizes = np.array([len(c) for c in vocabulary.content], np.int64)
    table = np.frombuffer(b"".join(vocabulary.content), np.uint8)
    data = gather(table, np.cumsum(sizes) - sizes, sizes, ids)
    ends = np.r_[0, np.cumsum(sums(sizes[ids], np.r_[0, np.cumsum(counts)]))].astype(np.int64)
    texts = pa.Array.from_buffers(pa.large_string(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    return pc.utf8_slice_codeunits(texts, 1)  # the space set before each text


def encode_and_decode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_pieces, piece_ids, decoded, round_trip.

    ``decoded`` is the text from the ids alone; ``round_trip`` tells whether it equals the
    text, which only texts with the space mark U+2581 fail. Null and empty texts have no
    pieces and decode to an empty text; null counts as a round trip. Repeated rows are
    encoded alike; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(model_path))
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                ids, counts = encode_pieces(part.column("text"), shared.value)
                decoded = decode_pieces(ids, counts, shared.value)
                ends = np.r_[0, np.cumsum(counts)].astype(np.int32)
                yield pa.record_batch([part.column("doc_id"), pa.array(counts, pa.int64()),
                                       pa.ListArray.from_arrays(ends, pa.array(ids)), decoded.cast(pa.string()),
                                       pc.equal(decoded, pc.fill_null(part.column("text").cast(pa.large_string()), ""))],
                                      names=["doc_id", "n_pieces", "piece_ids", "decoded", "round_trip"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, n_pieces long, piece_ids array<int>, decoded string, round_trip boolean")
