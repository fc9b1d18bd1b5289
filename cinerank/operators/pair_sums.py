"""Sums over the common raters of movie pairs, taken where the ratings of a pair meet.

Movies are numbered by falling popularity and dealt into parts. Each user's ratings travel to every
part that holds one of the user's movies, once, as far as the least popular of them: a popular movie
makes no large part, and each pair of ratings meets in one part only. Ratings travel as compressed
columns, in about two bytes for each pair. Requests (movies whose rating is to be predicted) travel
along, so that each meets the user's ratings and the sums of the pair in the same task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

#: Pairs of ratings summed in one part, some 300 MB at most.
PART_PAIRS = 4_000_000
#: Ratings of whole users packed at a time, and pairs or ratings spread out at a time.
PACKED_ROWS = 500_000
MOST_AT_ONCE = 2_000_000
OUTPUT_ROWS = 100_000
_PACKS = "part int, users int, ratings int, pack binary"
_SUMS = "movie_a int, movie_b int, n_common long, sum_ab double, sum_a double, sum_b double"
_CANDIDATES = f"user_id long, neighbor_rating double, {_SUMS}"
_NO_USER = np.iinfo(np.int64).min


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``size`` numbers from each ``start`` on, one range after the other."""
    end = np.cumsum(size)
    return np.arange(end[-1] if len(end) else 0) + np.repeat(start - end + size, size)


def _slices(size: np.ndarray, most: int) -> Iterator[slice]:
    """Slices that cover ``size`` in order, each with a sum of at most ``most`` or a single entry."""
    end, a = np.cumsum(size), 0
    while a < len(size):
        b = max(a + 1, int(np.searchsorted(end, (end[a - 1] if a else 0) + most, "right")))
        yield slice(a, b)
        a = b


def _pack(*columns: np.ndarray) -> bytes:
    """The columns as one compressed string; bytes of equal weight stand together."""
    planes = [np.ascontiguousarray(c).view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns]
    return pa.Codec("zstd", 1).compress(b"".join(planes), asbytes=True)


def _unpack(pack: bytes, kinds: list[tuple[str, int]]) -> Iterator[np.ndarray]:
    """The columns of :func:`_pack`, given their types and lengths."""
    widths = [np.dtype(kind).itemsize for kind, _ in kinds]
    planes = np.frombuffer(pa.Codec("zstd").decompress(pack, sum(w * n for w, (_, n) in zip(widths, kinds))), np.uint8)
    at = 0
    for w, (kind, n) in zip(widths, kinds):
        yield np.ascontiguousarray(planes[at:at + w * n].reshape(w, n).T).view(kind).ravel()
        at += w * n


def _whole_users(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of at least ``PACKED_ROWS`` rows, except the last, cut between users."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        user = batch.column(0).fill_null(_NO_USER)
        held.append([c.to_numpy(zero_copy_only=False) for c in (user, *batch.columns[1:])])
        if sum(len(c[0]) for c in held) >= PACKED_ROWS:
            rows = [np.concatenate(c) for c in zip(*held)]
            cut = int(np.searchsorted(rows[0], rows[0][-1]))
            held = [[c[cut:] for c in rows]]
            if cut:
                yield [c[:cut] for c in rows]
    if held:
        yield [np.concatenate(c) for c in zip(*held)]


def _deal(parts: int) -> Callable:
    """Send ratings, sorted by user and movie number, to the parts that need them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for user, movie, rating, asked in _whole_users(batches):
            new = np.r_[True, user[1:] != user[:-1]][:len(user)]
            own = np.cumsum(new) - 1
            start = np.flatnonzero(new)[own]
            key = (movie % parts).astype(np.int64) * len(user) + own
            order = np.argsort(key, kind="stable")
            last = order[np.r_[key[order][1:] != key[order][:-1], True][:len(order)]]
            last = last[last > start[last]]
            part, size = movie[last] % parts, last - start[last] + 1
            edges = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]) if len(part) else []
            rows = []
            for a, b in zip(edges[:-1], edges[1:]):
                for some in _slices(size[a:b], MOST_AT_ONCE):
                    users, sizes = last[a:b][some], size[a:b][some]
                    at = _ranges(start[users], sizes)
                    names = user[users] if asked.any() else np.zeros(len(users), np.int64)
                    rows.append((part[a], len(users), len(at), _pack(
                        np.diff(names, prepend=0), sizes.astype(np.int32), np.diff(movie[at], prepend=np.int32(0)), asked[at], rating[at])))
            for a in range(0, len(rows), 1000):
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows[a:a + 1000]), (pa.int32(), pa.int32(), pa.int32(), pa.binary()))],
                                      ["part", "users", "ratings", "pack"])
    return run


def _meet(pack: dict, parts: int, most: int) -> Iterator[tuple[list[np.ndarray], list[np.ndarray]]]:
    """Pairs of ratings (key, two ratings) and of a request and a rating (key, user, rating, whether
    the request has the greater number); a key has the greater movie number first."""
    users, n = pack["users"], pack["ratings"]
    user, size, movie, asked, rating = _unpack(pack["pack"], [("i8", users), ("i4", users), ("i4", n), ("?", n), ("f8", n)])
    user, movie = np.cumsum(user), np.cumsum(movie, dtype=np.int32).astype(np.int64)
    start = np.repeat(np.cumsum(size) - size, size)
    before = np.arange(n) - start
    here = np.flatnonzero((movie % parts == pack["part"]) & (before > 0))
    for some in _slices(before[here], most):
        a = np.repeat(here[some], before[here[some]])
        b = _ranges(start[here[some]], before[here[some]])
        key = movie[a] << 32 | movie[b]
        apart, asked_a, asked_b = movie[a] != movie[b], asked[a], asked[b]
        both = apart & ~(asked_a | asked_b)
        one = np.flatnonzero(apart & (asked_a ^ asked_b))
        owner = np.searchsorted(np.cumsum(size), a[one], "right")
        yield ([key[both], rating[a[both]], rating[b[both]]],
               [key[one], user[owner], np.where(asked_a[one], rating[b[one]], rating[a[one]]), asked_a[one]])


def _joined(met: Iterator[tuple], most: int) -> Iterator[list[list[np.ndarray]]]:
    """The same pairs in fewer pieces, of ``most`` pairs or little more."""
    some, n = [], 0
    for pairs in met:
        some.append(pairs)
        n += len(pairs[0][0])
        if n >= most:
            yield [[np.concatenate(c) for c in zip(*kind)] for kind in zip(*some)]
            some, n = [], 0
    if some:
        yield [[np.concatenate(c) for c in zip(*kind)] for kind in zip(*some)]


def _add_up(key: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """The distinct keys in order, and the sum of each value over equal keys."""
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][:len(key)])
    return [key[first], *[np.add.reduceat(v[order], first) if len(first) else v for v in values]]


def _sum_pairs(parts: int, most: int, wanted: bool) -> Callable:
    """Sum the pairs of one part; ``wanted``: return its requests with the sums of their pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, requests = [], []
        met = (pairs for batch in batches for pack in batch.to_pylist() for pairs in _meet(pack, parts, most))
        for pairs, found in _joined(met, most):
            key, a, b = pairs
            sums.append(_add_up(key, np.ones(len(key), np.int64), a * b, a, b))
            requests.append(found)
        if not sums:
            return
        total = _add_up(*(np.concatenate(c) for c in zip(*sums))) if len(sums) > 1 else sums[0]
        sums.clear()
        if not wanted:
            for a in range(0, len(total[0]), OUTPUT_ROWS):
                key, *values = (c[a:a + OUTPUT_ROWS] for c in total)
                yield _batch(_SUMS, (key >> 32).astype(np.int32), (key & 0xFFFFFFFF).astype(np.int32), *values)
            return
        for key, user, rating, greater in requests:
            at = np.searchsorted(total[0], key)
            at[at == len(total[0])] = 0
            known = total[0][at] == key if len(total[0]) else np.zeros(len(key), bool)
            n, ab, a, b = (np.where(known, v[at], 0) if len(v) else np.zeros(len(key), v.dtype) for v in total[1:])
            high, low = (key >> 32).astype(np.int32), (key & 0xFFFFFFFF).astype(np.int32)
            yield _batch(_CANDIDATES, user, rating, np.where(greater, high, low), np.where(greater, low, high),
                         n, ab, np.where(greater, a, b), np.where(greater, b, a))
    return run


def _batch(schema: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c) for c in columns], [c.split()[0] for c in schema.split(", ")])


def pair_sums(ratings: DataFrame, n_ratings: int, n_pairs: float, most: int = MOST_AT_ONCE, wanted: bool = False) -> DataFrame:
    """Sums over the common raters of each pair of movies that has one.

    ``ratings`` has user_id, movie (its number from 0 on, by falling popularity), rating and asked (true
    for a request, whose rating isn't read). Returns movie_a, movie_b, n_common, sum_ab, sum_a and sum_b.
    With ``wanted``, there is one row for each request (movie_a) and other rating of its user (movie_b),
    with user_id and neighbor_rating; the sums are 0 without a common rater. ``n_ratings`` and
    ``n_pairs`` (pairs of ratings of one user) set the number of tasks.
    """
    spark = ratings.sparkSession
    ship_package(spark)
    least = spark.sparkContext.defaultParallelism
    parts = max(least, 1 + int(n_pairs) // PART_PAIRS)
    packs = (ratings.select("user_id", F.col("movie").cast("int"), "rating", "asked")
             .repartition(max(least, 1 + n_ratings // PACKED_ROWS), "user_id").sortWithinPartitions("user_id", "movie")
             .mapInArrow(_deal(parts), _PACKS))
    return packs.repartitionById(parts, F.col("part")).mapInArrow(_sum_pairs(parts, most, wanted), _CANDIDATES if wanted else _SUMS)
