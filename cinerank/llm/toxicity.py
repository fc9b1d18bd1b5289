"""Toxicity of documents by a small convolutional text classifier, trained in numpy.

Each word is the sum of two hashed embeddings, of the word and of its first bytes. Filters
of several widths run over the words, and the strongest response of each filter anywhere in
a text feeds a logistic output. Filters are linear, so scoring looks up each word's
responses in a table instead of multiplying embeddings.

The classifier is fitted on at most ``SAMPLE_DOCUMENTS`` labelled documents of at most
``SAMPLE_WORDS`` words, less a fifth. All other labelled documents, long ones included, set a
threshold for each language. Every document is scored over its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.words import NOT_ALPHANUMERIC, find_words, run_hashes, text_slices

SAMPLE_DOCUMENTS = 6000
SAMPLE_WORDS = 2000
BUCKET_BITS = 15
PREFIX_BYTES = 4
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
EPOCHS = 8
#: Words whose filter responses are held at a time.
SCORED_WORDS = 1 << 17
#: Toxic documents outside the fit from which on a language gets a threshold of its own.
LEAST_TOXIC = 10
#: Equal steps of the score at which thresholds may lie.
SCORE_BINS = 1000
#: Labels, 16 bytes each, up to which they are broadcast to the texts.
MOST_BROADCAST = 1_000_000


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two table rows for each word, and where each text's words begin.

    Blank words follow every text, so that the widest filter fits the shortest text.
    """
    words = find_words(texts, NOT_ALPHANUMERIC, lower=True)
    prefix = run_hashes(words.fold.astype(np.uint64)[words.data] + np.uint64(1), words.starts,
                        np.minimum(words.starts + PREFIX_BYTES, words.ends), 2)
    rows = np.stack([words.hashes() >> np.uint64(64 - BUCKET_BITS),
                     (prefix >> np.uint64(64 - BUCKET_BITS)) + np.uint64(1 << BUCKET_BITS)]).astype(np.int32)
    blank, pad = 2 << BUCKET_BITS, max(WIDTHS)
    return (np.insert(rows, np.repeat(words.offsets[1:], pad), blank, axis=1),
            words.offsets + pad * np.arange(len(words.offsets)))


@dataclass
class Classifier:
    """Weights of the network and the thresholds of each language."""

    embed: np.ndarray
    taps: list[np.ndarray]  # for each width: (width, dimensions, filters)
    bias: np.ndarray
    out: np.ndarray
    base: float
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.5

    @classmethod
    def fresh(cls, seed: int, base: float) -> Classifier:
        rng = np.random.default_rng(seed)
        embed = rng.normal(0, 0.1, ((2 << BUCKET_BITS) + 1, DIMENSIONS)).astype(np.float32)
        embed[-1] = 0
        taps = [rng.normal(0, 0.5, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        return cls(embed, taps, np.zeros(len(WIDTHS) * FILTERS, np.float32),
                   np.full(len(WIDTHS) * FILTERS, 0.5, np.float32), base)

    def responses(self, rows: np.ndarray, starts: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
        """Each word's response of every filter that starts there; ``table`` has them by bucket."""
        if table is None:
            own = (self.embed[rows[0]] + self.embed[rows[1]]) @ self.by_tap()
        else:
            own = table[rows[0]] + table[rows[1]]
        out, at = np.empty((rows.shape[1], len(WIDTHS) * FILTERS), np.float32), 0
        for k, width in enumerate(WIDTHS):
            total = own[:, at:at + FILTERS].copy()
            for j in range(1, width):
                total[:-j] += own[j:, at + j * FILTERS:at + (j + 1) * FILTERS]
            out[:, k * FILTERS:(k + 1) * FILTERS] = total
            at += width * FILTERS
        # A filter never starts on the blanks at the end of a text, but on the first one.
        for j in range(1, max(WIDTHS)):
            blank = starts[1:] - j
            out[blank[(blank >= 0) & (blank < len(out))]] = -np.inf
        return out

    def by_tap(self) -> np.ndarray:
        return np.concatenate([t for taps in self.taps for t in taps], axis=1)

    def scores(self, texts: pa.Array, table: np.ndarray) -> np.ndarray:
        rows, starts = word_buckets(texts)
        if len(starts) == 1:
            return np.zeros(0)
        best = np.full((len(starts) - 1, len(self.bias)), -np.inf, np.float32)
        for a in range(0, rows.shape[1], SCORED_WORDS):  # a long text passes in parts that overlap by a filter
            b = min(a + SCORED_WORDS, rows.shape[1])
            found = self.responses(rows[:, a:b + max(WIDTHS) - 1], starts - a, table)[:b - a]
            first, end = np.searchsorted(starts, a, "right") - 1, np.searchsorted(starts, b)
            own = np.maximum.reduceat(found, np.maximum(starts[first:end] - a, 0))
            best[first:end] = np.maximum(best[first:end], own)
        return _sigmoid(np.maximum(best + self.bias, 0) @ self.out + self.base)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x.astype(np.float64), -40, 40)))


def fit(texts: list[np.ndarray], toxic: np.ndarray, seed: int = 1, batch: int = 32, rate: float = 0.1) -> Classifier:
    """Train on texts given as the two-row arrays of :func:`word_buckets`, by Adagrad."""
    share = np.clip(toxic.mean() if len(toxic) else 0.5, 0.01, 0.99)
    model = Classifier.fresh(seed, float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    squares = [np.full_like(x, 1e-3) for x in (model.embed, *model.taps, model.bias, model.out)]

    def step(which: int, weights: np.ndarray, gradient: np.ndarray, at=slice(None)) -> None:
        squares[which][at] += gradient ** 2
        weights[at] -= rate * gradient / np.sqrt(squares[which][at])

    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for a in range(0, len(order), batch):
            some = order[a:a + batch]
            rows = np.concatenate([texts[i] for i in some], axis=1)
            starts = np.r_[0, np.cumsum([texts[i].shape[1] for i in some])]
            found = model.responses(rows, starts)
            place = np.stack([x + found[x:y].argmax(0) for x, y in zip(starts, starts[1:])])
            best = np.take_along_axis(found, place, 0) + model.bias
            active = np.maximum(best, 0)
            error = (_sigmoid(active @ model.out + model.base) - toxic[some]).astype(np.float32) / len(some)
            back = error[:, None] * model.out * (best > 0)
            step(len(squares) - 1, model.out, active.T @ error + 1e-4 * model.out)
            step(len(squares) - 2, model.bias, back.sum(0))
            where, pull = [], []
            for k, taps in enumerate(model.taps):
                own, at = back[:, k * FILTERS:(k + 1) * FILTERS], place[:, k * FILTERS:(k + 1) * FILTERS]
                grown = np.zeros_like(taps)
                for j in range(len(taps)):
                    both = rows[:, at + j]
                    word = model.embed[both[0]] + model.embed[both[1]]
                    grown[j] = np.einsum("nf,nfd->df", own, word)
                    for one in both:
                        where.append(one.ravel())
                        pull.append((own[:, :, None] * taps[j].T).reshape(-1, DIMENSIONS))
                step(1 + k, taps, grown)
            where, spot = np.unique(np.concatenate(where), return_inverse=True)
            total = np.zeros((len(where), DIMENSIONS), np.float32)
            np.add.at(total, spot, np.concatenate(pull))
            step(0, model.embed, total, where)
            model.embed[-1] = 0
            model.base -= rate * float(error.sum())
    return model


def _best_threshold(counts: np.ndarray) -> float:
    """The middle of the widest range in which the most documents are judged right.

    ``counts`` has the clean and the toxic documents of each score bin.
    """
    clean, toxic = counts
    right = np.r_[0, np.cumsum(clean)] + toxic.sum() - np.r_[0, np.cumsum(toxic)]
    edges = np.flatnonzero(np.diff(np.r_[False, right == right.max(), False]))
    first, end = edges[::2], edges[1::2]
    widest = np.argmax(end - first)
    return float((first[widest] + end[widest] - 1) // 2) / SCORE_BINS


def _set_thresholds(model: Classifier, texts: DataFrame, examples: DataFrame) -> None:
    """Set the thresholds of ``model`` from the scores of all ``examples``."""
    if examples.count() <= MOST_BROADCAST:
        scored = score_toxicity(texts.join(F.broadcast(examples), "doc_id"), model)
    else:  # moving scores to the labels is cheaper than moving texts
        scored = score_toxicity(texts, model).join(examples, "doc_id")
    place = F.least(F.floor(F.col("score") * SCORE_BINS), F.lit(SCORE_BINS - 1)).cast("int")
    total, by_lang = np.zeros((2, SCORE_BINS), np.int64), {}
    for row in scored.groupBy("lang", (F.col("toxic") != 0).cast("int").alias("toxic"), place.alias("place")).count().collect():
        total[row["toxic"], row["place"]] += row["count"]
        if row["lang"] is not None:
            by_lang.setdefault(row["lang"], np.zeros_like(total))[row["toxic"], row["place"]] = row["count"]
    if total.any():
        model.threshold = _best_threshold(total)
    model.thresholds = {lang: _best_threshold(own) for lang, own in by_lang.items() if own[1].sum() >= LEAST_TOXIC}


def train_classifier(docs: DataFrame, labels: DataFrame, usable: Column | None = None, id_col: str = "doc_id",
                     text_col: str = "text", lang_col: str = "lang", label_col: str = "toxic",
                     thresholds: bool = True) -> Classifier:
    """Fit on a bounded, repeatable sample of the labelled documents for which ``usable`` holds.

    All others of them set the thresholds, unless ``thresholds`` is false. Rows without id, text or label are no examples. Without any example, every score is the same.
    """
    examples = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("toxic")).dropna()
    if usable is not None:
        examples = examples.filter(usable)
    sample = examples.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(SAMPLE_DOCUMENTS)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                        F.col(lang_col).cast("string").alias("lang")).dropna(subset=["doc_id", "text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows, starts = word_buckets(part.column("text"))
                yield pa.record_batch([part.column("doc_id"), part.column("toxic"),
                                       pa.array([rows[:, a:b].tobytes() if b - a <= SAMPLE_WORDS else None
                                                 for a, b in zip(starts, starts[1:])], pa.binary())],
                                      names=["doc_id", "toxic", "rows"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    # The sample has a fixed size, so it may be broadcast.
    found = (texts.join(F.broadcast(sample), "doc_id").mapInArrow(run, f"doc_id {kind}, toxic int, rows binary")
             .filter("rows is not null").orderBy(F.xxhash64("doc_id"), "rows", "toxic").limit(SAMPLE_DOCUMENTS).collect())
    sets = [np.frombuffer(r.rows, np.int32).reshape(2, -1) for r in found]
    toxic = np.array([r.toxic for r in found], np.float32)
    held = np.arange(len(found)) % 5 == 4
    model = fit([s for s, h in zip(sets, held) if not h], toxic[~held])
    if thresholds:
        fitted = docs.sparkSession.createDataFrame([(r.doc_id,) for r, h in zip(found, held) if not h], f"doc_id {kind}")
        _set_thresholds(model, texts, examples.join(F.broadcast(fitted), "doc_id", "left_anti"))
    return model


def score_toxicity(docs: DataFrame, model: Classifier, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with a column ``score`` (0 to 1) in place of any of that name.

    The score depends on the text alone. Null, empty and wordless texts get the score of no words.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, model.embed @ model.by_tap()))
    names = [c for c in docs.columns if c not in ("score", text_col)]
    schema = docs.select(*[F.col(f"`{c}`") for c in names], F.lit(0.0).alias("score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, table = shared.value
        for batch in batches:
            for part in text_slices(batch, text_col):
                yield pa.record_batch([*map(part.column, names), pa.array(model.scores(part.column(text_col), table))],
                                      names=[*names, "score"])

    return docs.select(*[F.col(f"`{c}`") for c in names], text_col).mapInArrow(run, schema)


def drop_toxic(docs: DataFrame, model: Classifier, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that score below the threshold of their language, columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast((model, model.embed @ model.by_tap()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, table = shared.value
        for batch in batches:
            for part in text_slices(batch, text_col):
                most = [model.thresholds.get(x, model.threshold) for x in part.column(lang_col).to_pylist()]
                yield part.filter(pa.array(model.scores(part.column(text_col), table) < np.array(most)))

    return docs.mapInArrow(run, docs.schema)
