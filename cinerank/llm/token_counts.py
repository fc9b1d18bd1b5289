"""Token counts of whole texts; huge texts are encoded as overlapping chunks.

A byte-level BPE tokenizer first cuts text into words, left to right, and looks no further
than the character after a word. When two chunks both end a word at the same place inside
their overlap, everything after it depends on the text after it alone. The chunks are spliced
there: ids before it come from the left chunk, ids after it from the right one. Where the
overlap holds no such place, the right chunk is encoded again from further left, at worst
from the last splice, which always fits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.byte_bpe import SLICE_BYTES, encode_texts, load_tokenizer, splits_at_spaces
from cinerank.llm.words import text_slices

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 1 << 9


def _word_ends(text: str, start: int, encoding, margin: int) -> dict[int, int]:
    """Places where a chunk surely ends a word on a visible character, with the ids up to there."""
    words, offsets = encoding.word_ids, encoding.offsets
    limit = start + max((o[1] for o in offsets), default=0) - margin
    return {end: k + 1 for k, (_, own) in enumerate(offsets[:-1])
            if words[k] != words[k + 1] and (end := start + own) <= limit and not text[end - 1].isspace()}


def count_in_chunks(definition: str, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Number of ids of ``text``, equal to encoding it whole."""
    tokenizer = load_tokenizer(definition)
    margin = 1 + max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)
    starts = range(0, max(1, len(text) - overlap), chunk - overlap)
    encoded = tokenizer.encode_batch([text[s:s + chunk] for s in starts], add_special_tokens=False)
    total, left, splice, skipped = 0, encoded[0], 0, 0  # left counts from id number ``skipped``, at place ``splice``
    left_start = 0
    for start, right in zip(starts[1:], encoded[1:]):
        end, wider = start + chunk, overlap
        sure = {p: k for p, k in _word_ends(text, left_start, left, margin).items() if p > splice}
        while True:
            both = sure.keys() & _word_ends(text, start, right, 0).keys()
            if both:
                at = max(both)
                total += sure[at] - skipped
                splice, skipped = at, _word_ends(text, start, right, 0)[at]
                break
            if start <= splice:  # encoded from the last splice on: nothing of the left chunk is needed
                skipped = 0
                break
            wider *= 2
            start = max(splice, start - wider)
            right = tokenizer.encode(text[start:end], add_special_tokens=False)
        left, left_start = right, start
    return total + len(left) - skipped


def token_counts(docs: DataFrame, definition: str, limit: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit``).

    ``definition`` is the JSON text of a tokenizers file. Null and empty texts have 0 of
    both. Strings of special tokens inside texts count as the library counts them. Repeated
    rows are counted alike; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                texts = pc.fill_null(part.column("text"), "")
                huge = pc.greater(pc.utf8_length(texts), CHUNK_CHARS).to_numpy(zero_copy_only=False) & splits_at_spaces(shared.value)
                counts = encode_texts(shared.value, pc.if_else(pa.array(huge), "", texts))[1]
                for i in np.flatnonzero(huge):
                    counts[i] = count_in_chunks(shared.value, texts[int(i)].as_py())
                yield pa.record_batch([part.column("doc_id"), pc.binary_length(texts).cast(pa.int64()),
                                       pa.array(counts, pa.int64()), pa.array(counts > limit)],
                                      names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
