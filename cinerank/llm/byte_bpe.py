"""Token ids of whole texts from a byte-level BPE file of the tokenizers library.

Such a tokenizer never joins text across a space that follows a visible character, so each
distinct word is encoded once per slice of text, and each process keeps the ids of the words
it met first for later slices. Tokenizers with a normalizer, or with added tokens that reach
across spaces, encode whole texts.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cinerank.llm.distinct import cut_at_spaces, gather, sums
from cinerank.llm.words import text_bytes

#: Text encoded at a time; more text has fewer distinct words for its length.
SLICE_BYTES = 8 << 20
BATCH_WORDS = 20_000
#: Words whose ids a process keeps, about 40 bytes each. Others are encoded in each slice.
MOST_KNOWN_WORDS = 1_000_000
#: UTF-8 of the white space outside ASCII.
WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, without truncation or padding, one per process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def splits_at_spaces(definition: str) -> bool:
    """Whether words can be encoded apart: plain byte-level BPE, added tokens without spaces."""
    spec = json.loads(definition)
    rule = spec["pre_tokenizer"] or {}
    return (spec["normalizer"] is None and rule.get("type") == "ByteLevel" and rule.get("use_regex", True)
            and not rule["add_prefix_space"]
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in spec["added_tokens"]))


@dataclass
class KnownWords:
    """Words of earlier slices. ``ids`` holds those of all words, ``counts`` of them each."""

    words: pa.Array
    ids: np.ndarray
    counts: np.ndarray


@lru_cache(maxsize=1)
def _known_words(definition: str) -> KnownWords:
    """The known words of this process, which :func:`_encode_words` adds to."""
    return KnownWords(pa.array([], pa.large_binary()), np.zeros(0, np.uint32), np.zeros(0, np.int64))


def _encode_words(definition: str, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, and where those of each distinct word start and how many they are."""
    tokenizer, known = load_tokenizer(definition), _known_words(definition)
    place = pc.fill_null(pc.index_in(words, known.words), -1).to_numpy().astype(np.int64)
    new = np.flatnonzero(place < 0)
    texts, ids, counts = words.take(pa.array(new)).cast(pa.large_string()), [known.ids], [known.counts]
    for start in range(0, len(new), BATCH_WORDS):  # an encoding takes far more memory than its ids
        found = [x.ids for x in tokenizer.encode_batch_fast(texts.slice(start, BATCH_WORDS).to_pylist(), add_special_tokens=False)]
        counts.append(np.fromiter(map(len, found), np.int64, len(found)))
        ids.append(np.fromiter(chain.from_iterable(found), np.uint32, counts[-1].sum()))
    ids, counts = np.concatenate(ids), np.concatenate(counts)
    starts = np.cumsum(counts) - counts
    old = len(known.words)
    place[new] = old + np.arange(len(new))
    size = min(old + len(new), MOST_KNOWN_WORDS)
    if size > old:
        known.words = pa.concat_arrays([known.words, words.take(pa.array(new[:size - old]))])
        known.ids, known.counts = ids[:counts[:size].sum()].copy(), counts[:size].copy()
    return ids, starts[place], counts[place]


def encode_texts(definition: str, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids, and the number of ids of each text. Null texts have none."""
    tokenizer = load_tokenizer(definition)
    if not splits_at_spaces(definition):
        found = tokenizer.encode_batch_fast([x or "" for x in texts.to_pylist()], add_special_tokens=False)
        counts = np.array([len(x) for x in found], np.int64)
        return np.fromiter(chain.from_iterable(x.ids for x in found), np.uint32, counts.sum()), counts
    after = np.ones(256, bool)
    after[[32, *range(9, 14), *range(0x1C, 0x20)]] = False
    raw = text_bytes(texts)[0].tobytes()
    if any(s in raw for s in WIDE_SPACES):
        after[128:] = False
    words = cut_at_spaces(texts, after)
    ids, starts, counts = _encode_words(definition, words.pieces)
    return gather(ids, starts, counts, words.index), sums(counts[words.index], words.offsets)
