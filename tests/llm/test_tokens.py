"""Token files, counts and pieces against the tokenizer libraries on texts made up for the tests."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cinerank.llm.byte_bpe import encode_texts
from cinerank.llm.piece_codec import decode_pieces, encode_and_decode, encode_pieces, load_pieces
from cinerank.llm.token_counts import count_in_chunks, token_counts
from cinerank.llm.token_files import read_token_files, write_token_files

FOLDER = os.environ["TOKENIZER_DIR"]
BPE = open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8").read()
MODEL = f"{FOLDER}/piece_bpe_32k.model"
PIECES = load_pieces(MODEL)
PARTS = ["a", " the", "ing", " ", "  ", "\n", "\t ", "'s", "1 23", "é", "ß.", "日本", " ", " x", "<|endoftext|>", "\x1c",
         "😀", "aaaa", "        ", "\0", "-->", "Hello", "\r\n ", "ation", "=" * 9, "    return"]
odd_text = st.lists(st.sampled_from(PARTS), max_size=40).map("".join)


def whole(text):
    return Tokenizer.from_str(BPE).encode(text or "", add_special_tokens=False).ids


@settings(max_examples=60, deadline=None)
@given(st.lists(odd_text | st.text(max_size=20), max_size=6))
def test_ids_equal_the_libraries(texts):
    library = Tokenizer.from_str(BPE)
    ids, counts = encode_texts(BPE, pa.array(texts, pa.string()))
    assert ids.tolist() == [i for t in texts for i in library.encode(t, add_special_tokens=False).ids]
    for t in texts:
        assert count_in_chunks(BPE, t, 12, 4) == len(library.encode(t, add_special_tokens=False).ids)
    ids, counts = encode_pieces(pa.array(texts, pa.string()), PIECES)
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])][:len(texts)] == [library.encode(t) for t in texts]
    assert decode_pieces(ids, counts, PIECES).to_pylist() == [t.replace("▁", " ") for t in texts]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(60))) for _ in range(200)]
    texts += [None, "", "x" * 70_000, "word and " * 9000, texts[5]]
    ids = rng.sample(range(-5000, 5000), len(texts))
    return [*zip(ids, texts), (None, "no id"), (ids[0], texts[0])]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, start int, ids string").repartition(3)


def test_token_files_round_trip(spark, rows, tmp_path):
    write_token_files(frame(spark, rows), f"{tmp_path}/files", BPE)
    got = read_token_files(spark, f"{tmp_path}/files").orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i or 0))
    at = 0
    for r in got:
        assert r.start == at and len(r.ids) == 4 * r.n_tokens
        at += r.n_tokens
    want = sorted((i, zlib.crc32(np.array([*whole(t), 0], "<u4").tobytes())) for i, t in rows if i is not None)
    assert sorted((r.doc_id, zlib.crc32(r.ids)) for r in got if r.doc_id is not None) == want
    one = read_token_files(spark, f"{tmp_path}/files", rows[9][0]).collect()
    assert [r for r in got if r.doc_id == rows[9][0]] == one


def test_token_files_of_empty_table(spark, tmp_path):
    write_token_files(frame(spark, []), f"{tmp_path}/none", BPE)
    assert read_token_files(spark, f"{tmp_path}/none").collect() == []


def test_counts(spark, rows):
    got = sorted((tuple(r) for r in token_counts(frame(spark, rows), BPE).collect()), key=str)
    want = [(i, len((t or "").encode()), n := len(whole(t)), n > 1024) for i, t in rows]
    assert got == sorted(want, key=str)
    assert token_counts(frame(spark, []), BPE).collect() == []


def test_pieces(spark, rows):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    got = encode_and_decode(frame(spark, rows), MODEL).collect()
    assert all(r.round_trip for r in got)
    assert sorted(((r.doc_id, r.piece_ids) for r in got), key=str) == sorted(((i, library.encode(t or "")) for i, t in rows), key=str)
    assert encode_and_decode(frame(spark, []), MODEL).collect() == []
