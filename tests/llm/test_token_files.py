"""Stored token ids against the public tokenizer library, and exact round trips of planes."""

from __future__ import annotations

import os

import numpy as np
import pytest

from formcast.llm.queries import tokenizer_file
from formcast.llm.token_files import from_planes, read_byte_coder, read_documents, read_span, to_planes, write_token_files

TEXTS = [None, "", "plain words, it's 3 o'clock", "naïve  façade\n\n\tß 東京 🙂🙂", "a <|endoftext|> b", " " * 3000,
         "x" * 30_000, "word " * 5000, "​\x00odd﻿", "Ünïcödé " * 40]


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_planes_round_trip(plane_bits):
    r = np.random.default_rng(1)
    for ids in (r.integers(0, 50_257, 1003), np.array([2**32 - 1, 0, 7]), np.zeros(9), np.array([5])):
        planes = to_planes(ids.astype(np.uint32), plane_bits)
        assert len(planes) == 32 // plane_bits
        assert from_planes(planes, len(ids)).tolist() == ids.tolist()


@pytest.mark.parametrize("plane_bits, block", [(8, 1000), (1, 64), (8, 1 << 16)])
def test_documents_come_back(spark, tmp_path, plane_bits, block):
    from tokenizers import Tokenizer

    file = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    rows = [(3 * k, t, "x") for k, t in enumerate(TEXTS)] + [(None, "no id", "x"), (6, "again", "x"), (6, TEXTS[2], "x")]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string, start string").repartition(4)
    path = os.path.join(tmp_path, "tokens")
    write_token_files(docs, read_byte_coder(file), path, block=block, plane_bits=plane_bits)
    got = sorted(read_documents(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, 0, 3, 6, 6, 6, 9, 12, 15, 18, 21, 24, 27]
    ids = [np.frombuffer(r.token_ids, "<u4").tolist() for r in got]
    assert [r.n_tokens for r in got] == [len(i) for i in ids]
    assert [r.start for r in got] == [sum(map(len, ids[:k])) for k in range(len(ids))]
    want = [(d, library.encode(t or "", add_special_tokens=False).ids + [0]) for d, t, _ in rows]
    assert sorted((str(r.doc_id), i) for r, i in zip(got, ids)) == sorted((str(d), i) for d, i in want)
    flat = [i for doc in ids for i in doc]
    for start, n in ((0, 10), (990, 40), (len(flat) - 5, 50), (len(flat), 3)):
        assert read_span(spark, path, start, n).tolist() == flat[start:start + n]


def test_empty_table(spark, tmp_path):
    path = os.path.join(tmp_path, "none")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), read_byte_coder(tokenizer_file("byte_bpe_50k.json")), path)
    assert read_documents(spark, path).count() == 0 and len(read_span(spark, path, 0, 5)) == 0
