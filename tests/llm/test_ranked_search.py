"""Ranked search against a plain score of every document for every query, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from formcast.llm import ranked_search
from formcast.llm.ranked_search import search_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_search(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    words = [(d, Counter(WORD.findall(lower(t)))) for d, t in docs]
    n_docs = sum(1 for _, c in words if c)
    total = sum(sum(c.values()) for _, c in words)
    holding = Counter(w for _, c in words for w in c)
    out = []
    for q, text in queries:
        scores = []
        for d, c in words:
            n = sum(c.values())
            m = 100 - 25 + (25 * n * n_docs) // max(total, 1)
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1)))
                    * ((10**9 * c[w]) // (1000 * c[w] + 12 * m)) for w in WORD.findall(lower(text)) if c[w])
            if s > 0 and d is not None:
                scores.append((-s, d))
        out += [(q, r, d, -s) for r, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return out


def made_up(seed: int, n: int) -> list[tuple]:
    r = random.Random(seed)
    vocabulary = [f"w{int(r.paretovariate(0.6))}" for _ in range(4000)]
    docs = [(i, " ".join(r.choices(vocabulary, k=r.randint(0, 60)))) for i in range(n)]
    # A third of all documents are one text.
    docs[n // 2:n // 2 + n // 3] = [(i, docs[0][1] + " same") for i in range(n // 2, n // 2 + n // 3)]
    return docs + [(n, None), (n + 1, ""), (5, docs[5][1]), (None, docs[6][1]), (n + 2, "ÉTÉ Été x_y-Z9\x00q"), (n + 3, "w1 " * 50_000)]


@pytest.mark.parametrize("shard, block", [(16_384, 64), (100, 4)])
def test_search_equals_plain_scores(spark, monkeypatch, shard, block):
    monkeypatch.setattr(ranked_search, "SHARD", shard)
    monkeypatch.setattr(ranked_search, "BLOCK", block)
    docs = made_up(1, 900)
    queries = [(f"q{i}", t) for i, (_, t) in enumerate(made_up(2, 25)[:25])] + [
        ("none", None), ("empty", ""), ("odd", "été Z9 z9"), ("unknown", "nowhere"), ("same", "same SAME")]
    df = spark.createDataFrame([(d, t, 1.0, "x") for d, t in docs], "doc_id long, text string, score double, words string")
    got = search_texts(df.repartition(6), spark.createDataFrame(queries, "item_id string, text string"), k=7, query_block=11)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(plain_search(docs, queries, 7))


def test_few_documents_are_scored():
    """Blocks of documents that can't be among the best are skipped."""
    import numpy as np

    docs = [t for _, t in made_up(3, 5000)[:4000]]
    queries, vocabulary = ranked_search.Queries.of(docs[:40])
    rows = [[(vocabulary[w], c) for w, c in Counter(t.encode().split()).items() if w in vocabulary] for t in docs]
    flat = np.array([p for row in rows for p in row])
    weights = np.array([ranked_search.word_weight(4000, n) for n in np.bincount(flat[:, 0])])
    weighed = weights[flat[:, 0]] * ranked_search.saturated(flat[:, 1], np.full(len(flat), 30), 4000, 120_000)
    shard = ranked_search.Shard(np.arange(len(docs)), np.r_[0, np.cumsum([len(r) for r in rows])], flat[:, 0], weighed,
                                len(vocabulary))
    q, _, score = shard.best(queries, np.zeros(40, np.int64), 5)
    least = np.array([score[q == k].min() if (q == k).any() else 0 for k in range(40)])
    scored = []
    plain = shard.scores
    shard.scores = lambda documents, *a: scored.append(len(documents)) or plain(documents, *a)
    again = shard.best(queries, least, 5)
    assert again[2].tolist() == score.tolist()
    assert sum(scored) < 0.5 * 40 * len(docs)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert search_texts(docs.where("false"), queries).count() == 0
    assert search_texts(docs, queries.where("false")).count() == 0
