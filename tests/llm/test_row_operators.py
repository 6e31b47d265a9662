"""Sharding, near-duplicate groups, components and top-k search against brute force on made-up rows."""

from __future__ import annotations

import random

import numpy as np

from formcast.llm.components import connected_components
from formcast.llm.near_duplicates import group_near_duplicates
from formcast.llm.sharding import assign_shards, permute
from formcast.llm.top_k import largest_inner_products


def test_permutation_is_one_to_one():
    for n in (1, 2, 3, 17, 1000, 4097):
        image = permute(np.arange(n), n, seed=5)
        assert sorted(image.tolist()) == list(range(n))
    assert permute(np.arange(1000), 1000, 5).tolist() != permute(np.arange(1000), 1000, 6).tolist()


def test_shards_are_even_and_reproducible(spark):
    rows = [(k, "x") for k in range(500)] + [(7, "x")] * 200 + [(None, "y")] * 3
    df = spark.createDataFrame(rows, "doc_id long, Shard string")
    first = assign_shards(df.repartition(5), "doc_id", 7, seed=3).collect()
    again = assign_shards(df.repartition(3), "doc_id", 7, seed=3).collect()
    key = lambda r: (r.shard, r.slot, r.doc_id or -1)
    assert sorted(map(key, first)) == sorted(map(key, again)) and len(first) == len(rows)
    sizes = [sorted(r.slot for r in first if r.shard == s) for s in range(7)]
    assert all(slots == list(range(len(slots))) for slots in sizes)
    assert max(map(len, sizes)) - min(map(len, sizes)) <= 1
    assert assign_shards(df.where("false"), "doc_id", 7).count() == 0


def naive_groups(links, nodes):
    of = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(of[a], of[b])
            if (of[a], of[b]) != (low, low):
                of[a] = of[b] = low
                changed = True
    return of


def test_components_of_chains_and_stars(spark):
    r = random.Random(4)
    edges = ([(k, k + 1) for k in range(60)] + [(1000, 1000 + k) for k in range(1, 50)] + [(5000, 5000)]
             + [(r.randint(2000, 2100), r.randint(2000, 2100)) for _ in range(60)])
    edges = [(a, b) for a, b in edges if a != b] + edges[-1:]
    found = {x.node: x.component for x in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    real = [(a, b) for a, b in edges if a != b]
    assert found == naive_groups(real, {n for e in real for n in e})


def test_near_duplicate_groups_match_brute_force(spark):
    r = random.Random(8)
    word = lambda: "".join(r.choices("abcdefgh", k=4))
    texts = [None, "", "  \n", "One two", "one  TWO", "one two three"]
    for size in (1, 1, 2, 3, 25):
        base = [word() for _ in range(60)]
        for _ in range(size):
            copy = list(base)
            for _ in range(r.randint(0, 4)):
                copy[r.randrange(len(copy))] = word()
            texts += [" ".join(copy)] * r.choice([1, 1, 2])
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, n_shingles int")
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set())
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and
             100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    wanted = naive_groups(links, range(len(texts)))
    rows = group_near_duplicates(docs, words_each=3).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id, x.kept) for x in rows} == {
        k: (len(sets[k]), wanted[k], wanted[k] == k) for k in range(len(texts))}
    assert group_near_duplicates(docs.where("false")).count() == 0


def test_top_k_matches_brute_force(spark):
    r = np.random.default_rng(2)
    vectors = np.round(r.normal(0, 1, (400, 20)), 1)
    vectors[50:90] = vectors[50]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(900, None), (950, [1.0, None]), (1000, [float("nan")] * 20), (1050, [float("inf")] * 20), (1100, [1.0] * 3), (1150, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = largest_inner_products(df.where("vec_id % 50 = 0"), df, 5, candidate_block=90, query_block=3).collect()
    whole = np.floor(vectors * 256).astype(np.int64)
    wanted = set()
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        best = [k for k in np.lexsort((np.arange(400), -scores)) if k != q][:5]
        wanted |= {(q, n, int(k), int(scores[k])) for n, k in enumerate(best, 1)}
    assert {tuple(x) for x in found} == wanted
    assert largest_inner_products(df.where("false"), df, 5).count() == 0
