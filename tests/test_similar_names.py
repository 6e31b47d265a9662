"""Names matched whatever their word order equal a comparison of all pairs."""

from __future__ import annotations

import os
from functools import cache
from itertools import combinations

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from formcast.operators import similar_names
from formcast.operators.similar_names import common_length, most_similar
from formcast.plans.names import NAME_MAP_BUILD_SQL, outside_name_map
from formcast.session import source_tag, storage_dir
from formcast.sources.tables import read_table
from tests.conftest import data_root, duckdb_rows


@cache
def plain_common(a: str, b: str) -> int:
    above = [0] * (len(b) + 1)
    for x in a:
        row = [0]
        for k, y in enumerate(b):
            row.append(above[k] + 1 if x == y else max(above[k + 1], row[k]))
        above = row
    return above[-1]


def plain_score(a: str, b: str) -> float:
    ratio = lambda x, y: 2 * plain_common(x, y) / (len(x) + len(y)) if x or y else 0.0
    a, b = (regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text.lower()) for text in (a, b))
    both = sorted(set(a) & set(b))
    sets = [both, both + sorted(set(a) - set(b)), both + sorted(set(b) - set(a))]
    return max(ratio(" ".join(a), " ".join(b)), 0.95 * ratio(" ".join(sorted(a)), " ".join(sorted(b))),
               0.95 * max(ratio(" ".join(x), " ".join(y)) for x, y in combinations(sets, 2)))


@settings(max_examples=200, deadline=None)
@given(st.text("abc é", max_size=12), st.text("abc é", max_size=12))
def test_common_length(a, b):
    assert common_length(a, b) == plain_common(a, b)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outside_names_equal_all_pairs(spark, folder):
    folder = os.path.join(data_root(), folder)
    squad = {}
    for r in read_table(spark, folder, "squad_players").collect():
        squad.setdefault(r.season, set()).add(f"{r.first_name} {r.second_name}")
    entries = {(r[1], r[2]): r[3] for r in duckdb_rows(folder, NAME_MAP_BUILD_SQL)[1] if r[0] == "player"}
    want = set()
    for season, name in {(r.season, r.name) for r in read_table(spark, folder, "outside_names").collect()}:
        entry = entries.get((season, name), entries.get((None, name)))
        if name in squad.get(season, ()):
            want.add((season, name, name, "exact", None))
        elif entry is not None:
            want.add((season, name, entry, "map", None))
        else:
            score, target = min((-plain_score(name, c), c) for c in squad[season])
            want.add((season, name, target, "similar", round(-score, 9)))
    got = [(r.season, r.name, r.target, r.method, r.score and round(r.score, 9)) for r in outside_name_map(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want
    assert spark.read.parquet(storage_dir(spark, "outside_name_map", source_tag(folder))).count() == len(want)


def test_blocks_ties_and_odd_names(spark):
    """Names are made up; small blocks give the same as one."""
    squad = ["Ann Lee", "Lee Ann", "ann  lee", "Bo Ødegård Vik", "Bo Vik", "Zoë Ann Ann", "...", "Lee"]
    asked = ["LEE, ann", "vik bo", "Ann Ann", "", "!!", "Ødegård", "x", None]
    names = spark.createDataFrame([("a", n) for n in asked] + [("b", "Ann Lee")], "scope string, name string")
    known = spark.createDataFrame([("a", n) for n in squad] + [("a", "Lee"), ("a", None)], "scope string, full string")
    want = {(n, *min((-plain_score(n or "", c), c) for c in squad)) for n in asked}
    for block in (2, 1000):
        got = most_similar(names, known, "scope", "name", "full", block).collect()
        assert len(got) == len(want)
        assert {(r.name, round(-r.score, 9), r.target) for r in got} == {(n, round(s, 9), c) for n, s, c in want}


def test_a_shared_word_does_not_force_a_full_comparison(monkeypatch):
    names = ["ana silva", *[f"ana {c * 12}" for c in "bcdefghjkm"]]
    group, compared, full = similar_names.Candidates(names, [n.split() for n in names]), [], similar_names.similarity
    monkeypatch.setattr(similar_names, "similarity", lambda a, b: compared.append(b) or full(a, b))
    assert group.best(["ana", "silva"]) == (1.0, "ana silva") and len(compared) == 1
