"""The most similar name whatever the word order, middle names or case.

The similarity is the greatest of three: the words in order, the words sorted, and the words that two
names share against those plus each name's other words.  Each compares texts by their longest common
subsequence.  Candidates are first bounded by the characters they have in common with a name, so
only few are compared in full; the best match is exact.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.operators.names import best_in_blocks

#: Weight of the comparisons that ignore the order of words.
REORDERED = 0.95
#: Characters are counted in this many slots; characters that share one only loosen the bound.
SLOTS = 64
#: Names, and candidates, that one task compares at a time.
BLOCK = 1000


def words(text: Column) -> Column:
    """Runs of letters, marks and digits of the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), 1)


def common_length(a: str, b: str) -> int:
    """Length of the longest common subsequence; every bit of an integer stands for a character of ``a``."""
    places: dict[str, int] = {}
    for k, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << k
    whole = (1 << len(a)) - 1
    open_ = whole
    for c in b:
        hit = open_ & places.get(c, 0)
        open_ = (open_ + hit | open_ - hit) & whole
    return len(a) - open_.bit_count()


def ratio(a: str, b: str) -> float:
    return 2 * common_length(a, b) / (len(a) + len(b)) if a or b else 0.0


def similarity(a: list[str], b: list[str]) -> float:
    """Similarity of two names given by their words, from 0 to 1."""
    shared = set(a) & set(b)
    parts = [" ".join(sorted(shared) + sorted(rest)) for rest in (set(), set(a) - shared, set(b) - shared)]
    return max(ratio(" ".join(a), " ".join(b)), REORDERED * ratio(" ".join(sorted(a)), " ".join(sorted(b))),
               REORDERED * max(ratio(x, y) for x, y in combinations(parts, 2)))


class Candidates:
    """Names to compare with, and their character counts with repeated words and without."""

    def __init__(self, names: list[str], split: list[list[str]]):
        self.names, self.split = names, split
        # One line for every slot, so that all names are compared at once.
        self.counts = [np.ascontiguousarray(character_counts(w).T) for w in (split, [sorted(set(w)) for w in split])]
        self.lengths = [c.sum(0) for c in self.counts]
        self.having: dict[str, list[int]] = {}
        for k, own in enumerate(split):
            for word in set(own):
                self.having.setdefault(word, []).append(k)

    def best(self, name: list[str]) -> tuple[float, str]:
        """The highest similarity and its candidate, of equal ones the smaller text."""
        bound, distinct = np.zeros(len(self.names)), sorted(set(name))
        for counts, lengths, own, weight in zip(self.counts, self.lengths, (name, distinct), (1, REORDERED)):
            own = character_counts([own])[0]
            slots = np.flatnonzero(own)
            common = np.minimum(counts[slots], own[slots, None]).sum(0)
            bound = np.maximum(bound, weight * 2 * common / np.maximum(lengths + own.sum(), 1))
        # Shared words alone, which begin both texts, can make two names more alike than all their characters do.
        shared = np.zeros(len(self.names))
        for word in distinct:
            shared[self.having.get(word, [])] += len(word) + 1
        shared = np.maximum(shared - 1, 0)
        shorter = np.minimum(self.lengths[1], len(" ".join(distinct)))
        bound = np.maximum(bound, REORDERED * 2 * shared / np.maximum(shared + shorter, 1))
        best = (-1.0, "")
        for k in np.argsort(-bound, kind="stable"):
            if bound[k] < best[0] - 1e-9:
                break
            score = similarity(name, self.split[k])
            if score > best[0] or score == best[0] and self.names[k] < best[1]:
                best = (score, self.names[k])
        return best


def character_counts(split: list[list[str]]) -> np.ndarray:
    """How often each character slot occurs in every name, words joined by one space."""
    out = np.zeros((len(split), SLOTS), np.int64)
    for row, name in zip(out, split):
        np.add.at(row, [ord(c) % SLOTS for c in " ".join(name)], 1)
    return out


def most_similar(names: DataFrame, candidates: DataFrame, scope: str, name: str, candidate: str,
                 block: int = BLOCK) -> DataFrame:
    """(scope, name, target, score): for each distinct name the most similar candidate of its scope.

    Names whose scope has no candidate are left out.  See :func:`best_in_blocks`.
    """
    split = lambda text: F.coalesce(words(F.col(text)), F.array().cast("array<string>")).alias("words")
    known = candidates.select(scope, F.col(candidate).alias("_target"), split(candidate)).where("_target is not null").distinct()
    asked = names.select(scope, F.col(name).alias("_name"), split(name)).distinct()

    def compare(asked: pd.DataFrame, known: pd.DataFrame) -> list[tuple[float, str]]:
        group = Candidates(known["_target"].tolist(), [list(w) for w in known["words"]])
        return [group.best(list(own)) for own in asked["words"]]

    return best_in_blocks(asked, known, [scope], compare, block).select(
        scope, F.col("_name").alias(name), F.col("_target").alias("target"), "score")
