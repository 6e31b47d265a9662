"""Name conformance: hand-kept maps, exact anti-joins and fuzzy matching in blocks."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.session import stored_small

#: Names, and candidates, that one task compares at a time.
BLOCK = 2000
#: Candidates that are compared first; what they reach rules out most of the others.
FIRST = 32
#: Names that are compared at once, so that their numbers fit the cache.
TOGETHER = 100


def effective_map(links: DataFrame, kind: str | None = None) -> DataFrame:
    """One entry per (kind, season, source_name): the latest ``entered_at`` wins,
    the greater target on equal time.  A null season (all seasons) is its own key."""
    if kind is not None:
        links = links.filter(F.col("kind") == F.lit(kind))
    return links.groupBy("kind", "season", "source_name").agg(
        F.max_by("target_name", F.struct("entered_at", "target_name")).alias("target_name"))


def map_for_season(entries: DataFrame, season: str) -> DataFrame:
    """(source_name, target_name) in force for one season: a season entry beats an all-season one."""
    scoped = entries.filter(F.col("season").isNull() | (F.col("season") == F.lit(season)))
    return scoped.groupBy("source_name").agg(
        F.max_by("target_name", F.col("season").isNotNull()).alias("target_name"))


def look_up(rows: DataFrame, entries: DataFrame, column: str, out: str,
            season_col: str = "season") -> DataFrame:
    """Add ``out``, the season-scoped map's entry for ``column``; null where it has none.

    Two left joins against the (small) map: by (season, source) for season
    entries and by source for all-season entries; the season entry wins.
    """
    specific = entries.filter(F.col("season").isNotNull()).select(
        F.col("season").alias(season_col), F.col("source_name").alias(column),
        F.col("target_name").alias("_t_season"))
    general = entries.filter(F.col("season").isNull()).select(
        F.col("source_name").alias(column), F.col("target_name").alias("_t_all"))
    joined = rows.join(specific, [season_col, column], "left").join(general, [column], "left")
    return joined.withColumn(out, F.coalesce("_t_season", "_t_all")).drop("_t_season", "_t_all")


def apply_map(rows: DataFrame, entries: DataFrame, column: str, out: str,
              season_col: str = "season") -> DataFrame:
    """Rewrite ``column`` through the season-scoped map; values without an entry stay."""
    # ``out`` may be ``column`` itself, so the entry is held apart until both are compared.
    found = look_up(rows, entries, column, "_entry", season_col)
    return found.withColumn(out, F.coalesce("_entry", column)).drop("_entry")


def unmatched(names: DataFrame, reference: DataFrame, name_col: str, ref_col: str,
              scope: list[str]) -> DataFrame:
    """Rows of ``names`` whose ``name_col`` has no exactly equal ``ref_col`` in the same scope."""
    ref = reference.select(*scope, F.col(ref_col).alias(name_col)).distinct()
    return names.join(ref, [*scope, name_col], "left_anti")


def similarity(a: Column, b: Column) -> Column:
    """1 - levenshtein(a, b) / max(len a, len b), on exact texts (characters)."""
    longest = F.greatest(F.length(a), F.length(b))
    return F.when(longest == 0, F.lit(1.0)).otherwise(
        F.lit(1.0) - F.levenshtein(a, b).cast("double") / longest.cast("double"))


def in_cells(left: DataFrame, right: DataFrame, left_buckets: Column, right_buckets: Column) -> tuple[DataFrame, DataFrame]:
    """Both sides with the cell (``_bl``, ``_br``) of each row: hashed into its own side's buckets, copied across the other's."""
    place = lambda rows, n: F.pmod(F.xxhash64(*rows.columns), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    return (left.select("*", place(left, left_buckets).alias("_bl"), every(right_buckets).alias("_br")),
            right.select("*", place(right, right_buckets).alias("_br"), every(left_buckets).alias("_bl")))


def grid_pairs(left: DataFrame, right: DataFrame, scope: list[str], left_buckets: int,
               right_buckets: int) -> DataFrame:
    """Every (left, right) pair sharing ``scope``, spread over a grid of tasks.

    A join on the scope alone would put all pairs of one scope into one task.
    Instead each side is hashed into its number of buckets and copied across
    the other side's buckets; the join key (scope, left bucket, right bucket)
    names one cell of the grid, and cells are spread over the cluster.
    """
    lx, rx = in_cells(left, right, F.lit(max(1, left_buckets)), F.lit(max(1, right_buckets)))
    return lx.join(rx, [*scope, "_bl", "_br"]).drop("_bl", "_br")


def best_in_blocks(names: DataFrame, candidates: DataFrame, scope: list[str],
                   compare: Callable[[pd.DataFrame, pd.DataFrame], Iterable[tuple[float, str]]],
                   block: int = BLOCK, buckets: int | None = None) -> DataFrame:
    """(scope, _name, _target, score): for each row of ``names`` the best of the ``candidates`` of its scope.

    ``compare`` gets a block of names and a block of candidates and returns the highest score and its
    ``_target`` for every name, in order.  Both sides of a scope are cut into blocks of about ``block`` rows
    (candidates into ``buckets``, if given), and every block of names meets every block of candidates once:
    pairs never become rows, and no task holds a whole scope.  Names without a candidate are left out; of
    equal scores the smaller ``_target`` wins.
    """
    names, candidates = stored_small(names), stored_small(candidates)
    blocks = lambda rows, out: rows.groupBy(*scope).agg(F.ceil(F.count("*") / block).cast("int").alias(out))
    # One row for each scope that has both names and candidates.
    grid = blocks(names, "_n_names").join(blocks(candidates, "_n_cands"), scope)
    if buckets is not None:
        grid = grid.withColumn("_n_cands", F.lit(max(1, buckets)))
    grid = stored_small(grid)
    left, right = in_cells(names.join(grid, scope), candidates.join(grid, scope), F.col("_n_names"), F.col("_n_cands"))
    kinds, cell = dict(names.dtypes), [*scope, "_bl", "_br"]

    def best(key, names: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = compare(names, candidates) if len(names) and len(candidates) else ()
        rows = [(*key[:-2], name, *one) for name, one in zip(names["_name"], found)]
        return pd.DataFrame(rows, columns=[*scope, "_name", "score", "_target"])

    # Few bytes make much work here, so the number of tasks is named instead of left to the size of the rows.
    tasks = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    deal = lambda rows: rows.drop("_n_names", "_n_cands").repartition(tasks, *cell).groupBy(*cell)
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in scope), "_name string, score double, _target string"])
    scored = deal(left).cogroup(deal(right)).applyInPandas(best, schema)
    top = scored.groupBy(*scope, "_name").agg(F.min(F.struct((-F.col("score")).alias("less"), "_target")).alias("_b"))
    return top.select(*scope, "_name", "_b._target", (-F.col("_b.less")).alias("score"))


class Texts:
    """Texts as numbers, longest first, so that many names are compared with many of them at once."""

    def __init__(self, texts: list[str]):
        self.texts = sorted(texts, key=len, reverse=True)
        self.ordered = sorted(texts)
        rank = {t: k for k, t in enumerate(self.ordered)}
        self.ranks = np.array([rank[t] for t in self.texts])
        self.lengths = np.array([len(t) for t in self.texts])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.codes = {c: k for k, c in enumerate(sorted(set("".join(texts))))}
        self.characters = np.array([self.codes[c] for t in self.texts for c in t], np.int64)
        # One line for every character: how often each text has it.
        self.counts = np.zeros((len(self.codes), len(texts)), np.int32)
        np.add.at(self.counts, (self.characters, np.repeat(np.arange(len(texts)), self.lengths)), 1)

    def common(self, name: str) -> np.ndarray:
        """How many characters ``name`` has in common with each text, whatever their order."""
        own = {self.codes[c]: n for c, n in Counter(name).items() if c in self.codes}
        return np.minimum(self.counts[list(own)], np.array(list(own.values()), np.int32)[:, None]).sum(0)

    def distances(self, names: list[str], text: np.ndarray, name: np.ndarray) -> np.ndarray:
        """Edit distance of each pair, given by the places of its text (ascending) and its name.

        Every bit of a number stands for a character of the name: whether the distance rises or falls
        there, in the column of the distance table that belongs to the present character of the text.
        """
        kind = np.uint64 if max(map(len, names)) <= 64 else object
        places = np.zeros((len(names), len(self.codes)), kind)
        for row, own in zip(places, names):
            for k, c in enumerate(own):
                if c in self.codes:
                    row[self.codes[c]] |= kind(1 << k) if kind is np.uint64 else 1 << k
        whole = np.array([(1 << len(own)) - 1 for own in names], kind)[name]
        lengths, starts = self.lengths[text], self.starts[text]
        rises, falls = whole.copy(), np.zeros(len(text), kind)
        for k in range(lengths.max(initial=0)):
            # Texts that have ended are the last ones.
            on = slice(np.count_nonzero(lengths > k))
            equal, up, down = places[name[on], self.characters[starts[on] + k]], rises[on], falls[on]
            level = ((equal & up) + up ^ up) | equal
            right_up, right_down = (down | ~(level | up)) << 1 | 1, (up & level) << 1
            equal |= down
            rises[on], falls[on] = right_down | ~(equal | right_up), right_up & equal
        count = lambda bits: np.bitwise_count(bits & whole).astype(np.int64)
        return lengths + count(rises) - count(falls)

    def best(self, names: list[str]) -> list[tuple[float, str]]:
        """For each name the highest similarity and its text, of equal ones the smaller text."""
        longest = np.maximum(self.lengths[:, None], [len(n) for n in names])
        score = lambda distance, *at: 1.0 - distance / np.maximum(longest[at], 1)
        # Every character of the longer text that the other has no equal for costs an edit.
        bound = score(longest - np.stack([self.common(n) for n in names], 1))
        likely = np.argpartition(-bound, min(FIRST, len(bound)) - 1, 0)[:FIRST]
        first = np.zeros(bound.shape, bool)
        np.put_along_axis(first, likely, True, 0)
        top = np.zeros(len(names))
        for chosen in (lambda: first, lambda: bound >= top):
            text, name = np.nonzero(chosen())
            scores = score(self.distances(names, text, name), text, name)
            np.maximum.at(top, name, scores)
        equal, smallest = scores == top[name], np.full(len(names), len(self.texts))
        np.minimum.at(smallest, name[equal], self.ranks[text[equal]])
        return [(float(s), self.ordered[k]) for s, k in zip(top, smallest)]


def most_similar_texts(names: list[str | None], texts: list[str]) -> list[tuple[float | None, str]]:
    """:meth:`Texts.best` for any number of names; a missing name has no similarity to any text."""
    group, found = Texts(texts), {None: (None, min(texts))}
    # Names of about the same length together, as one long name makes all of its group slower.
    known = sorted({n for n in names if n is not None}, key=len)
    for k in range(0, len(known), TOGETHER):
        part = known[k:k + TOGETHER]
        found.update(zip(part, group.best(part)))
    return [found[n] for n in names]


def best_match(queries: DataFrame, candidates: DataFrame, scope: list[str], query_col: str,
               cand_col: str, buckets: int | None = None) -> DataFrame:
    """Most similar candidate per query within the same scope (exact top-1), by :func:`similarity`.

    A candidate's similarity is first bounded by the characters it has in common with the query, so only
    candidates that can still win are compared in full.  ``buckets``: see :func:`best_in_blocks`.
    Ties go to the smaller candidate text.
    """
    asked = queries.select(*scope, F.col(query_col).alias("_name")).distinct()
    known = candidates.select(*scope, F.col(cand_col).alias("_target")).where("_target is not null").distinct()
    compare = lambda names, texts: most_similar_texts(names["_name"].tolist(), texts["_target"].tolist())
    return best_in_blocks(asked, known, scope, compare, buckets=buckets).select(
        *scope, F.col("_name").alias(query_col), F.col("_target").alias("best"), "score")
