"""Near-duplicate texts by b-bit MinHash, confirmed on full shingle sets.

1. Each text becomes a set of hashed word shingles.  Texts with equal sets are
   one class, and only one text of a class goes on.
2. Bands of MinHash minima put similar texts into common buckets.  Two low bits
   of each minimum, packed into a few longs, estimate the similarity of a pair by
   counting bits; the estimate is corrected for bits that agree by chance.
   Pairs that may be alike tie texts into clusters.
3. Inside each cluster the full sets decide which texts are linked, and linked
   texts form the groups.

In buckets and clusters all texts first meet one hub.  Only texts unlike the hub
meet the others, in blocks, so a large group of copies costs one comparison a
text and is never gathered in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.llm.batches import append_columns, utf8_values
from formcast.llm.components import connected_components
from formcast.session import materialize

BANDS, ROWS = 24, 4
HASHES = BANDS * ROWS
LOW_BITS = 2
EVEN = 0x5555555555555555
#: Five standard errors below 0.8: a pair that is alike has a lower estimate about once in three million.
SURE_BELOW = 0.56
BLOCK = 1000

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(0, 2**64, 256, np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_FACTOR = _random.integers(0, 2**31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSET = _random.integers(0, 2**32, HASHES, np.uint32)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the rolling hash's factor and of its inverse, for texts of up to ``size`` bytes."""
    if len(_powers[0]) < size:
        n = 1 << size.bit_length()
        for k, base in enumerate((_STEP, _BACK)):
            with np.errstate(over="ignore"):
                _powers[k] = np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)], dtype=np.uint64)
    return _powers[0], _powers[1]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingles(text: bytes | None, words_each: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``words_each`` words, A-Z read as a-z.

    A text of fewer words, but not none, is one run.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    joined = np.frombuffer(b" ".join(words), np.uint8)
    forth, back = _power_tables(len(joined) + 1)
    sums = np.r_[np.uint64(0), np.cumsum(_BYTE[joined] * forth[:len(joined)], dtype=np.uint64)]
    ends = np.r_[np.flatnonzero(joined == 0x20), len(joined)]
    starts = np.r_[0, ends[:-1] + 1]
    if len(words) > words_each:
        starts, ends = starts[:1 - words_each or None], ends[words_each - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    return np.unique(_mixed((sums[ends] - sums[starts]) * back[starts]))


def minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of a non-empty set under each of the hash functions."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 4096):
        part = short[at:at + 4096]
        np.minimum(out, ((part ^ _OFFSET[:, None]) * _FACTOR[:, None]).min(1), out=out)
    return out


def packed(lowest: np.ndarray) -> np.ndarray:
    """Two mixed low bits of each minimum, 32 minima to a long."""
    bits = _mixed(lowest.astype(np.uint64) + _STEP) & np.uint64(3)
    return (bits.reshape(-1, 32) << np.arange(0, 64, 2, dtype=np.uint64)).sum(1, dtype=np.uint64).view(np.int64)


def band_keys(lowest: np.ndarray) -> np.ndarray:
    rows = lowest.reshape(BANDS, ROWS).astype(np.uint64)
    key = np.arange(1, BANDS + 1, dtype=np.uint64) * _STEP
    for k in range(ROWS):
        key = _mixed((key ^ rows[:, k]) * _STEP)
    return key.view(np.int64)


def most_different(least: float) -> int:
    """How many of the minima may differ in their low bits for an estimate of ``least`` or more."""
    chance = 2.0 ** -LOW_BITS
    return int(HASHES * (1 - (least * (1 - chance) + chance)))


def maybe_alike(a: Column, b: Column) -> Column:
    different = F.lit(0)
    for k in range(HASHES // 32):
        x = a[k].bitwiseXOR(b[k])
        different = different + F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(EVEN)))
    return different <= most_different(SURE_BELOW)


def maybe_alike_blocks(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    x = np.stack(a).view(np.uint64)[:, None, :] ^ np.stack(b).view(np.uint64)[None, :, :]
    return np.bitwise_count((x | (x >> np.uint64(1))) & np.uint64(EVEN)).sum(2, dtype=np.int32) <= most_different(SURE_BELOW)


def alike(percent: int) -> tuple[Callable, Callable]:
    """Whether two sets share at least ``percent`` of their union: for columns, and for blocks of arrays."""
    def of_columns(a: Column, b: Column) -> Column:
        common = F.size(F.array_intersect(a, b))
        return common * 100 >= (F.size(a) + F.size(b) - common) * percent

    def of_blocks(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
        values = np.concatenate(b)
        order = np.argsort(values, kind="stable")
        owner = np.repeat(np.arange(len(b)), [len(s) for s in b])[order]
        values = values[order]
        sizes = np.array([len(s) for s in b])
        out = np.zeros((len(a), len(b)), bool)
        for i, own in enumerate(a):
            first, last = np.searchsorted(values, own), np.searchsorted(values, own, "right")
            n = last - first
            at = np.repeat(first - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
            common = np.bincount(owner[at], minlength=len(b))
            out[i] = common * 100 >= (len(own) + sizes - common) * percent
        return out

    return of_columns, of_blocks


def link_groups(members: DataFrame, of_columns: Callable, of_blocks: Callable) -> DataFrame:
    """Edges ``a, b`` that join all members of a group that are tied by alike pairs.

    ``members`` has ``group``, ``id`` and ``value``; each group has a hub, its
    smallest id.
    """
    hubs = members.groupBy("group").agg(F.min("id").alias("hub"), F.min_by("value", "id").alias("hub_value"),
                                        F.count("*").alias("size"))
    met = materialize(members.join(hubs.where("size > 1"), "group").where("id <> hub")
                      .select("group", "id", "hub", "size", of_columns(F.col("value"), F.col("hub_value")).alias("near")))
    edges = met.where("near").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    strays = met.where("not near and size > 2")
    blocks = materialize(strays.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).alias("stray_blocks"),
                                                     F.ceil(F.first("size") / BLOCK).alias("blocks")))
    if blocks.isEmpty():
        return edges
    inside = members.join(blocks, "group")
    left = (inside.join(strays.select("group", "id"), ["group", "id"])
            .withColumn("x", F.pmod(F.xxhash64("id"), "stray_blocks"))
            .withColumn("y", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    right = (inside.withColumn("y", F.pmod(F.xxhash64("id"), "blocks"))
             .withColumn("x", F.explode(F.sequence(F.lit(0).cast("long"), F.col("stray_blocks") - 1))))

    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(a) and len(b):
            ids, tied = b["id"].to_numpy(), np.arange(len(b))
            for at in range(0, len(a), 100):
                part = a.iloc[at:at + 100]
                for own, row in zip(part["id"], of_blocks([*part["value"]], [*b["value"]])):
                    # One edge to each set of members that are tied so far ties them all.
                    near = np.flatnonzero(row & (ids != own))
                    sets, first = np.unique(tied[near], return_index=True)
                    found += [(own, ids[k]) for k in near[first]]
                    if len(sets) > 1:
                        tied[np.isin(tied, sets)] = sets[0]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    # New aliases keep the columns of the two sides apart, which come from one table.
    columns = [F.col(c).alias(c) for c in ("group", "x", "y", "id", "value")]
    return edges.unionByName(left.select(columns).groupBy("group", "x", "y")
                             .cogroup(right.select(columns).groupBy("group", "x", "y"))
                             .applyInPandas(compare, "a long, b long"))


def group_near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """``id_column, n_shingles, component_id, kept`` for every document.

    Two documents are linked if the sets of their word shingles share at least
    ``percent`` (80 or more) of their union; ``component_id`` is the smallest id that links
    lead to, and the document of that id is kept.  Null texts and texts without
    words have no shingles and stay alone.  Ids are whole numbers; a repeated
    row counts as a copy, and a row without an id stays alone without a component.
    """
    if percent < 80:
        raise ValueError("the bands are laid out for similarities of 80 percent or more")
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def start():
        def compute(batch):
            out: list[list] = [[], [], [], []]
            for text in utf8_values(batch, "text"):
                own = shingles(text, words_each)
                lowest = minima(own) if len(own) else None
                row = (len(own), None, None, None) if lowest is None else (
                    len(own), hashlib.blake2b(own.tobytes(), digest_size=16).digest(), packed(lowest), band_keys(lowest))
                for column, value in zip(out, row):
                    column.append(value)
            return out

        return compute

    signed = materialize(append_columns(docs, "n long, class binary, bits array<long>, bands array<long>", start, ["id"]))
    texts = materialize(signed.where("class is not null and id is not null").groupBy("class")
                        .agg(F.min("id").alias("id"), F.first("bits").alias("bits"), F.first("bands").alias("bands")))
    banded = texts.select("id", F.explode("bands").alias("group"))
    shared = banded.groupBy("group").agg(F.count("*").alias("n")).where("n > 1").select("group")
    buckets = materialize(banded.join(shared, "group").join(texts.select("id", F.col("bits").alias("value")), "id")
                          .select("group", "id", "value"))
    clusters = connected_components(link_groups(buckets, maybe_alike, maybe_alike_blocks))

    def sets():
        return lambda batch: [[shingles(t, words_each).view(np.int64) for t in utf8_values(batch, "text")]]

    full = materialize(append_columns(
        docs.join(clusters.select(F.col("node").alias("id"), F.col("component").alias("group")), "id"),
        "value array<long>", sets, ["group", "id"]).dropDuplicates(["group", "id"]))
    groups = connected_components(link_groups(full, *alike(percent)))
    classes = (texts.select("class", "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
               .select("class", F.coalesce("component", "id").alias("component_id")))
    return (signed.select("id", "n", "class").join(classes, "class", "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))
