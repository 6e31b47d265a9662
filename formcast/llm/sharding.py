"""Reproducible shuffling of a table into shards.

Every row gets a global number in key order.  A Feistel network with cycle
walking permutes the numbers 0..n-1, and the permuted number gives the shard and
the slot in it.  Where a row goes can thus be computed from its number alone,
and the shards' row counts differ by one at most.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.batches import set_apart
from formcast.session import materialize

ROUNDS = 6


def permute(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """The image of each of ``numbers`` (all in 0..n-1) under the permutation of 0..n-1 that ``seed`` picks."""
    half = np.uint64(max(1, ((n - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.SeedSequence(seed).generate_state(ROUNDS, np.uint64)
    out = numbers.astype(np.uint64)
    walking = np.ones(len(out), bool)
    while walking.any():
        x = out[walking]
        left, right = x >> half, x & mask
        for key in keys:
            mixed = (right ^ key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        out[walking] = (left << half) | right
        # The network permutes a power of four; numbers beyond n walk on until they come back.
        walking = out >= np.uint64(n)
    return out.astype(np.int64)


def number_rows(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """``df`` with ``row_number`` from 0 in the order of ``key``, and the number of rows.

    Rows are range-partitioned and sorted; the sizes of the partitions give each
    its offset.  Nulls come first, rows with equal keys follow the hash of their
    values.  Equal rows are interchangeable; their place in the input spreads
    a large group of them over several partitions.
    """
    ordered = df.select("*", F.xxhash64(*df.columns).alias("_hash"), F.monotonically_increasing_id().alias("_place"))
    order = [F.col(key).asc_nulls_first(), "_hash", "_place"]
    ordered = ordered.repartitionByRange(*order).sortWithinPartitions(*order).drop("_hash", "_place")
    # Stored once: counting and numbering must see the same partitions.
    stored = materialize(ordered.select("*", F.spark_partition_id().alias("_part"),
                                        F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_at")))
    counts = sorted((r[0], r[1]) for r in stored.groupBy("_part").count().collect())
    offsets, total = [], 0
    for part, count in counts:
        offsets.append((part, total))
        total += count
    starts = df.sparkSession.createDataFrame(offsets, "_part int, _start long")
    return (stored.join(F.broadcast(starts), "_part")
            .select(*df.columns, (F.col("_start") + F.col("_at")).alias("row_number")), total)


def assign_shards(df: DataFrame, key: str, n_shards: int, seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (0..n_shards-1) and ``slot`` (from 0 without gaps in each shard).

    Only the rows and their order by ``key`` decide, so the result is the same
    for any partitioning of the input.  Null and repeated keys and repeated rows
    get places of their own.  Existing columns named ``shard`` or ``slot`` give
    way to the new ones, all others stay.  An empty table stays empty.
    """
    order = df.select(F.col(key).alias("order"), *[F.col(c) for c in df.columns if c.lower() not in ("shard", "slot")])
    own = set_apart(order)
    numbered, n = number_rows(own, own.columns[0])

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), n, seed))

    placed = numbered.withColumn("_place", place("row_number"))
    return placed.select(*own.columns[1:], (F.col("_place") % n_shards).cast("int").alias("shard"),
                         F.expr(f"_place div {n_shards}").alias("slot")).toDF(*order.columns[1:], "shard", "slot")
