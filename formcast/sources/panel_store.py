"""The stored panel: partitioned by season and round, and right also when a match changes its round.

A new load can move a match, correct it or add it.  Merging rewrites the rounds of the new rows and
those that hold older rows of the same matches, and no others.  Where these are is found by reading
the key and round columns alone.  A round that loses its last row keeps one row without a key, which
:func:`read_panel` leaves out: Spark replaces partitions, but does not drop them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast.operators.panel import PANEL_KEY
from formcast.session import materialize
from formcast.sources.files import path_exists, read_stored, write_partitions

PARTS = ["season", "gw"]
#: So many keys of a delivery at most are copied to every executor; with more, the stored rows are shuffled to meet them.
COPIED_KEYS = 4_000_000


def with_marks(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """``rows`` and a row of nulls for each of the partitions ``parts`` that has none."""
    empty = parts.select(*PARTS).distinct().join(F.broadcast(rows.select(*PARTS).distinct()), PARTS, "left_anti")
    return rows.unionByName(empty, allowMissingColumns=True)


def read_panel(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored panel without the marks of empty rounds."""
    return read_stored(spark, path, schema).where(F.col(PANEL_KEY[0]).isNotNull())


def replace_panel(panel: DataFrame, path: str) -> None:
    """Store a whole panel; rounds that it no longer has end up empty."""
    spark = panel.sparkSession
    if path_exists(spark, path):
        panel = with_marks(materialize(panel), materialize(read_stored(spark, path, panel.schema).select(*PARTS).distinct()))
    write_partitions(panel, path, PARTS)


def latest(rows: DataFrame, *first: str) -> DataFrame:
    """One row per match and player: the latest load, of equal ones the one with the larger ``first``."""
    spec = Window.partitionBy(*PANEL_KEY).orderBy(F.desc("loaded_at"), *map(F.desc, first))
    # Dealt out first: else each task sorts all that it read before it passes rows on.
    return rows.repartition(*PANEL_KEY).withColumn("_rank", F.row_number().over(spec)).where("_rank = 1").drop("_rank", *first)


def keys_of(loads: DataFrame) -> DataFrame:
    """The matches and players of a delivery, to be looked up in the much larger panel without shuffling that."""
    keys = materialize(loads.select(*PANEL_KEY).distinct())
    return F.broadcast(keys) if keys.count() <= COPIED_KEYS else keys


def merge_loads(spark: SparkSession, loads: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Bring the stored panel up to date with new rows and return what the touched rounds hold now, and these rounds.

    The latest load of a match and player stands, on equal times the new one, wherever its round is.
    So merging rows again, in parts or in another order ends in the same panel.
    """
    loads = materialize(latest(loads))
    touched = loads.select(*PARTS).distinct()
    if not path_exists(spark, path):
        write_partitions(loads, path, PARTS)
        return loads, touched
    key, keys, stored = list(PANEL_KEY), keys_of(loads), read_panel(spark, path, loads.schema)
    held = materialize(stored.join(keys, key, "left_semi"))
    # At most one row per season and round of the calendar: a bounded broadcast.
    touched = F.broadcast(materialize(touched.unionByName(held.select(*PARTS)).distinct()))
    # Only rows that come again are compared; the others of their rounds are stored as they were.
    newest = latest(held.withColumn("_new", F.lit(0)).unionByName(loads.withColumn("_new", F.lit(1))), "_new")
    others = stored.join(touched, PARTS, "left_semi").join(keys, key, "left_anti")
    # Every touched round gets its mark, so that it is replaced also when it ends up empty.
    # Spark replaces the partitions once all of them are written, so they can be read until then.
    write_partitions(others.unionByName(newest).unionByName(touched, allowMissingColumns=True), path, PARTS)
    return read_panel(spark, path, loads.schema).join(touched, PARTS, "left_semi"), touched
