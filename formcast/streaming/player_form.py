"""Streaming form of every player, right also after corrections and moved matches of any age.

The stream keeps each player's matches as state: one entry for every match, from its latest load.  New
rows replace or add entries, and the form is worked out again for the players they belong to and no
others.  Neither the order of the rows nor how they are cut into batches changes the result.  A
player's matches are bounded by the calendar, so no state grows with the number of loads.

The state lives in RocksDB on the executors' disks and in the stream's checkpoint.  Each batch writes the
changed forms into a folder of its own, which a repeated batch replaces, so a restart counts nothing twice.
"""

from __future__ import annotations

from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from formcast.sources.files import path_exists, read_stored, write_partitions
from formcast.sources.tables import ddl_schema
from formcast.streaming.source import read_rounds_stream

LAST_MATCHES = (1, 5, 20)
SUMS = [f"{what}_last_{k}" for k in (*LAST_MATCHES, "all") for what in ("minutes", "points")]
FORM_SCHEMA = ddl_schema("element bigint, season string, gw int, n_matches bigint, "
                         + ", ".join(f"{name} bigint" for name in SUMS) + ", pts_per_90 double")
#: What the state holds of a match, as one list for each column.
MATCH = {"fixture": "bigint", "loaded_at": "string", "source": "int", "season": "string", "gw": "int", "kickoff_time": "string",
         "minutes": "bigint", "total_points": "bigint"}
STATE = ", ".join(f"{name} array<{kind}>" for name, kind in MATCH.items())
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def form_of(matches: list[tuple]) -> dict:
    """The form after ``matches``, which are tuples in the order of :data:`MATCH`."""
    ordered = sorted(matches, key=lambda m: (m[3], m[4], m[5], m[0]))
    form = {"season": ordered[-1][3], "gw": ordered[-1][4], "n_matches": len(ordered)}
    for k in (*LAST_MATCHES, "all"):
        last = ordered if k == "all" else ordered[-k:]
        form[f"minutes_last_{k}"], form[f"points_last_{k}"] = sum(m[6] for m in last), sum(m[7] for m in last)
    played = form["minutes_last_all"]
    return {**form, "pts_per_90": 90 * form["points_last_all"] / played if played else None}


def update_player(key, batches, state):
    """Merge a player's new rows into the stored matches; yields the new form if any match has changed."""
    held = {m[0]: m for m in zip(*state.get)} if state.exists else {}
    before = dict(held)
    for rows in batches:
        for match in zip(*[rows[name].tolist() for name in MATCH]):
            old = held.get(match[0])
            # The latest load stands; of equally late ones the later source.
            if old is None or match[1:3] > old[1:3]:
                held[match[0]] = match
    if held != before:
        state.update(tuple(map(list, zip(*held.values()))))
        yield pd.DataFrame([{"element": key[0], **form_of(list(held.values()))}], columns=FORM_SCHEMA.names)


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Streams started inside keep their state in RocksDB instead of the executors' heap."""
    old = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, old)


def run_player_form(spark: SparkSession, sources: list[str], state_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every load of ``sources`` not yet seen and return the current form, one row per player.

    Where two sources hold a match with equal load times, the later one in the list stands.
    """
    number = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    stream = None
    for k, source in enumerate(sources):
        rows = read_rounds_stream(spark, source, max_files_per_trigger).select(
            "element", "fixture", F.col("loaded_at").cast("string").alias("loaded_at"), F.lit(k).alias("source"), "season", "gw", "kickoff_time",
            number("minutes"), number("total_points"))
        stream = rows if stream is None else stream.unionByName(rows)
    forms = stream.groupBy("element").applyInPandasWithState(
        update_player, FORM_SCHEMA, STATE, "update", GroupStateTimeout.NoTimeout)
    path = f"{state_dir}/forms"

    def store(batch: DataFrame, number: int) -> None:
        write_partitions(batch.withColumn("batch", F.lit(number).cast("long")), path, ["batch"])

    with _state_on_disk(spark):
        query = (forms.writeStream.outputMode("update").foreachBatch(store)
                 .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()
    stored = T.StructType([*FORM_SCHEMA.fields, T.StructField("batch", T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], FORM_SCHEMA)
    latest = read_stored(spark, path, stored).groupBy("element").agg(F.max_by(F.struct(*FORM_SCHEMA.names), "batch").alias("form"))
    return latest.select("form.*")
