"""Streaming monitor of late and repeated loads per season and round.

Two stateful streaming aggregations over the same source: row and late-row
counts per (season, gw), and the count of first loads per (season, gw) after
Spark's streaming de-duplication on (element, fixture).  Both run in complete
mode with their state in the checkpoint, and each batch replaces the small
result table, so a restart resumes from the state without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.functions.text import kickoff_ts
from formcast.operators.panel import PANEL_KEY
from formcast.sources.files import write_table
from formcast.streaming.source import read_rounds_stream

LATE_AFTER_DAYS = 7


def _overwrite(path: str):
    def sink(batch: DataFrame, _id: int) -> None:
        write_table(batch, path)
    return sink


def run_late_loads(spark: SparkSession, source: str, state_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every available load of ``source``; return rows, late rows and repeats per round."""
    stream = read_rounds_stream(spark, source, max_files_per_trigger)
    late = F.col("loaded_at") > kickoff_ts(F.col("kickoff_time")) + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")
    counts = stream.groupBy("season", "gw").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(late).alias("n_late"))
    firsts = stream.dropDuplicates(list(PANEL_KEY)).groupBy("season", "gw").agg(
        F.count(F.lit(1)).alias("n_first"))
    queries = []
    for name, agg in (("counts", counts), ("firsts", firsts)):
        queries.append(agg.writeStream.outputMode("complete")
                       .foreachBatch(_overwrite(f"{state_dir}/{name}"))
                       .option("checkpointLocation", f"{state_dir}/checkpoint_{name}")
                       .trigger(availableNow=True).start())
    for q in queries:
        q.awaitTermination()
    c = spark.read.parquet(f"{state_dir}/counts")
    f = spark.read.parquet(f"{state_dir}/firsts")
    return c.join(f, ["season", "gw"], "left").select(
        "season", "gw", "n_rows", "n_late",
        (F.col("n_rows") - F.coalesce(F.col("n_first"), F.lit(0))).alias("n_repeat"))
