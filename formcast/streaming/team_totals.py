"""Streaming team match totals that stay correct under late and repeated loads.

Each micro-batch is merged into the stored panel of the latest row per (element, fixture).
The rounds of the new rows, and those that held older rows of the same matches, are
rewritten, and the team totals of exactly these rounds are computed anew.  A re-load
therefore replaces the earlier value instead of adding to it, also when the match has moved
to another round.  Replaying a batch after a failure gives the same tables, which together
with the stream checkpoint makes restarts free of double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast.functions.columns import sum0
from formcast.operators.lags import MATCH_KEY
from formcast.sources.files import read_stored, write_partitions
from formcast.sources.panel_store import PARTS, merge_loads, with_marks
from formcast.streaming.source import read_rounds_stream

TOTAL_COLUMNS = ("team", "season", "gw", "kickoff_time", "opponent_team", "points", "n_players")
TOTALS_SCHEMA = T.StructType([
    T.StructField("team", T.StringType()), T.StructField("kickoff_time", T.StringType()),
    T.StructField("opponent_team", T.StringType()), T.StructField("points", T.LongType()),
    T.StructField("n_players", T.LongType()), T.StructField("season", T.StringType()),
    T.StructField("gw", T.IntegerType()),
])


def team_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*MATCH_KEY).agg(
        sum0(F.col("total_points")).cast("bigint").alias("points"),
        F.count_if(F.col("minutes") > 0).alias("n_players"))


def merge_batch(spark: SparkSession, batch: DataFrame, latest_path: str, totals_path: str) -> None:
    """Merge one micro-batch into the stored panel and refresh the totals of the touched rounds."""
    merged, touched = merge_loads(spark, batch, latest_path)
    write_partitions(with_marks(team_totals(merged).select(*TOTAL_COLUMNS), touched), totals_path, PARTS)


def run_team_totals(spark: SparkSession, source: str, state_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every available load of ``source`` and return the current team totals.

    ``state_dir`` holds the stream checkpoint, the latest-row table and the
    totals table; running again resumes where the checkpoint stopped.
    """
    stream = read_rounds_stream(spark, source, max_files_per_trigger)
    latest_path, totals_path = f"{state_dir}/latest", f"{state_dir}/team_totals"
    query = (stream.writeStream
             .foreachBatch(lambda batch, _id: merge_batch(spark, batch, latest_path, totals_path))
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    # Only the mark of an empty round has no points.
    return read_stored(spark, totals_path, TOTALS_SCHEMA).where("points is not null").select(*TOTAL_COLUMNS)
