"""Sequence jobs: per-player match arrays, padded windows and their last-step error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.functions.columns import mae, rmse
from formcast.operators.baseline import DEFAULT_SEASON, HORIZON
from formcast.operators.sequences import (
    HISTORY, WINDOW, frozen_histories, history_window, last_windows, player_sequences, sliding_windows,
)
from formcast.plans.common import CLEAN_PANEL_SQL, panel


def player_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ordered array of match records per player."""
    return player_sequences(panel(spark, data_dir))


def sequence_dataset(spark: SparkSession, data_dir: str, window: int = WINDOW) -> DataFrame:
    """Left-padded windows of ``window+1`` match vectors per player match, with next-match labels."""
    return sliding_windows(panel(spark, data_dir), window)


def last_window(spark: SparkSession, data_dir: str, window: int = WINDOW) -> DataFrame:
    """The most recent padded window per player, used to score the next match."""
    return last_windows(panel(spark, data_dir), window)


def origin_sequences(spark: SparkSession, data_dir: str, season: str = DEFAULT_SEASON, origin: int = 10,
                     horizon: int = HORIZON, length: int = HISTORY) -> DataFrame:
    """Sequences to score from one origin: every match of the next rounds with the player's last matches before it.

    A match of the window is [points, minutes, expected goals, home flag, home flag of the next match].
    """
    rows = frozen_histories(panel(spark, data_dir), season, (origin,), horizon, length)
    return rows.select("element", "fixture", history_window(F.col("history"), F.col("was_home"), length).alias("window"),
                       F.col("total_points").cast("double").alias("label"))


def last_step_error(spark: SparkSession, data_dir: str, window: int = WINDOW) -> DataFrame:
    """Error of labels at the last step of each window against a persistence forecast
    (the window's last points)."""
    w = sliding_windows(panel(spark, data_dir), window)
    last = F.element_at(F.element_at(F.col("window"), -1), 1)
    return w.agg(F.count(F.lit(1)).alias("n_windows"), mae(last, F.col("label")).alias("mae"),
                 rmse(last, F.col("label")).alias("rmse"))


# Persistence error at the last window step, in SQL.
LAST_STEP_ERROR_SQL = f"""
WITH {CLEAN_PANEL_SQL},
s AS (SELECT coalesce(CAST(total_points AS DOUBLE), 0) AS last,
        coalesce(CAST(lead(total_points) OVER (PARTITION BY element ORDER BY season, gw, kickoff_time, fixture)
          AS DOUBLE), 0) AS label FROM clean)
SELECT count(*) AS n_windows, round(avg(abs(last - label)), 6) AS mae,
  round(sqrt(avg(power(last - label, 2))), 6) AS rmse FROM s
"""
