"""Streaming jobs over the stored round rows of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formcast.session import source_tag, storage_dir
from formcast.sources.tables import table_path
from formcast.streaming.late_loads import run_late_loads
from formcast.streaming.player_form import run_player_form
from formcast.streaming.team_totals import run_team_totals


def _state(spark, kind, data_dir, run_id):
    return storage_dir(spark, "streams", kind, source_tag(data_dir), run_id)


def stream_team_totals(spark: SparkSession, data_dir: str, run_id: str = "current") -> DataFrame:
    """Team match totals kept current as round rows stream in; re-loads replace earlier values.

    ``run_id`` names the stream's state: a call with the same one resumes where the last
    stopped, and counts nothing twice.
    """
    return run_team_totals(spark, table_path(data_dir, "gw_rows"), _state(spark, "team_totals", data_dir, run_id))


def stream_late_loads(spark: SparkSession, data_dir: str, run_id: str = "current") -> DataFrame:
    """Rows, late loads and repeated loads per season and round from the streamed round rows."""
    return run_late_loads(spark, table_path(data_dir, "gw_rows"), _state(spark, "late_loads", data_dir, run_id))


def stream_player_form(spark: SparkSession, data_dir: str, run_id: str = "current") -> DataFrame:
    """The form with which each player's next match starts, from round rows and later deliveries as one stream."""
    sources = [table_path(data_dir, name) for name in ("gw_rows", "late_rows")]
    return run_player_form(spark, sources, _state(spark, "player_form", data_dir, run_id))


# Team totals over the latest load of every row, in SQL.
STREAM_TEAM_TOTALS_SQL = """
WITH clean AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY element, fixture ORDER BY loaded_at DESC) AS rn
               FROM gw_rows) WHERE rn = 1)
SELECT team, season, gw, kickoff_time, opponent_team, CAST(coalesce(sum(total_points), 0) AS BIGINT) AS points,
  count(*) FILTER (WHERE minutes > 0) AS n_players
FROM clean GROUP BY team, season, gw, kickoff_time, opponent_team
"""

# Rows, late loads and repeats per round, in SQL.
STREAM_LATE_LOADS_SQL = """
SELECT season, gw, count(*) AS n_rows,
  count(*) FILTER (WHERE loaded_at > strptime(kickoff_time, '%Y-%m-%dT%H:%M:%SZ') + INTERVAL 7 DAY) AS n_late,
  count(*) - count(DISTINCT (element, fixture)) AS n_repeat
FROM gw_rows GROUP BY season, gw
"""

# The form of every player after the latest load of each match, in SQL.
STREAM_PLAYER_FORM_SQL = """
WITH loads AS (SELECT *, 0 AS source FROM gw_rows UNION ALL BY NAME SELECT *, 1 AS source FROM late_rows),
clean AS (SELECT * FROM loads QUALIFY row_number() OVER (PARTITION BY element, fixture ORDER BY loaded_at DESC, source DESC) = 1),
m AS (SELECT *, row_number() OVER (PARTITION BY element ORDER BY season DESC, gw DESC, kickoff_time DESC, fixture DESC) AS back FROM clean)
SELECT element, max(season) FILTER (WHERE back = 1) AS season, max(gw) FILTER (WHERE back = 1) AS gw, count(*) AS n_matches,
  CAST(coalesce(sum(minutes) FILTER (WHERE back <= 1), 0) AS BIGINT) AS minutes_last_1, CAST(coalesce(sum(total_points) FILTER (WHERE back <= 1), 0) AS BIGINT) AS points_last_1,
  CAST(coalesce(sum(minutes) FILTER (WHERE back <= 5), 0) AS BIGINT) AS minutes_last_5, CAST(coalesce(sum(total_points) FILTER (WHERE back <= 5), 0) AS BIGINT) AS points_last_5,
  CAST(coalesce(sum(minutes) FILTER (WHERE back <= 20), 0) AS BIGINT) AS minutes_last_20, CAST(coalesce(sum(total_points) FILTER (WHERE back <= 20), 0) AS BIGINT) AS points_last_20,
  CAST(coalesce(sum(minutes), 0) AS BIGINT) AS minutes_last_all, CAST(coalesce(sum(total_points), 0) AS BIGINT) AS points_last_all,
  CASE WHEN sum(minutes) > 0 THEN 90.0 * sum(total_points) / sum(minutes) END AS pts_per_90
FROM m GROUP BY element
"""
