"""Data-quality jobs over the round files and the clean panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast.operators.panel import PANEL_KEY, player_window
from formcast.operators.quality import column_profile as _profile, duplicate_key_groups
from formcast.operators.lags import with_player_lags
from formcast.plans.common import CLEAN_PANEL_SQL, panel, rounds
from formcast.sources.tables import read_table


def dedup_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated and re-loaded round rows reduced to the latest load per player and fixture."""
    p = panel(spark, data_dir, with_load_count=True)
    return p.select("element", "fixture", "loaded_at", "total_points", "n_loads")


# Latest load per key and the number of loads, in SQL.
DEDUP_RELOADS_SQL = """
SELECT element, fixture, loaded_at, total_points, n_loads FROM (
  SELECT *, row_number() OVER (PARTITION BY element, fixture ORDER BY loaded_at DESC) AS rn,
    count(*) OVER (PARTITION BY element, fixture) AS n_loads FROM gw_rows) WHERE rn = 1
"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round rows sharing (player, team, kickoff_time) with another row."""
    return duplicate_key_groups(rounds(spark, data_dir), ["player", "team", "kickoff_time"])


# Duplicate natural keys, in SQL.
DUPLICATE_KEYS_SQL = """
WITH d AS (SELECT DISTINCT * FROM gw_rows)
SELECT g.player, g.team, g.kickoff_time, g.n_rows, x.n_distinct, g.n_elements FROM
  (SELECT player, team, kickoff_time, count(*) AS n_rows, count(DISTINCT element) AS n_elements
   FROM gw_rows GROUP BY ALL HAVING count(*) > 1) g
JOIN (SELECT player, team, kickoff_time, count(*) AS n_distinct FROM d GROUP BY ALL) x
  USING (player, team, kickoff_time)
"""

EXEMPT_SEASON = "1617"


def missing_xg_check(spark: SparkSession, data_dir: str, exempt: str = EXEMPT_SEASON) -> DataFrame:
    """Per season: played rows and those missing external stats; the season without
    external stats at all is exempt."""
    played = F.col("minutes") > 0
    per = panel(spark, data_dir).groupBy("season").agg(
        F.count_if(played).alias("n_played"),
        F.count_if(played & F.col("xg").isNull()).alias("n_missing"),
    ).filter(F.col("n_played") > 0)
    return per.select("season", "n_played", "n_missing",
                      ((F.col("n_missing") == 0) | (F.col("season") == F.lit(exempt))).alias("ok"))


# Missing external stats per season, in SQL.
MISSING_XG_CHECK_SQL = f"""
WITH {CLEAN_PANEL_SQL}
SELECT season, count(*) FILTER (WHERE minutes > 0) AS n_played,
  count(*) FILTER (WHERE minutes > 0 AND xg IS NULL) AS n_missing,
  (count(*) FILTER (WHERE minutes > 0 AND xg IS NULL) = 0 OR season = '1617') AS ok
FROM clean GROUP BY season HAVING count(*) FILTER (WHERE minutes > 0) > 0
"""


def join_keys_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: panel size, size after the enrichment joins, and rows without keys."""
    p = panel(spark, data_dir).withColumn("_row", F.lit(1))
    squad = read_table(spark, data_dir, "squad_players").select(
        "element", "season", F.lit(1).alias("_has_squad"))
    clubs = read_table(spark, data_dir, "clubs").select(F.col("name").alias("team"), F.lit(1).alias("_has_club"))
    enriched = p.join(squad, ["element", "season"], "left").join(clubs, "team", "left")
    # Counting per panel row after the joins gives every figure in one pass.
    per_row = enriched.groupBy(*PANEL_KEY).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max("_has_squad").alias("_sq"), F.max("_has_club").alias("_cl"),
        F.max(F.col("minutes").isNull().cast("int")).alias("_nm"),
    )
    out = per_row.agg(
        F.count(F.lit(1)).alias("n_panel"), F.sum("_copies").alias("n_enriched"),
        F.count_if(F.col("_sq").isNull()).alias("n_no_squad"),
        F.count_if(F.col("_cl").isNull()).alias("n_no_club"),
        F.coalesce(F.sum("_nm"), F.lit(0)).cast("bigint").alias("n_null_minutes"),
    )
    return out.select("n_panel", "n_enriched", (F.col("n_enriched") > F.col("n_panel")).alias("grows"),
                      "n_no_squad", "n_no_club", "n_null_minutes")


# Join-key check, in SQL.
JOIN_KEYS_CHECK_SQL = f"""
WITH {CLEAN_PANEL_SQL},
e AS (SELECT c.element FROM clean c LEFT JOIN squad_players s ON c.element = s.element AND c.season = s.season
      LEFT JOIN clubs k ON c.team = k.name)
SELECT (SELECT count(*) FROM clean) AS n_panel, (SELECT count(*) FROM e) AS n_enriched,
  (SELECT count(*) FROM e) > (SELECT count(*) FROM clean) AS grows,
  (SELECT count(*) FROM clean c WHERE NOT EXISTS (SELECT 1 FROM squad_players s
     WHERE s.element = c.element AND s.season = c.season)) AS n_no_squad,
  (SELECT count(*) FROM clean c WHERE NOT EXISTS (SELECT 1 FROM clubs k WHERE k.name = c.team)) AS n_no_club,
  (SELECT count(*) FROM clean WHERE minutes IS NULL) AS n_null_minutes
"""

CHECK_SEASON = "2122"


def recompute_check(spark: SparkSession, data_dir: str, season: str = CHECK_SEASON) -> DataFrame:
    """Lag feature ``points_last_all`` against a direct recomputation for one season.

    The direct value is the running total including the row minus the row's
    own points, a different formulation from the lag's preceding-rows frame.
    """
    lagged = with_player_lags(panel(spark, data_dir), ("total_points",), ("all",), rate_of=None)
    spec = player_window()
    running = F.coalesce(F.sum("total_points").over(
        spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0))
    direct = (running - F.coalesce(F.col("total_points"), F.lit(0))).cast("bigint")
    rows = lagged.select("*", direct.alias("direct")).filter(F.col("season") == F.lit(season))
    lag = F.col("total_points_last_all")
    equal = (F.col("direct") == lag) | (F.col("direct").isNull() & lag.isNull())
    return rows.select(*PANEL_KEY, "direct", lag.alias("lagged"), F.coalesce(equal, F.lit(False)).alias("equal"))


# Direct prior totals of season 2122 by a correlated sum, in SQL.
RECOMPUTE_CHECK_SQL = f"""
WITH {CLEAN_PANEL_SQL},
r AS (SELECT element, fixture, season, gw, kickoff_time, total_points FROM clean),
d AS (SELECT a.element, a.fixture, a.total_points,
        coalesce((SELECT sum(b.total_points) FROM r b WHERE b.element = a.element AND
          (b.season, b.gw, b.kickoff_time, b.fixture) < (a.season, a.gw, a.kickoff_time, a.fixture)), 0) AS direct
      FROM r a WHERE a.season = '2122')
SELECT element, fixture, CAST(direct AS BIGINT) AS direct,
  CASE WHEN total_points IS NULL THEN NULL ELSE CAST(direct AS BIGINT) END AS lagged,
  coalesce(direct = CASE WHEN total_points IS NULL THEN NULL ELSE direct END, false) AS equal
FROM d
"""

CONSENSUS_MIN_ROWS = 10


def consensus_team_repair(spark: SparkSession, data_dir: str, min_rows: int = CONSENSUS_MIN_ROWS) -> DataFrame:
    """Each row's team from the majority of rows sharing opponent, kickoff and season.

    Groups (opponent, kickoff, season, team) with more than ``min_rows`` rows
    qualify; per match side the largest qualifying group wins (ties to the
    smaller team name); rows of sides with no qualifying group get null.
    """
    side = ["opponent_team", "kickoff_time", "season"]
    # Both windows lie within one match side, a squad at most, so one shuffle serves them and no join is needed.
    counted = panel(spark, data_dir).repartition(*side).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*side, "team")))
    rank = F.when(F.col("_n") > min_rows, F.struct((-F.col("_n")).alias("n"), F.col("team").alias("t")))
    best = F.min_by("team", rank).over(Window.partitionBy(*side))
    return counted.select(*PANEL_KEY, best.alias("team_fixed"))


# Consensus team per match side, in SQL.
CONSENSUS_TEAM_REPAIR_SQL = f"""
WITH {CLEAN_PANEL_SQL},
g AS (SELECT opponent_team, kickoff_time, season, team, count(*) AS n FROM clean GROUP BY ALL HAVING count(*) > 10),
b AS (SELECT opponent_team, kickoff_time, season, team AS team_fixed FROM (
        SELECT *, row_number() OVER (PARTITION BY opponent_team, kickoff_time, season ORDER BY n DESC, team) AS rn
        FROM g) WHERE rn = 1)
SELECT c.element, c.fixture, b.team_fixed FROM clean c
LEFT JOIN b ON c.opponent_team = b.opponent_team AND c.kickoff_time = b.kickoff_time AND c.season = b.season
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the round-file table: type, rows, non-null and distinct values."""
    return _profile(rounds(spark, data_dir))
