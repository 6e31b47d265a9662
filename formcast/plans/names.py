"""Name and dimension jobs: name maps, unmatched and fuzzy names, availability, wide players."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.functions.text import availability as _availability, full_name
from formcast.operators.names import apply_map, best_match, effective_map, look_up, map_for_season, unmatched
from formcast.operators.panel import PANEL_KEY
from formcast.operators.similar_names import most_similar
from formcast.plans.common import CLEAN_PANEL_SQL, panel, rounds
from formcast.session import materialize, source_tag, storage_dir
from formcast.sources.files import read_stored, write_table
from formcast.sources.tables import read_table


def name_map_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective name map: per (kind, season, source) the latest entry."""
    return effective_map(read_table(spark, data_dir, "name_links")).select(
        "kind", "season", "source_name", "target_name")


# Effective name map, in SQL.
NAME_MAP_BUILD_SQL = """
SELECT kind, season, source_name, target_name FROM (
  SELECT *, row_number() OVER (PARTITION BY kind, season, source_name
    ORDER BY entered_at DESC, target_name DESC) AS rn FROM name_links) WHERE rn = 1
"""

MAP_SEASON = "2122"


def name_map_json(spark: SparkSession, data_dir: str, kind: str = "player",
                  season: str = MAP_SEASON) -> DataFrame:
    """The map in force for one kind and season as one JSON object, keys sorted.

    The output is a single value by nature; its size is that of the hand-kept
    map, not of the panel.
    """
    entries = map_for_season(effective_map(read_table(spark, data_dir, "name_links"), kind), season)
    one = entries.groupBy().agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.array_sort(F.collect_list(F.struct("source_name", "target_name"))).alias("_e"))
    return one.select("n_keys", F.to_json(F.map_from_entries("_e")).alias("map_json"))


def unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-file player names with no exactly equal squad full name in the same season."""
    counts = rounds(spark, data_dir).groupBy("season", "player").agg(F.count(F.lit(1)).alias("n_rows"))
    squad = read_table(spark, data_dir, "squad_players").select(
        "season", full_name(F.col("first_name"), F.col("second_name")).alias("full_name"))
    return unmatched(counts, squad, "player", "full_name", ["season"]).select("season", "player", "n_rows")


# Unmatched round-file names, in SQL.
UNMATCHED_NAMES_SQL = """
SELECT g.season, g.player, count(*) AS n_rows FROM gw_rows g
WHERE NOT EXISTS (SELECT 1 FROM squad_players s WHERE s.season = g.season
  AND s.first_name || ' ' || s.second_name = g.player)
GROUP BY g.season, g.player
"""


def fuzzy_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each unmatched round-file name, the most similar squad name of the same season."""
    names = unmatched_names(spark, data_dir).select("season", "player")
    squad = read_table(spark, data_dir, "squad_players").select(
        "season", full_name(F.col("first_name"), F.col("second_name")).alias("full_name"))
    return best_match(names, squad, ["season"], "player", "full_name").select(
        "season", "player", "best", "score")


# Brute-force fuzzy top-1 over all candidates of the season, in SQL.
FUZZY_NAME_MATCH_SQL = """
WITH u AS (SELECT DISTINCT g.season, g.player FROM gw_rows g
  WHERE NOT EXISTS (SELECT 1 FROM squad_players s WHERE s.season = g.season
    AND s.first_name || ' ' || s.second_name = g.player)),
c AS (SELECT DISTINCT season, first_name || ' ' || second_name AS name FROM squad_players),
p AS (SELECT u.season, u.player, c.name,
        1.0 - levenshtein(u.player, c.name) / greatest(length(u.player), length(c.name)) AS score
      FROM u JOIN c ON u.season = c.season)
SELECT season, player, name AS best, score FROM (
  SELECT *, row_number() OVER (PARTITION BY season, player ORDER BY score DESC, name) AS rn FROM p) WHERE rn = 1
"""


def outside_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The squad name that each player name of an outside site stands for, stored for later loads.

    An equal squad name comes first, then a hand-kept entry, then the most similar squad name of the
    season, whatever its word order or case.  ``method`` tells which; only similar names have a score.
    """
    names = read_table(spark, data_dir, "outside_names").select("season", "name").distinct()
    squad = read_table(spark, data_dir, "squad_players").select(
        "season", full_name(F.col("first_name"), F.col("second_name")).alias("full_name")).distinct()
    entries = effective_map(read_table(spark, data_dir, "name_links"), "player")
    equal = squad.select("season", F.col("full_name").alias("name"), F.col("full_name").alias("equal"))
    known = materialize(look_up(names.join(equal, ["season", "name"], "left"), entries, "name", "entry"))
    similar = most_similar(known.where("equal is null and entry is null"), squad, "season", "name", "full_name")
    method = (F.when(F.col("equal").isNotNull(), "exact").when(F.col("entry").isNotNull(), "map")
              .when(F.col("target").isNotNull(), "similar"))
    result = known.join(similar, ["season", "name"], "left").select(
        "season", "name", F.coalesce("equal", "entry", "target").alias("target"), method.alias("method"), "score")
    path = storage_dir(spark, "outside_name_map", source_tag(data_dir))
    write_table(result, path)
    return read_stored(spark, path, result.schema)


def apply_name_map(spark: SparkSession, data_dir: str, kind: str = "player") -> DataFrame:
    """Panel player names rewritten through the season-scoped name map."""
    entries = effective_map(read_table(spark, data_dir, "name_links"), kind)
    out = apply_map(panel(spark, data_dir), entries, "player", "player_out")
    return out.select(*PANEL_KEY, "player_out")


# Season-scoped name rewrite, in SQL.
APPLY_NAME_MAP_SQL = f"""
WITH {CLEAN_PANEL_SQL},
m AS (SELECT season, source_name, target_name FROM (
  SELECT *, row_number() OVER (PARTITION BY kind, season, source_name
    ORDER BY entered_at DESC, target_name DESC) AS rn FROM name_links WHERE kind = 'player') WHERE rn = 1)
SELECT c.element, c.fixture, coalesce(s.target_name, a.target_name, c.player) AS player_out FROM clean c
LEFT JOIN m s ON s.season = c.season AND s.source_name = c.player
LEFT JOIN m a ON a.season IS NULL AND a.source_name = c.player
"""


def availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of playing and expected minutes per squad player and season."""
    squad = read_table(spark, data_dir, "squad_players")
    proba = _availability(F.col("chance_of_playing_next_round"))
    return squad.select("element", "season", proba.alias("play_proba"),
                        (F.lit(90.0) * proba).alias("exp_minutes"))


# Availability, in SQL.
AVAILABILITY_SQL = """
SELECT element, season, coalesce(try_cast(trim(chance_of_playing_next_round) AS DOUBLE) / 100.0, 1.0) AS play_proba,
  90.0 * coalesce(try_cast(trim(chance_of_playing_next_round) AS DOUBLE) / 100.0, 1.0) AS exp_minutes
FROM squad_players
"""

SEASON_CODES = ("1617", "1718", "1819", "1920", "2021", "2122", "2223")


def season_wide_players(spark: SparkSession, data_dir: str, seasons=SEASON_CODES) -> DataFrame:
    """Player dimension, one row per full name with id, club and price per season.

    The pivot names its season values, so Spark needs no extra pass to find them.
    """
    squad = read_table(spark, data_dir, "squad_players")
    clubs = read_table(spark, data_dir, "clubs").select(F.col("club_code").alias("team_code"),
                                                        F.col("name").alias("club"))
    rows = squad.join(clubs, "team_code", "left").select(
        full_name(F.col("first_name"), F.col("second_name")).alias("full_name"), "season", "element",
        "club", (F.col("now_cost") / F.lit(10.0)).alias("cost"))
    wide = rows.groupBy("full_name").pivot("season", list(seasons)).agg(
        F.min_by(F.struct("element", "club", "cost"), F.col("element")))
    cols = ["full_name"]
    for s in seasons:
        cols += [F.col(s)["element"].alias(f"id_{s}"), F.col(s)["club"].alias(f"team_{s}"),
                 F.col(s)["cost"].alias(f"cost_{s}")]
    return wide.select(*cols)


def _season_wide_sql() -> str:
    cols = []
    for s in SEASON_CODES:
        cols += [f"min(element) FILTER (WHERE season = '{s}') AS id_{s}",
                 f"arg_min(club, element) FILTER (WHERE season = '{s}') AS team_{s}",
                 f"arg_min(cost, element) FILTER (WHERE season = '{s}') AS cost_{s}"]
    return f"""
WITH r AS (SELECT s.first_name || ' ' || s.second_name AS full_name, s.season, s.element, c.name AS club,
             s.now_cost / 10.0 AS cost FROM squad_players s LEFT JOIN clubs c ON c.club_code = s.team_code)
SELECT full_name, {', '.join(cols)} FROM r GROUP BY full_name
"""


# Wide player dimension, in SQL.
SEASON_WIDE_PLAYERS_SQL = _season_wide_sql()
