"""Feature jobs: player and team lags, frozen origins, splits, labels, encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast.functions.columns import ALL
from formcast.operators.lags import (
    PLAYER_LAGS, TEAM_LAGS, player_lag_columns, team_lag_names, team_match_totals as _team_totals,
    with_player_lags, with_team_lags,
)
from formcast.operators.panel import PANEL_KEY, before_origin, frozen_at_origin, in_horizon, origin_split as _split
from formcast.operators.sequences import match_number as _match_number, next_value
from formcast.functions.text import match_key
from formcast.plans.common import CLEAN_PANEL_SQL, panel
from formcast.session import materialize, stored_small


def player_lag_names(lags=PLAYER_LAGS) -> list[str]:
    out = []
    for k in lags:
        out += [f"minutes_last_{k}", f"total_points_last_{k}", f"total_points_pg_last_{k}"]
    return out


def player_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free player form: prior sums of minutes and points over the last
    1, 2, 3, 5, 10, 20 and all matches, and the per-90 points rate of each."""
    lagged = with_player_lags(panel(spark, data_dir))
    return lagged.select(*PANEL_KEY, *player_lag_names())


def _lag_sql(x: str, k) -> str:
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING" if k == ALL else f"ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING"
    return (f"CASE WHEN {x} IS NULL THEN NULL ELSE coalesce(sum({x}) OVER (PARTITION BY element "
            f"ORDER BY season, gw, kickoff_time, fixture {frame}), 0) END")


def _player_lags_sql() -> str:
    cols = []
    for k in PLAYER_LAGS:
        m, p = _lag_sql("minutes", k), _lag_sql("total_points", k)
        cols += [f"{m} AS minutes_last_{k}", f"{p} AS total_points_last_{k}",
                 f"CASE WHEN ({m}) = 0 THEN NULL ELSE 90.0 * ({p}) / ({m}) END AS total_points_pg_last_{k}"]
    return f"WITH {CLEAN_PANEL_SQL}\nSELECT element, fixture, " + ",\n  ".join(cols) + "\nFROM clean"


# Player lags written directly in SQL over the round rows.
PLAYER_LAGS_SQL = _player_lags_sql()


def team_match_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team points per match and the opponent's points as ``conceded``."""
    return _team_totals(panel(spark, data_dir)).select(
        "team", "season", "gw", "kickoff_time", "opponent_team", "points", "conceded")


# Team totals per match and the mirror match's total, in SQL.
TEAM_MATCH_TOTALS_SQL = f"""
WITH {CLEAN_PANEL_SQL},
t AS (SELECT team, season, gw, kickoff_time, opponent_team, coalesce(sum(total_points), 0) AS points
      FROM clean GROUP BY ALL)
SELECT a.team, a.season, a.gw, a.kickoff_time, a.opponent_team, a.points, b.points AS conceded
FROM t a LEFT JOIN t b ON a.team = b.opponent_team AND a.opponent_team = b.team
  AND a.season = b.season AND a.gw = b.gw AND a.kickoff_time = b.kickoff_time
"""


def team_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team and opponent form for each player row: prior per-game points scored
    and conceded over the last 3, 5, 10, 20 and all matches."""
    joined = with_team_lags(panel(spark, data_dir))
    return joined.select(*PANEL_KEY, *team_lag_names(TEAM_LAGS))


def _team_lags_sql() -> str:
    cols = []
    w = "PARTITION BY team ORDER BY season, gw, kickoff_time, opponent_team"
    for k in TEAM_LAGS:
        for src, name in (("points", "team"), ("conceded", "conceded")):
            if k == ALL:
                expr = (f"sum({src}) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) / "
                        f"nullif(row_number() OVER ({w}) - 1, 0)")
            else:
                fr = f"ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING"
                expr = f"sum({src}) OVER ({w} {fr}) / nullif(count({src}) OVER ({w} {fr}), 0)"
            cols.append(f"{expr} AS {name}_pg_last_{k}")
    names = team_lag_names(TEAM_LAGS, opponent=False)
    return f"""
WITH {CLEAN_PANEL_SQL},
t AS (SELECT team, season, gw, kickoff_time, opponent_team, coalesce(sum(total_points), 0) AS points
      FROM clean GROUP BY ALL),
m AS (SELECT a.*, b.points AS conceded FROM t a LEFT JOIN t b ON a.team = b.opponent_team
      AND a.opponent_team = b.team AND a.season = b.season AND a.gw = b.gw AND a.kickoff_time = b.kickoff_time),
l AS (SELECT team, season, gw, kickoff_time, opponent_team, {', '.join(cols)} FROM m)
SELECT c.element, c.fixture, {', '.join('o.' + n for n in names)}, {', '.join('p.' + n + ' AS opp_' + n for n in names)}
FROM clean c
LEFT JOIN l o ON c.team = o.team AND c.opponent_team = o.opponent_team AND c.season = o.season
  AND c.gw = o.gw AND c.kickoff_time = o.kickoff_time
LEFT JOIN l p ON c.team = p.opponent_team AND c.opponent_team = p.team AND c.season = p.season
  AND c.gw = p.gw AND c.kickoff_time = p.kickoff_time
"""


# Team and opponent form joined to each player row, in SQL.
TEAM_LAGS_SQL = _team_lags_sql()

FROZEN_SEASON, FROZEN_ORIGIN, FROZEN_LENGTH = "2122", 10, 6


def frozen_lags(spark: SparkSession, data_dir: str, season: str = FROZEN_SEASON,
                gw: int = FROZEN_ORIGIN, length: int = FROZEN_LENGTH) -> DataFrame:
    """Training rows before an origin with their own lags, and validation rows of
    the next ``length`` rounds carrying the lags known at the origin."""
    cols = player_lag_columns(("minutes", "total_points"), (1, ALL), rate_of=None)
    lagged = panel(spark, data_dir).select(
        "*",
        cols["total_points_last_1"].alias("points_last_1"),
        cols["total_points_last_all"].alias("points_last_all"),
        cols["minutes_last_1"].alias("minutes_last_1"),
    )
    lag_names = ["points_last_1", "points_last_all", "minutes_last_1"]
    rows = lagged.select("*", frozen_at_origin(lag_names, season, gw).alias("_f")).filter(
        before_origin(season, gw) | in_horizon(season, gw, length))
    is_valid = ~before_origin(season, gw)
    return rows.select(*PANEL_KEY, is_valid.alias("is_valid"), "total_points",
                       *[F.when(is_valid, F.col(f"_f.{c}")).otherwise(F.col(c)).alias(c) for c in lag_names])


def origin_split(spark: SparkSession, data_dir: str, season: str = "2122", gw: int = 30,
                 length: int = 6) -> DataFrame:
    """Training rows before round ``gw`` of ``season`` and validation rows of the next ``length`` rounds."""
    return _split(panel(spark, data_dir), season, gw, length).select(*PANEL_KEY, "split")


# Train/valid split by season and round, in SQL.
ORIGIN_SPLIT_SQL = f"""
WITH {CLEAN_PANEL_SQL}
SELECT element, fixture, CASE WHEN season < '2122' OR (season = '2122' AND gw < 30) THEN 'train'
  ELSE 'valid' END AS split
FROM clean WHERE season < '2122' OR (season = '2122' AND gw < 30)
  OR (season = '2122' AND gw BETWEEN 30 AND least(35, 38))
"""


def match_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's matches numbered within the season by kickoff, and the
    season-plus-number key used to pivot sequences."""
    numbered = _match_number(panel(spark, data_dir))
    return numbered.select(*PANEL_KEY, "match_no", match_key(F.col("season"), F.col("match_no")).alias("match_key"))


# Dense match numbers per player and season, in SQL.
MATCH_NUMBER_SQL = f"""
WITH {CLEAN_PANEL_SQL},
n AS (SELECT element, fixture, season,
        CAST(dense_rank() OVER (PARTITION BY element, season ORDER BY kickoff_time) AS INTEGER) AS match_no
      FROM clean)
SELECT element, fixture, match_no,
  season || CASE WHEN match_no < 10 THEN '0' ELSE '' END || CAST(match_no AS VARCHAR) AS match_key
FROM n
"""


def next_match_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each player match with the points of the player's next match (0 at the end)."""
    return next_value(panel(spark, data_dir)).select(*PANEL_KEY, "next_points")


# Next-match label, in SQL.
NEXT_MATCH_POINTS_SQL = f"""
WITH {CLEAN_PANEL_SQL}
SELECT element, fixture, lead(total_points, 1, 0) OVER (PARTITION BY element
  ORDER BY season, gw, kickoff_time, fixture) AS next_points
FROM clean
"""


def category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical panel columns as model codes: ordered position code, club label
    codes (one dictionary for team and opponent) and the home indicator."""
    from formcast.operators.encoding import POSITION_DOMAIN, encode_labels, label_dictionary, ordered_code

    p = panel(spark, data_dir)
    # One row per club, written once and read by both lookups, so the panel
    # is not rebuilt for each of them.
    clubs = stored_small(label_dictionary(p, ["team", "opponent_team"]))
    coded = encode_labels(encode_labels(p, clubs, "team", "team_code"), clubs, "opponent_team", "opp_code")
    return coded.select(*PANEL_KEY, ordered_code(F.col("position"), POSITION_DOMAIN).alias("pos_code"),
                        "team_code", "opp_code", F.col("was_home").cast("int").alias("home_1"))


# Category codes, in SQL.
CATEGORY_ENCODING_SQL = f"""
WITH {CLEAN_PANEL_SQL},
n AS (SELECT name, CAST(row_number() OVER (ORDER BY name) - 1 AS INTEGER) AS code FROM (
        SELECT team AS name FROM clean UNION SELECT opponent_team FROM clean))
SELECT c.element, c.fixture, CAST(CASE WHEN c.position IN (1, 2, 3, 4) THEN c.position - 1 END AS INTEGER) AS pos_code,
  t.code AS team_code, o.code AS opp_code, CAST(c.was_home AS INTEGER) AS home_1
FROM clean c LEFT JOIN n t ON t.name = c.team LEFT JOIN n o ON o.name = c.opponent_team
"""

SCALED = ("minutes", "total_points", "value")


def standardize_features(spark: SparkSession, data_dir: str, season: str = "2122", gw: int = 30,
                         length: int = 6) -> DataFrame:
    """Continuous features standardised with the training rows' mean and deviation only."""
    from formcast.operators.encoding import fit_standardizer, standardize

    split = _split(panel(spark, data_dir), season, gw, length)
    stats = fit_standardizer(split.filter(F.col("split") == "train"), list(SCALED))
    return standardize(split, stats).select(*PANEL_KEY, *[f"z_{c}" for c in SCALED])


def _standardize_sql() -> str:
    z = []
    for c in SCALED:
        z.append(f"CASE WHEN s.s_{c} = 0 THEN NULL ELSE (x.{c} - s.m_{c}) / s.s_{c} END AS z_{c}")
    stats = ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in SCALED)
    return f"""
WITH {CLEAN_PANEL_SQL},
x AS (SELECT *, CASE WHEN season < '2122' OR (season = '2122' AND gw < 30) THEN 'train' ELSE 'valid' END AS split
      FROM clean WHERE season < '2122' OR (season = '2122' AND gw BETWEEN 1 AND 35)),
s AS (SELECT {stats} FROM x WHERE split = 'train')
SELECT x.element, x.fixture, {', '.join(z)} FROM x, s
"""


# Training-only standardisation, in SQL.
STANDARDIZE_FEATURES_SQL = _standardize_sql()

SPEARMAN_FEATURES = ("minutes_last_1", "total_points_last_1", "minutes_last_3", "total_points_last_3",
                     "minutes_last_all", "total_points_last_all")


def average_ranks(rows: DataFrame, features: list[str]) -> DataFrame:
    """``rows`` with each feature replaced by its rank among all rows, ties sharing their mean rank.

    Ranks follow from the number of rows per distinct value, so rows with equal
    values never meet in one task; only the distinct values are put in order.
    """
    for name in features:
        counts = materialize(rows.groupBy(name).agg(F.count("*").alias("_n")))
        order = Window.orderBy(name).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranks = counts.select(name, (F.sum("_n").over(order) - (F.col("_n") - 1) / 2).alias("_rank"))
        rows = rows.join(ranks, name).drop(name).withColumnRenamed("_rank", name)
    return rows.select(*features)


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rank correlation of every pair of lag features, and 1 - rho as distance."""
    lagged = with_player_lags(panel(spark, data_dir), ("minutes", "total_points"), (1, 3, ALL), rate_of=None)
    feats = list(SPEARMAN_FEATURES)
    ranks = average_ranks(materialize(lagged.select(*feats).dropna()), feats)
    pairs = [(a, b) for i, a in enumerate(feats) for b in feats[i:]]
    found = ranks.agg(*[F.corr(a, b) for a, b in pairs]).first()
    rho = {pair: float("nan") if v is None else round(v, 4) for pair, v in zip(pairs, found)}
    out = [(a, b, r, 1.0 - r) for a in feats for b in feats for r in [rho.get((a, b), rho.get((b, a)))]]
    return spark.createDataFrame(out, "a string, b string, rho double, distance double")


# Frozen lags of origin (2122, 10), in SQL.
FROZEN_LAGS_SQL = f"""
WITH {CLEAN_PANEL_SQL},
l AS (SELECT *,
  CASE WHEN total_points IS NULL THEN NULL ELSE coalesce(sum(total_points) OVER (w ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING), 0) END AS points_last_1,
  CASE WHEN total_points IS NULL THEN NULL ELSE coalesce(sum(total_points) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) END AS points_last_all,
  CASE WHEN minutes IS NULL THEN NULL ELSE coalesce(sum(minutes) OVER (w ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING), 0) END AS minutes_last_1
  FROM clean WINDOW w AS (PARTITION BY element ORDER BY season, gw, kickoff_time, fixture)),
f AS (SELECT element, points_last_1, points_last_all, minutes_last_1 FROM (
  SELECT *, row_number() OVER (PARTITION BY element ORDER BY kickoff_time, fixture) AS rn
  FROM l WHERE season = '2122' AND gw >= 10) WHERE rn = 1)
SELECT element, fixture, false AS is_valid, total_points, points_last_1, points_last_all, minutes_last_1
FROM l WHERE season < '2122' OR (season = '2122' AND gw < 10)
UNION ALL
SELECT l.element, l.fixture, true, l.total_points, f.points_last_1, f.points_last_all, f.minutes_last_1
FROM l LEFT JOIN f USING (element) WHERE l.season = '2122' AND l.gw BETWEEN 10 AND 15
"""

# Each player's matches as an ordered list of records, in SQL.
PLAYER_SEQUENCE_SQL = f"""
WITH {CLEAN_PANEL_SQL}
SELECT element, CAST(count(*) AS INTEGER) AS n,
  list({{'season': season, 'gw': gw, 'fixture': fixture, 'minutes': minutes, 'total_points': total_points, 'xg': xg}}
       ORDER BY season, gw, kickoff_time, fixture) AS matches
FROM clean GROUP BY element
"""
