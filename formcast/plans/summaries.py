"""Summary jobs: rates, shares, leaders, approximate counts and quantiles, next round."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast.functions.columns import per_90, sum0
from formcast.functions.text import crowd_flag
from formcast.plans.common import CLEAN_PANEL_SQL, panel, rounds
from formcast.session import materialize


def points_per_90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per 90 minutes per player and season, plus the league-wide rate
    (the row with null element and season)."""
    p = panel(spark, data_dir)
    agg = p.groupingSets([["element", "season"], []], "element", "season").agg(
        sum0(F.col("total_points")).cast("bigint").alias("points"),
        sum0(F.col("minutes")).cast("bigint").alias("minutes"),
    )
    return agg.select("element", "season", "points", "minutes",
                      per_90(F.col("points"), F.col("minutes")).alias("pts_per_90"))


# Per-90 rates per player-season and overall, in SQL.
POINTS_PER_90_SQL = f"""
WITH {CLEAN_PANEL_SQL},
g AS (SELECT element, season, coalesce(sum(total_points), 0) AS points, coalesce(sum(minutes), 0) AS minutes
      FROM clean GROUP BY GROUPING SETS ((element, season), ()))
SELECT element, season, CAST(points AS BIGINT) AS points, CAST(minutes AS BIGINT) AS minutes,
  CASE WHEN minutes = 0 THEN NULL ELSE 90.0 * points / minutes END AS pts_per_90 FROM g
"""


def crowd_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of points won at home and away, in matches with and without crowds, per season."""
    p = panel(spark, data_dir).withColumn("crowds", crowd_flag(F.col("kickoff_time")))
    g = p.groupBy("season", "crowds", "was_home").agg(sum0(F.col("total_points")).cast("bigint").alias("points"))
    # The window runs over the grouped table: at most two rows per (season, crowds).
    total = F.sum("points").over(Window.partitionBy("season", "crowds"))
    return g.select("season", F.col("crowds").cast("int"), "was_home", "points",
                    F.try_divide(F.col("points") * F.lit(100.0), total.cast("double")).alias("pct"))


# Home/away point shares by crowd flag, in SQL.
CROWD_SHARE_SQL = f"""
WITH {CLEAN_PANEL_SQL},
g AS (SELECT season, CAST(CASE WHEN substr(kickoff_time, 1, 10) BETWEEN '2020-03-15' AND '2021-06-17'
        THEN 0 ELSE 1 END AS INTEGER) AS crowds, was_home, coalesce(sum(total_points), 0) AS points
      FROM clean GROUP BY ALL)
SELECT season, crowds, was_home, CAST(points AS BIGINT) AS points,
  CASE WHEN sum(points) OVER (PARTITION BY season, crowds) = 0 THEN NULL
       ELSE 100.0 * points / sum(points) OVER (PARTITION BY season, crowds) END AS pct FROM g
"""

MARGIN = 20


def top_scorers_above_mean(spark: SparkSession, data_dir: str, margin: float = MARGIN) -> DataFrame:
    """Players whose season points exceed the season mean of player totals by ``margin``."""
    # One row per (player, season), written once: the means and the filter
    # both read it, instead of rebuilding the panel for each.
    totals = materialize(panel(spark, data_dir).groupBy("element", "season").agg(
        sum0(F.col("total_points")).cast("bigint").alias("total")))
    # One row per season: small, and broadcast by adaptive execution at run time.
    means = totals.groupBy("season").agg(F.avg("total").alias("season_mean"))
    return (totals.join(means, "season")
            .filter(F.col("total") > F.col("season_mean") + F.lit(margin))
            .select("element", "season", "total", "season_mean"))


# Season leaders above the mean, in SQL.
TOP_SCORERS_ABOVE_MEAN_SQL = f"""
WITH {CLEAN_PANEL_SQL},
t AS (SELECT element, season, CAST(coalesce(sum(total_points), 0) AS BIGINT) AS total FROM clean GROUP BY ALL),
m AS (SELECT season, avg(total) AS season_mean FROM t GROUP BY season)
SELECT element, season, total, season_mean FROM t JOIN m USING (season) WHERE total > season_mean + 20
"""

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy parameter of the quantile sketch: relative rank error is 1/accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_players(spark: SparkSession, data_dir: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate number of distinct players who played, per season and club.

    A fixed-size sketch per group, merged map-side: memory does not grow with
    the number of players.
    """
    played = rounds(spark, data_dir).filter(F.col("minutes") > 0)
    return played.groupBy("season", "team").agg(
        F.approx_count_distinct("element", rsd).cast("bigint").alias("n_players"))


def approx_points_quantiles(spark: SparkSession, data_dir: str,
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of points in played matches per position and season."""
    played = panel(spark, data_dir).filter(F.col("minutes") > 0)
    q = played.groupBy("season", "position").agg(
        F.percentile_approx("total_points", [0.5, 0.9], accuracy).alias("_q"))
    return q.select("season", "position", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"))


SEASONS = ("1617", "1718", "1819", "1920", "2021", "2122", "2223", "2324")


def next_period(spark: SparkSession, data_dir: str, seasons=SEASONS) -> DataFrame:
    """Next round to load per season: last loaded round + 1, or 1 for a season without rows."""
    wanted = spark.createDataFrame([(s,) for s in seasons], "season string")
    last = rounds(spark, data_dir).filter(F.col("season").isin(list(seasons))).groupBy("season").agg(
        F.max("gw").alias("_last"))
    return wanted.join(last, "season", "left").select(
        "season", F.coalesce(F.col("_last") + 1, F.lit(1)).cast("int").alias("next_gw"))


# Next round per season, in SQL.
NEXT_PERIOD_SQL = """
SELECT s.season, CAST(coalesce(max(g.gw) + 1, 1) AS INTEGER) AS next_gw
FROM (SELECT unnest(['1617','1718','1819','1920','2021','2122','2223','2324']) AS season) s
LEFT JOIN gw_rows g ON g.season = s.season GROUP BY s.season
"""
