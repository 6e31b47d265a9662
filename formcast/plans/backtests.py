"""Baseline back-test jobs: predictions, errors per origin and position, scoreboard, drift gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast.functions.columns import mae, rmse
from formcast.operators.baseline import (
    DEFAULT_SEASON, HORIZON, ORIGINS, backtest_errors, baseline_predictions, origin_rows, predict_rows,
    with_baseline_inputs,
)
from formcast.operators.panel import PANEL_KEY
from formcast.plans.common import CLEAN_PANEL_SQL, panel
from formcast.plans.scores import write_scoreboard
from formcast.session import materialize

ORIGIN = 10


def baseline_predict(spark: SparkSession, data_dir: str, season: str = DEFAULT_SEASON,
                     gw: int = ORIGIN, horizon: int = HORIZON) -> DataFrame:
    """Baseline predictions for the rounds after one origin, with residuals."""
    pred = baseline_predictions(panel(spark, data_dir), season, gw, horizon)
    return pred.select(*PANEL_KEY, "prediction", "total_points", "residual")


def _baseline_sql(origin_list: str, horizon: int = HORIZON, season: str = DEFAULT_SEASON) -> str:
    """Validation rows per origin with the baseline prediction (DuckDB)."""
    return f"""
WITH {CLEAN_PANEL_SQL},
inp AS (
  SELECT *,
    coalesce(sum(total_points) OVER w_prev, 0) AS pts_all,
    coalesce(sum(minutes) OVER w_prev, 0) AS min_all,
    coalesce(lag(minutes) OVER w, 0) AS min_last_1,
    coalesce(lag(total_points) OVER w, 0) AS pts_last_1
  FROM clean
  WINDOW w AS (PARTITION BY element ORDER BY season, gw, kickoff_time, fixture),
         w_prev AS (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
o AS (SELECT unnest({origin_list}) AS origin),
v AS (SELECT i.*, o.origin FROM inp i JOIN o ON i.season = '{season}'
        AND i.gw BETWEEN o.origin AND least(o.origin + {horizon - 1}, 38)),
f AS (SELECT *, row_number() OVER (PARTITION BY element, origin ORDER BY gw, kickoff_time, fixture) AS rn FROM v),
fz AS (SELECT element, origin, pts_all AS f_pts, min_all AS f_min, min_last_1 AS f_last, pts_last_1 AS f_plast
       FROM f WHERE rn = 1),
p AS (SELECT v.*, fz.f_plast,
        (CASE WHEN fz.f_min = 0 THEN 3.74 ELSE 90.0 * fz.f_pts / fz.f_min END) * fz.f_last / 90.0 AS prediction
      FROM v JOIN fz USING (element, origin))
"""


# Baseline predictions of one origin, in SQL.
BASELINE_PREDICT_SQL = _baseline_sql("[10]") + """
SELECT element, fixture, prediction, total_points, prediction - total_points AS residual FROM p
"""


def baseline_backtest(spark: SparkSession, data_dir: str, season: str = DEFAULT_SEASON,
                      origins=ORIGINS, horizon: int = HORIZON) -> DataFrame:
    """Rolling-origin back-test of the per-90 baseline: error per origin round.

    The errors also become the baseline's column of the stored scoreboard.
    """
    errs = materialize(backtest_errors(panel(spark, data_dir), season, origins, horizon)
                       .select(F.col("origin").cast("int"), "mae", "rmse", "n_rows"))
    write_scoreboard(spark, data_dir, "baseline", errs)
    return errs


# Rolling-origin baseline errors, in SQL.
BASELINE_BACKTEST_SQL = _baseline_sql("range(1, 34)") + """
SELECT CAST(origin AS INTEGER) AS origin, round(avg(abs(prediction - total_points)), 6) AS mae,
  round(sqrt(avg(power(prediction - total_points, 2))), 6) AS rmse, count(*) AS n_rows
FROM p GROUP BY origin
"""


def played_only_error(spark: SparkSession, data_dir: str, season: str = DEFAULT_SEASON,
                      origins=ORIGINS, horizon: int = HORIZON) -> DataFrame:
    """Baseline error per origin over validation rows where the player played."""
    errs = backtest_errors(panel(spark, data_dir), season, origins, horizon, played_only=True)
    return errs.select(F.col("origin").cast("int"), "n_rows", "mae")


# Played-only baseline errors, in SQL.
PLAYED_ONLY_ERROR_SQL = _baseline_sql("range(1, 34)") + """
SELECT CAST(origin AS INTEGER) AS origin, count(*) AS n_rows,
  round(avg(abs(prediction - total_points)), 6) AS mae
FROM p WHERE minutes > 0 GROUP BY origin
"""


def scoreboard(spark: SparkSession, data_dir: str, season: str = DEFAULT_SEASON,
               origins=ORIGINS, horizon: int = HORIZON) -> DataFrame:
    """Mean absolute error per origin of each rule: baseline, zero and last match."""
    errs = backtest_errors(panel(spark, data_dir), season, origins, horizon)
    return errs.select(F.col("origin").cast("int"), F.col("mae").alias("baseline"), "zero", "last1")


# Scoreboard of the three rules, in SQL.
SCOREBOARD_SQL = _baseline_sql("range(1, 34)") + """
SELECT CAST(origin AS INTEGER) AS origin, round(avg(abs(prediction - total_points)), 6) AS baseline,
  round(avg(abs(total_points)), 6) AS zero, round(avg(abs(f_plast - total_points)), 6) AS last1
FROM p GROUP BY origin
"""


def error_by_position(spark: SparkSession, data_dir: str, season: str = DEFAULT_SEASON,
                      gw: int = ORIGIN, horizon: int = HORIZON) -> DataFrame:
    """Baseline error per player position over one origin's validation rows."""
    pred = baseline_predictions(panel(spark, data_dir), season, gw, horizon)
    y, p = F.col("total_points"), F.col("prediction")
    return pred.groupBy("position").agg(
        F.count(F.lit(1)).alias("n_rows"), mae(p, y).alias("mae"), rmse(p, y).alias("rmse"))


# Baseline error per position, in SQL.
ERROR_BY_POSITION_SQL = _baseline_sql("[10]") + """
SELECT position, count(*) AS n_rows, round(avg(abs(prediction - total_points)), 6) AS mae,
  round(sqrt(avg(power(prediction - total_points, 2))), 6) AS rmse
FROM p GROUP BY position
"""

TOP_K = 50


def top_predictions(spark: SparkSession, data_dir: str, season: str = DEFAULT_SEASON,
                    gw: int = ORIGIN, k: int = TOP_K) -> DataFrame:
    """The ``k`` highest baseline predictions of the first validation round."""
    pred = baseline_predictions(panel(spark, data_dir), season, gw, 1).filter(F.col("gw") == gw)
    top = pred.orderBy(F.col("prediction").desc(), "element", "fixture").limit(k)
    # At most k rows reach this window, so one partition is fine.
    rank = F.row_number().over(Window.orderBy(F.col("prediction").desc(), "element", "fixture"))
    return top.select(rank.cast("int").alias("rank"), "element", "fixture", "prediction")


# Top baseline predictions of round 10, in SQL.
TOP_PREDICTIONS_SQL = _baseline_sql("[10]", 1) + """
SELECT CAST(row_number() OVER (ORDER BY prediction DESC, element, fixture) AS INTEGER) AS rank,
  element, fixture, prediction FROM p WHERE gw = 10
ORDER BY prediction DESC, element, fixture LIMIT 50
"""

DRIFT_TOP = 1000
DRIFT_TOLERANCE = 0.05


def top_means(pred: DataFrame, k: int) -> DataFrame:
    """Mean of the ``k`` highest predictions of each origin; every task passes on its own ``k`` best only."""
    best = Window.partitionBy("origin").orderBy(F.col("prediction").desc())
    return (pred.select("origin", "prediction").withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= k)
            .groupBy("origin").agg(F.avg("prediction").alias("top_mean")))


def drift_gate(spark: SparkSession, data_dir: str, season: str = DEFAULT_SEASON,
               ref_gw: int = ORIGIN, new_gw: int = ORIGIN + 1, k: int = DRIFT_TOP,
               tolerance: float = DRIFT_TOLERANCE) -> DataFrame:
    """Accept the new forecast when its top-k mean is within ``tolerance`` of the reference's."""
    origins = tuple(range(min(ref_gw, new_gw), max(ref_gw, new_gw) + 1))
    pred = predict_rows(origin_rows(with_baseline_inputs(panel(spark, data_dir)), season, origins))
    both = top_means(pred.where(F.col("origin").isin(ref_gw, new_gw)), k).groupBy().agg(
        F.max(F.when(F.col("origin") == ref_gw, F.col("top_mean"))).alias("ref_mean"),
        F.max(F.when(F.col("origin") == new_gw, F.col("top_mean"))).alias("new_mean"),
    )
    rel = F.abs(F.col("new_mean") - F.col("ref_mean")) / F.col("ref_mean")
    return both.select("ref_mean", "new_mean", rel.alias("rel_diff"),
                       (rel < F.lit(tolerance)).alias("accepted"))


def _drift_sql() -> str:
    return f"""
WITH r AS ({_baseline_sql("[10]")} SELECT prediction FROM p ORDER BY prediction DESC LIMIT 1000),
n AS ({_baseline_sql("[11]")} SELECT prediction FROM p ORDER BY prediction DESC LIMIT 1000),
m AS (SELECT (SELECT avg(prediction) FROM r) AS ref_mean, (SELECT avg(prediction) FROM n) AS new_mean)
SELECT ref_mean, new_mean, abs(new_mean - ref_mean) / ref_mean AS rel_diff,
  abs(new_mean - ref_mean) / ref_mean < 0.05 AS accepted FROM m
"""


# Drift gate between origins 10 and 11, in SQL.
DRIFT_GATE_SQL = _drift_sql()
