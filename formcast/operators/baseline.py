"""The per-90 baseline rule and rolling-origin evaluation without a loop over origins.

Baseline prediction for a row to forecast: the player's points per 90 minutes
over all earlier matches (league rate 3.74 when the player has no minutes)
times the minutes of the player's previous match, divided by 90, with both
inputs frozen at the player's first row at or after the origin.

Rolling origins are evaluated in one job: each row of the season is copied to
the (at most ``horizon``) origins whose validation window contains it, and the
frozen inputs are the first values of the (element, origin) window.  That
window is clustered by element like the panel, so the back-test adds no
shuffle beyond the final per-origin aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formcast.functions.columns import mae, rmse, safe_div
from formcast.operators.panel import LAST_ROUND, PLAYER_ORDER, in_horizon, player_window

# League-wide points per 90 minutes, used when a player has no minutes yet.
LEAGUE_RATE = 3.74
DEFAULT_SEASON = "2122"
ORIGINS = tuple(range(1, 34))
HORIZON = 6
INPUTS = ("pts_all", "min_all", "min_last_1", "pts_last_1")


def with_baseline_inputs(panel: DataFrame) -> DataFrame:
    """Append the rule's inputs computed from each player's earlier rows.

    ``pts_all``/``min_all``: sums over all earlier rows (nulls skipped, 0 when
    none); ``min_last_1``/``pts_last_1``: the previous row's minutes and points
    (0 when missing).
    """
    spec = player_window()
    earlier = spec.rowsBetween(Window.unboundedPreceding, -1)
    return panel.select(
        "*",
        F.coalesce(F.sum("total_points").over(earlier), F.lit(0)).alias("pts_all"),
        F.coalesce(F.sum("minutes").over(earlier), F.lit(0)).alias("min_all"),
        F.coalesce(F.lag("minutes").over(spec), F.lit(0)).alias("min_last_1"),
        F.coalesce(F.lag("total_points").over(spec), F.lit(0)).alias("pts_last_1"),
    )


def baseline_rule(pts_all="pts_all", min_all="min_all", min_last_1="min_last_1"):
    """90 * pts_all / min_all (league rate when min_all is 0 or null) * min_last_1 / 90."""
    rate = F.coalesce(safe_div(F.col(pts_all) * F.lit(90), F.col(min_all)), F.lit(LEAGUE_RATE))
    return rate * F.coalesce(F.col(min_last_1), F.lit(0)).cast("double") / F.lit(90.0)


def origin_rows(inputs: DataFrame, season: str = DEFAULT_SEASON, origins=ORIGINS,
                horizon: int = HORIZON) -> DataFrame:
    """Validation rows of every origin, with inputs frozen per (element, origin).

    A row of ``season`` with round r belongs to origins max(r-horizon+1, first)
    .. min(r, last).  The frozen columns ``f_<input>`` hold the values of the
    player's first row (in player order) of that origin's window, which is the
    player's first row of the season at or after the origin.
    """
    lo_o, hi_o = min(origins), max(origins)
    gw = F.col("gw")
    lo = F.greatest(gw - F.lit(horizon - 1), F.lit(lo_o))
    hi = F.least(gw, F.lit(hi_o))
    rows = inputs.filter((F.col("season") == F.lit(season)) & (gw <= F.lit(LAST_ROUND)) & (lo <= hi))
    if len(origins) != hi_o - lo_o + 1:
        raise ValueError("origins must be a contiguous range")
    exploded = rows.withColumn("origin", F.explode(F.sequence(lo, hi)))
    w = Window.partitionBy("element", "origin").orderBy(*PLAYER_ORDER)
    frozen = [F.first(c).over(w).alias(f"f_{c}") for c in INPUTS]
    return exploded.select("*", *frozen)


def predict_rows(rows: DataFrame) -> DataFrame:
    """Add ``prediction`` (baseline), ``pred_zero`` and ``pred_last1`` from frozen inputs."""
    return rows.select(
        "*",
        baseline_rule("f_pts_all", "f_min_all", "f_min_last_1").alias("prediction"),
        F.lit(0.0).alias("pred_zero"),
        F.col("f_pts_last_1").cast("double").alias("pred_last1"),
    )


def baseline_predictions(panel: DataFrame, season: str = DEFAULT_SEASON, gw: int = 10,
                         horizon: int = HORIZON) -> DataFrame:
    """Baseline predictions for the validation rows of one origin."""
    rows = origin_rows(with_baseline_inputs(panel), season, (gw,), horizon)
    rows = rows.filter(in_horizon(season, gw, horizon))
    return predict_rows(rows).withColumn("residual", F.col("prediction") - F.col("total_points"))


def backtest_errors(panel: DataFrame, season: str = DEFAULT_SEASON, origins=ORIGINS,
                    horizon: int = HORIZON, played_only: bool = False) -> DataFrame:
    """Per origin: n_rows and mae/rmse of every rule, from one pass over the season.

    ``played_only`` drops validation rows where the player did not play, after
    freezing, so training information is unaffected.
    """
    rows = predict_rows(origin_rows(with_baseline_inputs(panel), season, origins, horizon))
    if played_only:
        rows = rows.filter(F.col("minutes") > 0)
    y = F.col("total_points")
    return rows.groupBy("origin").agg(
        F.count(F.lit(1)).alias("n_rows"),
        mae(F.col("prediction"), y).alias("mae"),
        rmse(F.col("prediction"), y).alias("rmse"),
        mae(F.col("pred_zero"), y).alias("zero"),
        mae(F.col("pred_last1"), y).alias("last1"),
    )
