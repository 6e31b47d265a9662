"""The clean player-fixture panel and its time axis.

Round files are loaded more than once: some rows repeat identically, others
come again later with corrected values.  The clean panel keeps, for every
(element, fixture), the row of the latest load.

Partitioning: the panel is hash-partitioned by ``element`` once, while
de-duplicating.  Every per-player window downstream (lags, labels, sequences,
frozen values) is clustered by ``element`` too, so the whole feature pipeline
costs a single shuffle of the round rows.  A player's rows are bounded by the
fixture calendar, so no window partition grows with the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

PANEL_KEY = ("element", "fixture")
# A player's rows in time order; fixture makes the order total.
PLAYER_ORDER = ("season", "gw", "kickoff_time", "fixture")
# A team's matches in time order; the opponent makes the order total.
TEAM_ORDER = ("season", "gw", "kickoff_time", "opponent_team")
LAST_ROUND = 38


def clean_panel(rounds: DataFrame, with_load_count: bool = False) -> DataFrame:
    """One row per (element, fixture): the row with the latest ``loaded_at``.

    Exact copies count once.  ``with_load_count`` adds ``n_loads``, the number
    of loaded rows of the key, copies included.
    """
    spec = Window.partitionBy(*PANEL_KEY)
    ranked = rounds.repartition("element").withColumn(
        "_rn", F.row_number().over(spec.orderBy(F.col("loaded_at").desc()))
    )
    if with_load_count:
        ranked = ranked.withColumn("n_loads", F.count(F.lit(1)).over(spec))
    return ranked.filter(F.col("_rn") == 1).drop("_rn")


def player_window(*partition: str) -> WindowSpec:
    """Rows of one player (optionally further split) in time order."""
    return Window.partitionBy("element", *partition).orderBy(*PLAYER_ORDER)


def before_origin(season: str, gw: int) -> Column:
    """Rows strictly before round ``gw`` of ``season`` (season codes compare as text)."""
    return (F.col("season") < F.lit(season)) | (
        (F.col("season") == F.lit(season)) & (F.col("gw") < F.lit(gw))
    )


def moment(season, gw):
    """A round as a number that grows with time, from columns or plain values."""
    if isinstance(season, str):
        return int(season) * 100 + gw
    return season.cast("int") * 100 + gw


def horizon_end(gw: int, length: int) -> int:
    return min(gw + length - 1, LAST_ROUND)


def in_horizon(season: str, gw: int, length: int) -> Column:
    """Rows of ``season`` with round between ``gw`` and ``min(gw+length-1, 38)``."""
    return (F.col("season") == F.lit(season)) & F.col("gw").between(
        F.lit(gw), F.lit(horizon_end(gw, length))
    )


def origin_split(panel: DataFrame, season: str, gw: int, length: int) -> DataFrame:
    """Tag rows ``'train'`` (before the origin) or ``'valid'`` (next ``length`` rounds).

    Other rows are dropped.  The split is a predicate on (season, gw), so it
    prunes Parquet row groups and needs no shuffle.
    """
    split = (
        F.when(before_origin(season, gw), F.lit("train"))
        .when(in_horizon(season, gw, length), F.lit("valid"))
    )
    return panel.withColumn("split", split).filter(F.col("split").isNotNull())


def frozen_at_origin(columns: list[str], season: str, gw: int,
                     order: tuple[str, ...] = ("kickoff_time", "fixture"), entity: str = "element") -> Column:
    """Struct of ``columns`` on the entity's first row of ``season`` with round >= ``gw``.

    The value is the same on every row of the entity (null when it has no
    such row).  It is a window over the entity alone, so it reuses the
    panel's partitioning by entity: no join and no extra shuffle.  The first
    row is taken by ``order``; ``min_by`` skips rows outside the condition.
    """
    at_origin = (F.col("season") == F.lit(season)) & (F.col("gw") >= F.lit(gw))
    first = F.min_by(F.struct(*columns), F.when(at_origin, F.struct(*order)))
    return first.over(Window.partitionBy(entity))
