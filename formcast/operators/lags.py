"""Leak-free rolling features per player and per team.

Every feature of a row uses only rows strictly before it in the entity's time
order.  All windows of one entity share one partition/order spec, so Spark
evaluates them in a single Window operator after a single sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formcast.functions.columns import ALL, per_90, prior_count, prior_sum, safe_div, sum0
from formcast.operators.panel import PLAYER_ORDER, TEAM_ORDER, player_window
from formcast.session import materialize

PLAYER_LAGS = (1, 2, 3, 5, 10, 20, ALL)
TEAM_LAGS = (3, 5, 10, 20, ALL)
MATCH_KEY = ("team", "season", "gw", "kickoff_time", "opponent_team")


def player_lag_columns(features=("minutes", "total_points"), lags=PLAYER_LAGS,
                       rate_of: str | None = "total_points", minutes: str = "minutes",
                       null_current: str = "propagate"):
    """Window expressions ``{x}_last_{k}`` for each feature and lag, plus per-90 rates.

    ``{rate_of}_pg_last_{k}`` = 90 * points_last_k / minutes_last_k, null when the
    minutes sum is 0 or null.  Minutes are always computed, since rates need them.
    """
    spec = player_window()
    feats = list(dict.fromkeys([minutes, *features]))
    cols = {}
    for k in lags:
        for x in feats:
            cols[f"{x}_last_{k}"] = prior_sum(F.col(x), spec, k, null_current)
        if rate_of:
            cols[f"{rate_of}_pg_last_{k}"] = per_90(cols[f"{rate_of}_last_{k}"], cols[f"{minutes}_last_{k}"])
    return cols


def with_player_lags(panel: DataFrame, features=("minutes", "total_points"), lags=PLAYER_LAGS,
                     rate_of: str | None = "total_points", null_current: str = "propagate") -> DataFrame:
    """The panel with player lag features appended (see :func:`player_lag_columns`)."""
    cols = player_lag_columns(features, lags, rate_of, null_current=null_current)
    return panel.select("*", *[c.alias(n) for n, c in cols.items()])


def team_match_totals(panel: DataFrame) -> DataFrame:
    """Team totals per match, with the mirror match's total as ``conceded``.

    ``points`` = sum of player points (0 when all null); ``n_played`` = rows with
    minutes > 0; ``conceded`` = points of the group with team and opponent
    swapped in the same season, round and kickoff, null when that group is
    absent.  The mirror is found with a window over the unordered match
    (both sides in one partition of at most two rows) instead of a self-join,
    so it costs one shuffle of the pre-aggregated team table.
    """
    totals = (
        panel.filter(F.col("team").isNotNull() & F.col("opponent_team").isNotNull())
        .groupBy(*MATCH_KEY)
        .agg(sum0(F.col("total_points")).alias("points"),
             F.count_if(F.col("minutes") > 0).alias("n_played"))
    )
    return with_mirror(totals, ["points"], {"points": "conceded"})


def _match_window():
    return Window.partitionBy(
        "season", "gw", "kickoff_time",
        F.least("team", "opponent_team"), F.greatest("team", "opponent_team"),
    )


def with_mirror(team_rows: DataFrame, columns: list[str], names: dict[str, str]) -> DataFrame:
    """Append, for each column, the value on the mirror row (team and opponent swapped).

    ``names`` maps a column to the output name of its mirror value.  A team
    playing itself is its own mirror; a missing mirror gives null.
    """
    m = _match_window()
    n = F.count(F.lit(1)).over(m)
    lower = F.col("team") == F.min("team").over(m)
    out = []
    for c in columns:
        other = F.when(lower, F.max_by(c, "team").over(m)).otherwise(F.min_by(c, "team").over(m))
        value = (
            F.when(F.col("team") == F.col("opponent_team"), F.col(c))
            .when(n == 2, other)
        )
        out.append(value.alias(names[c]))
    return team_rows.select("*", *out)


def team_prefix(totals: DataFrame) -> DataFrame:
    """Each team match with its 1-based position ``idx`` in the team's history and
    inclusive prefix sums: ``_P`` of points, ``_C`` of conceded (nulls as 0) and
    ``_N`` of non-null conceded.

    No window spans a whole team: positions and prefixes are computed within
    (team, season, round) chunks and shifted by per-chunk offsets taken from
    the chunk table, which has at most one row per round per team.  A club
    holding a large share of all rows therefore never lands in one task.
    """
    chunk = ["team", "season", "gw"]
    within = Window.partitionBy(*chunk).orderBy("kickoff_time", "opponent_team")
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    conceded0 = F.coalesce(F.col("conceded"), F.lit(0))
    local = totals.select(
        "*", F.row_number().over(within).alias("_r"),
        F.sum("points").over(upto).alias("_lp"), F.sum(conceded0).over(upto).alias("_lc"),
        F.count("conceded").over(upto).alias("_ln"))
    chunks = totals.groupBy(*chunk).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("points").alias("_sp"), F.sum(conceded0).alias("_sc"),
        F.count("conceded").alias("_sn"))
    before = Window.partitionBy("team").orderBy("season", "gw").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select(*chunk, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_o{c}")
                                      for c in ("_n", "_sp", "_sc", "_sn")])
    joined = local.join(offsets, chunk)
    return materialize(joined.select(
        *[c for c in totals.columns],
        (F.col("_o_n") + F.col("_r")).alias("idx"), (F.col("_o_sp") + F.col("_lp")).alias("_P"),
        (F.col("_o_sc") + F.col("_lc")).alias("_C"), (F.col("_o_sn") + F.col("_ln")).alias("_N")))


def form_before(prefix: DataFrame, targets: DataFrame, lags=TEAM_LAGS) -> DataFrame:
    """Team form before match number ``_pos`` of each (team, _pos) target.

    Sums over the previous k matches are differences of prefix sums, looked
    up by an equi-join on (team, position); the join key includes the
    position, so it is free of team skew.
    """
    ks = [k for k in lags if k != ALL]
    wanted = targets.select("team", "_pos").distinct()
    probes = wanted.select("team", "_pos", F.explode(F.array(
        F.struct(F.lit(0).alias("k"), (F.col("_pos") - 1).alias("at")),
        *[F.struct(F.lit(int(k)).alias("k"), (F.col("_pos") - 1 - int(k)).alias("at")) for k in ks])).alias("_q"))
    pre = prefix.select("team", F.col("idx").alias("at"), "_P", "_C", "_N")
    looked = probes.select("team", "_pos", "_q.k", "_q.at").join(pre, ["team", "at"], "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0))
    vals = looked.groupBy("team", "_pos").agg(*[
        F.max(F.when(F.col("k") == k, z(c))).alias(f"{c}{k}") for k in [0, *ks] for c in ("_P", "_C", "_N")])
    cols = {}
    prior = F.col("_pos") - 1
    for k in lags:
        if k == ALL:
            cols[f"team_pg_last_{k}"] = safe_div(F.col("_P0"), prior)
            cols[f"conceded_pg_last_{k}"] = safe_div(F.col("_C0"), prior)
        else:
            cols[f"team_pg_last_{k}"] = safe_div(F.col("_P0") - F.col(f"_P{k}"), F.least(prior, F.lit(int(k))))
            cols[f"conceded_pg_last_{k}"] = safe_div(F.col("_C0") - F.col(f"_C{k}"), F.col("_N0") - F.col(f"_N{k}"))
    form = vals.select("team", "_pos", *[c.alias(n) for n, c in cols.items()])
    return targets.join(form, ["team", "_pos"], "left")


def team_lag_table(panel: DataFrame, lags=TEAM_LAGS) -> DataFrame:
    """Team form per match: prior per-game points scored and conceded.

    For k: sum over the previous k matches / number of them with a non-null
    value (null when none).  For ``all``: sum over all previous matches /
    number of previous matches (rows), null for the first match.  Each row
    also carries the opponent's values for the same match as ``opp_*``.
    The team-match totals are written once to the checkpoint folder before
    their two consumers (chunk prefixes and chunk offsets) read them: those
    branches prune columns differently, so their exchanges are not reused and
    the round rows would otherwise be de-duplicated and shuffled twice.
    """
    return form_table(materialize(team_match_totals(panel)), lags)


def form_table(totals: DataFrame, lags=TEAM_LAGS) -> DataFrame:
    """The form before each match, of the team and as ``opp_*`` of its opponent, from stored team-match totals."""
    prefix = team_prefix(totals)
    targets = prefix.select(*MATCH_KEY, F.col("idx").alias("_pos"))
    team = form_before(prefix, targets, lags).drop("_pos")
    names = team_lag_names(lags, opponent=False)
    team = team.select(*MATCH_KEY, *names)
    return with_mirror(team, names, {n: f"opp_{n}" for n in names})


def feature_form_table(panel: DataFrame, features: dict[str, str], lags=TEAM_LAGS) -> DataFrame:
    """Team form from any player columns, all summed up in one pass over the panel.

    ``features`` maps a column to the name of its form: ``{name}_k`` is what the team made per game
    over the last k matches, ``{name}_against_k`` what its opponents made against it, and ``opp_*``
    the same of the match's opponent.  Nulls are skipped, a match with nulls alone counts 0.
    """
    # Decimals add up to the same total in any order.
    totals = materialize(panel.filter(F.col("team").isNotNull() & F.col("opponent_team").isNotNull()).groupBy(*MATCH_KEY).agg(
        *[sum0(F.col(c).cast("decimal(18,4)")).alias(c) for c in features]))
    out = None
    for column, name in features.items():
        own = totals.select(*MATCH_KEY, F.col(column).alias("points"))
        form = form_table(materialize(with_mirror(own, ["points"], {"points": "conceded"})), lags)
        form = form.select(*MATCH_KEY, *[
            F.col(f"{side}{old}_pg_last_{k}").alias(f"{side}{name}{new}_{k}")
            for side in ("", "opp_") for old, new in (("team", ""), ("conceded", "_against")) for k in lags])
        out = form if out is None else out.join(form, list(MATCH_KEY))
    return out


def team_lag_names(lags=TEAM_LAGS, opponent: bool = True) -> list[str]:
    own = [f"{name}_pg_last_{k}" for k in lags for name in ("team", "conceded")]
    return own + ([f"opp_{n}" for n in own] if opponent else [])


def with_team_lags(panel: DataFrame, lags=TEAM_LAGS) -> DataFrame:
    """The panel with its team's and its opponent's form for the row's own match."""
    table = team_lag_table(panel, lags)
    return panel.join(table, list(MATCH_KEY), "left")
