"""Edge cases of the operators on small hand-built tables, checked against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from formcast.functions import html as H
from formcast.functions.text import availability, match_key, money_millions, season_code
from formcast.operators import names
from formcast.operators.baseline import LEAGUE_RATE, origin_rows, predict_rows, with_baseline_inputs
from formcast.operators.lags import team_lag_table, team_match_totals, with_player_lags
from formcast.operators.names import apply_map, best_match, effective_map, grid_pairs, map_for_season, similarity
from formcast.operators.panel import clean_panel
from formcast.operators.quality import column_profile, duplicate_key_groups, patch_rows

PANEL_DDL = ("element bigint, fixture bigint, season string, gw int, kickoff_time string, team string, "
             "opponent_team string, minutes int, total_points int, goals_scored int, xg double, "
             "loaded_at timestamp_ntz")


def ts(day):
    return dt.datetime(2022, 1, day)


def panel_rows():
    # Player 1: first row, a null in the middle, zero minutes with points, a double round.
    # Player 2: a single row.  Player 3: no minutes at all.
    return [
        (1, 10, "2122", 1, "2021-08-01T12:00:00Z", "A", "B", 90, 6, 1, 0.5, ts(1)),
        (1, 11, "2122", 2, "2021-08-08T12:00:00Z", "A", "C", None, 2, 0, None, ts(1)),
        (1, 12, "2122", 3, "2021-08-15T12:00:00Z", "A", "B", 0, -1, 0, None, ts(1)),
        (1, 13, "2122", 3, "2021-08-18T12:00:00Z", "A", "D", 45, 3, 0, 0.1, ts(1)),
        (1, 14, "2122", 5, "2021-09-01T12:00:00Z", "A", "C", 90, 8, 2, 1.2, ts(1)),
        (2, 20, "2122", 2, "2021-08-08T12:00:00Z", "C", "A", 60, 1, 0, 0.0, ts(1)),
        (3, 30, "2122", 1, "2021-08-01T12:00:00Z", "B", "A", 0, 0, 0, None, ts(1)),
        (3, 31, "2122", 3, "2021-08-15T12:00:00Z", "B", "A", 0, 0, 0, None, ts(1)),
    ]


@pytest.fixture()
def small_panel(spark):
    return spark.createDataFrame(panel_rows(), PANEL_DDL)


def brute_lag(rows, x, k):
    """Prior sums by direct loops, with the null rule of the lag features."""
    out = {}
    by_player = {}
    for r in sorted(rows, key=lambda r: (r[0], r[2], r[3], r[4], r[1])):
        by_player.setdefault(r[0], []).append(r)
    idx = {"minutes": 7, "total_points": 8}[x]
    for rs in by_player.values():
        for i, r in enumerate(rs):
            prev = rs[:i] if k == "all" else rs[max(0, i - k):i]
            s = sum(p[idx] for p in prev if p[idx] is not None)
            out[(r[0], r[1])] = None if r[idx] is None else s
    return out


@pytest.mark.parametrize("k", [1, 2, 3, "all"])
def test_player_lags_match_brute_force(spark, small_panel, k):
    got = with_player_lags(small_panel, lags=(k,)).collect()
    for x in ("minutes", "total_points"):
        exp = brute_lag(panel_rows(), x, k)
        for r in got:
            assert r[f"{x}_last_{k}"] == exp[(r.element, r.fixture)], (x, k, r)
    for r in got:
        m, p = r[f"minutes_last_{k}"], r[f"total_points_last_{k}"]
        rate = r[f"total_points_pg_last_{k}"]
        if m in (None, 0) or p is None:
            assert rate is None
        else:
            assert math.isclose(rate, 90 * p / m)


def test_team_totals_mirror_and_missing_mirror(spark, small_panel):
    rows = {(r.team, r.opponent_team, r.gw): r for r in team_match_totals(small_panel).collect()}
    # A vs B round 1 has its mirror (B vs A); A vs D has none.
    assert rows[("A", "B", 1)].conceded == rows[("B", "A", 1)].points == 0
    assert rows[("A", "D", 3)].conceded is None
    # A vs C round 2 and C vs A round 2 are mirrors of each other.
    assert rows[("A", "C", 2)].conceded == 1 and rows[("C", "A", 2)].conceded == 2


def test_team_lags_first_match_and_opponent(spark, small_panel):
    t = {(r.team, r.gw, r.opponent_team): r for r in team_lag_table(small_panel, (3, "all")).collect()}
    first = t[("A", 1, "B")]
    assert first.team_pg_last_all is None and first.team_pg_last_3 is None
    second = t[("A", 2, "C")]
    assert second.team_pg_last_all == 6.0 and second.conceded_pg_last_3 == 0.0
    # The opponent's values are those of the mirror row of the same match.
    assert second.opp_team_pg_last_all == t[("C", 2, "A")].team_pg_last_all


def test_clean_panel_keeps_latest_load(spark):
    rows = [(1, 10, "2122", 1, "k", "A", "B", 90, 2, 0, None, ts(1)),
            (1, 10, "2122", 1, "k", "A", "B", 90, 2, 0, None, ts(1)),
            (1, 10, "2122", 1, "k", "A", "B", 90, 5, 0, None, ts(3)),
            (2, 10, "2122", 1, "k", "A", "B", 0, 0, 0, None, ts(2))]
    out = {(r.element, r.fixture): r for r in clean_panel(spark.createDataFrame(rows, PANEL_DDL), True).collect()}
    assert out[(1, 10)].total_points == 5 and out[(1, 10)].n_loads == 3
    assert out[(2, 10)].n_loads == 1


def test_baseline_rule_defaults(spark, small_panel):
    rows = predict_rows(origin_rows(with_baseline_inputs(small_panel), "2122", (1,), 6)).collect()
    by = {(r.element, r.fixture): r for r in rows}
    # First rows: no history -> league rate times zero previous minutes.
    assert by[(1, 10)].prediction == 0.0 and by[(3, 30)].prediction == 0.0
    # Frozen at the first row of the window: later rows of player 1 carry the same inputs.
    assert {by[(1, f)].prediction for f in (11, 12, 13, 14)} == {0.0}
    later = predict_rows(origin_rows(with_baseline_inputs(small_panel), "2122", (3,), 6)).collect()
    p3 = {(r.element, r.fixture): r for r in later}
    # Player 3 has only zero minutes before round 3: the league rate applies, times 0 minutes.
    assert p3[(3, 31)].f_min_all == 0 and p3[(3, 31)].prediction == 0.0
    # Player 1 at round 3: 8 points in 90 minutes before, 0 minutes... the null previous minute counts as 0.
    r = p3[(1, 12)]
    assert r.f_pts_all == 8 and r.f_min_all == 90 and r.f_min_last_1 == 0
    assert LEAGUE_RATE == 3.74


def test_origin_rows_window_membership(spark, small_panel):
    rows = origin_rows(with_baseline_inputs(small_panel), "2122", tuple(range(1, 6)), 2).collect()
    got = sorted((r.origin, r.fixture) for r in rows if r.element == 1)
    exp = sorted((g, f) for g in range(1, 6) for (e, f, s, gw, *_rest) in panel_rows()
                 if e == 1 and g <= gw <= min(g + 1, 38))
    assert got == exp


def test_text_rules(spark):
    df = spark.createDataFrame(
        [("€1,05bn", "None", "2016/17"), ("€850,50m ", None, "2019/20"), ("€85.50m", "75", "2022/23"),
         ("abc", "x", "2016/17"), ("€2bn", "0", "2016/17")],
        "v string, c string, s string")
    out = df.select(money_millions(F.col("v")).alias("m"), availability(F.col("c")).alias("a"),
                    season_code(F.col("s")).alias("code")).collect()
    assert [r.m for r in out] == [1050.0, 850.5, 85.5, None, 2000.0]
    assert [r.a for r in out] == [1.0, 1.0, 0.75, 1.0, 0.0]
    assert [r.code for r in out] == ["1617", "1920", "2223", "1617", "1617"]
    keys = spark.createDataFrame([("2122", 3), ("2122", 100)], "s string, n int").select(
        match_key(F.col("s"), F.col("n")).alias("k")).collect()
    assert [r.k for r in keys] == ["212203", "2122100"]


def test_html_helpers(spark):
    page = ('<html><!-- <table><tbody><tr><th data-stat="date"><a href="/x">2021-01-02</a></th>'
            '<td data-stat="comp">Premier Division</td><td data-stat="xg">0.4</td></tr>'
            '<tr class="thead"><th data-stat="date">Date</th></tr></tbody></table> --><!-->x</html>')
    df = spark.createDataFrame([(page,)], "html string")
    stripped = df.select(H.strip_comment_markers(F.col("html")).alias("h"),
                         H.count_comment_markers(F.col("html")).alias("n")).first()
    assert "<!--" not in stripped.h and "-->" not in stripped.h and stripped.n == 3
    rows = df.select(F.explode(H.table_rows(H.nth_tbody(H.strip_comment_markers(F.col("html")))))
                     .alias("r")).collect()
    assert len(rows) == 2
    cells = df.select(F.lit(rows[0].r).alias("r")).select(
        H.cell_text(F.col("r"), "date").alias("d"), H.cell_double(F.col("r"), "xg").alias("xg"),
        H.has_cell(F.col("r"), "minutes").alias("m")).first()
    assert cells.d == "2021-01-02" and cells.xg == 0.4 and cells.m is False
    assert df.select(H.nth_tbody(F.col("html"), 1).alias("b")).first().b is None


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.mark.parametrize("buckets", [1, 3])
def test_best_match_equals_brute_force(spark, buckets):
    # Invented names for the test: spelling variants, case changes, short names and ties.
    queries = [("s1", "Jon Smith"), ("s1", "JOHN SMITH"), ("s1", "Ann Lee "), ("s1", "Zé"),
               ("s1", "Müller Tom"), ("s2", "Ab"), ("s2", "Xavier Quint")]
    cands = [("s1", "John Smith"), ("s1", "Joan Smith"), ("s1", "Ann Lee"), ("s1", "Ana Lee"),
             ("s1", "Tom Muller"), ("s1", "Zoe"), ("s2", "Ac"), ("s2", "Ad"), ("s3", "Nobody")]
    q = spark.createDataFrame(queries, "season string, player string")
    c = spark.createDataFrame(cands, "season string, full_name string")
    got = {(r.season, r.player): (r.best, r.score) for r in best_match(q, c, ["season"], "player", "full_name",
                                                                             buckets=buckets).collect()}
    for s, name in queries:
        pool = [n for cs, n in cands if cs == s]
        scored = [(1 - levenshtein(name, n) / max(len(name), len(n)), n) for n in pool]
        best_score = max(sc for sc, _ in scored)
        best = min(n for sc, n in scored if sc == best_score)
        assert got[(s, name)][0] == best, (name, got[(s, name)], best)
        assert math.isclose(got[(s, name)][1], best_score)
    sims = spark.createDataFrame([("", "")], "a string, b string").select(similarity(F.col("a"), F.col("b")).alias("s"))
    assert sims.first().s == 1.0


@pytest.mark.parametrize("longest", [3, 12, 64, 90])
def test_texts_compared_together_equal_one_by_one(longest):
    draw = random.Random(longest)
    text = lambda: "".join(draw.choices("abC é", k=draw.randint(0, longest)))
    texts = sorted({text() for _ in range(60)})
    asked = [text() for _ in range(20)] + ["", "x" * longest, None]
    score = lambda a, b: 1 - levenshtein(a, b) / max(len(a), len(b), 1)
    want = [(None, min(texts)) if a is None else min(((score(a, b), b) for b in texts), key=lambda x: (-x[0], x[1])) for a in asked]
    assert names.most_similar_texts(asked, texts) == want


def test_names_that_cannot_win_are_not_compared(monkeypatch):
    """Every text shares three letters in a row with the name; the names are made up."""
    texts = ["Ann Lee", *("Ann" + c * n for c in "bcdfghijkm" for n in range(10, 30))]
    compared, full = [], names.Texts.distances
    monkeypatch.setattr(names.Texts, "distances", lambda self, asked, text, name: compared.extend(text) or full(self, asked, text, name))
    assert names.most_similar_texts(["Ann Lee "], texts) == [(0.875, "Ann Lee")]
    assert len(compared) == names.FIRST + 1


def test_small_tables_are_compared_by_many_tasks(spark):
    rows = spark.createDataFrame([(str(s), f"name {n}") for s in range(40) for n in range(3)], "season string, player string")
    found = best_match(rows, rows, ["season"], "player", "player", buckets=2)
    assert found.where("best = player and score = 1").count() == 120
    cells = names.best_in_blocks(*(rows.select("season", F.col("player").alias(c)) for c in ("_name", "_target")), ["season"],
                                 lambda asked, known: [(float(TaskContext.get().partitionId()), "x")] * len(asked))
    assert len({r.score for r in cells.collect()}) > 1


def test_effective_map_rules(spark):
    links = spark.createDataFrame([
        ("player", None, "a", "A1", ts(1)), ("player", None, "a", "A2", ts(2)),
        ("player", "2122", "a", "A3", ts(1)), ("player", None, "b", "B1", ts(5)),
        ("player", None, "b", "B2", ts(5)), ("team", None, "a", "T", ts(9))],
        "kind string, season string, source_name string, target_name string, entered_at timestamp_ntz")
    eff = {(r.kind, r.season, r.source_name): r.target_name for r in effective_map(links).collect()}
    assert eff[("player", None, "a")] == "A2" and eff[("player", "2122", "a")] == "A3"
    assert eff[("player", None, "b")] == "B2"
    scoped = {r.source_name: r.target_name for r in map_for_season(effective_map(links, "player"), "2122").collect()}
    assert scoped == {"a": "A3", "b": "B2"}


def test_duplicate_groups_and_profile(spark):
    rows = [("p", "t", "k", 1, None), ("p", "t", "k", 1, None), ("p", "t", "k", 2, 5), ("q", "t", "k", 3, 1)]
    df = spark.createDataFrame(rows, "player string, team string, kickoff_time string, element bigint, x int")
    g = duplicate_key_groups(df, ["player", "team", "kickoff_time"]).collect()
    assert len(g) == 1 and (g[0].n_rows, g[0].n_distinct, g[0].n_elements) == (3, 2, 2)
    prof = {r.column: r for r in column_profile(df).collect()}
    assert (prof["x"].n_rows, prof["x"].n_nonnull, prof["x"].n_distinct) == (4, 2, 2)
    assert prof["element"].data_type == "bigint"


def test_profile_odd_values(spark):
    nan = float("nan")
    rows = [(0.0, True, dt.date(2020, 1, 1), dt.datetime(2020, 1, 1, 12)),
            (-0.0, False, dt.date(2020, 1, 1), dt.datetime(2020, 1, 1, 12)),
            (nan, None, None, dt.datetime(2021, 5, 1)),
            (nan, True, dt.date(1969, 12, 31), None),
            (None, None, None, None)]
    df = spark.createDataFrame(rows, "d double, b boolean, day date, ts timestamp_ntz")
    prof = {r.column: (r.data_type, r.n_rows, r.n_nonnull, r.n_distinct) for r in column_profile(df).collect()}
    assert prof == {"d": ("double", 5, 4, 2), "b": ("boolean", 5, 3, 2), "day": ("date", 5, 3, 2),
                    "ts": ("timestamp", 5, 3, 2)}


def test_grid_pairs_is_the_scoped_cross_product(spark):
    left = spark.createDataFrame([(s, f"q{i}") for s in ("a", "b") for i in range(7)], "k string, x string")
    right = spark.createDataFrame([(s, f"c{i}") for s in ("a", "b", "c") for i in range(5)], "k string, y string")
    got = sorted(tuple(r) for r in grid_pairs(left, right, ["k"], 3, 4).collect())
    expected = sorted((s, f"q{i}", f"c{j}") for s in ("a", "b") for i in range(7) for j in range(5))
    assert got == expected


def test_value_table_stops_at_other_markup(spark):
    # Made-up page for the test: a 3-column value table followed by a row of another table.
    page = ("<table><tr><th>Club</th><th>Squad</th><th>Value</th></tr>"
            "<tr><td><a href='/c/1'>Alpha FC</a></td><td>25</td><td> €1,05bn </td></tr>"
            "<tr><td>Beta Utd</td><td>x</td><td>€85.50m</td></tr>"
            "<tr><td>only two</td><td>cells</td></tr>"
            "<tr><td>Gamma</td><td>30</td><td>€9m</td></tr></table>")
    df = spark.createDataFrame([(1, page), (2, "<p>no rows</p>")], "id int, html string")
    out = {r.id: r.t for r in df.select("id", H.value_table(F.col("html"), 0, 1, 4, 3).alias("t")).collect()}
    assert out[1] == [{"Club": "Alpha FC", "Squad": "25", "Value": "€1,05bn"},
                      {"Club": "Beta Utd", "Squad": "x", "Value": "€85.50m"}]
    assert out[2] is None
    squads = df.filter("id = 1").select(F.inline(F.transform(
        H.value_table(F.col("html"), 0, 1, 4, 3), lambda m: F.struct(m["Squad"].try_cast("int").alias("n"))))).collect()
    assert [r.n for r in squads] == [25, None]


def test_patch_rows_by_natural_key(spark):
    rows = spark.createDataFrame([(1, "1920", "Milo Tarnwick", 10), (2, "1920", "Milo Tarnwick", 11),
                                  (2, "2021", "Milo Tarnwick", 12), (3, "1920", None, 13)],
                                 "element bigint, season string, player string, value int")
    fixes = spark.createDataFrame([(2, "1920", "Milo Tarnwick 2", None)],
                                  "element bigint, season string, player string, value int")
    got = sorted(tuple(r) for r in patch_rows(rows, fixes, ["element", "season"]).collect())
    assert got == [(1, "1920", "Milo Tarnwick", 10), (2, "1920", "Milo Tarnwick 2", 11),
                   (2, "2021", "Milo Tarnwick", 12), (3, "1920", None, 13)]


def test_frozen_at_origin_takes_first_row_even_when_its_values_are_null(spark):
    from formcast.operators.panel import frozen_at_origin
    rows = [(1, "2122", 9, "2021-10-01T12:00:00Z", 10, 5), (1, "2122", 10, "2021-10-20T12:00:00Z", 12, None),
            (1, "2122", 10, "2021-10-20T12:00:00Z", 11, None), (1, "2122", 11, "2021-10-27T12:00:00Z", 13, 7),
            (2, "2122", 3, "2021-08-20T12:00:00Z", 20, 4), (3, "2021", 30, "2021-04-01T12:00:00Z", 30, 1),
            (3, "2122", 12, "2021-11-01T12:00:00Z", 31, 2)]
    df = spark.createDataFrame(rows, "element bigint, season string, gw int, kickoff_time string, "
                                     "fixture bigint, x int")
    out = df.select("element", "fixture", frozen_at_origin(["x", "fixture"], "2122", 10).alias("f")).collect()
    got = {(r.element, r.fixture): (None if r.f is None else (r.f.x, r.f.fixture)) for r in out}
    assert all(got[(1, f)] == (None, 11) for f in (10, 11, 12, 13))
    assert got[(2, 20)] is None
    assert got[(3, 30)] == (2, 31) and got[(3, 31)] == (2, 31)


def test_map_may_rewrite_a_column_in_place(spark):
    rows = spark.createDataFrame([("2122", "Ashby"), ("2122", "Brack")], "season string, club string")
    entries = spark.createDataFrame([(None, "Ashby", "Ashby Town")], "season string, source_name string, target_name string")
    assert sorted(r.club for r in apply_map(rows, entries, "club", "club").collect()) == ["Ashby Town", "Brack"]
