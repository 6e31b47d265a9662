"""Jobs without a SQL statement of their result, checked by brute force, exact round trips
or their stated properties."""

from __future__ import annotations

import json
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from formcast.operators.baseline import origin_rows, with_baseline_inputs
from formcast.operators.panel import clean_panel
from formcast.plans import ingest, names, sequences, summaries
from formcast.sources.tables import read_table
from tests.conftest import duckdb_rows

CLEAN = ("SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY element, fixture "
         "ORDER BY loaded_at DESC) AS rn FROM gw_rows) WHERE rn = 1")


def clean_rows(data_dir):
    cols, rows = duckdb_rows(data_dir, CLEAN + " ORDER BY element, season, gw, kickoff_time, fixture")
    return [dict(zip(cols, r)) for r in rows]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sequence_windows_brute_force(spark, folder):
    from tests.conftest import data_root
    d = os.path.join(data_root(), folder)
    w = 10
    got = {(r.element, r.i): (r.window, r.label) for r in sequences.sequence_dataset(spark, d).collect()}
    last = {r.element: r.window for r in sequences.last_window(spark, d).collect()}
    by = {}
    for r in clean_rows(d):
        by.setdefault(r["element"], []).append(r)
    assert len(got) == sum(len(v) for v in by.values())
    vec = lambda r: [float(r[f] or 0) for f in ("total_points", "minutes", "goals_scored", "xg")]
    for e, rs in by.items():
        seq = [[0.0] * 4] * w + [vec(r) for r in rs]
        for i in range(1, len(rs) + 1):
            window, label = got[(e, i)]
            assert window == seq[i - 1:i + w]
            assert label == (float(rs[i]["total_points"]) if i < len(rs) else 0.0)
        assert last[e] == seq[-(w + 1):]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_origin_sequences_brute_force(spark, folder):
    from tests.conftest import data_root
    d = os.path.join(data_root(), folder)
    got = {(r.element, r.fixture): (r.window, r.label) for r in sequences.origin_sequences(spark, d).collect()}
    rows = clean_rows(d)
    due = [r for r in rows if r["season"] == "2122" and 10 <= r["gw"] <= 15]
    assert len(got) == len(due) > 0
    past = {}
    for r in rows:
        if (r["season"], r["gw"]) < ("2122", 10):
            past.setdefault(r["element"], []).append(r)
    for r in due:
        seen = past.get(r["element"], [])[-38:]
        homes = [float(m["was_home"]) for m in seen[1:] + [r]]
        window = [[0.0] * 5] * (38 - len(seen)) + [
            [float(m["total_points"] or 0), float(m["minutes"] or 0), float(m["xg"] or 0), float(m["was_home"]), after]
            for m, after in zip(seen, homes)]
        assert got[r["element"], r["fixture"]] == (window, float(r["total_points"]))


def test_name_map_json_is_sorted_effective_map(spark, sf001):
    row = names.name_map_json(spark, sf001).first()
    parsed = json.loads(row.map_json)
    cols, rows = duckdb_rows(sf001, "SELECT kind, season, source_name, target_name, entered_at FROM name_links")
    best = {}
    for kind, season, src, tgt, at in rows:
        if kind != "player" or season not in (None, "2122"):
            continue
        key = (season is not None, at, tgt)
        prev = best.get((src, season))
        if prev is None or key > prev:
            best[(src, season)] = key
    expected = {}
    for (src, season), (_, _, tgt) in sorted(best.items(), key=lambda kv: kv[0][1] is not None):
        expected[src] = tgt
    assert parsed == expected and row.n_keys == len(expected)
    assert list(parsed) == sorted(parsed)


def test_fuzzy_names_brute_force(spark, sf001):
    got = {(r.season, r.player): (r.best, r.score) for r in names.fuzzy_name_match(spark, sf001).collect()}
    unmatched = {(r.season, r.player) for r in names.unmatched_names(spark, sf001).collect()}
    _, squad = duckdb_rows(sf001, "SELECT DISTINCT season, first_name || ' ' || second_name FROM squad_players")
    from tests.test_operators import levenshtein
    pool = {}
    for s, n in squad:
        pool.setdefault(s, []).append(n)
    expected = {}
    for s, p in unmatched:
        if not pool.get(s):
            continue
        scored = [(1 - levenshtein(p, n) / max(len(p), len(n)), n) for n in pool[s]]
        top = max(sc for sc, _ in scored)
        expected[(s, p)] = (min(n for sc, n in scored if sc == top), top)
    assert set(got) == set(expected)
    for k, (b, sc) in expected.items():
        assert got[k][0] == b and math.isclose(got[k][1], sc)


def parse_pages(data_dir, marker):
    _, rows = duckdb_rows(data_dir, f"SELECT page_id, url, html FROM stat_pages WHERE contains(url, '{marker}')")
    return [(p, u, re.sub("<!--|-->", "", h)) for p, u, h in rows]


def cell(row, stat):
    m = re.search(rf'<t[dh][^>]*data-stat="{stat}"[^>]*>(.*?)</t[dh]>', row, re.S)
    return None if m is None else re.sub("<[^>]*>", "", m.group(1))


def test_stat_page_ingest_brute_force(spark, sf001):
    exp = set()
    for pid, _, html in parse_pages(sf001, "/matchlogs/"):
        body = re.search(r"<tbody[^>]*>(.*?)</tbody>", html, re.S)
        before = len(re.findall(r"<tr(?:\s[^>]*)?>", html[:body.start()])) if body else 0
        rows = re.findall(r"<tr(?:\s[^>]*)?>(.*?)</tr>", body.group(1), re.S) if body else []
        for i, r in enumerate(rows, 1):
            date, comp = cell(r, "date"), cell(r, "comp")
            if "data-stat=" not in r or not (date or "").strip() or comp != "Premier Division" or cell(r, "xg") is None:
                continue
            toint = lambda v: int(v) if v is not None and v.strip() else None
            exp.add((pid, before + i, date.strip(), cell(r, "squad").strip(),
                     *[toint(cell(r, s)) for s in ingest.MATCH_STATS], float(cell(r, "xg"))))
    got = {(r.page_id, r.row_no, str(r.date), r.squad, r.minutes, r.shots_total, r.touches, r.tackles, r.passes, r.xg)
           for r in ingest.stat_page_ingest(spark, sf001).collect()}
    assert got == exp and len(got) > 0


def test_squad_page_players_brute_force(spark, sf001):
    exp = set()
    for pid, url, html in parse_pages(sf001, "/squads/"):
        code, season, _slug = url.split("/squads/")[1].split("/")
        for r in re.findall(r"<tr(?:\s[^>]*)?>(.*?)</tr>", html, re.S):
            m = re.search(r'<a href="(/players/[^"]*)">(.*?)</a>', r, re.S)
            if not m or (cell(r, "games") or "").strip() == "0":
                continue
            g = (cell(r, "games") or "").strip()
            exp.add((pid, int(code), season, m.group(2).strip(), ingest.SITE + m.group(1), cell(r, "position"),
                     int(g) if g else None))
    got = {tuple(r) for r in ingest.squad_page_players(spark, sf001).collect()}
    assert got == exp and len(got) > 0


def test_approximate_summaries_within_bounds(spark, sf001):
    got = {(r.season, r.team): r.n_players for r in summaries.approx_distinct_players(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, "SELECT season, team, count(DISTINCT element) FROM gw_rows WHERE minutes > 0 GROUP BY ALL")
    assert len(got) == len(exact)
    for s, t, n in exact:
        assert abs(got[(s, t)] - n) <= 0.05 * n
    q = {(r.season, r.position): (r.p50, r.p90) for r in summaries.approx_points_quantiles(spark, sf001).collect()}
    values = {}
    for r in clean_rows(sf001):
        if r["minutes"] is not None and r["minutes"] > 0:
            values.setdefault((r["season"], r["position"]), []).append(r["total_points"])
    assert set(q) == set(values)
    for k, vs in values.items():
        vs = sorted(vs)
        n = len(vs)
        for value, p in zip(q[k], (0.5, 0.9)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == value]
            assert ranks and min(abs(r - p * n) for r in ranks) <= max(0.01 * n, 1)


def test_no_leakage_into_frozen_inputs(spark, sf0001):
    """Changing rows at or after an origin leaves the inputs frozen for that origin unchanged."""
    p = clean_panel(read_table(spark, sf0001, "gw_rows"))
    origin = 12
    after = (F.col("season") > "2122") | ((F.col("season") == "2122") & (F.col("gw") >= origin))
    changed = p.withColumn("total_points", F.when(after, F.col("total_points") + 100).otherwise(F.col("total_points")))
    changed = changed.withColumn("minutes", F.when(after, F.lit(90)).otherwise(F.col("minutes")))

    def frozen(df):
        rows = origin_rows(with_baseline_inputs(df), "2122", (origin,), 6)
        return {(r.element, r.fixture): (r.f_pts_all, r.f_min_all, r.f_min_last_1, r.f_pts_last_1)
                for r in rows.collect()}

    assert frozen(p) == frozen(changed)


def test_mirror_symmetry_and_monotone_lags(spark, sf001):
    from formcast.plans import features
    t = {(r.team, r.opponent_team, r.season, r.gw, r.kickoff_time): r
         for r in features.team_match_totals(spark, sf001).collect()}
    for (a, b, s, g, k), r in t.items():
        m = t.get((b, a, s, g, k))
        assert (r.conceded is None) == (m is None)
        if m is not None:
            assert r.conceded == m.points
    lags = features.player_lags(spark, sf001).filter(F.col("minutes_last_3") > F.col("minutes_last_all"))
    assert lags.count() == 0


def test_column_profile_counts(spark, sf001):
    from formcast.plans import checks
    prof = {r.column: r for r in checks.column_profile(spark, sf001).collect()}
    cols, rows = duckdb_rows(sf001, "SELECT count(*), count(minutes), count(DISTINCT minutes), "
                                    "count(DISTINCT loaded_at) FROM gw_rows")
    n, nn, nd, nl = rows[0]
    assert (prof["minutes"].n_rows, prof["minutes"].n_nonnull, prof["minutes"].n_distinct) == (n, nn, nd)
    assert prof["loaded_at"].n_distinct == nl and prof["loaded_at"].data_type == "timestamp"
    assert len(prof) == 40
    names = list(prof)
    counts = ", ".join(f'count("{c}"), count(DISTINCT "{c}")' for c in names)
    _, exact = duckdb_rows(sf001, f"SELECT {counts} FROM gw_rows")
    for i, c in enumerate(names):
        assert (prof[c].n_rows, prof[c].n_nonnull, prof[c].n_distinct) == (n, exact[0][2 * i], exact[0][2 * i + 1]), c
