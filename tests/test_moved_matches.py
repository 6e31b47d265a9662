"""Stored panel and streamed totals when a match changes its round between loads; all rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from formcast.plans.streams import stream_team_totals
from formcast.sources import panel_store
from formcast.sources.panel_store import merge_loads, read_panel
from formcast.sources.tables import schema_of


def load(spark, rows):
    """(element, fixture, round, points, day of the load) as round rows."""
    schema = schema_of("gw_rows")
    known = lambda e, f, g, p, day: {
        "element": e, "fixture": f, "season": "2122", "gw": g, "total_points": p, "minutes": 90, "team": "A", "opponent_team": "B",
        "kickoff_time": "2021-09-01T15:00:00Z", "loaded_at": dt.datetime(2021, 9, day)}
    return spark.createDataFrame([[known(*r).get(c) for c in schema.names] for r in rows], schema)


# Match 10 moves from round 3, where it is alone, to round 4; match 12 leaves round 5 to match 13.
FIRST = [(1, 10, 3, 5, 1), (2, 10, 3, 2, 1), (1, 11, 4, 1, 1), (1, 12, 5, 7, 1), (1, 13, 5, 4, 1)]
SECOND = [(1, 10, 4, 6, 5), (2, 10, 4, 2, 5), (1, 12, 6, 7, 5), (1, 11, 2, 9, 1), (3, 13, 5, 8, 5)]
OLDER = [(1, 13, 7, 0, 1)]
NOW = {(1, 10, 4, 6), (2, 10, 4, 2), (1, 11, 2, 9), (1, 12, 6, 7), (1, 13, 5, 4), (3, 13, 5, 8)}


def stored(spark, path):
    return sorted((r.element, r.fixture, r.gw, r.total_points) for r in read_panel(spark, path, schema_of("gw_rows")).collect())


@pytest.mark.parametrize("parts", [[SECOND], [SECOND[3:], SECOND[:3]], [SECOND, SECOND], [SECOND[:1], SECOND]])
def test_merged_loads_leave_no_old_row(spark, tmp_path, parts):
    path = os.path.join(tmp_path, "panel")
    for rows in [FIRST, *parts]:
        merge_loads(spark, load(spark, rows), path)
    assert stored(spark, path) == sorted(NOW)


def test_older_loads_change_nothing(spark, tmp_path):
    path = os.path.join(tmp_path, "panel")
    merge_loads(spark, load(spark, SECOND), path)
    before = stored(spark, path)
    merge_loads(spark, load(spark, [(1, 10, 3, 5, 1), (3, 13, 9, 1, 2)]), path)
    assert stored(spark, path) == before


def test_streamed_totals_follow_a_moved_match(spark, tmp_path):
    table = f"{tmp_path}/gw_rows.parquet"
    for rows in (FIRST, SECOND):
        load(spark, rows).coalesce(1).write.mode("append").parquet(table)
        got = stream_team_totals(spark, str(tmp_path), "moved")
    assert {(r.gw, r.points, r.n_players) for r in got.collect()} == {(2, 9, 1), (4, 8, 2), (5, 12, 2), (6, 7, 1)}


def test_merge_compares_only_rows_that_come_again(spark, tmp_path, monkeypatch):
    path, compared, pick = os.path.join(tmp_path, "panel"), [], panel_store.latest
    merge_loads(spark, load(spark, FIRST), path)
    monkeypatch.setattr(panel_store, "latest", lambda rows, *first: compared.append(rows.count()) or pick(rows, *first))
    merge_loads(spark, load(spark, [(1, 13, 5, 9, 5)]), path)
    assert compared == [1, 2] and (1, 13, 5, 9) in stored(spark, path) and (1, 12, 5, 7) in stored(spark, path)


def test_rows_are_dealt_out_before_they_are_sorted(spark):
    plan = panel_store.latest(load(spark, FIRST))._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan and "Sort" not in plan[plan.index("Exchange"):]
