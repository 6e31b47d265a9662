"""Streamed player form: stops, restarts, corrections and moved matches; all rows are made up."""

from __future__ import annotations

import os

import pytest

from formcast.plans.streams import STREAM_PLAYER_FORM_SQL, stream_player_form
from formcast.session import source_tag, storage_dir
from tests.conftest import assert_same_rows
from tests.test_moved_matches import load

# (element, fixture, round, points, day of the load)
FIRST = [(1, f, f, f, 1) for f in range(1, 8)] + [(2, 1, 1, 4, 1)]
LATER = [
    [(1, 2, 9, 20, 3), (1, 1, 1, 1, 1)],      # match 2 moves behind all others; an exact copy of match 1
    [(1, 2, 2, 2, 2), (3, 1, 1, 0, 1)],       # an older load of match 2 comes late; a new player
    [(1, 7, 7, 50, 3), (1, 7, 7, 50, 3)],     # a correction, twice
]


@pytest.mark.parametrize("batches", [LATER, LATER[::-1], [sum(LATER, [])]])
def test_form_after_every_restart(spark, tmp_path, batches):
    folder = str(tmp_path)
    load(spark, []).write.parquet(f"{folder}/late_rows.parquet")
    seen = []
    for rows in [FIRST, *batches]:
        load(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/gw_rows.parquet")
        got = stream_player_form(spark, folder)
        seen += rows
        load(spark, seen).toPandas().to_parquet(f"{folder}/all.parquet")
        sql = STREAM_PLAYER_FORM_SQL.replace("gw_rows", f"read_parquet('{folder}/all.parquet')").replace(
            " UNION ALL BY NAME SELECT *, 1 AS source FROM late_rows", "")
        assert_same_rows(got, folder + "/none", sql)
    form = {r.element: r for r in got.collect()}
    assert (form[1].gw, form[1].points_last_1, form[1].n_matches) == (9, 20, 7)


def test_only_changed_players_are_stored(spark, tmp_path):
    folder = str(tmp_path)
    load(spark, []).write.parquet(f"{folder}/late_rows.parquet")
    for rows in (FIRST, [(2, 1, 1, 4, 1), (1, 3, 3, 9, 2)]):
        load(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/gw_rows.parquet")
        stream_player_form(spark, folder)
    forms = spark.read.parquet(os.path.join(storage_dir(spark, "streams", "player_form", source_tag(folder)), "current", "forms"))
    assert sorted((r.batch, r.element) for r in forms.collect()) == [(0, 1), (0, 2), (1, 1)]


def test_later_delivery_wins_a_tie(spark, tmp_path):
    load(spark, [(1, 1, 1, 5, 1)]).write.parquet(f"{tmp_path}/gw_rows.parquet")
    load(spark, [(1, 1, 1, 8, 1)]).write.parquet(f"{tmp_path}/late_rows.parquet")
    assert [r.points_last_all for r in stream_player_form(spark, str(tmp_path)).collect()] == [8]
