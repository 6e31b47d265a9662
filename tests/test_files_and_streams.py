"""File round trips, idempotent partition writes, and streams fed in load order with a restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from formcast.operators.names import effective_map
from formcast.sources.files import (
    read_history_files, read_json_map, read_round_files, read_stored, write_json_map, write_partitions,
)
from formcast.sources.tables import read_table, schema_of, table_path
from formcast.plans.streams import STREAM_LATE_LOADS_SQL, STREAM_TEAM_TOTALS_SQL
from formcast.streaming.late_loads import run_late_loads
from formcast.streaming.team_totals import run_team_totals
from tests.conftest import assert_same_rows


def scratch() -> str:
    return tempfile.mkdtemp(prefix="formcast-test-")


def test_round_files_tagged_by_name(spark):
    folder = scratch()
    header = "element,player,season,total_points\n"
    # Latin-1 text as the weekly files deliver it.
    with open(os.path.join(folder, "gw1.csv"), "wb") as f:
        f.write((header + "1,Zoë Albescu,2122,5\n2,Ann Lee,2122,\n").encode("latin-1"))
    with open(os.path.join(folder, "gw12.csv"), "wb") as f:
        f.write((header + "1,Zoë Albescu,2122,7\n").encode("latin-1"))
    schema = schema_of("gw_rows")
    from pyspark.sql import types as T
    small = T.StructType([schema[c] for c in ("element", "player", "season", "gw", "total_points")])
    df = read_round_files(spark, [os.path.join(folder, "gw*.csv")], small)
    got = sorted((r.element, r.player, r.gw, r.total_points) for r in df.collect())
    assert got == [(1, "Zoë Albescu", 1, 5), (1, "Zoë Albescu", 12, 7), (2, "Ann Lee", 1, None)]


def test_history_layouts_union_by_name(spark):
    folder = scratch()
    old_cols = ("assists,bonus,bps,clean_sheets,creativity,ea_index,element_code,end_cost,goals_conceded,"
                "goals_scored,ict_index,id,influence,minutes,own_goals,penalties_missed,penalties_saved,"
                "red_cards,saves,season,season_name,start_cost,threat,total_points,yellow_cards")
    new_cols = ("assists,bonus,bps,clean_sheets,creativity,element_code,end_cost,goals_conceded,goals_scored,"
                "ict_index,influence,minutes,own_goals,penalties_missed,penalties_saved,red_cards,saves,"
                "season_name,start_cost,threat,total_points,yellow_cards")
    old = os.path.join(folder, "old.csv")
    new = os.path.join(folder, "new.csv")
    with open(old, "w") as f:
        f.write(old_cols + "\n1,2,3,4,5.5,77,900,60,7,8,9.5,3,10.5,1800,0,0,0,0,0,12,2016/17,55,11.5,120,1\n")
    with open(new, "w") as f:
        f.write(new_cols + "\n2,3,4,5,6.5,900,65,8,9,10.5,11.5,2000,0,0,0,0,0,2019/20,60,12.5,130,2\n")
    df = read_history_files(spark, [old], [new])
    rows = {r.season_name: r for r in df.collect()}
    assert rows["2016/17"].ea_index == 77 and rows["2016/17"].minutes == 1800
    assert rows["2019/20"].ea_index is None and rows["2019/20"].total_points == 130


def test_json_map_round_trip(spark, sf001):
    entries = effective_map(read_table(spark, sf001, "name_links"), "team").filter(F.col("season").isNull())
    path = os.path.join(scratch(), "map")
    write_json_map(entries, path)
    back = {(r.source_name, r.target_name) for r in read_json_map(spark, path).collect()}
    assert back == {(r.source_name, r.target_name) for r in entries.collect()}


def test_partition_overwrite_is_idempotent(spark):
    path = os.path.join(scratch(), "t")
    df = spark.createDataFrame([(1, "2122", 1), (2, "2122", 2)], "x int, season string, gw int")
    write_partitions(df, path, ["season", "gw"])
    write_partitions(df.filter("gw = 2"), path, ["season", "gw"])
    out = read_stored(spark, path, df.schema)
    assert sorted((r.x, r.gw) for r in out.collect()) == [(1, 1), (2, 2)]


def test_rows_that_stand_together_are_not_shuffled(spark):
    path = os.path.join(scratch(), "t")
    df = spark.range(8, numPartitions=2).selectExpr("id as x", "'2122' as season", "1 as gw")
    write_partitions(df, path, ["season", "gw"], "parquet", True)
    # A shuffle would have brought both parts into one file.
    assert len(read_stored(spark, path, df.schema).inputFiles()) == 2 and read_stored(spark, path, df.schema).count() == 8


def stage_loads(spark, data_dir, n_files):
    """Split the round rows into files by load time, oldest first, as they would arrive."""
    rows = read_table(spark, data_dir, "gw_rows")
    bounds = rows.select(F.percentile_approx(F.unix_timestamp(F.col("loaded_at").cast("timestamp")),
                                             [i / n_files for i in range(1, n_files)], 1000)).first()[0]
    folder = scratch()
    paths = []
    lo = None
    for i, hi in enumerate([*bounds, None]):
        t = F.unix_timestamp(F.col("loaded_at").cast("timestamp"))
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t > lo)
        if hi is not None:
            cond = cond & (t <= hi)
        part = os.path.join(folder, f"load_{i:03d}")
        rows.filter(cond).coalesce(1).write.parquet(part)
        paths.append(part)
        lo = hi
    return paths


def test_team_totals_stream_restart_without_double_counting(spark, sf0001):
    staged = stage_loads(spark, sf0001, 4)
    landing = scratch()
    state = scratch()
    # First run sees the first two loads, one micro-batch each.
    for i, p in enumerate(staged[:2]):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, f"{i:03d}_{f}"))
    run_team_totals(spark, landing, state, max_files_per_trigger=1)
    # The stream stops; more loads land; it restarts from its checkpoint.
    for i, p in enumerate(staged[2:], start=2):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, f"{i:03d}_{f}"))
    out = run_team_totals(spark, landing, state, max_files_per_trigger=1)
    again = run_team_totals(spark, landing, state, max_files_per_trigger=1)
    assert_same_rows(out, sf0001, STREAM_TEAM_TOTALS_SQL)
    assert_same_rows(again, sf0001, STREAM_TEAM_TOTALS_SQL)


def test_late_loads_stream_restart(spark, sf0001):
    staged = stage_loads(spark, sf0001, 3)
    landing, state = scratch(), scratch()
    for i, p in enumerate(staged):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, f"{i:03d}_{f}"))
        out = run_late_loads(spark, landing, state, max_files_per_trigger=1)
    assert_same_rows(out, sf0001, STREAM_LATE_LOADS_SQL)


def test_single_file_source(spark, sf0001):
    out = run_team_totals(spark, table_path(sf0001, "gw_rows"), scratch())
    assert_same_rows(out, sf0001, STREAM_TEAM_TOTALS_SQL)
