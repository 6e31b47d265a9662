"""Files of several layouts, frozen prices, tie-aware ranks, stored scores and stable source tags."""

from __future__ import annotations

import os
import re
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from formcast.plans import features, ingest, streams
from formcast.plans.common import panel
from formcast.session import source_tag
from formcast.sources.files import read_csv_typed, write_partitions
from formcast.sources.tables import read_table


def scratch() -> str:
    return tempfile.mkdtemp(prefix="formcast-test-")


@pytest.mark.parametrize("names", [("a", "b"), ("b", "a")])
def test_table_files_of_two_layouts(spark, names):
    folder = os.path.join(scratch(), "past_seasons.parquet")
    os.makedirs(folder)
    old = pd.DataFrame({"element_code": [1], "season_name": ["2016/17"], "ea_index": pd.Series([7], dtype="int32")})
    new = pd.DataFrame({"season_name": ["2020/21"], "element_code": [2]})
    for name, frame in zip(names, (old, new)):
        frame.to_parquet(os.path.join(folder, f"{name}.parquet"))
    rows = {r.element_code: r for r in read_table(spark, os.path.dirname(folder), "past_seasons").collect()}
    assert (rows[1].ea_index, rows[2].ea_index, rows[2].season_name) == (7, None, "2020/21")


def test_csv_columns_are_matched_by_header(spark):
    folder = scratch()
    # Made-up files: another column order, an index column, a missing and an extra column.
    for name, text in (("a", "points,minutes\n7,90\n"), ("b", ",minutes,points\n0,45,3\n"), ("c", "extra,points\nx,1\n")):
        with open(os.path.join(folder, f"{name}.csv"), "w") as file:
            file.write(text)
    schema = T.StructType([T.StructField("minutes", T.IntegerType()), T.StructField("points", T.IntegerType())])
    rows = {tuple(r) for r in read_csv_typed(spark, folder, schema).collect()}
    assert rows == {(90, 7), (45, 3), (None, 1)}


def test_correlation_of_ranks_with_ties(spark, odd_dir, sf001):
    for folder in (odd_dir, sf001):
        lagged = features.with_player_lags(panel(spark, folder), ("minutes", "total_points"), (1, 3, features.ALL), rate_of=None)
        names = list(features.SPEARMAN_FEATURES)
        ranks = lagged.select(*names).dropna().toPandas().astype(float).rank()
        wanted = np.corrcoef(ranks.to_numpy().T)
        for r in features.spearman_matrix(spark, folder).collect():
            assert abs(r.rho - wanted[names.index(r.a), names.index(r.b)]) < 1e-4


def test_source_tags_of_uris_do_not_depend_on_the_working_folder(monkeypatch):
    monkeypatch.chdir("/")
    first = source_tag("s3a://bucket/x"), source_tag("/data/x")
    monkeypatch.chdir(tempfile.gettempdir())
    assert first == (source_tag("s3a://bucket/x/"), source_tag("/data/x"))


def test_partitions_hold_few_files(spark):
    path = os.path.join(scratch(), "t")
    df = spark.range(4000).repartition(16).select("id", (F.col("id") % 5).alias("gw"))
    write_partitions(df, path, ["gw"])
    assert max(len([f for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet")])
               for d in os.listdir(path) if d.startswith("gw=")) <= 2


def test_stream_called_twice_counts_once(spark, sf0001):
    once = sorted(map(tuple, streams.stream_team_totals(spark, sf0001).collect()))
    assert once and once == sorted(map(tuple, streams.stream_team_totals(spark, sf0001).collect()))


def test_value_pages_match_a_plain_reading(spark, sf001):
    pages = duckdb.sql(f"SELECT page_id, url, html FROM '{sf001}/value_pages.parquet'").fetchall()
    held: dict = {}

    def millions(text):
        number = float(re.search(r"[0-9]+(?:[.,][0-9]+)?", text)[0].replace(",", "."))
        return number * (1000 if text.strip().endswith("bn") else 1)

    for name, text, season in duckdb.sql(f"SELECT name, value_text, season FROM '{sf001}/club_values.parquet'").fetchall():
        held.setdefault((season, name.strip()), set()).add(round(millions(text), 2))
    wanted = {}
    for page, url, html in pages:
        year = int(url[-4:])
        season = f"{year % 100:02d}{(year + 1) % 100:02d}"
        rows = [re.findall(r"<t[dh]>(.*?)</t[dh]>", r) for r in re.findall(r"<tr>(.*?)</tr>", html)]
        start = next(k for k, r in enumerate(rows) if "Total market value" in r)
        clubs = []
        for r in rows[start + 2:]:
            if len(r) != len(rows[start]):
                break
            clubs.append((r[rows[start].index("name")].strip(), millions(r[rows[start].index("Total market value")])))
        for k, (name, value) in enumerate(clubs, 1):
            known = held.get((season, name))
            wanted[page, k] = (season, name, round(value, 6), round(value / (sum(v for _, v in clubs) / len(clubs)), 6),
                               None if known is None else round(value, 2) in known)
    got = {(r.page_id, r.row_no): (r.season, r.name, round(r.value_m, 6), round(r.rel_value, 6), r.agrees)
           for r in ingest.value_page_ingest(spark, sf001).collect()}
    assert got == wanted
