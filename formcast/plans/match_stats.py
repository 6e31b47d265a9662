"""Match stats of an external site, read from stored match logs and joined to the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast.functions import html as H
from formcast.operators.panel import PANEL_KEY
from formcast.plans.common import CLEAN_PANEL_SQL, panel
from formcast.plans.ingest import MAIN_COMPETITION
from formcast.session import source_tag, storage_dir
from formcast.sources.files import read_stored, write_table
from formcast.sources.tables import read_table

SITE_CODE = r"/players/([^/]+)/matchlogs/"
EXTRA_STATS = ("touches", "tackles", "passes")


def log_matches(pages: DataFrame, players: DataFrame, competition: str = MAIN_COMPETITION) -> DataFrame:
    """Distinct match rows (element, date, stats) of the newest copy of every match log.

    A player with two site codes has the same matches under both; rows that
    agree in every cell count once.
    """
    newest = pages.groupBy("url").agg(F.max_by("html", F.struct("fetched_at", "page_id")).alias("html"))
    known = newest.withColumn("site_code", F.regexp_extract("url", SITE_CODE, 1)).join(players, "site_code")
    rows = known.select("element", F.explode(H.table_rows(H.strip_comment_markers(F.col("html")))).alias("row"))
    r = F.col("row")
    matches = rows.where((F.trim(H.cell_text(r, "date")) != "") & H.has_cell(r, "xg")
                         & (F.trim(H.cell_text(r, "comp")) == competition))
    return (matches.select("element", F.trim(H.cell_text(r, "date")).alias("date"), H.cells(r).alias("cells"),
                           H.cell_double(r, "xg").alias("xg"),
                           *[H.cell_int(r, s).alias(s) for s in ("shots_total", *EXTRA_STATS)])
            .dropDuplicates(["element", "date", "cells"]).drop("cells"))


def with_match_stats(panel: DataFrame, matches: DataFrame) -> DataFrame:
    """Panel rows with the stats of the player's match on that day, filling missing ``xg`` and ``shots_total``.

    Days on which a player has several different match rows or several panel
    rows stay without, since nothing tells which belongs to which.  A player's
    matches, bounded by the calendar, come as one map from day to stats: the
    join is on the player alone, so it keeps the panel's partitioning, and it
    cannot add rows.
    """
    stats = ("xg", "shots_total", *EXTRA_STATS)
    days = (matches.groupBy("element", "date").agg(F.count(F.lit(1)).alias("n"), *[F.first(s).alias(s) for s in stats])
            .groupBy("element").agg(F.map_from_entries(F.collect_list(
                F.struct("date", F.when(F.col("n") == 1, F.struct(*stats))))).alias("_days")))
    date = F.substring("kickoff_time", 1, 10)
    alone = F.count(F.lit(1)).over(Window.partitionBy("element", date)) == 1
    found = (panel.withColumn("_alone", alone).join(days, "element", "left")
             .withColumn("_m", F.when(F.col("_alone"), F.try_element_at("_days", date))))
    filled = {s: F.coalesce(F.col(s), F.col(f"_m.{s}")) for s in ("xg", "shots_total")}
    return found.withColumns({**filled, **{s: F.col(f"_m.{s}") for s in EXTRA_STATS}}).drop("_alone", "_days", "_m")


def stat_match_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel's matches with external stats; missing expected goals are filled from the match logs.

    The result is stored, and beside it reports of what needs a look: site codes
    without a player in the panel, days on which a player has several matches,
    and played rows that still lack expected goals.  A repeated panel key ends the job.
    """
    pages, players = read_table(spark, data_dir, "log_pages"), read_table(spark, data_dir, "site_players")
    matches = log_matches(pages, players)
    joined = with_match_stats(panel(spark, data_dir), matches).select(
        *PANEL_KEY, "xg", "shots_total", *EXTRA_STATS, "minutes", F.substring("kickoff_time", 1, 10).alias("date"))
    tag = source_tag(data_dir)
    path, report = storage_dir(spark, "match_stats", tag), storage_dir(spark, "reports", tag)
    write_table(joined, path)
    stored = read_stored(spark, path, joined.schema)
    if stored.groupBy(*PANEL_KEY).count().where("count > 1").limit(1).count():
        raise ValueError("joining match stats has repeated panel rows")
    codes = pages.select(F.regexp_extract("url", SITE_CODE, 1).alias("site_code")).union(players.select("site_code"))
    write_table(codes.distinct().join(players, "site_code", "left").join(stored, "element", "left_anti"),
                f"{report}/codes_without_player")
    several = lambda rows, source: (rows.groupBy("element", "date").count().where("count > 1")
                                    .withColumn("source", F.lit(source)))
    write_table(several(matches, "match log").union(several(stored, "panel")), f"{report}/days_with_several_matches")
    write_table(stored.where("minutes > 0 AND xg IS NULL"), f"{report}/played_without_xg")
    return stored.drop("minutes", "date")


# The panel with match-log stats, in SQL.
STAT_MATCH_JOIN_SQL = f"""
WITH {CLEAN_PANEL_SQL},
pg AS (SELECT regexp_extract(url, '/players/([^/]+)/matchlogs/', 1) AS site_code, html FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn FROM log_pages) WHERE rn = 1),
tr AS (SELECT element, unnest(string_split(html, '<tr')) AS r FROM pg JOIN site_players USING (site_code)),
m AS (SELECT DISTINCT element, trim(regexp_extract(r, 'data-stat="date">([^<]*)<', 1)) AS date,
  regexp_extract(r, 'data-stat="squad">([^<]*)<', 1) AS squad, regexp_extract(r, 'data-stat="minutes">([^<]*)<', 1) AS minutes,
  try_cast(regexp_extract(r, 'data-stat="xg">([^<]*)<', 1) AS DOUBLE) AS xg,
  try_cast(regexp_extract(r, 'data-stat="shots_total">([^<]*)<', 1) AS INTEGER) AS shots_total,
  try_cast(regexp_extract(r, 'data-stat="touches">([^<]*)<', 1) AS INTEGER) AS touches,
  try_cast(regexp_extract(r, 'data-stat="tackles">([^<]*)<', 1) AS INTEGER) AS tackles,
  try_cast(regexp_extract(r, 'data-stat="passes">([^<]*)<', 1) AS INTEGER) AS passes
  FROM tr WHERE contains(r, 'data-stat="xg"') AND contains(r, 'data-stat="comp">{MAIN_COMPETITION}<')),
one AS (SELECT * FROM m WHERE date <> '' QUALIFY count(*) OVER (PARTITION BY element, date) = 1),
c AS (SELECT *, count(*) OVER (PARTITION BY element, left(kickoff_time, 10)) AS n FROM clean)
SELECT c.element, c.fixture, coalesce(c.xg, o.xg) AS xg, coalesce(c.shots_total, o.shots_total) AS shots_total,
  o.touches, o.tackles, o.passes
FROM c LEFT JOIN one o ON c.n = 1 AND o.element = c.element AND o.date = left(c.kickoff_time, 10)
"""
