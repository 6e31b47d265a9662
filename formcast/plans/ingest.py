"""Ingest jobs: stored stat pages, market values, past seasons and the fixture calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast.functions import html as H
from formcast.functions.columns import per_90
from formcast.functions.text import money_millions, season_code
from formcast.operators.fixtures import club_relative_value, club_values, number_in_calendar
from formcast.session import stored_small
from formcast.sources.tables import read_table

SITE = "https://stats.example.org"
MAIN_COMPETITION = "Premier Division"
VALUE_HEADER = "Total market value"
MATCH_STATS = ("minutes", "shots_total", "touches", "tackles", "passes")


def _pages(spark, data_dir, marker: str) -> DataFrame:
    pages = read_table(spark, data_dir, "stat_pages").filter(F.col("url").contains(marker))
    return pages.select("page_id", "url", H.strip_comment_markers(F.col("html")).alias("html"))


def strip_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages with the comment markers removed, exposing commented-out tables."""
    pages = read_table(spark, data_dir, "stat_pages")
    return pages.select("page_id", H.strip_comment_markers(F.col("html")).alias("html"),
                        H.count_comment_markers(F.col("html")).cast("int").alias("n_markers"))


# Comment markers removed, in SQL.
STRIP_COMMENTS_SQL = """
SELECT page_id, regexp_replace(html, '<!--|-->', '', 'g') AS html,
  CAST(len(regexp_extract_all(html, '<!--|-->')) AS INTEGER) AS n_markers FROM stat_pages
"""


def match_log_rows(pages: DataFrame, competition: str = MAIN_COMPETITION) -> DataFrame:
    """Typed match rows of one competition from match-log pages whose comment markers are gone."""
    rows = pages.select(
        "page_id", H.rows_before_nth_tbody(F.col("html"), 0).alias("_before"),
        F.posexplode(H.table_rows(H.nth_tbody(F.col("html"), 0))).alias("_pos", "_row"))
    r = F.col("_row")
    kept = rows.filter(
        r.rlike("data-stat=")
        & (F.trim(H.cell_text(r, "date")) != F.lit(""))
        & (H.cell_text(r, "comp") == F.lit(competition))
        & H.has_cell(r, "xg"))
    date = F.try_to_timestamp(F.trim(H.cell_text(r, "date")), F.lit("yyyy-MM-dd")).cast("date")
    return kept.select(
        "page_id", (F.col("_before") + F.col("_pos") + 1).cast("int").alias("row_no"), date.alias("date"),
        F.trim(H.cell_text(r, "squad")).alias("squad"),
        *[H.cell_int(r, s).alias(s) for s in MATCH_STATS],
        H.cell_double(r, "xg").alias("xg"))


def stat_page_ingest(spark: SparkSession, data_dir: str, competition: str = MAIN_COMPETITION) -> DataFrame:
    """Typed player match rows of the main competition from stored match-log pages."""
    return match_log_rows(_pages(spark, data_dir, "/matchlogs/"), competition)


def html_links(spark: SparkSession, data_dir: str, site: str = SITE) -> DataFrame:
    """Player links of stored squad pages as absolute URLs with their link text."""
    pages = _pages(spark, data_dir, "/squads/")
    links = F.filter(H.anchors(F.col("html")), lambda a: a["href"].startswith("/players/"))
    ex = pages.select("page_id", F.posexplode(links).alias("_pos", "_a"))
    return ex.select("page_id", (F.col("_pos") + 1).cast("int").alias("link_no"),
                     F.trim(F.col("_a.text")).alias("name"),
                     F.concat(F.lit(site), F.col("_a.href")).alias("url"))


# Player links of squad pages, in SQL.
HTML_LINKS_SQL = """
WITH p AS (SELECT page_id, regexp_replace(html, '<!--|-->', '', 'g') AS html FROM stat_pages
           WHERE contains(url, '/squads/')),
a AS (SELECT page_id, unnest(regexp_extract_all(html, '<a href="(/players/[^"]*)">', 1)) AS href,
        unnest(regexp_extract_all(html, '<a href="/players/[^"]*">(.*?)</a>', 1)) AS txt FROM p)
SELECT page_id, CAST(row_number() OVER (PARTITION BY page_id ORDER BY rowid) AS INTEGER) AS link_no,
  trim(txt) AS name, 'https://stats.example.org' || href AS url FROM (SELECT *, row_number() OVER () AS rowid FROM a)
"""


def squad_page_players(spark: SparkSession, data_dir: str, site: str = SITE) -> DataFrame:
    """Players who played, from squad pages, tagged with the page's club and season."""
    pages = _pages(spark, data_dir, "/squads/")
    path = F.split(H.url_path(F.col("url")), "/")
    rows = pages.select("page_id", path.getItem(2).try_cast("bigint").alias("club_code"),
                        path.getItem(3).alias("season"),
                        F.explode(H.table_rows(F.col("html"))).alias("_row"))
    r = F.col("_row")
    link = F.regexp_extract(r, r'<a href="(/players/[^"]*)">', 1)
    text = F.regexp_extract(r, r'(?s)<a href="/players/[^"]*">(.*?)</a>', 1)
    games = F.trim(H.cell_text(r, "games"))
    kept = rows.filter((link != F.lit("")) & (games != F.lit("0")))
    out = kept.select("page_id", "club_code", "season", F.trim(text).alias("name"),
                      F.concat(F.lit(site), link).alias("player_url"),
                      H.cell_text(r, "position").alias("position"), H.cell_int(r, "games").alias("games"))
    return out.dropDuplicates(["page_id", "player_url"])


def market_value_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club market values in millions of euros and relative to the season mean."""
    return club_values(read_table(spark, data_dir, "club_values"), read_table(spark, data_dir, "name_links"))


# Market values, in SQL.
MARKET_VALUE_INGEST_SQL = """
WITH d AS (SELECT DISTINCT name, trim(value_text) AS value_text, season FROM club_values),
v AS (SELECT name, season, CAST(replace(regexp_extract(lower(value_text), '([0-9]+([.,][0-9]+)?)', 1), ',', '.') AS DOUBLE)
        * CASE WHEN regexp_matches(lower(value_text), 'bn\\s*$') THEN 1000.0
               WHEN regexp_matches(lower(value_text), 'm\\s*$') THEN 1.0 END AS value_m FROM d),
r AS (SELECT *, value_m / avg(value_m) OVER (PARTITION BY season) AS rel_value FROM v),
m AS (SELECT season, source_name, target_name FROM (
  SELECT *, row_number() OVER (PARTITION BY kind, season, source_name
    ORDER BY entered_at DESC, target_name DESC) AS rn FROM name_links WHERE kind = 'team') WHERE rn = 1)
SELECT r.name, r.season, coalesce(s.target_name, a.target_name, r.name) AS club_name, r.value_m, r.rel_value
FROM r LEFT JOIN m s ON s.season = r.season AND s.source_name = r.name
LEFT JOIN m a ON a.season IS NULL AND a.source_name = r.name
"""


def history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past-season totals per player with the season code and the per-90 rate."""
    past = read_table(spark, data_dir, "past_seasons").distinct()
    return past.select("element_code", season_code(F.col("season_name")).alias("season"), "total_points",
                       "minutes", "ea_index", per_90(F.col("total_points"), F.col("minutes")).alias("pts_per_90"))


# Past seasons with season codes, in SQL.
HISTORY_INGEST_SQL = """
SELECT element_code, right(split_part(season_name, '/', 1), 2) || right(split_part(season_name, '/', 2), 2) AS season,
  total_points, minutes, ea_index, CASE WHEN minutes = 0 THEN NULL ELSE 90.0 * total_points / minutes END AS pts_per_90
FROM (SELECT DISTINCT * FROM past_seasons)
"""

CURRENT_SEASON = "2223"


def fixture_numbering(spark: SparkSession, data_dir: str, season: str = CURRENT_SEASON) -> DataFrame:
    """Remaining fixtures numbered in calendar order with club names and relative values."""
    fx = read_table(spark, data_dir, "fixture_list").filter(
        (F.col("season") == F.lit(season)) & ~F.col("finished"))
    numbered = number_in_calendar(fx)
    clubs = read_table(spark, data_dir, "clubs").select("club_code", "name")
    values = club_relative_value(market_value_ingest(spark, data_dir).filter(F.col("season") == F.lit(season)))
    # One row per club, read by the home and the away lookup: written once.
    rel = stored_small(values.select("club_name", "rel_value"))
    out = (numbered
           .join(clubs.select(F.col("club_code").alias("team_h"), F.col("name").alias("home")), "team_h", "left")
           .join(clubs.select(F.col("club_code").alias("team_a"), F.col("name").alias("away")), "team_a", "left")
           .join(rel.select(F.col("club_name").alias("home"), F.col("rel_value").alias("rel_home")), "home", "left")
           .join(rel.select(F.col("club_name").alias("away"), F.col("rel_value").alias("rel_away")), "away", "left"))
    return out.select("fixture_id", "match_no", "home", "away", "rel_home", "rel_away")


# Remaining fixtures numbered in calendar order, in SQL.
FIXTURE_NUMBERING_SQL = """
WITH f AS (SELECT * FROM fixture_list WHERE season = '2223' AND NOT finished),
d AS (SELECT DISTINCT name, trim(value_text) AS value_text, season FROM club_values WHERE season = '2223'),
v AS (SELECT name, CAST(replace(regexp_extract(lower(value_text), '([0-9]+([.,][0-9]+)?)', 1), ',', '.') AS DOUBLE)
        * CASE WHEN regexp_matches(lower(value_text), 'bn\\s*$') THEN 1000.0
               WHEN regexp_matches(lower(value_text), 'm\\s*$') THEN 1.0 END AS value_m FROM d),
r AS (SELECT *, value_m / avg(value_m) OVER () AS rel_value FROM v),
m AS (SELECT season, source_name, target_name FROM (
  SELECT *, row_number() OVER (PARTITION BY kind, season, source_name
    ORDER BY entered_at DESC, target_name DESC) AS rn FROM name_links WHERE kind = 'team') WHERE rn = 1),
cv AS (SELECT coalesce(s.target_name, a.target_name, r.name) AS club, avg(r.rel_value) AS rel
       FROM r LEFT JOIN m s ON s.season = '2223' AND s.source_name = r.name
       LEFT JOIN m a ON a.season IS NULL AND a.source_name = r.name GROUP BY ALL)
SELECT f.fixture_id, CAST(row_number() OVER (ORDER BY f.event NULLS LAST, f.kickoff_time NULLS LAST, f.fixture_id) - 1
  AS BIGINT) AS match_no, h.name AS home, a.name AS away, ch.rel AS rel_home, ca.rel AS rel_away
FROM f LEFT JOIN clubs h ON h.club_code = f.team_h LEFT JOIN clubs a ON a.club_code = f.team_a
LEFT JOIN cv ch ON ch.club = h.name LEFT JOIN cv ca ON ca.club = a.name
"""


def value_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club market values from stored listing pages, checked against the values already held.

    The clubs follow the header row and a row of totals; they end at the first
    row of another width.  ``agrees`` tells whether the value table holds the
    same value for the club and season, and is null where it holds none.
    """
    pages = read_table(spark, data_dir, "value_pages")
    rows = F.transform(F.regexp_extract_all("html", F.lit(H.TR), 1), H.cells)
    at = F.array_position(F.transform("rows", lambda r: F.array_contains(r, VALUE_HEADER)), F.lit(True)).cast("int")
    other = F.array_position(F.transform("body", lambda r: F.size(r) == F.size("header")), F.lit(False)).cast("int")
    column = lambda name: F.try_element_at("club", F.array_position("header", name).cast("int"))
    year = F.regexp_extract("url", r"season_id=(\d{4})", 1).try_cast("int")
    clubs = (pages.select("page_id", year.alias("year"), rows.alias("rows")).withColumn("at", at).where("at > 0")
             .withColumn("header", F.element_at("rows", F.col("at")))
             .withColumn("body", F.slice("rows", F.col("at") + 2, F.size("rows")))
             .withColumn("other", other)
             .select("page_id", "header", F.format_string("%02d%02d", F.col("year") % 100, (F.col("year") + 1) % 100).alias("season"),
                     F.posexplode(F.when(F.col("other") == 0, F.col("body"))
                                  .otherwise(F.slice("body", F.lit(1), F.col("other") - 1))).alias("pos", "club"))
             .select("page_id", (F.col("pos") + 1).alias("row_no"), "season", F.trim(column("name")).alias("name"),
                     money_millions(column(VALUE_HEADER)).alias("value_m")))
    mean = F.avg("value_m").over(Window.partitionBy("page_id"))
    held = (read_table(spark, data_dir, "club_values").groupBy("season", F.trim("name").alias("name"))
            .agg(F.collect_set(F.round(money_millions(F.col("value_text")), 2)).alias("held")))
    same = F.coalesce(F.array_contains("held", F.round("value_m", 2)), F.lit(False))
    return clubs.withColumn("rel_value", F.col("value_m") / mean).join(held, ["season", "name"], "left").select(
        "page_id", "row_no", "season", "name", "value_m", "rel_value", F.when(F.col("held").isNotNull(), same).alias("agrees"))
