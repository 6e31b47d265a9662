"""Walk over the stored pages of a stats site, from its leagues down to single matches.

League pages lead to seasons, these to squads, squads to players and players to their match logs.
Each step joins the links found so far to the stored pages.  A step takes only links of its own kind
and every url once, so links that lead back up or in a circle are not followed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.functions import html as H
from formcast.plans.ingest import MATCH_STATS, SITE, match_log_rows, squad_page_players
from formcast.session import materialize, source_tag, storage_dir
from formcast.sources.files import write_table
from formcast.sources.tables import read_table

LEAGUE, SEASON, SQUAD = r"/leagues/[^/]+", r"/leagues/[^/]+/seasons/[^/]+", r"/squads/.+"


def latest_links(pages: DataFrame, site: str = SITE) -> DataFrame:
    """(url, links): the links in table rows of the page fetched last for each url, as absolute urls.

    Only the links are shuffled, never the pages.
    """
    in_rows = F.flatten(F.transform(H.table_rows(H.strip_comment_markers(F.col("html"))), lambda row: H.anchors(row)["href"]))
    links = F.transform(F.filter(in_rows, lambda href: href.startswith("/")), lambda href: F.concat(F.lit(site), href))
    return (pages.select("url", "fetched_at", "page_id", F.array_distinct(links).alias("links"))
            .groupBy("url").agg(F.max_by("links", F.struct("fetched_at", "page_id")).alias("links")))


def follow(pages: DataFrame, path: str, site: str = SITE) -> DataFrame:
    """The distinct urls on ``site`` whose whole path matches ``path``, among the links of ``pages``."""
    return pages.select(F.explode("links").alias("url")).where(F.col("url").rlike(f"^\\Q{site}\\E{path}$")).distinct()


def walk_matches(index: DataFrame, squads: DataFrame, players: DataFrame, logs: DataFrame,
                 site: str = SITE) -> tuple[DataFrame, DataFrame]:
    """Match rows reached from the league pages, and the links of the walk whose page is not stored.

    ``index`` and ``logs`` are stored pages, of which the latest of each url counts; ``squads`` are
    stored pages that all count, and ``players`` the players on them.
    """
    # Read by every step; links are a small part of the pages.
    index = materialize(latest_links(index, site))
    leagues = index.where(F.col("url").rlike(f"^\\Q{site}\\E{LEAGUE}$"))
    to_seasons = follow(leagues, SEASON, site)
    to_squads = materialize(follow(index.join(to_seasons, "url", "left_semi"), SQUAD, site))
    reached = squads.select("page_id", "url").join(to_squads, "url", "left_semi").select("page_id")
    members = materialize(players.join(reached, "page_id", "left_semi").select(
        F.col("page_id").alias("squad_page"), "player_url", "season", "club_code", F.col("name").alias("player")))
    to_logs = materialize(
        members.join(index.withColumnRenamed("url", "player_url"), "player_url")
        .withColumn("url", F.explode(F.filter("links", lambda to: to.endswith(F.col("season"))))).drop("links"))
    newest = logs.groupBy("url").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("log_page"))
    matches = match_log_rows(logs.select("page_id", H.strip_comment_markers(F.col("html")).alias("html")))
    found = (to_logs.join(newest, "url").join(matches.withColumnRenamed("page_id", "log_page"), "log_page")
             .select("squad_page", "player_url", "log_page", "row_no", "season", "club_code", "player", "date", *MATCH_STATS, "xg"))
    steps = [("season", to_seasons, index), ("squad", to_squads, squads),
             ("player", members.select(F.col("player_url").alias("url")), index), ("match log", to_logs, logs)]
    missing = [links.select("url").distinct().join(stored.select("url"), "url", "left_anti").select(F.lit(kind).alias("kind"), "url")
               for kind, links, stored in steps]
    return found, reduce(DataFrame.union, missing)


def season_stat_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match of every player that the site's league pages lead to, with season, club and player.

    Links to pages that are not stored end their branch; they are listed in the report ``missing_site_pages``.
    """
    found, missing = walk_matches(read_table(spark, data_dir, "site_index"), read_table(spark, data_dir, "stat_pages"),
                                  squad_page_players(spark, data_dir), read_table(spark, data_dir, "log_pages"))
    write_table(missing, f"{storage_dir(spark, 'reports', source_tag(data_dir))}/missing_site_pages")
    return found
