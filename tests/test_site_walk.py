"""The walk over stored pages equals a plain one, page by page; also with circles, gaps and two ways to a page."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from formcast.plans.ingest import SITE, match_log_rows, squad_page_players
from formcast.plans.site_walk import season_stat_walk
from formcast.functions.html import strip_comment_markers
from formcast.session import source_tag, storage_dir
from formcast.sources.tables import read_table, schema_of
from tests.conftest import data_root


def plain_walk(spark, folder):
    """(squad page, player, log page, row) reached, and (kind, url) of pages that are not stored."""
    stored = {t: read_table(spark, folder, t).collect() for t in ("site_index", "stat_pages", "log_pages")}
    newest = lambda pages: {p.url: p for p in sorted(pages, key=lambda p: (p.fetched_at, p.page_id))}
    index, logs = newest(stored["site_index"]), newest(stored["log_pages"])
    members, rows = {}, {}
    for m in squad_page_players(spark, folder).collect():
        members.setdefault(m.page_id, []).append(m)
    for r in match_log_rows(read_table(spark, folder, "log_pages").withColumn("html", strip_comment_markers("html"))).collect():
        rows.setdefault(r.page_id, []).append(r.row_no)

    def links(page):
        html = page.html.replace("<!--", "").replace("-->", "")
        return {SITE + to for row in re.findall(r"<tr.*?</tr>", html, re.S) for to in re.findall(r'<a href="(/[^"]*)"', row)}

    found, missing, seen = set(), set(), set()
    todo = [u for u in index if re.fullmatch(re.escape(SITE) + r"/leagues/[^/]+", u)]
    for league in todo:
        for season in links(index[league]):
            if not re.fullmatch(re.escape(SITE) + r"/leagues/[^/]+/seasons/[^/]+", season):
                continue
            if season not in index:
                missing.add(("season", season))
                continue
            seen |= {u for u in links(index[season]) if u.startswith(SITE + "/squads/")}
    for squad in seen:
        pages = [p.page_id for p in stored["stat_pages"] if p.url == squad]
        if not pages:
            missing.add(("squad", squad))
        for page in pages:
            for m in members.get(page, []):
                if m.player_url not in index:
                    missing.add(("player", m.player_url))
                    continue
                for log in links(index[m.player_url]):
                    if log.endswith(m.season) and log not in logs:
                        missing.add(("match log", log))
                    elif log.endswith(m.season):
                        found |= {(page, m.player_url, logs[log].page_id, no) for no in rows.get(logs[log].page_id, [])}
    return found, missing


def walked(spark, folder):
    rows = [(r.squad_page, r.player_url, r.log_page, r.row_no) for r in season_stat_walk(spark, folder).collect()]
    assert len(rows) == len(set(rows))
    report = spark.read.parquet(f"{storage_dir(spark, 'reports', source_tag(folder))}/missing_site_pages")
    return set(rows), {tuple(r) for r in report.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_walk_equals_plain_walk(spark, folder):
    folder = os.path.join(data_root(), folder)
    found, missing = walked(spark, folder)
    assert found and (found, missing) == plain_walk(spark, folder)


def test_circles_gaps_and_two_ways(spark, tmp_path):
    """All pages are made up."""
    row = lambda *links: "<tr>" + "".join(f'<td><a href="{to}">x</a></td>' for to in links) + "</tr>"
    player = lambda to, games: f'<tr><th><a href="{to}"> Ann </a></th><td data-stat="games">{games}</td></tr>'
    match = ('<table><tbody><tr><td data-stat="date">2021-09-01</td><td data-stat="comp">Premier Division</td>'
             '<td data-stat="minutes">90</td><td data-stat="xg">0.5</td></tr></tbody></table>')
    pages = {
        "site_index": [
            (1, "/leagues/1", 1, row("/leagues/1/seasons/9999")), (2, "/leagues/1", 2, "<!--" + row("/leagues/1/seasons/2122", "/leagues/1") + "-->"),
            (3, "/leagues/2", 1, row("/leagues/1/seasons/2122", "/leagues/2/seasons/2122")),
            (4, "/leagues/1/seasons/2122", 1, row("/leagues/2", "/squads/7/2122/A", "/squads/8/2122/B") + '<a href="/squads/9/2122/C">no row</a>'),
            (5, "/players/a", 1, row("/squads/7/2122/A", "/players/a/matchlogs/2122", "/players/a/matchlogs/2021"))],
        "stat_pages": [(10, "/squads/7/2122/A", 1, player("/players/a", 3) + player("/players/b", 1) + player("/players/c", 0)),
                       (11, "/squads/7/2122/A", 2, player("/players/a", 4)), (12, "/squads/9/2122/C", 1, player("/players/a", 1))],
        "log_pages": [(20, "/players/a/matchlogs/2122", 3, match), (21, "/players/a/matchlogs/2122", 3, match),
                      (22, "/players/a/matchlogs/2021", 1, match)]}
    for name, rows in pages.items():
        rows = [(i, SITE + url, dt.datetime(2022, 1, day), f"<html>{html}</html>") for i, url, day, html in rows]
        spark.createDataFrame(rows, schema_of(name)).write.parquet(f"{tmp_path}/{name}.parquet")
    found, missing = walked(spark, str(tmp_path))
    assert found == {(10, SITE + "/players/a", 21, 1), (11, SITE + "/players/a", 21, 1)}
    assert missing == {("season", SITE + "/leagues/2/seasons/2122"), ("squad", SITE + "/squads/8/2122/B"), ("player", SITE + "/players/b")}
