"""Extraction from stored web pages with JVM-side regular expressions.

Pages are a string column; every helper returns a Column, so extraction runs
inside whole-stage code generation and scales with the page table.  The pages
come from one stats site whose markup is regular: tables are ``<tbody>`` blocks
of ``<tr>`` rows whose cells carry a ``data-stat`` attribute.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMMENT_MARKERS = r"<!--|-->"
TBODY = r"(?s)<tbody[^>]*>(.*?)</tbody>"
TR = r"(?s)<tr(?:\s[^>]*)?>(.*?)</tr>"
TR_OPEN = r"<tr(?:\s[^>]*)?>"
ANCHOR = r'(?s)<a href="([^"]*)">(.*?)</a>'
TAG = r"<[^>]*>"
CELL = r"(?s)<t[dh](?:\s[^>]*)?>(.*?)</t[dh]>"


def strip_comment_markers(html: Column) -> Column:
    """Remove every ``<!--`` and ``-->`` so commented-out markup becomes visible."""
    return F.regexp_replace(html, F.lit(COMMENT_MARKERS), F.lit(""))


def count_comment_markers(html: Column) -> Column:
    """Number of markers :func:`strip_comment_markers` removes (left-to-right matches)."""
    return F.size(F.regexp_extract_all(html, F.lit(f"({COMMENT_MARKERS})"), 1))


def nth_tbody(html: Column, n: int = 0) -> Column:
    """Inner markup of the n-th ``<tbody>`` (0-based); null when the page has fewer."""
    return F.try_element_at(F.regexp_extract_all(html, F.lit(TBODY), 1), F.lit(n + 1))


def rows_before_nth_tbody(html: Column, n: int = 0) -> Column:
    """Number of ``<tr>`` rows that precede the n-th ``<tbody>`` in the page."""
    prefix = F.substring_index(html, "<tbody", n + 1)
    return F.size(F.regexp_extract_all(prefix, F.lit(f"({TR_OPEN})"), 1))


def table_rows(block: Column) -> Column:
    """Array of the inner markup of each ``<tr>`` row of a table block."""
    return F.regexp_extract_all(F.coalesce(block, F.lit("")), F.lit(TR), 1)


def has_cell(row: Column, stat: str) -> Column:
    """True when the row has a cell whose ``data-stat`` is ``stat``."""
    return row.rlike(f'<t[dh][^>]*data-stat="{stat}"')


def cell_text(row: Column, stat: str) -> Column:
    """Text of the ``data-stat=stat`` cell with inner tags removed; '' when absent."""
    pattern = f'(?s)<t[dh][^>]*data-stat="{stat}"[^>]*>(.*?)</t[dh]>'
    return F.regexp_replace(F.regexp_extract(row, pattern, 1), F.lit(TAG), F.lit(""))


def cell_int(row: Column, stat: str) -> Column:
    """Integer value of a cell; null when blank or not a number."""
    return F.nullif(F.trim(cell_text(row, stat)), F.lit("")).try_cast("int")


def cell_double(row: Column, stat: str) -> Column:
    return F.nullif(F.trim(cell_text(row, stat)), F.lit("")).try_cast("double")


def anchors(html: Column) -> Column:
    """Array of ``struct(href, text)`` for every ``<a href="...">text</a>`` in order."""
    return F.arrays_zip(
        F.regexp_extract_all(html, F.lit(ANCHOR), 1).alias("href"),
        F.regexp_extract_all(html, F.lit(ANCHOR), 2).alias("text"),
    )


def url_path(url: Column) -> Column:
    """Path part of an absolute URL (``/a/b`` of ``https://host/a/b``)."""
    return F.regexp_extract(url, r"^[a-zA-Z]+://[^/]+(/[^?#]*)", 1)


def cells(row: Column) -> Column:
    """Texts of a row's cells in order, inner tags removed and trimmed."""
    return F.transform(F.regexp_extract_all(row, F.lit(CELL), 1),
                       lambda c: F.trim(F.regexp_replace(c, F.lit(TAG), F.lit(""))))


def value_table(html: Column, header_row: int, first_row: int, last_row: int, width: int) -> Column:
    """A fixed-width table addressed by row positions, as an array of records.

    Positions are 0-based among all ``<tr>`` rows of the page.  The header
    row's cell texts name the fields; rows ``first_row..last_row`` are the
    data, and the table ends before the first of them whose cell count is not
    ``width`` (markup of another table).  Each record maps field name to cell
    text; numbers are read per field with ``try_cast``, since a column holds
    one type.  Null when the page has no header row at that position.
    """
    rows = F.regexp_extract_all(html, F.lit(TR), 1)
    header = cells(F.try_element_at(rows, F.lit(header_row + 1)))
    body = F.transform(F.slice(rows, first_row + 1, last_row - first_row + 1), cells)
    stop = F.array_position(F.transform(body, lambda c: F.size(c) == F.lit(width)), F.lit(False))
    kept = F.when(stop == 0, body).otherwise(F.slice(body, F.lit(1), stop - F.lit(1)))
    return F.when(header.isNotNull(), F.transform(kept, lambda c: F.map_from_arrays(header, c)))
