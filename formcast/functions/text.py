"""Parsing of the text conventions found in the source files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formcast.functions.columns import is_finite

# Dates without crowds in stadiums, inclusive (ISO text, compared as text).
NO_CROWD_FROM = "2020-03-15"
NO_CROWD_TO = "2021-06-17"


def availability(chance: Column) -> Column:
    """Probability of playing from the percent text.

    The text ``'None'`` means no doubt; null and text that is not a finite
    number are read the same way, as fully available (1.0).
    """
    parsed = F.trim(chance).try_cast("double")
    return F.when(is_finite(parsed), parsed / F.lit(100.0)).otherwise(F.lit(1.0))


def money_millions(value_text: Column) -> Column:
    """Market-value text such as ``'€1,05bn'`` or ``'€85.50m'`` in millions of euros.

    Comma or point is the decimal mark; ``bn`` scales by 1000, ``m`` by 1;
    surrounding spaces and the euro sign are ignored.  Other units give null.
    """
    text = F.lower(F.trim(value_text))
    number = F.regexp_replace(F.regexp_extract(text, r"([0-9]+(?:[.,][0-9]+)?)", 1), ",", ".")
    unit = F.regexp_extract(text, r"(bn|m)\s*$", 1)
    scale = F.when(unit == "bn", F.lit(1000.0)).when(unit == "m", F.lit(1.0))
    return F.nullif(number, F.lit("")).try_cast("double") * scale


def season_code(season_name: Column) -> Column:
    """``'2016/17'`` -> ``'1617'``: last two digits of each year."""
    parts = F.split(F.trim(season_name), "/")
    return F.concat(F.substring(parts.getItem(0), -2, 2), F.substring(parts.getItem(1), -2, 2))


def crowd_flag(kickoff_time: Column) -> Column:
    """0 for matches played without crowds, 1 otherwise (by kickoff date text)."""
    day = F.substring(kickoff_time, 1, 10)
    return F.when(day.between(F.lit(NO_CROWD_FROM), F.lit(NO_CROWD_TO)), F.lit(0)).otherwise(F.lit(1))


def match_key(season: Column, match_no: Column) -> Column:
    """Season followed by the match number zero-padded to at least two digits."""
    return F.format_string("%s%02d", season, match_no)


def full_name(first: Column, second: Column) -> Column:
    return F.concat(first, F.lit(" "), second)


def kickoff_ts(kickoff_time: Column) -> Column:
    """ISO-8601 UTC kickoff text as a timestamp without time zone (UTC wall clock)."""
    return F.to_timestamp_ntz(kickoff_time, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'"))
