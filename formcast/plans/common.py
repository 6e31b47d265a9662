"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formcast.operators.panel import clean_panel
from formcast.sources.tables import read_table


def rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded round rows, as stored (repeats and re-loads included)."""
    return read_table(spark, data_dir, "gw_rows")


def panel(spark: SparkSession, data_dir: str, with_load_count: bool = False) -> DataFrame:
    """The clean panel: one row per (element, fixture) from the latest load."""
    return clean_panel(rounds(spark, data_dir), with_load_count)


# DuckDB text of the clean panel, shared by the reference SQL of the jobs.
CLEAN_PANEL_SQL = """
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY element, fixture ORDER BY loaded_at DESC) AS rn
    FROM gw_rows) WHERE rn = 1
)"""
