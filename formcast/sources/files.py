"""File sources and sinks: typed CSV round files, drifting history layouts, JSON name maps,
and partition-overwriting writes that make weekly reruns idempotent."""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast.sources.tables import ddl_schema

ROUND_FILE_ENCODING = "ISO-8859-1"

# Column order of the two header layouts of per-player history files.
HISTORY_OLD_DDL = """
assists int, bonus int, bps int, clean_sheets int, creativity double, ea_index int,
element_code bigint, end_cost int, goals_conceded int, goals_scored int, ict_index double,
id int, influence double, minutes int, own_goals int, penalties_missed int,
penalties_saved int, red_cards int, saves int, season int, season_name string,
start_cost int, threat double, total_points int, yellow_cards int
"""
HISTORY_NEW_DDL = """
assists int, bonus int, bps int, clean_sheets int, creativity double,
element_code bigint, end_cost int, goals_conceded int, goals_scored int, ict_index double,
influence double, minutes int, own_goals int, penalties_missed int,
penalties_saved int, red_cards int, saves int, season_name string,
start_cost int, threat double, total_points int, yellow_cards int
"""


def read_csv_typed(spark: SparkSession, paths, schema: T.StructType, encoding: str = "UTF-8",
                   file_column: str | None = None) -> DataFrame:
    """CSV files with a header as the columns of ``schema``, matched by header name.

    Files may order their columns differently, lack some (null) or have more,
    such as an unnamed row index (ignored).  Files with equal headers are read
    together.  ``file_column`` names a column for the path of each row's file.
    """
    paths = list(paths) if isinstance(paths, (list, tuple)) else [paths]
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value",
        F.monotonically_increasing_id().alias("line")).where("start = 0")
    headers = (lines.groupBy("file").agg(F.min_by("value", "line").alias("header"))
               .groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header").collect())
    known = {f.name: f for f in schema.fields}
    parts = []
    for header, files in headers:
        names = next(csv.reader([header.lstrip("\ufeff")]))
        fields = [known.get(n.strip()) or T.StructField(f"_other_{k}", T.StringType()) for k, n in enumerate(names)]
        present = {f.name for f in fields}
        df = (spark.read.schema(T.StructType(fields)).option("header", True).option("encoding", encoding)
              .option("escape", '"').csv([unquote(f) for f in files]))
        path = [F.col("_metadata.file_path").alias(file_column)] if file_column else []
        parts.append(df.select(*[F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
                                 for f in schema.fields], *path))
    if not parts:
        more = [T.StructField(file_column, T.StringType())] if file_column else []
        return spark.createDataFrame([], T.StructType([*schema.fields, *more]))
    return reduce(DataFrame.unionByName, parts)


def read_round_files(spark: SparkSession, paths, schema: T.StructType,
                     encoding: str = ROUND_FILE_ENCODING) -> DataFrame:
    """Weekly round files ``.../gw<N>.csv`` as one table, each row tagged with ``gw`` from its file name."""
    fields = [f for f in schema.fields if f.name != "gw"]
    df = read_csv_typed(spark, paths, T.StructType(fields), encoding, "_file")
    return df.withColumn("gw", F.regexp_extract("_file", r"gw(\d+)\.csv$", 1).try_cast("int")).drop("_file")


def read_season_rounds(spark: SparkSession, paths, schema: T.StructType,
                       encoding: str = ROUND_FILE_ENCODING) -> DataFrame:
    """Round files ``.../SEASON/gws/gwN.csv`` of many seasons as one table; the path alone tells season and round."""
    fields = [f for f in schema.fields if f.name not in ("season", "gw")]
    df = read_csv_typed(spark, paths, T.StructType(fields), encoding, "_file")
    place = r"/([^/]+)/gws/gw(\d+)\.csv$"
    return df.select(*[F.regexp_extract("_file", place, 1).alias("season") if f.name == "season"
                       else F.regexp_extract("_file", place, 2).try_cast("int").alias("gw") if f.name == "gw"
                       else F.col(f.name) for f in schema.fields])


def read_season_dirs(spark: SparkSession, pattern: str, schema: T.StructType,
                     season_regex: str = r"/(\d{4}-\d{2})/") -> DataFrame:
    """The same file from every season folder, tagged with the season from the path."""
    df = read_csv_typed(spark, pattern, schema, file_column="_file")
    return df.withColumn("season_dir", F.regexp_extract("_file", season_regex, 1)).drop("_file")


def read_history_files(spark: SparkSession, old_layout_paths, new_layout_paths) -> DataFrame:
    """Per-player past-season files of two header layouts as one table.

    Each layout is read with its own declared schema; the union aligns columns
    by name, leaving the old-only columns null for newer files.
    """
    parts = []
    if old_layout_paths:
        parts.append(read_csv_typed(spark, old_layout_paths, ddl_schema(HISTORY_OLD_DDL)))
    if new_layout_paths:
        parts.append(read_csv_typed(spark, new_layout_paths, ddl_schema(HISTORY_NEW_DDL)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def map_to_json(entries: DataFrame, key: str = "source_name", value: str = "target_name") -> DataFrame:
    """One row with one JSON object ``{key: value}``, keys sorted by code point.

    The map is a hand-kept dimension; the export is one value by nature.
    """
    one = entries.groupBy().agg(F.array_sort(F.collect_list(F.struct(key, value))).alias("_e"))
    return one.select(F.to_json(F.map_from_entries("_e")).alias("map_json"))


def write_json_map(entries: DataFrame, path: str, **kw) -> None:
    map_to_json(entries, **kw).coalesce(1).write.mode("overwrite").text(path)


def read_json_map(spark: SparkSession, path: str, key: str = "source_name",
                  value: str = "target_name") -> DataFrame:
    """A JSON object file as (key, value) rows."""
    text = spark.read.text(path, wholetext=True)
    m = F.from_json(F.col("value"), T.MapType(T.StringType(), T.StringType()))
    return text.select(F.explode(m).alias(key, value))


def write_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet",
                     together: bool = False) -> None:
    """Write ``df`` replacing only the partitions it contains (dynamic overwrite).

    Rerunning a period rewrites that period's folders and nothing else, so a
    repeated weekly run never duplicates rows.  ``together`` tells that the rows of a
    partition stand together already, as when each comes from a file of its own.
    """
    # Else they come together first, so a partition gets few files however many tasks there were.
    df = df if together else df.hint("rebalance", *[F.col(c) for c in partition_cols])
    (df.sortWithinPartitions(*partition_cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).format(fmt).save(path))


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table at ``path``."""
    df.write.mode("overwrite").format(fmt).save(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by this library with its known schema.

    Giving the schema keeps partition columns typed as written (a season code
    stays text) and skips schema discovery.
    """
    return spark.read.schema(schema).parquet(path)
