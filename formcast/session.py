"""Session construction and the storage folders that jobs write into."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC for text timestamps, adaptive execution for
# runtime broadcast decisions, partition coalescing and skew-join splitting.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "formcast",
                conf: dict | None = None) -> SparkSession:
    """Return a session with the library's base settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder named by ``spark.checkpoint.dir``.

    On a local master with the setting absent, a fresh folder is made and
    registered so that ``DataFrame.checkpoint`` and stored tables work in tests.
    On a cluster the setting is required: machine-local folders are not shared.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
        if base:
            base = os.path.dirname(base.rstrip("/"))
    if not base:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="formcast-")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def source_tag(path: str) -> str:
    """Short stable tag of an input location, so each source gets its own tables.

    A plain path counts as the absolute one; a URI is taken as it stands.
    """
    place = path.rstrip("/") if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", path) else os.path.abspath(path)
    return hashlib.sha1(place.encode("utf-8")).hexdigest()[:12]


def storage_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for tables written by jobs (stored panel, forecasts, reports, stream state)."""
    return "/".join([shared_dir(spark).rstrip("/"), "formcast", *parts])


def stored_small(df: DataFrame) -> DataFrame:
    """Write a small lookup table as Parquet below the shared folder and read it back.

    Like :func:`materialize`, but the planner then knows the table's true size and can broadcast
    it; after a checkpoint it still assumes the size of the rows that the table was made from.
    """
    path = storage_dir(df.sparkSession, "lookups", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the files.

    Used for small tables that several later steps of one plan read (team
    totals, player season totals, dictionaries, name lists): they are computed
    once instead of once per consumer, and the cut lineage keeps task
    descriptions small and recovery after executor loss short.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
