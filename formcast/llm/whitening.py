"""Whitening of vectors: uncorrelated components of unit variance, each distinct vector worked out once.

Vectors are quantised to whole numbers, so that equal ones can be told exactly.  Equal vectors
count as one with a weight.  Every task multiplies its centred, weighted vectors into one
covariance matrix, and only sums of these matrices reach the driver.  The whitened distinct
vectors are then joined back to the rows that hold them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.llm.batches import append_columns
from formcast.session import storage_dir

LONG_MAX = 2**63 - 1
#: A vector held by more than one in so many rows is joined by broadcast; there are at most as many of them.
HOT_SHARE = 1000
#: A component whose variance is a smaller share of the whole is rounding error.
LEAST_SHARE = 1e-12


def quantized(vector: Column, scale: float, offset: int) -> Column:
    """Each component as the whole number floor(scale * c) + offset."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * F.lit(float(scale))).cast("long") + F.lit(offset))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column without nulls, all of one length, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """n * x - sums, exactly: as longs, or as Python's whole numbers where longs are too short."""
    largest = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums), default=0)
    if largest <= LONG_MAX:
        return x * n - np.array(sums, np.int64)
    return x.astype(object) * n - np.array(sums, object)


def squared_lengths(d: np.ndarray) -> np.ndarray:
    """Exact sums of squares of each row as longs; beyond a long they stop at its limit."""
    if d.dtype != object and float(np.abs(d).max(initial=0)) ** 2 * max(1, d.shape[1]) < LONG_MAX:
        return (d * d).sum(1)
    return np.array([min(sum(int(v) ** 2 for v in row), LONG_MAX) for row in d], np.int64)


def add_up(rows: DataFrame, columns: list[str], total: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum over all batches of the matrix that ``total`` makes of each, exact for whole numbers.

    Each task adds its batches up first.  A task takes as many files as leave every core four
    tasks, so that the number of matrices follows the cluster and not the data.
    """
    def run(batches):
        found = None
        for batch in batches:
            if batch.num_rows:
                part = total(batch)
                found = part if found is None else found + part
        if found is not None:
            i, j = np.indices(found.shape)
            whole = found.dtype != np.float64
            flat = found.ravel()
            yield pa.RecordBatch.from_arrays(
                [pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()),
                 pa.array([Decimal(int(v)) for v in flat] if whole else [None] * len(flat), pa.decimal128(38, 0)),
                 pa.array([None] * len(flat) if whole else flat, pa.float64())], ["i", "j", "whole", "value"])

    rows = rows.select(*columns).coalesce(4 * max(1, rows.sparkSession.sparkContext.defaultParallelism))
    parts = rows.mapInArrow(run, "i int, j int, whole decimal(38,0), value double")
    cells = parts.groupBy("i", "j").agg(F.sum("whole").alias("whole"), F.sum("value").alias("value")).collect()
    if not cells:
        return np.zeros((0, 0))
    out = np.zeros((1 + max(c.i for c in cells), 1 + max(c.j for c in cells)), object)
    for c in cells:
        out[c.i, c.j] = c.value if c.whole is None else int(c.whole)
    return out


def weighted_sums(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """One row: the sum of the weights, then the weighted sum of each dimension, exact."""
    if float(np.abs(x).max(initial=1)) * float(weight.sum()) >= LONG_MAX:
        x, weight = x.astype(object), weight.astype(object)
    return np.concatenate([[weight.sum()], (x * weight[:, None]).sum(0)])[None].astype(object)


def principal_axes(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns; none that are rounding error."""
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    real = values > max(np.trace(covariance), 0) * LEAST_SHARE
    return values[real], axes[:, real]


def whiten_vectors(df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 8,
                   scale: float = 1024.0, offset: int = 0, count_repeats: bool = True) -> DataFrame:
    """Each row's vector in ``components`` whitened dimensions, one row per row and component.

    Columns: the id, ``component`` (from 1, by falling variance), ``n`` (sum of the fit weights),
    ``deviation`` (sum over dimensions of (n * x - sum of x)^2, exact), ``whitened``, ``explained``
    (the component's share of all variance) and ``identity_error`` (how far the covariance of the
    whitened vectors is from the identity, at most).

    Equal vectors weigh as many as there are, or one with ``count_repeats`` off.  Rows whose
    vector is null, empty or holds a null, non-finite or too large entry (from 2**62 steps on) are left out, and
    so are rows whose vector has another length than most.  Components without variance are
    left out, so equal vectors alone, or a single one, give no rows.  Null and repeated ids are
    kept.  Other columns play no part.
    """
    spark = df.sparkSession
    usable = F.forall(vector_column, lambda c: c.isNotNull() & (F.abs(c.cast("double") * scale) < F.lit(2.0**62)))
    rows = df.where(F.col(vector_column).isNotNull() & (F.size(vector_column) > 0) & usable).select(
        F.col(id_column).alias("id"), quantized(F.col(vector_column), scale, offset).alias("x"))
    folder = storage_dir(spark, "corpus", uuid.uuid4().hex)
    weight = F.col("held") if count_repeats else F.lit(1).cast("long")
    rows.groupBy("x").agg(F.count("*").alias("held")).select("x", "held", weight.alias("weight")).write.parquet(
        f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    id_type = df.schema[id_column].dataType.simpleString()
    lengths = distinct.groupBy(F.size("x").alias("size")).agg(F.sum("held").alias("held")).orderBy(
        F.desc("held"), F.desc("size")).limit(1).collect()
    result = (f"`{id_column}` {id_type}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if not lengths:
        return spark.createDataFrame([], result)
    distinct = distinct.where(F.size("x") == lengths[0].size)

    parts = lambda b: (matrix(b.column("x")), b.column("weight").to_numpy())
    n, *sums = add_up(distinct, ["x", "weight"], lambda b: weighted_sums(*parts(b)))[0]

    def product(batch: pa.RecordBatch) -> np.ndarray:
        x, w = parts(batch)
        d = centred(x, n, sums).astype(np.float64) / n
        return d.T @ (d * w[:, None])

    covariance = add_up(distinct, ["x", "weight"], product).astype(np.float64) / n
    covariance = (covariance + covariance.T) / 2
    values, axes = principal_axes(covariance, components)
    if not len(values):
        return spark.createDataFrame([], result)
    turn = axes / np.sqrt(values)

    def start():
        def compute(batch):
            d = centred(matrix(batch.column("x")), n, sums)
            y = d.astype(np.float64) / n @ turn
            return [pa.array(squared_lengths(d)), pa.array(list(y), pa.list_(pa.float64()))]
        return compute

    key = [F.xxhash64(F.lit(k), "x").alias(f"key_{k}") for k in (1, 2)]
    append_columns(distinct, "deviation long, y array<double>", start).select(
        *key, "held", "weight", "deviation", "y").write.parquet(f"{folder}/whitened")
    white = spark.read.parquet(f"{folder}/whitened")

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        y, w = matrix(batch.column("y")), batch.column("weight").to_numpy()[:, None]
        y = np.hstack([np.ones((len(y), 1)), y])
        return y.T @ (y * w)

    found = add_up(white, ["y", "weight"], moments).astype(np.float64) / n
    error = np.abs(found[1:, 1:] - np.outer(found[0, 1:], found[0, 1:]) - np.eye(len(values))).max()

    # 128 bits of hash stand for a vector in the join.
    keys = ["key_1", "key_2"]
    rows = rows.where(F.size("x") == lengths[0].size).select("id", *key)
    white = white.select(*keys, "held", "deviation", "y")
    often = F.col("held") > lengths[0].held // HOT_SHARE
    hot = F.broadcast(white.where(often))
    joined = rows.join(hot, keys).unionByName(rows.join(hot, keys, "left_anti").join(white.where(~often), keys))
    share = F.array(*[F.lit(float(v / np.trace(covariance))) for v in values])
    return joined.select("id", "deviation", F.posexplode("y").alias("at", "whitened")).select(
        F.col("id").alias(id_column), (F.col("at") + 1).alias("component"), F.lit(int(n)).cast("long").alias("n"), "deviation", "whitened",
        F.get(share, "at").alias("explained"), F.lit(float(error)).alias("identity_error"))
