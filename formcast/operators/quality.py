"""Load and key checks, expressed as aggregations so they scale with the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def duplicate_key_groups(rows: DataFrame, key: list[str], entity: str = "element") -> DataFrame:
    """Groups of rows sharing ``key`` with more than one row.

    Reports ``n_rows``, ``n_distinct`` (distinct full rows, nulls equal) and
    ``n_elements`` (distinct ``entity``).  The other columns enter as a digest of
    128 bits, so full rows are never shuffled.  Three aggregation levels, each with
    map-side partial aggregation, reduce a hot key before it shuffles.
    """
    others = [c for c in rows.columns if c not in key and c != entity]
    # Hashes pass over nulls, so which columns are null counts as well.
    nulls = F.concat(F.lit(""), *[F.when(F.col(c).isNull(), "1").otherwise("0") for c in others])
    digests = [F.xxhash64(F.lit(k), nulls, *others).alias(f"_h{k}") for k in (1, 2)]
    per_row = rows.select(*key, entity, *digests).groupBy(*key, entity, "_h1", "_h2").agg(F.count(F.lit(1)).alias("_c"))
    per_entity = per_row.groupBy(*key, entity).agg(
        F.sum("_c").alias("_c"), F.count(F.lit(1)).alias("_d"))
    per_key = per_entity.groupBy(*key).agg(
        F.sum("_c").alias("n_rows"), F.sum("_d").alias("n_distinct"),
        F.count(F.lit(1)).alias("n_elements"))
    return per_key.filter(F.col("n_rows") > 1)


def _type_name(dt: T.DataType) -> str:
    if isinstance(dt, T.TimestampNTZType):
        return "timestamp"
    return dt.simpleString()


def _typed_slot(col, dt: T.DataType):
    """The value in one of three typed slots (whole number, double, text), others null.

    Grouping on native types avoids formatting every value as text; doubles
    are grouped as doubles (Spark's grouping treats -0.0 as 0.0 and all NaNs
    as one value).
    """
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.BooleanType, T.DateType)):
        whole = F.unix_date(col).cast("bigint") if isinstance(dt, T.DateType) else col.cast("bigint")
        return whole, F.lit(None).cast("double"), F.lit(None).cast("string")
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(col.cast("timestamp")), F.lit(None).cast("double"), F.lit(None).cast("string")
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return F.lit(None).cast("bigint"), col.cast("double"), F.lit(None).cast("string")
    return F.lit(None).cast("bigint"), F.lit(None).cast("double"), col.cast("string")


def column_profile(rows: DataFrame) -> DataFrame:
    """Per column: declared type, row count, non-null count and exact distinct count.

    Each row is unpivoted to narrow (column index, typed value) records,
    counted per distinct record with map-side partial aggregation, then
    summarised per column.  This moves a few narrow columns through the
    shuffle instead of the wide rows that one distinct count per column would
    expand to, and a value repeated in many rows is reduced before it shuffles.
    """
    names = rows.columns
    pairs = []
    for i, c in enumerate(names):
        slots = _typed_slot(F.col(c), rows.schema[c].dataType)
        pairs.append(F.struct(F.lit(i).alias("i"), slots[0].alias("l"), slots[1].alias("d"), slots[2].alias("s")))
    present = F.col("l").isNotNull() | F.col("d").isNotNull() | F.col("s").isNotNull()
    per_value = rows.select(F.inline(F.array(*pairs))).groupBy("i", "l", "d", "s").agg(
        F.count(F.lit(1)).alias("n"))
    per_col = per_value.groupBy("i").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(present, F.col("n"))), F.lit(0)).alias("n_nonnull"),
        F.count_if(present).alias("n_distinct"))
    meta = [F.struct(F.lit(i).alias("i"), F.lit(c).alias("column"),
                     F.lit(_type_name(rows.schema[c].dataType)).alias("data_type")) for i, c in enumerate(names)]
    catalog = rows.sparkSession.range(1).select(F.inline(F.array(*meta)))
    return catalog.join(per_col, "i", "left").select(
        "column", "data_type", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_nonnull", F.lit(0)).cast("bigint").alias("n_nonnull"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"))


def null_count(c: str):
    return F.count_if(F.col(c).isNull())


def patch_rows(rows: DataFrame, corrections: DataFrame, key: list[str]) -> DataFrame:
    """Apply hand-kept corrections addressed by a natural key.

    ``corrections`` holds the key columns and new values for some other
    columns of ``rows`` (null = keep).  One left join on the key, so no row is
    added or lost as long as the corrections have one row per key.
    """
    fixed = [c for c in corrections.columns if c not in key]
    patch = corrections.select(*key, *[F.col(c).alias(f"_new_{c}") for c in fixed])
    joined = rows.join(patch, key, "left")
    return joined.select(*[F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in fixed else F.col(c)
                           for c in rows.columns])
