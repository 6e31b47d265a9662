"""Columns computed from Arrow record batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from formcast.sources.tables import table_path

#: Rows computed at once.
ROWS = 2048


def read_columns(spark, data_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of a stored table; other columns are never read."""
    return spark.read.parquet(table_path(data_dir, table)).select(*columns)


def set_apart(df: DataFrame, *named: str) -> DataFrame:
    """``df`` with every column but ``named`` under a name that no new column has.

    ``.select(*apart.columns).toDF(*df.columns)`` gives a result its own names back.
    """
    return df.toDF(*[c if c in named else f"own column {k}" for k, c in enumerate(df.columns)])


def append_columns(df: DataFrame, ddl: str, start: Callable[[], Callable[[pa.RecordBatch], list]],
                   keep: list[str] | None = None) -> DataFrame:
    """``df`` with the columns of ``ddl``, computed batch by batch without a shuffle.

    ``start`` runs once per task and returns the function that turns a record
    batch into one list (or Arrow array) per new column.  ``keep`` names the
    input columns to carry along (default: all).  An input column whose name
    clashes with a new one, whatever its case, gives way to the new column.
    """
    new = T.StructType.fromDDL(ddl)
    taken = {f.name.lower() for f in new.fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    schema = T.StructType([df.schema[c] for c in kept] + new.fields)
    types = [to_arrow_type(f.dataType) for f in new.fields]
    names = schema.names

    def run(batches):
        compute = start()
        # Small parts keep what is made for them small, too.
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, b.num_rows, ROWS)):
            if batch.num_rows:
                made = [v if isinstance(v, pa.Array) else pa.array(v, type=t)
                        for v, t in zip(compute(batch), types)]
                yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + made, names=names)

    return df.mapInArrow(run, schema)


def utf8_values(batch: pa.RecordBatch, column: str) -> list[bytes | None]:
    """A text column as UTF-8 bytes, without decoding."""
    return batch.column(column).cast(pa.binary()).to_pylist()
