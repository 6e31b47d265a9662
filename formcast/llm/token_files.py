"""Token ids of a corpus as files of compressed planes, and readers for whole documents and for any span of ids.

All documents stand one after the other, in the order of their ids, as one long row of token ids.
It is cut into blocks of fixed size.  A block's ids are transposed into planes (the lowest byte or bit
of every id, then the next one, ...), which compress far better than whole ids, and each plane is
compressed with zstandard on its own; a plane of zeros takes no space.

A folder holds two Parquet tables, so that files appear whole or not at all and can lie in any
store that Spark reaches:

* ``blocks``: ``part`` and ``first`` (where the block starts, counted from the part's start), ``n_ids``,
  ``planes``, ``ids`` and ``starts`` (the documents that start in the block, and where in it),
  ``since`` (start of the document that the block begins with or within), ``more`` (its last document
  goes on in the next block);
* ``parts``: ``part`` and ``start``, its place among all ids, and ``n_ids``.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from formcast.llm.bpe import byte_characters

#: How the byte-level vocabulary cuts texts into words before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK = 1 << 16
ID_BYTES = 4


def read_byte_coder(tokenizer_path: str) -> tiktoken.Encoding:
    """The coder of a byte-level BPE vocabulary from its tokenizers JSON file."""
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def to_planes(ids: np.ndarray, plane_bits: int = 8) -> list[bytes]:
    """The compressed planes of 1 or 8 bits each, lowest first."""
    planes = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, ID_BYTES)
    if plane_bits == 1:
        planes = np.packbits(np.unpackbits(planes, axis=1, bitorder="little"), axis=0, bitorder="little")
    compress = zstandard.ZstdCompressor().compress
    return [compress(p.tobytes()) if p.any() else b"" for p in planes.T]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids that :func:`to_planes` was given."""
    size = n_ids if len(planes) == ID_BYTES else -(-n_ids // 8)
    out = np.zeros((size, len(planes)), np.uint8)
    for k, plane in enumerate(planes):
        if plane:
            out[:, k] = np.frombuffer(zstandard.ZstdDecompressor().decompress(plane), np.uint8)
    if len(planes) != ID_BYTES:
        out = np.packbits(np.unpackbits(out, axis=0, count=n_ids, bitorder="little"), axis=1, bitorder="little")
    return np.ascontiguousarray(out).view("<u4").ravel()


class _Blocks:
    """Cuts the documents of one part, given in order, into blocks."""

    def __init__(self, size: int, plane_bits: int):
        self.size, self.plane_bits = size, plane_bits
        self.first, self.since = 0, 0
        self._clear()

    def _clear(self) -> None:
        self.waiting: list[np.ndarray] = []
        self.n_ids, self.ids, self.starts = 0, [], []

    def add(self, doc_id, ids: np.ndarray) -> Iterator[dict]:
        """The blocks that this document fills up."""
        self.ids.append(doc_id)
        self.starts.append(self.n_ids)
        begin = self.first + self.n_ids
        while len(ids) > (room := self.size - self.n_ids):
            self.waiting.append(ids[:room])
            self.n_ids += room
            ids = ids[room:]
            yield self.close(more=True)
            self.since = begin
        self.waiting.append(ids)
        self.n_ids += len(ids)
        if self.n_ids == self.size:
            yield self.close(more=False)

    def close(self, more: bool = False) -> dict:
        block = {"first": self.first, "n_ids": self.n_ids, "ids": self.ids, "starts": self.starts, "since": self.since,
                 "more": more, "planes": to_planes(np.concatenate(self.waiting), self.plane_bits)}
        self.first += self.n_ids
        self.since = self.first
        self._clear()
        return block


def write_token_files(docs: DataFrame, coder: tiktoken.Encoding, path: str, id_column: str = "doc_id",
                      text_column: str = "text", end_id: int = 0, block: int = BLOCK, plane_bits: int = 8) -> None:
    """Encode every whole text, end it with ``end_id`` and write all ids in ascending order of the documents' ids.

    Null and empty texts have the end id alone; a special token's string inside a text becomes that
    token.  Documents without an id come first; those with equal ids keep the order of the table.
    Other columns play no part.  ``path`` must not exist yet.
    """
    if plane_bits not in (1, 8):
        raise ValueError("planes hold 1 or 8 bits of each id")
    id_type = docs.schema[id_column].dataType
    shared = docs.sparkSession.sparkContext.broadcast(coder)
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("first", T.LongType()), T.StructField("n_ids", T.IntegerType()),
        T.StructField("ids", T.ArrayType(id_type)), T.StructField("starts", T.ArrayType(T.IntegerType())),
        T.StructField("since", T.LongType()), T.StructField("more", T.BooleanType()),
        T.StructField("planes", T.ArrayType(T.BinaryType()))])
    types = [to_arrow_type(f.dataType) for f in schema.fields]

    def row(made: dict) -> pa.RecordBatch:
        made["part"] = TaskContext.get().partitionId()
        return pa.RecordBatch.from_arrays([pa.array([made[n]], t) for n, t in zip(schema.names, types)], names=schema.names)

    def run(batches):
        blocks, end = _Blocks(block, plane_bits), np.array([end_id], np.uint32)
        for batch in batches:
            for doc_id, text in zip(batch.column("id"), batch.column("text")):
                ids = shared.value.encode_to_numpy(text.as_py() or "", allowed_special="all")
                yield from map(row, blocks.add(doc_id.as_py(), np.concatenate([ids, end])))
        if blocks.n_ids:
            yield row(blocks.close())

    # The place in the table tells rows with one id apart, so many of them still spread over parts.
    ordered = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                           F.monotonically_increasing_id().alias("place"))
               .repartitionByRange("id", "place").sortWithinPartitions("id", "place").select("id", "text"))
    ordered.mapInArrow(run, schema).write.parquet(f"{path}/blocks")
    sizes = docs.sparkSession.read.schema(schema).parquet(f"{path}/blocks").groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    # One row for each part, so the ordered sum over all of them is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), "n_ids").write.parquet(f"{path}/parts")


def _tables(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(f"{path}/blocks"), spark.read.parquet(f"{path}/parts")


def read_documents(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """Every stored document: its id, ``start`` (ids before it), ``n_tokens`` and ``token_ids``, 32-bit little-endian.

    Each block is read on its own; only documents that reach over the end of a block are put together
    afterwards from their pieces.
    """
    blocks, parts = _tables(spark, path)
    id_type = blocks.schema["ids"].dataType.elementType
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("begin", T.LongType()), T.StructField("at", T.LongType()),
        T.StructField("whole", T.BooleanType()), T.StructField("id", id_type), T.StructField("data", T.BinaryType())])
    types = [to_arrow_type(f.dataType) for f in schema.fields]

    def pieces(batches):
        for batch in batches:
            for b in batch.to_pylist():
                ids, first = from_planes(b["planes"], b["n_ids"]), b["first"]
                carried = b["since"] < first
                starts = [0] * carried + b["starts"]
                n = len(starts)
                bounds = [*starts, b["n_ids"]]
                rows = [[b["part"]] * n, [b["since"]] * carried + [first + s for s in b["starts"]],
                        [first + s for s in starts],
                        [not (carried and k == 0) and not (b["more"] and k == n - 1) for k in range(n)],
                        [None] * carried + b["ids"], [ids[i:j].tobytes() for i, j in zip(bounds, bounds[1:])]]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows, types)], names=schema.names)

    found = blocks.mapInArrow(pieces, schema)
    sorted_pieces = F.array_sort(F.collect_list(F.struct("at", "data", "id")))
    joined = found.where("not whole").groupBy("part", "begin").agg(sorted_pieces.alias("pieces")).select(
        "part", "begin", F.col("pieces")[0]["id"].alias("id"),
        F.aggregate("pieces", F.lit(b""), lambda all_, p: F.concat(all_, p["data"])).alias("data"))
    documents = found.where("whole").select("part", "begin", "id", "data").unionByName(joined)
    return documents.join(parts.select("part", F.col("start").alias("of_part")), "part").select(
        F.col("id").alias(id_column), (F.col("of_part") + F.col("begin")).alias("start"),
        (F.octet_length("data") / ID_BYTES).cast("long").alias("n_tokens"), F.col("data").alias("token_ids"))


def read_span(spark: SparkSession, path: str, start: int, n_ids: int) -> np.ndarray:
    """The ids from place ``start`` on, ``n_ids`` of them or as many as there are; reads only the blocks that hold them."""
    blocks, parts = _tables(spark, path)
    end = start + n_ids
    held = parts.where((F.col("start") < end) & (F.col("start") + F.col("n_ids") > start)).collect()
    found = []
    for p in sorted(held, key=lambda p: p.start):
        rows = blocks.where((F.col("part") == p.part) & (F.col("first") < end - p.start)
                            & (F.col("first") + F.col("n_ids") > start - p.start)).select("first", "n_ids", "planes").collect()
        for b in sorted(rows, key=lambda b: b.first):
            at = p.start + b["first"]
            found.append(from_planes(b.planes, b.n_ids)[max(0, start - at):max(0, end - at)])
    return np.concatenate(found) if found else np.zeros(0, np.uint32)
