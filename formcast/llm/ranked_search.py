"""Ranked search of whole texts by words, exact, with bounds that spare most documents the scoring.

A document is a vector with one whole-number weight for each of its words that any query has, and a
score is the inner product with the query's word counts.  Documents are indexed in shards.  There,
the list of documents that hold a word is dealt into blocks of similar documents, and each block
keeps the largest weight that any of its documents has for each word.  The inner product of a query
with these maxima bounds the scores in the block from above, so a block is skipped only when none of
its documents can be among the best.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formcast.llm.batches import append_columns, utf8_values
from formcast.session import storage_dir

#: Letters, digits and all bytes of non-ASCII characters stay, A-Z in lower case; the rest separates words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Documents searched together, and documents in a block of a word's list.
SHARD, BLOCK = 16_384, 64
#: One document in so many is searched first, for a score that each query's best ones must reach.
FIRST_LOOK = 64
SKETCH = 16


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a whole text."""
    return text.translate(_WORD_BYTES).split() if text else []


def word_weight(n_documents: int, n_holding: int) -> int:
    """What a word counts for: the rarer, the more."""
    return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n_holding + 1)))


def saturated(counts: np.ndarray, lengths: np.ndarray, n_documents: int, n_words: int) -> np.ndarray:
    """How much a word said ``counts`` times weighs in documents of these lengths, in whole numbers."""
    if 25 * int(lengths.max(initial=0)) * n_documents >= 2**63:
        lengths = lengths.astype(object)
    m = (75 + 25 * lengths * n_documents // max(1, n_words)).astype(np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 12 * m)


@dataclass
class Queries:
    """Word counts of queries: the words of query q are ``words[bounds[q]:bounds[q + 1]]``, as positions in the vocabulary."""

    bounds: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    n_vocabulary: int

    @classmethod
    def of(cls, texts: list[str | None]) -> tuple[Queries, dict[bytes, int]]:
        vocabulary: dict[bytes, int] = {}
        bounds, words, counts = [0], [], []
        for text in texts:
            found = Counter(words_of(text and text.encode("utf-8", "replace")))
            words += [vocabulary.setdefault(w, len(vocabulary)) for w in found]
            counts += found.values()
            bounds.append(len(words))
        return cls(np.array(bounds), np.array(words, np.int64), np.array(counts, np.int64), len(vocabulary)), vocabulary

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, q: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.bounds[q], self.bounds[q + 1])
        return self.words[part], self.counts[part]


class Shard:
    """Documents as rows of (word, weight), and the list of documents that hold each word."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray, words: np.ndarray, weights: np.ndarray, n_vocabulary: int):
        self.ids, self.bounds, self.words, self.weights = ids, bounds, words, weights
        rows = np.repeat(np.arange(len(ids)), np.diff(bounds))
        order = np.argsort(words, kind="stable")
        self.holding = rows[order]
        self.list_bounds = np.searchsorted(words[order], np.arange(n_vocabulary + 1))
        self.largest = np.zeros(n_vocabulary, np.int64)
        np.maximum.at(self.largest, words, weights)
        # A few random directions tell which documents are alike.
        directions = np.random.default_rng(0).standard_normal((n_vocabulary, SKETCH)).astype(np.float32)
        self.sketch = np.zeros((len(ids), SKETCH), np.float32)
        for k in range(SKETCH):
            self.sketch[:, k] = np.bincount(rows, directions[words, k] * weights, len(ids))
        self.sketch /= np.maximum(np.linalg.norm(self.sketch, axis=1, keepdims=True), 1e-9)

    def entries(self, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the documents' (word, weight) pairs, and which of the documents each belongs to."""
        sizes = self.bounds[documents + 1] - self.bounds[documents]
        of = np.repeat(np.arange(len(documents)), sizes)
        return np.arange(len(of)) + np.repeat(self.bounds[documents] - np.r_[0, np.cumsum(sizes)[:-1]], sizes), of

    def blocks(self, word: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that hold a word, similar ones together, and the block number of each."""
        documents = self.holding[self.list_bounds[word]:self.list_bounds[word + 1]]
        if len(documents) <= BLOCK:
            return documents, np.zeros(len(documents), np.int64)
        sketch = self.sketch[documents]
        cluster = (sketch @ sketch[::BLOCK].T).argmax(1)
        order = np.argsort(cluster, kind="stable")
        cluster = cluster[order]
        place = np.arange(len(cluster)) - np.searchsorted(cluster, cluster)
        new = np.r_[False, (cluster[1:] != cluster[:-1]) | (place[1:] % BLOCK == 0)]
        return documents[order], np.cumsum(new)

    def maxima(self, documents: np.ndarray, block: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The largest weight of each of ``words`` (sorted) in each block."""
        at, of = self.entries(documents)
        column = np.searchsorted(words, self.words[at]).clip(max=len(words) - 1)
        asked = words[column] == self.words[at]
        out = np.zeros((block[-1] + 1, len(words)), np.int64)
        np.maximum.at(out, (block[of[asked]], column[asked]), self.weights[at[asked]])
        return out

    def scores(self, documents: np.ndarray, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Exact scores of these documents for one query."""
        of_query = np.zeros(len(self.largest), np.int64)
        of_query[words] = counts
        at, of = self.entries(documents)
        total = np.zeros(len(documents), np.int64)
        np.add.at(total, of, of_query[self.words[at]] * self.weights[at])
        return total

    def visits(self, queries: Queries, least: np.ndarray) -> dict[int, list[int]]:
        """The word lists to visit, each with the queries that need it.

        Words are left out, weakest first, as long as all those left out together stay below the
        score that a query's best documents must reach.
        """
        out: dict[int, list[int]] = {}
        for q in range(len(queries)):
            words, counts = queries[q]
            most = counts * self.largest[words]
            order = np.argsort(most, kind="stable")
            for word in words[order[np.cumsum(most[order]) >= max(1, least[q])]]:
                out.setdefault(int(word), []).append(q)
        return out

    def best(self, queries: Queries, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, document id, score) of each query's best ``k`` documents here that score ``least`` or more."""
        candidates: list[list[np.ndarray]] = [[] for _ in range(len(queries))]
        for word, asking in self.visits(queries, least).items():
            documents, block = self.blocks(word)
            if not len(documents):
                continue
            words = np.unique(np.concatenate([queries[q][0] for q in asking]))
            maxima = self.maxima(documents, block, words)
            for q in asking:
                own, counts = queries[q]
                alive = maxima[:, np.searchsorted(words, own)] @ counts >= max(1, least[q])
                candidates[q].append(documents[alive[block]])
        found = []
        for q, parts in enumerate(candidates):
            if not parts or not len(documents := np.unique(np.concatenate(parts))):
                continue
            score = self.scores(documents, *queries[q])
            good = score >= max(1, least[q])
            ids, score = self.ids[documents[good]], score[good]
            order = np.lexsort((ids, -score))[:k]
            found.append((np.full(len(order), q), ids[order], score[order]))
        return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 3


def _search(vectors: DataFrame, queries: Queries, weights: np.ndarray, n_documents: int, n_words: int,
            least: np.ndarray, k: int) -> DataFrame:
    """Every shard's best documents of each query: q, id, score."""
    shared = vectors.sparkSession.sparkContext.broadcast((queries, weights, least))

    def search(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        queries, weights, least = shared.value
        table = pa.Table.from_batches(batches).combine_chunks()
        column = lambda name: table.column(name).combine_chunks()
        words, counts = (column(c).flatten().to_numpy().astype(np.int64) for c in ("words", "counts"))
        sizes = np.array(column("words").value_lengths(), np.int64)
        lengths = np.repeat(column("n_words").to_numpy(), sizes)
        weighed = weights[words] * saturated(counts, lengths, n_documents, n_words)
        shard = Shard(column("id").to_numpy(), np.r_[0, np.cumsum(sizes)], words, weighed, len(weights))
        q, ids, score = shard.best(queries, least, k)
        return pa.RecordBatch.from_arrays([pa.array(q, pa.int32()), pa.array(ids), pa.array(score)], ["q", "id", "score"])

    def run(batches):
        waiting, n = [], 0
        for batch in batches:
            for begin in range(0, batch.num_rows, SHARD):
                waiting.append(batch.slice(begin, SHARD))
                n += waiting[-1].num_rows
                if n >= SHARD:
                    yield search(waiting)
                    waiting, n = [], 0
        if n:
            yield search(waiting)

    ranked = F.row_number().over(Window.partitionBy("q").orderBy(F.desc("score"), "id"))
    return vectors.mapInArrow(run, "q int, id long, score long").withColumn("rank", ranked).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """The best documents for each of a block of queries: q (place in ``texts``), id, score and rank."""
    spark = docs.sparkSession
    queries, vocabulary = Queries.of(texts)
    shared = spark.sparkContext.broadcast(vocabulary)

    def start():
        vocabulary = shared.value

        def compute(batch):
            n_words, words, counts = [], [], []
            for text in utf8_values(batch, "text"):
                said = words_of(text)
                times = Counter(said)
                held = [w for w in times if w in vocabulary]
                n_words.append(len(said))
                words.append([vocabulary[w] for w in held])
                counts.append([times[w] for w in held])
            return [n_words, words, counts]
        return compute

    path = f"{storage_dir(spark, 'corpus', uuid.uuid4().hex)}/vectors"
    append_columns(docs, "n_words long, words array<int>, counts array<int>", start, ["id"]).write.parquet(path)
    vectors = spark.read.parquet(path)
    n_documents, n_words = vectors.agg(F.count_if(F.col("n_words") > 0), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    # One row for each word of the queries.
    holding = dict(vectors.select(F.explode("words").alias("word")).groupBy("word").count().collect())
    weights = np.array([word_weight(n_documents, holding.get(w, 0)) for w in range(len(vocabulary))], np.int64)
    vectors = vectors.where((F.size("words") > 0) & F.col("id").isNotNull())
    least = np.zeros(len(queries), np.int64)
    first = _search(vectors.where(F.pmod(F.xxhash64("id"), F.lit(FIRST_LOOK)) == 0), queries, weights, n_documents,
                    n_words, least, k)
    for row in first.where(F.col("rank") == k).select("q", "score").collect():
        least[row.q] = row.score
    return _search(vectors, queries, weights, n_documents, n_words, least, k)


def search_texts(docs: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "doc_id", text_column: str = "text",
                 query_id: str = "item_id", query_text: str = "text", query_block: int = 4096) -> DataFrame:
    """The ``k`` documents that score highest for each query: the query's id, ``rank`` from 1, the document's id and ``score``.

    A word said often counts for more, with falling returns, in long documents for less, and rare
    words count for more than common ones; a query's repeated words count again.  Only scores above 0
    are returned, equal ones by ascending document id.  Null and empty texts hold no words.  Every row
    of either table stands for itself, whatever its id.  Documents without an id count in the
    statistics but are never returned.  Other columns play no part.

    About ``query_block`` queries at a time are sent to all tasks; each such block reads all documents once.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    asked = queries.select(F.col(query_id).alias("query"), F.col(query_text).alias("text"))
    n_blocks = max(1, -(-asked.count() // query_block))
    found = None
    for block in range(n_blocks):
        rows = asked.where(F.pmod(F.xxhash64("query", "text"), F.lit(n_blocks)) == block).collect()
        names = spark.createDataFrame([(i, r["query"]) for i, r in enumerate(rows)],
                                      f"q int, query {asked.schema['query'].dataType.simpleString()}")
        part = _search_block(docs, [r["text"] for r in rows], k).join(F.broadcast(names), "q").select(
            F.col("query").alias(query_id), "rank", F.col("id").alias(id_column), "score")
        found = part if found is None else found.unionByName(part)
    return found
