"""Text quality by voting among labelled neighbours.

A text is described by what it says and by how its characters run together: counts
of three consecutive characters in any script, hashed, of three consecutive character
kinds (small, capital, digit, mark, ...), of words said again at once and of lines
said again.  A latent semantic analysis of labelled
texts turns these counts into short vectors.  Every document is compared with all
labelled vectors, and its nearest neighbours vote with their similarity.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.batches import append_columns, utf8_values

# Kinds of bytes; all others, the bytes of non-ASCII characters, are kind 0.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",",
         "\"'()-:;/", "!?", "|", "#$%&*+<=>@[\\]^_`{}~")
N_KINDS = len(KINDS) + 1
N_SURFACE = N_KINDS**3 + 2
#: Hashed runs of three characters.
HASH_BITS = 12
N_TERMS = N_SURFACE + (1 << HASH_BITS)
#: How characters run together, and what they say.
SORTS = (slice(0, N_SURFACE), slice(N_SURFACE, N_TERMS))
_KIND = np.zeros(256, np.int32)
for _k, _chars in enumerate(KINDS, 1):
    _KIND[np.frombuffer(_chars.encode(), np.uint8)] = _k


def term_counts(text: bytes | None) -> np.ndarray:
    """The counts of all terms in a whole text; zeros for null and empty texts."""
    if not text:
        return np.zeros(N_TERMS, np.float32)
    kinds = _KIND[np.frombuffer(b"\n" + text + b"\n", np.uint8)]
    surface = np.bincount((kinds[:-2] * N_KINDS + kinds[1:-1]) * N_KINDS + kinds[2:], minlength=N_SURFACE).astype(np.float32)
    words = text.split()
    lines = text.split(b"\n")
    # A word or line said again weighs as much as the characters of an average word or line.
    surface[-2] = sum(map(eq, words, words[1:])) * len(text) / max(1, len(words))
    surface[-1] = (len(lines) - len(set(lines))) * len(text) / len(lines)
    return np.concatenate([surface, _character_runs(text)])


def _character_runs(text: bytes) -> np.ndarray:
    """Counts of the hashed runs of three characters, whatever their case."""
    chars = np.frombuffer(f" {text.decode(errors='replace').lower()} ".encode("utf-32-le", "replace"), np.uint32)
    runs = (chars[:-2] * np.uint32(0x9E3779B1) ^ chars[1:-1]) * np.uint32(0x85EBCA6B) ^ chars[2:]
    return np.bincount(runs * np.uint32(0xC2B2AE35) >> np.uint32(32 - HASH_BITS), minlength=1 << HASH_BITS).astype(np.float32)


class NeighbourVote:
    """Labelled texts as latent semantic vectors, and the vote of the nearest ones.

    The nearest texts in each sort of terms vote apart.  A sort counts by how well
    it tells the label of each labelled text from the other ones.
    """

    def __init__(self, texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, dimensions: int = 32,
                 neighbours: int = 7, seed: int = 0):
        """``texts`` holds each labelled text's terms, rising, and their counts."""
        self.labels = labels.astype(np.float32)
        self.neighbours = min(neighbours, len(labels))
        self.prior = float(self.labels.mean()) if len(labels) else 0.5
        holding = np.zeros(N_TERMS, np.int64)
        for terms, _ in texts:
            holding[terms] += 1
        self.weight = np.log((1 + len(labels)) / (1 + holding)).astype(np.float32) + 1
        self.bases, self.vectors, self.trust = [], [], []
        # One sort of terms at a time is spread out into a matrix.
        for sort in SORTS:
            counts = np.zeros((len(texts), sort.stop - sort.start), np.float32)
            for row, (terms, values) in zip(counts, texts):
                own = slice(*np.searchsorted(terms, (sort.start, sort.stop)))
                row[terms[own] - sort.start] = values[own]
            terms = self._weigh(counts, sort)
            # Truncated singular value decomposition by subspace iteration.
            basis = np.random.default_rng(seed).standard_normal((terms.shape[1], dimensions)).astype(np.float32)
            for _ in range(8 if len(labels) else 0):
                basis = np.linalg.qr(terms.T @ (terms @ basis))[0]
            self.bases.append(basis)
            self.vectors.append(self._latent(terms, basis))
            self.trust.append(self._trust(self.vectors[-1]))
            del counts, terms

    def _weigh(self, counts: np.ndarray, sort: slice) -> np.ndarray:
        """Square roots of the shares of each term among those of its sort, weighted by its rarity, in place of the counts."""
        counts /= np.maximum(counts.sum(1, keepdims=True), 1)
        np.sqrt(counts, out=counts)
        counts *= self.weight[sort]
        return counts

    def _latent(self, terms: np.ndarray, basis: np.ndarray) -> np.ndarray:
        latent = terms @ basis
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def _vote(self, close: np.ndarray) -> np.ndarray:
        nearest = np.argpartition(-close, self.neighbours - 1, axis=1)[:, :self.neighbours]
        votes = np.maximum(np.take_along_axis(close, nearest, 1), 0) ** 8
        total = votes.sum(1)
        with np.errstate(invalid="ignore", divide="ignore"):
            share = (votes * self.labels[nearest]).sum(1) / total
        return np.where(total > 0, np.clip(share, 0, 1), self.prior)

    def _trust(self, vectors: np.ndarray) -> float:
        """What the votes for all labelled texts but the voters' own add to the precision of the mean label."""
        if not len(vectors):
            return 1.0
        votes = []
        for i in range(0, len(vectors), 512):
            close = vectors[i:i + 512] @ vectors.T
            np.fill_diagonal(close[:, i:], 0)
            votes.append(self._vote(close))
        error = float(np.mean((np.concatenate(votes) - self.labels) ** 2)) + 1e-4
        return max(1 / error - 1 / (self.prior * (1 - self.prior) + 1e-4), 1e-3)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The share of label 1 in the neighbours' votes; a text without characters gets the share in all labels."""
        if not self.neighbours:
            return np.full(len(counts), self.prior)
        votes = [self._vote(self._latent(self._weigh(counts[:, sort].copy(), sort), basis) @ vectors.T)
                 for sort, basis, vectors in zip(SORTS, self.bases, self.vectors)]
        return np.where(counts.sum(1) > 0, np.average(votes, axis=0, weights=self.trust), self.prior).astype(np.float64)


def fit_quality(docs: DataFrame, labels: DataFrame, label_column: str = "quality", id_column: str = "doc_id",
                text_column: str = "text", max_labelled: int = 4096) -> NeighbourVote:
    """Learn from at most ``max_labelled`` labelled documents, picked by a hash of their ids.

    Rows without a label or id are left out.  Of documents with one id, one text counts,
    always the same.  Without any labelled document every text later scores 0.5.
    """
    picked = (labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
              .select(F.col(id_column).alias("id"), F.col(label_column).alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(max_labelled))
    texts = (docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
             .join(F.broadcast(picked.select("id").distinct()), "id")
             .groupBy("id").agg(F.min_by("text", F.struct(F.xxhash64("text"), "text")).alias("text")))

    def start():
        def compute(batch):
            counts = [term_counts(t) for t in utf8_values(batch, "text")]
            held = [np.flatnonzero(c).astype(np.int32) for c in counts]
            return [[h.tobytes() for h in held], [c[h].tobytes() for c, h in zip(counts, held)]]
        return compute

    rows = append_columns(texts.join(F.broadcast(picked), "id"), "terms binary, counts binary", start, ["id", "label"]).collect()
    rows.sort(key=lambda r: (r["id"], r["label"]))
    return NeighbourVote([(np.frombuffer(r["terms"], np.int32), np.frombuffer(r["counts"], np.float32)) for r in rows],
                         np.array([r["label"] for r in rows], np.float32))


def score_quality(docs: DataFrame, model: NeighbourVote, text_column: str = "text",
                  keep: list[str] | None = None, block: int = 512) -> DataFrame:
    """``docs`` with ``quality_score``, 0 to 1, of every whole text.

    Null and empty texts get the share of label 1 in all labels; repeated rows
    score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value

        def compute(batch):
            texts = utf8_values(batch, text_column)
            return [pa.array(np.concatenate([model.score(np.stack([term_counts(t) for t in texts[i:i + block]]))
                                             for i in range(0, len(texts), block)]))]

        return compute

    return append_columns(docs, "quality_score double", start, keep)
