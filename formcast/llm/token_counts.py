"""Token counts of texts under a subword model with scored pieces.

No piece of the model holds a space after another character, so a text falls
into independent pre-tokens: a run of spaces and the word after it.  The
distinct pre-tokens of many documents are held as one ragged numpy array, and in
each round every pre-token applies its own best merge at the same time, until
none can merge any more.  The surviving symbols are the tokens.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from formcast.llm.batches import append_columns

SPACE = "▁"  # how pieces write a space
NO_MERGE = np.int32(2**31 - 1)
SLICE_CHARS = 2_000_000
MAX_CACHED = 400_000
_PRETOKEN = re.compile(" *[^ ]+| +")


class PieceMerges:
    """The merges of a subword model as arrays that a task can search."""

    def __init__(self, pieces: dict[str, float]):
        """``pieces``: the mergeable pieces and their scores; the highest score merges first."""
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("a piece holds a space after another character; words cannot be counted apart")
        symbols = [*dict.fromkeys([*pieces, *(c for p in pieces for c in p)])]
        number = {s: i for i, s in enumerate(symbols)}
        size = len(symbols)
        # Four more symbols stand for unknown characters of one to four bytes.
        self.weight = np.array([1 if s in pieces else len(s.encode()) for s in symbols] + [1, 2, 3, 4], np.int64)
        self.of_char = np.full(0x110000, size + 3, np.int32)
        for k, end in enumerate((0x10000, 0x800, 0x80)):
            self.of_char[:end] = size + 2 - k
        for s, i in number.items():
            if len(s) == 1:
                self.of_char[ord(s)] = i
        self.of_char[ord(" ")] = self.of_char[ord(SPACE)]
        self.size = size + 4
        rank = {score: r for r, score in enumerate(sorted(set(pieces.values()), reverse=True))}
        merges = sorted((number[p[:k]] * self.size + number[p[k:]], rank[score], number[p])
                        for p, score in pieces.items() for k in range(1, len(p))
                        if p[:k] in number and p[k:] in number)
        self.keys, self.ranks, self.made = (np.array([m[k] for m in merges], t)
                                            for k, t in enumerate((np.int64, np.int32, np.int32)))
        # A merge may be applied all over a word at once unless its result could at once merge on.
        best = np.full(self.size, NO_MERGE)
        for part in (self.keys // self.size, self.keys % self.size):
            np.minimum.at(best, part, self.ranks)
        self.at_once = np.ones(len(rank) + 1, bool)
        self.at_once[self.ranks[best[self.made] <= self.ranks]] = False

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of the merge of each pair; NO_MERGE where there is none."""
        if not len(self.keys):
            return np.full(len(left), NO_MERGE), np.zeros(len(left), np.int32)
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_MERGE), self.made[at]

    def count(self, pretokens: list[str]) -> np.ndarray:
        """The number of tokens of each non-empty pre-token."""
        counts = np.zeros(len(pretokens), np.int64)
        if not pretokens:
            return counts
        sizes = np.fromiter(map(len, pretokens), np.int64, len(pretokens))
        symbol = self.of_char[np.frombuffer("".join(pretokens).encode("utf-32-le", "surrogatepass"), np.uint32)]
        word = np.repeat(np.arange(len(pretokens), dtype=np.int32), sizes)
        rank, made = np.full(len(symbol), NO_MERGE), np.zeros(len(symbol), np.int32)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner], made[inner] = self._pairs(symbol[inner], symbol[inner + 1])
        while len(word):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lengths = np.diff(np.r_[starts, len(word)])
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == NO_MERGE
            if done.any():
                counts[word[starts[done]]] = np.add.reduceat(self.weight[symbol], starts)[done]
                stay = np.repeat(~done, lengths)
                symbol, word, rank, made = symbol[stay], word[stay], rank[stay], made[stay]
                lowest, lengths = lowest[~done], lengths[~done]
                if not len(word):
                    break
            at = np.flatnonzero(rank == np.repeat(lowest, lengths))
            first = np.r_[True, word[at[1:]] != word[at[:-1]]]
            at = at[first | self.at_once[rank[at]]]
            # Of overlapping pairs (aaa), every second one merges, from the left.
            run = np.maximum.accumulate(np.where(np.r_[True, at[1:] != at[:-1] + 1], at, 0))
            at = at[(at - run) % 2 == 0]
            symbol[at] = made[at]
            stay = np.ones(len(word), bool)
            stay[at + 1] = False
            at = (np.cumsum(stay) - 1)[at]
            symbol, word, rank, made = symbol[stay], word[stay], rank[stay], made[stay]
            touched = np.zeros(len(word) + 1, bool)
            touched[at] = touched[at - 1] = True
            changed = np.flatnonzero(touched[:-1])
            inside = changed[changed + 1 < len(word)]
            inside = inside[word[inside] == word[inside + 1]]
            rank[changed] = NO_MERGE
            rank[inside], made[inside] = self._pairs(symbol[inside], symbol[inside + 1])
        return counts


def read_piece_merges(model_path: str) -> PieceMerges:
    """The merges of a sentencepiece BPE model file with byte fallback and no text normalisation."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    return PieceMerges({model.id_to_piece(i): model.get_score(i) for i in range(len(model))
                        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))})


def slices(texts: list[str | None], size: int = SLICE_CHARS):
    """Consecutive runs of texts of about ``size`` characters; null becomes empty, a longer text stands alone."""
    part, chars = [], 0
    for text in texts:
        part.append(text or "")
        chars += len(part[-1])
        if chars >= size:
            yield part
            part, chars = [], 0
    if part:
        yield part


def count_tokens(docs: DataFrame, merges: PieceMerges, text_column: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``n_bytes`` of the whole text.

    Null and empty texts count 0; repeated rows each get their count; special
    strings inside a text are ordinary characters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(merges)

    def start():
        table, known = shared.value, {}

        def compute(batch):
            counts, sizes = [], []
            for part in slices(batch.column(text_column).to_pylist()):
                split = [_PRETOKEN.findall(" " + t.replace(SPACE, " ")) if t else [] for t in part]
                if len(known) > MAX_CACHED:
                    known.clear()
                new = [*{w for words in split for w in words if w not in known}]
                known.update(zip(new, table.count(new).tolist()))
                counts += [sum(map(known.__getitem__, words)) for words in split]
                sizes += [len(t.encode()) for t in part]
            return pa.array(counts, pa.int64()), pa.array(sizes, pa.int64())

        return compute

    return append_columns(docs, "n_tokens long, n_bytes long", start, keep)
