"""Removal of benchmark passages from training text.

The benchmark items go into one generalised suffix automaton over normalised
words.  Each document streams through it: at every word the automaton holds the
longest run of words ending there that also occurs in some item, so every
occurrence of an item window is found in one pass whatever the number of items.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.llm.batches import append_columns, set_apart, utf8_values
from formcast.session import materialize

# Words are runs of ASCII letters and digits and of all non-ASCII characters;
# every other byte separates words, and A-Z become a-z.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256))
_WORD = re.compile(rb"[^ ]+")


def split_words(text: bytes | None) -> list[bytes]:
    """The normalised words of a UTF-8 text; none for null."""
    return [] if text is None else text.translate(_WORD_BYTES).split()


class ItemAutomaton:
    """Generalised suffix automaton of word sequences that knows which item owns which window."""

    def __init__(self, items: list[tuple[str, bytes | None]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = [(str(i), w) for i, t in items if i is not None and (w := split_words(t))]
        for _, words in sequences:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.owners: dict[int, set[str]] = {}
        self.short: dict[int, dict[int, set[str]]] = {}
        for item, words in sequences:
            state = 0
            for i, word in enumerate(words, 1):
                state = self.next[state][word]
                if i >= window:
                    self.owners.setdefault(self._at_window(state), set()).add(item)
            if len(words) < window:
                self.short.setdefault(state, {}).setdefault(len(words), set()).add(item)
        sizes = [min(len(words), window) for _, words in sequences]
        self.candidates = re.compile(b"\x01{%d,}" % min(sizes)) if sizes else None
        self.has_short = [False] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.has_short[state] = state in self.short or self.has_short[self.link[state]]

    def _add(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state of the strings that end at ``state`` followed by ``word``, cut off ``target`` if need be."""
        if self.length[state] + 1 == self.length[target]:
            return target
        clone = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new = self._add(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.next[last][word])
        return new

    def _at_window(self, state: int) -> int:
        """The state of the last ``window`` words of a match that ends in ``state``."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def find(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Merged [first, last] word positions covered by item windows, and the items they belong to."""
        spans: list[list[int]] = []
        found: set[str] = set()
        if self.candidates is None:
            return spans, found
        following, link, length, window = self.next, self.link, self.length, self.window

        def cover(first: int, last: int) -> None:
            while spans and spans[-1][0] >= first:
                spans.pop()
            if spans and first <= spans[-1][1] + 1:
                spans[-1][1] = last
            else:
                spans.append([first, last])

        # Only runs of words that all occur in items can hold a window.
        known = bytes(map(following[0].__contains__, words))
        for run in self.candidates.finditer(known):
            state = matched = 0
            for i in range(run.start(), run.end()):
                word = words[i]
                while word not in following[state]:
                    state = link[state]
                    matched = length[state]
                state = following[state][word]
                matched += 1
                if matched >= window:
                    found |= self.owners[self._at_window(state)]
                    cover(i - matched + 1, i)
                if self.has_short[state]:
                    longest, s = 0, state
                    while s > 0:
                        for n, items in self.short.get(s, {}).items():
                            if n <= matched:
                                found |= items
                                longest = max(longest, n)
                        s = link[s]
                    if longest:
                        cover(i - longest + 1, i)
        return spans, found


def _merged(a: list[list[int]], b: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for first, last in sorted([*a, *b]):
        if out and first <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return out


def item_blocks(items: DataFrame, id_column: str, text_column: str, max_bytes: int) -> list[DataFrame]:
    """``items`` split by a hash of the id into blocks of about ``max_bytes`` of text."""
    total = items.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    n = -(-total // max_bytes) or 1
    block = F.pmod(F.xxhash64(F.col(id_column).cast("string")), F.lit(n))
    return [items.where(block == k) for k in range(n)]


def find_item_windows(docs: DataFrame, items: DataFrame, window: int = 10, text_column: str = "text",
                      item_id: str = "item_id", item_text: str = "text", keep: list[str] | None = None,
                      max_block_bytes: int = 4_000_000) -> DataFrame:
    """``docs`` with the passages that also occur in benchmark items.

    A window is ``window`` consecutive words of an item; an item of fewer words,
    but not none, is one window.  New columns: ``n_words``; ``n_hit``, the words
    inside any occurrence of a window; ``hit_items``, the ids (as text, sorted)
    of the items with occurring windows; ``hit_spans``, the covered passages as
    first and last word positions; ``hit_chars``, the same as character offset
    and length.  Null or empty texts have no words and no hits; items that are
    null, empty or without an id take no part; repeated rows each get their own
    result.  Only one automaton of at most ``max_block_bytes`` of item text is
    broadcast at a time: a larger benchmark is searched in several passes.
    """
    found = docs
    blocks = item_blocks(items, item_id, item_text, max_block_bytes)
    for number, block in enumerate(blocks):
        rows = block.select(item_id, F.col(item_text).cast("binary")).collect()
        shared = docs.sparkSession.sparkContext.broadcast(
            ItemAutomaton([(r[0], None if r[1] is None else bytes(r[1])) for r in rows], window))
        source = materialize(found) if number else docs

        def start(shared=shared, again=number > 0):
            automaton = shared.value

            def compute(batch):
                texts = utf8_values(batch, text_column)
                before = (zip(batch.column("hit_spans").to_pylist(), batch.column("hit_items").to_pylist())
                          if again else ((None, None) for _ in texts))
                out: list[list] = [[], [], [], [], []]
                for text, (old_spans, old_items) in zip(texts, before):
                    words = split_words(text)
                    spans, owners = automaton.find(words)
                    if old_spans:
                        spans = _merged(old_spans, spans)
                    chars = []
                    if spans:
                        at = [m.span() for m in _WORD.finditer(text.translate(_WORD_BYTES))]
                        for first, last in spans:
                            begin = len(text[:at[first][0]].decode())
                            chars.append([begin, len(text[at[first][0]:at[last][1]].decode())])
                    for column, value in zip(out, (len(words), sum(b - a + 1 for a, b in spans),
                                                   sorted(owners | set(old_items or ())), spans, chars)):
                        column.append(value)
                return out

            return compute

        fields = ("n_words long, n_hit long, hit_items array<string>, hit_spans array<array<long>>, "
                  "hit_chars array<array<long>>")
        found = append_columns(source, fields, start, keep if number == len(blocks) - 1 else docs.columns)
    return found


def _without(text: Column, spans: Column) -> Column:
    """``text`` without the [offset, length] passages of ``spans``, which are in order and apart."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))
    cut = F.aggregate(
        spans, start,
        lambda acc, s: F.struct(
            F.concat(acc["done"], F.substring(text, (acc["at"] + 1).cast("int"), (s[0] - acc["at"]).cast("int")))
            .alias("done"), (s[0] + s[1]).alias("at")))
    return F.concat(cut["done"], F.substring(text, (cut["at"] + 1).cast("int"), F.length(text)))


def decontaminate(docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5,
                  text_column: str = "text", **options) -> DataFrame:
    """``docs`` without benchmark passages.

    Passages covered by item windows are cut out of the text.  A document whose
    words are covered to more than ``max_coverage`` goes as a whole.  Documents
    without such passages, null and empty ones among them, stay as they are, and so do all
    other columns, whatever their names.
    """
    own = set_apart(docs, text_column)
    found = find_item_windows(own, items, window, text_column, **options)
    text = F.when(F.col("n_hit") > 0, _without(F.col(text_column), F.col("hit_chars"))).otherwise(F.col(text_column))
    return (found.where(F.col("n_hit") <= F.lit(max_coverage) * F.col("n_words"))
            .withColumn(text_column, text).select(*own.columns).toDF(*docs.columns))
