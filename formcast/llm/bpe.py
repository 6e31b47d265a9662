"""Byte-pair encoding of texts with word ends, and decoding.

The distinct words of many documents are merged together: an index maps each
symbol pair to all its positions, the active merge ranks are applied in
ascending order, and every merge updates the index entries around it.
"""

from __future__ import annotations

import heapq
import json
import re
import sys
import unicodedata
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from formcast.llm.batches import append_columns
from formcast.llm.token_counts import slices

#: Words whose ids and decoded text a process keeps, about 50 MB.
MAX_CACHED = 150_000
# Characters with the Unicode property White_Space, as the inside of a character class.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def character_class(category: str, last: int) -> str:
    """The characters of a Unicode main category up to code ``last``, as the inside of a character class."""
    ranges: list[list[int]] = []
    for code in range(last + 1):
        if unicodedata.category(chr(code))[0] == category:
            if ranges and ranges[-1][1] == code - 1:
                ranges[-1][1] = code
            else:
                ranges.append([code, code])
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in ranges)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordCoder:
    """Encoder and decoder of a BPE vocabulary whose words end in a marked symbol."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        # Texts within the first 65,536 characters take a pattern that is several times faster.
        self.basic, self.full = (re.compile(
            pattern.replace(r"\s", WHITE_SPACE).replace(r"\p{L}", character_class("L", last))
            .replace(r"\p{N}", character_class("N", last))) for last in (0xFFFF, sys.maxunicode))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        vocab = model["vocab"]
        self.tokens = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        end = model["end_of_word_suffix"] or ""
        letters = byte_characters()
        self.inner = [vocab[c] for c in letters]
        self.final = [vocab[c + end] for c in letters]
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(model["merges"])}
        # Ids (as int32 bytes) and decoded text of the words met so far by this process.
        self.known: dict[str, tuple[bytes, str]] = {}

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """The token ids of each non-empty word, merged over all words together."""
        symbol: list[int] = []
        starts: list[int] = []
        for word in words:
            data = word.encode()
            starts.append(len(symbol))
            symbol += [self.inner[b] for b in data[:-1]]
            symbol.append(self.final[data[-1]])
        size = len(symbol)
        starts.append(size)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        for s in starts[:-1]:
            before[s] = -1
            if s:
                after[s - 1] = -1
        if size:
            after[-1] = -1
        merges = self.merges
        places: dict[tuple[int, int], list[int]] = {}
        for i, pair in enumerate(zip(symbol, symbol[1:])):
            if after[i] >= 0 and pair in merges:
                places.setdefault(pair, []).append(i)
        active = [(merges[pair][0], pair) for pair in places]
        heapq.heapify(active)
        while active:
            rank, pair = heapq.heappop(active)
            positions = places.pop(pair, None)
            if positions is None:
                continue
            left, right = pair
            made = merges[pair][1]
            positions.sort()
            waiting_until = -1
            for i in positions:
                j = after[i]
                if symbol[i] != left or j < 0 or symbol[j] != right:
                    continue
                if i < waiting_until:
                    # A better merge has turned up in this word: it comes first.
                    if pair not in places:
                        places[pair] = []
                        heapq.heappush(active, (rank, pair))
                    places[pair].append(i)
                    continue
                k, h = after[j], before[i]
                symbol[i], symbol[j], after[i] = made, -1, k
                if k >= 0:
                    before[k] = i
                for at, new in ((h, (symbol[h], made) if h >= 0 else None), (i, (made, symbol[k]) if k >= 0 else None)):
                    if new in merges:
                        if new not in places:
                            places[new] = []
                            heapq.heappush(active, (merges[new][0], new))
                        places[new].append(at)
                        if merges[new][0] < rank:
                            waiting_until = starts[bisect_right(starts, i)]
        ids = np.array(symbol, np.int32)
        left = np.r_[0, np.cumsum(ids >= 0)][starts]
        ids = ids[ids >= 0]
        return [ids[a:b] for a, b in zip(left[:-1], left[1:])]

    def decode(self, ids) -> str:
        """The tokens of ``ids`` joined by spaces, as the vocabulary writes them."""
        return " ".join(map(self.tokens.__getitem__, ids))

    def split(self, text: str) -> list[str]:
        """The words of a text: composed, in lower case, without white space; special tokens stand as they are."""
        if "<" in text and len(parts := self.split_special.split(text)) > 1:
            return [w for p in parts for w in ([p] if p in self.special else self.split(p))]
        # Lower case is taken letter by letter, so a sigma at the end of a word stays a plain one.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        pattern = self.basic if len(text.encode("utf-16-le")) == 2 * len(text) else self.full
        return pattern.findall(text)

    def encode(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """Ids (as int32 bytes) and decoded text of each text."""
        split = [self.split(t) for t in texts]
        known = self.known
        if len(known) > MAX_CACHED:
            known.clear()
        for word, number in self.special.items():
            known[word] = (np.int32(number).tobytes(), word)
        new = [*{w for words in split for w in words if w not in known}]
        for word, ids in zip(new, self.encode_words(new)):
            known[word] = (ids.tobytes(), self.decode(ids.tolist()))
        out = []
        for words in split:
            coded = [known[w] for w in words]
            out.append((b"".join([c[0] for c in coded]), " ".join([c[1] for c in coded])))
        return out


def read_word_coder(tokenizer_path: str) -> WordCoder:
    """The coder of a tokenizers JSON file."""
    with open(tokenizer_path, encoding="utf-8") as file:
        return WordCoder(file.read())


def encode_documents(docs: DataFrame, coder: WordCoder, text_column: str = "text", decoded: bool = False,
                     keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` of the whole text and, if asked for, ``decoded``, the text these ids decode to.

    Null and empty texts have no tokens and decode to an empty text; repeated
    rows each get their ids; a special token's string inside a text becomes
    that token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(coder)

    def start():
        coder = shared.value

        def compute(batch):
            data, texts = [], []
            for part in slices(batch.column(text_column).to_pylist()):
                for ids, text in coder.encode(part):
                    data.append(ids)
                    texts.append(text)
            sizes = [0, *(len(ids) // 4 for ids in data)]
            ids = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()),
                                           pa.array(np.frombuffer(b"".join(data), np.int32)))
            return [ids, texts] if decoded else [ids]

        return compute

    return append_columns(docs, "token_ids array<int>" + ", decoded string" * decoded, start, keep)
