"""Language identification by prediction by partial matching.

Each language has counts of the bytes that follow each context of up to three
bytes.  A byte unseen in a context costs an escape and is predicted by the next
shorter one.  With frozen counts the code length of a byte depends on its context
alone, so all lengths are worked out once and a passage's exact code length in
every language is a sum of table entries.  Each passage gives the languages their
probabilities by code length, and the language of most of the text wins: a quote in
another language does not decide.

A text in a language that was never learnt also gets the least unlikely one.  Its
code length gives it away: each language has a limit, drawn from documents in it
that trial models did not learn from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from formcast.llm.batches import append_columns

ORDER = 3
PASSAGE = 256
BLOCK = PASSAGE << 12
UNDETERMINED = "und"
#: So many trial models are learnt, each without its share of the documents.
TRIALS = 5
#: Share of the marked documents that lie within their language's limit; the others are mostly marked wrongly.
WITHIN_LIMIT = 0.98
#: Room for subjects that no marked document is about.
ROOM = 1.15


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode(), np.uint8)


class ContextTrees:
    """Code lengths, in bits, of each byte after each context in each language."""

    def __init__(self, samples: dict[str, list[str]], min_count: int = 3):
        self.languages = sorted(samples)
        #: Most bits a byte of a text in each language, and what short texts may add, by the root of their size.
        self.limits: dict[str, tuple[float, float]] = {}
        texts = [np.concatenate([np.zeros(0, np.uint8), *(np.r_[_bytes(" " * ORDER), _bytes(t)] for t in samples[name])])
                 for name in self.languages]
        used = np.unique(np.concatenate([np.zeros(0, np.uint8), *texts]))
        # Symbol 0 stands for all bytes that no sample holds.
        self.symbol = np.zeros(256, np.int32)
        self.symbol[used] = np.arange(1, len(used) + 1)
        self.size = len(used) + 1
        coded = [self.symbol[t] for t in texts]
        # Contexts in order of length; steps[k][node, byte] leads from a context of k bytes to one byte more,
        # and from a context that has no longer one to itself.
        self.steps: list[np.ndarray] = []
        parent = [0]
        level = range(1)
        for k in range(ORDER):
            step = np.repeat(np.arange(len(parent), dtype=np.int32)[:, None], self.size, 1)
            seen = np.zeros(len(parent) * self.size, np.int64)
            for text in coded:
                node = self._nodes(text, k)
                inside = node >= level.start
                seen += np.bincount((node * self.size + text[ORDER - k - 1:len(text) - k - 1])[inside], minlength=len(seen))
            grown = np.flatnonzero(seen >= min_count)
            step.reshape(-1)[grown] = np.arange(len(parent), len(parent) + len(grown))
            self.steps.append(step)
            level = range(len(parent), len(parent) + len(grown))
            parent += (grown // self.size).tolist()
        self.bits = np.zeros((len(parent) * self.size, len(self.languages)), np.float32)
        for column, text in enumerate(coded):
            node = self._nodes(text, ORDER)
            deepest = np.bincount(node * self.size + text[ORDER:], minlength=len(self.bits)).reshape(-1, self.size)
            counts = deepest.astype(np.float64)
            for child in range(len(parent) - 1, 0, -1):
                counts[parent[child]] += counts[child]
            total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
            with np.errstate(divide="ignore", invalid="ignore"):
                own = -np.log2(counts / (total + kinds))
                escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0)
            bits = np.empty_like(counts)
            for node in range(len(parent)):
                shorter = bits[parent[node]] if node else 8.0
                bits[node] = np.where(counts[node] > 0, own[node], escape[node] + shorter)
            self.bits[:, column] = bits.reshape(-1)

    def _nodes(self, text: np.ndarray, order: int) -> np.ndarray:
        """The longest known context, of at most ``order`` bytes, before each byte from ORDER on."""
        node = np.zeros(max(0, len(text) - ORDER), np.int32)
        for k in range(order):
            node = self.steps[k][node, text[ORDER - k - 1:len(text) - k - 1]]
        return node

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each passage of the whole text takes in each language."""
        data = self.symbol[np.r_[_bytes(" " * ORDER), _bytes(text)]]
        parts = []
        for at in range(0, len(data) - ORDER, BLOCK):
            part = data[at:at + BLOCK + ORDER]
            bits = self.bits[self._nodes(part, ORDER) * self.size + part[ORDER:]]
            parts.append(np.add.reduceat(bits, np.arange(0, len(bits), PASSAGE), axis=0, dtype=np.float64))
        return np.concatenate(parts)

    def predict(self, text: str | None) -> tuple[str, float, float, bool]:
        """The language of most of the text, its mean probability over the passages, the text's bits a byte,
        and whether these are within the language's limit."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0, False
        bits = self.code_lengths(text)
        size = len(_bytes(text))
        share = np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000))
        share /= share.sum(1, keepdims=True)
        passages = _passage_sizes(size, len(bits))
        mean = passages @ share / size
        best = int(mean.argmax())
        name, each = self.languages[best], _middle(bits.min(1) / passages, passages)
        most, spread = self.limits.get(name, (np.inf, 0.0))
        return name, min(1.0, float(mean[best])), each, bool(each <= most + spread / size**0.5)


def _passage_sizes(size: int, passages: int) -> np.ndarray:
    sizes = np.full(passages, PASSAGE)
    sizes[-1] = size - PASSAGE * (passages - 1)
    return sizes


def _middle(values: np.ndarray, sizes: np.ndarray) -> float:
    """The value that half of the text does not exceed."""
    order = np.argsort(values, kind="stable")
    return float(values[order][np.searchsorted(np.cumsum(sizes[order]) * 2, sizes.sum())])


def code_limits(samples: dict[str, list[str]]) -> dict[str, tuple[float, float]]:
    """The limit of each language, from code lengths of documents under trial models that have not seen them."""
    # A single document is divided, so that a part of it can be kept out.
    parts = {name: texts if len(texts) > 1 else [texts[0][k * len(texts[0]) // TRIALS:(k + 1) * len(texts[0]) // TRIALS]
                                                 for k in range(TRIALS)] for name, texts in samples.items()}
    unseen: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {name: [] for name in parts}
    for trial in range(TRIALS):
        model = ContextTrees({name: [t for k, t in enumerate(texts) if k % TRIALS != trial] for name, texts in parts.items()})
        for name, texts in parts.items():
            for text in filter(None, texts[trial::TRIALS]):
                bits = model.code_lengths(text).min(1)
                unseen[name].append((bits, _passage_sizes(len(_bytes(text)), len(bits))))
    limits = {}
    for name, found in unseen.items():
        each = np.array([_middle(bits / sizes, sizes) for bits, sizes in found])
        apart = np.concatenate([(bits - middle * sizes) / np.sqrt(sizes) for (bits, sizes), middle in zip(found, each)])
        spread = 3 * float(np.median(np.abs(apart)))
        roots = np.sqrt([sizes.sum() for _, sizes in found])
        # Few documents leave more doubt about the longest codes of a language.
        most = np.quantile(each - spread / roots, WITHIN_LIMIT, method="higher") * (ROOM + 1 / len(found))
        limits[name] = (float(most), spread)
    return limits


def fit_languages(docs: DataFrame, language_column: str = "lang", id_column: str = "doc_id", text_column: str = "text",
                  max_documents: int = 200, max_bytes: int = 4_000_000, with_limits: bool = True) -> ContextTrees:
    """Learn from at most ``max_documents`` documents and ``max_bytes`` bytes of each language.

    The documents are picked by a hash of their ids, whatever their length; the one
    that reaches ``max_bytes`` is learnt up to there, so every marked language is
    learnt.  Rows without a language, id or text are left out; without any others,
    every text is undetermined.  ``with_limits`` also learns how long the codes of each language
    get, which takes several trial models; without it every text counts as in a learnt language.
    """
    usable = docs.where(F.col(language_column).isNotNull() & F.col(id_column).isNotNull() & (F.octet_length(text_column) > 0))
    order = Window.partitionBy(language_column).orderBy(F.xxhash64(id_column), id_column)
    picked = (usable.select(id_column, language_column).withColumn("_rank", F.row_number().over(order))
              .where(F.col("_rank") <= max_documents).select(id_column, language_column).distinct())
    # Rows with one id and language count once.
    texts = (usable.select(id_column, language_column, F.substring(F.col(text_column).cast("binary"), 1, max_bytes).alias("_text"))
             .join(F.broadcast(picked), [id_column, language_column])
             .groupBy(id_column, language_column).agg(F.min("_text").alias("_text")))
    before = F.coalesce(F.sum(F.octet_length("_text")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    learnt = (texts.withColumn("_left", (max_bytes - before).cast("int")).where("_left > 0")
              .select(language_column, F.substring("_text", F.lit(1), F.col("_left"))))
    samples: dict[str, list[str]] = {}
    for language, text in sorted((r[0], bytes(r[1]).decode(errors="ignore")) for r in learnt.collect()):
        samples.setdefault(language, []).append(text)
    model = ContextTrees(samples)
    if with_limits:
        model.limits = code_limits(samples)
    return model


def identify_languages(docs: DataFrame, model: ContextTrees, text_column: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (0 to 1), ``bits_per_byte`` and ``lang_known`` of every whole text.

    ``lang_known`` is false where half of the text takes more bits than texts in
    ``lang_pred`` do: it is in none of the learnt languages.  Texts that are null
    or hold no letter are ``und`` with score 0; of equally likely languages the
    first by name wins; repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value

        def compute(batch):
            found = [model.predict(t) for t in batch.column(text_column).to_pylist()]
            return [pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.float64(), pa.float64(), pa.bool_()))]

        return compute

    return append_columns(docs, "lang_pred string, lang_score double, bits_per_byte double, lang_known boolean", start, keep)
