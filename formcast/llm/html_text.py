"""Main text of web pages by a recurrent labeller of text blocks.

A page becomes the sequence of its text blocks.  Each block is described by the
tags, classes and ids above it and by its hashed words.  A bidirectional LSTM
reads the whole sequence, so that every block is judged in the light of all
others, and the blocks it takes for the article make up the text.

The labeller learns from page layouts composed here: articles among menus,
headers, sidebars, notices, adverts, forms, comments and footers in the usual
markup.
"""

from __future__ import annotations

import html
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from formcast.llm.batches import append_columns

PATH_SIZE, WORD_SIZE, HIDDEN = 479, 24, 16
INPUT = PATH_SIZE + WORD_SIZE + 3
PLACES = 3
# Comments and elements whose content is no text of the page, then tags, then text.
_PART = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<[!?/a-zA-Z][^<>]*>|([^<]+|<)""",
    re.S | re.I)
_MARK = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


def page_blocks(page: str | None) -> list[tuple[tuple[str, ...], str, float]]:
    """Path of tags with their marks, text, and share of linked characters of each text block, in page order."""
    blocks: list[tuple[tuple[str, ...], str, float]] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    path: tuple[str, ...] = ()
    linked = 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append((path, text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    for found in _PART.finditer(page or ""):
        _, closing, tag, marks, text = found.groups()
        if text is not None:
            text = html.unescape(text)
            if not parts or not path:
                path = tuple(mark for _, mark in stack)
            parts.append(text)
            if any(t == "a" for t, _ in stack[-3:]):
                linked += len(text)
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in INLINE:
            close()
        if closing:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
        elif tag not in VOID:
            if tag not in INLINE:
                # A new block ends an open paragraph.
                k = len(stack)
                while k and stack[k - 1][0] in INLINE:
                    k -= 1
                if k and stack[k - 1][0] == "p":
                    del stack[k - 1:]
            names = " ".join(a or b or c for a, b, c in _MARK.findall(marks)).lower() if marks else ""
            stack.append((tag, f"{tag} {names}"))
    close()
    return blocks


@lru_cache(20_000)  # about 40 MB
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Names of tags, classes and ids, each in several places with signs, so that no two names look alike."""
    out = np.zeros(PATH_SIZE, np.float32)
    for depth, element in enumerate(reversed(path)):
        for name in re.findall("[a-z0-9]+", element):
            for k in range(PLACES):
                place, odd = divmod(zlib.crc32(b"%d %s" % (k, name.encode())), 2)
                out[place % PATH_SIZE] += (1 if odd else -1) * (1 if depth < 3 else 0.5)
    return np.clip(out, -2, 2)


def block_features(blocks: list[tuple[tuple[str, ...], str, float]]) -> np.ndarray:
    out = np.zeros((len(blocks), INPUT), np.float32)
    for row, (path, text, linked) in zip(out, blocks):
        row[:PATH_SIZE] = _path_vector(path)
        words = text.split(" ")
        hashed = np.bincount([zlib.crc32(w.encode("utf-8", "replace")) % WORD_SIZE for w in words], minlength=WORD_SIZE)
        row[PATH_SIZE:-3] = hashed / len(words)
        row[-3:] = linked, np.log1p(len(words)) / 5, text[-1] in ".!?"
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class BlockLabeller:
    """Bidirectional LSTM with one output a block: the probability that it belongs to the article."""

    def __init__(self, seed: int = 0):
        r = np.random.default_rng(seed)
        self.weights = {}
        for d in "fb":
            self.weights |= {f"w{d}": r.normal(0, INPUT**-0.5, (INPUT, 4 * HIDDEN)),
                             f"u{d}": r.normal(0, HIDDEN**-0.5, (HIDDEN, 4 * HIDDEN)), f"b{d}": np.zeros(4 * HIDDEN)}
        self.weights |= {"v": r.normal(0, HIDDEN**-0.5, (2 * HIDDEN, 1)), "c": np.zeros(1)}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _read(self, x: np.ndarray, mask: np.ndarray, d: str, steps: list | None = None) -> np.ndarray:
        """Hidden states of one direction over x (time, page, input); padding keeps the state at zero."""
        projected = x @ self.weights[f"w{d}"] + self.weights[f"b{d}"]
        u = self.weights[f"u{d}"]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        out = np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)) if d == "f" else range(len(x) - 1, -1, -1):
            z = projected[t] + h @ u
            gates, new = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
            before = (h, c)
            c = (f * c + i * new) * mask[t][:, None]
            h = o * np.tanh(c)
            if steps is not None:
                steps.append((t, *before, i, f, o, new, c))
            out[t] = h
        return out

    def _learn_back(self, x: np.ndarray, mask: np.ndarray, d: str, steps: list, towards: np.ndarray) -> dict:
        u = self.weights[f"u{d}"]
        of_u, of_z = np.zeros_like(u), np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
        dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
        for t, h0, c0, i, f, o, new, c in reversed(steps):
            dh = dh + towards[t]
            bent = np.tanh(c)
            dc = (dh * o * (1 - bent**2) + dc) * mask[t][:, None]
            dz = np.concatenate([dc * new * i * (1 - i), dc * c0 * f * (1 - f), dh * bent * o * (1 - o),
                                 dc * i * (1 - new**2)], 1)
            of_u += h0.T @ dz
            of_z[t] = dz
            dh, dc = dz @ u.T, dc * f
        return {f"w{d}": np.tensordot(x, of_z, ((0, 1), (0, 1))), f"u{d}": of_u, f"b{d}": of_z.sum((0, 1))}

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], steps: int, batch: int = 24, seed: int = 0) -> None:
        """Adam on the cross entropy of (features, labels) of whole pages."""
        r = np.random.default_rng(seed)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = [pages[k] for k in r.integers(0, len(pages), batch)]
            x, mask = padded([p[0] for p in chosen])
            wanted = padded([p[1][:, None] for p in chosen])[0][:, :, 0]
            tapes: dict[str, list] = {"f": [], "b": []}
            states = np.concatenate([self._read(x, mask, d, tapes[d]) for d in "fb"], 2)
            error = ((_sigmoid((states @ self.weights["v"])[:, :, 0] + self.weights["c"]) - wanted) * mask / mask.sum())
            slopes = {"v": np.tensordot(states, error, ((0, 1), (0, 1)))[:, None], "c": error.sum(keepdims=True)[0]}
            back = error[:, :, None] * self.weights["v"][:, 0]
            for d, part in (("f", back[:, :, :HIDDEN]), ("b", back[:, :, HIDDEN:])):
                slopes |= self._learn_back(x, mask, d, tapes[d], part)
            for k, slope in slopes.items():
                m, v = moments[k]
                m += 0.1 * (slope - m)
                v += 0.01 * (slope**2 - v)
                rate = 0.01 * min(1, 2 * (1 - step / (steps + 1)))
                self.weights[k] -= (rate * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Whether each block of each page belongs to the article."""
        out = [np.zeros(0, bool)] * len(pages)
        order = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k]))
        at = 0
        while at < len(order):
            # Pages of like length go together, fewer of the long ones.
            size = max(1, min(256, 20_000 // len(pages[order[at]])))
            group = order[at:at + size]
            x, mask = padded([pages[k] for k in group])
            states = np.concatenate([self._read(x, mask, d) for d in "fb"], 2)
            inside = (states @ self.weights["v"])[:, :, 0] + self.weights["c"] > 0
            for column, k in enumerate(group):
                out[k] = inside[:len(pages[k]), column]
            at += size
        return out


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    for k, page in enumerate(pages):
        x[:len(page), k], mask[:len(page), k] = page, 1
    return x, mask


# Usual markup of the parts of a page: elements, each with the names that classes and ids give it.
OTHER_PARTS = {
    "menu": ("nav", "nav.menu", "div.menu", "div.nav", "div.navbar", "ul.menu", "div.breadcrumb", "div.navigation"),
    "header": ("header", "div.header", "header.site header", "div.masthead", "div.banner", "div.topbar", "div.logo"),
    "footer": ("footer", "div.footer", "footer.site footer", "div.copyright", "div.bottom", "div.legal"),
    "sidebar": ("aside", "div.sidebar", "aside.sidebar", "div.widget", "div.related", "div.recommended", "div.popular"),
    "notice": ("div.notice", "div.cookie", "div.cookie banner", "div.consent", "div.alert", "div.popup", "div.newsletter",
               "section.notice", "div.subscribe", "div.message"),
    "advert": ("div.ad", "div.ads", "div.advert", "div.advertisement", "div.sponsored", "div.promo", "aside.ad", "section.ad"),
    "form": ("form", "form.search", "form.login", "div.search", "form.contact", "fieldset", "form.subscribe"),
    "comments": ("section.comments", "div.comments", "div.comment", "ol.comments", "ul.comment list", "div.replies",
                 "div.discussion", "div.comment reply", "section.responses", "article.comment"),
    "share": ("div.share", "div.social", "ul.tags", "div.author", "div.byline", "div.meta"),
}
ARTICLE = ("article", "article", "article", "main", "article.post", "div.content", "div.article", "div.post", "div.entry content",
           "div.article body", "section.story", "div.main", "div.text", "main.content", "div.post body")
# Names that say how an element looks and not what it is.
LOOKS = ("row", "col", "col md 8", "col 12", "container", "container fluid", "wrapper", "inner", "mx auto", "max w 3xl", "mt 8", "px 4",
         "prose", "flex", "grid", "block", "box", "section", "clearfix", "large", "span8", "left", "right", "wide", "card", "card body")
# Elements that name who wrote a comment, and when.
WRITERS = ("span.author", "cite", "strong", "b", "a.user", "div.name", "h4", "span.comment author", "div.avatar", "time", "span.date",
           "p.meta", "div.comment meta", "div")
INSIDE = "\ue000"  # marks the article's words while a layout is made


def made_up_page(r: np.random.Generator) -> str:
    """A page layout with random words; the words of the article carry the mark."""
    def words(most: int, mark: str = "") -> str:
        n = int(np.exp(r.uniform(0, np.log(most))))
        return " ".join(mark + "".join(map(chr, r.integers(97, 123, r.integers(1, 10)))) for _ in range(n)) + r.choice([".", ""])

    def looks() -> str:
        return r.choice(LOOKS) if r.random() < 0.6 else "".join(map(chr, r.integers(97, 123, r.integers(1, 9))))

    def element(kind: str, content: str, plain: float = 0.0) -> str:
        """An element; with the chance ``plain`` its names don't say what it is."""
        tag, _, names = kind.partition(".")
        if r.random() < plain:
            tag, names = "div", ""
        if r.random() < 0.5:
            names = " ".join([names, *(looks() for _ in range(r.integers(1, 5)))]).strip()
        where = f' {r.choice(["class", "id"])}="{names}"' if names else ""
        out = f"<{tag}{where}>{content}</{tag}>"
        return f'<div class="{looks()}">{out}</div>' if r.random() < 0.2 else out

    def other(part: str) -> str:
        if part in ("menu", "share"):
            content = "<ul>" + "".join(f"<li><a>{words(4)}</a></li>" for _ in range(r.integers(1, 9))) + "</ul>"
        elif part == "form":
            content = f"<label>{words(5)}</label><input><button>{words(3)}</button><p>{words(20)}</p>"
        elif part == "comments" and r.random() < 0.7:
            content = f"<h3>{words(4)}</h3>" * int(r.random() < 0.5) + "".join(
                element(r.choice(["div.comment", "li", "li.comment", "div", "article.comment"]),
                        element(r.choice(WRITERS), words(3)) + r.choice(["<p>{}</p>", "{}", "<div>{}</div>"]).format(words(60))
                        + r.choice(["", f"<a>{words(2)}</a>"])) for _ in range(r.integers(1, 6)))
        else:
            content = "".join(r.choice(["{}", "<p>{}</p>", "<div>{}</div>", "<h3>{}</h3>", "<li>{}</li>", "<p><a>{}</a></p>"])
                              .format(words(80)) for _ in range(r.integers(1, 6)))
        return element(r.choice(OTHER_PARTS[part]), content)

    def some(*parts: str) -> str:
        return "".join(other(p) for p in parts if r.random() < 0.4)

    body = [f"<h1>{words(12, INSIDE)}</h1>" if r.random() < 0.8 else ""]
    for _ in range(r.integers(1, 14)):
        kind = r.choice(["<p>{}</p>", "<p>{}</p>", "<p>{}", "<p><b>{}<br>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "{}",
                         "<blockquote>{}</blockquote>", "<pre>{}</pre>", "<table><tr><td>{}</td></tr></table>", "<div>{}</div>"])
        body.append(kind.format(words(150, INSIDE)))
        if r.random() < 0.06:
            body.append(other(r.choice(["advert", "sidebar", "share", "notice", "form"])))
    article = element(r.choice(ARTICLE), "".join(body) + (other("comments") if r.random() < 0.15 else ""), plain=0.5)
    if r.random() < 0.3:
        article = element(r.choice(["div", "div.page", "div.wrapper", "main", "div.container"]), article + some("sidebar", "comments"))
    return ("<html><body>" + some("notice", "header") + some("menu", "advert", "form") + article
            + some("share", "comments", "sidebar", "advert", "form", "notice") + some("menu", "footer") + "</body></html>")


@lru_cache(4)
def trained_labeller(pages: int = 2500, steps: int = 1100, seed: int = 0) -> BlockLabeller:
    """The labeller, learnt from ``pages`` composed layouts; the same for the same arguments."""
    r = np.random.default_rng(seed)
    learnt = []
    for _ in range(pages):
        blocks = page_blocks(made_up_page(r))
        learnt.append((block_features([(path, text.replace(INSIDE, ""), linked) for path, text, linked in blocks]),
                       np.array([INSIDE in text for _, text, _ in blocks], np.float32)))
    model = BlockLabeller(seed)
    model.fit(learnt, steps, seed=seed)
    return model


def extract_text(pages: DataFrame, html_column: str = "html", keep: list[str] | None = None,
                 model: BlockLabeller | None = None) -> DataFrame:
    """``pages`` with ``text``, the article of the whole page, and ``n_chars``, its characters.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one space in page order.  Null and empty
    pages and pages without an article have an empty text; repeated rows get
    equal texts.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or trained_labeller())

    def start():
        model = shared.value

        def compute(batch):
            texts = []
            column = batch.column(html_column)
            for at in range(0, len(column), 500):
                blocks = [page_blocks(p) for p in column.slice(at, 500).to_pylist()]
                labels = model.label([block_features(b) for b in blocks])
                texts += [" ".join(text for (_, text, _), inside in zip(b, own) if inside) for b, own in zip(blocks, labels)]
            return [texts, pa.array(list(map(len, texts)), pa.int64())]

        return compute

    return append_columns(pages, "text string, n_chars long", start, keep)
