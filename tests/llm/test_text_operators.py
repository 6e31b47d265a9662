"""Corpus operators on small tables that the tests make up, against brute force and public libraries."""

from __future__ import annotations

import os
import random
import re

import pytest

from formcast.llm.bpe import encode_documents, read_word_coder
from formcast.llm.decontamination import decontaminate, find_item_windows
from formcast.llm.html_text import extract_text, page_blocks
from formcast.llm.language import fit_languages, identify_languages
from formcast.llm.licenses import TEXTS, scan_licenses
from formcast.llm.quality import fit_quality, score_quality
from formcast.llm.token_counts import count_tokens, read_piece_merges

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")

# Made up for these tests: odd characters, special tokens, long runs and words without an end.
ODD_TEXTS = [None, "", " ", "\n\t ", "a", "aaa" * 500, " " * 300, "I'm DON'T <|endoftext|>x<|startoftext|> <s>",
             "Straße ΣΑΣ İx ﬁ é é 日本語 😀👍🏽 \x00\x1c", "▁▁a▁b  c", "x" * 5000, "12 3.45 !!??", "a a a a a"]


def random_texts(n: int, words: list[str], longest: int, seed: int = 1) -> list[str]:
    r = random.Random(seed)
    return [" ".join(r.choices(words, k=r.randint(1, longest))) for _ in range(n)]


def table(spark, texts, ddl="doc_id long, text string"):
    return spark.createDataFrame(list(enumerate(texts)), ddl)


@pytest.mark.parametrize("block_bytes", [4_000_000, 150])
def test_item_windows_match_brute_force(spark, block_bytes):
    words = ["ab", "Cd", "e1", "ü", "f"]
    items = [None, "", "cd e1 ü f ab", *[t for t in random_texts(12, words, 9, 2) if len(t.split()) > 2]]
    docs = [*ODD_TEXTS, *random_texts(150, [*words, "zz", "-"], 40), items[2]]
    found = find_item_windows(table(spark, docs), table(spark, items, "item_id long, text string"), window=4,
                              max_block_bytes=block_bytes).collect()

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    for row in found:
        text, hit, owners = split(row.text), set(), set()
        for number, item in enumerate(map(split, items)):
            n = min(4, len(item))
            for a in range(len(item) - n + 1 if n else 0):
                for b in range(len(text) - n + 1):
                    if text[b:b + n] == item[a:a + n]:
                        hit.update(range(b, b + n))
                        owners.add(str(number))
        assert (row.n_words, row.n_hit, row.hit_items) == (len(text), len(hit), sorted(owners)), row.text


def test_decontamination_cuts_passages_only(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = ["Clean text stays. " * 3, f"Before it, Ünïcode 😀! {item.title()}; after it there is much more text to keep, "
            "and so the document stays.", item, None, ""]
    kept = {r.doc_id: r.text for r in decontaminate(table(spark, docs), table(spark, [item], "item_id long, text string")).collect()}
    assert kept == {0: docs[0], 1: docs[1].replace(item.title(), ""), 3: None, 4: ""}
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate(table(spark, docs), nothing).count() == len(docs)


@needs_tokenizers
def test_token_counts_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    texts = [*ODD_TEXTS, *random_texts(300, ["the", "inter", "nation", "al", " ", "\n", "ización", "=", "00"], 60)]
    rows = count_tokens(table(spark, texts), read_piece_merges(path)).collect()
    model = SentencePieceProcessor(model_file=path)
    assert [r.n_tokens for r in rows] == [len(model.encode(r.text or "")) for r in rows]
    assert [r.n_bytes for r in rows] == [len((r.text or "").encode()) for r in rows]


@needs_tokenizers
def test_byte_pair_ids_and_decoded_text_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    texts = [*ODD_TEXTS, *random_texts(300, ["The", "inter", "nation's", "ización,", "\n", "ABC123", "banana", "…"], 60)]
    rows = encode_documents(table(spark, texts), read_word_coder(path), decoded=True).collect()
    library = Tokenizer.from_file(path)
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_quality_votes_tell_shouting_from_prose(spark):
    words = ["plain", "words", "make", "a", "sentence,", "then", "another."]
    good = random_texts(200, words, 60)
    bad = [t.upper().replace(" ", "!! ") + " $$$" for t in random_texts(100, words, 60, 5)]
    docs = table(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(k, int(k < 200)) for k in range(0, 300, 2)] + [(None, 1), (1, None)], "doc_id long, quality int")
    scores = [r.quality_score for r in score_quality(docs, fit_quality(docs, labels)).orderBy("doc_id").collect()]
    assert min(scores[1:200:2]) > 0.5 > max(scores[201:300:2])
    assert scores[300] == scores[301] and 0 <= scores[300] <= 1
    unlabelled = fit_quality(docs, labels.where("false"))
    assert {r.quality_score for r in score_quality(docs, unlabelled).collect()} == {0.5}


@pytest.mark.parametrize("first, space", [("a", " "), ("а", " "), ("一", "")])
def test_quality_votes_tell_texts_by_their_words(spark, first, space):
    # Made-up words of one script, with the same punctuation in good and bad texts.
    r = random.Random(4)
    words = [["".join(chr(ord(first) + r.randrange(20)) for _ in range(r.randint(2, 7))) for _ in range(80)] for _ in range(2)]
    docs = table(spark, [space.join(r.choices(words[k % 2], k=r.randint(30, 90))) + "." for k in range(300)])
    labels = spark.createDataFrame([(k, k % 2) for k in range(150)], "doc_id long, quality int")
    scores = {x.doc_id: x.quality_score for x in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert all((scores[k] > 0.5) == (k % 2 == 1) for k in range(150, 300))


def test_languages_are_told_apart_on_held_out_texts(spark):
    of = {"xa": ["the", "thing", "with", "that"], "xb": ["und", "nicht", "schön", "über"], "xc": ["qué", "ción", "los", "llá"]}
    rows = [(k, t, name) for k, (name, t) in enumerate((n, t) for n, w in of.items() for t in random_texts(60, w, 30))]
    docs = spark.createDataFrame([*rows, (900, None, "xa"), (901, "12 !?", "xb"), (902, "THE THING", None)],
                                 "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(docs, fit_languages(docs.where("doc_id % 2 = 0"))).collect()}
    assert all(found[k].lang_pred == name for k, _, name in rows)
    assert [found[k].lang_pred for k in (900, 901, 902)] == ["und", "und", "xa"]
    assert all(0 <= r.lang_score <= 1 for r in found.values())
    untaught = identify_languages(docs, fit_languages(docs.where("false"))).collect()
    assert {r.lang_pred for r in untaught} == {"und"}


def test_languages_of_long_documents_only_are_learnt(spark):
    words = {"xa": ["the", "thing", "with", "that"], "xb": ["und", "nicht", "schön", "über"]}
    rows = [(k, " ".join(random.Random(k).choices(words[name], k=20_000 if name == "xb" else 50)), name)
            for k, name in enumerate(["xa", "xb"] * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for limit in (4_000_000, 3_001):
        found = identify_languages(docs, fit_languages(docs, max_bytes=limit)).collect()
        assert all(r.lang_pred == r.lang for r in found)


def test_page_text_is_the_article(spark):
    # Made-up pages with the usual parts around an article.
    page = ("<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a>Home</a></li></ul></nav>"
            "<div class='cookie notice'><p>We use cookies.</p></div><article><h1>A &amp; B</h1><p>First\n  <b>bold</b> line.<br>Next"
            "<p>5 &lt; 6</p><script>x('</p>')</script></article><section class='comments'><p>I disagree.</p></section>"
            "<footer>&copy; someone</footer></body></html>")
    pages = spark.createDataFrame([(1, page, "old"), (2, None, "old"), (3, "", "old"), (3, "", "old"), (4, "<nav>a</nav", "old")],
                                  "page_id long, html string, TEXT string")
    rows = {r.page_id: (r.text, r.n_chars) for r in extract_text(pages, keep=["page_id", "TEXT"]).collect()}
    wanted = "A & B First bold line. Next 5 < 6"
    assert rows[1] == (wanted, len(wanted)) and rows[2] == rows[3] == ("", 0)
    assert [b[1] for b in page_blocks("a<p>b <i>c</i>d<!-- e --></p>f")] == ["a", "b cd", "f"]


def test_licences_are_stated_or_inherited(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "code"), ("a/b/y.py", "Some text.\nLicensed under the "
             "Apache License, Version 2.0."), ("a/d/COPYING", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"), ("a/d/e/z", None),
             ("ab/z", "My driving licence has expired."), (None, "x"), ("top", ""), ("a/b/c/x.py", "code")]
    rows = scan_licenses(spark.createDataFrame([(*f, 1) for f in files], "path string, text string, License int")).collect()
    got = sorted((str(r.path), r.license, r.origin, r.license_directory) for r in rows)
    assert got == sorted([("a/LICENSE", "MIT", "stated", None), ("a/b/c/x.py", "MIT", "inherited", "a"),
                          ("a/b/c/x.py", "MIT", "inherited", "a"), ("a/b/y.py", "Apache-2.0", "stated", None),
                          ("a/d/COPYING", "GPL-3.0", "stated", None), ("a/d/e/z", "GPL-3.0", "inherited", "a/d"),
                          ("ab/z", None, None, None), ("None", None, None, None), ("top", None, None, None)], key=str)


def test_usual_notices_tags_and_licence_files_are_found(spark):
    gpl = ("/* Tool.\n * Copyright (C) 2020 Someone\n *\n * This program is free software; you can redistribute it and/or modify\n"
           " * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation; either version 2 "
           "of the License, or\n * (at your option) any later version.\n */\n\nint main() { return 0; }\n")
    full = {name: (TEXTS / f"{name}.txt").read_text() for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0", "LGPL-2.1", "Apache-2.0")}
    mit = full["MIT"].split("\n\n")[2]
    files = {"a/x.c": (gpl, "GPL-2.0"), "a/y.py": ("# SPDX-License-Identifier: MIT\ncode", "MIT"),
             "a/z.rs": ("// SPDX-License-Identifier: (MIT OR Apache-2.0)\ncode", "(MIT OR Apache-2.0)"), "a/m.js": (mit, "MIT"),
             **{f"{name}/LICENSE": (text, name) for name, text in full.items()}, **{f"{name}/x": ("code", name) for name in full},
             # A licence of no known kind, made up for this test, hides the one above it.
             "MIT/own/LICENSE": ("Only our customers may look at this.", None), "MIT/own/x": ("code", None),
             "MIT/tools/license_check.py": ("code", "MIT"), "MIT/tools/x": ("code", "MIT")}
    rows = scan_licenses(spark.createDataFrame([(p, t) for p, (t, _) in files.items()], "path string, text string")).collect()
    assert {r.path: r.license for r in rows} == {p: name for p, (_, name) in files.items()}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert score_quality(docs, fit_quality(docs, labels)).count() == 0
    assert identify_languages(docs, fit_languages(docs)).count() == 0
    assert find_item_windows(docs, docs.select("doc_id", "text"), item_id="doc_id").count() == 0
    assert scan_licenses(docs, path_column="lang").count() == 0
    assert extract_text(docs, html_column="text").count() == 0
