"""The corpus pipeline on made-up documents with one case for each stage."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from formcast.llm.sharding import assign_shards

needs_tokenizers = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no folder")


def test_documents_in_a_language_without_a_mark_go(spark):
    # Made-up languages that share their letters.
    r = random.Random(3)
    words = {name: ["".join(r.choices("abdeginorstu", k=r.randint(2, 8))) for _ in range(60)] for name in ("xa", "xb", "xc")}
    rows = [(k, " ".join(r.choices(words[name], k=r.randint(20, 200))), name) for k, name in enumerate(["xa", "xb", "xc"] * 40)]
    docs = spark.createDataFrame([(k, t, None if name == "xc" or k % 4 == 0 else name) for k, t, name in rows],
                                 "doc_id long, text string, lang string")
    found = {x.doc_id: x.lang for x in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert found == {k: name for k, _, name in rows if name != "xc"}


def test_columns_of_documents_survive_whatever_their_names(spark, tmp_path):
    # Made-up rows whose extra columns have names that the operators give to new columns.
    text = "Plain words stand here for a text of some length, one after the other."
    names = "quality_score n_hit n_words hit_items lang_pred lang_score lang_known bits_per_byte _part _place row_number".split()
    docs = spark.createDataFrame([(k, text, "en", len(text), *[77] * len(names)) for k in range(4)],
                                 f"doc_id long, text string, lang string, n_chars long, {', '.join(f'{n} int' for n in names)}")
    spark.createDataFrame([(0, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "other words")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for stage in (corpus_pipeline.keep_good_quality, corpus_pipeline.keep_known_languages, corpus_pipeline.remove_benchmark_passages):
        assert sorted(stage(spark, docs, str(tmp_path)).collect()) == sorted(docs.collect())
    placed = assign_shards(docs, "doc_id", 2)
    assert sorted(placed.drop("shard", "slot").collect()) == sorted(docs.collect())


@needs_tokenizers
def test_each_stage_takes_effect(spark, tmp_path):
    r = random.Random(6)
    words = ["".join(r.choices("abcdefghinorst", k=r.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(r.choices(words, k=n)).capitalize() + "."
    item = prose(14)
    docs = {k: prose(r.randint(30, 90)) for k in range(120)}
    shouted = {k: prose(50).upper().replace(" ", "!! ") for k in range(200, 240)}
    planted = {300: docs[0], 301: docs[1] + " end", 302: f"{prose(40)} {item} {prose(40)}", 303: "12 345", 304: None, 305: ""}
    rows = [(k, t, None if t is None else "xx", "s", len(t or "")) for k, t in {**docs, **shouted, **planted}.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k < 200)) for k in [*docs, *shouted] if k % 2], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {x.doc_id: x for x in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {*docs, 302}
    assert found[302].n_tokens == len(found[302].token_ids) > 0
    assert item.lower().split()[5] + " " + item.lower().split()[6] not in found[302].decoded.replace("</w>", "").replace("  ", " ")
