"""From raw documents to token ids for training, in stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the
one before it kept.  ``run`` stores every stage's result as Parquet below the
session's shared folder and hands the stored table on, so a lost executor costs
one stage's tasks at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm.batches import read_columns, set_apart
from formcast.llm.bpe import encode_documents, read_word_coder
from formcast.llm.decontamination import decontaminate
from formcast.llm.language import fit_languages, identify_languages
from formcast.llm.near_duplicates import group_near_duplicates
from formcast.llm.quality import fit_quality, score_quality
from formcast.llm.queries import tokenizer_file
from formcast.session import storage_dir
from formcast.sources.tables import table_path

#: Documents with a lower share of good neighbours are rejected.
LEAST_QUALITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that resemble those labelled as good; the labels come with the documents."""
    model = fit_quality(docs, read_columns(spark, data_dir, "labels", "doc_id", "quality"))
    own = set_apart(docs, "text")
    kept = score_quality(own, model).where(F.col("quality_score") >= LEAST_QUALITY)
    return kept.select(*own.columns).toDF(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents written in one of the languages that the documents' own marks name.

    Texts without a letter go, and so do texts without a mark that are in none of
    these languages.  Without any mark there is nothing to tell languages by, and
    only texts without a letter go.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    own = set_apart(docs, "text", "lang")
    found = identify_languages(own, model)
    return (found.where((F.col("lang_pred") != "und") & (F.col("lang").isNotNull() | F.col("lang_known")))
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(*own.columns).toDF(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near copies.  Rows with one id stay or go together."""
    gone = group_near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that they share with the benchmark items."""
    clean = decontaminate(docs, read_columns(spark, data_dir, "benchmark", "item_id", "text"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document and the text they decode to."""
    coded = encode_documents(docs, read_word_coder(tokenizer_file("word_bpe_49k.json")), decoded=True,
                             keep=["doc_id", "lang", "source"])
    return coded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language ID", keep_known_languages),
    ("MinHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the stored result of the last one."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = storage_dir(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
