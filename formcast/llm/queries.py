"""Jobs that apply the corpus operators to the stored tables with production settings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm.batches import read_columns
from formcast.llm.bpe import encode_documents, read_word_coder
from formcast.llm.decontamination import find_item_windows
from formcast.llm.html_text import extract_text
from formcast.llm.language import fit_languages, identify_languages
from formcast.llm.near_duplicates import group_near_duplicates
from formcast.llm.quality import fit_quality, score_quality
from formcast.llm.ranked_search import search_texts
from formcast.llm.sharding import assign_shards
from formcast.llm.token_counts import count_tokens, read_piece_merges
from formcast.llm.token_files import read_byte_coder, read_documents, write_token_files
from formcast.llm.top_k import largest_inner_products
from formcast.llm.whitening import whiten_vectors
from formcast.session import storage_dir


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each document repeats benchmark items: words inside shared ten-word windows, and the items."""
    found = find_item_windows(read_columns(spark, data_dir, "documents", "doc_id", "text"),
                              read_columns(spark, data_dir, "benchmark", "item_id", "text"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shuffled place of every document in 24 shards whose row counts differ by one at most."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return assign_shards(docs, "doc_id", 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of each document's token ids and of the text they decode to."""
    coded = encode_documents(read_columns(spark, data_dir, "documents", "doc_id", "text"),
                             read_word_coder(tokenizer_file("word_bpe_49k.json")), decoded=True, keep=["doc_id"])
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 4,096."""
    counted = count_tokens(read_columns(spark, data_dir, "documents", "doc_id", "text"),
                           read_piece_merges(tokenizer_file("piece_bpe_32k.model")), keep=["doc_id"])
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def _bucket(column: str, n: int) -> Column:
    """A stable bucket of an id, from the checksum of its text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % n


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of four fifths of the ids."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    labels = read_columns(spark, data_dir, "labels", "doc_id", "quality").where(_bucket("doc_id", 5) != 0)
    return score_quality(docs, fit_quality(docs, labels), keep=["doc_id"]).select(
        "doc_id", (_bucket("doc_id", 5) == 0).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from the language marks of two thirds of the ids."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text", "lang")
    model = fit_languages(docs.where(_bucket("doc_id", 3) != 1), with_limits=False)
    return identify_languages(docs.select("doc_id", "text"), model, keep=["doc_id"]).select(
        "doc_id", (_bucket("doc_id", 3) == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest quantised inner product for every fiftieth vector."""
    vectors = read_columns(spark, data_dir, "embeddings", "vec_id", "embedding")
    return largest_inner_products(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, on shingles of four words."""
    return group_near_duplicates(read_columns(spark, data_dir, "documents", "doc_id", "text"), words_each=4)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every stored web page as plain text."""
    return extract_text(read_columns(spark, data_dir, "pages", "page_id", "url", "html"), keep=["page_id", "url"])


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector in up to eight uncorrelated components of unit variance."""
    return whiten_vectors(read_columns(spark, data_dir, "embeddings", "vec_id", "embedding"), components=8, offset=100_000)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's ids lie in newly written token files, and the checksum of what is read back."""
    path = storage_dir(spark, "corpus", uuid.uuid4().hex, "tokens")
    write_token_files(read_columns(spark, data_dir, "documents", "doc_id", "text"),
                      read_byte_coder(tokenizer_file("byte_bpe_50k.json")), path)
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def item_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best by their words."""
    return search_texts(read_columns(spark, data_dir, "documents", "doc_id", "text"),
                        read_columns(spark, data_dir, "benchmark", "item_id", "text"))
