"""Whole jobs over a folder of tables, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.class_ngrams import score_texts
from shoplytics.llm.language import identify_languages, in_fold, learn_languages
from shoplytics.llm.main_text import extract_main_text
from shoplytics.llm.metric_search import nearest_vectors
from shoplytics.llm.mixing import mix_sources
from shoplytics.llm.pieces import decode_texts, encode_texts
from shoplytics.llm.pseudonyms import pseudonymise_texts
from shoplytics.llm.quality import judge_quality
from shoplytics.llm.sharding import shard_documents
from shoplytics.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls, labelled_urls, learn_filter

#: Key of the pseudonyms in samples; a real corpus needs a secret one.
SAMPLE_KEY = b"sample key"
#: Vocabulary file in the folder TOKENIZER_DIR.
PIECE_MODEL = "piece_bpe_32k.model"
#: Target weights; what isn't named weighs 1.
TARGET_WEIGHTS = {"domain": {"note": 1, "article": 5, "book": 4}, "lang": {"en": 3}}

#: Hosts and paths whose pages are known to be wanted or not.
URL_RULES = [Rule(ALLOW, "org/"), Rule(BLOCK, "example.org/es/"), Rule(BLOCK, "example.org/en/1"), Rule(ALLOW, "com/fr/"),
             Rule(BLOCK, "com/de/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(_table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document and whether the quality rules keep it."""
    return judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    return pseudonymise_texts(_table(spark, folder, "documents"), SAMPLE_KEY)


def piece_model() -> bytes:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    model = piece_model()
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return decode_texts(encode_texts(docs, model), model).select(
        "doc_id", F.coalesce(F.array_size("piece_ids"), F.lit(0)).alias("n_pieces"), "piece_ids",
        F.col("text").eqNullSafe(F.col("decoded")).alias("restored"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place in it of every document, for 40 shards of near-equal size."""
    return shard_documents(_table(spark, folder, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def text_length_class() -> Column:
    """Domain of a document by its length, for tables that name none."""
    return F.when(F.length("text") < 1_000, "note").when(F.length("text") < 10_000, "article").otherwise("book")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents chosen for a corpus of the target weights, as large as the table."""
    levels = {"domain": text_length_class(), "lang": F.col("lang"), "source": F.col("source")}
    return mix_sources(_table(spark, folder, "documents"), levels, TARGET_WEIGHTS).select(
        "doc_id", *[column.alias(name) for name, column in levels.items()], "epoch", "n_tokens")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of highest inner product for every twentieth vector."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from nine tenths of them."""
    return score_texts(_table(spark, folder, "documents"), ~in_fold("doc_id", 10, 0))


def filtered_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each web page, by rules for its URL and else by what spam URLs look like."""
    model = learn_filter(labelled_urls(spark))
    return filter_urls(_table(spark, folder, "pages"), model, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "block_score")
