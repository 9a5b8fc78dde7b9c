"""From raw documents to the piece ids of a balanced, pseudonymous corpus.

Each stage takes (spark, docs, folder) and returns a table, which is written and
read again as the next stage's docs. All stages but the last keep the columns of
documents: doc_id, text, lang, source, n_chars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.language import HAS_LETTER, identify_languages, learn_languages
from shoplytics.llm.mixing import mix_sources
from shoplytics.llm.overlap_join import overlap_components
from shoplytics.llm.pieces import encode_texts
from shoplytics.llm.pseudonyms import pseudonymise_texts
from shoplytics.llm.queries import SAMPLE_KEY, TARGET_WEIGHTS, piece_model, text_length_class
from shoplytics.llm.storing import written


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language; a missing language is filled in.

    Texts that are null or have no letter go. If no document names its language,
    there is nothing to learn from, and languages stay missing.
    """
    docs = docs.where(F.col("text").rlike(HAS_LETTER))
    model = learn_languages(docs)
    if model is None:
        return docs
    found = identify_languages(docs, model, language_column="__found", score_column="__score")
    return found.withColumn("lang", F.coalesce("lang", "__found")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group whose 5-word sets overlap by 80 % or more.

    Rows are told apart by their place in the table, so missing and repeated ids
    do no harm. Documents without a word stay.
    """
    rows = docs.withColumn("__row", F.monotonically_increasing_id())
    groups = overlap_components(rows, words=5, percent=80, id_column="__row")
    return rows.join(groups.where("__row = component_id").select("__row"), "__row").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    return pseudonymise_texts(docs, SAMPLE_KEY, counts_column=None).withColumn(
        "n_chars", F.length("text").cast("long")).select(docs.columns)


def balanced(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the target proportions, as many words as there are; some are repeated."""
    levels = {"domain": text_length_class(), "lang": F.col("lang"), "source": F.col("source")}
    return mix_sources(docs, levels, TARGET_WEIGHTS).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of all documents."""
    return encode_texts(docs, piece_model()).select("doc_id", "lang", "source", "piece_ids")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("personal data", without_personal_data),
    ("mixing", balanced),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the table documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
