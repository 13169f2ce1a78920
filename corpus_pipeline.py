"""Preparation of the documents table for training, in five stages.

Each stage takes the documents that the one before it kept and returns a table
with the same columns; the last one packs what is left into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankflow.llm import language_id, ngram_join, packing, repeated_phrases, repetition_rules
from tankflow.llm.queries import read_table, vocabulary
from tankflow.llm.stages import settle

#: Least share of n-grams that the predicted language must have.
LEAST_LANGUAGE_SCORE = 0.3


def _aside(docs: DataFrame) -> DataFrame:
    """text, and all columns of docs in one, so that none clashes with those that a stage adds."""
    return docs.select("text", F.struct("*").alias("document"))


def _restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of docs from rows that _aside prepared."""
    return found.select(*(F.col("document").getField(name).alias(name) for name in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, or in no language that the labelled documents teach."""
    model = language_id.train_language_filter(docs)
    found = language_id.identify_language(_aside(docs), model)
    known = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return _restored(found.where(known), docs)


def keep_unrepetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves too much."""
    return _restored(repetition_rules.measure_repetition(_aside(docs)).where("kept"), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    groups = ngram_join.near_duplicates(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages out of each document that an earlier one has; n_chars follows the text."""
    left = repeated_phrases.remove_repeats(docs, layout=True).select("doc_id", "text")
    others = docs.drop("text").join(left, "doc_id")
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        others = others.withColumn("n_chars", length)
    return others.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents in sequences of 4096, one row per piece."""
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_unrepetitive),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table under sf_dir."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs
