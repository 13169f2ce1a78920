"""The corpus operators applied to the tables of one folder, with digests of their results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankflow.llm import (
    centroid_clusters,
    html_wrapper,
    language_id,
    metric_tree,
    ngram_join,
    packing,
    repeated_phrases,
    repetition_rules,
    sentencepiece_codec,
    token_counts,
    token_store,
    url_rules,
)
from tankflow.session import fresh_folder


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentencepiece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Ids of every document under a SentencePiece model, and whether they decode to the text."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    coded = sentencepiece_codec.sentencepiece_ids(documents, vocabulary("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
        "mismatches",
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 4096 tokens."""
    packed = packing.pack_documents(read_table(spark, root, "documents"), vocabulary("word_bpe_49k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learnt from three quarters of the labelled ones."""
    documents = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.train_language_filter(documents.where(~held_out))
    found = language_id.identify_language(documents, model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repetition_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return repetition_rules.measure_repetition(read_table(spark, root, "documents"), keep=["doc_id"])


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of every document to a store and read them back by key."""
    path = fresh_folder(spark, "token-store")
    token_store.write_store(read_table(spark, root, "documents"), path, vocabulary("byte_bpe_50k.json"))
    ids = F.col("ids")
    return token_store.read_store(spark, path).select(
        "doc_id", "start", (F.length(ids) / 4).cast("long").alias("n_tokens"), F.crc32(ids).alias("ids_crc32")
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    return token_counts.token_counts(
        read_table(spark, root, "documents"), vocabulary("byte_bpe_50k.json"), keep=["doc_id"]
    )


def unrepeated_text(spark: SparkSession, root: str) -> DataFrame:
    """Digest of what is left of every document without passages that an earlier one has."""
    left = repeated_phrases.remove_repeats(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the size of its n-gram set and its group of near-duplicates."""
    return ngram_join.near_duplicates(read_table(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    embeddings = read_table(spark, root, "embeddings")
    finite = F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    whole = F.expr("transform(embedding, x -> floor(1024 * double(x)))")
    vectors = embeddings.where(finite).select("vec_id", whole.alias("vector"))
    return metric_tree.top_products(vectors, vectors.where("vec_id % 100 = 0"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    found = html_wrapper.extract_main_text(read_table(spark, root, "pages"), keep=["page_id", "url"])
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Forty clusters of the embeddings, started from vectors picked by a hash of their ids."""
    finite = F.expr("size(embedding) = 64 AND forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    whole = F.expr("transform(embedding, x -> floor(256 * double(x)))")
    vectors = read_table(spark, root, "embeddings").where(finite).select("vec_id", whole.alias("vector"))
    picked = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    seeds = [row.vector for row in vectors.orderBy(picked).limit(40).collect()]
    return centroid_clusters.cluster_vectors(vectors, seeds)


#: Hosts and path starts whose pages are wanted or not.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by URL_RULES and what is mined from them."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = url_rules.judge_urls(read_table(spark, root, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict", "mined_rule")
