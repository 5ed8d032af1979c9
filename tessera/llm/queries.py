"""Corpus queries over a folder of tables: each applies one operator to all
documents and returns what it made of them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    bpe, clustering, mixing, placement, privacy, quality, search, similarity, subwords, tokenfiles, toxicity,
)
from tessera.session import scratch_path
from tessera.sources.tables import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels"))


def word_tokenizer(folder: str | None = None) -> str:
    """The word-level BPE file in a folder of tokenizers (TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and fingerprints of ids and decoded text of each document."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return bpe.digests(bpe.encode_texts(docs, word_tokenizer()))


def balanced_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, repeated so that every source has the same share of the text."""
    return mixing.mix_sources(documents(spark, data_dir))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of each document's ids in token files
    that are written first and read back through their key index."""
    path = scratch_path(spark, "tokens")
    tokenfiles.write_token_files(documents(spark, data_dir), path, word_tokenizer(), end_id=1)
    return tokenfiles.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 256) -> DataFrame:
    """All documents with the shard that stores them."""
    return placement.place_documents(documents(spark, data_dir), [f"shard-{i:04d}" for i in range(shards)])


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data or words that give it away."""
    return privacy.summarize(privacy.personal_data(documents(spark, data_dir).select("doc_id", "text")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, from a network trained on three
    quarters of the labels."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return toxicity.score_toxicity(docs, labels(spark, data_dir)).select("doc_id", "held_out", "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules count in each document, and whether it stays."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return quality.apply_rules(docs, labels(spark, data_dir)).drop("text")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    return similarity.near_duplicates(documents(spark, data_dir), percent=85, words=4)


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that are most like each twentieth document."""
    return search.top_documents(documents(spark, data_dir), F.col("doc_id") % 20 == 0)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, how far it lies from its centroid, and
    how tight clusters are."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).select("vec_id", "embedding")
    return clustering.describe_clusters(*clustering.cluster_vectors(vectors))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, from word and subword
    vectors trained on three quarters of the labels."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return subwords.classify_quality(docs, labels(spark, data_dir)).select("doc_id", "held_out", "score", "predicted")
