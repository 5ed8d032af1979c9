"""From raw documents to token ids: quality rules, near duplicates, personal
data, source mixing and encoding, each stage on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, mixing, privacy, quality, repeats, similarity
from tessera.llm.queries import documents, labels, word_tokenizer
from tessera.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.apply_rules(docs, labels(spark, sf_dir)).where("kept").select(*docs.columns)


def keep_different(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each group of near-duplicate documents: the one with the smallest
    id, or one without an id if none has any. Rows are told apart by id and
    text, so different texts under one id are judged separately."""
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                   F.xxhash64("text").alias("text"))
    docs = repeats.distinct_documents(docs)
    found = similarity.near_duplicates(docs.select(row.alias("doc_id"), "text"))
    again = found.where("doc_id != component_id").select(F.col("doc_id").alias("_row"))
    return docs.withColumn("_row", row).join(again, "_row", "left_anti").select(*docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    clean = privacy.redact(privacy.personal_data(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that all sources have the same share, in random order."""
    return mixing.mix_sources(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and a fingerprint of what they decode to."""
    encoded = bpe.encode_texts(docs.select("doc_id", "text", "source"), word_tokenizer())
    return encoded.select("doc_id", "source", "token_ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_different),
    ("personal data", remove_personal_data),
    ("source mix", balance_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written
    to the shared folder and read again."""
    docs, path = documents(spark, sf_dir), scratch_path(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
