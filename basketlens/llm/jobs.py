"""Ready-made corpus jobs over a folder of Parquet tables; each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import (
    bpe, hard_negatives, html_text, language_model, licenses, ngram_join, packing, quality_rules, sharding, simhash, toxicity, vafile, whitening,
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being toxic."""
    return toxicity.score_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most similar vectors to every hundredth vector."""
    return vafile.top_k(table(spark, tables_dir, "embeddings"), k=10, every=100, scale=1024)


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents, tokenised and packed into training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer or tokenizer_file("word_bpe_49k.json"), 2048)


def bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's byte-pair ids and of the text they decode to."""
    return bpe.encode_digests(table(spark, tables_dir, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near copies."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle=3, max_distance=3)
    return found.select("doc_id", "fingerprint", "component_id")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    placed = sharding.balanced_shards(table(spark, tables_dir, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(table(spark, tables_dir, "pages"))


def text_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log-probability under word counts and under the log-bilinear model."""
    return language_model.score_texts(table(spark, tables_dir, "documents"), folds=7, held_out_fold=2)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts and the keep verdict of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return quality_rules.judge(docs, keep_text=False).select("doc_id", "quality.*")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(table(spark, tables_dir, "documents"))


def similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of word 4-grams and the smallest id among the texts that share most of them."""
    return ngram_join.similar_documents(table(spark, tables_dir, "documents"), size=4, percent=85)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sixteen strongest components of every vector, scaled to unit variance; one row per component."""
    found = whitening.whiten(table(spark, tables_dir, "embeddings"), components=16, scale=64, shift=1_000_000)
    fixed = ["vec_id", "n", "deviation", "explained", "identity_error"]
    return found.select(*fixed, F.posexplode("whitened").alias("pos", "whitened")).select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", F.get("explained", "pos").alias("explained"), "identity_error",
    )


def hard_negative_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training triples for every fiftieth vector; the label of every seventh moves on by one of ten."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(table(spark, tables_dir, "embeddings"), every=50, positives=5, negatives=3, low=50, high=95, scale=256, label=label)
