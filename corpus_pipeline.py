"""From raw documents to packed training sequences, in four stages.

Each stage takes (spark, docs, tables_dir) and returns a table, which is written as
Parquet and read back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import packing, quality_rules, simhash, toxicity
from basketlens.llm.common import stored, unused_name
from basketlens.llm.jobs import table, tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = toxicity.train(docs, table(spark, tables_dir, "labels"))
    return docs.where(toxicity.scores(F.col("text"), model) < 0.5)


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    verdict = unused_name(docs, "verdict")
    return quality_rules.judge(docs, verdict_col=verdict).where(F.col(verdict)["kept"]).drop(verdict)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Rows are numbered, so that repeated or missing ids don't matter.
    """
    row, key = unused_name(docs, "row"), unused_name(docs, "key")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered_documents")
    keyed = numbered.select(F.struct(F.col("doc_id").alias("id"), F.col(row).alias("row")).alias(key), "text")
    found = simhash.near_duplicates(keyed, id_col=key, shingle=3, max_distance=3)
    copies = found.where(F.col(key) != F.col("component_id")).select(F.col(key)["row"].alias(row))
    return numbered.join(copies, row, "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The remaining documents as training sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last one's result."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
