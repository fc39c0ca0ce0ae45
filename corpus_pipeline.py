"""From raw documents to training sequences, stage by stage.

Toxic documents go, then poor ones, then all but one of each group of near
duplicates, then those that hold benchmark items; the rest is packed into
sequences. Every stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpunct.llm import quality, toxicity
from railpunct.llm.decontamination import keep_without_items
from railpunct.llm.near_duplicates import near_duplicates
from railpunct.llm.packing import pack_documents
from railpunct.llm.token_ids import tokenizer_file
from railpunct.session import materialize, scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below the toxicity threshold."""
    model = toxicity.fit_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.keep_clean(docs, model)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that reach the quality threshold."""
    model = quality.fit_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.keep_good(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group, in the order of ``doc_id``.

    Rows get ids of their own for this, since a document may come twice under one id or without any.
    The ids follow ``doc_id``, so that the same documents stay however the rows are stored.
    """
    row = F.monotonically_increasing_id()
    in_order = docs.withColumn("_row", row).repartitionByRange("doc_id", "_row").sortWithinPartitions("doc_id", "_row")
    rows = materialize(in_order.withColumn("_row", row))
    extra = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).where(~F.col("kept")).select(F.col("doc_id").alias("_row"))
    return rows.join(extra, "_row", "left_anti").select(docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return keep_without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each is written under the checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
