"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns what it keeps of ``docs``; all
but the last return the columns of ``docs``. ``folder`` holds the labels and the
benchmark that the first and third stage compare with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpay.llm.decontamination import without_contaminated
from fieldpay.llm.near_duplicates import near_duplicate_groups
from fieldpay.llm.packing import pack_examples
from fieldpay.llm.pseudonyms import pseudonymised
from fieldpay.llm.quality import KEEP, score_quality
from fieldpay.llm.queries import pseudonym_key, quality_model
from fieldpay.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    name = "_".join(["score", *docs.columns])  # clashes with no column
    return score_quality(docs, quality_model(spark, folder), score=name).where(F.col(name) >= KEEP).drop(name)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the least id."""
    groups = near_duplicate_groups(docs.select("doc_id", "text"))
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("copy"))
    return docs.join(copies, F.col("doc_id") == F.col("copy"), "left_anti")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that benchmark passages contaminate."""
    return without_contaminated(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def replace_personal_values(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal values in the texts by pseudonyms."""
    return pseudonymised(docs, pseudonym_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents and pack them into training sequences."""
    return pack_examples(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("pseudonyms", replace_personal_values),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on ``documents`` of a folder, each written before the next one reads it."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
