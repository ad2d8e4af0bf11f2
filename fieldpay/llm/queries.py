"""Apply each operator to the whole table of documents in a folder.

Every function takes (spark, folder) and returns its result for every document.
The folder holds ``documents`` (doc_id, text), ``labels`` (doc_id, quality) and
``benchmark`` (item_id, text) as Parquet.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpay.llm.collocations import collocations
from fieldpay.llm.decontamination import contamination
from fieldpay.llm.exact_duplicates import exact_duplicates
from fieldpay.llm.hard_negatives import hard_negatives
from fieldpay.llm.hidden_markov import score_texts
from fieldpay.llm.near_duplicates import near_duplicate_groups
from fieldpay.llm.packing import TOKENS, pack_examples
from fieldpay.llm.pseudonyms import pseudonymised
from fieldpay.llm.quality import KEEP, SAMPLE, Model, score_quality, train
from fieldpay.llm.repeated_windows import remove_repeated_windows
from fieldpay.llm.samples import labelled_sample
from fieldpay.llm.sharding import shard_records
from fieldpay.llm.token_counts import context_limits, length_histogram


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(doc_id: Column) -> Column:
    """One of five folds, decided by the id alone."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """How many documents and tokens remain at every context limit."""
    return context_limits(length_histogram(_table(spark, folder, "documents")))


def quality_model(spark: SparkSession, folder: str) -> Model:
    """A quality model trained on the labelled documents outside fold 0."""
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").cast("int").alias("label"))
    docs = _table(spark, folder, "documents").select("doc_id", "text").where(fold(F.col("doc_id")) != 0)
    return train(labelled_sample(docs, labels, "doc_id", SAMPLE))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; fold 0 was held out of the training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return score_quality(docs, quality_model(spark, folder)).select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score",
        (F.col("score") >= KEEP).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of near-equal bytes, with each document's place (slot) in its shard."""
    return shard_records(_table(spark, folder, "documents"), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words found in every document, and whether they contaminate it."""
    judged = contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return judged.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key of the pseudonyms: ``spark.fieldpay.pseudonymKey``, or a new random one,
    whose pseudonyms link values within this run only."""
    return spark.conf.get("spark.fieldpay.pseudonymKey", None) or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal values replaced, and how many there were."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return pseudonymised(docs, pseudonym_key(spark), replaced="n_replaced")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, in pieces placed in sequences of 2048."""
    return pack_examples(_table(spark, folder, "documents"), segments=TOKENS).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of what is left of every document without passages that occur elsewhere."""
    return remove_repeated_windows(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with a similarity of 0.85 or more; the least id of each is kept."""
    return near_duplicate_groups(_table(spark, folder, "documents"), percent=85).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document under a model trained on all but fold 1."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", (fold(F.col("doc_id")) != 1).alias("learn"))
    return score_texts(docs, "learn").select(
        "doc_id", (fold(F.col("doc_id")) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts; of each group the one with the largest id is kept."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    found = exact_duplicates(_table(spark, folder, "documents"), also=[digest])
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_misses(vectors: DataFrame) -> DataFrame:
    """The five best negatives within a fifth below each of the five best positives, for
    every hundredth vector."""
    return hard_negatives(vectors, anchors=F.col("vec_id") % 100 == 0)


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(_table(spark, folder, "documents"))
