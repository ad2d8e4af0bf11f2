"""How many tokens a corpus has, and how many remain under any context limit.

Documents are counted by their encoded length. That histogram is exact and small
(no larger than the longest document), and sums over it answer every question
about totals, quantiles and truncation without reading a text again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldpay.llm.encoding import encoder, vocabulary_path
from fieldpay.llm.words import slices


def length_histogram(docs: DataFrame, text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Number of documents per encoded length: (n_tokens, documents).

    A null or empty text has length 0; an empty table gives no rows.
    """
    path = vocabulary or vocabulary_path()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sizes = [len(x) // 4 for x in encoder(path).encode(part.column("text").to_pylist())]
                lengths, documents = np.unique(np.array(sizes, np.int64), return_counts=True)
                yield pa.record_batch({"n_tokens": lengths, "documents": documents.astype(np.int64)})

    return (docs.select(F.col(text).alias("text")).mapInArrow(count, "n_tokens long, documents long")
            .groupBy("n_tokens").agg(F.sum("documents").alias("documents")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each occurring length means as a context limit.

    Per length: ``documents`` of exactly that length, ``documents_at_least`` and
    ``tokens_at_least`` from it on (suffix sums), ``tokens_within`` (all tokens when every
    document is cut to it) and ``quantile`` (share of documents not longer).
    """
    # One row per distinct length: a few thousand, whatever the size of the corpus.
    longer = Window.orderBy(F.desc("n_tokens"))
    whole = Window.partitionBy()
    tokens = F.col("n_tokens") * F.col("documents")
    return (histogram
            .withColumn("documents_at_least", F.sum("documents").over(longer))
            .withColumn("tokens_at_least", F.sum(tokens).over(longer))
            .withColumn("all_documents", F.sum("documents").over(whole))
            .withColumn("all_tokens", F.sum(tokens).over(whole))
            .select("n_tokens", "documents", "documents_at_least", "tokens_at_least",
                    (F.col("all_tokens") - F.col("tokens_at_least")
                     + F.col("n_tokens") * F.col("documents_at_least")).alias("tokens_within"),
                    ((F.col("all_documents") - F.col("documents_at_least") + F.col("documents"))
                     / F.col("all_documents")).alias("quantile")))


def tokens_within(histogram: DataFrame, limits: Sequence[int]) -> dict[int, int]:
    """All tokens that remain when every document is cut to a limit, for any limits."""
    kept = [F.coalesce(F.sum(F.least("n_tokens", F.lit(x)) * F.col("documents")), F.lit(0)).alias(str(x))
            for x in limits]
    row = histogram.agg(*kept).first()
    return {x: row[str(x)] for x in limits}


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The least length that at least this share of the documents do not exceed."""
    return context_limits(histogram).where(F.col("quantile") >= share).agg(F.min("n_tokens")).first()[0]
