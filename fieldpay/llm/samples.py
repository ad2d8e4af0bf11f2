"""Bounded samples of texts for models that start from a few."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_sample(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` distinct rows, chosen and ordered by a hash of the column ``text``.

    However many copies a row has, it takes one place. Only hashes are compared, so the
    texts that are not chosen stay where they are. The other columns must not be null.
    """
    keys = ["text_hash", *[c for c in rows.columns if c != "text"]]
    hashed = rows.withColumn("text_hash", F.xxhash64("text"))
    chosen = hashed.select(*keys).distinct().orderBy(*keys).limit(most)
    return (hashed.join(F.broadcast(chosen), keys, "left_semi").dropDuplicates(keys)
            .orderBy(*keys).select(*rows.columns))


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, most: int) -> DataFrame:
    """Labelled texts that :func:`distinct_sample` chooses its ``most`` rows from as it would from all.

    ``docs`` has ``key`` and ``text``, ``labels`` has ``key`` and ``label``. Ids and hashes alone
    are joined and compared, so only texts that are chosen leave their place.
    """
    hashed = docs.select(key, F.xxhash64("text").alias("text_hash")).join(labels.where("label IS NOT NULL"), key)
    chosen = (hashed.groupBy("text_hash", "label").agg(F.min(key).alias(key))
              .orderBy("text_hash", "label").limit(most).select(key, "label"))
    return docs.join(F.broadcast(chosen), key).select("text", "label")
