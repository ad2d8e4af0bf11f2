"""Find and remove benchmark passages in training documents.

The benchmark's windows of 13 normalised words are the lookup; each document's words
are scanned against it by hash, and hits are verified word by word. A benchmark is
small, so the lookup is broadcast once its size has been measured; a larger one is
joined by shuffling instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpay.llm.sqltext import SIGNS, ascii_lower, words_between
from fieldpay.operators.lookup import sized

WINDOW = 13
#: A document is contaminated when one in so many of its words is hit.
ONE_IN = 20


def _windows(items: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """The benchmark's distinct windows with the items that have them."""
    words = items.select(F.col(item_id).cast("string").alias("item"),
                         words_between(ascii_lower(F.col(text)), SIGNS).alias("words"))
    size = F.least(F.size("words"), F.lit(window))
    return (words.where(F.size("words") > 0).withColumn("width", size)
            .select("item", "width", F.explode(F.expr(
                "transform(sequence(1, size(words) - width + 1), i -> slice(words, i, width))")).alias("window"))
            .groupBy("width", "window").agg(F.array_distinct(F.collect_list("item")).alias("items"))
            .withColumn("hash", F.xxhash64("window")))


def benchmark_hits(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Every place where a document has a benchmark window: the id, ``at`` (first word, from
    0), ``width`` and ``items``. An item of fewer words is one window; null texts have none."""
    windows = _windows(items, item_id, item_text, window)
    # At most ``window`` different widths, and nearly always one.
    widths = sorted(r.width for r in windows.select("width").distinct().collect())
    words = docs.select(F.col(doc_id).alias("id"), words_between(ascii_lower(F.col(text)), SIGNS).alias("words"))
    hits = None
    for width in widths or [window]:
        lookup = sized(windows.where(F.col("width") == width).select("hash", "window", "items"))
        places = words.select("id", "words", F.explode(F.expr(
            f"CASE WHEN size(words) >= {width} THEN sequence(0, size(words) - {width}) END")).alias("at"))
        run = [F.get("words", F.col("at") + i) for i in range(width)]
        # The hash alone is the join's key; words are compared only where it agrees.
        found = (places.withColumn("hash", F.xxhash64(*run)).join(lookup, "hash")
                 .where(F.array_contains(F.array("window"), F.array(*run)))
                 .select("id", "at", F.lit(width).alias("width"), "items"))
        hits = found if hits is None else hits.unionByName(found)
    return hits.withColumnRenamed("id", doc_id)


def contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Judge every document: ``n_words``, ``n_hit`` (words inside any hit), ``items`` (ids of
    the benchmark items found, as sorted strings) and ``contaminated``.

    A document is contaminated when a twentieth of its words or more are hit. Rows that share
    an id get the hits of all of them; a null id is not compared.
    """
    hits = benchmark_hits(docs, items, doc_id, text, item_id, item_text, window)
    hit = (hits.where(F.col(doc_id).isNotNull())
           .groupBy(F.col(doc_id).alias("hit_id"))
           .agg(F.collect_set(F.struct("at", "width")).alias("places"),
                F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
           .withColumn("n_hit", F.size(F.array_distinct(F.flatten(F.transform(
               "places", lambda p: F.sequence(p["at"], p["at"] + p["width"] - 1))))).cast("long")))
    counted = docs.select(F.col(doc_id).alias("id"), F.size(words_between(ascii_lower(F.col(text)), SIGNS))
                          .cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (counted.join(hit, F.col("id") == F.col("hit_id"), "left")
            .select(F.col("id").alias(doc_id), "n_words", n_hit.alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    ((n_hit > 0) & (ONE_IN * n_hit >= F.col("n_words"))).alias("contaminated")))


def without_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns kept, whose document is not contaminated."""
    bad = (contamination(docs, items, doc_id, text, item_id, item_text).where("contaminated")
           .select(F.col(doc_id).alias("contaminated_id")).distinct())
    return docs.join(bad, F.col(doc_id) == F.col("contaminated_id"), "left_anti")
