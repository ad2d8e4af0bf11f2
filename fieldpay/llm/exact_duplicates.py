"""Find texts that are equal, reading as little of each as can tell it apart.

The groups of possible copies are refined in steps: texts of one length, then those of
one length and beginning, then those with one hash of the whole text. A text that is
alone after a step is never hashed in the next.

Only ids and hashes are shuffled, never texts, and a group is counted where its rows
are read before it is added up, so a very large group of copies stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldpay.llm.storage import stored

#: Characters of a text's beginning that the second step compares.
PREFIX_CHARS = 256
#: Beginnings sent to every executor, at most (8 bytes each before hashing).
SENT_PREFIXES = 1_000_000

RESULTS = ("keep_id", "group_size", "kept")


def _repeated(keys: DataFrame, name: str) -> DataFrame:
    """The values of the only column that occur more than once."""
    return stored(keys.groupBy(*keys.columns).count().where("count > 1").drop("count"), name)


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     also: Sequence[Column] = (), sent_prefixes: int = SENT_PREFIXES) -> DataFrame:
    """Which rows have equal texts, and which row of each group stays.

    Returns one row per input row: the id, the columns in ``also`` (made from the row, such
    as a digest of its text), ``keep_id`` (the largest id of the rows with this text),
    ``group_size`` (how many rows have it) and ``kept`` (whether this is the row that stays).

    Texts are equal when all their characters are; a null text is empty. A null id is less
    than any other. Rows that repeat both id and text can't be told apart, so all of them are
    kept or none is. Other columns of ``docs`` are ignored; a column of ``also`` must not have
    the name of another returned one (ValueError).

    The lengths that occur twice are sent to every executor: n different lengths take over
    n * n / 2 bytes of text, so there are few of them. If more than ``sent_prefixes`` beginnings
    are repeated, the second step is left out and all texts with a repeated length are hashed.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.struct(F.lit(0).alias("_"), *also).alias("also"),
                       F.coalesce(text, F.lit("")).alias("text"))
    names = rows.schema["also"].dataType.names[1:]
    if clash := {doc_id, *RESULTS} & set(names) or len(set(names)) < len(names):
        raise ValueError(f"columns with the same name: {clash}")
    rows = rows.withColumn("size", F.octet_length("text"))
    sizes = F.broadcast(_repeated(rows.select("size"), "repeated_lengths"))
    start = F.xxhash64("size", F.substring("text", 1, PREFIX_CHARS)).alias("start")
    starts = _repeated(rows.join(sizes, "size", "left_semi").select(start), "repeated_beginnings")
    if starts.count() <= sent_prefixes:
        rows, left = rows.select("*", start), F.broadcast(starts)
    else:
        left = sizes
    left = left.withColumn("hit", F.lit(True))
    whole = F.when(F.col("hit"), F.unhex(F.sha2("text", 256)))
    hashed = stored(rows.join(left, left.columns[0], "left").select("id", "also", whole.alias("hash")), "hashed")

    candidates = hashed.where("hash IS NOT NULL")
    groups = stored(candidates.groupBy("hash").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
                    .where("group_size > 1"), "copies")
    own = [F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
           F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size")]
    grouped = candidates.join(groups, "hash", "left").select("id", "also", *own)
    single = hashed.where("hash IS NULL").select("id", "also", F.col("id").alias("keep_id"),
                                                 F.lit(1).cast("long").alias("group_size"))
    return grouped.union(single).select(
        F.col("id").alias(doc_id), *[F.col("also")[name].alias(name) for name in names], "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"))
