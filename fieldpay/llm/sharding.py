"""Deal records into shards of near-equal size through fixed virtual slots.

A record's slot comes from a hash and never changes. What decides its shard is a
small map from slots to shards, made from the bytes per slot and kept in versions:
rebalancing, or adding a shard, edits the map and moves whole slots, so few records
move and every earlier layout can still be read.

Equal texts share a slot. Only a text whose copies alone would fill a good part of a
shard is spread over the slots by record id.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from fieldpay.sources.sinks import read_table, write_table

SLOTS = 8192
#: Bytes that a record takes besides its text.
RECORD_BYTES = 16
#: A group of copies larger than this share of a mean shard is spread.
SPREAD = 0.25

MAP_SCHEMA = T.StructType([T.StructField("virtual_slot", T.IntegerType()), T.StructField("shard", T.IntegerType())])


def in_slots(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shards: int = 40,
             slots: int = SLOTS) -> DataFrame:
    """Each record's ``size``, ``text_crc32`` and ``virtual_slot``. A null text counts as empty."""
    chosen = docs.select(
        F.col(doc_id).alias("id"), (F.octet_length(F.coalesce(text, F.lit(""))) + F.lit(RECORD_BYTES)).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(F.coalesce(text, F.lit(""))).alias("copy"))
    copies = chosen.groupBy("copy").agg(F.sum("size").alias("bytes"), F.count("*").alias("records"))
    total = chosen.agg(F.sum("size")).first()[0] or 0
    # Fewer than shards / SPREAD groups can be so large, so their list is safe to broadcast.
    large = copies.where((F.col("bytes") > F.lit(SPREAD * total / shards)) & (F.col("records") > 1)).select(
        "copy", F.lit(True).alias("spread"))
    key = F.when(F.col("spread"), F.xxhash64("copy", "id")).otherwise(F.col("copy"))
    return (chosen.join(F.broadcast(large), "copy", "left")
            .select("id", "size", "text_crc32", F.pmod(key, F.lit(slots)).cast("int").alias("virtual_slot")))


def slot_bytes(records: DataFrame) -> dict[int, int]:
    """Bytes per virtual slot: one figure for each slot in use, whatever the number of records."""
    return {r.virtual_slot: r.bytes for r in records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect()}


def balanced_map(sizes: Mapping[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """Assign slots to shards, the largest slot first, each to the shard with the fewest bytes."""
    loads = [(0, s) for s in range(shards)]
    out = {}
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        load, shard = heapq.heappop(loads)
        out[slot] = shard
        heapq.heappush(loads, (load + sizes.get(slot, 0), shard))
    return out


def rebalanced_map(current: Mapping[int, int], sizes: Mapping[int, int], shards: int,
                   tolerance: float = 0.02) -> dict[int, int]:
    """Edit a map for new sizes or more shards: move slots from the fullest shard to the
    emptiest while that brings them nearer, until all are within the tolerance of the mean."""
    out = dict(current)
    held: dict[int, list[int]] = {s: [] for s in range(shards)}
    for slot, shard in out.items():
        held[shard].append(slot)
    loads = {s: sum(sizes.get(x, 0) for x in held[s]) for s in held}
    mean = sum(loads.values()) / shards
    while True:
        full, empty = max(loads, key=loads.get), min(loads, key=loads.get)
        gap = loads[full] - loads[empty]
        movable = [x for x in held[full] if 0 < sizes.get(x, 0) < gap]
        if not movable or max(loads[full] - mean, mean - loads[empty]) <= tolerance * mean:
            return out
        slot = min(movable, key=lambda x: (abs(sizes[x] - min(loads[full] - mean, mean - loads[empty])), x))
        held[full].remove(slot)
        held[empty].append(slot)
        out[slot] = empty
        loads[full] -= sizes[slot]
        loads[empty] += sizes[slot]


def map_table(spark: SparkSession, shard_of: Mapping[int, int]) -> DataFrame:
    """A map as a table (virtual_slot, shard)."""
    return spark.createDataFrame(sorted(shard_of.items()), MAP_SCHEMA).coalesce(1)


def save_map(spark: SparkSession, shard_of: Mapping[int, int], folder: str, version: int) -> None:
    """Keep a map as a new version; an existing version is never replaced."""
    write_table(map_table(spark, shard_of), f"{folder.rstrip('/')}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int) -> dict[int, int]:
    """A version of the map."""
    rows = read_table(spark, f"{folder.rstrip('/')}/version={version}", MAP_SCHEMA).collect()
    return {r.virtual_slot: r.shard for r in rows}


def latest_version(spark: SparkSession, folder: str) -> int:
    """The number of the latest version of the map; 0 if the folder has none yet."""
    try:
        versions = spark.read.schema(T.StructType([*MAP_SCHEMA, T.StructField("version", T.IntegerType())])).parquet(folder)
        return versions.agg(F.max("version")).first()[0] or 0
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def place(records: DataFrame, shard_of: Mapping[int, int]) -> DataFrame:
    """Add each record's ``shard`` and its ``position`` there, counted from 0 without gaps.

    Records are numbered within their virtual slot, after the shard's earlier slots, so no
    task sees a whole shard.
    """
    shards = F.broadcast(map_table(records.sparkSession, shard_of))  # one row per virtual slot
    counts = records.groupBy("virtual_slot").agg(F.count("*").alias("records")).join(shards, "virtual_slot")
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("virtual_slot", "shard", F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("virtual_slot").orderBy("id", "text_crc32", "size")
    return (records.withColumn("number", F.row_number().over(within)).join(F.broadcast(starts), "virtual_slot")
            .withColumn("position", F.col("start") + F.col("number") - 1).drop("start", "number"))


def shard_records(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shards: int = 40,
                  slots: int = SLOTS, maps: str | None = None) -> DataFrame:
    """Deal all records into ``shards`` shards of near-equal bytes.

    ``maps`` names a folder that keeps the versions of the map. The latest one is edited for the
    records' sizes and saved as the next version, so records of an earlier run mostly stay in
    their shards; its number of slots holds, and ``shards`` can't be fewer than it has. Without
    a folder, all slots are dealt anew.

    Returns one row per record: the id, ``size``, ``text_crc32``, ``virtual_slot``, ``shard``
    and ``position``. Null and repeated ids are records like any other.
    """
    spark = docs.sparkSession
    version = latest_version(spark, maps) if maps else 0
    current = load_map(spark, maps, version) if version else None
    if current and max(current.values()) >= shards:
        raise ValueError(f"the map in {maps} has more than {shards} shards")
    records = in_slots(docs, doc_id, text, shards, len(current) if current else slots)
    sizes = slot_bytes(records)
    shard_of = rebalanced_map(current, sizes, shards) if current else balanced_map(sizes, shards, slots)
    if maps:
        save_map(spark, shard_of, maps, version + 1)
    return place(records, shard_of).withColumnRenamed("id", doc_id)
