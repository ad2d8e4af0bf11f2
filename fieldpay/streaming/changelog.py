"""Keyed tables maintained from a stream as an append-only changelog.

Each micro-batch appends the new state of the keys it touched, tagged with
its batch id, into its own partition; re-running a batch (after a restart)
overwrites that partition, so the log stays exactly-once. The current table
is the latest version of every key; a key whose latest entry is a removal
marker is absent. Readers never see a half-written batch, because each batch
commits through Spark's file commit protocol.

Every few batches the current table is also written as a snapshot beside the
log. A reader takes the latest snapshot and the batches after it, so what it
reads is bounded by the table's size, not by the stream's age.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION = "_VERSION"
REMOVED = "_REMOVED"
#: Batches from one snapshot to the next.
SNAPSHOT_EVERY = 20


def append_version(rows: DataFrame, path: str, version: int) -> None:
    """Record ``rows`` as the state of their keys as of ``version`` (idempotent per version)."""
    (rows.withColumn(VERSION, F.lit(version).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(VERSION).parquet(path))


def current(spark: SparkSession, path: str, key: Sequence[str], schema: T.StructType,
            before: int | None = None) -> DataFrame:
    """The latest recorded rows of every key, removal markers dropped.

    ``schema`` lists the logged columns (without the version column). Several
    rows may share a key and version: together they are that key's state.
    Snapshots taken at ``before`` or later are left aside.
    """
    full = T.StructType(schema.fields + [T.StructField(VERSION, T.LongType())])
    try:
        log = spark.read.schema(full).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema).drop(REMOVED)
    snapshots = _snapshots(spark, path, full)
    if snapshots is not None:
        usable = snapshots if before is None else snapshots.filter(F.col(VERSION) < before)
        last = usable.agg(F.max(VERSION)).first()[0]
        if last is not None:
            log = log.filter(F.col(VERSION) > last).unionByName(snapshots.filter(F.col(VERSION) == last))
    latest = log.groupBy(*key).agg(F.max(VERSION).alias(VERSION))
    rows = log.join(latest, list(key) + [VERSION], "left_semi")
    if REMOVED in schema.fieldNames():
        rows = rows.filter(~F.col(REMOVED)).drop(REMOVED)
    return rows.drop(VERSION)


def _snapshots(spark: SparkSession, path: str, full: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(full).parquet(f"{path}-snapshots")
    except AnalysisException:
        return None


def take_snapshot(spark: SparkSession, path: str, key: Sequence[str], schema: T.StructType,
                  version: int, every: int = SNAPSHOT_EVERY) -> None:
    """After each ``every``-th version, write the table as of ``version`` beside the log.

    A batch that runs again replaces its own snapshot, made from the one before it.
    """
    if (version + 1) % every:
        return
    rows = current(spark, path, key, schema, before=version)
    if REMOVED in schema.fieldNames():
        rows = rows.withColumn(REMOVED, F.lit(False))
    append_version(rows, f"{path}-snapshots", version)
