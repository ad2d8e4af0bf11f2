"""Report tables kept current while settlement lines are appended.

A streaming aggregation (state per key in Spark's state store, update output
mode) emits, each micro-batch, the new totals of the keys it touched; they
are upserted into a changelog table keyed by the report key. No watermark is
set, so a late-reported day simply updates its own row and is never dropped;
the state holds one row per key (days, technicians), not per line.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fieldpay.plans.settlement import lines_schema
from fieldpay.streaming.changelog import append_version, current, take_snapshot

#: Partitions of the state. Each opens and commits its files in every micro-batch, however few its
#: keys are, so a state with a row per day or technician is kept in few of them.
STATE_PARTITIONS = 8


def stream_lines(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Settlement lines read as a stream of appended Parquet files."""
    return (spark.readStream.schema(lines_schema()).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def maintain(stream: DataFrame, key: Column, aggs: Sequence[Column], table: str,
             checkpoint: str, available_now: bool = True,
             state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Keep ``table`` equal to ``stream.groupBy(key).agg(aggs)`` as the stream grows.

    A restarted query keeps the number of state partitions it began with.
    """
    totals = stream.groupBy(key).agg(*aggs)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        append_version(batch, table, batch_id)
        take_snapshot(batch.sparkSession, table, totals.columns[:1], totals.schema, batch_id)

    writer = (totals.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    # A query takes over the session's settings as it starts, and has no other way to be told this one.
    conf, name = stream.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(name)
    conf.set(name, state_partitions)
    try:
        return writer.start()
    finally:
        conf.set(name, before)


DAILY_SCHEMA = T.StructType([T.StructField("FECHA", T.DateType()),
                             T.StructField("BAREMOS", T.DoubleType()),
                             T.StructField("NUM_ORDENES", T.LongType())])

TECHNICIAN_SCHEMA = T.StructType([T.StructField("NOMBRE_TECNICO", T.StringType()),
                                  T.StructField("BAREMOS", T.DoubleType()),
                                  T.StructField("FACTURA", T.DoubleType())])


def daily_points(lines: DataFrame, state_dir: str) -> StreamingQuery:
    """Points and line count per close day, upserted per batch."""
    return maintain(
        lines,
        F.to_date("FECHA_DE_CIERRE_FINAL").alias("FECHA"),
        [F.sum("BAREMOS").alias("BAREMOS"), F.count(F.lit(1)).alias("NUM_ORDENES")],
        posixpath.join(state_dir, "table"), posixpath.join(state_dir, "_checkpoint"))


def technician_totals(lines: DataFrame, state_dir: str) -> StreamingQuery:
    """Points and money per technician, upserted per batch."""
    return maintain(
        lines,
        F.col("NOMBRE_TECNICO"),
        [F.sum("BAREMOS").alias("BAREMOS"),
         F.coalesce(F.sum("FACTURA"), F.lit(0.0)).alias("FACTURA")],
        posixpath.join(state_dir, "table"), posixpath.join(state_dir, "_checkpoint"))


def table(spark: SparkSession, state_dir: str, key: Sequence[str], schema: T.StructType) -> DataFrame:
    """The maintained table: the latest totals of every key."""
    return current(spark, posixpath.join(state_dir, "table"), key, schema)


def run_daily_points(spark: SparkSession, lines_path: str, state_dir: str,
                     files_per_batch: int = 1) -> DataFrame:
    """Consume the appended lines available now and return the daily table."""
    daily_points(stream_lines(spark, lines_path, files_per_batch), state_dir).awaitTermination()
    return table(spark, state_dir, ["FECHA"], DAILY_SCHEMA)


def run_technician_totals(spark: SparkSession, lines_path: str, state_dir: str,
                          files_per_batch: int = 1) -> DataFrame:
    """Consume the appended lines available now and return the technician table."""
    technician_totals(stream_lines(spark, lines_path, files_per_batch), state_dir).awaitTermination()
    return table(spark, state_dir, ["NOMBRE_TECNICO"], TECHNICIAN_SCHEMA)
