"""Settling closures and movements that arrive as streams.

A settlement is decomposable by order: every join is on the stripped order id
or on a static lookup. So each micro-batch only needs to re-settle the orders
it touched. Per batch the job

1. stages the new closures and the batch's billable material totals (already
   classified and summed per order group, so a hot order adds one row per
   batch, not one per movement) in one folder per batch, so a re-run batch
   overwrites its own staging; rows are clustered by a bucket of the order
   id, so reading the touched buckets skips row groups by their statistics;
2. re-settles the touched orders from everything staged for them (reading
   only their buckets), with the batch job's own operators;
3. appends the touched orders' new lines, plus a removal marker per touched
   order, to a changelog versioned by batch id.

The current settlement is the latest version of every order. A closure seen
twice earns nothing and a movement arriving after its closure revises the
order's lines, exactly as in a batch settlement of everything received.
Restarting the query resumes from its checkpoint; batches are idempotent.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fieldpay.functions.text import strip_unicode
from fieldpay.operators import prepare as prep
from fieldpay.operators.lookup import fits
from fieldpay.operators.rules import SEGMENTS, Segment
from fieldpay.operators.settle import settle
from fieldpay.plans.settlement import lines_schema
from fieldpay.schema import CIERRES, CONSUMO, MATERIAL_KEY, MATERIALS
from fieldpay.sources.sinks import read_table
from fieldpay.sources.tables import conform
from fieldpay.streaming.changelog import REMOVED, append_version, current, take_snapshot

_KEY = "_ORDER"


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(_KEY), F.lit(buckets)).cast("int")


class StreamingSettlement:
    """Maintains settlement lines under ``state_dir`` from two appended streams."""

    def __init__(self, spark: SparkSession, homologado: DataFrame, baremo: DataFrame,
                 state_dir: str, buckets: int = 1024, materials: Sequence[str] = MATERIALS,
                 segments: Sequence[Segment] = SEGMENTS):
        self.spark = spark
        self.state_dir = state_dir
        self.buckets = buckets
        self.materials = tuple(materials)
        self.segments = tuple(segments)
        self.small_mapping, self.small_tariff = fits(homologado, baremo)
        self.homologado = homologado
        self.tariff = prep.tariff_table(baremo)
        self.closures_path = posixpath.join(state_dir, "closures")
        self.totals_path = posixpath.join(state_dir, "totals")
        self.lines_path = posixpath.join(state_dir, "lines")

    # ------------------------------------------------------------ stream side

    def tagged_stream(self, cierres_stream: DataFrame, consumo_stream: DataFrame) -> DataFrame:
        """One stream of closures and classified billable movements, tagged by kind."""
        closures = prep.clean_closures(conform(cierres_stream, "cierres"))
        movements = prep.classify(
            prep.billable_movements(prep.clean_movements(conform(consumo_stream, "consumo"))),
            self.homologado, small=self.small_mapping)
        movements = movements.select(*MATERIAL_KEY, "HOMOLOGADO", "CANTIDAD")
        closure_struct = F.struct(*closures.columns)
        movement_struct = F.struct(*movements.columns)
        return (
            closures.select(F.lit("C").alias("KIND"), closure_struct.alias("C"),
                            F.lit(None).cast(movements.schema).alias("M"))
            .unionByName(
                movements.select(F.lit("M").alias("KIND"),
                                 F.lit(None).cast(closures.schema).alias("C"),
                                 movement_struct.alias("M")))
        )

    def start(self, cierres_stream: DataFrame, consumo_stream: DataFrame, checkpoint: str,
              available_now: bool = True) -> StreamingQuery:
        writer = (self.tagged_stream(cierres_stream, consumo_stream).writeStream
                  .foreachBatch(self.process_batch).option("checkpointLocation", checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    # ------------------------------------------------------------- per batch

    def _staged_schema(self, schema: T.StructType) -> T.StructType:
        return T.StructType(schema.fields + [
            T.StructField(_KEY, T.StringType()), T.StructField("BUCKET", T.IntegerType()),
            T.StructField("BATCH", T.LongType())])

    def _stage(self, df: DataFrame, path: str, batch_id: int) -> None:
        keyed = df.withColumn(_KEY, strip_unicode(F.col("PET_ATIS")))
        (keyed.withColumn("BUCKET", _bucket(self.buckets)).withColumn("BATCH", F.lit(batch_id))
         .sortWithinPartitions("BUCKET", _KEY)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("BATCH").parquet(path))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            closures = batch.filter(F.col("KIND") == "C").select("C.*")
            movements = batch.filter(F.col("KIND") == "M").select("M.*")
            totals = prep.material_totals(movements, self.materials)
            self._stage(closures, self.closures_path, batch_id)
            self._stage(totals, self.totals_path, batch_id)

            touched = (closures.select(strip_unicode(F.col("PET_ATIS")).alias(_KEY))
                       .unionByName(totals.select(strip_unicode(F.col("PET_ATIS")).alias(_KEY)))
                       .filter(F.col(_KEY).isNotNull()).distinct()
                       .withColumn("BUCKET", _bucket(self.buckets)))
            touched = touched.persist()
            # At most one value per bucket: a bounded list, pushed to the staged scans.
            buckets = [r.BUCKET for r in touched.select("BUCKET").distinct().collect()]
            if buckets:
                self._resettle(touched, buckets, batch_id)
            touched.unpersist()
        finally:
            batch.unpersist()

    def _resettle(self, touched: DataFrame, buckets: list[int], batch_id: int) -> None:
        closure_schema = self._staged_schema(prep_closure_schema())
        totals_schema = self._staged_schema(totals_schema_for(self.materials))
        keys = touched.select(_KEY)
        staged_closures = (read_table(self.spark, self.closures_path, closure_schema)
                           .filter(F.col("BUCKET").isin(buckets))
                           .join(keys, _KEY, "left_semi"))
        staged_totals = (read_table(self.spark, self.totals_path, totals_schema)
                         .filter(F.col("BUCKET").isin(buckets))
                         .join(keys, _KEY, "left_semi"))
        totals = staged_totals.groupBy(*MATERIAL_KEY).agg(
            *[F.sum(m).alias(m) for m in self.materials])
        closures = staged_closures.drop(_KEY, "BUCKET", "BATCH")
        orders = prep.prepared_orders(closures, totals, self.tariff, self.materials,
                                      self.small_tariff)
        p = prep.Prepared(closures, totals, orders, self.tariff, self.materials, self.small_tariff)
        lines = settle(p, self.segments).withColumn(_KEY, F.col("PET_ATIS")).withColumn(
            REMOVED, F.lit(False))
        markers = touched.select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in lines_schema(self.materials)],
            _KEY, F.lit(True).alias(REMOVED))
        append_version(lines.unionByName(markers), self.lines_path, batch_id)
        take_snapshot(self.spark, self.lines_path, [_KEY], self._logged_schema(), batch_id)

    # ----------------------------------------------------------------- reads

    def _logged_schema(self) -> T.StructType:
        return T.StructType(lines_schema(self.materials).fields + [
            T.StructField(_KEY, T.StringType()), T.StructField(REMOVED, T.BooleanType())])

    def lines(self) -> DataFrame:
        """The current settlement lines: the latest version of every touched order."""
        return current(self.spark, self.lines_path, [_KEY], self._logged_schema()).drop(_KEY)


def prep_closure_schema() -> T.StructType:
    """Schema of a cleaned closure row."""
    from fieldpay.schema import CLOSURE_COLUMNS

    renamed = {"MEDIO_DE_ACCESO": "XA_ACCESS_TECHNOLOGY", "ACTUACION": "XA_ACTUACION"}
    return T.StructType([T.StructField(c, CIERRES[renamed.get(c, c)].dataType)
                         for c in CLOSURE_COLUMNS])


def totals_schema_for(materials: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in MATERIAL_KEY]
                        + [T.StructField(m, T.DoubleType()) for m in materials])


def stream_inputs(spark: SparkSession, cierres_path: str, consumo_path: str,
                  files_per_batch: int | tuple[int, int] = 1) -> tuple[DataFrame, DataFrame]:
    """Closures and movements read as streams of appended Parquet files.

    ``files_per_batch``: how many a micro-batch takes of each, or of closures and of movements.
    """
    def read(path, schema, files):
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", files).parquet(path)
    closures, movements = files_per_batch if isinstance(files_per_batch, tuple) else (files_per_batch,) * 2
    return read(cierres_path, CIERRES, closures), read(consumo_path, CONSUMO, movements)


def run_streaming_settlement(spark: SparkSession, cierres_path: str, consumo_path: str,
                             homologado: DataFrame, baremo: DataFrame, state_dir: str,
                             files_per_batch: int | tuple[int, int] = 1) -> DataFrame:
    """Consume everything available in both folders, then return the current lines.

    Running it again with the same ``state_dir`` resumes from the checkpoint
    and only processes files that arrived since.
    """
    job = StreamingSettlement(spark, homologado, baremo, state_dir)
    cierres, consumo = stream_inputs(spark, cierres_path, consumo_path, files_per_batch)
    query = job.start(cierres, consumo, posixpath.join(state_dir, "_checkpoint"))
    query.awaitTermination()
    return job.lines()
