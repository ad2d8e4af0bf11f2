"""A settlement that can be stopped at any point and restarted.

The job runs in recorded steps. First the material totals are written, which
is the only step that reads the movements; then the prepared orders, with a
bucket of the order id. Then the lines are settled a group of buckets at a
time. Every step writes into a fresh folder of its own and is recorded, with
that folder, only after its write has committed. A restart skips recorded
steps and redoes the others into new folders; the result reads exactly the
recorded folders, so no line is lost or read twice and nothing an
interrupted attempt wrote is ever read (nor deleted).

The work folder is keyed by a fingerprint of the input files (path, size,
modification time) and the library version: a restart with the same inputs
resumes, while changed inputs start a fresh run.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldpay import __version__
from fieldpay.operators import prepare as prep
from fieldpay.operators.settle import settle
from fieldpay.plans.settlement import inputs, lines_schema
from fieldpay.plans.statements import settlement_sql
from fieldpay.sources.sinks import job_dir, read_table, write_table
from fieldpay.sources.tables import INPUT_NAMES

SETTLEMENT_RESTART_SQL = settlement_sql("SELECT * FROM lines")

_STEP_SCHEMA = T.StructType([T.StructField("STEP", T.StringType()),
                            T.StructField("OUTPUT", T.StringType())])


class Progress:
    """Steps of a job recorded as done, each with the folder holding its output.

    Records are tiny datasets in the work folder, one per recorded step; a
    job has a handful of steps, so reading them back is bounded.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def done(self) -> dict[str, str]:
        try:
            df = (self.spark.read.schema(_STEP_SCHEMA).option("recursiveFileLookup", "true")
                  .parquet(self.folder))
        except AnalysisException:
            return {}
        return {r.STEP: r.OUTPUT for r in df.collect() if r.OUTPUT}

    def mark(self, step: str, output: str) -> None:
        row = self.spark.createDataFrame([(step, output)], _STEP_SCHEMA)
        write_table(row.coalesce(1), posixpath.join(self.folder, f"{step}-{_attempt()}"))


def _attempt() -> str:
    return uuid.uuid4().hex[:12]


def input_fingerprint(spark: SparkSession, input_dir: str) -> str:
    """A digest of the path, size and modification time of every file of the four
    inputs, and of the library version (so a run is never resumed across a
    change of inputs or rules). Other files in the folder have no effect.

    Spark lists the files (contents are not read) and folds them into one row:
    an order-independent XOR of per-file hashes, the file count and the latest
    change, so no list of files is gathered anywhere.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .load(posixpath.join(input_dir, f"{{{','.join(INPUT_NAMES)}}}{{,.parquet,.csv,.xlsx}}"))
               .select("path", "length", "modificationTime"))
    row = listing.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h"),
        F.count(F.lit(1)).alias("n"),
        F.max("modificationTime").cast("string").alias("t"),
    ).first()
    text = f"fieldpay {__version__}|{row['h']}|{row['n']}|{row['t']}"
    return hashlib.sha256(text.encode()).hexdigest()[:20]


def _bucket(buckets: int) -> F.Column:
    """The bucket of an order id, by the hash that Spark deals out joined rows with.

    So each task of the join on the id holds few buckets and writes few files.
    """
    return F.pmod(F.hash("PET_ATIS"), F.lit(buckets)).cast("int")


def resumable_settlement(spark: SparkSession, input_dir: str, work_dir: str,
                         buckets: int = 16, groups: int = 4,
                         on_step: Callable[[str], None] | None = None) -> DataFrame:
    """Settle in recorded steps under ``work_dir``, resuming any earlier attempt.

    ``on_step`` is called with each step's name once it is recorded.
    """
    progress = Progress(spark, posixpath.join(work_dir, "_progress"))
    done = progress.done()
    notify = on_step or (lambda step: None)
    p = prep.prepare(inputs(spark, input_dir))

    if "totals" not in done:
        path = posixpath.join(work_dir, "totals", _attempt())
        write_table(p.totals, path)
        progress.mark("totals", path)
        done["totals"] = path
        notify("totals")
    totals = read_table(spark, done["totals"], p.totals.schema)

    orders_schema = T.StructType(p.orders.schema.fields + [T.StructField("BUCKET", T.IntegerType())])
    if "prepared" not in done:
        orders = prep.prepared_orders(p.closures, totals, p.tariff, p.materials, p.small_tariff, p.closure_counts)
        path = posixpath.join(work_dir, "prepared", _attempt())
        write_table(orders.withColumn("BUCKET", _bucket(buckets)), path, partition_by=("BUCKET",))
        progress.mark("prepared", path)
        done["prepared"] = path
        notify("prepared")

    for g in range(groups):
        step = f"lines-{g}"
        if step in done:
            continue
        members = [b for b in range(buckets) if b % groups == g]
        orders = (read_table(spark, done["prepared"], orders_schema)
                  .filter(F.col("BUCKET").isin(members)).drop("BUCKET"))
        part = prep.Prepared(p.closures, p.totals, orders, p.tariff, p.materials, p.small_tariff)
        path = posixpath.join(work_dir, "lines", f"{step}-{_attempt()}")
        write_table(settle(part), path)
        progress.mark(step, path)
        done[step] = path
        notify(step)

    paths = [done[f"lines-{g}"] for g in range(groups)]
    return spark.read.schema(lines_schema()).parquet(*paths)


def settlement_restart(spark: SparkSession, input_dir: str) -> DataFrame:
    """The restartable settlement of the inputs in a folder, resuming if interrupted."""
    work = job_dir(spark, "restart", input_fingerprint(spark, input_dir))
    return resumable_settlement(spark, input_dir, work)
