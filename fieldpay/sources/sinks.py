"""Writing result tables and reading them back.

Results go to a folder shared by the whole cluster: ``spark.fieldpay.outputDir``
when set, else the session's ``spark.checkpoint.dir``. Every run of a job
writes into a fresh folder of its own, so a newer result supersedes an older
one without anything being deleted, and writes refuse to replace an existing
path. Writes go through Spark's commit protocol, so a failed or killed write
never leaves half a table visible to readers.
"""

from __future__ import annotations

import datetime
import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class EmptyResultError(RuntimeError):
    """A job that must produce rows produced none."""


def output_root(spark: SparkSession) -> str:
    """The shared folder under which jobs write their tables."""
    root = spark.conf.get("spark.fieldpay.outputDir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared output folder: set spark.fieldpay.outputDir or spark.checkpoint.dir")
    return root.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for a job, under the shared output folder."""
    return posixpath.join(output_root(spark), "fieldpay", *parts)


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for one run of a job: ``<job folder>/<time>-<random id>``."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return posixpath.join(job_dir(spark, *parts), f"{stamp}-{uuid.uuid4().hex[:12]}")


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                fmt: str = "parquet", **options) -> None:
    """Write ``df`` as a new table at ``path``; an existing path is an error.

    With ``partition_by``, only values present get a partition folder, so an
    empty group (an empty segment) is never written.
    """
    writer = df.write.mode("errorifexists").format(fmt)
    for key, value in options.items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def new_version(target: str) -> str:
    """A fresh folder for the next version of the result kept at ``target``."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return posixpath.join(target.rstrip("/"), f"{stamp}-{uuid.uuid4().hex[:12]}")


def make_current(spark: SparkSession, target: str, version: str) -> None:
    """Record a completely written version as the current result at ``target``.

    Until then, readers keep getting the version recorded before; no version is deleted.
    """
    record = spark.createDataFrame([(posixpath.basename(version),)], "version string")
    record.coalesce(1).write.mode("append").parquet(posixpath.join(target.rstrip("/"), "versions"))


def current_version(spark: SparkSession, target: str) -> str:
    """The folder of the current result at ``target``: the latest version recorded."""
    recorded = spark.read.schema("version string").parquet(posixpath.join(target.rstrip("/"), "versions"))
    return posixpath.join(target.rstrip("/"), recorded.agg({"version": "max"}).first()[0])


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str = "parquet", **options) -> DataFrame:
    """Read a written table with its explicit schema, columns in schema order.

    Partition columns are part of the schema, so an empty partitioned table
    still reads as an empty DataFrame of the right shape.
    """
    reader = spark.read.format(fmt).schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path).select(*[f"`{f.name}`" for f in schema.fields])


def written_nothing(table: DataFrame) -> bool:
    """Whether a table just written with ``partition_by`` holds no rows.

    A partitioned write creates data files only for rows it writes, so the
    file listing (no Spark job) tells an empty result apart.
    """
    return len(table.inputFiles()) == 0
