"""Export jobs: delimited text, segment partitions and the settlement bundle.

Each job settles once into a written table and exports from that table, so
the settlement is never recomputed per output and an empty result can be
detected from the written table without running the plan twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldpay.operators import prepare as prep
from fieldpay.operators.rules import SEGMENTS
from fieldpay.operators.settle import segment_lines, settle
from fieldpay.plans.settlement import inputs, lines_schema, write_lines
from fieldpay.plans.statements import settlement_sql
from fieldpay.schema import ORDER_COLUMNS, MATERIALS
from fieldpay.sources.delimited import read_delimited, write_delimited
from fieldpay.sources.sinks import (current_version, job_dir, make_current, new_version, read_table,
                                    run_dir, write_table, written_nothing)

SETTLEMENT_CSV_EXPORT_SQL = settlement_sql("SELECT * FROM lines")

SEGMENT_PARTITIONED_EXPORT_SQL = settlement_sql(
    "SELECT SEGMENT, count(*)::BIGINT AS FILAS FROM lines GROUP BY 1")

SETTLEMENT_BUNDLE_EXPORT_SQL = settlement_sql("""
SELECT 'Liquidacion Final' AS DATASET, count(*)::BIGINT AS FILAS FROM lines
UNION ALL
SELECT 'Cierres', count(*)::BIGINT FROM (SELECT DISTINCT * EXCLUDE (CONCEPTO, FLAG) FROM prepared)
UNION ALL
SELECT 'Consumo Pivot', count(*)::BIGINT FROM tot
UNION ALL
SELECT SEGMENT, count(*)::BIGINT FROM lines GROUP BY SEGMENT""")

def export_table(df: DataFrame, path: str, fmt: str = "csv") -> bool:
    """Export a whole table (lines, a report, a segment or a base table) to ``path``.

    Delimited text with a header (``csv``) or Parquet; an empty table is not
    written. Returns whether anything was written.
    """
    if df.isEmpty():
        return False
    if fmt == "csv":
        write_delimited(df, path)
    else:
        write_table(df, path, fmt=fmt)
    return True


def settle_to_table(spark: SparkSession, input_dir: str, path: str) -> DataFrame:
    """Settle the inputs into a lines table partitioned by segment and read it back."""
    p = prep.prepare(inputs(spark, input_dir))
    return write_lines(settle(p), path)


def settlement_csv_export(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export the lines as header-carrying text, replacing the previous export.

    The new export takes the place of the one at ``output_dir`` (default: a folder
    under the shared one) once it is complete; see :func:`current_csv_export`.
    Nothing is written when there are no lines, and the previous export then stays.
    Returns this run's export read back with the settlement schema.
    """
    table = settle_to_table(spark, input_dir, run_dir(spark, "exports", "lines"))
    if written_nothing(table):
        return spark.createDataFrame([], lines_schema())
    target = output_dir or job_dir(spark, "exports", "settlement_csv")
    out = new_version(target)
    write_delimited(table, out)
    make_current(spark, target, out)
    return read_delimited(spark, out, lines_schema())


def current_csv_export(spark: SparkSession, output_dir: str | None = None) -> DataFrame:
    """The lines of the latest complete text export at ``output_dir``."""
    target = output_dir or job_dir(spark, "exports", "settlement_csv")
    return read_delimited(spark, current_version(spark, target), lines_schema())


def read_partition(spark: SparkSession, path: str, column: str, value: str,
                   schema: T.StructType) -> DataFrame | None:
    """One partition of a partitioned table read alone; None when it was not written."""
    try:
        return (spark.read.schema(schema).option("basePath", path)
                .parquet(f"{path}/{column}={value}"))
    except AnalysisException:
        return None


def segment_partitioned_export(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write lines partitioned by segment; count each written partition read alone."""
    path = run_dir(spark, "exports", "by_segment")
    settle_to_table(spark, input_dir, path)
    schema = lines_schema()
    counts = None
    for seg in SEGMENTS:
        part = read_partition(spark, path, "SEGMENT", seg.name, schema)
        if part is None:
            continue
        c = part.agg(F.count(F.lit(1)).alias("FILAS")).select(
            F.lit(seg.name).alias("SEGMENT"), "FILAS")
        counts = c if counts is None else counts.unionByName(c)
    if counts is None:
        return spark.createDataFrame([], "SEGMENT string, FILAS bigint")
    return counts


def _prepared_wide(orders: DataFrame, materials=MATERIALS) -> DataFrame:
    """Prepared orders, one row each, with their concept flags as a map."""
    flags = prep.concept_flags()
    return orders.select(*ORDER_COLUMNS, *materials, flags.alias("FLAGS"))


def settlement_bundle_export(spark: SparkSession, input_dir: str) -> DataFrame:
    """Batch settlement writing its whole result bundle, one dataset per member.

    Material totals and prepared orders are written first and the settlement
    reads the written prepared orders, so each member is computed once. Each
    non-empty segment gets its own dataset holding its own lines. Returns the
    row count of every written dataset, read back from storage.
    """
    root = run_dir(spark, "bundle")
    p = prep.prepare(inputs(spark, input_dir))

    totals_path = f"{root}/Consumo Pivot"
    write_table(p.totals, totals_path)
    totals = read_table(spark, totals_path, p.totals.schema)

    orders_path = f"{root}/_prepared"
    write_table(p.orders, orders_path)
    orders = read_table(spark, orders_path, p.orders.schema)
    cierres_path = f"{root}/Cierres"
    write_table(_prepared_wide(orders), cierres_path)
    cierres = spark.read.parquet(cierres_path)

    final_path = f"{root}/Liquidacion Final"
    lines = write_lines(settle(prep.Prepared(p.closures, totals, orders, p.tariff, p.materials,
                                             p.small_tariff)), final_path)

    parts = [("Liquidacion Final", lines), ("Cierres", cierres), ("Consumo Pivot", totals)]
    seg_schema = lines_schema(with_invoice=False)
    present = {r.SEGMENT for r in lines.select("SEGMENT").distinct().collect()}
    for seg in SEGMENTS:
        if seg.name in present:
            write_table(segment_lines(lines, seg.name), f"{root}/{seg.name}")
            parts.append((seg.name, read_table(spark, f"{root}/{seg.name}", seg_schema)))
    out = None
    for name, df in parts:
        c = df.agg(F.count(F.lit(1)).alias("FILAS")).select(F.lit(name).alias("DATASET"), "FILAS")
        out = c if out is None else out.unionByName(c)
    return out
