"""Settlement jobs: each takes a Spark session and the folder holding the inputs.

The lazy builders (``settlement_lines`` and friends) return plans; the jobs
that must leave a table behind (``settlement_run``, the segment jobs) write
it to the shared output folder and return it read back, which also cuts the
lineage for whatever runs on the result next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldpay.operators import prepare as prep
from fieldpay.operators.rules import SEGMENTS, Segment
from fieldpay.operators.settle import rule_results, segment_lines, settle
from fieldpay.schema import LINE_SCHEMA, MATERIALS, WIRES, line_columns
from fieldpay.plans.statements import settlement_sql
from fieldpay.sources.sinks import (EmptyResultError, current_version, job_dir, make_current,
                                    new_version, read_table, run_dir, write_table,
                                    written_nothing)
from fieldpay.sources.tables import (INPUT_NAMES, Inputs, column_check, load_inputs,
                                     read_input, require_columns)

#: Close times as spreadsheets show them: day first, the fraction only when there is one.
WORKBOOK_TIMES = "dd/MM/yyyy HH:mm:ss[.SSSSSS]"


def inputs(spark: SparkSession, input_dir: str, *names: str, timestamp_format: str | None = None) -> Inputs:
    """The named inputs (all four by default), validated up front: every missing column is
    named at once."""
    return load_inputs(spark, input_dir, True, timestamp_format, names or INPUT_NAMES)


def prepared(spark: SparkSession, input_dir: str, materials: Sequence[str] = MATERIALS,
             timestamp_format: str | None = None) -> prep.Prepared:
    return prep.prepare(inputs(spark, input_dir, timestamp_format=timestamp_format), materials)


def settlement_lines(spark: SparkSession, input_dir: str, segments: Sequence[Segment] = SEGMENTS,
                     materials: Sequence[str] = MATERIALS, smart_tv: Column | None = None,
                     timestamp_format: str | None = None) -> DataFrame:
    """The settlement lines as a lazy plan (nothing written)."""
    return settle(prepared(spark, input_dir, materials, timestamp_format), segments, smart_tv)


def lines_schema(materials: Sequence[str] = MATERIALS, with_invoice: bool = True) -> T.StructType:
    fields = {f.name: f for f in LINE_SCHEMA.fields}
    for m in materials:
        fields.setdefault(m, T.StructField(m, T.DoubleType()))
    return T.StructType([fields[c] for c in line_columns(materials, with_invoice)])


def write_lines(lines: DataFrame, path: str, materials: Sequence[str] = MATERIALS,
                with_invoice: bool = True) -> DataFrame:
    """Write lines, partitioned by segment, as a new table at ``path`` and read them back.

    Only segments with lines get a partition. The written table is the result:
    later reports scan it instead of recomputing the settlement.
    """
    write_table(lines, path, partition_by=("SEGMENT",))
    return read_table(lines.sparkSession, path, lines_schema(materials, with_invoice))


# SQL statements of the preparation and settlement steps.
CLEAN_CLOSURES_SQL = settlement_sql("SELECT * FROM clo_raw")
NULL_TOKEN_CLEANING_SQL = settlement_sql("SELECT * FROM mov")
BILLABLE_MOVEMENTS_SQL = settlement_sql("SELECT * FROM bill")
CLASSIFIED_MOVEMENTS_SQL = settlement_sql("SELECT * FROM cls")
MATERIAL_TOTALS_SQL = settlement_sql("SELECT * FROM tot")
PREPARED_ORDERS_SQL = settlement_sql("SELECT * FROM prepared")
SEGMENT_RULE_RESULTS_SQL = settlement_sql("SELECT * FROM results")
SETTLEMENT_RUN_SQL = settlement_sql("SELECT * FROM lines")
SETTLE_ALTAS_FIBRA_SQL = settlement_sql(
    "SELECT * EXCLUDE (FACTURA) FROM lines WHERE SEGMENT = 'ALTAS_FIBRA'")
SETTLE_POSVENTAS_FIBRA_SQL = settlement_sql(
    "SELECT * EXCLUDE (FACTURA) FROM lines WHERE SEGMENT = 'POSVENTAS_FIBRA'")
SETTLE_ALTAS_COBRE_SQL = settlement_sql(
    "SELECT * EXCLUDE (FACTURA) FROM lines WHERE SEGMENT = 'ALTAS_COBRE'")
SETTLE_POSVENTAS_COBRE_SQL = settlement_sql(
    "SELECT * EXCLUDE (FACTURA) FROM lines WHERE SEGMENT = 'POSVENTAS_COBRE'")
# The smart-TV variant binds the rule's smart-TV value to the order's field.
SETTLEMENT_WITH_SMART_TV_SQL = SETTLEMENT_RUN_SQL.replace(
    "NULL::VARCHAR = 'Si'", "A_SMART_TV_CABLEADO = 'Si'")


# ---------------------------------------------------------------- queries

def validate_inputs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Which required columns each input has (headers stripped and upper-cased)."""
    frames = {name: read_input(spark, input_dir, name) for name in INPUT_NAMES}
    return column_check(spark, frames)


def clean_closures(spark: SparkSession, input_dir: str) -> DataFrame:
    return prep.clean_closures(inputs(spark, input_dir, "cierres").cierres)


def null_token_cleaning(spark: SparkSession, input_dir: str) -> DataFrame:
    return prep.clean_movements(inputs(spark, input_dir, "consumo").consumo)


def billable_movements(spark: SparkSession, input_dir: str) -> DataFrame:
    return prep.billable_movements(prep.clean_movements(inputs(spark, input_dir, "consumo").consumo))


def classified_movements(spark: SparkSession, input_dir: str) -> DataFrame:
    inp = inputs(spark, input_dir, "consumo", "homologado")
    return prep.classify(prep.billable_movements(prep.clean_movements(inp.consumo)), inp.homologado)


def material_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    return prep.material_totals(classified_movements(spark, input_dir), MATERIALS)


def prepared_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Prepared orders laid out one row per order and tariff concept, with FLAG."""
    return prep.prepared_concepts(prepared(spark, input_dir).orders)


def segment_rule_results(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every rule of its segment on every paid prepared order, before pricing."""
    p = prepared(spark, input_dir)
    return rule_results(p.orders, SEGMENTS, p.materials).withColumnRenamed("CANTIDAD", "RESULTADO")


def settlement_run(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                   timestamp_format: str | None = None) -> DataFrame:
    """The whole settlement, written as a table partitioned by segment.

    The new result replaces the previous one at ``output_dir`` (default: a folder under
    the shared one) once it is complete; see :func:`current_settlement`. Stops before any
    work if an input lacks a needed column, and fails when the settlement has no line at
    all; the previous result then stays current. ``timestamp_format`` is the pattern of close
    times held as text that aren't ISO date-times.
    """
    lines = settlement_lines(spark, input_dir, timestamp_format=timestamp_format)
    target = output_dir or job_dir(spark, "settlement", "lines")
    out = new_version(target)
    written = write_lines(lines, out)
    if written_nothing(written):
        raise EmptyResultError("the settlement produced no lines")
    make_current(spark, target, out)
    return written


def current_settlement(spark: SparkSession, output_dir: str | None = None) -> DataFrame:
    """The lines of the latest complete settlement at ``output_dir``."""
    target = output_dir or job_dir(spark, "settlement", "lines")
    return read_table(spark, current_version(spark, target), lines_schema())


def _settle_segment(spark: SparkSession, input_dir: str, segment: str) -> DataFrame:
    """One segment settled alone and read back; without lines, no result is recorded."""
    lines = segment_lines(settlement_lines(spark, input_dir), segment)
    target = job_dir(spark, "segments", segment)
    out = new_version(target)
    written = write_lines(lines, out, with_invoice=False)
    if not written_nothing(written):
        make_current(spark, target, out)
    return written


def settlement_from_workbooks(spark: SparkSession, input_dir: str, timestamp_format: str = WORKBOOK_TIMES,
                              output_dir: str | None = None) -> DataFrame:
    """Settle the four spreadsheet exports as people hand them in.

    Each input is a folder of ``.xlsx`` files (``cierres/``, ``consumo/`` and so on). Their
    headers are checked first, file by file; then every workbook is decoded once, into a table
    of texts that the settlement reads. Close times held as text follow ``timestamp_format``.
    Stops before settling if a needed column is missing or a needed value can't be read, and
    otherwise gives the lines of :func:`settlement_run`.
    """
    books = {name: read_input(spark, input_dir, name) for name in INPUT_NAMES}
    require_columns(books)
    decoded = run_dir(spark, "workbooks")
    for name, book in books.items():
        write_table(book, f"{decoded}/{name}.parquet")
    return settlement_run(spark, decoded, output_dir, timestamp_format)


def settle_altas_fibra(spark: SparkSession, input_dir: str) -> DataFrame:
    return _settle_segment(spark, input_dir, "ALTAS_FIBRA")


def settle_posventas_fibra(spark: SparkSession, input_dir: str) -> DataFrame:
    return _settle_segment(spark, input_dir, "POSVENTAS_FIBRA")


def settle_altas_cobre(spark: SparkSession, input_dir: str) -> DataFrame:
    return _settle_segment(spark, input_dir, "ALTAS_COBRE")


def settle_posventas_cobre(spark: SparkSession, input_dir: str) -> DataFrame:
    return _settle_segment(spark, input_dir, "POSVENTAS_COBRE")


def settlement_with_smart_tv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Settlement in which the smart-TV rule reads the order's smart-TV field."""
    return settlement_lines(spark, input_dir, smart_tv=F.col("A_SMART_TV_CABLEADO"))


def settlement_with_wires(spark: SparkSession, input_dir: str) -> DataFrame:
    """Settlement that totals outside and inside wire, so wire rules see real lengths."""
    return settlement_lines(spark, input_dir, materials=MATERIALS + WIRES)
