"""Explore a kept settlement: settle once, then answer any number of selections.

The lines are kept in order of technician and city, with Bloom filters on both, so that a
selection reads only the row groups that may hold its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpay.functions.numeric import sum_or_zero
from fieldpay.operators.explore import FILTER_FIELDS
from fieldpay.operators.lookup import sized
from fieldpay.plans.settlement import lines_schema, settlement_lines
from fieldpay.sources.sinks import (EmptyResultError, current_version, job_dir, make_current, new_version,
                                    read_table, write_table)

#: Bytes per row group: small enough for a selection to skip most of a large table.
ROW_GROUP_BYTES = 16 << 20


def keep_lines(spark: SparkSession, input_dir: str, output_dir: str | None = None,
               row_group_bytes: int = ROW_GROUP_BYTES) -> DataFrame:
    """Settle, and keep the lines for exploring at ``output_dir`` (default: under the shared folder).

    They take the place of those kept before once they are complete. Fails if there are none.
    """
    target = output_dir or job_dir(spark, "explorer")
    out = new_version(target)
    order = FILTER_FIELDS[:2]
    lines = settlement_lines(spark, input_dir).repartitionByRange(*order).sortWithinPartitions(*order)
    write_table(lines, out, **{"parquet.block.size": row_group_bytes},
                **{f"parquet.bloom.filter.enabled#{c}": "true" for c in order})
    kept = read_table(spark, out, lines_schema())
    if kept.isEmpty():
        raise EmptyResultError("the settlement produced no lines")
    make_current(spark, target, out)
    return kept


def kept_lines(spark: SparkSession, output_dir: str | None = None) -> DataFrame:
    """The lines kept last, whatever has become of the inputs since."""
    return read_table(spark, current_version(spark, output_dir or job_dir(spark, "explorer")), lines_schema())


def answer_selections(lines: DataFrame, selections: DataFrame) -> DataFrame:
    """Totals of the lines that pass each selection: FILAS, BAREMOS, FACTURA and TECNICOS.

    ``selections`` has one row per selection: its name (SELECCION) and three lists, of technicians
    (T), cities (C) and media (M). A line passes if it is in all three; an empty or null list
    imposes nothing. Each selection gets a row, with zeros if no line passes.

    All selections are answered in one pass: lines are first added up per technician, city and
    medium, and these few rows meet the selections that name their technician, or none.
    """
    cube = lines.groupBy(*FILTER_FIELDS).agg(F.count(F.lit(1)).alias("FILAS"), F.sum("BAREMOS").alias("BAREMOS"),
                                             sum_or_zero(F.col("FACTURA")).alias("FACTURA"))
    named = cube.select("*", F.explode(F.array(F.col(FILTER_FIELDS[0]), F.lit(None))).alias("_T"))
    open_ = lambda c: F.coalesce(F.size(c), F.lit(0)) <= 0
    asked = selections.select(
        "SELECCION", "C", "M", F.explode(F.when(open_("T"), F.array(F.lit(None).cast("string")))
                                         .otherwise(F.array_compact(F.array_distinct("T")))).alias("_ASKED"))
    passes = [open_(c) | F.coalesce(F.array_contains(c, F.col(field)), F.lit(False))
              for c, field in zip("CM", FILTER_FIELDS[1:])]
    asked = sized(asked)
    found = named.join(asked, named["_T"].eqNullSafe(asked["_ASKED"])).where(passes[0] & passes[1])
    totals = found.groupBy("SELECCION").agg(
        *[F.sum(c).alias(c) for c in ("FILAS", "BAREMOS", "FACTURA")], F.count_distinct(FILTER_FIELDS[0]).alias("TECNICOS"))
    zero = {"FILAS": 0, "BAREMOS": 0.0, "FACTURA": 0.0, "TECNICOS": 0}
    return selections.select("SELECCION").join(totals, "SELECCION", "left").fillna(zero)
