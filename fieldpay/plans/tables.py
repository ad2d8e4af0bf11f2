"""Export chosen tables of a settlement whole, each as text with a header row.

The inputs are settled once. Material totals, prepared orders and lines are written as
tables first, and all exports are made from these.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpay.functions.text import clean_nulls
from fieldpay.operators import prepare as prep
from fieldpay.operators.reports import performance_ranking
from fieldpay.operators.rules import SEGMENTS
from fieldpay.operators.settle import segment_lines, settle
from fieldpay.plans.settlement import inputs, write_lines
from fieldpay.plans.statements import settlement_sql
from fieldpay.schema import MATERIALS, ORDER_COLUMNS
from fieldpay.sources.delimited import read_delimited, write_delimited
from fieldpay.sources.sinks import read_table, run_dir, write_table

PERFORMANCE, LINES, SEGMENT = "performance_tecnicos", "liquidacion_final", "segmento_"
ORDERS, TOTALS = "datos_base_cierres_procesados", "datos_base_consumo_pivot"
TARIFF, MAPPING = "datos_base_baremo", "datos_base_homologado"
#: Every table that can be exported.
TABLES = (PERFORMANCE, LINES, *[SEGMENT + s.name for s in SEGMENTS], ORDERS, TOTALS, TARIFF, MAPPING)

TABLE_EXPORT_SQL = settlement_sql("""
SELECT * FROM (
    SELECT 'performance_tecnicos' AS TABLA, count(DISTINCT NOMBRE_TECNICO)::BIGINT AS FILAS FROM lines
    UNION ALL SELECT 'liquidacion_final', count(*) FROM lines
    UNION ALL SELECT 'segmento_' || SEGMENT, count(*) FROM lines GROUP BY SEGMENT
    UNION ALL SELECT 'datos_base_cierres_procesados', count(*) FROM (SELECT DISTINCT * EXCLUDE (CONCEPTO, FLAG) FROM prepared)
    UNION ALL SELECT 'datos_base_consumo_pivot', count(*) FROM tot
    UNION ALL SELECT 'datos_base_baremo', count(*) FROM baremo
    UNION ALL SELECT 'datos_base_homologado', count(*) FROM homologado)
WHERE FILAS > 0""")


def _kept(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return read_table(df.sparkSession, path, df.schema)


def exportable_tables(spark: SparkSession, input_dir: str, work_dir: str, names: Sequence[str] = TABLES) -> dict[str, DataFrame]:
    """The chosen tables by name; what several of them need is computed once, into ``work_dir``."""
    found = inputs(spark, input_dir)
    p = prep.prepare(found)
    tables = {TARIFF: p.tariff, MAPPING: clean_nulls(found.homologado)}
    if set(names) - set(tables):
        totals = tables[TOTALS] = _kept(p.totals, f"{work_dir}/totals")
    if set(names) - set(tables):
        orders = _kept(prep.prepared_orders(p.closures, totals, p.tariff, p.materials, p.small_tariff, p.closure_counts),
                       f"{work_dir}/orders")
        flags = prep.concept_flags()
        # Text has no maps, and concepts are free text: the flags are one JSON object per order.
        tables[ORDERS] = orders.select(*ORDER_COLUMNS, *MATERIALS, F.to_json(flags).alias("FLAGS"))
    if set(names) - set(tables):
        p = prep.Prepared(p.closures, totals, orders, p.tariff, p.materials, p.small_tariff)
        lines = write_lines(settle(p), f"{work_dir}/lines")
        tables |= {LINES: lines, PERFORMANCE: performance_ranking(lines)}
        tables |= {SEGMENT + s.name: segment_lines(lines, s.name) for s in SEGMENTS}
    return {name: tables[name] for name in names}


def table_export(spark: SparkSession, input_dir: str, names: Sequence[str] = TABLES,
                 output_dir: str | None = None) -> DataFrame:
    """Export the tables in ``names`` (default: all) as text with a header row.

    Each table gets its own folder in ``output_dir`` (default: a new one under the shared
    folder), unless it has no rows. A table in an order of its own, the performance table,
    keeps it: from one row to the next and from one file to the next by name. Returns TABLA and
    FILAS, the rows read back from each export. An unknown name is an error, before any work.
    """
    if unknown := set(names) - set(TABLES):
        raise ValueError(f"unknown tables: {sorted(unknown)}; there are {', '.join(TABLES)}")
    root = run_dir(spark, "exports", "tables")
    counts = []
    for name, table in exportable_tables(spark, input_dir, f"{root}-work", dict.fromkeys(names)).items():
        if not table.isEmpty():
            path = f"{output_dir or root}/{name}"
            write_delimited(table, path)
            back = read_delimited(spark, path, table.schema)
            counts.append(back.agg(F.count(F.lit(1)).alias("FILAS")).select(F.lit(name).alias("TABLA"), "FILAS"))
    return reduce(DataFrame.union, counts) if counts else spark.createDataFrame([], "TABLA string, FILAS long")
