"""Report jobs over the settlement lines of the inputs in a folder.

Each job builds the settlement lazily and aggregates it; Catalyst prunes the
line columns a report does not read all the way down to the input scans. To
run many reports on one settlement, settle once with ``settlement_run`` and
apply the operators of :mod:`fieldpay.operators.reports` to the written table
(see :mod:`fieldpay.plans.dashboard`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldpay.operators import reports as R
from fieldpay.plans.settlement import settlement_lines
from fieldpay.plans.statements import settlement_sql
from fieldpay.sources.sinks import run_dir, read_table, write_table

# SQL statements of the reports, over the settlement chain.
SEGMENT_LABEL_SQL = "MEDIO_DE_ACCESO || '_' || TIPO_DE_ORDEN"

SUMMARY_METRICS_SQL = settlement_sql("""
SELECT count(*)::BIGINT AS total_ordenes,
       coalesce(sum(BAREMOS), 0)::DOUBLE AS total_baremos,
       coalesce(sum(FACTURA), 0)::DOUBLE AS total_factura,
       coalesce(avg(BAREMOS), 0)::DOUBLE AS promedio_baremos,
       count(DISTINCT NOMBRE_TECNICO)::BIGINT AS tecnicos_unicos
FROM lines""")

POINTS_BY_SEGMENT_SQL = settlement_sql(f"""
SELECT {SEGMENT_LABEL_SQL} AS SEGMENTO, sum(BAREMOS)::DOUBLE AS BAREMOS
FROM lines GROUP BY 1""")

TECHNICIAN_TOTALS_SQL = settlement_sql("""
SELECT NOMBRE_TECNICO, sum(BAREMOS)::DOUBLE AS BAREMOS, coalesce(sum(FACTURA), 0)::DOUBLE AS FACTURA
FROM lines GROUP BY 1""")

TOP_TECHNICIANS_SQL = settlement_sql("""
SELECT row_number() OVER (ORDER BY BAREMOS DESC, NOMBRE_TECNICO)::BIGINT AS RANKING, *
FROM (SELECT NOMBRE_TECNICO, sum(BAREMOS)::DOUBLE AS BAREMOS,
             coalesce(sum(FACTURA), 0)::DOUBLE AS FACTURA
      FROM lines GROUP BY 1)
ORDER BY BAREMOS DESC, NOMBRE_TECNICO LIMIT 10""")

CITY_TOTALS_SQL = settlement_sql("""
SELECT CIUDAD, sum(BAREMOS)::DOUBLE AS BAREMOS FROM lines GROUP BY 1""")

CITY_DISTRIBUTION_SQL = settlement_sql("""
SELECT CIUDAD, BAREMOS, BAREMOS / nullif(sum(BAREMOS) OVER (), 0) AS SHARE
FROM (SELECT CIUDAD, sum(BAREMOS)::DOUBLE AS BAREMOS FROM lines GROUP BY 1
      ORDER BY BAREMOS DESC, CIUDAD LIMIT 15)""")

DAILY_SERIES_SQL = settlement_sql("""
SELECT CAST(FECHA_DE_CIERRE_FINAL AS DATE) AS FECHA, sum(BAREMOS)::DOUBLE AS BAREMOS,
       count(*)::BIGINT AS NUM_ORDENES
FROM lines GROUP BY 1""")

CONCEPT_TOTALS_SQL = settlement_sql("""
SELECT ATRIBUTO, sum(CANTIDAD)::DOUBLE AS CANTIDAD, sum(BAREMOS)::DOUBLE AS BAREMOS
FROM lines GROUP BY 1""")

TOP_CONCEPTS_SQL = settlement_sql("""
SELECT ATRIBUTO, sum(CANTIDAD)::DOUBLE AS CANTIDAD, sum(BAREMOS)::DOUBLE AS BAREMOS
FROM lines GROUP BY 1 ORDER BY BAREMOS DESC, ATRIBUTO LIMIT 15""")

_MATRIX = f"""
SELECT CIUDAD,
  coalesce(sum(BAREMOS) FILTER (WHERE {SEGMENT_LABEL_SQL} = 'FIBRA_ALTA'), 0)::DOUBLE AS FIBRA_ALTA,
  coalesce(sum(BAREMOS) FILTER (WHERE {SEGMENT_LABEL_SQL} = 'FIBRA_POSVENTA'), 0)::DOUBLE AS FIBRA_POSVENTA,
  coalesce(sum(BAREMOS) FILTER (WHERE {SEGMENT_LABEL_SQL} = 'COBRE_ALTA'), 0)::DOUBLE AS COBRE_ALTA,
  coalesce(sum(BAREMOS) FILTER (WHERE {SEGMENT_LABEL_SQL} = 'COBRE_POSVENTA'), 0)::DOUBLE AS COBRE_POSVENTA
FROM lines GROUP BY 1"""

CITY_SEGMENT_MATRIX_SQL = settlement_sql(_MATRIX)

TOP_CITY_SEGMENT_MATRIX_SQL = settlement_sql(f"""
SELECT * FROM ({_MATRIX})
ORDER BY FIBRA_ALTA + FIBRA_POSVENTA + COBRE_ALTA + COBRE_POSVENTA DESC, CIUDAD LIMIT 10""")

TECHNICIAN_PERFORMANCE_SQL = settlement_sql("""
SELECT NOMBRE_TECNICO,
       round_even(sum(BAREMOS) * 100, 0) / 100 AS Total_Baremos,
       round_even(avg(BAREMOS) * 100, 0) / 100 AS Promedio_Baremos,
       count(*)::BIGINT AS Num_Ordenes,
       round_even(coalesce(sum(FACTURA), 0) * 100, 0) / 100 AS Total_Factura,
       count(DISTINCT CIUDAD)::BIGINT AS Ciudades_Atendidas,
       round_even((round_even(sum(BAREMOS) * 100, 0) / 100) / count(*) * 100, 0) / 100 AS Eficiencia
FROM lines GROUP BY 1""")

SEGMENT_COMPARISON_SQL = settlement_sql(f"""
SELECT {SEGMENT_LABEL_SQL} AS SEGMENTO,
       round_even(sum(BAREMOS) * 100, 0) / 100 AS Total_Baremos,
       round_even(avg(BAREMOS) * 100, 0) / 100 AS Promedio_Baremos,
       count(*)::BIGINT AS Num_Ordenes,
       round_even(coalesce(sum(FACTURA), 0) * 100, 0) / 100 AS Total_Factura
FROM lines GROUP BY 1""")

TECHNICIAN_MONTHLY_STATEMENT_SQL = settlement_sql("""
SELECT NOMBRE_TECNICO, CAST(date_trunc('month', FECHA_DE_CIERRE_FINAL) AS DATE) AS MES,
       count(*)::BIGINT AS LINEAS, count(DISTINCT PET_ATIS)::BIGINT AS ORDENES,
       sum(BAREMOS)::DOUBLE AS BAREMOS, coalesce(sum(FACTURA), 0)::DOUBLE AS FACTURA
FROM lines GROUP BY 1, 2""")

CONCEPT_TOTALS_BY_SEGMENT_SQL = settlement_sql("""
SELECT SEGMENT, ATRIBUTO, count(*)::BIGINT AS LINEAS, sum(CANTIDAD)::DOUBLE AS CANTIDAD,
       sum(BAREMOS)::DOUBLE AS BAREMOS, coalesce(sum(FACTURA), 0)::DOUBLE AS FACTURA
FROM lines GROUP BY 1, 2""")

TARIFF_GAPS_SQL = settlement_sql("""
SELECT MEDIO_DE_ACCESO, TIPO_DE_ORDEN, SUBTIPO_DE_ORDEN, ATRIBUTO, count(*)::BIGINT AS LINEAS,
       bool_or(PUNTOS IS NULL) AS SIN_PUNTOS, bool_or(VALOR_CLASE IS NULL) AS SIN_PRECIO
FROM lines WHERE PUNTOS IS NULL OR VALOR_CLASE IS NULL GROUP BY 1, 2, 3, 4""")


DEPARTMENT_TOTALS_SQL = settlement_sql("""
SELECT DEPARTAMENTO, count(*)::BIGINT AS LINEAS, count(DISTINCT PET_ATIS)::BIGINT AS ORDENES,
       sum(BAREMOS)::DOUBLE AS BAREMOS, coalesce(sum(FACTURA), 0)::DOUBLE AS FACTURA,
       count(DISTINCT NOMBRE_TECNICO)::BIGINT AS TECNICOS
FROM lines GROUP BY 1""")

TECHNICIAN_MATERIALS_SQL = settlement_sql("""
SELECT NOMBRE_TECNICO, count(*)::BIGINT AS ORDENES, sum(ANTENA)::DOUBLE AS ANTENA,
       sum(DECO_HD)::DOUBLE AS DECO_HD, sum(DECO_IPTV)::DOUBLE AS DECO_IPTV,
       sum(MODEM)::DOUBLE AS MODEM, sum(BASEPORT)::DOUBLE AS BASEPORT,
       sum(CABLE_UTP_W)::DOUBLE AS CABLE_UTP_W
FROM (SELECT DISTINCT * EXCLUDE (CONCEPTO, FLAG) FROM prepared) GROUP BY 1""")


ORDER_TOTALS_SQL = settlement_sql("""
SELECT PET_ATIS, count(*)::BIGINT AS LINEAS, sum(BAREMOS)::DOUBLE AS BAREMOS,
       coalesce(sum(FACTURA), 0)::DOUBLE AS FACTURA,
       count(DISTINCT NOMBRE_TECNICO)::BIGINT AS TECNICOS,
       count(DISTINCT FECHA_DE_CIERRE_FINAL)::BIGINT AS CIERRES
FROM lines GROUP BY 1""")


def _lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return settlement_lines(spark, input_dir)


def summary_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Lines, points, money, mean points per line and distinct technicians."""
    return R.summary_metrics(_lines(spark, input_dir))


def approx_summary_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Headline figures with the distinct-technician count estimated (HyperLogLog++)."""
    return R.summary_metrics(_lines(spark, input_dir), approx=True)


def points_by_segment(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.points_by_segment(_lines(spark, input_dir))


def technician_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.technician_totals(_lines(spark, input_dir))


def top_technicians(spark: SparkSession, input_dir: str, n: int = 10) -> DataFrame:
    return R.top_technicians(_lines(spark, input_dir), n)


def city_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.city_totals(_lines(spark, input_dir))


def city_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.city_distribution(_lines(spark, input_dir))


def daily_series(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.daily_series(_lines(spark, input_dir))


def concept_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.concept_totals(_lines(spark, input_dir))


def top_concepts(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.top_concepts(_lines(spark, input_dir))


def city_segment_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.city_segment_matrix(_lines(spark, input_dir))


def top_city_segment_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.top_city_segment_matrix(_lines(spark, input_dir))


def technician_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """The full performance table, exported in presentation order and read back."""
    out = run_dir(spark, "reports", "technician_performance")
    table = R.performance_ranking(_lines(spark, input_dir))
    write_table(table, out)
    # Files may be read in any order, so the written table is put in order again.
    return R.in_ranking_order(read_table(spark, out, table.schema))


def segment_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.segment_comparison(_lines(spark, input_dir))


def technician_monthly_statement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Monthly statement per technician, written partitioned by month and read back."""
    out = run_dir(spark, "reports", "technician_monthly_statement")
    table = R.technician_monthly_statement(_lines(spark, input_dir))
    write_table(table, out, partition_by=("MES",))
    return read_table(spark, out, table.schema)


def approx_technician_cities(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.approx_technician_cities(_lines(spark, input_dir))


def concept_totals_by_segment(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.concept_totals_by_segment(_lines(spark, input_dir))


def tariff_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.tariff_gaps(_lines(spark, input_dir))


def column_width_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.column_width_profile(_lines(spark, input_dir))


def department_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Lines, orders, points, money and technicians per region."""
    return R.department_totals(_lines(spark, input_dir))


def technician_materials(spark: SparkSession, input_dir: str) -> DataFrame:
    """Prepared orders and billable material totals per technician."""
    from fieldpay.plans.settlement import prepared

    return R.technician_materials(prepared(spark, input_dir).orders)


def order_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Lines, points and money per settled order, with technicians and closures paid."""
    return R.order_totals(_lines(spark, input_dir))
