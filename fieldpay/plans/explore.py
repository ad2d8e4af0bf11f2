"""Explorer jobs: filter the settlement lines, list the filter choices, summarise
the selection and preview it in the settlement's own order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldpay.operators import explore as X
from fieldpay.operators.reports import line_sort_keys
from fieldpay.operators.rules import SEGMENTS
from fieldpay.plans.settlement import settlement_lines
from fieldpay.plans.statements import settlement_sql

EXPLORER_FILTER_SQL = settlement_sql("SELECT * FROM lines")

FILTER_OPTIONS_SQL = settlement_sql("""
SELECT DISTINCT 'NOMBRE_TECNICO' AS CAMPO, NOMBRE_TECNICO AS VALOR FROM lines WHERE NOMBRE_TECNICO IS NOT NULL
UNION ALL
SELECT DISTINCT 'CIUDAD', CIUDAD FROM lines WHERE CIUDAD IS NOT NULL
UNION ALL
SELECT DISTINCT 'MEDIO_DE_ACCESO', MEDIO_DE_ACCESO FROM lines WHERE MEDIO_DE_ACCESO IS NOT NULL""")

FILTERED_STATISTICS_SQL = settlement_sql("""
SELECT count(*)::BIGINT AS FILAS, coalesce(sum(BAREMOS), 0)::DOUBLE AS BAREMOS,
       coalesce(sum(FACTURA), 0)::DOUBLE AS FACTURA,
       count(DISTINCT NOMBRE_TECNICO)::BIGINT AS TECNICOS
FROM lines""")


def _rule_positions_sql() -> str:
    rows = [f"('{seg.name}', '{rule.concept}', {i * 1000 + j})"
            for i, seg in enumerate(SEGMENTS) for j, rule in enumerate(seg.rules)]
    return "VALUES " + ", ".join(rows)


PREVIEW_ROWS_SQL = settlement_sql(f"""
SELECT l.* FROM lines l
JOIN ({_rule_positions_sql()}) AS pos(SEGMENT, ATRIBUTO, POS)
  ON l.SEGMENT = pos.SEGMENT AND l.ATRIBUTO = pos.ATRIBUTO
ORDER BY pos.POS, TIPO_DE_ORDEN, SUBTIPO_DE_ORDEN, PET_ATIS, CIUDAD, DEPARTAMENTO, ACTUACION,
         MEDIO_DE_ACCESO, EXTERNAL_ID, FECHA_DE_CIERRE_FINAL, NOMBRE_TECNICO, A_SMART_TV_CABLEADO,
         ANTENA, DECO_HD, DECO_IPTV, MODEM, BASEPORT, CABLE_UTP_W
LIMIT 1000""")


def explorer_filter(spark: SparkSession, input_dir: str, technicians: Sequence[str] = (),
                    cities: Sequence[str] = (), media: Sequence[str] = ()) -> DataFrame:
    """Settlement lines passing the chosen technician, city and medium lists."""
    return X.filter_lines(settlement_lines(spark, input_dir), technicians, cities, media)


def filter_options(spark: SparkSession, input_dir: str, technicians: Sequence[str] = (),
                   cities: Sequence[str] = ()) -> DataFrame:
    """The explorer's cascading choices."""
    return X.filter_options(settlement_lines(spark, input_dir), technicians, cities)


def filtered_statistics(spark: SparkSession, input_dir: str, technicians: Sequence[str] = (),
                        cities: Sequence[str] = (), media: Sequence[str] = ()) -> DataFrame:
    """Totals of the current selection, with no display limit."""
    lines = X.filter_lines(settlement_lines(spark, input_dir), technicians, cities, media)
    return X.filtered_statistics(lines)


def preview_rows(spark: SparkSession, input_dir: str, technicians: Sequence[str] = (),
                 cities: Sequence[str] = (), media: Sequence[str] = (), n: int = 1000) -> DataFrame:
    """The first n selected lines in the settlement's own order."""
    lines = X.filter_lines(settlement_lines(spark, input_dir), technicians, cities, media)
    return X.preview(lines, line_sort_keys(), n)
