"""Audit jobs: items the mapping lacks, and closed orders that earn nothing."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from fieldpay.operators import audit as A
from fieldpay.operators import prepare as prep
from fieldpay.operators.settle import settle
from fieldpay.plans.settlement import inputs
from fieldpay.plans.statements import settlement_sql
from fieldpay.sources.sinks import run_dir, read_table, write_table

# Python's str.strip() white space, as a DuckDB pattern.
EDGE_SPACE_SQL = (
    r"'^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
    r"\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}"
    r"\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$'"
)

UNMAPPED_ITEMS_SQL = settlement_sql("""
SELECT DESCRIPCION, DESC_TIPO_EQUIPO, count(*)::BIGINT AS MOVIMIENTOS,
       sum(CANTIDAD)::DOUBLE AS CANTIDAD, count(DISTINCT PET_ATIS)::BIGINT AS ORDENES
FROM bill b
WHERE NOT EXISTS (SELECT 1 FROM hom h
                  WHERE h.DESCRIPCION IS NOT DISTINCT FROM b.DESCRIPCION
                    AND h.DESC_TIPO_EQUIPO IS NOT DISTINCT FROM b.DESC_TIPO_EQUIPO)
GROUP BY 1, 2""")

DROPPED_ORDERS_AUDIT_SQL = settlement_sql(f"""
SELECT o.PET_ATIS, o.FILAS, o.SEGMENTO_NO_PAGADO, o.CAMPOS_NULOS,
       g.PET_ATIS IS NULL AS SIN_MATERIALES, o.SIN_TARIFA,
       (o.FILAS > 1 OR coalesce(g.N, 0) > 1) AS REPETIDA
FROM (
    SELECT PET_ATIS, count(*)::BIGINT AS FILAS,
           NOT bool_or(coalesce(PAID, false)) AS SEGMENTO_NO_PAGADO,
           bool_and(ANY_NULL) AS CAMPOS_NULOS,
           NOT bool_or(PRICED) AS SIN_TARIFA
    FROM (
        SELECT c.PET_ATIS,
               (c.MEDIO_DE_ACCESO IN ('FIBRA', 'COBRE') AND c.TIPO_DE_ORDEN IN ('ALTA', 'POSVENTA')) AS PAID,
               (c.TIPO_DE_ORDEN IS NULL OR c.SUBTIPO_DE_ORDEN IS NULL OR c.CIUDAD IS NULL
                OR c.DEPARTAMENTO IS NULL OR c.ACTUACION IS NULL OR c.MEDIO_DE_ACCESO IS NULL
                OR c.EXTERNAL_ID IS NULL OR c.FECHA_DE_CIERRE_FINAL IS NULL
                OR c.NOMBRE_TECNICO IS NULL OR c.A_SMART_TV_CABLEADO IS NULL) AS ANY_NULL,
               EXISTS (SELECT 1 FROM bar
                       WHERE bar.MEDIO_DE_ACCESO = c.MEDIO_DE_ACCESO
                         AND bar.TIPOORDENFINAL = c.TIPO_DE_ORDEN
                         AND bar.SUBTIPOORDENFINAL = c.SUBTIPO_DE_ORDEN) AS PRICED
        FROM clo c WHERE c.PET_ATIS IS NOT NULL
    ) GROUP BY PET_ATIS
) o
LEFT JOIN (
    SELECT regexp_replace(PET_ATIS, {EDGE_SPACE_SQL}, '', 'g') AS PET_ATIS, count(*) AS N
    FROM tot GROUP BY 1
) g ON o.PET_ATIS = g.PET_ATIS
WHERE o.PET_ATIS NOT IN (SELECT PET_ATIS FROM lines)""")


RECLOSED_ORDERS_SQL = settlement_sql("""
SELECT PET_ATIS, count(*)::BIGINT AS FILAS, count(DISTINCT NOMBRE_TECNICO)::BIGINT AS TECNICOS,
       min(FECHA_DE_CIERRE_FINAL) AS PRIMER_CIERRE, max(FECHA_DE_CIERRE_FINAL) AS ULTIMO_CIERRE,
       (count(*) - count(DISTINCT clo))::BIGINT AS REPETIDAS
FROM clo WHERE PET_ATIS IS NOT NULL GROUP BY 1 HAVING count(*) > 1""")


def reclosed_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Orders closed more than once, with the closures that exactly repeat another."""
    return A.reclosed_orders(prep.clean_closures(inputs(spark, input_dir, "cierres").cierres))


def unmapped_items(spark: SparkSession, input_dir: str) -> DataFrame:
    """Billable items the material mapping does not know, to complete the mapping."""
    inp = inputs(spark, input_dir, "consumo", "homologado")
    billable = prep.billable_movements(prep.clean_movements(inp.consumo))
    return A.unmapped_items(billable, inp.homologado)


def dropped_orders_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Closed orders with no settlement line and the known causes; written beside the settlement.

    The material totals (about one row per order group) are kept for the
    duration of the job, so the movements, the largest input, are scanned
    once for both the settlement and the audit.
    """
    p = prep.prepare(inputs(spark, input_dir))
    totals = p.totals.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        orders = prep.prepared_orders(p.closures, totals, p.tariff, p.materials, p.small_tariff,
                                      p.closure_counts)
        lines = settle(prep.Prepared(p.closures, totals, orders, p.tariff, p.materials,
                                     p.small_tariff, p.closure_counts))
        audit = A.dropped_orders(p.closure_counts, totals, p.tariff, lines)
        out = run_dir(spark, "settlement", "dropped_orders")
        write_table(audit, out)
    finally:
        totals.unpersist()
    return read_table(spark, out, audit.schema)
