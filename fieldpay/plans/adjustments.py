"""Jobs on pay that is late, missing, lost or about to change."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession

from fieldpay.operators import adjustments as A
from fieldpay.operators import prepare as prep
from fieldpay.operators.lookup import fits
from fieldpay.operators.settle import settle
from fieldpay.plans.audit import EDGE_SPACE_SQL
from fieldpay.plans.settlement import inputs, material_totals
from fieldpay.plans.statements import settlement_sql

LATE_CLOSURES_SQL = settlement_sql("""
SELECT c.NOMBRE_TECNICO, c.CIERRES, coalesce(l.LINEAS, 0)::BIGINT AS LINEAS,
       coalesce(l.BAREMOS, 0)::DOUBLE AS BAREMOS
FROM (SELECT NOMBRE_TECNICO, count(*)::BIGINT AS CIERRES FROM clo_raw
      WHERE FECHA_DE_CIERRE_FINAL < TIMESTAMP '2026-03-01' GROUP BY 1) c
LEFT JOIN (SELECT NOMBRE_TECNICO, count(*) AS LINEAS, sum(BAREMOS) AS BAREMOS FROM lines
           WHERE FECHA_DE_CIERRE_FINAL < TIMESTAMP '2026-03-01' GROUP BY 1) l
ON c.NOMBRE_TECNICO = l.NOMBRE_TECNICO""")

MATERIALS_WITHOUT_CLOSURE_SQL = settlement_sql(f"""
SELECT * FROM (
    SELECT regexp_replace(PET_ATIS, {EDGE_SPACE_SQL}, '', 'g') AS PET_ATIS, sum(ANTENA) AS ANTENA,
           sum(DECO_HD) AS DECO_HD, sum(DECO_IPTV) AS DECO_IPTV, sum(MODEM) AS MODEM,
           sum(BASEPORT) AS BASEPORT, sum(CABLE_UTP_W) AS CABLE_UTP_W
    FROM tot GROUP BY 1)
WHERE PET_ATIS NOT IN (SELECT PET_ATIS FROM clo WHERE PET_ATIS IS NOT NULL)""")

# The settlement of only the repeated closures, each counted once.
REPEATED_CLOSURE_LOSSES_SQL = settlement_sql("""
SELECT NOMBRE_TECNICO, count(DISTINCT PET_ATIS)::BIGINT AS ORDENES, count(*)::BIGINT AS LINEAS,
       sum(BAREMOS)::DOUBLE AS BAREMOS, coalesce(sum(FACTURA), 0)::DOUBLE AS FACTURA
FROM lines GROUP BY 1""").replace("FROM clo_raw\n)", "FROM clo_raw GROUP BY ALL HAVING count(*) > 1\n)")


def late_closures(spark: SparkSession, input_dir: str, first_day: str = "2026-03-01") -> DataFrame:
    """Closures reported after their period ended, and what they add, per technician.

    ``first_day`` is the first day of the period being settled.
    """
    p = prep.prepare(inputs(spark, input_dir))
    return A.late_closures(p.closures, settle(p), first_day)


def materials_without_closure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Orders with billable materials that nobody is paid for until their closure arrives."""
    closures = prep.clean_closures(inputs(spark, input_dir, "cierres").cierres)
    return A.materials_without_closure(material_totals(spark, input_dir), closures)


def repeated_closure_losses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pay that technicians lose because a closure was exported more than once."""
    return A.losses_by_technician(A.lost_lines(prep.prepare(inputs(spark, input_dir))))


def tariff_revision_impact(spark: SparkSession, input_dir: str, revised: DataFrame) -> DataFrame:
    """What a revised tariff changes: the same orders settled under both, per concept.

    Both settlements share the work up to the tariff: Spark reuses the shuffled totals.
    """
    found = inputs(spark, input_dir)
    p = prep.prepare(found)
    tariff = prep.tariff_table(revised)
    small = fits(found.homologado, revised)[1]
    orders = prep.prepared_orders(p.closures, p.totals, tariff, p.materials, small, p.closure_counts)
    new = dataclasses.replace(p, orders=orders, tariff=tariff, small_tariff=small)
    return A.compare_settlements(settle(p), settle(new))


def settlement_adjustments(spark: SparkSession, input_dir: str, paid: DataFrame) -> DataFrame:
    """What a fuller export changes in a settlement already paid, per order, technician and concept.

    ``paid`` is the lines of that settlement, such as :func:`~fieldpay.plans.settlement.current_settlement`
    returns; they are only read.
    """
    return A.owed(paid, settle(prep.prepare(inputs(spark, input_dir))))
