"""Pay that is late, missing, lost or about to change."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpay.functions.numeric import sum_or_zero
from fieldpay.functions.text import strip_unicode
from fieldpay.operators.prepare import Prepared, prepared_orders
from fieldpay.operators.settle import settle
from fieldpay.schema import MATERIALS


def late_closures(closures: DataFrame, lines: DataFrame, first_day: str) -> DataFrame:
    """Per technician, closures from before a period's first day, with their lines and points.

    A closure without a technician counts in a row of its own; it has no lines.
    """
    before = F.col("FECHA_DE_CIERRE_FINAL") < F.lit(first_day).cast("timestamp_ntz")
    late = closures.where(before).groupBy("NOMBRE_TECNICO").agg(F.count(F.lit(1)).alias("CIERRES"))
    paid = lines.where(before).groupBy("NOMBRE_TECNICO").agg(
        F.count(F.lit(1)).alias("LINEAS"), F.sum("BAREMOS").alias("BAREMOS"))
    return late.join(paid, "NOMBRE_TECNICO", "left").select(
        "NOMBRE_TECNICO", "CIERRES", F.coalesce("LINEAS", F.lit(0).cast("long")).alias("LINEAS"),
        F.coalesce("BAREMOS", F.lit(0.0)).alias("BAREMOS"))


def materials_without_closure(totals: DataFrame, closures: DataFrame,
                              materials: Sequence[str] = MATERIALS) -> DataFrame:
    """Material totals of the orders, by stripped id, that no closure has."""
    order = strip_unicode(F.col("PET_ATIS")).alias("PET_ATIS")
    per_order = totals.select(order, *materials).groupBy("PET_ATIS").agg(
        *[F.sum(m).alias(m) for m in materials])
    return per_order.join(closures.select(order).distinct(), "PET_ATIS", "left_anti")


def lost_lines(prepared: Prepared) -> DataFrame:
    """The lines that repeated closures would earn if each counted once.

    A closure exported twice has every concept flag at 2 or more, and no rule pays
    such an order. All other closures are left out, so these lines add to the settlement.
    """
    once = prepared.closure_counts.where("_ROWS > 1").withColumn("_ROWS", F.lit(1).cast("long"))
    orders = prepared_orders(prepared.closures, prepared.totals, prepared.tariff, prepared.materials,
                             prepared.small_tariff, once)
    return settle(dataclasses.replace(prepared, orders=orders, closure_counts=once))


def losses_by_technician(lines: DataFrame) -> DataFrame:
    """Orders, lines, points and money per technician."""
    return lines.groupBy("NOMBRE_TECNICO").agg(
        F.count_distinct("PET_ATIS").alias("ORDENES"), F.count(F.lit(1)).alias("LINEAS"),
        F.sum("BAREMOS").alias("BAREMOS"), sum_or_zero(F.col("FACTURA")).alias("FACTURA"))


def compare_settlements(current: DataFrame, revised: DataFrame) -> DataFrame:
    """Lines and money per segment and concept in two settlements, side by side."""
    none = (F.lit(0).cast("long"), F.lit(0.0))
    own = (F.lit(1).cast("long"), F.coalesce("FACTURA", F.lit(0.0)))
    names = ("SEGMENT", "ATRIBUTO", "LINEAS", "FACTURA", "LINEAS_NUEVAS", "FACTURA_NUEVA")
    both = current.select("SEGMENT", "ATRIBUTO", *own, *none).toDF(*names).union(
        revised.select("SEGMENT", "ATRIBUTO", *none, *own))
    return both.groupBy(*names[:2]).agg(*[F.sum(c).alias(c) for c in names[2:]])


def owed(paid: DataFrame, due: DataFrame, least: float = 0.005) -> DataFrame:
    """What is still owed, or must be reclaimed, after a settlement was paid too early.

    Per order, technician and concept, the points and money of both settlements, where either
    differs by ``least`` or more. AJUSTE is positive for money still owed.
    """
    key = ("PET_ATIS", "NOMBRE_TECNICO", "ATRIBUTO")
    sums = ("BAREMOS_PAGADOS", "FACTURA_PAGADA", "BAREMOS_DEBIDOS", "FACTURA_DEBIDA")
    own, none = ("BAREMOS", F.coalesce("FACTURA", F.lit(0.0))), (F.lit(0.0), F.lit(0.0))
    both = paid.select(*key, *own, *none).toDF(*key, *sums).union(due.select(*key, *none, *own))
    money = F.col("FACTURA_DEBIDA") - F.col("FACTURA_PAGADA")
    return both.groupBy(*key).agg(*[F.sum(c).alias(c) for c in sums]).where(
        (F.abs(F.col("BAREMOS_DEBIDOS") - F.col("BAREMOS_PAGADOS")) >= least) | (F.abs(money) >= least)).select(
        *key, *sums, money.alias("AJUSTE"))
