"""Audits that explain a settlement: unknown items and orders that earn nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpay.functions.text import quoted, strip_unicode
from fieldpay.operators.lookup import sized
from fieldpay.operators.prepare import unmatched_movements
from fieldpay.operators.rules import SEGMENTS
from fieldpay.schema import CLOSURE_COLUMNS


def unmapped_items(billable: DataFrame, homologado: DataFrame) -> DataFrame:
    """Billable items the mapping does not list, with their movements, quantity and orders."""
    unknown = unmatched_movements(billable, homologado)
    return unknown.groupBy("DESCRIPCION", "DESC_TIPO_EQUIPO").agg(
        F.count(F.lit(1)).alias("MOVIMIENTOS"),
        F.sum("CANTIDAD").alias("CANTIDAD"),
        F.count_distinct("PET_ATIS").alias("ORDENES"),
    )


def dropped_orders(closure_counts: DataFrame, totals: DataFrame, tariff: DataFrame,
                   lines: DataFrame) -> DataFrame:
    """Closed orders with no settlement line, and which known causes apply.

    ``closure_counts`` holds one row per distinct closure (stripped id) with
    its row count, as the settlement counts them, so repeated closure rows
    collapse before any shuffle. All per-order aggregates and joins are keyed
    by the stripped id.
    """
    paid = None
    for seg in SEGMENTS:
        cond = (F.col("MEDIO_DE_ACCESO") == seg.medium) & (F.col("TIPO_DE_ORDEN") == seg.order_type)
        paid = cond if paid is None else paid | cond
    any_null = F.expr(" OR ".join(f"{quoted(c)} IS NULL" for c in CLOSURE_COLUMNS))

    tariff_keys = sized(tariff.select(
        F.col("MEDIO_DE_ACCESO").alias("_T_MEDIO"),
        F.col("TIPOORDENFINAL").alias("_T_TIPO"),
        F.col("SUBTIPOORDENFINAL").alias("_T_SUBTIPO"),
    ).filter(F.col("_T_MEDIO").isNotNull() & F.col("_T_TIPO").isNotNull()
             & F.col("_T_SUBTIPO").isNotNull()).distinct().withColumn("_PRICED", F.lit(True)))
    keyed = closure_counts.join(
        tariff_keys,
        (closure_counts["MEDIO_DE_ACCESO"] == tariff_keys["_T_MEDIO"])
        & (closure_counts["TIPO_DE_ORDEN"] == tariff_keys["_T_TIPO"])
        & (closure_counts["SUBTIPO_DE_ORDEN"] == tariff_keys["_T_SUBTIPO"]),
        "left",
    )
    per_order = keyed.groupBy("PET_ATIS").agg(
        F.sum("_ROWS").alias("FILAS"),
        F.bool_or(F.coalesce(paid, F.lit(False))).alias("_PAID"),
        F.bool_and(any_null).alias("CAMPOS_NULOS"),
        F.bool_or(F.coalesce(F.col("_PRICED"), F.lit(False))).alias("_HAS_TARIFF"),
    )
    per_order = per_order.filter(F.col("PET_ATIS").isNotNull())
    groups = (totals.select(strip_unicode(F.col("PET_ATIS")).alias("PET_ATIS"))
              .groupBy("PET_ATIS").agg(F.count(F.lit(1)).alias("_GROUPS")))
    settled = lines.select("PET_ATIS").distinct()
    unpaid = per_order.join(settled, "PET_ATIS", "left_anti")
    out = unpaid.join(groups, "PET_ATIS", "left")
    return out.select(
        "PET_ATIS",
        "FILAS",
        (~F.col("_PAID")).alias("SEGMENTO_NO_PAGADO"),
        "CAMPOS_NULOS",
        F.col("_GROUPS").isNull().alias("SIN_MATERIALES"),
        (~F.col("_HAS_TARIFF")).alias("SIN_TARIFA"),
        ((F.col("FILAS") > 1) | (F.coalesce(F.col("_GROUPS"), F.lit(0)) > 1)).alias("REPETIDA"),
    )


def reclosed_orders(closures: DataFrame) -> DataFrame:
    """Orders closed more than once (by stripped id), with who closed them and when.

    ``REPETIDAS`` counts the rows that exactly repeat another one. A repeated
    closure makes its concept flags 2 or more, so that closure earns nothing; an
    order closed again at another time or by another technician is paid for each
    closure. Both deserve a review.
    """
    keyed = closures.withColumn("PET_ATIS", strip_unicode(F.col("PET_ATIS"))).filter(
        F.col("PET_ATIS").isNotNull())
    per_order = keyed.groupBy("PET_ATIS").agg(
        F.count(F.lit(1)).alias("FILAS"),
        F.count_distinct("NOMBRE_TECNICO").alias("TECNICOS"),
        F.min("FECHA_DE_CIERRE_FINAL").alias("PRIMER_CIERRE"),
        F.max("FECHA_DE_CIERRE_FINAL").alias("ULTIMO_CIERRE"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*keyed.columns))).alias("REPETIDAS"),
    )
    return per_order.filter(F.col("FILAS") > 1)
