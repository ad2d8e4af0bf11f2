"""Applying segment rules to prepared orders and pricing the results.

All segments settle in one pass: the rules of each prepared order's segment give an
array of (concept, quantity) results, which ``inline`` turns into rows. Points and
prices come with the order, from the same tariff lookup as its flags. There is no
join or shuffle in this stage, and no union of four filtered copies of the upstream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldpay.operators.prepare import Prepared
from fieldpay.operators.rules import SEGMENTS, Segment, evaluate_rules, segment_column
from fieldpay.schema import MATERIALS, ORDER_COLUMNS, line_columns


def _segment_orders(orders: DataFrame, segments: Sequence[Segment]) -> DataFrame:
    return orders.withColumn("SEGMENT", segment_column(segments)).filter(
        F.col("SEGMENT").isNotNull())


def rule_results(orders: DataFrame, segments: Sequence[Segment] = SEGMENTS,
                 materials: Sequence[str] = MATERIALS,
                 smart_tv: Column | None = None, priced: bool = False) -> DataFrame:
    """Every rule of its segment evaluated on every paid prepared order.

    One row per order and rule, with the raw result (zero and negative
    results included). With ``priced``, only results above zero become rows, so
    the many others are never widened to full rows, and each has the PUNTOS and
    VALOR_CLASE of its concept: a rule only pays for a concept that the tariff
    lists once for the order.
    """
    key = ORDER_COLUMNS + tuple(materials)
    seg, results = evaluate_rules(_segment_orders(orders, segments), segments, materials, smart_tv)
    if not priced:
        return seg.select(*key, "SEGMENT", F.inline(results))
    paid = seg.select(*key, "SEGMENT", "CONCEPTS", F.inline(results)).where(F.col("CANTIDAD") > 0)
    found = paid.withColumn("_TARIFF", F.expr("try_element_at(CONCEPTS, ATRIBUTO)"))
    return found.select(*key, "SEGMENT", "ATRIBUTO", "CANTIDAD", "_TARIFF.PUNTOS", "_TARIFF.VALOR_CLASE")


def settle(prepared: Prepared, segments: Sequence[Segment] = SEGMENTS,
           smart_tv: Column | None = None, with_invoice: bool = True) -> DataFrame:
    """Settlement lines of prepared orders: one per order and paying rule.

    BAREMOS counts null points as 0, and FACTURA is null when the price is null.
    """
    lines = rule_results(prepared.orders, segments, prepared.materials, smart_tv, priced=True).withColumn(
        "BAREMOS", F.coalesce(F.col("PUNTOS"), F.lit(0.0)) * F.col("CANTIDAD"))
    if with_invoice:
        lines = lines.withColumn("FACTURA", F.col("BAREMOS") * F.col("VALOR_CLASE"))
    return lines.select(*line_columns(prepared.materials, with_invoice))


def segment_lines(lines: DataFrame, segment: str) -> DataFrame:
    """One segment's lines, without the invoice amount."""
    return lines.filter(F.col("SEGMENT") == segment).drop("FACTURA")
