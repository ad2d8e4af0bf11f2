"""Preparing closures and material movements for settlement.

Plan shape at scale: movements are filtered at the scan, classified through a
broadcast of the (size-checked) item mapping and totalled per order group with
conditional aggregates, so a hot order collapses in the map-side partial
aggregate before any shuffle. Closures are counted per distinct row (repeats
collapse map-side too), then joined to the totals on the stripped order id
(the one fact-to-fact join, sort-merge on the id). Both sides hold each distinct
row once, with its count, so the joined rows are prepared orders already. As
nothing after the join needs an id's rows together, adaptive execution is free
to split a hot id among tasks. Flags and prices come from a broadcast of the
tariff, aggregated per tariff key, instead of fanning every order out to every
concept.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpay.functions.text import clean_nulls, quoted, sql_string, strip_unicode
from fieldpay.operators.lookup import fits, hint, sized
from fieldpay.schema import (CIERRES, CLOSURE_COLUMNS, CONSUMO, IGNORED_CLASS, MATERIAL_KEY,
                             MATERIALS, NULL_TOKENS, ORDER_COLUMNS, SMART_TV_DEFAULT,
                             TARIFF_KEY, TRANSFER_SUBTYPES)
from fieldpay.sources.tables import Inputs

# Closure columns that must exist, checked when closures are prepared.
_CLOSURE_CRITICAL = ("MEDIO_DE_ACCESO", "PET_ATIS", "TIPO_DE_ORDEN", "SUBTIPO_DE_ORDEN")


def _col_or_null(present: set[str], name: str, schema) -> str:
    """SQL for a column, or a typed null when the input lacks it."""
    if name in present:
        return quoted(name)
    return f"CAST(NULL AS {schema[name].dataType.simpleString()})"


def _all_not_null(cols) -> F.Column:
    """One predicate: every listed column is not null."""
    return F.expr(" AND ".join(f"{quoted(c)} IS NOT NULL" for c in cols))


def clean_closures(cierres: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Closed orders with the settlement's columns, renamed, defaulted and null-cleaned.

    Medium and visit are renamed, a missing smart-TV value becomes 'No', and
    every text cell equal to a null token becomes null. Repeats are kept and
    ids keep their blanks.
    """
    df = clean_nulls(cierres, tokens)
    present = set(df.columns)
    renamed = {"MEDIO_DE_ACCESO": "XA_ACCESS_TECHNOLOGY", "ACTUACION": "XA_ACTUACION"}
    missing = [n for n in _CLOSURE_CRITICAL if renamed.get(n, n) not in present]
    if missing:
        raise KeyError(f"closures lack required columns: {missing}")
    exprs = []
    for name in CLOSURE_COLUMNS:
        c = _col_or_null(present, renamed.get(name, name), CIERRES)
        if name == "A_SMART_TV_CABLEADO":
            c = f"coalesce({c}, {sql_string(SMART_TV_DEFAULT)})"
        exprs.append(f"{c} AS {quoted(name)}")
    return df.selectExpr(*exprs)


def clean_movements(consumo: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Movements with null tokens and NaN quantities turned into nulls."""
    df = clean_nulls(consumo, tokens)
    present = set(df.columns)
    return df.selectExpr(*[f"{_col_or_null(present, f.name, CONSUMO)} AS {quoted(f.name)}"
                           for f in CONSUMO.fields])


def billable_movements(movements: DataFrame) -> DataFrame:
    """Movements that can be paid.

    Non-fault orders (a null type passes), and either an install or a
    customer-side move on a transfer subtype. Text compares exactly.
    """
    tx = F.col("TIPO_TRANSACCION")
    return movements.filter(
        ~F.col("TIPO_DE_ORDEN").eqNullSafe("AVERIA")
        & ((tx == "install")
           | ((tx == "customer") & F.col("SUBTIPO_DE_ORDEN").isin(list(TRANSFER_SUBTYPES))))
    )


def usable_mapping(homologado: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Mapping rows that assign a real material class."""
    h = clean_nulls(homologado, tokens)
    cls = F.col("HOMOLOGADO")
    return h.filter(cls.isNotNull() & (cls != IGNORED_CLASS)).select(
        "DESCRIPCION", "DESC_TIPO_EQUIPO", "HOMOLOGADO")


def _mapping_join_condition(left: DataFrame, right: DataFrame):
    return (left["DESCRIPCION"].eqNullSafe(right["_MAP_DESCRIPCION"])
            & left["DESC_TIPO_EQUIPO"].eqNullSafe(right["_MAP_DESC_TIPO_EQUIPO"]))


def classify(movements: DataFrame, homologado: DataFrame, tokens=NULL_TOKENS,
             small: bool | None = None) -> DataFrame:
    """Attach the material class to each movement; unmapped and ignored items drop.

    Keys match exactly, a null matching a null. A description mapped twice
    yields the movement twice. ``small`` tells whether the mapping was
    measured under the broadcast bound (measured here when not given).
    """
    mapping = usable_mapping(homologado, tokens).select(
        F.col("DESCRIPCION").alias("_MAP_DESCRIPCION"),
        F.col("DESC_TIPO_EQUIPO").alias("_MAP_DESC_TIPO_EQUIPO"),
        "HOMOLOGADO",
    )
    mapping = sized(mapping) if small is None else hint(mapping, small)
    joined = movements.join(mapping, _mapping_join_condition(movements, mapping), "inner")
    return joined.drop("_MAP_DESCRIPCION", "_MAP_DESC_TIPO_EQUIPO")


def unmatched_movements(movements: DataFrame, homologado: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Movements whose item the mapping does not list at all (null matching null)."""
    mapping = clean_nulls(homologado, tokens).select(
        F.col("DESCRIPCION").alias("_MAP_DESCRIPCION"),
        F.col("DESC_TIPO_EQUIPO").alias("_MAP_DESC_TIPO_EQUIPO"),
    )
    mapping = sized(mapping)
    return movements.join(mapping, _mapping_join_condition(movements, mapping), "left_anti")


def material_totals(classified: DataFrame, materials: Sequence[str] = MATERIALS) -> DataFrame:
    """Billable quantity of each material class per order group.

    Groups are (id as recorded, type, subtype, medium); rows with a null key
    drop. Items of classes outside ``materials`` add nothing but still make
    their group appear. Null quantities add 0.
    """
    keyed = classified.filter(_all_not_null(MATERIAL_KEY))
    aggs = [F.expr(f"sum(CASE WHEN HOMOLOGADO = {sql_string(m)} THEN coalesce(CANTIDAD, 0D) "
                   f"ELSE 0D END) AS {quoted(m)}") for m in materials]
    return keyed.groupBy(*MATERIAL_KEY).agg(*aggs)


@dataclass(frozen=True)
class Prepared:
    """Intermediate tables of a settlement, all lazy."""

    closures: DataFrame
    totals: DataFrame
    orders: DataFrame
    tariff: DataFrame
    materials: tuple[str, ...]
    small_tariff: bool = True
    closure_counts: DataFrame | None = None


def tariff_table(baremo: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """The tariff with null tokens nulled."""
    return clean_nulls(baremo, tokens)


def tariff_lookup(tariff: DataFrame) -> DataFrame:
    """Per tariff key, CONCEPTS: a map from concept to FILAS (how many tariff rows list it),
    PUNTOS and VALOR_CLASE.

    The prices are those of one of its rows. Only concepts listed once are ever paid.
    """
    keyed = tariff.filter(_all_not_null(TARIFF_KEY + ("CONCEPTO",)))
    # One aggregation: the rows of each key, then those of each distinct concept (a key
    # lists a few dozen concepts at most).
    listed = keyed.groupBy(*TARIFF_KEY).agg(
        F.collect_list(F.struct("CONCEPTO", "PUNTOS", "VALOR_CLASE")).alias("_LIST"))
    distinct = F.array_distinct(F.col("_LIST.CONCEPTO"))
    grouped = F.transform(distinct, lambda c: F.filter("_LIST", lambda x: x["CONCEPTO"] == c))
    found = F.transform(grouped, lambda rows: F.struct(
        F.size(rows).cast("long").alias("FILAS"), rows[0]["PUNTOS"].alias("PUNTOS"),
        rows[0]["VALOR_CLASE"].alias("VALOR_CLASE")))
    return listed.select(*TARIFF_KEY, F.map_from_arrays(distinct, found).alias("CONCEPTS"))


def count_closures(closures: DataFrame) -> DataFrame:
    """Closures with stripped ids, one row per distinct closure and its row count.

    Counting happens before any shuffle on the id, so a large group of
    repeated closure rows collapses map-side instead of landing in one task.
    Rows with nulls are kept (as their own groups) for audits.
    """
    keyed = closures.withColumn("PET_ATIS", strip_unicode(F.col("PET_ATIS")))
    return keyed.groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("_ROWS"))


def prepared_orders(closures: DataFrame, totals: DataFrame, tariff: DataFrame,
                    materials: Sequence[str] = MATERIALS, small: bool | None = None,
                    closure_counts: DataFrame | None = None) -> DataFrame:
    """One row per distinct prepared order with its pair count and tariff concepts.

    ``N`` counts the (closure, totals) pairs behind the order; ``CONCEPTS`` maps
    each tariff concept of the order's key to its tariff rows (see :func:`tariff_lookup`).
    The flag of concept X is ``N * CONCEPTS[X].FILAS``, the number of joined rows the
    concept would have if every order were fanned out to every tariff row.
    Orders with a null in any column, or with no tariff concept, drop.
    ``small`` tells whether the tariff was measured under the broadcast bound.

    Closures are counted per distinct row (``count_closures``, or the given
    ``closure_counts``), and so are the totals of an id, before the join. A pair count
    is then the product of two counts, and no count is needed after the join.
    """
    materials = tuple(materials)
    counts = closure_counts if closure_counts is not None else count_closures(closures)
    left = counts.filter(_all_not_null(ORDER_COLUMNS))
    right = (totals.select(strip_unicode(F.col("PET_ATIS")).alias("PET_ATIS"), *materials)
             .filter(_all_not_null(("PET_ATIS",) + materials))
             .groupBy("PET_ATIS", *materials).agg(F.count(F.lit(1)).alias("_TOTALS")))
    key = ORDER_COLUMNS + materials
    # Both sides grow with the orders. Without the hint, a small settlement would send the totals to
    # every task and then run in as few tasks as the closures have files.
    counted = left.join(right.hint("merge"), "PET_ATIS", "inner").select(*key, (F.col("_ROWS") * F.col("_TOTALS")).alias("N"))
    concepts = tariff_lookup(tariff).withColumnRenamed("MEDIO_DE_ACCESO", "_T_MEDIO")
    # Never more rows than the tariff itself.
    concepts = sized(concepts) if small is None else hint(concepts, small)
    cond = ((counted["MEDIO_DE_ACCESO"] == concepts["_T_MEDIO"])
            & (counted["TIPO_DE_ORDEN"] == concepts["TIPOORDENFINAL"])
            & (counted["SUBTIPO_DE_ORDEN"] == concepts["SUBTIPOORDENFINAL"]))
    return counted.join(concepts, cond, "inner").select(*key, "N", "CONCEPTS")


def prepare(inputs: Inputs, materials: Sequence[str] = MATERIALS, tokens=NULL_TOKENS) -> Prepared:
    """Closures, material totals, tariff and prepared orders of one settlement."""
    small_mapping, small_tariff = fits(inputs.homologado, inputs.baremo)
    closures = clean_closures(inputs.cierres, tokens)
    movements = billable_movements(clean_movements(inputs.consumo, tokens))
    totals = material_totals(classify(movements, inputs.homologado, tokens, small_mapping),
                             materials)
    tariff = tariff_table(inputs.baremo, tokens)
    counts = count_closures(closures)
    orders = prepared_orders(closures, totals, tariff, materials, small_tariff, counts)
    return Prepared(closures, totals, orders, tariff, tuple(materials), small_tariff, counts)


def concept_flags() -> F.Column:
    """The flags of a prepared order, as a map from concept to pair count times tariff rows."""
    return F.transform_values("CONCEPTS", lambda _, found: found["FILAS"] * F.col("N"))


def prepared_concepts(orders: DataFrame, materials: Sequence[str] = MATERIALS) -> DataFrame:
    """Prepared orders laid out one row per order and concept with its FLAG."""
    key = ORDER_COLUMNS + tuple(materials)
    exploded = orders.select(*key, "N", F.explode("CONCEPTS").alias("CONCEPTO", "_M"))
    return exploded.select(*key, "CONCEPTO", (F.col("N") * F.col("_M.FILAS")).alias("FLAG"))
