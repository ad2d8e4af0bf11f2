"""Reports over settlement lines.

Every report is a grouped aggregate (partial aggregation before the shuffle,
so a city holding a quarter of the lines or one shared crew login does not
skew a task) or a top-k (planned as TakeOrderedAndProject, no global sort).
"Orders" figures count lines, and means are per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldpay.functions.numeric import longest_repr, round2, sum_columns, sum_or_zero
from fieldpay.functions.text import quoted
from fieldpay.operators.rules import SEGMENTS, rule_position
from fieldpay.schema import LINE_ORDER, MATERIALS

# Report labels of the paid segments: medium, '_', order type.
SEGMENT_LABELS = ("FIBRA_ALTA", "FIBRA_POSVENTA", "COBRE_ALTA", "COBRE_POSVENTA")


def segment_label() -> F.Column:
    return F.concat(F.col("MEDIO_DE_ACCESO"), F.lit("_"), F.col("TIPO_DE_ORDEN"))


def summary_metrics(lines: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Lines, points, money, mean points per line and distinct technicians; 0 when empty."""
    techs = (F.approx_count_distinct("NOMBRE_TECNICO", rsd) if approx
             else F.count_distinct("NOMBRE_TECNICO"))
    return lines.agg(
        F.count(F.lit(1)).alias("total_ordenes"),
        sum_or_zero(F.col("BAREMOS")).alias("total_baremos"),
        sum_or_zero(F.col("FACTURA")).alias("total_factura"),
        F.coalesce(F.avg("BAREMOS"), F.lit(0.0)).alias("promedio_baremos"),
        techs.cast("bigint").alias("tecnicos_unicos"),
    )


def points_by_segment(lines: DataFrame) -> DataFrame:
    return lines.groupBy(segment_label().alias("SEGMENTO")).agg(
        F.sum("BAREMOS").alias("BAREMOS"))


def technician_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("NOMBRE_TECNICO").agg(
        F.sum("BAREMOS").alias("BAREMOS"), sum_or_zero(F.col("FACTURA")).alias("FACTURA"))


def top_technicians(lines: DataFrame, n: int = 10) -> DataFrame:
    """The n technicians with most points, ties to the smaller name, ranked 1..n."""
    top = technician_totals(lines).orderBy(F.desc("BAREMOS"), F.asc("NOMBRE_TECNICO")).limit(n)
    # The window runs over at most n rows left by the top-k.
    rank = F.row_number().over(Window.orderBy(F.desc("BAREMOS"), F.asc("NOMBRE_TECNICO")))
    return top.select(rank.cast("bigint").alias("RANKING"), "NOMBRE_TECNICO", "BAREMOS", "FACTURA")


def city_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("CIUDAD").agg(F.sum("BAREMOS").alias("BAREMOS"))


def city_distribution(lines: DataFrame, n: int = 15) -> DataFrame:
    """Top n cities by points and each one's share of the top-n subtotal."""
    top = city_totals(lines).orderBy(F.desc("BAREMOS"), F.asc("CIUDAD")).limit(n)
    subtotal = F.sum("BAREMOS").over(Window.partitionBy())
    return top.select("CIUDAD", "BAREMOS",
                      F.try_divide(F.col("BAREMOS"), F.nullif(subtotal, F.lit(0.0))).alias("SHARE"))


def daily_series(lines: DataFrame) -> DataFrame:
    return lines.groupBy(F.to_date("FECHA_DE_CIERRE_FINAL").alias("FECHA")).agg(
        F.sum("BAREMOS").alias("BAREMOS"), F.count(F.lit(1)).alias("NUM_ORDENES"))


def concept_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("ATRIBUTO").agg(
        F.sum("CANTIDAD").alias("CANTIDAD"), F.sum("BAREMOS").alias("BAREMOS"))


def top_concepts(lines: DataFrame, n: int = 15) -> DataFrame:
    return concept_totals(lines).orderBy(F.desc("BAREMOS"), F.asc("ATRIBUTO")).limit(n)


def city_segment_matrix(lines: DataFrame) -> DataFrame:
    """Points per city and segment label, all four labels, 0 when none.

    Conditional sums in one aggregate rather than ``pivot``, which would plan
    a second pass to find the labels.
    """
    label = segment_label()
    aggs = [sum_or_zero(F.when(label == lab, F.col("BAREMOS"))).alias(lab)
            for lab in SEGMENT_LABELS]
    return lines.groupBy("CIUDAD").agg(*aggs)


def top_city_segment_matrix(lines: DataFrame, n: int = 10) -> DataFrame:
    matrix = city_segment_matrix(lines)
    total = sum_columns([F.col(lab) for lab in SEGMENT_LABELS])
    return matrix.orderBy(total.desc(), F.asc("CIUDAD")).limit(n)


def technician_performance(lines: DataFrame) -> DataFrame:
    """Per technician: rounded points, mean, lines, money, cities served, points per line."""
    agg = lines.groupBy("NOMBRE_TECNICO").agg(
        F.sum("BAREMOS").alias("_TOTAL"),
        F.avg("BAREMOS").alias("_MEAN"),
        F.count(F.lit(1)).alias("Num_Ordenes"),
        sum_or_zero(F.col("FACTURA")).alias("_MONEY"),
        F.count_distinct("CIUDAD").alias("Ciudades_Atendidas"),
    )
    total = round2(F.col("_TOTAL"))
    return agg.select(
        "NOMBRE_TECNICO",
        total.alias("Total_Baremos"),
        round2(F.col("_MEAN")).alias("Promedio_Baremos"),
        "Num_Ordenes",
        round2(F.col("_MONEY")).alias("Total_Factura"),
        "Ciudades_Atendidas",
        round2(total / F.col("Num_Ordenes")).alias("Eficiencia"),
    )


def performance_ranking(lines: DataFrame) -> DataFrame:
    """The performance table in presentation order: points descending, then name."""
    return in_ranking_order(technician_performance(lines))


def in_ranking_order(table: DataFrame) -> DataFrame:
    return table.orderBy(F.desc("Total_Baremos"), F.asc("NOMBRE_TECNICO"))


def segment_comparison(lines: DataFrame) -> DataFrame:
    agg = lines.groupBy(segment_label().alias("SEGMENTO")).agg(
        F.sum("BAREMOS").alias("_TOTAL"),
        F.avg("BAREMOS").alias("_MEAN"),
        F.count(F.lit(1)).alias("Num_Ordenes"),
        sum_or_zero(F.col("FACTURA")).alias("_MONEY"),
    )
    return agg.select(
        "SEGMENTO",
        round2(F.col("_TOTAL")).alias("Total_Baremos"),
        round2(F.col("_MEAN")).alias("Promedio_Baremos"),
        "Num_Ordenes",
        round2(F.col("_MONEY")).alias("Total_Factura"),
    )


def technician_monthly_statement(lines: DataFrame) -> DataFrame:
    """Lines, distinct orders, points and money per technician and close month."""
    month = F.trunc(F.to_date("FECHA_DE_CIERRE_FINAL"), "month").alias("MES")
    return lines.groupBy("NOMBRE_TECNICO", month).agg(
        F.count(F.lit(1)).alias("LINEAS"),
        F.count_distinct("PET_ATIS").alias("ORDENES"),
        F.sum("BAREMOS").alias("BAREMOS"),
        sum_or_zero(F.col("FACTURA")).alias("FACTURA"),
    )


def department_totals(lines: DataFrame) -> DataFrame:
    """Lines, distinct orders, points, money and distinct technicians per region."""
    return lines.groupBy("DEPARTAMENTO").agg(
        F.count(F.lit(1)).alias("LINEAS"),
        F.count_distinct("PET_ATIS").alias("ORDENES"),
        F.sum("BAREMOS").alias("BAREMOS"),
        sum_or_zero(F.col("FACTURA")).alias("FACTURA"),
        F.count_distinct("NOMBRE_TECNICO").alias("TECNICOS"),
    )


def order_totals(lines: DataFrame) -> DataFrame:
    """Per settled order: lines, points, money, and the distinct technicians and
    close times it was paid under (more than one means it was paid per closure)."""
    return lines.groupBy("PET_ATIS").agg(
        F.count(F.lit(1)).alias("LINEAS"),
        F.sum("BAREMOS").alias("BAREMOS"),
        sum_or_zero(F.col("FACTURA")).alias("FACTURA"),
        F.count_distinct("NOMBRE_TECNICO").alias("TECNICOS"),
        F.count_distinct("FECHA_DE_CIERRE_FINAL").alias("CIERRES"),
    )


def technician_materials(orders: DataFrame, materials=MATERIALS) -> DataFrame:
    """Prepared orders and material totals per technician (one count per prepared order)."""
    return orders.groupBy("NOMBRE_TECNICO").agg(
        F.count(F.lit(1)).alias("ORDENES"),
        *[F.sum(m).alias(m) for m in materials])


def approx_technician_cities(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact lines and points per technician, estimated distinct cities (at least 1)."""
    return lines.groupBy("NOMBRE_TECNICO").agg(
        F.count(F.lit(1)).alias("LINEAS"),
        F.sum("BAREMOS").alias("BAREMOS"),
        F.greatest(F.approx_count_distinct("CIUDAD", rsd), F.lit(1)).cast("bigint").alias("CIUDADES"),
    )


def concept_totals_by_segment(lines: DataFrame) -> DataFrame:
    return lines.groupBy("SEGMENT", "ATRIBUTO").agg(
        F.count(F.lit(1)).alias("LINEAS"),
        F.sum("CANTIDAD").alias("CANTIDAD"),
        F.sum("BAREMOS").alias("BAREMOS"),
        sum_or_zero(F.col("FACTURA")).alias("FACTURA"),
    )


def tariff_gaps(lines: DataFrame) -> DataFrame:
    """Paid lines the tariff cannot fully price, per key and concept."""
    gaps = lines.filter(F.col("PUNTOS").isNull() | F.col("VALOR_CLASE").isNull())
    return gaps.groupBy("MEDIO_DE_ACCESO", "TIPO_DE_ORDEN", "SUBTIPO_DE_ORDEN", "ATRIBUTO").agg(
        F.count(F.lit(1)).alias("LINEAS"),
        F.bool_or(F.col("PUNTOS").isNull()).alias("SIN_PUNTOS"),
        F.bool_or(F.col("VALOR_CLASE").isNull()).alias("SIN_PRECIO"),
    )


def line_sort_keys(materials=MATERIALS) -> list[F.Column]:
    """The settlement's own line order: segment, rule position, then the order columns."""
    return [rule_position(SEGMENTS).asc()] + [F.col(c).asc() for c in LINE_ORDER + tuple(materials)]


def column_width_profile(lines: DataFrame) -> DataFrame:
    """Display width per column: min(max(longest value as text, name length) + 2, 50).

    Text renders as is, timestamps as 'YYYY-MM-DD HH:MM:SS' (with six fraction
    digits only when fractional), doubles in shortest round-trip form, and a
    null as 'nan'. One aggregate finds each column's greatest length; for doubles, a
    bound on it and the value that has it. Where that value's text is shorter than
    the bound, the few values whose bounds lie between are measured too.
    """
    fields = lines.schema.fields
    doubles = [f.name for f in fields if f.dataType.typeName() in ("double", "float")]

    text = lambda name: f"_TEXT_{doubles.index(name)}"  # each double is written out once

    def length(field) -> F.Column:
        c = F.col(quoted(field.name))
        if field.name in doubles:
            # Structs are compared field by field, so this is a value with the greatest bound.
            return F.max(F.struct(longest_repr(F.col(text(field.name))).alias("bound"), c.cast("double").alias("value")))
        if field.dataType.typeName().startswith("timestamp"):
            return F.max(F.when(c.isNull(), 3).when(F.date_trunc("second", c) != c, 26).otherwise(19))
        return F.max(F.coalesce(F.length(c.cast("string")), F.lit(3)))

    texts = [F.col(quoted(name)).cast("double").cast("string").alias(f"_TEXT_{i}") for i, name in enumerate(doubles)]
    found = lines.select("*", *texts).agg(*[length(f).alias(f.name) for f in fields]).first()
    longest = {f.name: found[i] for i, f in enumerate(fields)}
    measured = lambda value: 3 if value is None else len(repr(value))
    widths = {name: (longest[name].bound, measured(longest[name].value)) if longest[name] else (None, None) for name in doubles}
    close = {name: exact for name, (bound, exact) in widths.items() if bound and bound > exact}
    if close:  # rare: the JVM wrote a digit too many
        entries = F.array(*[F.struct(F.lit(n).alias("name"), F.col(quoted(n)).cast("double").alias("value"),
                                     F.lit(exact).alias("exact")) for n, exact in close.items()])
        between = lines.select(F.inline(entries)).where(
            longest_repr(F.col("value").cast("string")) > F.col("exact")).distinct()
        others = between.mapInPandas(lambda batches: (
            b.assign(exact=[measured(v) for v in b["value"].tolist()])[["name", "exact"]] for b in batches), "name string, exact int")
        close |= {r.name: max(close[r.name], r.exact) for r in others.groupBy("name").agg(F.max("exact").alias("exact")).collect()}
    longest |= {name: exact for name, (_, exact) in widths.items()} | close
    rows = [(f.name, min(max(longest[f.name] or 0, len(f.name)) + 2, 50)) for f in fields]
    return lines.sparkSession.createDataFrame(rows, "COLUMNA string, ANCHO bigint")
