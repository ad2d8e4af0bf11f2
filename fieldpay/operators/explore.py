"""The explorer: filtering settlement lines and summarising the selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldpay.functions.numeric import sum_or_zero

# Columns the explorer filters on, in cascade order.
FILTER_FIELDS = ("NOMBRE_TECNICO", "CIUDAD", "MEDIO_DE_ACCESO")


def filter_lines(df: DataFrame, technicians: Sequence[str] = (), cities: Sequence[str] = (),
                 media: Sequence[str] = ()) -> DataFrame:
    """Lines whose technician, city and medium are in the chosen lists.

    An empty list, or a column the table lacks, imposes nothing. The filters
    are plain IN-lists, pushed down to the scan of a written table.
    """
    for name, values in zip(FILTER_FIELDS, (technicians, cities, media)):
        if values and name in df.columns:
            df = df.filter(F.col(name).isin(list(values)))
    return df


def filter_options(df: DataFrame, technicians: Sequence[str] = (),
                   cities: Sequence[str] = ()) -> DataFrame:
    """The cascading choices: all technicians, cities left by the technicians,
    media left by both. One (CAMPO, VALOR) row per distinct non-null value.

    One pass: each line offers the fields whose earlier selections it meets.
    """
    offers = []
    chosen = F.lit(True)
    for name, values in zip(FILTER_FIELDS, (technicians, cities, ())):
        if name in df.columns:
            value = F.when(chosen, F.col(name).cast("string"))
            offers.append(F.struct(F.lit(name).alias("CAMPO"), value.alias("VALOR")))
            if values:
                chosen = chosen & F.col(name).isin(list(values))
    if not offers:
        schema = T.StructType([T.StructField("CAMPO", T.StringType()),
                               T.StructField("VALOR", T.StringType())])
        return df.sparkSession.createDataFrame([], schema)
    return df.select(F.inline(F.array(*offers))).filter(F.col("VALOR").isNotNull()).distinct()


def filtered_statistics(df: DataFrame) -> DataFrame:
    """Row count, points, money and distinct technicians of a selection."""
    aggs = [F.count(F.lit(1)).alias("FILAS")]
    aggs.append((sum_or_zero(F.col("BAREMOS")) if "BAREMOS" in df.columns
                 else F.lit(0.0)).alias("BAREMOS"))
    aggs.append((sum_or_zero(F.col("FACTURA")) if "FACTURA" in df.columns
                 else F.lit(0.0)).alias("FACTURA"))
    aggs.append((F.count_distinct("NOMBRE_TECNICO") if "NOMBRE_TECNICO" in df.columns
                 else F.lit(0)).cast("bigint").alias("TECNICOS"))
    return df.agg(*aggs)


def preview(df: DataFrame, sort_keys, n: int = 1000) -> DataFrame:
    """The first n rows in the given order (a top-k, not a global sort)."""
    return df.orderBy(*sort_keys).limit(n)
