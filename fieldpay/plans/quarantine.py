"""Settle exports in which some values can't be read, without paying any order in part.

An order with one unreadable row is set aside whole: its rows may be half of its materials
or one of its closures. All other orders earn exactly what they would in a clean export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpay.functions.text import clean_nulls, strip_unicode
from fieldpay.operators import prepare as prep
from fieldpay.operators.settle import settle
from fieldpay.plans.settlement import write_lines
from fieldpay.sources.sinks import read_table, run_dir, write_table
from fieldpay.sources.tables import (INPUT_NAMES, Inputs, conform, read_input, require_columns, require_values,
                                     text_conditions, unreadable_values)

#: The inputs whose rows belong to one order each.
ORDER_INPUTS = ("cierres", "consumo")


def settlement_with_quarantine(spark: SparkSession, input_dir: str, timestamp_format: str | None = None,
                               **frames: DataFrame) -> DataFrame:
    """Set aside every order that an unreadable number or close time touches; settle the rest.

    An input is read from ``input_dir`` unless it is given as a DataFrame under its name. A new
    folder gets ``quarantine/cierres`` and ``quarantine/consumo`` (the faulty rows, texts as
    found), ``quarantine/report`` (per affected column, how many values and an example) and
    ``lines`` (the settlement of all other orders). The lookups have no orders, so an unreadable
    price stops the run.

    Returns one row per order (PET_ATIS without null tokens and outer white space) that has
    a faulty row or a line: FALLOS (faulty rows in both exports), LINEAS, BAREMOS and FACTURA.
    Faulty rows without an id share one row and set no order aside.
    """
    raw = {name: frames[name] if name in frames else read_input(spark, input_dir, name) for name in INPUT_NAMES}
    require_columns(raw)
    require_values({name: df for name, df in raw.items() if name not in ORDER_INPUTS}, timestamp_format)
    root = run_dir(spark, "quarantine")
    readable, touched = dict(raw), []
    for name in ORDER_INPUTS:
        conditions = text_conditions(raw[name], name, timestamp_format)
        if conditions:
            faulty = F.expr(" OR ".join(conditions.values()))
            write_table(raw[name].where(faulty), f"{root}/quarantine/{name}")
            kept = read_table(spark, f"{root}/quarantine/{name}", raw[name].schema)
            touched.append(clean_nulls(kept.select(F.col("PET_ATIS").cast("string").alias("PET_ATIS"))))
            readable[name] = raw[name].where(~faulty)
    report = unreadable_values({name: raw[name] for name in ORDER_INPUTS}, timestamp_format)
    if report is not None:
        write_table(report.where("VALORES > 0"), f"{root}/quarantine/report")

    ids = spark.createDataFrame([], "PET_ATIS string")
    for part in touched:
        ids = ids.union(part)
    ids = ids.select(strip_unicode(F.col("PET_ATIS")).alias("PET_ATIS"))
    inputs = Inputs(**{name: conform(df, name, timestamp_format) for name, df in readable.items()})
    # Orders don't affect each other, so a whole order can be left out of the finished lines.
    whole = settle(prep.prepare(inputs)).join(ids.distinct(), "PET_ATIS", "left_anti")
    lines = write_lines(whole, f"{root}/lines")
    none = [F.lit(0).cast("long"), F.lit(0.0), F.lit(0.0)]
    columns = ("PET_ATIS", "FALLOS", "LINEAS", "BAREMOS", "FACTURA")
    both = ids.select("PET_ATIS", F.lit(1).cast("long"), *none).toDF(*columns).union(lines.select(
        "PET_ATIS", none[0], F.lit(1).cast("long"), "BAREMOS", F.coalesce("FACTURA", F.lit(0.0))))
    return both.groupBy("PET_ATIS").agg(*[F.sum(c).alias(c) for c in columns[1:]])
