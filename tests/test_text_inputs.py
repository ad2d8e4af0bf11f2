"""Settling exports that hold numbers and close times as text."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fieldpay.plans import settlement as S
from fieldpay.plans.quarantine import settlement_with_quarantine
from fieldpay.schema import INPUT_SCHEMAS
from fieldpay.sources.tables import MissingColumnsError, UnreadableValuesError, load_inputs
from tests.support import workbook, write_inputs
from tests.test_golden import BAREMO, CIERRES, CONSUMO, EXPECTED, HOMOLOGADO

ROWS = {"cierres": CIERRES, "consumo": CONSUMO, "homologado": HOMOLOGADO, "baremo": BAREMO}


def _typed(value):
    """A cell as people type it: times day first."""
    return value.strftime("%d/%m/%Y %H:%M:%S") if hasattr(value, "strftime") else value


def write_books(folder, change=lambda name, rows: rows, headers=lambda name, names: names):
    """The golden orders as two workbooks per table, with untidy headers."""
    blanks = {"MEDIO_DE_ACCESO": "Medio de Acceso", "VALOR_CLASE": " valor clase"}
    for name, rows in ROWS.items():
        os.makedirs(f"{folder}/{name}")
        rows = change(name, [[_typed(v) for v in row] for row in rows])
        for i in range(2):
            names = [blanks.get(c, c) if name == "baremo" else f" {c.lower()} " for c in INPUT_SCHEMAS[name].names]
            with open(f"{folder}/{name}/{i}.xlsx", "wb") as file:
                file.write(workbook([headers(f"{name}{i}", names), *rows[i::2]]))
    return folder


def _lines(df):
    return sorted([(r.PET_ATIS, r.ATRIBUTO, r.CANTIDAD, r.BAREMOS, r.FACTURA) for r in df.collect()], key=str)


def test_golden_orders_settle_from_workbooks(spark, out_dir):
    def with_na(name, rows):  # missing numbers are the text NA, whole rows may repeat
        return [["NA" if v is None and c in (4, 5) else v for c, v in enumerate(row)] if name == "baremo" else row
                for row in rows]

    folder = write_books(out_dir, with_na)
    assert _lines(S.settlement_from_workbooks(spark, folder, output_dir=f"{out_dir}/lines")) == EXPECTED
    assert _lines(S.current_settlement(spark, f"{out_dir}/lines")) == EXPECTED


def test_unreadable_values_stop_the_run_and_are_all_named(spark, out_dir):
    def broken(name, rows):  # made-up typing errors
        if name == "cierres":
            rows[0][8], rows[3][8] = "ayer", "31/02/2024 10:00:00"
        elif name == "baremo":
            rows[2][4] = "1,5"
        return rows

    with pytest.raises(UnreadableValuesError) as error:
        S.settlement_from_workbooks(spark, write_books(out_dir, broken), output_dir=f"{out_dir}/lines")
    assert "cierres.FECHA_DE_CIERRE_FINAL: 2, such as '31/02/2024 10:00:00'" in str(error.value)
    assert "baremo.PUNTOS: 1, such as '1,5'" in str(error.value) and "CANTIDAD" not in str(error.value)
    assert not os.path.exists(f"{out_dir}/lines")


def test_a_header_missing_in_one_workbook_stops_the_run(spark, out_dir):
    def headers(book, names):
        return ["other" if (book, n.strip()) in (("cierres1", "ciudad"), ("consumo0", "cantidad")) else n for n in names]

    with pytest.raises(MissingColumnsError) as error:
        S.settlement_from_workbooks(spark, write_books(out_dir, headers=headers))
    assert "cierres.CIUDAD" in str(error.value) and "consumo.CANTIDAD" in str(error.value)


def test_unreadable_text_is_found_before_settling(spark, out_dir):
    write_inputs(spark, out_dir, ROWS)
    text = spark.read.parquet(f"{out_dir}/baremo.parquet").withColumn("VALOR_CLASE", F.lit("cien"))
    text.write.option("header", True).csv(f"{out_dir}/text/baremo.csv")
    with pytest.raises(UnreadableValuesError, match=r"baremo.VALOR_CLASE: 11, such as 'cien'"):
        load_inputs(spark, f"{out_dir}/text", names=("baremo",))


def test_orders_with_unreadable_values_are_set_aside_whole(spark, out_dir):
    write_inputs(spark, out_dir, ROWS)
    text = {n: spark.read.parquet(f"{out_dir}/{n}.parquet") for n in ("cierres", "consumo")}
    text = {n: df.select(*[F.col(c).cast("string").alias(c) for c in df.columns]) for n, df in text.items()}
    # Made-up faults: one of order 1's movements, both closures of order 6, order 3 with a blank
    # after its id, a movement without an id; order 4's quantities stay readable.
    bad = ((F.col("PET_ATIS") == "1") & (F.col("TIPO_TRANSACCION") == "customer")) | (F.col("DESCRIPCION") == "unknown")
    text["consumo"] = text["consumo"].withColumn("CANTIDAD", F.when(bad, "s/d").otherwise(F.col("CANTIDAD"))).withColumn(
        "PET_ATIS", F.when(F.col("DESCRIPCION") == "unknown", "N/A").otherwise(F.col("PET_ATIS")))
    text["cierres"] = text["cierres"].withColumn(
        "FECHA_DE_CIERRE_FINAL", F.when(F.col("PET_ATIS").isin("3", "6"), "s/d").otherwise(F.col("FECHA_DE_CIERRE_FINAL"))
    ).withColumn("PET_ATIS", F.when(F.col("PET_ATIS") == "3", "3 ").otherwise(F.col("PET_ATIS")))
    got = {r.PET_ATIS: tuple(r)[1:] for r in settlement_with_quarantine(spark, out_dir, **text).collect()}
    assert got == {"1": (1, 0, 0.0, 0.0), "3": (1, 0, 0.0, 0.0), "6": (2, 0, 0.0, 0.0), None: (1, 0, 0.0, 0.0),
                   "4": (0, 2, 2.0, 100.0), "5": (0, 1, 0.5, 0.0), "8": (0, 2, 4.0, 400.0)}


def test_the_quarantine_keeps_texts_as_found(spark, out_dir, monkeypatch):
    from fieldpay.plans import quarantine

    monkeypatch.setattr(quarantine, "run_dir", lambda *parts: f"{out_dir}/run")
    write_inputs(spark, out_dir, ROWS)
    movements = spark.read.parquet(f"{out_dir}/consumo.parquet").withColumn(
        "CANTIDAD", F.when(F.col("DESCRIPCION") == "screw", " 4 u. ").otherwise(F.col("CANTIDAD").cast("string")))
    settlement_with_quarantine(spark, out_dir, consumo=movements).collect()
    kept = spark.read.parquet(f"{out_dir}/run/quarantine/consumo").collect()
    assert [(r.PET_ATIS, r.CANTIDAD, r.DESCRIPCION) for r in kept] == [("10", " 4 u. ", "screw")]
    report = spark.read.parquet(f"{out_dir}/run/quarantine/report").collect()
    assert [tuple(r) for r in report] == [("consumo", "CANTIDAD", 1, " 4 u. ")]
    assert _lines(spark.read.parquet(f"{out_dir}/run/lines")) == EXPECTED  # order 10 earns nothing anyway
