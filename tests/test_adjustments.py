"""Late, missing, lost and revised pay, on hand-derived rows and against SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fieldpay.operators import explore
from fieldpay.plans import adjustments, exports, settlement
from tests.support import assert_same_rows, duckdb_rows, write_inputs
from tests.test_golden import BAREMO, CIERRES, CONSUMO, HOMOLOGADO, mv


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Order 11 has materials under two forms of its id, and no closure.
    extra = [mv("11", "ALTA", "BA", "FIBRA", "install", "modem", "EQ", 1),
             mv(" 11", "POSVENTA", "BA", "FIBRA", "install", "hd", "EQ", 2)]
    return write_inputs(spark, str(tmp_path_factory.mktemp("adjustments")),
                        {"cierres": CIERRES, "consumo": CONSUMO + extra, "homologado": HOMOLOGADO, "baremo": BAREMO})


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_late_closures_count_from_before_the_first_day(spark, folder):
    assert rows(adjustments.late_closures(spark, folder, "2024-01-02")) == [
        ("TEC_1", 2, 3, 4.5), ("TEC_2", 1, 2, 1.0)]
    assert rows(adjustments.late_closures(spark, folder, "2024-01-01")) == []


def test_materials_without_closure_add_up_by_stripped_id(spark, folder):
    assert rows(adjustments.materials_without_closure(spark, folder)) == [("11", 0.0, 2.0, 0.0, 1.0, 0.0, 0.0)]


def test_a_repeated_closure_loses_what_one_closure_earns(spark, folder):
    assert rows(adjustments.repeated_closure_losses(spark, folder)) == [("TEC_1", 1, 1, 2.0, 200.0)]


def test_a_revised_tariff_changes_money_and_quantities(spark, folder):
    tariff = settlement.inputs(spark, folder, "baremo").baremo
    revised = tariff.where("CONCEPTO <> 'CONNECT'").withColumn("VALOR_CLASE", F.col("VALOR_CLASE") * 2)
    # Without CONNECT, order 1 earns the third decoder under DECOIPTVADD_CONECT.
    assert rows(adjustments.tariff_revision_impact(spark, folder, revised)) == [
        ("ALTAS_COBRE", "DECOADD", 1, 50.0, 1, 100.0), ("ALTAS_COBRE", "STRIP", 1, 50.0, 1, 100.0),
        ("ALTAS_FIBRA", "CASA/EDIFICIO", 3, 600.0, 3, 1200.0), ("ALTAS_FIBRA", "CONNECT", 1, 150.0, 0, 0.0),
        ("ALTAS_FIBRA", "DECOIPTVADD_CONECT", 1, 100.0, 1, 300.0), ("POSVENTAS_COBRE", "IP_D", 1, 0.0, 1, 0.0),
        ("POSVENTAS_FIBRA", "REPONER CTROL REMOTO", 1, 0.0, 1, 0.0),
        ("POSVENTAS_FIBRA", "TRASLADO INTERNO", 1, 200.0, 1, 400.0)]


def test_filter_options_cascade(spark, folder):
    lines = settlement.settlement_lines(spark, folder)
    every = [("NOMBRE_TECNICO", "TEC_1"), ("NOMBRE_TECNICO", "TEC_2"), ("NOMBRE_TECNICO", "TEC_3")]
    assert rows(explore.filter_options(lines, ["TEC_1"], ["SUR"])) == [
        ("CIUDAD", "NORTE"), ("CIUDAD", "SUR"), ("MEDIO_DE_ACCESO", "COBRE")] + every
    assert rows(explore.filter_options(lines.select("CIUDAD"), ["TEC_1"])) == [("CIUDAD", "NORTE"), ("CIUDAD", "SUR")]


def test_bundle_counts_every_member(spark, folder):
    assert rows(exports.settlement_bundle_export(spark, folder)) == [
        ("ALTAS_COBRE", 2), ("ALTAS_FIBRA", 5), ("Cierres", 7), ("Consumo Pivot", 10), ("Liquidacion Final", 10),
        ("POSVENTAS_COBRE", 1), ("POSVENTAS_FIBRA", 2)]


@pytest.mark.parametrize("job, sql", [
    (adjustments.late_closures, adjustments.LATE_CLOSURES_SQL),
    (adjustments.materials_without_closure, adjustments.MATERIALS_WITHOUT_CLOSURE_SQL),
    (adjustments.repeated_closure_losses, adjustments.REPEATED_CLOSURE_LOSSES_SQL),
])
def test_job_matches_statement(spark, data_dir, job, sql):
    tables = os.path.join(data_dir, "sf0.01")
    assert_same_rows(job(spark, tables).toPandas(), duckdb_rows(sql, tables))
