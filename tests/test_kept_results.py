"""Exports of whole tables, selections on kept lines, and corrections of a paid settlement."""

from __future__ import annotations

import csv
import datetime
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from fieldpay.operators.explore import filter_lines, filtered_statistics
from fieldpay.plans import session, tables
from fieldpay.plans.adjustments import settlement_adjustments
from fieldpay.plans.settlement import settlement_lines
from fieldpay.sources import delimited
from fieldpay.sources.delimited import read_delimited
from fieldpay.sources.sinks import EmptyResultError
from tests.support import write_inputs
from tests.test_golden import BAREMO, CIERRES, CONSUMO, HOMOLOGADO

ROWS = {"cierres": CIERRES, "consumo": CONSUMO, "homologado": HOMOLOGADO, "baremo": BAREMO}


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_inputs(spark, str(tmp_path_factory.mktemp("golden")), ROWS)


def _records(folder):
    """The rows of an export's files, by file name, without the headers."""
    out = []
    for name in sorted(glob.glob(f"{folder}/part-*")):
        with open(name, newline="") as file:
            header, *rows = csv.reader(file)
            out.append((header, rows))
    return out


def test_every_table_is_exported_whole(spark, golden, out_dir):
    counts = {r.TABLA: r.FILAS for r in tables.table_export(spark, golden, output_dir=out_dir).collect()}
    assert counts == {"performance_tecnicos": 3, "liquidacion_final": 10, "segmento_ALTAS_FIBRA": 5,
                      "segmento_POSVENTAS_FIBRA": 2, "segmento_ALTAS_COBRE": 2, "segmento_POSVENTAS_COBRE": 1,
                      "datos_base_cierres_procesados": 7, "datos_base_consumo_pivot": 8, "datos_base_baremo": 11,
                      "datos_base_homologado": 6}
    lines = settlement_lines(spark, golden)
    back = read_delimited(spark, f"{out_dir}/liquidacion_final", lines.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, lines.collect()))
    assert all(header == lines.columns for header, _ in _records(f"{out_dir}/liquidacion_final"))
    header = _records(f"{out_dir}/segmento_ALTAS_FIBRA")[0][0]
    assert "FACTURA" not in header
    flags = {r[0]: json.loads(r[-1]) for _, rows in _records(f"{out_dir}/datos_base_cierres_procesados") for r in rows}
    assert flags["6"] == {"CASA/EDIFICIO": 2, "SMARTTV_CONECT": 2, "CONNECT": 2, "DECOIPTVADD_CONECT": 2}
    tariff = [r for _, rows in _records(f"{out_dir}/datos_base_baremo") for r in rows]
    assert ["COBRE", "ALTA", "TV", "", "1.0", "50.0"] in tariff  # its concept is a null token


def test_only_chosen_tables_with_rows_are_exported(spark, out_dir):
    rows = ROWS | {"cierres": [r for r in CIERRES if r[3] == "FIBRA"]}
    folder = write_inputs(spark, f"{out_dir}/in", rows)
    chosen = ["segmento_ALTAS_COBRE", "segmento_ALTAS_FIBRA", "datos_base_homologado"]
    found = tables.table_export(spark, folder, chosen, f"{out_dir}/out").collect()
    assert {tuple(r) for r in found} == {("segmento_ALTAS_FIBRA", 5), ("datos_base_homologado", 6)}
    assert sorted(os.listdir(f"{out_dir}/out")) == ["datos_base_homologado", "segmento_ALTAS_FIBRA"]
    with pytest.raises(ValueError, match="unknown tables"):
        tables.table_export(spark, folder, ["liquidacion"])


def test_the_performance_table_keeps_its_order_over_several_files(spark, data_dir, out_dir, monkeypatch):
    monkeypatch.setattr(delimited.write_delimited, "__defaults__", (4,))  # rows per file
    folder = os.path.join(data_dir, "sf0.001")
    tables.table_export(spark, folder, ["performance_tecnicos"], out_dir)
    files = _records(f"{out_dir}/performance_tecnicos")
    rows = [(-float(r[1]), r[0]) for _, rows in files for r in rows]
    assert len(files) > 2 and len(rows) > 8 and rows == sorted(rows)


def test_selections_on_kept_lines(spark, golden, out_dir):
    lines = session.keep_lines(spark, golden, out_dir)
    chosen = [("all", [], None, []), ("one", ["TEC_1", "TEC_1", None], [], []), ("cities", [], ["SUR"], ["FIBRA", "COBRE"]),
              ("both", ["TEC_1", "TEC_2"], ["SUR"], ["COBRE"]), ("none", ["tec_1"], [], []), ("medium", None, [], ["FIBRA"])]
    schema = "SELECCION string, T array<string>, C array<string>, M array<string>"
    got = {r.SELECCION: tuple(r)[1:] for r in session.answer_selections(lines, spark.createDataFrame(chosen, schema)).collect()}
    assert got["all"] == (10, 12.0, 1150.0, 3) and got["none"] == (0, 0.0, 0.0, 0)
    for name, t, c, m in chosen:
        t = [x for x in t or [] if x]
        assert got[name] == tuple(filtered_statistics(filter_lines(lines, t, c or [], m)).first())


def test_kept_lines_stay_until_a_settlement_replaces_them(spark, out_dir):
    folder = write_inputs(spark, f"{out_dir}/in", ROWS)
    session.keep_lines(spark, folder, f"{out_dir}/kept")
    write_inputs(spark, folder, {"cierres": []})
    with pytest.raises(EmptyResultError):
        session.keep_lines(spark, folder, f"{out_dir}/kept")
    assert session.kept_lines(spark, f"{out_dir}/kept").count() == 10
    write_inputs(spark, folder, {"cierres": CIERRES[:1]})
    session.keep_lines(spark, folder, f"{out_dir}/kept")
    assert session.kept_lines(spark, f"{out_dir}/kept").count() == 3


def test_a_selection_reads_few_rows_of_the_kept_lines(spark, data_dir, out_dir):
    lines = session.keep_lines(spark, os.path.join(data_dir, "sf0.01"), out_dir, row_group_bytes=20_000)
    technician = lines.groupBy("NOMBRE_TECNICO").count().orderBy("count", "NOMBRE_TECNICO").first()[0]
    selected = filter_lines(lines, [technician])
    plan = selected._jdf.queryExecution().executedPlan()
    selected._jdf.collectToPython()
    read = plan.collectLeaves().head().metrics().get("numOutputRows").get().value()
    assert 0 < read < lines.count() / 4


def test_corrections_of_a_paid_settlement(spark, golden, out_dir):
    later = datetime.datetime(2024, 1, 2, 10)  # what the first export had: the closures until then
    early = write_inputs(spark, f"{out_dir}/early", ROWS | {
        "cierres": [r for r in CIERRES if r[8] < later], "consumo": [r for r in CONSUMO if r[5] != "utp"]})
    paid, due = settlement_lines(spark, early), settlement_lines(spark, golden)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in settlement_adjustments(spark, golden, paid).collect()}
    # Order 1's cable arrived late: its decoders are paid by another concept. 5 and 8 closed later.
    assert got == {("1", "TEC_1", "CONNECT"): (0.0, 0.0, 1.5, 150.0, 150.0),
                   ("1", "TEC_1", "DECOIPTVADD_CONECT"): (0.0, 0.0, 1.0, 100.0, 100.0),
                   ("5", "TEC_3", "IP_D"): (0.0, 0.0, 0.5, 0.0, 0.0),
                   ("8", "TEC_2", "CASA/EDIFICIO"): (0.0, 0.0, 4.0, 400.0, 400.0)}
    back = {tuple(r)[:3]: r.AJUSTE for r in settlement_adjustments(spark, early, due).collect()}
    assert back == {k: -v[4] for k, v in got.items()}
    assert settlement_adjustments(spark, golden, due).isEmpty()
