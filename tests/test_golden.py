"""A hand-derived settlement of ten orders, each exercising one decision."""

from __future__ import annotations

import datetime

import pytest

from fieldpay.operators import reports as R
from fieldpay.plans import settlement as S
from fieldpay.sources.tables import MissingColumnsError
from tests.support import write_inputs


def ts(day, hour):
    return datetime.datetime(2024, 1, day, hour)


# Invented closures: order 6 is repeated, order 7 has no city, 9 is a fault.
CIERRES = [
    ("1", "ALTA", "BA", "FIBRA", "ACT1", "NORTE", "D1", "E1", ts(1, 9), "TEC_1", "Si"),
    ("2", "ALTA", "BA", "FIBRA", "ACT2", "NORTE", "D1", "E1", ts(1, 10), "TEC_1", "No"),
    ("3", "POSVENTA", "TRASLADOBA", "FIBRA", "ACT3", "SUR", "D2", "E2", ts(1, 11), "TEC_2", None),
    ("4", "ALTA", "TV", "COBRE", "ACT4", "SUR", "D2", "E1", ts(2, 9), "TEC_1", "No"),
    ("5", "POSVENTA", "BA", "COBRE", "ACT5", "NORTE", "D1", "E3", ts(2, 10), "TEC_3", "No"),
    ("6", "ALTA", "BA", "FIBRA", "ACT6", "NORTE", "D1", "E1", ts(2, 11), "TEC_1", "No"),
    ("6", "ALTA", "BA", "FIBRA", "ACT6", "NORTE", "D1", "E1", ts(2, 11), "TEC_1", "No"),
    ("7", "ALTA", "BA", "FIBRA", "ACT7", None, "D1", "E1", ts(3, 9), "TEC_1", "No"),
    ("8", "ALTA", "BA", "FIBRA", "ACT8", "NORTE", "D1", "E2", ts(3, 10), "TEC_2", "No"),
    ("9", "AVERIA", "BA", "FIBRA", "ACT9", "SUR", "D2", "E2", ts(3, 11), "TEC_2", "No"),
    ("10", "ALTA", "BA", "FIBRA", "ACT10", "SUR", "D2", "E2", ts(3, 12), "TEC_2", "No"),
]


def mv(order, typ, sub, medium, tx, desc, kind, qty):
    return (order, typ, sub, medium, tx, desc, kind, float(qty)) + (None,) * 10


CONSUMO = [
    mv("1", "ALTA", "BA", "FIBRA", "install", "modem", "EQ", 1),
    mv("1", "ALTA", "BA", "FIBRA", "install", "iptv", "EQ", 2),
    mv("1", "ALTA", "BA", "FIBRA", "install", "iptv", "EQ", 1),
    mv("1", "ALTA", "BA", "FIBRA", "customer", "iptv", "EQ", 5),
    mv("1", "ALTA", "BA", "FIBRA", "install", "utp", None, 30),
    mv("3", "POSVENTA", "TRASLADOBA", "FIBRA", "customer", "wire", "EQ", 50),
    mv("4", "ALTA", "TV", "COBRE", "install", "wire", "EQ", 200),
    mv("4", "ALTA", "TV", "COBRE", "install", "hd", "EQ", 3),
    mv("5", "POSVENTA", "BA", "COBRE", "install", "modem", "EQ", 1),
    mv("6", "ALTA", "BA", "FIBRA", "install", "modem", "EQ", 1),
    mv("7", "ALTA", "BA", "FIBRA", "install", "modem", "EQ", 1),
    mv("8", "ALTA", "BA", "FIBRA", "install", "modem", "EQ", 1),
    mv("8", "ALTA", "TV", "FIBRA", "install", "modem", "EQ", 2),
    mv("9", "AVERIA", "BA", "FIBRA", "install", "modem", "EQ", 1),
    mv("10", "ALTA", "BA", "FIBRA", "install", "screw", "EQ", 4),
    mv("10", "ALTA", "BA", "FIBRA", "install", "unknown", "EQ", 1),
]

HOMOLOGADO = [
    ("modem", "EQ", "MODEM"), ("iptv", "EQ", "DECO_IPTV"), ("hd", "EQ", "DECO_HD"),
    ("utp", None, "CABLE_UTP_W"), ("wire", "EQ", "ALAMBRE_EXT"), ("screw", "EQ", "NA"),
]

BAREMO = [
    ("FIBRA", "ALTA", "BA", "CASA/EDIFICIO", 2.0, 100.0),
    ("FIBRA", "ALTA", "BA", "SMARTTV_CONECT", 1.0, 100.0),
    ("FIBRA", "ALTA", "BA", "CONNECT", 1.5, 100.0),
    ("FIBRA", "ALTA", "BA", "DECOIPTVADD_CONECT", 0.5, 100.0),
    ("FIBRA", "POSVENTA", "TRASLADOBA", "TRASLADO INTERNO", 1.0, 200.0),
    ("FIBRA", "POSVENTA", "TRASLADOBA", "REPONER CTROL REMOTO", None, 200.0),
    ("COBRE", "ALTA", "TV", "ACOMETIDA", 3.0, 50.0),
    ("COBRE", "ALTA", "TV", "DECOADD", 0.5, 50.0),
    ("COBRE", "ALTA", "TV", "NA", 1.0, 50.0),
    ("COBRE", "ALTA", "TV", "STRIP", 1.0, 50.0),
    ("COBRE", "POSVENTA", "BA", "IP_D", 0.25, None),
]

EXPECTED = sorted([
    ("1", "CASA/EDIFICIO", 1.0, 2.0, 200.0),
    ("1", "CONNECT", 1.0, 1.5, 150.0),
    ("1", "DECOIPTVADD_CONECT", 2.0, 1.0, 100.0),
    ("3", "TRASLADO INTERNO", 1.0, 1.0, 200.0),
    ("3", "REPONER CTROL REMOTO", 1.0, 0.0, 0.0),
    ("4", "DECOADD", 2.0, 1.0, 50.0),
    ("4", "STRIP", 1.0, 1.0, 50.0),
    ("5", "IP_D", 2.0, 0.5, None),
    ("8", "CASA/EDIFICIO", 1.0, 2.0, 200.0),
    ("8", "CASA/EDIFICIO", 1.0, 2.0, 200.0),
], key=str)


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    return write_inputs(spark, folder, {"cierres": CIERRES, "consumo": CONSUMO,
                                        "homologado": HOMOLOGADO, "baremo": BAREMO})


def test_golden_lines(spark, golden):
    lines = S.settlement_lines(spark, golden)
    got = sorted([(r.PET_ATIS, r.ATRIBUTO, r.CANTIDAD, r.BAREMOS, r.FACTURA)
                  for r in lines.collect()], key=str)
    assert got == EXPECTED


def test_golden_summary(spark, golden):
    row = R.summary_metrics(S.settlement_lines(spark, golden)).collect()[0]
    assert row.asDict() == {"total_ordenes": 10, "total_baremos": 12.0, "total_factura": 1150.0,
                            "promedio_baremos": 1.2, "tecnicos_unicos": 3}


def test_golden_performance(spark, golden):
    rows = R.performance_ranking(S.settlement_lines(spark, golden)).collect()
    assert [tuple(r) for r in rows] == [
        ("TEC_1", 6.5, 1.3, 5, 550.0, 2, 1.3),
        ("TEC_2", 5.0, 1.25, 4, 600.0, 2, 1.25),
        ("TEC_3", 0.5, 0.5, 1, 0.0, 1, 0.5),
    ]


def test_golden_segments_partition_the_lines(spark, golden):
    lines = S.settlement_lines(spark, golden)
    per_segment = {r.SEGMENT: r["count"] for r in lines.groupBy("SEGMENT").count().collect()}
    assert per_segment == {"ALTAS_FIBRA": 5, "POSVENTAS_FIBRA": 2, "ALTAS_COBRE": 2,
                           "POSVENTAS_COBRE": 1}
    assert all(r.CANTIDAD > 0 for r in lines.collect())


def test_golden_prepared_flags(spark, golden):
    flags = S.prepared_orders(spark, golden)
    by_order = {}
    for r in flags.collect():
        by_order.setdefault(r.PET_ATIS, set()).add((r.CONCEPTO, r.FLAG))
    # The repeated order has every flag at 2; the null-city and fault orders are gone.
    assert by_order["6"] == {("CASA/EDIFICIO", 2), ("SMARTTV_CONECT", 2), ("CONNECT", 2),
                             ("DECOIPTVADD_CONECT", 2)}
    assert "7" not in by_order and "9" not in by_order and "10" not in by_order
    assert "2" not in by_order
    # The NA tariff concept reads as null, so it is never flagged.
    assert ("NA", 1) not in by_order["4"]


def test_dropped_orders_audit(spark, golden):
    from fieldpay.operators import audit as A
    from fieldpay.operators import prepare as prep

    p = prep.prepare(S.inputs(spark, golden))
    rows = {r.PET_ATIS: r for r in A.dropped_orders(p.closure_counts, p.totals, p.tariff,
                                                     S.settle(p)).collect()}
    assert set(rows) == {"2", "6", "7", "9", "10"}
    assert rows["6"].REPETIDA and rows["6"].FILAS == 2
    assert rows["7"].CAMPOS_NULOS
    assert rows["2"].SIN_MATERIALES and rows["10"].SIN_MATERIALES
    assert rows["9"].SEGMENTO_NO_PAGADO and rows["9"].SIN_TARIFA
    assert not rows["2"].SIN_TARIFA


def test_missing_columns_are_all_named(spark, tmp_path):
    folder = str(tmp_path)
    write_inputs(spark, folder, {"cierres": CIERRES, "consumo": CONSUMO,
                                 "homologado": HOMOLOGADO, "baremo": BAREMO})
    spark.read.parquet(f"{folder}/baremo.parquet").drop("PUNTOS", "CONCEPTO") \
        .write.mode("overwrite").parquet(f"{folder}/baremo2.parquet")
    spark.read.parquet(f"{folder}/baremo2.parquet").write.mode("overwrite").parquet(
        f"{folder}/baremo.parquet")
    with pytest.raises(MissingColumnsError) as err:
        S.settlement_lines(spark, folder)
    assert "baremo.CONCEPTO" in str(err.value) and "baremo.PUNTOS" in str(err.value)
    check = {(r.TABLA, r.COLUMNA): r.PRESENTE for r in S.validate_inputs(spark, folder).collect()}
    assert len(check) == 27
    assert check[("baremo", "PUNTOS")] is False and check[("cierres", "PET_ATIS")] is True


def test_wire_variant_reads_real_lengths(spark, golden):
    got = sorted([(r.PET_ATIS, r.ATRIBUTO, r.CANTIDAD, r.BAREMOS, r.FACTURA, r.ALAMBRE_EXT)
                  for r in S.settlement_with_wires(spark, golden).collect()], key=str)
    # Order 4's 200 m of outside wire now pays ACOMETIDA and stops STRIP; order
    # 3's 50 m of transferred wire stops REPONER CTROL REMOTO.
    assert got == sorted([
        ("1", "CASA/EDIFICIO", 1.0, 2.0, 200.0, 0.0),
        ("1", "CONNECT", 1.0, 1.5, 150.0, 0.0),
        ("1", "DECOIPTVADD_CONECT", 2.0, 1.0, 100.0, 0.0),
        ("3", "TRASLADO INTERNO", 1.0, 1.0, 200.0, 50.0),
        ("4", "ACOMETIDA", 1.0, 3.0, 150.0, 200.0),
        ("4", "DECOADD", 2.0, 1.0, 50.0, 200.0),
        ("5", "IP_D", 2.0, 0.5, None, 0.0),
        ("8", "CASA/EDIFICIO", 1.0, 2.0, 200.0, 0.0),
        ("8", "CASA/EDIFICIO", 1.0, 2.0, 200.0, 0.0),
    ], key=str)
    assert S.settlement_with_wires(spark, golden).columns[-2:] == ["ALAMBRE_EXT", "ALAMBRE_INT"]
