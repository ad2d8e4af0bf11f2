"""Rule vectors: hand-derived results of every segment rule on prepared orders.

Every concept flag is 1 except the one named; unlisted materials are 0. The
orders skip preparation, so flags that preparation could never produce (the
NA concept, wires) are reached too.
"""

from __future__ import annotations

import datetime
import os
import re

import pytest
from pyspark.sql import types as T

from fieldpay.operators.rules import (ALTAS_COBRE, ALTAS_FIBRA, POSVENTAS_COBRE, POSVENTAS_FIBRA,
                                      SEGMENTS, Rule, RuleOrderError, Segment)
from fieldpay.operators.settle import rule_results
from fieldpay.plans.settlement import settlement_lines, settlement_with_smart_tv, settlement_with_wires
from fieldpay.schema import MATERIALS, ORDER_COLUMNS, WIRES

ALL = MATERIALS + WIRES

VECTORS = [
    ("V1", ALTAS_FIBRA, dict(DECO_IPTV=10, MODEM=1, BASEPORT=2, CABLE_UTP_W=209), None,
     [1, 0, 2, 0, 1, 0, 0, 0, 9, 0]),
    ("V2", ALTAS_FIBRA, dict(DECO_HD=2, BASEPORT=1, CABLE_UTP_W=21), None,
     [1, 0, 0, 1, 1, 0, 1, 0, 0, 1]),
    ("V3", ALTAS_FIBRA, dict(DECO_IPTV=3), None, [1, 0, 0, 0, 0, 1, 0, 2, 0, 1]),
    ("V4", ALTAS_FIBRA, dict(MODEM=1, CABLE_UTP_W=5), None, [1, 0, 0, 0, 1, 0, 0, 0, -1, 0]),
    ("V5", POSVENTAS_FIBRA, {}, None, [1, 0, 0, 0, 0, 0, 1, 0, 1, 0, 1, 0]),
    ("V6", POSVENTAS_FIBRA, dict(DECO_HD=1, DECO_IPTV=2, MODEM=1, BASEPORT=1), "CASA/EDIFICIO",
     [0, 1, 0, 2, 0, 1, 0, 1, 0, 0, 1, 1]),
    ("V7", POSVENTAS_FIBRA, dict(DECO_IPTV=1, MODEM=2, BASEPORT=1, CABLE_UTP_W=30), None,
     [1, 0, 1, 0, 1, 0, 0, 0, 0, 0, 1, 1]),
    ("V8", POSVENTAS_FIBRA, dict(CABLE_UTP_W=5), None, [1, 0, 0, 0, 0, 0, 1, 0, 0, 1, 1, 0]),
    ("V9", ALTAS_COBRE, {}, None, [0, 0, -1, 1, 1]),
    ("V10", ALTAS_COBRE, dict(DECO_HD=3, ALAMBRE_EXT=150), None, [1, 1, 2, 1, 0]),
    ("V11", POSVENTAS_COBRE, {}, None, [0, -1, 1, 2, 2, 1, 1, 0, 0, 1]),
    ("V12", POSVENTAS_COBRE, dict(ANTENA=1, DECO_HD=2, MODEM=1, ALAMBRE_EXT=10), None,
     [1, 1, 0, 2, 2, 0, 0, 1, 1, 0]),
]


def _orders(spark, vectors, smart_tv="No"):
    schema = T.StructType(
        [T.StructField(c, T.TimestampNTZType() if c == "FECHA_DE_CIERRE_FINAL" else T.StringType())
         for c in ORDER_COLUMNS]
        + [T.StructField(m, T.DoubleType()) for m in ALL]
        + [T.StructField("N", T.LongType()),
           T.StructField("CONCEPTS", T.MapType(T.StringType(), T.StructType([
               T.StructField("FILAS", T.LongType()), T.StructField("PUNTOS", T.DoubleType()),
               T.StructField("VALOR_CLASE", T.DoubleType())])))])
    rows = []
    for name, seg, materials, zero_flag, _ in vectors:
        concepts = {r.concept: (1, 2.0, 100.0) for r in seg.rules if r.concept != zero_flag}
        order = {"PET_ATIS": name, "TIPO_DE_ORDEN": seg.order_type, "SUBTIPO_DE_ORDEN": "BA",
                 "MEDIO_DE_ACCESO": seg.medium, "CIUDAD": "C", "DEPARTAMENTO": "D",
                 "ACTUACION": "A", "EXTERNAL_ID": "E",
                 "FECHA_DE_CIERRE_FINAL": datetime.datetime(2026, 3, 1, 9),
                 "NOMBRE_TECNICO": "T", "A_SMART_TV_CABLEADO": smart_tv}
        rows.append(tuple(order[c] for c in ORDER_COLUMNS)
                    + tuple(float(materials.get(m, 0)) for m in ALL) + (1, concepts))
    return spark.createDataFrame(rows, schema)


def _results(spark, vectors, smart_tv_col=None, smart_tv="No"):
    from pyspark.sql import functions as F

    df = rule_results(_orders(spark, vectors, smart_tv), SEGMENTS, ALL,
                      F.col(smart_tv_col) if smart_tv_col else None)
    got = {}
    for r in df.collect():
        got.setdefault(r["PET_ATIS"], {})[r["ATRIBUTO"]] = r["CANTIDAD"]
    return got


def test_rule_vectors(spark):
    got = _results(spark, VECTORS)
    for name, seg, _, _, expected in VECTORS:
        results = [got[name][rule.concept] for rule in seg.rules]
        assert results == [float(x) for x in expected], name


def test_smart_tv_pays_only_when_bound_and_exactly_si(spark):
    vectors = [v for v in VECTORS if v[0] in ("V1", "V2", "V4")]
    unbound = _results(spark, vectors, smart_tv="Si")
    bound = _results(spark, vectors, smart_tv_col="A_SMART_TV_CABLEADO", smart_tv="Si")
    upper = _results(spark, vectors, smart_tv_col="A_SMART_TV_CABLEADO", smart_tv="SI")
    for name, *_ in vectors:
        assert unbound[name]["SMARTTV_CONECT"] == 0.0
        assert bound[name]["SMARTTV_CONECT"] == 1.0
        assert upper[name]["SMARTTV_CONECT"] == 0.0
        # No later rule reads the smart-TV result.
        assert {k: v for k, v in bound[name].items() if k != "SMARTTV_CONECT"} == \
            {k: v for k, v in unbound[name].items() if k != "SMARTTV_CONECT"}


def test_ratio_boundary_is_inclusive_for_wireless():
    # 62.7 / 3 is just above 20.9 in doubles, 209 / 10 is exactly 20.9.
    assert 62.7 / 3 > 20.9 and 209 / 10 <= 20.9


def test_reading_a_later_rule_is_rejected():
    with pytest.raises(RuleOrderError):
        Segment("BAD", "FIBRA", "ALTA", (
            Rule("A", lambda r: r.q("B")),
            Rule("B"),
        ))


def test_duplicate_concept_in_segment_is_rejected():
    with pytest.raises(ValueError):
        Segment("BAD", "FIBRA", "ALTA", (Rule("A"), Rule("A")))


def test_rule_counts_per_segment():
    assert [len(s.rules) for s in SEGMENTS] == [10, 12, 5, 10]
    concepts = {r.concept for s in SEGMENTS for r in s.rules}
    assert len(concepts) == 26


def test_the_settlement_is_compiled_for_the_processor(spark, data_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")  # else the code is generated as the query runs
    for wanted in (settlement_lines, settlement_with_wires, settlement_with_smart_tv):
        lines = wanted(session, os.path.join(data_dir, "sf0.001"))
        capsys.readouterr()
        lines.explain("codegen")
        shown = capsys.readouterr().out
        sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", shown)]
        # The JVM interprets methods of over 8,000 bytes for good, which takes several times as long.
        assert sizes and max(sizes) <= 8000, (sizes, shown[:300])
