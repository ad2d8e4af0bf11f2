"""Reports without an exact SQL statement, checked by brute force or bounds."""

from __future__ import annotations

import datetime
import os
import random
import struct

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fieldpay.operators import explore as X
from fieldpay.operators import reports as R
from fieldpay.plans.settlement import lines_schema, settlement_lines


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    return settlement_lines(spark, os.path.join(data_dir, "sf0.001")).cache()


def _width(value) -> int:
    if value is None or (isinstance(value, float) and value != value):
        return 3
    if isinstance(value, float):
        return len(repr(value))
    if isinstance(value, datetime.datetime):
        return 26 if value.microsecond else 19
    return len(str(value))


def test_column_width_profile_matches_brute_force(spark, lines):
    rows = lines.collect()
    expected = {}
    for name in lines.columns:
        longest = max([_width(r[name]) for r in rows], default=len(name))
        expected[name] = min(max(longest, len(name)) + 2, 50)
    got = {r.COLUMNA: r.ANCHO for r in R.column_width_profile(lines).collect()}
    assert got == expected


def test_column_width_profile_of_odd_values(spark):
    # Made-up values: wide and tiny doubles, fractional seconds, long text.
    schema = lines_schema()
    base = {f.name: None for f in schema.fields}
    rows = []
    for patch in ({"CANTIDAD": 1e16, "PET_ATIS": "x" * 60},
                  {"CANTIDAD": 12345678.0, "BAREMOS": 1e-05, "FACTURA": -0.0},
                  {"FECHA_DE_CIERRE_FINAL": datetime.datetime(2026, 3, 1, 7, 0, 0, 500)}):
        row = dict(base)
        row.update(patch)
        rows.append(tuple(row[f.name] for f in schema.fields))
    df = spark.createDataFrame(rows, schema)
    got = {r.COLUMNA: r.ANCHO for r in R.column_width_profile(df).collect()}
    assert got["PET_ATIS"] == 50
    assert got["CANTIDAD"] == len("12345678.0") + 2
    assert got["BAREMOS"] == len("BAREMOS") + 2  # '1e-05' is shorter than the name
    assert got["FECHA_DE_CIERRE_FINAL"] == 26 + 2  # fractional seconds print six digits
    assert got["A_SMART_TV_CABLEADO"] == len("A_SMART_TV_CABLEADO") + 2


def test_column_widths_of_doubles_are_those_of_their_shortest_texts(spark):
    # Values made up for the test: powers, halves and random bits of every size.
    rng = random.Random(3)
    values = [x * 10.0**e for e in range(-20, 24) for x in (1.0, 1.5, -2.25, 123.456)]
    values += [struct.unpack("d", struct.pack("Q", rng.getrandbits(63)))[0] for _ in range(800)]
    values += [rng.randrange(10**15, 10**18) * 1.0 for _ in range(800)] + [2.0**e for e in range(-80, 80)]
    columns = [f"c{i}" for i in range(40)]
    rows = [tuple(values[i:i + 40]) for i in range(0, len(values) - 39, 40)]
    table = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns))
    got = {r.COLUMNA: r.ANCHO for r in R.column_width_profile(table).collect()}
    assert got == {c: max(len(repr(row[i])) for row in rows) + 2 for i, c in enumerate(columns)}
    singles = spark.createDataFrame([tuple(values[-960:-800])], ", ".join(f"v{i} double" for i in range(160)))
    widths = [r.ANCHO for r in R.column_width_profile(singles).collect()]
    assert widths == [max(len(repr(v)), len(f"v{i}")) + 2 for i, v in enumerate(values[-960:-800])]


def test_empty_settlement_reports_zeros(spark):
    empty = spark.createDataFrame([], lines_schema())
    row = R.summary_metrics(empty).first().asDict()
    assert row == {"total_ordenes": 0, "total_baremos": 0.0, "total_factura": 0.0,
                   "promedio_baremos": 0.0, "tecnicos_unicos": 0}
    stats = X.filtered_statistics(empty).first().asDict()
    assert stats == {"FILAS": 0, "BAREMOS": 0.0, "FACTURA": 0.0, "TECNICOS": 0}
    assert R.city_segment_matrix(empty).count() == 0
    widths = {r.COLUMNA: r.ANCHO for r in R.column_width_profile(empty).collect()}
    assert widths["PET_ATIS"] == len("PET_ATIS") + 2


def test_approximate_counts_within_five_percent(spark, lines):
    exact = R.summary_metrics(lines).first()
    approx = R.summary_metrics(lines, approx=True).first()
    assert approx.total_ordenes == exact.total_ordenes
    assert approx.total_baremos == exact.total_baremos
    assert abs(approx.tecnicos_unicos - exact.tecnicos_unicos) <= 0.05 * exact.tecnicos_unicos
    perf = {r.NOMBRE_TECNICO: r.Ciudades_Atendidas for r in R.technician_performance(lines).collect()}
    for r in R.approx_technician_cities(lines).collect():
        assert r.CIUDADES >= 1
        assert abs(r.CIUDADES - perf[r.NOMBRE_TECNICO]) <= 0.05 * perf[r.NOMBRE_TECNICO]


def test_top_k_ties_go_to_smaller_key(spark):
    # Made-up technicians with equal points.
    schema = lines_schema()
    names = {f.name: i for i, f in enumerate(schema.fields)}
    rows = []
    for tech, points in (("B", 5.0), ("A", 5.0), ("C", 5.0), ("D", 1.0)):
        row = [None] * len(schema.fields)
        row[names["NOMBRE_TECNICO"]] = tech
        row[names["BAREMOS"]] = points
        row[names["CIUDAD"]] = "X"
        rows.append(tuple(row))
    df = spark.createDataFrame(rows, schema)
    top = [(r.RANKING, r.NOMBRE_TECNICO) for r in R.top_technicians(df, 2).collect()]
    assert top == [(1, "A"), (2, "B")]


def test_city_shares_sum_to_one(spark, lines):
    shares = [r.SHARE for r in R.city_distribution(lines).collect()]
    assert len(shares) <= 15 and abs(sum(shares) - 1.0) < 1e-9


def test_filter_options_cascade(spark, lines):
    techs = sorted(r.NOMBRE_TECNICO for r in lines.select("NOMBRE_TECNICO").distinct().collect())
    chosen = techs[:2]
    options = X.filter_options(lines, chosen).toPandas()
    cities = set(options[options.CAMPO == "CIUDAD"].VALOR)
    expected = {r.CIUDAD for r in lines.filter(F.col("NOMBRE_TECNICO").isin(chosen)).collect()}
    assert cities == expected
    assert set(options[options.CAMPO == "NOMBRE_TECNICO"].VALOR) == set(techs)


def test_segment_totals_add_up(spark, lines):
    total = R.summary_metrics(lines).first().total_baremos
    by_concept = R.concept_totals_by_segment(lines).agg(F.sum("BAREMOS")).first()[0]
    by_segment = R.points_by_segment(lines).agg(F.sum("BAREMOS")).first()[0]
    assert abs(by_concept - total) < 1e-6 and abs(by_segment - total) < 1e-6


def test_round2_is_half_even_on_scaled_double(spark):
    df = spark.createDataFrame(pd.DataFrame({"x": [0.125, 0.545, 1.015, 2.5]}))
    from fieldpay.functions.numeric import round2
    assert [r[0] for r in df.select(round2(F.col("x"))).collect()] == [0.12, 0.55, 1.01, 2.5]


def test_explorer_works_on_base_tables(spark, data_dir):
    from fieldpay.operators import prepare as prep
    from fieldpay.plans.settlement import inputs

    inp = inputs(spark, os.path.join(data_dir, "sf0.001"))
    closures = prep.clean_closures(inp.cierres)
    tech = closures.filter(F.col("NOMBRE_TECNICO").isNotNull()).first().NOMBRE_TECNICO
    picked = X.filter_lines(closures, [tech])
    assert picked.count() == closures.filter(F.col("NOMBRE_TECNICO") == tech).count()
    # Only the explorer columns a table has are filtered on.
    assert X.filter_lines(inp.homologado, [tech], ["X"], ["FIBRA"]).count() == inp.homologado.count()
    fibre = inp.baremo.filter(F.col("MEDIO_DE_ACCESO") == "FIBRA").count()
    assert X.filter_lines(inp.baremo, [tech], ["X"], ["FIBRA"]).count() == fibre
    stats = X.filtered_statistics(inp.homologado).first().asDict()
    assert stats == {"FILAS": inp.homologado.count(), "BAREMOS": 0.0, "FACTURA": 0.0, "TECNICOS": 0}
    widths = {r.COLUMNA: r.ANCHO for r in R.column_width_profile(inp.consumo).collect()}
    assert set(widths) == set(inp.consumo.columns) and all(3 <= w <= 50 for w in widths.values())
