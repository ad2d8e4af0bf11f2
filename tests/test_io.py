"""Sources and sinks: delimited text and workbook round trips, partitioned exports."""

from __future__ import annotations

import datetime
import io
import itertools
import os
import tracemalloc
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import types as T

from fieldpay.schema import CIERRES, REQUIRED_COLUMNS
from fieldpay.sources import workbook
from fieldpay.sources.delimited import read_delimited, write_delimited
from fieldpay.sources.workbook import _rows, read_workbooks
from fieldpay.sources.tables import MissingColumnsError, conform, load_inputs

ODD_TEXT_SCHEMA = T.StructType([
    T.StructField("s", T.StringType()),
    T.StructField("d", T.DoubleType()),
    T.StructField("t", T.TimestampNTZType()),
])

# Made-up values chosen to stress quoting: separators, quotes, line breaks,
# surrounding blanks, accents, an empty string next to a null.
ODD_TEXT_ROWS = [
    (" lead", 0.1 + 0.2, datetime.datetime(2026, 3, 1, 7, 0, 0, 123456)),
    ("", None, None),
    (None, 1e22, datetime.datetime(2026, 3, 1)),
    ('a,b "q"\nsecond line', -0.0, datetime.datetime(2026, 3, 1, 7, 1, 2)),
    ("trail  ", 2.0, None),
    ("ñandú/x ", 3.5, None),
    ("\\back", 1.0, None),
    ('"', 2.5, None),
    ("CASA/EDIFICIO", 0.25, None),
]


def test_delimited_round_trip_is_exact(spark, out_dir):
    df = spark.createDataFrame(ODD_TEXT_ROWS, ODD_TEXT_SCHEMA)
    path = os.path.join(out_dir, "csv")
    write_delimited(df, path)
    back = read_delimited(spark, path, ODD_TEXT_SCHEMA).collect()
    assert sorted(map(repr, (tuple(r) for r in back))) == sorted(map(repr, ODD_TEXT_ROWS))


def _xlsx(rows_xml: str, shared: list[str]) -> bytes:
    """A small workbook using shared strings, built by hand for the test."""
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sst = "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in shared)
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>'
                           f'<sheet name="Datos" sheetId="1" r:id="rId7"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels":
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId7" Type="{rel}/worksheet" Target="worksheets/hoja.xml"/>'
            '</Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{ns}">{sst}</sst>',
        "xl/worksheets/hoja.xml": f'<worksheet xmlns="{ns}"><sheetData>{rows_xml}</sheetData></worksheet>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in parts.items():
            zf.writestr(name, text)
    return buf.getvalue()


def test_workbooks_decode_shared_inline_sparse_and_dates(spark, out_dir):
    shared = [" pet_atis ", "Tipo_de_Orden", "FECHA_DE_CIERRE_FINAL", "ciudad", "ALTA", "NA"]
    rows = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
        '<c r="C1" t="s"><v>2</v></c><c r="E1" t="s"><v>3</v></c></row>'
        # an id stored as text with a leading zero, a date-time serial, a gap in column D
        '<row r="2"><c r="A2" t="inlineStr"><is><t>0012</t></is></c><c r="B2" t="s"><v>4</v></c>'
        '<c r="C2" s="1"><v>46082.5</v></c><c r="E2" t="s"><v>5</v></c></row>'
        # a numeric id, a missing type, an escaped control character in the city
        '<row r="3"><c r="A3"><v>1999990417</v></c><c r="C3"><v>46082.25</v></c>'
        '<c r="E3" t="inlineStr"><is><t>X_x001F_Y</t></is></c></row>'
    )
    folder = os.path.join(out_dir, "books")
    os.makedirs(os.path.join(folder, "nested"))
    for name in ("a.xlsx", "nested/b.xlsx"):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(_xlsx(rows, shared))
    table = conform(read_workbooks(spark, folder, CIERRES), "cierres")
    assert table.columns == ["PET_ATIS", "TIPO_DE_ORDEN", "CIUDAD", "FECHA_DE_CIERRE_FINAL"]
    assert sorted(tuple(r) for r in table.collect()) == sorted([
        ("0012", "ALTA", "NA", datetime.datetime(2026, 3, 1, 12)),
        ("1999990417", None, "X\x1fY", datetime.datetime(2026, 3, 1, 6)),
    ] * 2)


def test_a_long_sheet_is_decoded_without_holding_its_rows():
    rows = "".join(f'<row r="{r}"><c r="A{r}"><v>{r}</v></c></row>' for r in range(1, 30_001))
    found = _rows(pa.py_buffer(_xlsx(rows, [])))
    tracemalloc.start()
    try:
        for _ in range(5_000):
            next(found)
        early = tracemalloc.get_traced_memory()[0]
        assert sum(1 for _ in itertools.islice(found, 24_000)) == 24_000
        assert tracemalloc.get_traced_memory()[0] - early < 200_000
    finally:
        tracemalloc.stop()


def test_a_task_does_not_gather_workbooks_before_it_decodes_them(spark, out_dir, monkeypatch):
    paths = [f"{out_dir}/{k}.xlsx" for k in range(8)]
    for path in paths:
        with open(path, "wb") as file:
            file.write(bytes(4_000_000))

    def rows(content):
        """Made-up decoder: returns a workbook's first byte and raises that of all files."""
        first = memoryview(content)[0]
        for path in paths:
            with open(path, "r+b") as file:
                file.write(bytes([first + 1]))
        return iter([({0: ("s", "PET_ATIS")}, False), ({0: ("s", str(first))}, False)])

    monkeypatch.setattr(workbook, "_rows", rows)
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    try:
        found = [r.PET_ATIS for r in read_workbooks(spark, out_dir, CIERRES).collect()]
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert len(found) == 8 and len(set(found)) > 1  # the last files were read after the first was decoded


def test_inputs_load_from_workbook_folder(spark, data_dir, out_dir):
    # A folder of workbooks named after the input is found and read like Parquet.
    src = os.path.join(data_dir, "sf0.001")
    for name in ("consumo", "homologado", "baremo"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{out_dir}/{name}.parquet")
    os.makedirs(f"{out_dir}/cierres")
    with open(f"{out_dir}/cierres/part.xlsx", "wb") as fh:
        fh.write(_xlsx('<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
                       '<row r="2"><c r="A2" t="s"><v>1</v></c></row>', ["PET_ATIS", "7"]))
    inputs = load_inputs(spark, out_dir, validate=False)
    assert [tuple(r) for r in inputs.cierres.select("PET_ATIS").collect()] == [("7",)]


def test_empty_partitioned_write_is_detected_from_files(spark, out_dir):
    from fieldpay.plans.settlement import lines_schema, write_lines
    from fieldpay.sources.sinks import written_nothing

    empty = write_lines(spark.createDataFrame([], lines_schema()), os.path.join(out_dir, "e"))
    assert written_nothing(empty) and empty.count() == 0


def test_inputs_found_through_spark_on_storage_urls(spark, data_dir, out_dir):
    # A URL is not inspected locally: each layout is tried through Spark.
    from fieldpay.sources.tables import read_input

    url = "file://" + os.path.join(data_dir, "sf0.001")
    assert read_input(spark, url, "baremo").count() > 0
    os.makedirs(f"{out_dir}/cierres")
    with open(f"{out_dir}/cierres/part.xlsx", "wb") as fh:
        fh.write(_xlsx('<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
                       '<row r="2"><c r="A2" t="s"><v>1</v></c></row>', ["PET_ATIS", "7"]))
    got = read_input(spark, "file://" + out_dir, "cierres")
    assert [r.PET_ATIS for r in got.collect()] == ["7"]


def test_plain_parquet_folder_found_through_spark(spark, data_dir, out_dir):
    from fieldpay.sources.tables import read_input

    spark.read.parquet(os.path.join(data_dir, "sf0.001", "baremo.parquet")).write.parquet(
        os.path.join(out_dir, "baremo"))
    assert read_input(spark, "file://" + out_dir, "baremo").count() > 0


def test_text_close_times_parse_iso_or_given_format(spark):
    iso = spark.createDataFrame([("2026-03-01 07:12:41",), ("2026-03-01T07:12:00.5",), (None,)],
                                "FECHA_DE_CIERRE_FINAL string")
    assert [r[0] for r in conform(iso, "cierres").collect()] == [
        datetime.datetime(2026, 3, 1, 7, 12, 41), datetime.datetime(2026, 3, 1, 7, 12, 0, 500000), None]
    dmy = spark.createDataFrame([("01/03/2026 07:12",)], "FECHA_DE_CIERRE_FINAL string")
    assert conform(dmy, "cierres", "dd/MM/yyyy HH:mm").first()[0] == datetime.datetime(2026, 3, 1, 7, 12)


def _sheet(*rows):
    """Sheet rows of made-up text cells."""
    cells = ("".join(f'<c t="inlineStr"><is><t>{v}</t></is></c>' for v in row) for row in rows)
    return "".join(f"<row>{c}</row>" for c in cells)


def _write_book(folder, name, *rows, part="part"):
    os.makedirs(f"{folder}/{name}", exist_ok=True)
    with open(f"{folder}/{name}/{part}.xlsx", "wb") as fh:
        fh.write(_xlsx(_sheet(*rows), []))


def test_a_workbook_without_a_needed_header_stops_the_run(spark, data_dir, out_dir):
    for name in ("consumo", "homologado", "baremo"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{out_dir}/{name}.parquet")
    headers = [c for c in REQUIRED_COLUMNS["cierres"] if c != "CIUDAD"]
    _write_book(out_dir, "cierres", headers, ["1"] * len(headers))
    with pytest.raises(MissingColumnsError, match="cierres.CIUDAD"):
        load_inputs(spark, out_dir)


def test_an_optional_header_missing_in_one_workbook_leaves_the_others_values(spark, out_dir):
    headers = list(REQUIRED_COLUMNS["cierres"])
    values = ["1" if h != "FECHA_DE_CIERRE_FINAL" else "2026-03-15 10:00:00" for h in headers]
    _write_book(out_dir, "cierres", [*headers, "A_SMART_TV_CABLEADO"], [*values, "2"], part="with")
    _write_book(out_dir, "cierres", headers, values, part="without")
    closures = load_inputs(spark, out_dir, names=["cierres"]).cierres
    assert sorted(str(r.A_SMART_TV_CABLEADO) for r in closures.collect()) == ["2", "None"]
    _write_book(out_dir, "cierres", headers[1:], values[1:], part="incomplete")
    with pytest.raises(MissingColumnsError, match=f"cierres.{headers[0]}"):
        load_inputs(spark, out_dir, names=["cierres"])


def test_the_tariff_can_spell_its_headers_with_blanks(spark, out_dir):
    headers = ["Medio de acceso ", "TIPOORDENFINAL", "SUBTIPOORDENFINAL", "CONCEPTO", "PUNTOS", "VALOR CLASE"]
    row = ["FIBRA", "ALTA", "BA", "Visita", "1.5", "NA"]
    _write_book(out_dir, "baremo", headers, row)
    spark.createDataFrame([row], headers).write.option("header", True).csv(f"{out_dir}/text/baremo.csv")
    for folder in (out_dir, f"{out_dir}/text"):
        tariff = load_inputs(spark, folder, names=["baremo"]).baremo
        assert tariff.first().asDict() == {
            "MEDIO_DE_ACCESO": "FIBRA", "TIPOORDENFINAL": "ALTA", "SUBTIPOORDENFINAL": "BA",
            "CONCEPTO": "Visita", "PUNTOS": 1.5, "VALOR_CLASE": None}


def test_unreadable_values_stop_the_run_and_null_tokens_do_not(spark, out_dir):
    _write_book(out_dir, "cierres", ["PET_ATIS", "FECHA_DE_CIERRE_FINAL"], ["1", "15/03/2026 10:00"], ["2", "N/A"])
    def closures(**options):
        return load_inputs(spark, out_dir, validate=False, names=["cierres"], **options).cierres.collect()
    assert {r.FECHA_DE_CIERRE_FINAL for r in closures(timestamp_format="dd/MM/yyyy HH:mm")} == {
        datetime.datetime(2026, 3, 15, 10), None}
    with pytest.raises(Exception, match="cannot read FECHA_DE_CIERRE_FINAL"):
        closures()
    amounts = spark.createDataFrame([("NA",), ("2.5",), (None,)], "CANTIDAD string")
    assert [r[0] for r in conform(amounts, "consumo").collect()] == [None, 2.5, None]
    with pytest.raises(Exception, match="cannot read CANTIDAD as double: two"):
        conform(spark.createDataFrame([("two",)], "CANTIDAD string"), "consumo").collect()


def test_a_settlement_replaces_the_previous_one(spark, data_dir, out_dir):
    from fieldpay.plans.settlement import current_settlement, settlement_run
    from fieldpay.sources.sinks import EmptyResultError, run_dir

    assert run_dir(spark, "x") != run_dir(spark, "x")
    source, target = os.path.join(data_dir, "sf0.001"), os.path.join(out_dir, "lines")
    first = settlement_run(spark, source, output_dir=target)
    before = first.count()
    for name in ("consumo", "homologado", "baremo"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{out_dir}/less/{name}.parquet")
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{out_dir}/none/{name}.parquet")
    closures = spark.read.parquet(f"{source}/cierres.parquet")
    closures.where("XA_ACCESS_TECHNOLOGY = 'FIBRA'").write.parquet(f"{out_dir}/less/cierres.parquet")
    closures.limit(0).write.parquet(f"{out_dir}/none/cierres.parquet")
    second = settlement_run(spark, f"{out_dir}/less", output_dir=target)
    assert current_settlement(spark, target).count() == second.count() < before == first.count()
    with pytest.raises(EmptyResultError):
        settlement_run(spark, f"{out_dir}/none", output_dir=target)
    assert current_settlement(spark, target).count() == second.count()


def test_a_text_export_replaces_the_previous_one(spark, data_dir, out_dir):
    from fieldpay.plans.exports import current_csv_export, settlement_csv_export

    source, target = os.path.join(data_dir, "sf0.001"), os.path.join(out_dir, "export")
    for name in ("consumo", "homologado", "baremo"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{out_dir}/less/{name}.parquet")
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{out_dir}/none/{name}.parquet")
    closures = spark.read.parquet(f"{source}/cierres.parquet")
    closures.where("XA_ACCESS_TECHNOLOGY = 'FIBRA'").write.parquet(f"{out_dir}/less/cierres.parquet")
    closures.limit(0).write.parquet(f"{out_dir}/none/cierres.parquet")
    before = settlement_csv_export(spark, source, target).count()
    second = settlement_csv_export(spark, f"{out_dir}/less", target).count()
    assert 0 < current_csv_export(spark, target).count() == second < before
    assert settlement_csv_export(spark, f"{out_dir}/none", target).count() == 0
    assert current_csv_export(spark, target).count() == second


def test_text_exports_are_split_into_files_of_bounded_length(spark, out_dir):
    path = f"{out_dir}/split"
    write_delimited(spark.range(10, numPartitions=1), path, file_rows=4)
    back = read_delimited(spark, path, T.StructType([T.StructField("id", T.LongType())]))
    assert len(back.inputFiles()) == 3 and sorted(r.id for r in back.collect()) == list(range(10))


def test_performance_table_is_returned_in_order(spark, data_dir):
    from fieldpay.plans.reports import technician_performance

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = technician_performance(spark, os.path.join(data_dir, "sf0.001")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [(-r.Total_Baremos, r.NOMBRE_TECNICO) for r in rows] == sorted(
        (-r.Total_Baremos, r.NOMBRE_TECNICO) for r in rows)
