"""Helpers for tests: build small inputs, compare results as row multisets."""

from __future__ import annotations

import datetime
import io
import math
import zipfile
from xml.sax.saxutils import escape

import duckdb
import pandas as pd

from fieldpay.schema import INPUT_SCHEMAS

TABLES = ("cierres", "consumo", "homologado", "baremo")


def write_inputs(spark, folder: str, rows: dict[str, list[tuple]]) -> str:
    """Write small input tables (given as tuples in schema order) as Parquet."""
    for name, data in rows.items():
        df = spark.createDataFrame(data, INPUT_SCHEMAS[name])
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def duckdb_rows(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def normalised_rows(df: pd.DataFrame, ordered: bool = False) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df.astype(object).itertuples(index=False, name=None)]
    if not ordered:
        out.sort(key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))
    return out


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False):
    assert list(got.columns) == list(expected.columns)
    g, e = normalised_rows(got, ordered), normalised_rows(expected, ordered)
    assert len(g) == len(e), f"{len(g)} rows vs {len(e)}"
    for a, b in zip(g, e):
        assert a == b, f"{a} != {b}"


def workbook(rows: list[list]) -> bytes:
    """A small .xlsx file whose first sheet holds the rows; None is an empty cell."""
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    package = "http://schemas.openxmlformats.org/package/2006/relationships"
    sheet = ""
    for r, row in enumerate(rows, 1):
        cells = [f'<c r="{chr(65 + c)}{r}"><v>{v!r}</v></c>' if isinstance(v, float) else
                 f'<c r="{chr(65 + c)}{r}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>'
                 for c, v in enumerate(row) if v is not None]
        sheet += f'<row r="{r}">{"".join(cells)}</row>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>'
                                         '<sheet name="Hoja1" sheetId="1" r:id="rId1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{package}"><Relationship Id="rId1" '
                                                    f'Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        book.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{ns}"><sheetData>{sheet}</sheetData></worksheet>')
    return buffer.getvalue()
