"""Reading a folder of ``.xlsx`` workbook exports as one table.

Spark lists the files (``binaryFile``) and each task decodes its own
workbooks with the standard library (a workbook is a zip of XML parts), so
decoding runs in parallel across files. Only the first sheet is read; its
first row holds the headers, which are stripped and upper-cased and matched
to an explicit schema. Every cell becomes text, which is then read by the
column's type as in delimited inputs; date-time cells become ISO date-times.
"""

from __future__ import annotations

import datetime
import posixpath
import re
import sys
import zipfile
from collections.abc import Collection, Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fieldpay.schema import HEADER_ALIASES

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_M = "{%s}" % _NS["m"]

# Spreadsheet day 0 of the 1900 date system (serials count days from it) and
# of the 1904 system.
_EPOCH_1900 = datetime.datetime(1899, 12, 30)
_EPOCH_1904 = datetime.datetime(1904, 1, 1)


def _column_index(ref: str) -> int:
    """Zero-based column of a cell reference such as 'AB12'."""
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


# Characters XML cannot hold are stored as _xHHHH_ (and a literal '_x' that
# would read as such an escape is stored as _x005F_x).
_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _text_of(elem) -> str:
    """All text runs of a shared or inline string, escapes decoded."""
    text = "".join(t.text or "" for t in elem.iter(_M + "t"))
    return _ESCAPE.sub(lambda m: chr(int(m.group(1), 16)), text) if "_x" in text else text


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = workbook.find("m:sheets/m:sheet", _NS)
    rel_id = sheet.get("{%s}id" % _NS["r"])
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", _NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def _date1904(zf: zipfile.ZipFile) -> bool:
    workbook = ET.fromstring(zf.read("xl/workbook.xml"))
    pr = workbook.find("m:workbookPr", _NS)
    return pr is not None and pr.get("date1904") in ("1", "true")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.findall("m:si", _NS)]


def _serial_to_datetime(value: float, date1904: bool) -> datetime.datetime:
    epoch = _EPOCH_1904 if date1904 else _EPOCH_1900
    micros = round(value * 86_400_000_000)
    return epoch + datetime.timedelta(microseconds=micros)


def _number_text(value: str) -> str:
    """A numeric cell read into a text column: whole numbers without '.0'."""
    f = float(value)
    return str(int(f)) if f.is_integer() and abs(f) < 2**63 else repr(f)


def _as_text(raw: str, kind: str, dtype: T.DataType, date1904: bool) -> str:
    """One decoded cell (kind 's' text, 'n' number, 'b' bool) as text for a column's type."""
    if kind == "b":
        return "TRUE" if raw == "1" else "FALSE"
    if kind == "n" and isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return _serial_to_datetime(float(raw), date1904).isoformat(sep=" ")
    if kind == "n" and not isinstance(dtype, T.DoubleType):
        return _number_text(raw)
    return raw


def _cells(row, shared: list[str]) -> dict[int, tuple[str, str]]:
    """The filled cells of a sheet's row, by column: (kind, value)."""
    cells: dict[int, tuple[str, str]] = {}
    for pos, c in enumerate(row.findall(_M + "c")):
        ref = c.get("r")
        col = _column_index(ref) if ref else pos
        t = c.get("t", "n")
        if t == "inlineStr":
            inline = c.find(_M + "is")
            cells[col] = ("s", _text_of(inline) if inline is not None else "")
            continue
        v = c.find(_M + "v")
        if v is None or v.text is None:
            continue
        if t == "s":
            cells[col] = ("s", shared[int(v.text)])
        else:
            cells[col] = ({"str": "s", "e": "s", "b": "b"}.get(t, "n"), v.text)
    return cells


def _rows(content: bytes | bytearray | pa.Buffer) -> Iterator[tuple[dict[int, tuple[str, str]], bool]]:
    """The rows of a workbook's first sheet, and whether its dates count from 1904."""
    with zipfile.ZipFile(pa.BufferReader(content)) as zf:
        shared, date1904 = _shared_strings(zf), _date1904(zf)
        rows = None
        for event, elem in ET.iterparse(zf.open(_first_sheet_path(zf)), events=("start", "end")):
            if event == "start":
                rows = elem if elem.tag == _M + "sheetData" else rows
            elif elem.tag == _M + "row":
                yield _cells(elem, shared), date1904
                rows.clear()  # also drops the sheet's hold on the row


def _headers(cells: dict[int, tuple[str, str]]) -> dict[int, str]:
    return {col: value.strip().upper() for col, (_, value) in cells.items()}


def _decode(content: bytearray, types: dict[str, T.DataType], known: dict[str, str]) -> Iterator[tuple]:
    """Data rows of one workbook as text; ``known`` maps headers to columns."""
    header: dict[int, str] | None = None
    for cells, date1904 in _rows(content):
        if header is None:
            header = {col: known[name] for col, name in _headers(cells).items() if name in known}
            continue
        record = dict.fromkeys(types)
        for col, (kind, value) in cells.items():
            if col in header:
                record[header[col]] = _as_text(value, kind, types[header[col]], date1904)
        yield tuple(record.values())


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType,
                   required: Collection[str] = ()) -> DataFrame:
    """All data rows of the first sheet of every ``.xlsx`` file under ``path``, as text.

    Returns the columns of ``schema`` whose header any file has, with nulls for the files that
    lack it. A ``required`` column is returned only if every file has its header, so that a
    missing one is a missing column, as in any other input. Headers the schema does not know
    are ignored.
    """
    # As an RDD: Arrow would gather some 60 MB of workbooks for a task before it gets the first one.
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(path).select("content").rdd.map(lambda file: file.content))
    known = {f.name: f.name for f in schema.fields}
    known |= {alias: name for alias, name in HEADER_ALIASES.items() if name in known}

    def headers(content: bytearray) -> list[str]:
        first = next(_rows(content), ({}, False))[0]
        return [*{known[h] for h in _headers(first).values() if h in known}, ""]  # the empty name counts the files

    # Ship the decoder with the task, so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    counts = files.flatMap(headers).countByValue()
    types = {f.name: f.dataType for f in schema.fields
             if counts.get(f.name, 0) >= (counts.get("", 1) if f.name in required else 1)}
    known_here = {header: name for header, name in known.items() if name in types}
    return spark.createDataFrame(files.flatMap(lambda content: _decode(content, types, known_here)),
                                 T.StructType([T.StructField(name, T.StringType()) for name in types]), verifySchema=False)
