"""Reading the four settlement inputs to explicit schemas.

Each input may be a Parquet dataset, a CSV dataset with a header, or a folder
of ``.xlsx`` workbook exports. Headers are stripped and upper-cased, columns
are conformed to the input's explicit schema, and spreadsheet null tokens
become real nulls. Nothing is de-duplicated.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldpay.functions.text import normalise_headers, quoted, read_text_as, unreadable
from fieldpay.schema import INPUT_SCHEMAS, REQUIRED_COLUMNS

INPUT_NAMES = ("cierres", "consumo", "homologado", "baremo")


class MissingColumnsError(KeyError):
    """Raised before any work when inputs lack columns the settlement needs."""


class UnreadableValuesError(ValueError):
    """Raised before the settlement's joins when needed numbers or close times can't be read."""


@dataclass(frozen=True)
class Inputs:
    """The four raw settlement inputs, headers normalised, not yet cleaned."""

    cierres: DataFrame | None = None
    consumo: DataFrame | None = None
    homologado: DataFrame | None = None
    baremo: DataFrame | None = None

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in INPUT_NAMES}


# Where an input may sit in its folder, in the order they are tried.
_LAYOUTS = ((".parquet", "parquet"), (".csv", "csv"), (".xlsx", "xlsx"))


def _format_of_files(names: list[str]) -> str:
    """The format of a folder of exports, told by its file names."""
    if any(n.endswith(".xlsx") for n in names):
        return "xlsx"
    if any(n.endswith(".csv") for n in names):
        return "csv"
    return "parquet"


def locate(folder: str, name: str) -> tuple[str, str]:
    """The path and format of an input's dataset in a local folder.

    For folders on cluster storage :func:`read_input` tries the layouts
    through Spark instead; this local answer is a fast path.
    """
    for suffix, fmt in _LAYOUTS[:3]:
        path = posixpath.join(folder, name + suffix)
        if os.path.exists(path):
            return path, fmt
    path = posixpath.join(folder, name)
    if os.path.isdir(path):
        return path, _format_of_files(os.listdir(path))
    return posixpath.join(folder, name + ".parquet"), "parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input from its folder, on any file system Spark can read.

    Local folders are inspected directly. Otherwise each named layout is
    tried (a missing path falls through to the next), and a plain folder's
    format is told from the names in Spark's listing of it.
    """
    if os.path.isdir(folder):
        path, fmt = locate(folder, name)
        return read_raw(spark, path, fmt, name)
    for suffix, fmt in _LAYOUTS:
        try:
            return read_raw(spark, posixpath.join(folder, name + suffix), fmt, name)
        except AnalysisException as problem:
            if problem.getCondition() != "PATH_NOT_FOUND":
                raise
    path = posixpath.join(folder, name)
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return read_raw(spark, path, _format_of_files(listing.inputFiles()), name)


def read_raw(spark: SparkSession, path: str, fmt: str, name: str) -> DataFrame:
    """Read one input as stored, with normalised headers."""
    if fmt == "xlsx":
        from fieldpay.sources.workbook import read_workbooks

        return read_workbooks(spark, path, INPUT_SCHEMAS[name], REQUIRED_COLUMNS[name])
    if fmt == "csv":
        # Text columns stay text; conform() casts to the explicit schema.
        df = (spark.read.option("header", True).option("inferSchema", False)
              .option("nullValue", None).option("emptyValue", "")
              .option("multiLine", True).option("escape", '"').csv(path))
        return normalise_headers(df)
    return normalise_headers(spark.read.parquet(path))


def conform(df: DataFrame, name: str, timestamp_format: str | None = None) -> DataFrame:
    """Select the input's schema columns that exist, cast to their declared types.

    Columns the schema does not know are dropped (column pruning reaches the
    scan); absent optional columns are left for the preparation step to default.
    Numbers and close times held as text are read by :func:`read_text_as`: null
    tokens are nulls, and other text that cannot be read stops the run.
    """
    schema = INPUT_SCHEMAS[name]
    present = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    for f in schema.fields:
        if f.name not in present:
            continue
        c = quoted(f.name)
        source = present[f.name]
        if source == f.dataType:
            exprs.append(c)
        elif isinstance(source, T.StringType):
            exprs.append(read_text_as(f.name, f.dataType, timestamp_format))
        elif isinstance(f.dataType, T.StringType) and isinstance(source, (T.DoubleType, T.FloatType)):
            # Whole numbers read as text without a trailing '.0' (an id stored as a number).
            exprs.append(f"CASE WHEN {c} = floor({c}) AND abs({c}) < 9.2e18 "
                         f"THEN CAST(CAST({c} AS BIGINT) AS STRING) ELSE CAST({c} AS STRING) END AS {c}")
        else:
            exprs.append(f"CAST({c} AS {f.dataType.simpleString()}) AS {c}")
    return df.selectExpr(*exprs)


def missing_columns(frames: dict[str, DataFrame]) -> list[tuple[str, str]]:
    """Every (table, column) the settlement needs that an input lacks."""
    gaps = []
    for name in frames:
        present = set(frames[name].columns)
        gaps += [(name, col) for col in REQUIRED_COLUMNS[name] if col not in present]
    return gaps


def require_columns(frames: dict[str, DataFrame]) -> None:
    """Stop the run, naming every missing column at once."""
    gaps = missing_columns(frames)
    if gaps:
        listing = ", ".join(f"{t}.{c}" for t, c in gaps)
        raise MissingColumnsError(f"inputs lack required columns: {listing}")


def text_conditions(df: DataFrame, name: str, timestamp_format: str | None = None) -> dict[str, str]:
    """For each needed number or close time that an input holds as text, the SQL condition
    that a row's text can't be read."""
    kinds = {f.name: f.dataType for f in INPUT_SCHEMAS[name].fields if not isinstance(f.dataType, T.StringType)}
    found = {f.name: f.dataType for f in df.schema.fields}
    return {c: unreadable(c, kinds[c], timestamp_format) for c in REQUIRED_COLUMNS[name]
            if c in kinds and isinstance(found.get(c), T.StringType)}


def unreadable_values(frames: dict[str, DataFrame], timestamp_format: str | None = None) -> DataFrame | None:
    """Per needed column held as text: TABLA, COLUMNA, VALORES (how many can't be read) and
    EJEMPLO (one of them). One aggregate per input; None if no input holds such a column."""
    parts = []
    for name, df in frames.items():
        conditions = text_conditions(df, name, timestamp_format)
        if conditions:
            counts = [F.struct(F.lit(name).alias("TABLA"), F.lit(c).alias("COLUMNA"),
                               F.count_if(F.expr(bad)).alias("VALORES"),
                               F.min(F.when(F.expr(bad), F.col(c))).alias("EJEMPLO")) for c, bad in conditions.items()]
            parts.append(df.agg(F.array(*counts).alias("_")).select(F.inline("_")))
    return reduce(DataFrame.union, parts) if parts else None


def require_values(frames: dict[str, DataFrame], timestamp_format: str | None = None) -> None:
    """Stop the run if needed text can't be read, naming every affected column at once."""
    counts = unreadable_values(frames, timestamp_format)
    faults = counts.where("VALORES > 0").collect() if counts is not None else []
    if faults:
        listing = "; ".join(f"{r.TABLA}.{r.COLUMNA}: {r.VALORES}, such as {r.EJEMPLO!r}" for r in faults)
        raise UnreadableValuesError(f"numbers or close times that cannot be read: {listing}")


def column_check(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """One row per required (TABLA, COLUMNA) telling whether the input has it."""
    rows = []
    for name in INPUT_NAMES:
        present = set(frames[name].columns)
        rows += [(name, col, col in present) for col in REQUIRED_COLUMNS[name]]
    schema = T.StructType([
        T.StructField("TABLA", T.StringType(), False),
        T.StructField("COLUMNA", T.StringType(), False),
        T.StructField("PRESENTE", T.BooleanType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def load_inputs(spark: SparkSession, folder: str, validate: bool = True,
                timestamp_format: str | None = None, names: Sequence[str] = INPUT_NAMES) -> Inputs:
    """Read the inputs from a folder, headers normalised and columns conformed.

    With ``validate`` the run stops before planning anything if a needed
    column is missing, or if needed numbers or close times are text that can't
    be read. ``timestamp_format`` (default: the session's
    ``spark.fieldpay.timestampFormat``) parses close times stored as text.
    Only the inputs in ``names`` are read.
    """
    timestamp_format = timestamp_format or spark.conf.get("spark.fieldpay.timestampFormat", None)
    raw = {name: read_input(spark, folder, name) for name in names}
    if validate:
        require_columns(raw)
        require_values(raw, timestamp_format)
    return Inputs(**{name: conform(df, name, timestamp_format) for name, df in raw.items()})
