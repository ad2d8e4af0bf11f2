"""Text helpers built from Spark SQL expressions (no Python UDFs)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldpay.schema import HEADER_ALIASES, NULL_TOKENS

# Unicode white space plus the four ASCII separators that Python's str.strip()
# also removes (file, group, record and unit separator).
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_unicode(c: Column) -> Column:
    """Remove surrounding white space of any kind, as order ids need.

    Spark's ``trim`` removes only the ASCII space; ids arrive with tabs,
    non-breaking spaces and other Unicode blanks.
    """
    return F.regexp_replace(c, _EDGE_SPACE, "")


def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted(name: str) -> str:
    """A column name quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def clean_nulls(df: DataFrame, tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Turn null tokens in every text column, and NaN in every double, into nulls.

    One projection, stated as SQL so the token list crosses to the JVM once;
    column order, names and types are unchanged.
    """
    in_list = ", ".join(sql_string(t) for t in tokens)
    exprs = []
    for field in df.schema.fields:
        c = quoted(field.name)
        if isinstance(field.dataType, T.StringType):
            exprs.append(f"CASE WHEN {c} IN ({in_list}) THEN NULL ELSE {c} END AS {c}")
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            exprs.append(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}")
        else:
            exprs.append(c)
    return df.selectExpr(*exprs)


def normalise_headers(df: DataFrame) -> DataFrame:
    """Strip and upper-case every column name; inner blanks are kept, except in the
    tariff's own headers, which become the settlement's names."""
    names = [name.strip().upper() for name in df.columns]
    return df.toDF(*[n if HEADER_ALIASES.get(n, n) in names else HEADER_ALIASES[n] for n in names])


def text_value(name: str, kind: T.DataType, timestamp_format: str | None = None) -> str:
    """SQL for a text column's value as a number or close time; null where it can't be read.

    Close times are ISO date-times or follow the given Spark pattern.
    """
    c = quoted(name)
    target = kind.simpleString()
    value = f"try_cast({c} AS {target})"
    if isinstance(kind, T.TimestampNTZType) and timestamp_format:
        pattern = sql_string(timestamp_format)
        value = (f"CASE WHEN {c} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}' THEN {value} "
                 f"WHEN try_to_timestamp({c}, {pattern}) IS NOT NULL THEN to_timestamp_ntz({c}, {pattern}) END")
    elif isinstance(kind, T.LongType):  # spreadsheets write whole numbers as 12.0, too
        number = f"try_cast({c} AS DECIMAL(38, 6))"
        value = f"coalesce({value}, CASE WHEN {number} % 1 = 0 THEN try_cast({number} AS {target}) END)"
    return value


def unreadable(name: str, kind: T.DataType, timestamp_format: str | None = None) -> str:
    """SQL telling whether a text column holds neither a null token nor a readable value."""
    c = quoted(name)
    tokens = ", ".join(sql_string(t) for t in NULL_TOKENS)
    return f"({c} IS NOT NULL AND {c} NOT IN ({tokens}) AND ({text_value(name, kind, timestamp_format)}) IS NULL)"


def read_text_as(name: str, kind: T.DataType, timestamp_format: str | None = None) -> str:
    """SQL that reads a text column as a number or close time.

    Null tokens become null. Any other text that cannot be read stops the run, naming column
    and value: an order whose close time silently turned into null would earn nothing.
    """
    c = quoted(name)
    tokens = ", ".join(sql_string(t) for t in NULL_TOKENS)
    target = kind.simpleString()
    problem = f"concat({sql_string(f'cannot read {name} as {target}: ')}, {c})"
    return (f"CASE WHEN {c} IS NULL OR {c} IN ({tokens}) THEN NULL ELSE coalesce("
            f"{text_value(name, kind, timestamp_format)}, CAST(raise_error({problem}) AS {target})) END AS {c}")
