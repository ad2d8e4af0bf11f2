"""Header-carrying delimited text that reads back to exactly the rows written.

Writing keeps blanks around values, quotes fields holding the separator,
quotes or line breaks (doubling inner quotes), writes a null as an empty
field and an empty string as a quoted empty field, and keeps timestamps to
the microsecond. Reading uses the same options with the table's explicit
schema, so nulls, empty strings, doubles and timestamps come back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_COMMON = {
    "header": True,
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# On reading, an unquoted empty field is reported as this marker and so turns
# into null, while a quoted empty field stays an empty string. The writer never
# emits the marker: nulls are written as empty fields.
_NULL_MARKER = "\u0000"

#: Rows per file. Values may hold line breaks, so a file is read by one task.
FILE_ROWS = 500_000


def write_delimited(df: DataFrame, path: str, file_rows: int = FILE_ROWS) -> None:
    """Write ``df`` as a new text dataset at ``path``, in files of at most
    ``file_rows`` rows; an existing path is an error."""
    writer = df.write.mode("errorifexists").option("maxRecordsPerFile", file_rows)
    for key, value in _COMMON.items():
        writer = writer.option(key, value)
    writer.option("emptyValue", '""').csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a dataset written by :func:`write_delimited` with its explicit schema."""
    reader = spark.read.schema(schema).option("multiLine", True).option("nullValue", _NULL_MARKER)
    for key, value in _COMMON.items():
        reader = reader.option(key, value)
    return reader.csv(path)
