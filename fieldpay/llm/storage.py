"""Keep an intermediate table in the folder that the cluster shares.

A written table cuts the lineage: executors lost later cost no recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldpay.sources.sinks import read_table, run_dir, write_table


def stored(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write ``df`` into a fresh folder and return the written table."""
    path = run_dir(df.sparkSession, "llm", name)
    write_table(df, path, partition_by)
    return read_table(df.sparkSession, path, df.schema)
