"""The interactive run: settle once, then build every report from the written lines.

The lines are written once and every report scans that table, so the
settlement is not recomputed per report. Each report is built on its own, so
a failing report is recorded and the others still stand.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldpay.operators import explore as X
from fieldpay.operators import reports as R
from fieldpay.plans.exports import settle_to_table
from fieldpay.sources.sinks import (EmptyResultError, run_dir, read_table, write_table,
                                    written_nothing)

INDEX_SCHEMA = T.StructType([
    T.StructField("REPORTE", T.StringType()),
    T.StructField("FILAS", T.LongType()),
    T.StructField("ERROR", T.StringType()),
])


def reports(lines: DataFrame, technicians: Sequence[str] = (), cities: Sequence[str] = (),
            media: Sequence[str] = (), top_n: int = 10) -> dict[str, Callable[[], DataFrame]]:
    """The page's reports over one settlement, each built on demand."""
    selected = X.filter_lines(lines, technicians, cities, media)
    return {
        "summary_metrics": lambda: R.summary_metrics(lines),
        "points_by_segment": lambda: R.points_by_segment(lines),
        "city_distribution": lambda: R.city_distribution(lines),
        "daily_series": lambda: R.daily_series(lines),
        "segment_comparison": lambda: R.segment_comparison(lines),
        "top_concepts": lambda: R.top_concepts(lines),
        "top_city_segment_matrix": lambda: R.top_city_segment_matrix(lines),
        "top_technicians": lambda: R.top_technicians(lines, top_n),
        "technician_performance": lambda: R.performance_ranking(lines),
        "filter_options": lambda: X.filter_options(lines, technicians, cities),
        "filtered_statistics": lambda: X.filtered_statistics(selected),
        "preview_rows": lambda: X.preview(selected, R.line_sort_keys()),
    }


def settlement_dashboard(spark: SparkSession, input_dir: str, technicians: Sequence[str] = (),
                         cities: Sequence[str] = (), media: Sequence[str] = (),
                         top_n: int = 10) -> DataFrame:
    """Settle, write every report as a table, and return an index of the reports.

    One row per report: its name, its row count read back from the written
    table, or the error that stopped it.
    """
    root = run_dir(spark, "dashboard")
    lines = settle_to_table(spark, input_dir, f"{root}/lines")
    if written_nothing(lines):
        raise EmptyResultError("the settlement produced no lines")
    index = []
    for name, build in reports(lines, technicians, cities, media, top_n).items():
        try:
            table = build()
            path = f"{root}/{name}"
            write_table(table, path)
            count = read_table(spark, path, table.schema).agg(F.count(F.lit(1)).alias("FILAS"))
            index.append(count.select(F.lit(name).alias("REPORTE"), "FILAS",
                                      F.lit(None).cast("string").alias("ERROR")))
        except Exception as err:  # a failing report leaves the others standing
            index.append(spark.createDataFrame([(name, None, f"{type(err).__name__}: {err}")],
                                               INDEX_SCHEMA))
    out = index[0]
    for part in index[1:]:
        out = out.unionByName(part)
    return out
