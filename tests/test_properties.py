"""Properties of a settlement that hold for any input."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fieldpay.operators import prepare as prep
from fieldpay.operators.rules import SEGMENTS
from fieldpay.operators.settle import settle
from fieldpay.plans.exports import export_table
from fieldpay.plans.settlement import inputs, settlement_lines
from fieldpay.sources.tables import conform
from tests.support import assert_same_rows


def test_one_pass_equals_union_of_segments(spark, data_dir):
    p = prep.prepare(inputs(spark, os.path.join(data_dir, "sf0.001")))
    whole = settle(p).toPandas()
    parts = None
    for seg in SEGMENTS:
        one = settle(p, (seg,))
        parts = one if parts is None else parts.unionByName(one)
    assert_same_rows(parts.toPandas(), whole)


def test_results_ignore_row_order_and_file_splits(spark, data_dir, out_dir):
    src = os.path.join(data_dir, "sf0.001")
    for name in ("cierres", "consumo", "homologado", "baremo"):
        (spark.read.parquet(f"{src}/{name}.parquet").orderBy(F.rand(7)).repartition(5)
         .write.parquet(f"{out_dir}/{name}.parquet"))
    assert_same_rows(settlement_lines(spark, out_dir).toPandas(),
                     settlement_lines(spark, src).toPandas())


def test_numeric_ids_read_as_plain_digits(spark):
    df = spark.createDataFrame([(1999990417.0,), (7.0,), (None,)], "PET_ATIS double")
    assert [r.PET_ATIS for r in conform(df, "cierres").collect()] == ["1999990417", "7", None]


def test_export_skips_empty_tables(spark, data_dir, out_dir):
    lines = settlement_lines(spark, os.path.join(data_dir, "sf0.001"))
    assert not export_table(lines.limit(0), os.path.join(out_dir, "empty"))
    assert not os.path.exists(os.path.join(out_dir, "empty"))
    assert export_table(lines.select("PET_ATIS", "BAREMOS"), os.path.join(out_dir, "some"))
