"""Streaming jobs end equal to the batch results over everything received."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fieldpay.operators import reports as R
from fieldpay.plans.settlement import inputs, settlement_lines
from fieldpay.schema import CIERRES, CONSUMO
from fieldpay.streaming.aggregates import STATE_PARTITIONS, run_daily_points, run_technician_totals
from fieldpay.streaming.changelog import append_version, current, take_snapshot
from fieldpay.streaming.settlement import run_streaming_settlement
from tests.support import assert_same_rows, write_inputs
from tests.test_golden import BAREMO, CIERRES as GOLDEN_CIERRES, CONSUMO as GOLDEN_CONSUMO, HOMOLOGADO


def _append(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_streaming_settlement_revises_orders_and_matches_batch(spark, out_dir):
    golden = write_inputs(spark, os.path.join(out_dir, "golden"),
                          {"cierres": GOLDEN_CIERRES, "consumo": GOLDEN_CONSUMO,
                           "homologado": HOMOLOGADO, "baremo": BAREMO})
    lookups = inputs(spark, golden)
    c_dir, m_dir = os.path.join(out_dir, "c"), os.path.join(out_dir, "m")
    state = os.path.join(out_dir, "state")
    # Batch 1: everything but order 6's repeat and order 1's movements.
    first_c = [r for i, r in enumerate(GOLDEN_CIERRES) if i != 6]
    first_m = [r for r in GOLDEN_CONSUMO if r[0] != "1"]
    _append(spark, first_c, CIERRES, c_dir)
    _append(spark, first_m, CONSUMO, m_dir)
    after_first = run_streaming_settlement(spark, c_dir, m_dir, lookups.homologado,
                                           lookups.baremo, state)
    paid = {r.PET_ATIS for r in after_first.collect()}
    assert "6" in paid and "1" not in paid
    # Batch 2: the repeat closure (order 6 must now earn nothing) and order 1's
    # movements arriving after its closure.
    _append(spark, [GOLDEN_CIERRES[6]], CIERRES, c_dir)
    _append(spark, [r for r in GOLDEN_CONSUMO if r[0] == "1"], CONSUMO, m_dir)
    final = run_streaming_settlement(spark, c_dir, m_dir, lookups.homologado,
                                     lookups.baremo, state).toPandas()
    assert_same_rows(final, settlement_lines(spark, golden).toPandas())


def test_streaming_report_tables_match_batch_reports(spark, data_dir, out_dir):
    folder = os.path.join(data_dir, "sf0.001")
    lines = settlement_lines(spark, folder)
    lines_dir = os.path.join(out_dir, "lines")
    # Late days arrive last: later days first, then the earlier ones, in pieces.
    cut = lines.agg(F.percentile_approx(F.unix_micros(F.col("FECHA_DE_CIERRE_FINAL")
                                                      .cast("timestamp")), 0.5)).first()[0]
    late = F.unix_micros(F.col("FECHA_DE_CIERRE_FINAL").cast("timestamp")) <= cut
    for part in (lines.filter(~late), lines.filter(late)):
        for k in range(2):
            part.filter(F.pmod(F.xxhash64("PET_ATIS"), F.lit(2)) == k).coalesce(1) \
                .write.mode("append").parquet(lines_dir)
    daily = run_daily_points(spark, lines_dir, os.path.join(out_dir, "daily")).toPandas()
    assert_same_rows(daily, R.daily_series(lines).toPandas())
    techs = run_technician_totals(spark, lines_dir, os.path.join(out_dir, "techs")).toPandas()
    assert_same_rows(techs, R.technician_totals(lines).toPandas())
    # A restart with nothing new keeps the table as it is.
    again = run_daily_points(spark, lines_dir, os.path.join(out_dir, "daily")).toPandas()
    assert_same_rows(again, daily)


def test_snapshots_bound_what_readers_of_a_changelog_read(spark, out_dir):
    schema = "k string, v long, _REMOVED boolean"
    path = os.path.join(out_dir, "log")
    fields = spark.createDataFrame([], schema).schema
    expected = {}

    def batch(version):
        key = f"k{version % 5}"
        gone = version % 7 == 6
        expected.pop(key, None)
        if not gone:
            expected[key] = version
        append_version(spark.createDataFrame([(key, version, gone)], schema).coalesce(1), path, version)
        take_snapshot(spark, path, ["k"], fields, version, every=4)

    for version in range(10):
        batch(version)
        assert {r.k: r.v for r in current(spark, path, ["k"], fields).collect()} == expected
    batch(9)
    batch(10)
    batch(11)
    batch(11)  # a batch that ends with a snapshot runs again
    assert {r.k: r.v for r in current(spark, path, ["k"], fields).collect()} == expected
    # Without its first batches, the log still gives the whole table: readers no longer use them.
    tail = os.path.join(out_dir, "tail")
    append_version(spark.createDataFrame([("k9", 12, False)], schema), tail, 12)
    spark.read.parquet(f"{path}-snapshots").where("_VERSION = 11").write.partitionBy("_VERSION").parquet(
        f"{tail}-snapshots")
    assert {r.k: r.v for r in current(spark, tail, ["k"], fields).collect()} == expected | {"k9": 12}


def test_a_micro_batch_takes_several_files(spark, out_dir):
    lines_dir, state = os.path.join(out_dir, "lines"), os.path.join(out_dir, "state")
    spark.range(0, 12, 1, 4).selectExpr("concat('T', id % 3) AS NOMBRE_TECNICO", "double(id) AS BAREMOS",
                                        "1D AS FACTURA").write.parquet(lines_dir)
    totals = run_technician_totals(spark, lines_dir, state, files_per_batch=2)
    assert {tuple(r) for r in totals.collect()} == {("T0", 18.0, 4.0), ("T1", 22.0, 4.0), ("T2", 26.0, 4.0)}
    assert spark.read.parquet(f"{state}/table").select("_VERSION").distinct().count() == 2


def test_few_keys_are_kept_in_few_state_partitions(spark, out_dir):
    lines = spark.createDataFrame([("a", 1.0, 2.0), ("b", 3.0, None), ("a", 4.0, 5.0)],
                                  "NOMBRE_TECNICO string, BAREMOS double, FACTURA double")
    lines.write.parquet(f"{out_dir}/lines")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 20)
    try:
        found = run_technician_totals(spark, f"{out_dir}/lines", f"{out_dir}/state")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "20"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, found.collect())) == [("a", 5.0, 7.0), ("b", 3.0, 0.0)]
    parts = [p for p in os.listdir(f"{out_dir}/state/_checkpoint/state/0") if p.isdigit()]
    assert len(parts) == STATE_PARTITIONS
