"""Plan shape: lookups are broadcast only when measured small, no Python in the
settlement, no Cartesian product, filters and columns reach the scans."""

from __future__ import annotations

import os

from fieldpay.operators import prepare as prep
from fieldpay.operators.settle import settle
from fieldpay.plans.settlement import inputs, settlement_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_settlement_plan_has_no_python_and_no_cartesian(spark, data_dir):
    plan = _plan(settlement_lines(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "BroadcastHashJoin" in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(settlement_lines(spark, os.path.join(data_dir, "sf0.001")))
    consumo_scan = [line for line in plan.splitlines()
                    if "FileScan parquet" in line and "consumo" in line][0]
    assert "MODELO" not in consumo_scan and "SERIAL" not in consumo_scan


def test_lookups_are_not_broadcast_above_the_bound(spark, data_dir):
    # A cached settlement of the same inputs would be substituted into the plan.
    spark.catalog.clearCache()
    spark.conf.set("spark.fieldpay.maxBroadcastRows", "10")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = prep.prepare(inputs(spark, os.path.join(data_dir, "sf0.001")))
        assert not p.small_tariff
        plan = _plan(settle(p))
        assert "BroadcastHashJoin" not in plan
        assert settle(p).count() > 0
    finally:
        spark.conf.unset("spark.fieldpay.maxBroadcastRows")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_flags_and_tariff_are_read_once(spark, data_dir):
    spark.catalog.clearCache()
    lines = settlement_lines(spark, os.path.join(data_dir, "sf0.001"))
    shown = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", "10000")
    try:
        plan = lines._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.debug.maxToStringFields", shown)
    assert plan.count("Relation [MEDIO_DE_ACCESO#") == 1
    assert plan.count("Join Inner") == 3 and "LeftOuter" not in plan  # the mapping, the totals, the tariff
    # Each flag and result is computed in one place; all that read it do so by name.
    for name in ("_FLAG_0", "_FLAG_11", "_RESULT_0", "_RESULT_8"):
        assert plan.count(f"AS {name}#") == 1
