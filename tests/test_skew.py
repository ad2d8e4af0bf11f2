"""Results do not change when adaptive execution splits a hot order id."""

from __future__ import annotations

import datetime
import os

from fieldpay.plans.settlement import settlement_lines
from tests.support import assert_same_rows, write_inputs


def _hot_inputs(spark, folder):
    # Made-up inputs: one order id closed 3,000 times at different times (a
    # hot key with distinct rows), plus ordinary orders.
    start = datetime.datetime(2026, 3, 1, 7)
    cierres = [("HOT", "ALTA", "BA", "FIBRA", "A", "C1", "D1", "E1",
                start + datetime.timedelta(minutes=i), "TEC_1", "No") for i in range(3000)]
    cierres += [(f"O{i}", "ALTA", "BA", "FIBRA", "A", "C2", "D1", "E1", start, f"TEC_{i % 5}", "Si")
                for i in range(300)]
    def mv(order, desc, qty):
        return (order, "ALTA", "BA", "FIBRA", "install", desc, "EQ", qty) + (None,) * 10
    consumo = [mv("HOT", "modem", 1.0), mv("HOT", "utp", 30.0)]
    consumo += [mv(f"O{i}", "modem" if i % 2 else "iptv", 1.0 + i % 3) for i in range(300)]
    homologado = [("modem", "EQ", "MODEM"), ("utp", "EQ", "CABLE_UTP_W"), ("iptv", "EQ", "DECO_IPTV")]
    baremo = [("FIBRA", "ALTA", "BA", c, 1.0, 100.0)
              for c in ("CASA/EDIFICIO", "CONNECT", "DECOIPTVADD_INAL", "CONFIG_MODEM")]
    return write_inputs(spark, folder, {"cierres": cierres, "consumo": consumo,
                                        "homologado": homologado, "baremo": baremo})


def test_split_hot_order_gives_same_lines(spark, out_dir):
    folder = _hot_inputs(spark, os.path.join(out_dir, "hot"))
    expected = settlement_lines(spark, folder).toPandas()
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = settlement_lines(spark, folder)
        rows = got.toPandas()
        plan = got._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert len(expected) > 3000
    assert_same_rows(rows, expected)
    # The hot order's join partition was split across tasks.
    assert "isFinalPlan=true" in plan and "skew=true" in plan
