"""Jobs against their SQL statements on small random inputs full of odd values.

All values are made up for the test: ids padded with blanks of several kinds,
spreadsheet null tokens, repeated rows, case and blank variants of codes,
null and negative quantities, items mapped twice, tariff rows repeated.
"""

from __future__ import annotations

import datetime
import os
import random

import pytest

from fieldpay.plans import audit, reports, settlement
from tests.support import assert_same_rows, duckdb_rows, write_inputs

ITEMS = [("modem", "EQ"), ("deco hd", "EQ"), ("iptv", "EQ"), ("utp", None), ("wire", "CABLE"),
         ("antena", "EQ"), ("base", "EQ"), ("screw", "MAT"), ("unknown", "EQ"), ("Modem", "EQ")]
CLASSES = ["MODEM", "DECO_HD", "DECO_IPTV", "CABLE_UTP_W", "ALAMBRE_EXT", "ANTENA", "BASEPORT",
           "NA", "N/A", None]
CONCEPTS = ["CASA/EDIFICIO", "SMARTTV_CONECT", "BASEPORTADD WIRELESS", "BASEPORTADD CONNECT",
            "CONNECT", "WIRELESS", "DECOADD", "DECOIPTVADD_INAL", "DECOIPTVADD_CONECT",
            "CONFIG_MODEM", "FIRSTDECODTH_FO_VERTICAL", "TRASLADO INTERNO", "REPOSICION MODEM BA",
            "REPONER CTROL REMOTO", "REUBICAR DECO IPTV CONNECT", "REPARACION INTERNA",
            "REPONER DECO IPTV WIRELESS", "ACOMETIDA", "CAJA", "NA", "STRIP", "IP_D", "IP_T",
            "STRIP VERTICAL", "TRASLADO INTERNO BA", "TRASLADO INTERNO TV", "DECOADD ", None]
PADS = ["", "", "", " ", " ", "\t", " "]


def _tables(seed: int) -> dict[str, list[tuple]]:
    rnd = random.Random(seed)
    ids = [str(1000 + i) for i in range(40)]

    def pick(xs, odd=(), p=0.15):
        """Mostly a plausible value, sometimes an odd one."""
        return rnd.choice(odd) if odd and rnd.random() < p else rnd.choice(xs)

    def pid():
        return pick([""], PADS, 0.3) + rnd.choice(ids) + pick([""], PADS, 0.2) \
            if rnd.random() > 0.03 else rnd.choice([None, "", "NA"])

    cierres = []
    for _ in range(70):
        row = (pid(), pick(["ALTA", "POSVENTA"], ["AVERIA", "alta", None]),
               pick(["BA", "TV", "TRASLADOBA"], ["TRASLADOVOIBA", None]),
               pick(["FIBRA", "COBRE"], ["HFC", None, "NA"]),
               "ACT" + str(rnd.randint(1, 9)), pick(["NORTE", "SUR", "ESTE"], [None, "N/A", ""], 0.08),
               pick(["D1", "D2"], [None], 0.05), pick(["E1", "E2"]),
               datetime.datetime(2026, 3, rnd.randint(1, 28), rnd.randint(7, 19), rnd.randint(0, 59)),
               pick(["TEC_1", "TEC_2"], ["Tec_1", "TEC_3 "]), pick(["Si", "No"], [None, "SI", "NA"]))
        cierres.append(row)
        if rnd.random() < 0.08:
            cierres.append(row)
    consumo = []
    for _ in range(220):
        desc, kind = rnd.choice(ITEMS)
        qty = pick([1.0, 2.0, 3.0, 0.5, 21.0, 150.0, 10.0], [-1.0, None, float("nan")], 0.1)
        row = (pid(), pick(["ALTA", "POSVENTA"], ["AVERIA", "alta", None]),
               pick(["BA", "TV", "TRASLADOBA"], ["TRASLADOVOIBA", None]),
               pick(["FIBRA", "COBRE"], ["HFC", None]),
               pick(["install", "customer"], ["Install", "INSTALL ", None, "return"]),
               desc, kind, qty) + (None,) * 10
        consumo.append(row)
        if rnd.random() < 0.05:
            consumo.append(row)
    homologado = [(d, k, pick(CLASSES[:7])) for d, k in ITEMS[:8]]
    homologado += [("modem", "EQ", "MODEM"), ("iptv", "EQ", "DECO_HD"), ("screw", "MAT", "NA"),
                   ("base", None, None)]
    baremo = []
    for medium in ("FIBRA", "COBRE"):
        for typ in ("ALTA", "POSVENTA"):
            for sub in ("BA", "TV", "TRASLADOBA"):
                for concept in rnd.sample(CONCEPTS, 14):
                    row = (medium, typ, sub, concept, pick([0.25, 1.0, 2.5], [None], 0.1),
                           pick([100.0, 1500.0], [None], 0.1))
                    baremo.append(row)
                    if rnd.random() < 0.04:
                        baremo.append(row)
    return {"cierres": cierres, "consumo": consumo, "homologado": homologado, "baremo": baremo}


CASES = {
    "settlement_run": (settlement.settlement_lines, settlement.SETTLEMENT_RUN_SQL),
    "prepared_orders": (settlement.prepared_orders, settlement.PREPARED_ORDERS_SQL),
    "segment_rule_results": (settlement.segment_rule_results, settlement.SEGMENT_RULE_RESULTS_SQL),
    "material_totals": (settlement.material_totals, settlement.MATERIAL_TOTALS_SQL),
    "unmapped_items": (audit.unmapped_items, audit.UNMAPPED_ITEMS_SQL),
    "dropped_orders_audit": (audit.dropped_orders_audit, audit.DROPPED_ORDERS_AUDIT_SQL),
    "technician_performance": (reports.technician_performance, reports.TECHNICIAN_PERFORMANCE_SQL),
}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_jobs_match_statements_on_random_inputs(spark, out_dir, seed):
    folder = write_inputs(spark, os.path.join(out_dir, f"seed{seed}"), _tables(seed))
    assert settlement.settlement_lines(spark, folder).count() >= 20
    for name, (job, sql) in CASES.items():
        got = job(spark, folder).toPandas()
        assert_same_rows(got, duckdb_rows(sql, folder)), name
