"""The restartable settlement survives a stop at any recorded step."""

from __future__ import annotations

import dataclasses
import os

import pytest

from fieldpay.plans.restart import input_fingerprint, resumable_settlement
from fieldpay.plans.settlement import settlement_lines
from tests.support import assert_same_rows, write_inputs
from tests.test_golden import BAREMO, CIERRES, CONSUMO, HOMOLOGADO


class Stop(Exception):
    """Stands for the job being killed."""


def _stop_after(n):
    seen = []

    def hook(step):
        seen.append(step)
        if len(seen) == n:
            raise Stop(step)
    return hook


@pytest.mark.parametrize("stops", [[1], [2, 1], [3, 1, 1]])
def test_stopped_runs_resume_to_exactly_one_full_run(spark, data_dir, out_dir, stops):
    folder = os.path.join(data_dir, "sf0.001")
    work = os.path.join(out_dir, "work")
    for n in stops:
        with pytest.raises(Stop):
            resumable_settlement(spark, folder, work, buckets=8, groups=4, on_step=_stop_after(n))
    final = resumable_settlement(spark, folder, work, buckets=8, groups=4).toPandas()
    expected = settlement_lines(spark, folder).toPandas()
    assert_same_rows(final, expected)


def test_only_the_inputs_decide_whether_a_run_resumes(spark, tmp_path):
    for name in ("cierres.csv", "consumo.csv", "homologado.csv", "baremo.csv"):
        (tmp_path / name).write_text("A\n1\n")
    before = input_fingerprint(spark, str(tmp_path))
    (tmp_path / "notes.txt").write_text("unrelated")
    assert input_fingerprint(spark, str(tmp_path)) == before
    (tmp_path / "baremo.csv").write_text("A\n1\n2\n")
    assert input_fingerprint(spark, str(tmp_path)) != before


def test_a_stop_after_the_totals_needs_no_movements_again(spark, data_dir, out_dir, monkeypatch):
    import fieldpay.plans.restart as restart

    folder, work = os.path.join(data_dir, "sf0.001"), os.path.join(out_dir, "work")
    with pytest.raises(Stop):
        resumable_settlement(spark, folder, work, on_step=_stop_after(1))
    read = restart.inputs

    def without_movements(spark, input_dir):
        found = read(spark, input_dir)
        return dataclasses.replace(found, consumo=found.consumo.limit(0))

    monkeypatch.setattr(restart, "inputs", without_movements)
    final = resumable_settlement(spark, folder, work).toPandas()
    assert_same_rows(final, settlement_lines(spark, folder).toPandas())


def test_group_written_but_not_recorded_is_replaced(spark, data_dir, out_dir, monkeypatch):
    import fieldpay.plans.restart as restart

    folder = os.path.join(data_dir, "sf0.001")
    work = os.path.join(out_dir, "work")
    original = restart.Progress.mark

    def dies_before_recording(self, step, output):
        if step == "lines-1":
            raise Stop(step)
        original(self, step, output)

    # The first attempt writes group 1's lines, then dies before recording the step.
    monkeypatch.setattr(restart.Progress, "mark", dies_before_recording)
    with pytest.raises(Stop):
        resumable_settlement(spark, folder, work, buckets=8, groups=4)
    monkeypatch.setattr(restart.Progress, "mark", original)
    # The rerun redoes group 1 into a new folder; the unrecorded one is never read.
    final = resumable_settlement(spark, folder, work, buckets=8, groups=4).toPandas()
    assert_same_rows(final, settlement_lines(spark, folder).toPandas())


def test_the_tasks_that_join_orders_write_their_buckets(spark, data_dir, out_dir):
    work = os.path.join(out_dir, "work")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")  # else few tasks are left for a small input
    session.conf.set("spark.sql.shuffle.partitions", "16")
    with pytest.raises(Stop):
        resumable_settlement(session, os.path.join(data_dir, "sf0.001"), work, buckets=8,
                             on_step=_stop_after(2))
    files = [os.path.basename(folder) for folder, _, names in os.walk(os.path.join(work, "prepared"))
             for name in names if name.endswith(".parquet")]
    # Sixteen tasks share the eight buckets: no bucket waits for one task, and no task writes them all.
    assert {files.count(f"BUCKET={b}") for b in range(8)} == {2}


def test_odd_ids_and_repeats_settle_as_in_one_run(spark, out_dir):
    # Made-up rows: ids that are null, blank or padded, and repeated closures and movements.
    cierres = CIERRES + [(order,) + CIERRES[0][1:] for order in (None, " ", "11 ", "\t12")] + CIERRES[3:5]
    consumo = CONSUMO + [(order,) + CONSUMO[0][1:] for order in (None, " ", "11", "12", " 12")] + CONSUMO[:2]
    folder = write_inputs(spark, os.path.join(out_dir, "odd"),
                          {"cierres": cierres, "consumo": consumo, "homologado": HOMOLOGADO,
                           "baremo": BAREMO})
    final = resumable_settlement(spark, folder, os.path.join(out_dir, "work")).toPandas()
    assert "11" in set(final.PET_ATIS)
    assert_same_rows(final, settlement_lines(spark, folder).toPandas())
