"""Expired history is folded into the summary once, whatever stops in between. All rows are made up."""

import datetime as dt

import pytest

from storewatch import schemas
from storewatch.plans.retention import history_retention_job
from storewatch.streaming.tables import MonitoringTables
from tests import cases

T = dt.datetime


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("retention-cases"))
    cases.write_folder(spark, path)
    day = [("S1", 8, 10), ("S1", 8, 10), ("s1 ", 9, None), ("S1", 12, 40), ("S2", 12, 5)]
    rows = [(store, "G", "mtran ", None, None, lag, T(2026, 1, 5, hour), "R1") for store, hour, lag in day]
    rows += [("S1", "G", "MTRAN", None, None, 7, T(2026, 1, 9), "R1"), ("S9", "G", "MTRAN", None, None, 7, None, "R1")]
    spark.createDataFrame(rows, schemas.LAG_HISTORY).write.mode("overwrite").parquet(f"{path}/lag_history.parquet")
    return path


def rows(df):
    return sorted(map(tuple, df.collect()))


DAY = dt.date(2026, 1, 5)
WHOLE = [("R1", "MTRAN", "S1", DAY, 2, 3, 40, 20.0), ("R1", "MTRAN", "S2", DAY, 1, 1, 5, 5.0),
         ("R1", "MTRAN", "s1", DAY, 1, 1, None, None)]


def test_rising_horizons_give_the_summary_of_the_last(spark, folder, tmp_path):
    once = history_retention_job(spark, folder, str(tmp_path / "once"), as_of="2026-02-08 00:00:00")
    assert rows(once) == WHOLE
    state = str(tmp_path / "parts")
    noon = history_retention_job(spark, folder, state, as_of="2026-02-04 12:00:00")
    assert [r[4:6] for r in rows(noon)] == [(1, 2), (1, 1)]
    for _ in range(2):
        assert rows(history_retention_job(spark, folder, state, as_of="2026-02-08 00:00:00")) == WHOLE
    left = MonitoringTables(spark, state + "/tables", {}).lag_history()
    assert sorted(r["store_code"] for r in left.collect()) == ["S1", "S9"]


@pytest.mark.parametrize("step", ["expire", "overwrite"])
def test_a_stopped_run_neither_loses_nor_repeats_rows(spark, folder, tmp_path, monkeypatch, step):
    state = str(tmp_path)

    def stop(*_):
        raise RuntimeError("made-up stop")

    if step == "expire":
        monkeypatch.setattr(MonitoringTables, "expire", stop)
    else:
        monkeypatch.setattr("storewatch.plans.retention.overwrite_partitions", stop)
    with pytest.raises(RuntimeError, match="made-up stop"):
        history_retention_job(spark, folder, state, as_of="2026-02-04 12:00:00")
    monkeypatch.undo()
    assert rows(history_retention_job(spark, folder, state, as_of="2026-02-08 00:00:00")) == WHOLE
