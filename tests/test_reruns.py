"""Odd pump states, late values and reruns of a date, on small made-up inputs."""

from __future__ import annotations

from datetime import date, timedelta

from tankflow.operators.cycles import filled_series
from tankflow.operators.grid import RunFrame
from tankflow.operators.readings import interpolated_readings
from tankflow.settings import DEFAULT_SETTINGS
from tankflow.sources import sinks
from test_edge_cases import _series


def test_pump_state_beyond_int_is_neither_on_nor_off(spark):
    got = [r.pump for r in filled_series(_series(spark, pumps=[1.0, 3e9, 0.0])).orderBy("pos").collect()]
    assert got == [1, None, 0]


def test_value_after_the_last_grid_instant_keeps_its_tank(spark):
    frame = RunFrame.one_run(DEFAULT_SETTINGS)
    late = DEFAULT_SETTINGS.span_end - timedelta(seconds=29)
    rows = [("A", "level", late, 1, 50.0, "50", 3, False)]
    samples = spark.createDataFrame(
        rows,
        "tank string, signal string, ts timestamp_ntz, seq long, value double, value_text string, quality int, bad_text boolean",
    )
    assert interpolated_readings(samples, frame).count() == frame.last_slot + 1


def test_rerun_without_rows_replaces_only_its_date(spark, scratch):
    first, second = date(2026, 3, 1), date(2026, 3, 2)
    rows = spark.createDataFrame(
        [("A", first, "late", first), ("B", second, "bad", second)], "tank string, day date, reason string, run_date date"
    )
    sinks.write_rejects(rows, scratch, [first, second])
    sinks.write_rejects(rows.where("false"), scratch, [first])
    left = spark.read.option("header", "true").csv(f"{scratch}/run_date={second}").collect()
    assert [r.tank for r in left] == ["B"]
    gone = spark.read.option("header", "true").csv(f"{scratch}/run_date={first}")
    assert gone.count() == 0 and gone.columns == ["tank", "day", "reason"]
