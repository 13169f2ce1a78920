"""Plan shape: no Python in the hot path and no per-row look-ahead frames."""

from __future__ import annotations

import re
from datetime import date

import pytest

from tankflow.operators import series
from tankflow.operators.grid import RunFrame
from tankflow.plans import jobs, runs
from tankflow.settings import DEFAULT_SETTINGS
from tankflow.sources.tables import Tables

PLANS = ["tank_event_report", "raw_mode_event_report", "lab_readings", "interpolated_readings", "daily_calibration"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANS)
def test_no_python_and_no_unbounded_following(spark, small_root, name):
    plan = _plan(getattr(jobs, name)(spark, small_root))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Whole-run frames are evaluated once; a frame from the current row to the
    # end would be re-evaluated per row.
    assert "currentrow$(), unboundedfollowing$()" not in plan


def test_time_filter_reaches_the_scan(spark, small_root):
    plan = _plan(jobs.previous_day_samples(spark, small_root))
    assert "PushedFilters: [IsNotNull(time_stamp), GreaterThanOrEqual(time_stamp," in plan


def test_position_alignment_reads_samples_once(spark, small_root):
    plan = _plan(jobs.position_aligned_readings(spark, small_root))
    assert sum("FileScan parquet" in line and "time_stamp" in line for line in plan.splitlines()) == 1


def test_each_known_point_is_found_once(spark, small_root):
    lines = _plan(jobs.phase_summary(spark, small_root)).splitlines()
    # Seven filled signals and a few other columns, however often the formulas name them.
    assert max(line.count("windowspecdefinition") for line in lines) < 10


def test_held_samples_are_narrow_when_runs_are_dealt_out(spark, small_root):
    lines = jobs.lab_readings(spark, small_root)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    dealt = next(k for k, line in enumerate(lines) if "RepartitionByExpression" in line)
    assert "named_struct(reading" in lines[dealt + 1]


def test_times_of_other_tags_are_not_parsed_for_extra_pumps(spark, small_root):
    tables, frame = Tables.load(spark, small_root), RunFrame.daily_runs(DEFAULT_SETTINGS)
    plan = _plan(runs.pump_samples(tables, frame, runs.report_config(tables)))
    assert not [line for line in plan.splitlines() if "Filter" in line and "RLIKE" in line]


def _run_partitions(df) -> list[int]:
    """Into how many partitions each series of the plan is dealt out."""
    return [int(n) for n in re.findall(r"Exchange hashpartitioning\([^\n]*, (\d+)\), REPARTITION_BY_NUM", _plan(df))]


def test_times_of_other_tags_are_not_parsed_when_few_runs_are_built(spark, small_root):
    some = spark.createDataFrame([("100003E", date(2026, 2, 27))], "tank string, run date")
    tables, frame = Tables.load(spark, small_root), RunFrame.daily_runs(DEFAULT_SETTINGS)
    pumps = runs.pump_samples(tables, frame, runs.report_config(tables))
    filters = re.findall(r"\n[ :+-]*Filter [^\n]*time_stamp[^\n]*", _plan(runs.samples_of_runs(pumps, some)))
    assert filters and not any("make_timestamp" in test for test in filters)
