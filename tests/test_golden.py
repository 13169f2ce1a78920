"""A hand-worked tank day through the whole transformation.

Tank ``A`` on Sunday 2024-01-07, sampled every 10 minutes, no factor and no
extra pumps.  The expected report rows were worked out by hand from the
formulas (made-up readings for the test).
"""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tankflow.operators.cycles import run_series
from tankflow.operators.phases import event_report, phase_summary
from tankflow.settings import ReportSettings

ROWS = [
    ("00:00", 80, 20, 0.8, 40000, 0, 50),
    ("00:10", 70, 20, 0.8, 35000, 0, 50),
    ("00:20", None, None, 0.8, None, None, None),
    ("00:30", 50, 22, 0.8, 25000, 0, 70),
    ("00:40", 50, 22, 0.8, 25000, 1, 0),
    ("00:50", 60, 23, 0.8, 30000, 1, 0),
    ("01:00", 70, 24, 0.8, 35000, 1, 0),
    ("01:10", 90, 25, 0.8, 45000, 1, 0),
    ("01:20", 90, 25, 0.8, 45000, 0, 40),
    ("01:30", 85, 25, 0.8, 42500, 0, 40),
    ("01:40", 80, 25, 0.8, 40000, 0, 40),
]
SCHEMA = (
    "tank string, run date, pos long, ts timestamp_ntz, level double, temp double, density double, "
    "kilos double, gcas string, pump double, discharge_pct double, bad boolean, has_extras boolean, "
    "extra_pump int"
)
SETTINGS = ReportSettings(site="North", plant_code=1)


def f(value):
    return None if value is None else float(value)


def _readings(spark):
    day = date(2024, 1, 7)
    rows = []
    for pos, (clock, level, temp, density, kilos, pump, disc) in enumerate(ROWS, start=1):
        hour, minute = map(int, clock.split(":"))
        ts = datetime(2024, 1, 7, hour, minute)
        rows.append(("A", day, pos, ts, f(level), f(temp), f(density), f(kilos), "G1", f(pump), f(disc), False, False, None))
    return spark.createDataFrame(rows, SCHEMA)


def test_filled_series_matches_hand_values(spark):
    series = run_series(_readings(spark)).orderBy("pos").collect()
    gap = series[2]
    assert gap.level == pytest.approx(60.0)
    assert gap.temp == pytest.approx(21.0)
    assert gap.kilos == pytest.approx(30000.0)
    assert gap.pump == 0
    assert gap.discharge_pct == pytest.approx(60.0)
    assert [round(r.level_roc, 2) for r in series] == [
        -1000.0, -1000.0, -666.67, -333.33, 0.0, 1000.0, 1000.0, 2000.0, 0.0, -500.0, -500.0
    ]
    assert all(r.kg_per_pct == pytest.approx(500.0) for r in series)
    assert series[0].tank_size == pytest.approx(50000.0)
    starts = [r.ts.strftime("%H:%M") for r in series if r.is_start]
    assert starts == ["00:00", "00:40"]


def test_report_rows_match_hand_values(spark):
    factors = spark.createDataFrame([], "tank string, factor double")
    phases = phase_summary(run_series(_readings(spark)))
    report = {r.event_type: r for r in event_report(phases, factors, SETTINGS).collect()}
    assert set(report) == {"Discharge", "Unloading"}
    d, u = report["Discharge"], report["Unloading"]
    assert d.event_id == datetime(2024, 1, 7, 0, 0) and u.event_id == datetime(2024, 1, 7, 0, 40)
    assert d.duration_label == " 30 minutes" and u.duration_label == " 30 minutes"
    assert (d.level_mean, d.level_min, d.level_max) == pytest.approx((65.0, 50.0, 80.0))
    assert (u.level_mean, u.level_min, u.level_max) == pytest.approx((67.5, 50.0, 90.0))
    assert (d.temp_mean, u.temp_mean) == pytest.approx((20.75, 23.5))
    assert d.seconds == 1800.0 and d.minutes == 30.0 and d.hours == 0.5
    assert (d.total_volume, u.total_volume) == pytest.approx((50.0, 50.0))
    assert (d.approx_rate, u.approx_rate) == pytest.approx((0.5, 0.666667), rel=1e-5)
    assert (d.quantity, u.quantity) == pytest.approx((12.0, 16.0))
    assert (d.rate_per_hour, u.rate_per_hour) == pytest.approx((24.0, 32.0))
    assert (d.rate_per_minute, u.rate_per_minute) == pytest.approx((0.4, 0.533333), rel=1e-5)
    assert (d.discharge_pct_mean, u.discharge_pct_mean) == pytest.approx((57.5, 0.0))
    assert d.rail_spot_ratio == 0.0 and u.rail_spot_ratio == pytest.approx(0.202532, rel=1e-5)
    assert d.week == "01" and u.week == "01"
    assert d.site == "North" and d.plant_code == 1


def test_factor_changes_quantity_not_rates(spark):
    factors = spark.createDataFrame([("A", 1000.0)], "tank string, factor double")
    phases = phase_summary(run_series(_readings(spark)))
    report = {r.event_type: r for r in event_report(phases, factors, SETTINGS).collect()}
    assert report["Discharge"].quantity == pytest.approx(30.0)
    assert report["Unloading"].quantity == pytest.approx(40.0)
    assert report["Unloading"].rail_spot_ratio == pytest.approx(0.506329, rel=1e-5)
    assert report["Unloading"].rate_per_hour == pytest.approx(32.0)


def test_empty_input_gives_empty_report_with_all_columns(spark):
    factors = spark.createDataFrame([], "tank string, factor double")
    empty = spark.createDataFrame([], SCHEMA)
    report = event_report(phase_summary(run_series(empty)), factors, SETTINGS)
    assert report.count() == 0
    assert len(report.columns) == 25
    assert report.where(F.lit(True)).columns[0] == "event_id"
