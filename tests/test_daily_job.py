"""Whole jobs over a small made-up table set with extra pumps and faulty responses.

Tank ``A`` has the readings of the hand-worked day.  Tank ``B`` has them too, but
its unload pump is an extra one.  The level response of tank ``C`` is cut off,
and tank ``D`` has no catalog entry.
"""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from tankflow.plans import jobs
from tankflow.schemas import REPORT_DISPLAY_NAMES, TABLES
from tankflow.settings import ReportSettings
from test_golden import ROWS

SIGNALS = ["LIT", "TIT", "DEN", "KG", "PMP", "DSC"]
SETTINGS = ReportSettings(site="North", plant_code=1).with_window(datetime(2024, 1, 7), datetime(2024, 1, 7, 23, 59, 59))


def _tag_series(tank: str) -> dict[str, list[tuple[str, str]]]:
    """Time and value of each sample, by tag."""
    series = {f"{tank}#GCAS": [(f"2024-01-07T{row[0]}:00.000Z", "G1") for row in ROWS]}
    for k, signal in enumerate(SIGNALS, start=1):
        series[f"{tank}#{signal}"] = [(f"2024-01-07T{r[0]}:00.000Z", str(r[k])) for r in ROWS if r[k] is not None]
    if tank == "B":
        series["B#AUX1"] = series["B#PMP"]
        series["B#PMP"] = [(f"2024-01-07T{row[0]}:00.000Z", "0") for row in ROWS]
    return series


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    series = {tag: rows for tank in "ABC" for tag, rows in _tag_series(tank).items()}
    landed, start, end = datetime(2024, 1, 8), datetime(2024, 1, 7), datetime(2024, 1, 7, 23, 59, 59)
    samples = [(tag, *one) for tag, rows in series.items() if tag[0] != "C" for one in rows]
    bodies = []
    for tag, rows in series.items():
        found = [{"TimeStamp": time, "Value": value, "Quality": 3} for time, value in rows]
        body = json.dumps({"ErrorCode": 0, "Data": [{"TagName": tag, "Samples": found}]})
        bodies += [(tag, body[:80] if tag == "C#LIT" else body)] * (2 if tag == "A#LIT" else 1)
    tags = ["TIT", "LIT", "PMP", "DEN", "KG", "GCAS", "DSC"]
    tables = {
        "tag_samples": [(k, tag, time, value, 3, landed) for k, (tag, time, value) in enumerate(samples)],
        "tag_payloads": [(k, tag, "Lab", 120000, start, end, landed, body) for k, (tag, body) in enumerate(bodies)],
        "tank_catalog": [(tank, *(f"{tank}#{tag}" for tag in tags)) for tank in "ABC"],
        "tank_config": [("B", "B#AUX1", 1), ("A", None, 2), ("C", None, 3), ("D", None, 4)],
        "tank_factors": [],
    }
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [jobs.raw_mode_event_report, jobs.payload_event_report])
def test_exact_time_reports_match_hand_values(spark, root, job):
    report = {(r.tank, r.event_type): r for r in job(spark, root, SETTINGS).collect()}
    assert set(report) == {(tank, event) for tank in "AB" for event in ("Discharge", "Unloading")}
    for tank in "AB":
        d, u = report[tank, "Discharge"], report[tank, "Unloading"]
        assert (d.event_id, u.event_id) == (datetime(2024, 1, 7), datetime(2024, 1, 7, 0, 40))
        assert (d.seconds, u.seconds) == (1800.0, 1800.0)
        assert (d.quantity, u.quantity) == pytest.approx((12.0, 16.0))


def _csv(spark, path):
    return spark.read.option("header", "true").csv(path)


def _check_first_date(spark, out):
    report = _csv(spark, f"{out}/report/run_date=2024-01-08")
    assert report.columns == REPORT_DISPLAY_NAMES
    rows = report.collect()
    assert [r["Tank"] for r in rows] == ["B"] * 3 + ["A"] * 3
    assert [r["Event Type"] for r in rows] == ["Discharge", "Discharge", "Unloading"] * 2
    assert rows[0]["Time (Duration)"] == " 38 minutes" and rows[0]["Event_Id"] == "2024-01-07 00:00:00"
    rejects = _csv(spark, f"{out}/rejects/run_date=2024-01-08").collect()
    assert [(r.tank, r.reason) for r in rejects] == [("D", "not_in_catalog")]
    calibration = spark.read.parquet(f"{out}/calibration/day=2024-01-07").collect()
    assert {r.tank: r.kg_per_pct_mean for r in calibration} == pytest.approx({"A": 500.0, "B": 500.0})
    unread = spark.read.parquet(f"{out}/payload_rejects/day=2024-01-07").collect()
    assert [(r.tag, r.reason) for r in unread] == [("C#LIT", "corrupt")]
