"""Jobs on top of the report: against DuckDB statements, balances and worked cases."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from oracle import compare, data_dir
from tankflow.plans import insights, jobs
from tankflow.schemas import TAG_PAYLOADS

CASES = [
    (insights.calibration_drift, insights.CALIBRATION_DRIFT_SQL, ["tank", "day"]),
    (insights.phase_rate_outliers, insights.PHASE_RATE_OUTLIERS_SQL, ["tank", "event_id", "event_type"]),
    (insights.unload_overlaps, insights.UNLOAD_OVERLAPS_SQL, ["tank", "event_id"]),
    (insights.unload_occupancy, insights.UNLOAD_OCCUPANCY_SQL, ["hour"]),
    (insights.refill_forecast, insights.REFILL_FORECAST_SQL, ["tank"]),
    (insights.fetch_reconcile, insights.FETCH_RECONCILE_SQL, ["tag", "day"]),
]


@pytest.mark.parametrize("job, sql, keys", CASES)
def test_equals_its_statement(spark, job, sql, keys):
    root = os.path.join(data_dir(), "sf0.01")
    count, problems = compare(job(spark, root), root, sql, keys)
    assert count > 0 and not problems, problems


def test_stock_changes_add_up(spark, small_root):
    rows = insights.stock_balance(spark, small_root).collect()
    assert rows
    for r in rows:
        total = r.unload_change_kg + r.discharge_change_kg + r.other_change_kg
        assert total == pytest.approx(r.closing_kg - r.opening_kg, abs=1e-6)


def test_product_tonnes_equal_the_report(spark, small_root):
    moved = insights.product_movements(spark, small_root).agg(
        F.sum("unloaded_t"), F.sum("discharged_t"), F.sum("unloadings") + F.sum("discharges")
    ).first()
    report = jobs.tank_event_report(spark, small_root)
    tonnes = {r.event_type: r.t for r in report.groupBy("event_type").agg(F.sum("quantity").alias("t")).collect()}
    assert moved[0] == pytest.approx(tonnes["Unloading"]) and moved[1] == pytest.approx(tonnes["Discharge"])
    assert moved[2] == report.count()


def test_payload_faults_are_counted_by_kind(spark, scratch):
    # Made-up responses: good, fetched again, cut off, an error, no list, no samples,
    # text behind the JSON, two values, no text, and a repeated key.
    good = '{"Data":[{"Samples":[{"TimeStamp":"2026-02-27T00:00:00.000Z","Value":"1","Quality":3}]}]}'
    bodies = [
        good, good, good[:40], '{"ErrorMessage":"first","Data":null}', '{"ErrorMessage":"last","Data":{"a":1}}',
        '{"Data":[{"Samples":[]},{"Samples":[{"Value":"1"}]}]}', '{"Data":[]}',
        good + " xyz", good + "," + good, "", '{"Data":1,"Data":[{"Samples":[]}]}',
    ]
    start, end = datetime(2026, 2, 27), datetime(2026, 2, 27, 23, 59, 59)
    rows = [(i, "T#LIT", "lab", 120000, start, end, datetime(2026, 2, 28, i), b) for i, b in enumerate(bodies)]
    spark.createDataFrame(rows, TAG_PAYLOADS).write.parquet(f"{scratch}/tag_payloads.parquet")
    for name in ["tag_samples", "tank_catalog", "tank_config", "tank_factors"]:
        spark.range(0).write.parquet(f"{scratch}/{name}.parquet")
    (got,) = insights.payload_reject_summary(spark, scratch).collect()
    assert (got.responses, got.corrupt, got.no_data, got.empty, got.samples) == (11, 4, 3, 2, 1)
    assert got.error_message is None  # the latest response without data has no message


def test_overlaps_ties_and_touching_ends(spark):
    def at(minute):
        return datetime(2024, 1, 7, 23, 30) + timedelta(minutes=minute)

    rows = [("A", 0, 90), ("B", 0, 30), ("C", 60, 90), ("D", 90, 120), ("A", 90, 100), ("E", 10, 40), ("F", 300, 400)]
    frame = spark.createDataFrame(
        [(tank, at(a), at(a), at(b)) for tank, a, b in rows],
        "tank string, event_id timestamp_ntz, first_ts timestamp_ntz, last_ts timestamp_ntz",
    )
    found = insights.longest_overlaps(frame)
    got = {(r.tank, r.event_id): tuple(r)[2:] for r in found.collect()}
    # B, C and E each run for 30 minutes of A; B starts first.  B and E share 20 of A's minutes.
    assert got["A", at(0)] == (3, "B", at(0), 30.0, 70.0)
    assert got["B", at(0)] == (2, "A", at(0), 30.0, 30.0)
    assert got["C", at(60)] == (1, "A", at(0), 30.0, 30.0)
    assert got["D", at(90)] == (1, "A", at(90), 10.0, 10.0)
    assert got["F", at(300)] == (0, None, None, 0.0, 0.0)
    plan = found._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
