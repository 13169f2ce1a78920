"""Small made-up inputs for each rule the report depends on."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tankflow.functions import measures as M
from tankflow.functions.parsing import is_bad_text, numeric_value, sample_time
from tankflow.operators.cycles import filled_series, pump_cycles
from tankflow.operators.grid import RunFrame, resample_hold, resample_linear
from tankflow.operators.payloads import payload_rejects, payload_samples
from tankflow.operators.samples import dedup_samples, good_quality, mask_bad_quality, type_samples
from tankflow.schemas import TAG_PAYLOADS, TAG_SAMPLES

SERIES = (
    "tank string, run date, pos long, ts timestamp_ntz, level double, temp double, density double, "
    "kilos double, gcas string, pump double, discharge_pct double, bad boolean, has_extras boolean, "
    "extra_pump int"
)
DAY = date(2024, 1, 7)


def _series(spark, levels=None, pumps=None, has_extras=False, extra=None):
    n = len(levels or pumps)
    levels = levels or [50.0] * n
    pumps = pumps or [0.0] * n
    extra = extra or [None] * n
    rows = [
        ("A", DAY, i + 1, datetime(2024, 1, 7, 0, 2 * i), levels[i], 20.0, 0.8, 1000.0, "G", pumps[i],
         None, False, has_extras, extra[i])
        for i in range(n)
    ]
    return spark.createDataFrame(rows, SERIES)


def test_duration_labels(spark):
    df = spark.createDataFrame([(1320.0,), (3599.0,), (3600.0,), (90000.0,)], "s double")
    got = [r.l for r in df.select(M.duration_label("s").alias("l")).collect()]
    assert got == [" 22 minutes", " 59 minutes", "1 hours 0 minutes", "25 hours 0 minutes"]


def test_sunday_weeks(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 6),), (datetime(2024, 1, 7),), (datetime(2023, 1, 1),)], "t timestamp_ntz")
    assert [r.w for r in df.select(M.sunday_week("t").alias("w")).collect()] == ["00", "01", "01"]


def test_fill_by_position(spark):
    levels = [None, 10.0, None, None, 40.0, None]
    got = [r.level for r in filled_series(_series(spark, levels=levels)).orderBy("pos").collect()]
    assert got == [None, 10.0, 20.0, 30.0, 40.0, 40.0]


def test_pump_starts(spark):
    cycles = pump_cycles(filled_series(_series(spark, pumps=[None, 1.0, 0.0, 1.0, 2.0]))).orderBy("pos")
    assert [r.pos for r in cycles.collect() if r.is_start] == [1, 4, 5]


def test_main_pump_gap_zeroes_tank_with_extra_pumps(spark):
    filled = filled_series(_series(spark, pumps=[None, 1.0, 1.0], has_extras=True)).orderBy("pos")
    assert [r.pump for r in filled.collect()] == [0, 0, 0]


def test_extra_pumps_are_or_ed(spark):
    filled = filled_series(_series(spark, pumps=[0.0, 0.0, 1.0, 0.0], has_extras=True, extra=[1, 1, 1, 0]))
    assert [r.pump for r in filled.orderBy("pos").collect()] == [1, 1, 1, 0]


def test_capacity_is_null_for_zero_level(spark):
    df = spark.createDataFrame([(0.0, 100.0), (50.0, 100.0)], "level double, kilos double")
    got = [r.k for r in df.select(M.kg_per_pct("kilos", "level").alias("k")).collect()]
    assert got == [None, 2.0]


def test_text_parsing(spark):
    # Made-up historian values covering each branch of the parser.
    rows = [("2024-01-07T00:00:00.750Z", " 12.5 "), ("2024-01-07T00:00:01Z", "NaN"), ("2024-13-07T00:00:00Z", "Over Range"),
            ("bad", ""), (None, None), ("2024-01-07T00:00:02.1Z", "-1e3"), ("2024-01-07T00:00:03Z", "GC123")]
    df = spark.createDataFrame(rows, "t string, v string")
    got = df.select(sample_time("t").alias("ts"), numeric_value("v").alias("x"), is_bad_text("v").alias("b")).collect()
    assert [r.ts for r in got] == [datetime(2024, 1, 7), datetime(2024, 1, 7, 0, 0, 1), None, None, None,
                                   datetime(2024, 1, 7, 0, 0, 2), datetime(2024, 1, 7, 0, 0, 3)]
    assert [r.x for r in got] == [12.5, None, None, None, None, -1000.0, None]
    assert [r.b for r in got] == [False, False, True, False, False, False, True]


def _raw(spark, rows):
    return spark.createDataFrame(rows, TAG_SAMPLES)


def test_quality_rules(spark):
    received = datetime(2024, 1, 7, 1)
    rows = [(i, "T#LIT", f"2024-01-07T00:0{i}:00Z", "5", q, received) for i, q in enumerate([0, 1, 2, 3])]
    typed = type_samples(_raw(spark, rows))
    assert good_quality(typed).count() == 1
    masked = mask_bad_quality(typed).orderBy("seq").collect()
    assert len(masked) == 4 and masked[0].value is None and masked[1].value == 5.0


def test_first_landed_sample_wins_per_second(spark):
    received = datetime(2024, 1, 7, 1)
    rows = [(2, "T#LIT", "2024-01-07T00:00:00.900Z", "9", 3, received),
            (1, "T#LIT", "2024-01-07T00:00:00.100Z", "1", 0, received),
            (1, "T#LIT", "2024-01-07T00:00:00.100Z", "1", 0, received)]
    deduped = dedup_samples(type_samples(_raw(spark, rows))).collect()
    assert len(deduped) == 1 and deduped[0].seq == 1 and deduped[0].ts == datetime(2024, 1, 7)


def test_grid_hold_and_linear(spark):
    received = datetime(2024, 1, 7, 1)
    rows = [(1, "T#LIT", "2024-01-07T00:01:00Z", "10", 3, received), (2, "T#LIT", "2024-01-07T00:05:00Z", "50", 3, received)]
    typed = type_samples(_raw(spark, rows))
    frame = RunFrame(datetime(2024, 1, 7), datetime(2024, 1, 7, 0, 6), 120, False)
    held = [r.value for r in resample_hold(typed, frame).orderBy("ts").collect()]
    assert held == [None, 10.0, 10.0, 50.0]
    linear = [r.value for r in resample_linear(dedup_samples(typed), frame).orderBy("ts").collect()]
    assert linear == [None, pytest.approx(20.0), pytest.approx(40.0), None]


def test_report_filters(spark):
    from tankflow.operators.phases import level_in_range_sql, long_enough_sql
    from tankflow.settings import DEFAULT_SETTINGS as S

    df = spark.createDataFrame([(1200.0 / 60, None), (1201.0 / 60, 0.0), (30.0, 100.0), (30.0, 100.1), (30.0, -0.1)],
                               "minutes double, level_mean double")
    df = df.withColumn("level_min", F.col("level_mean")).withColumn("level_max", F.col("level_mean"))
    kept = df.where(long_enough_sql(S)).where(level_in_range_sql(S)).collect()
    assert [(r.minutes, r.level_mean) for r in kept] == [(1201.0 / 60, 0.0), (30.0, 100.0)]


def test_payload_rejects_and_empty_samples(spark):
    fetched = datetime(2024, 1, 8)
    start, end = datetime(2024, 1, 7), datetime(2024, 1, 7, 23, 59, 59)
    # Made-up historian responses: one good, one cut off, one error, one empty.
    bodies = [
        '{"Data":[{"Samples":[{"TimeStamp":"2024-01-07T00:00:00.000Z","Value":80.5,"Quality":3}]},{"Samples":[]}]}',
        '{"Data":[{"Samples":[{"TimeStamp":"2024-01-07T00:0',
        '{"ErrorCode":5,"Data":null}',
        '{"Data":[{"Samples":[]}]}',
    ]
    rows = [(i + 1, f"T{i}#LIT", "Lab", 120000, start, end, fetched, b) for i, b in enumerate(bodies)]
    payloads = spark.createDataFrame(
        rows, "payload_id long, tag string, mode string, interval_ms int, request_start timestamp_ntz, "
              "request_end timestamp_ntz, fetched_at timestamp_ntz, body string")
    samples = payload_samples(payloads).collect()
    assert [(r.tag, r.value, r.value_text) for r in samples] == [("T0#LIT", 80.5, "80.5")]
    rejects = {(r.tag, r.reason) for r in payload_rejects(payloads).collect()}
    assert rejects == {("T1#LIT", "corrupt"), ("T2#LIT", "no_data")}


def test_only_one_whole_json_value_is_readable(spark):
    # Made-up bodies.
    good = '{"Data":[{"Samples":[{"TimeStamp":"2024-01-07T00:00:00Z","Value":1,"Quality":3}]}]}'
    corrupt = [good + " xyz", good + good, f"{good},{good}", f"{good}],[{good}", "", "  ", good[:-1]]
    readable = [good, f" {good}\n", '{"Data":null,' + good[1:]]
    rows = [(i, f"T{i}", "lab", 0, None, None, None, body) for i, body in enumerate(corrupt + readable)]
    payloads = spark.createDataFrame(rows, TAG_PAYLOADS)
    rejects = {(r.payload_id, r.reason) for r in payload_rejects(payloads).collect()}
    assert rejects == {(i, "corrupt") for i in range(len(corrupt))}
    assert payload_samples(payloads).count() == len(readable)
