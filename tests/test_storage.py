"""The stored sample table: batches, merged versions, and stops at any point."""

from __future__ import annotations

import os
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tankflow.operators.samples import type_samples
from tankflow.plans import storage
from tankflow.schemas import TAG_SAMPLES
from tankflow.sources.batches import path_exists
from tankflow.sources.store import BatchStore
from tankflow.sources.tables import scan_raw_samples

LANDED = datetime(2024, 1, 8)


def _typed(spark, *rows):
    """Made-up samples given as (seq, tag, second, value)."""
    raw = [(seq, tag, f"2024-01-07T00:00:{second:02d}Z", value, 3, LANDED) for seq, tag, second, value in rows]
    return type_samples(spark.createDataFrame(raw, TAG_SAMPLES))


def _rows(frame):
    return sorted((r.tag, r.ts.second, r.seq, r.value) for r in frame.collect())


@pytest.fixture()
def store(spark, scratch):
    store = storage.sample_store(spark, os.path.join(scratch, "samples"))
    store.add(_typed(spark, (5, "A", 0, "1"), (6, "A", 1, "2")), 0)
    store.add(_typed(spark, (3, "A", 0, "9"), (7, "B", 0, "4")), 1)
    return store


STATE = [("A", 0, 3, 9.0), ("A", 1, 6, 2.0), ("B", 0, 7, 4.0)]


def test_merging_keeps_the_table_and_deletes_its_batches(spark, store):
    assert _rows(store.read()) == STATE
    assert store.merge_batches()
    assert _rows(store.read()) == STATE
    assert store.drop_merged() == []
    assert not path_exists(spark, f"{store.path}/batch=0")
    assert _rows(store.read()) == STATE
    assert not store.merge_batches()  # nothing new
    # A batch after the version counts, one that it holds does not come back.
    store.add(_typed(spark, (1, "B", 0, "8"), (8, "C", 2, "5")), 2)
    store.add(_typed(spark, (0, "Z", 0, "0")), 1)
    later = STATE[:2] + [("B", 0, 1, 8.0), ("C", 2, 8, 5.0)]
    assert _rows(store.read()) == later
    assert store.merge_batches() and store.drop_merged() == []
    assert _rows(store.read()) == later


def test_a_stop_at_any_point_leaves_the_whole_table(spark, store, monkeypatch):
    def stopped(*_):
        raise RuntimeError("stopped")

    # Before publishing: rows of the new version are written, but it does not count yet.
    monkeypatch.setattr(BatchStore, "_publish", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        store.merge_batches()
    assert path_exists(spark, f"{store.versions}/0/rows") and store.merged_upto() == -1
    assert _rows(store.read()) == STATE
    monkeypatch.undo()
    # After publishing and before deleting: old batches are there and not read twice.
    assert store.merge_batches() and store.merged_upto() == 1
    assert path_exists(spark, f"{store.path}/batch=0") and _rows(store.read()) == STATE
    # A new process does not delete what it has not written.
    again = storage.sample_store(spark, store.path)
    assert len(again.drop_merged()) == 3 and path_exists(spark, f"{store.path}/batch=0")
    assert _rows(again.read()) == STATE


def test_an_unfinished_batch_is_not_merged_over(spark, store):
    spark.range(1).write.parquet(f"{store.path}/batch=2/_temporary/0")  # what a stopped write leaves
    store.add(_typed(spark, (9, "D", 0, "7")), 3)
    assert store.merge_batches() and store.merged_upto() == 1
    assert _rows(store.read()) == STATE + [("D", 0, 9, 7.0)]


def test_compacting_again_changes_no_rows(spark, store, scratch):
    first = storage.compact_store(store, os.path.join(scratch, "first")).collect()
    assert [(r.batches, r.rows_before, r.rows_after, r.tags) for r in first] == [(2, 4, 3, 2)]
    second = storage.compact_store(store, os.path.join(scratch, "second")).collect()
    assert [(r.batches, r.rows_before, r.rows_after, r.tags) for r in second] == [(1, 3, 3, 2)]
    assert _rows(store.read()) == STATE


def test_raw_scan_takes_tags_and_both_time_limits(spark, scratch):
    times = ["2024-01-06T23:59:59.9Z", "2024-01-07T00:00:00Z", "2024-01-07T12:00:00.5Z", "2024-01-07T12:00:01Z", None]
    rows = [(i, tag, t, "1", 3, LANDED) for i, (tag, t) in enumerate((tag, t) for tag in "AB" for t in times)]
    path = os.path.join(scratch, "tag_samples.parquet")
    spark.createDataFrame(rows, TAG_SAMPLES).write.parquet(path)
    start, end = datetime(2024, 1, 7), datetime(2024, 1, 7, 12)

    def found(tags):
        return sorted(r.seq for r in scan_raw_samples(spark, path, tags, start, end).collect())

    assert found(None) == [1, 2, 6, 7]
    assert found(["A"]) == [1, 2]
    assert found(spark.createDataFrame([("B",), ("B",), ("none",)], "name string")) == [6, 7]
    assert found([]) == []


def plain_kept(seconds, values, good, limit):
    """The archive's rule as stated: test every sample between two ends of a line."""
    kept, place = [], 0
    while place < len(values):
        end = place
        while good[place] and end + 1 < len(values) and good[end + 1]:
            end += 1
        start = place
        kept.append(start)
        while start < end:
            stop = start + 1
            while stop < end and all(
                abs(values[b] - values[start] - (values[stop + 1] - values[start]) * (seconds[b] - seconds[start])
                    / (seconds[stop + 1] - seconds[start])) <= limit
                for b in range(start + 1, stop + 1)
            ):
                stop += 1
            kept.append(stop)
            start = stop
        place = end + 1
    return kept


@pytest.mark.parametrize("seed", range(30))
def test_archive_keeps_what_lines_miss(seed):
    random = np.random.default_rng(seed)
    count = int(random.integers(1, 120))
    seconds = np.cumsum(random.integers(1, 90, count)).astype(float)
    values = np.cumsum(random.choice([0, 0, 1, -1, 3], count)) / 8 + random.choice([0, 0.01], count)
    good = random.random(count) > 0.05
    limit = random.choice([0.05, 0.125, 0.5, 4])
    assert storage.kept_samples(seconds, values, good, limit) == plain_kept(seconds, values, good, limit)


def test_archive_replaces_only_its_day(spark, scratch):
    rows = [(i, "T", datetime(2024, 1, 7 + i // 50, 0, i % 50), float(i % 50), "", 3) for i in range(100)]
    rows += [(100, "T", datetime(2024, 1, 7, 0, 20, 30), None, "Fault", 3), (101, "U", datetime(2024, 1, 7), 5.0, "", 0)]
    samples = spark.createDataFrame(rows, storage.STORED_SAMPLES)
    days = [date(2024, 1, 7), date(2024, 1, 8)]
    storage.write_archive(samples, f"{scratch}/archive", days)

    def stored(day):
        return sorted((r.tag, r.seq, r.max_dev) for r in spark.read.parquet(f"{scratch}/archive").where(F.col("day") == day).collect())

    # Each day is a straight line, which the message cuts in two.
    first = [("T", 0, 0.245), ("T", 20, 0.245), ("T", 21, 0.245), ("T", 49, 0.245), ("T", 100, 0.245), ("U", 101, None)]
    assert stored(days[0]) == first and [r[1] for r in stored(days[1])] == [50, 99]
    storage.write_archive(samples.where("seq < 55"), f"{scratch}/archive", days[1:])
    assert stored(days[0]) == first and [r[1] for r in stored(days[1])] == [50, 54]


def test_combined_quantiles_stay_within_their_error(spark, scratch):
    samples = spark.range(90_000).selectExpr(
        "id AS seq", "IF(id % 3 = 0, 'few', 'many') AS tag", "TIMESTAMP_NTZ '2024-01-07 00:00:00' + make_dt_interval(0, 0, 0, id * 2) AS ts",
        "CAST(IF(id % 3 = 0, id % 5, pmod(xxhash64(id), 100000)) AS DOUBLE) AS value", "'' AS value_text", "3 AS quality",
    )
    path, days = f"{scratch}/summaries", [date(2024, 1, 7), date(2024, 1, 8), date(2024, 1, 9)]
    storage.write_day_summaries(samples, path, days)
    found = {r.tag: r for r in storage.combined_quantiles(spark.read.parquet(path)).collect()}
    for tag, row in found.items():
        values = np.array([r.value for r in samples.where(F.col("tag") == tag).collect()])
        assert (row.samples, row.days, row.value_min, row.value_max) == (len(values), 3, values.min(), values.max())
        for name, p in [("p01", 0.01), ("p05", 0.05), ("p50", 0.5), ("p95", 0.95), ("p99", 0.99)]:
            assert row[name] in values
            assert (values < row[name]).mean() <= p + 0.005 and (values <= row[name]).mean() >= p - 0.005
    # A late sample renews its own day.
    late = samples.where("to_date(ts) = DATE '2024-01-08'").unionByName(samples.limit(1).selectExpr(
        "-1L AS seq", "'new' AS tag", "TIMESTAMP_NTZ '2024-01-08 01:00:00' AS ts", "7D AS value", "'' AS value_text", "3 AS quality"))
    storage.write_day_summaries(late, path, days[1:2])
    again = {r.tag: r for r in storage.combined_quantiles(spark.read.parquet(path)).collect()}
    assert again["new"].p50 == 7 and again["many"][:5] == found["many"][:5]
