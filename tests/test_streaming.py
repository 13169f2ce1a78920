"""Streaming jobs: late rows, replays, stops and restarts.

Each test lands files in a folder of its own, runs the stream until the
landed files are used up, lands more and restarts from the saved progress.
"""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tankflow.operators.samples import dedup_samples, type_samples
from tankflow.plans import jobs
from tankflow.schemas import TAG_SAMPLES, TANK_CATALOG
from tankflow.sources.tables import Tables, read_table
from tankflow.streaming import samples as S


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, TAG_SAMPLES).coalesce(1).write.parquet(os.path.join(folder, f"part={name}"))


def _run(spark, landing, start):
    query = start(S.read_sample_stream(spark, landing, files_per_batch=1))
    query.awaitTermination()
    assert query.exception() is None


def test_ingest_keeps_lowest_seq_across_late_rows_replays_and_restarts(spark, scratch):
    landing, table, progress = (os.path.join(scratch, n) for n in ("landing", "samples", "progress"))
    got_at = datetime(2024, 1, 7, 1)
    late = datetime(2024, 1, 9, 0, 30)
    # Made-up samples of one tag.
    first = [
        (5, "T#LIT", "2024-01-07T00:00:00Z", "1.5", 3, got_at),
        (6, "T#LIT", "2024-01-07T00:00:01.4Z", "2", 3, got_at),
        (7, "T#LIT", "2024-01-07T00:00:01.9Z", "3", 3, got_at),
        (8, "T#LIT", "not a time", "4", 3, got_at),
    ]
    second = [
        (3, "T#LIT", "2024-01-07T00:00:00Z", "9", 0, late),  # lower seq, two days late
        (6, "T#LIT", "2024-01-07T00:00:01.4Z", "2", 3, got_at),  # a replayed copy
        (9, "T#LIT", "2024-01-08T12:00:00Z", "NaN", 1, late),
    ]

    def start(stream):
        return S.start_sample_ingest(stream, table, progress)

    _land(spark, landing, "0", first)
    _run(spark, landing, start)
    assert S.read_sample_table(spark, table).count() == 2
    _land(spark, landing, "1", second)
    _run(spark, landing, start)
    got = S.read_sample_table(spark, table).orderBy("ts").collect()
    assert [(r.seq, r.value, r.quality) for r in got] == [(3, 9.0, 0), (6, 2.0, 3), (9, None, 1)]
    want = dedup_samples(type_samples(spark.createDataFrame(first + second, TAG_SAMPLES)))
    assert sorted(map(tuple, got)) == sorted(map(tuple, want.collect()))
    # Running again with nothing new changes nothing.
    _run(spark, landing, start)
    assert S.read_sample_table(spark, table).count() == 3


def test_live_state_takes_the_newest_time_whatever_arrives_last(spark, scratch):
    landing, table, progress = (os.path.join(scratch, n) for n in ("landing", "live", "progress"))
    got_at, late = datetime(2024, 1, 7, 1), datetime(2024, 1, 9, 0, 30)
    catalog = spark.createDataFrame(
        [("1", None, "A#LIT", "A#PMP", None, None, None, None), ("2", None, "A#LIT", " ", None, None, None, None)], TANK_CATALOG
    )
    # Made-up samples: a late older value, a late resend of the latest second, a blanked latest value, a replay.
    first = [
        (5, "A#LIT", "2024-01-07T00:00:09.7Z", "1.5", 3, got_at), (6, "A#PMP", "2024-01-07T00:00:00Z", "1", 3, got_at),
        (7, "B#LIT", "2024-01-07T00:00:00Z", "7", 3, got_at),
    ]
    second = [
        (8, "A#LIT", "2024-01-07T00:00:08Z", "2", 3, late), (9, "A#LIT", "2024-01-07T00:00:09Z", "3", 3, late),
        (10, "A#PMP", "2024-01-07T00:01:00Z", "0", 0, late), first[0],
    ]
    for name, rows in enumerate([first, second]):
        _land(spark, landing, name, rows)
        live = S.LiveTankState(catalog, table, merge_every=2)  # a restarted process starts anew
        _run(spark, landing, lambda stream: live.start(stream, progress))
    got = {(r.tank, r.signal): (r.ts.minute, r.value, r.value_text, r.quality) for r in live.read().collect()}
    level = (0, 1.5, "1.5", 3)
    assert got == {("1", "level"): level, ("2", "level"): level, ("1", "pump"): (1, None, None, 0)}
    assert live.store.merged_upto() == 1


def test_report_stream_ends_equal_to_the_batch_report(spark, small_root, scratch):
    landing, store, progress = (os.path.join(scratch, n) for n in ("landing", "store", "progress"))
    tables = Tables.load(spark, small_root)
    raw = read_table(spark, small_root, "tag_samples")
    # Three landing files in arrival order, split at two arrival times.
    cuts = sorted(r[0] for r in raw.select("received_at").distinct().collect())
    edges = [cuts[len(cuts) // 3], cuts[2 * len(cuts) // 3]]
    parts = [
        raw.where(F.col("received_at") < F.lit(edges[0])),
        raw.where((F.col("received_at") >= F.lit(edges[0])) & (F.col("received_at") < F.lit(edges[1]))),
        raw.where(F.col("received_at") >= F.lit(edges[1])),
    ]
    job = S.report_stream(tables, store)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(landing, f"part={i}"))
        if i != 1:  # the second file waits in the folder across a restart
            _run(spark, landing, lambda stream: job.start(stream, progress))
    got = job.read(spark).collect()
    want = jobs.tank_event_report(spark, small_root).collect()
    assert len(got) == len(want) > 0
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)


def test_replayed_batch_changes_nothing(spark, small_root, scratch):
    tables = Tables.load(spark, small_root)
    raw = read_table(spark, small_root, "tag_samples")
    job = S.calibration_stream(tables, os.path.join(scratch, "store"))
    # The same batch id handled twice, as after a crash before its commit.
    job.apply(raw, 0)
    first = sorted(map(tuple, job.read(spark).collect()), key=repr)
    job.apply(raw, 0)
    again = sorted(map(tuple, job.read(spark).collect()), key=repr)
    want = sorted(map(tuple, jobs.daily_calibration(spark, small_root).collect()), key=repr)
    assert first == again == want
    assert len(want) > 0


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_stop_halfway_keeps_the_last_version_and_a_replay_completes_it(spark, small_root, scratch):
    tables = Tables.load(spark, small_root)
    raw = read_table(spark, small_root, "tag_samples")
    job = S.calibration_stream(tables, os.path.join(scratch, "store"))
    early = F.col("received_at") < F.lit("2026-03-01 00:00:00").cast("timestamp_ntz")
    # A first batch whose tags belong to no tank leaves an empty table.
    job.apply(raw.limit(5).withColumn("tag", F.lit("UNKNOWN#LIT")), 0)
    assert _rows(job.read(spark)) == []
    job.apply(raw.where(early), 1)
    before = _rows(job.read(spark))
    build = job.build

    def stopped(subset, runs):
        raise RuntimeError("stopped")

    job.build = stopped
    with pytest.raises(RuntimeError, match="stopped"):
        job.apply(raw.where(~early), 2)
    assert _rows(job.read(spark)) == before
    job.build = build
    job.apply(raw.where(~early), 2)
    assert _rows(job.read(spark)) == _rows(jobs.daily_calibration(spark, small_root)) != before
