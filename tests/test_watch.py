"""Thin days on small made-up series."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from tankflow.plans import watch
from tankflow.schemas import TAG_SAMPLES, TANK_CATALOG, TANK_CONFIG
from tankflow.settings import ReportSettings

DAY = datetime(2024, 1, 7)
SETTINGS = ReportSettings(span_start=DAY, span_end=datetime(2024, 1, 8, 23, 59, 59))


def write_tables(spark, root, samples, tanks=("A",), listed=None):
    """One catalog row per tank with tags such as ``A#LIT``; samples are (tag, minute, value, quality)."""
    signals = ["TIT", "LIT", "PMP", "DEN", "KG", "GCAS", "DSC"]
    tables = {
        "tag_samples": ([
            (i, tag, f"2024-01-07T{int(m) // 60:02d}:{int(m) % 60:02d}:{int(m * 60) % 60:02d}Z", value, quality, DAY)
            for i, (tag, m, value, quality) in enumerate(samples)
        ], TAG_SAMPLES),
        "tank_catalog": ([(t, *[f"{t}#{s}" for s in signals]) for t in tanks], TANK_CATALOG),
        "tank_config": ([(t, None, i) for i, t in enumerate(listed or tanks)], TANK_CONFIG),
        "tank_factors": ([], "tank string, factor double"),
        "tag_payloads": ([], "payload_id long"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def _gaps(spark, root):
    rows = watch.tank_day_gaps(spark, root, settings=SETTINGS).collect()
    return {(r.tank, r.day): tuple(r)[2:] for r in rows}


def test_gaps_ties_and_silent_days(spark, scratch):
    samples = [
        # Level is blank from 00:40 to 01:18 and from 02:00 to 02:38: 20 slots each, the first counts.
        ("A#LIT", 0, "50", 3), ("A#LIT", 40, "50", 0), ("A#LIT", 80, "50", 3),
        ("A#LIT", 120, None, 3), ("A#LIT", 160, "50", 3),
        ("A#PMP", 0, "0", 3),
    ]
    got = _gaps(spark, write_tables(spark, scratch, samples, tanks=("A", "B"), listed=("A", "B", "C")))
    assert len(got) == 6
    # The level tag says nothing after 02:40, though its value is held.
    assert got["A", date(2024, 1, 7)] == (20, datetime(2024, 1, 7, 0, 40), 20, 0, 639, True)
    for tank, day in [("A", date(2024, 1, 8)), ("B", date(2024, 1, 7)), ("C", date(2024, 1, 8))]:
        assert got[tank, day] == (720, datetime(day.year, day.month, day.day), 720, 720, 720, True)


def test_a_full_day_has_no_gap(spark, scratch):
    samples = [("A#LIT", 2 * k, "50", 3) for k in range(720)] + [("A#PMP", 0.5, "1", 3)]
    got = _gaps(spark, write_tables(spark, scratch, samples))
    # The pump's first sample comes half a minute late, so the first slot has none.
    assert got["A", date(2024, 1, 7)] == (1, DAY, 0, 1, 0, False)


def split_cost(y, cuts, penalty):
    """Penalty and squared residuals of the least-squares line of each segment."""
    cost = 0.0
    for a, b in zip(cuts, cuts[1:]):
        x = np.arange(a, b)
        line = np.polyval(np.polyfit(x, y[a:b], 1), x) if b - a > 1 else y[a:b]
        cost += penalty + ((y[a:b] - line) ** 2).sum()
    return cost


@pytest.mark.parametrize("seed", range(12))
def test_split_is_the_best_of_all(seed):
    random = np.random.default_rng(seed)
    count, penalty = int(random.integers(1, 12)), float(random.choice([0.5, 3, 20]))
    y = np.cumsum(random.choice([0, 0, 2, -5], count)) + random.normal(0, 0.3, count)
    ways = ([0, *cuts, count] for size in range(count) for cuts in combinations(range(1, count), size))
    least = min(split_cost(y, way, penalty) for way in ways)
    assert split_cost(y, watch.best_split(y, penalty), penalty) == pytest.approx(least)


def test_a_delivery_without_pump_signal_is_found(spark, scratch):
    # Level rises from 01:00 to 02:00 with the pump on and from 05:00 to 06:00 with it off, then jumps in one step.
    def level(m):
        return 20 + min(max(m - 60, 0), 60) / 2 + min(max(m - 300, 0), 60) / 3 - (20 if m > 600 else 0) + (10 if m > 900 else 0)

    samples = [("A#LIT", m, f"{level(m)}", 3) for m in range(0, 1440, 2)]
    samples += [("A#KG", m, f"{level(m) * 100}", 3) for m in range(0, 1440, 2)]
    samples += [("A#PMP", 0, "0", 3), ("A#PMP", 60, "1", 3), ("A#PMP", 120, "0", 3)]
    settings = ReportSettings(span_start=DAY, span_end=datetime(2024, 1, 7, 23, 59, 59))
    rows = watch.level_change_points(spark, write_tables(spark, scratch, samples), 1.0, settings=settings).orderBy("first_ts").collect()
    assert [r.is_unrecorded for r in rows] == [False, True]
    # A line may leave out the first and last readings of a climb.
    for row, start, rise in zip(rows, (60, 300), (30, 20)):
        assert abs(row.first_ts - DAY - timedelta(minutes=start)) <= timedelta(minutes=4)
        assert row.rise == pytest.approx(rise, abs=2.5) and row.mass_t == pytest.approx(row.rise / 10, abs=0.1)
