"""Per-run transformation: pump state, gap filling, cycles and capacity.

Input readings carry ``tank, run, pos, ts``, the signal columns, ``bad`` and
the extra-pump columns from :mod:`tankflow.operators.pumps`.  Every step is a
window over the run (partitioned by tank and run, ordered by position), so
the chain needs a single exchange however many steps it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tankflow.functions.measures import kg_per_pct_sql, usable_volume_sql
from tankflow.operators.series import forward_fill_sql, interpolate_by_position_sql, known_point_sql, over, whole_sql

RUN_KEYS = ["tank", "run"]
FILLED_SIGNALS = ["level", "temp", "density", "kilos", "level_prev", "level_roc", "discharge_pct"]


def filled_series(readings: DataFrame) -> DataFrame:
    """Combined pump, lagged level and level change, and linear gap filling.

    * ``pump``: the main pump carried forward.  On a tank with extra pumps a
      run whose main pump still has a gap uses 0 throughout; the extra
      pumps' state is OR-ed in.
    * ``level_prev`` / ``level_roc``: previous row's unfilled level and the
      difference times 100, per row; the first row takes the second row's.
    * level, temp, density, kilos, level_prev, level_roc and discharge_pct
      are filled by row position; gcas is left as it is.
    * pump: a main state that no int holds is null, neither on nor off.
    * ``bad_run``: some row of the run took a bad-text value.
    """
    # All that looks ahead comes first, over the reversed run, so each run is sorted only twice.
    w = over(RUN_KEYS, reverse=True, frame=None)
    lagged = readings.selectExpr(
        "*",
        f"CASE WHEN lead(pos) {w} IS NULL THEN CASE WHEN lag(pos) {w} IS NOT NULL THEN level END "
        f"ELSE lead(level) {w} END AS level_prev",
        f"CASE WHEN lead(pos) {w} IS NULL THEN (lag(level) {w} - level) * 100.0D "
        f"ELSE (level - lead(level) {w}) * 100.0D END AS level_roc",
    )
    ahead = lagged.selectExpr("*", *[f"{known_point_sql(c, RUN_KEYS, reverse=True)} AS {c}_after" for c in FILLED_SIGNALS])
    # Spark computes a window anew wherever an expression names it, so each point gets a column.
    step1 = ahead.selectExpr(
        "*",
        *[f"{known_point_sql(c, RUN_KEYS)} AS {c}_before" for c in FILLED_SIGNALS],
        f"{forward_fill_sql('pump', RUN_KEYS)} AS main_pump",
        f"max(bad) {whole_sql(RUN_KEYS)} AS bad_run",
    )
    gap = f"max(main_pump IS NULL) {whole_sql(RUN_KEYS)}"
    main = f"CASE WHEN has_extras AND {gap} THEN 0 ELSE TRY_CAST(main_pump AS INT) END"
    combined = f"CASE WHEN extra_pump IS NOT NULL THEN ({main}) | extra_pump ELSE {main} END"

    def fill(c: str) -> str:
        return f"{interpolate_by_position_sql(c, RUN_KEYS, before=f'{c}_before', after=f'{c}_after')} AS {c}"

    return step1.selectExpr(
        "tank", "run", "pos", "ts",
        *[fill(c) for c in ["level", "temp", "density", "kilos"]],
        "gcas",
        f"{combined} AS pump",
        *[fill(c) for c in ["discharge_pct", "level_prev", "level_roc"]],
        "bad_run",
    )


def pump_cycles(filled: DataFrame) -> DataFrame:
    """Cut runs into cycles: ``is_start`` and ``event_id`` per row.

    A cycle starts on a run's first row and wherever the pump rises by
    exactly 1 from a known previous state; ``event_id`` is the time of the
    latest start at or before the row.
    """
    w = over(RUN_KEYS, frame=None)
    starts = filled.selectExpr(
        "*", f"row_number() {w} = 1 OR coalesce(pump - lag(pump) {w} = 1, false) AS is_start"
    )
    return starts.selectExpr("*", f"last(CASE WHEN is_start THEN ts END, true) {over(RUN_KEYS)} AS event_id")


def with_capacity(cycles: DataFrame) -> DataFrame:
    """Mass per level percent, usable volume and the run's mean tank size."""
    ratio = cycles.selectExpr(
        "*", f"{kg_per_pct_sql('kilos', 'level')} AS kg_per_pct", f"{usable_volume_sql('kilos', 'level')} AS usable_volume"
    )
    return ratio.selectExpr("*", f"avg(usable_volume) {whole_sql(RUN_KEYS)} AS tank_size")


def run_series(readings: DataFrame) -> DataFrame:
    """Readings to fully derived per-row series (fill, cycles, capacity)."""
    return with_capacity(pump_cycles(filled_series(readings)))
