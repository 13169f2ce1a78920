"""Unload pump state: the main pump combined with a tank's extra pumps.

A tank may unload through extra pumps listed in the tank config.  Each extra
pump's state is carried forward, its leading gap takes its first known state,
and a pump with no data counts as off.  The combined state is the bitwise OR
of the main pump and every extra pump.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankflow.operators.catalog import extra_pump_entries
from tankflow.operators.grid import RunFrame, fill_grid, latest_sample_sql
from tankflow.operators.series import backward_fill_sql, forward_fill_sql, spread_runs

RUN_KEYS = ["tank", "run"]


def _combine(states: DataFrame, order: str) -> DataFrame:
    """Fill each pump's series, then OR the pumps per run row.

    ``states`` has one row per run row and pump: ``tank, run, pump_pos,
    <order>, state`` (double, null where unknown).  A state that no int holds
    does not count.
    """
    keys = ["tank", "run", "pump_pos"]
    carried = f"coalesce({forward_fill_sql('state', keys, order)}, {backward_fill_sql('state', keys, order)}, 0.0)"
    filled = states.selectExpr("tank", "run", order, f"TRY_CAST({carried} AS INT) AS state")
    return filled.groupBy("tank", "run", order).agg(F.expr("bit_or(state) AS extra_pump"))


def _pump_tags(config: DataFrame) -> DataFrame:
    return extra_pump_entries(config).selectExpr("tank", "pos AS pump_pos", "pump AS tag")


def pump_tags(config: DataFrame) -> DataFrame:
    """Each tank's extra pump tags: ``tank, pump_pos, tag``."""
    return _pump_tags(config)


def extra_pumps_on_grid(pump_samples: DataFrame, frame: RunFrame) -> DataFrame:
    """Extra pump states on each run's lab grid: ``tank, run, pos, extra_pump``.

    ``pump_samples`` are typed samples of extra pump tags in the frame's window,
    labelled with ``tank`` and ``pump_pos``.  Each pump is held onto the grid like any lab
    signal (quality-0 samples give null), then carried forward and
    back-filled.
    """
    samples = frame.place(pump_samples)
    slotted = samples.groupBy("tank", "run", "pump_pos", "slot").agg(F.expr(f"max({latest_sample_sql()}) AS s"))
    grid = fill_grid(spread_runs(slotted, frame.run_keys(), frame.series_rows), ["tank", "run", "pump_pos"], frame, hold=["s"])
    states = grid.selectExpr(
        "tank", "run", "pump_pos", "slot + 1 AS pos", "CASE WHEN s.quality <> 0 THEN s.value END AS state"
    )
    return _combine(states, "pos")


def extra_pumps_at_rows(
    rows: DataFrame, pump_samples: DataFrame, config: DataFrame, series_rows: int = 0
) -> DataFrame:
    """Extra pump states at each run row's own time: ``tank, run, pos, extra_pump``.

    ``rows`` holds ``tank, run, pos, ts`` of the readings; ``pump_samples``
    one value per ``(tag, ts)``.  Samples at other times are not used.
    ``series_rows`` is about how many readings there are.
    """
    per_pump = rows.select("tank", "run", "pos", "ts").join(F.broadcast(_pump_tags(config)), "tank")
    values = pump_samples.selectExpr("tag", "ts", "value AS state")
    joined = per_pump.join(values, ["tag", "ts"], "left")
    return _combine(spread_runs(joined.select("tank", "run", "pump_pos", "pos", "state"), RUN_KEYS, series_rows), "pos")


def combine_pump_state(readings: DataFrame, extra: DataFrame, config: DataFrame) -> DataFrame:
    """Attach ``has_extras`` and ``extra_pump`` to readings (left join).

    ``extra`` has all positions of its runs.  Each run's states travel as one array, so
    the readings stay where their run is instead of being dealt out anew by position.
    """
    flags = config.selectExpr("tank", "extra_pumps IS NOT NULL AS has_extras")
    states = extra.groupBy(*RUN_KEYS).agg(
        F.expr("transform(array_sort(collect_list(struct(pos, extra_pump))), s -> s.extra_pump) AS states")
    )
    joined = readings.join(states.hint("shuffle_hash"), RUN_KEYS, "left").join(F.broadcast(flags), "tank", "left")
    return joined.selectExpr(
        *readings.columns, "get(states, CAST(pos AS INT) - 1) AS extra_pump", "coalesce(has_extras, false) AS has_extras"
    )
