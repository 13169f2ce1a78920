"""Phases of pump cycles and the event report built from them.

A cycle is split by pump state: rows with the pump off (0) form its
``Discharge`` phase (the tank is drawn down), rows with the pump on (1) its
``Unloading`` phase (a delivery fills it).  Both phases are summarised by one
grouped aggregate keyed by the phase type, so the statistics are written and
computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankflow.functions import measures as M
from tankflow.schemas import REPORT_COLUMNS
from tankflow.settings import ReportSettings

PHASE_STAT_COLUMNS = [
    "first_ts", "last_ts", "level_mean", "level_min", "level_max", "roc_mean", "roc_min",
    "roc_max", "temp_mean", "temp_min", "temp_max", "total_volume", "kg_per_pct_mean",
    "density_mean", "discharge_pct_mean",
]


def phase_summary(cycles: DataFrame, more: list[str] = (), others: bool = False) -> DataFrame:
    """One row per ``(tank, run, event_id, event_type)`` with its statistics.

    Rows whose pump is neither 0 nor 1 belong to no phase; ``others`` keeps them,
    with a null ``event_type``.  Every statistic skips nulls.  ``tank_size`` (a per-run
    constant) is carried along, and ``more`` adds aggregates of the phase's rows.
    """
    typed = (cycles if others else cycles.where("pump IN (0, 1)")).selectExpr(
        "*", "CASE pump WHEN 0 THEN 'Discharge' WHEN 1 THEN 'Unloading' END AS event_type"
    )
    stats = [
        "min(ts) AS first_ts", "max(ts) AS last_ts",
        "avg(level) AS level_mean", "min(level) AS level_min", "max(level) AS level_max",
        "avg(level_roc) AS roc_mean", "min(level_roc) AS roc_min", "max(level_roc) AS roc_max",
        "avg(temp) AS temp_mean", "min(temp) AS temp_min", "max(temp) AS temp_max",
        "avg(usable_volume) AS total_volume", "avg(kg_per_pct) AS kg_per_pct_mean",
        "avg(density) AS density_mean", "avg(discharge_pct) AS discharge_pct_mean",
        "max(tank_size) AS tank_size", *more,
    ]
    return typed.groupBy("tank", "run", "event_id", "event_type").agg(*[F.expr(s) for s in stats])


def _measure_sql(settings: ReportSettings) -> list[str]:
    """The report's measures over a phase row joined with its tank factor, in kg."""
    seconds = M.phase_seconds_sql("first_ts", "last_ts")
    span = "(level_max - level_min)"
    mass = M.moved_mass_sql(span, "density_mean", "kg_per_pct_mean")
    quantity = M.moved_quantity_sql(span, "factor", mass)
    return [
        f"{seconds} AS seconds",
        f"{seconds} / 60.0D AS minutes",
        f"{seconds} / 3600.0D AS hours",
        f"{M.duration_label_sql(seconds)} AS duration_label",
        f"{M.approx_flow_rate_sql(span, 'tank_size', seconds)} AS approx_rate",
        f"try_divide({mass}, {seconds} / 60.0D) AS rate_per_minute",
        f"try_divide({mass}, {seconds} / 3600.0D) AS rate_per_hour",
        f"{quantity} AS quantity",
        f"{M.rail_spot_ratio_sql(quantity, 'event_type', settings.rail_divisor)} AS rail_spot_ratio",
    ]


def phase_measures(phases: DataFrame, factors: DataFrame, settings: ReportSettings) -> DataFrame:
    """Add the report's measures to phases, before any filter.

    Quantities and rates are still in kilograms here; ``report_columns``
    converts.  The tank factor table is one row per tank at most.
    """
    joined = phases.join(factors.select("tank", "factor"), "tank", "left")
    return joined.selectExpr("*", *_measure_sql(settings))


def report_columns(measured: DataFrame, settings: ReportSettings, extra: list[str] = ()) -> DataFrame:
    """Convert to tonnes, add week and site columns, select the 25 columns."""
    tonnes = float(settings.kg_per_tonne)
    converted = {c: f"{c} / {tonnes!r}D AS {c}" for c in
                 ["total_volume", "approx_rate", "quantity", "rate_per_hour", "rate_per_minute"]}
    site = settings.site.replace("'", "''")
    computed = {
        "site": f"'{site}' AS site",
        "plant_code": f"CAST({int(settings.plant_code)} AS INT) AS plant_code",
        "week": f"{M.sunday_week_sql('event_id')} AS week",
    }
    columns = [converted.get(c) or computed.get(c) or c for c in REPORT_COLUMNS]
    return measured.selectExpr(*columns, *extra)


def level_in_range_sql(settings: ReportSettings) -> str:
    lo, hi = settings.level_low, settings.level_high
    return " AND ".join(M.in_range_or_null_sql(c, lo, hi) for c in ["level_mean", "level_min", "level_max"])


def long_enough_sql(settings: ReportSettings) -> str:
    return f"minutes > {float(settings.min_minutes)!r}D"


def event_report(phases: DataFrame, factors: DataFrame, settings: ReportSettings, extra: list[str] = ()) -> DataFrame:
    """The 25-column report: phases longer than the minimum, levels in range."""
    measured = phase_measures(phases, factors, settings)
    kept = measured.where(f"({long_enough_sql(settings)}) AND {level_in_range_sql(settings)}")
    return report_columns(kept, settings, extra)


def audited_phases(phases: DataFrame, factors: DataFrame, settings: ReportSettings, extra: list[str] = ()) -> DataFrame:
    """Every phase with the report's columns and why the report drops it.

    ``drop_reason`` is ``short`` (not longer than the minimum), else
    ``level_range`` (a level statistic outside the valid range), else null:
    the phase is in the report.
    """
    measured = phase_measures(phases, factors, settings)
    reason = (
        f"CASE WHEN NOT coalesce({long_enough_sql(settings)}, false) THEN 'short' "
        f"WHEN NOT ({level_in_range_sql(settings)}) THEN 'level_range' END AS drop_reason"
    )
    return report_columns(measured, settings, extra=[reason, *extra])


def weekly_unload_summary(report: DataFrame) -> DataFrame:
    """Deliveries per tank and report week: count, tonnes and rail spots."""
    unloads = report.where("event_type = 'Unloading'")
    return unloads.groupBy("tank", "week").agg(
        F.expr("count(1) AS deliveries"),
        F.expr("sum(quantity) AS quantity_t"),
        F.expr("sum(rail_spot_ratio) AS rail_spots"),
        F.expr("min(event_id) AS first_event"),
    )


def daily_calibration(cycles: DataFrame) -> DataFrame:
    """Capacity and density statistics per tank and day the cycle started.

    Uses every row whatever the pump state; days with any missing statistic
    are dropped.  Values stay in kilograms.
    """
    stats = cycles.groupBy("tank", F.expr("to_date(event_id) AS day")).agg(
        *[F.expr(s) for s in [
            "avg(kg_per_pct) AS kg_per_pct_mean", "min(kg_per_pct) AS kg_per_pct_min",
            "max(kg_per_pct) AS kg_per_pct_max", "avg(usable_volume) AS usable_volume_mean",
            "min(usable_volume) AS usable_volume_min", "max(usable_volume) AS usable_volume_max",
            "avg(density) AS density_mean",
        ]]
    )
    return stats.dropna(how="any").selectExpr(
        "*", "year(day) AS year", "month(day) AS month", "dayofmonth(day) AS day_of_month"
    )
