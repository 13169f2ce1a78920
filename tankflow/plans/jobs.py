"""Named jobs over a table root: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding ``tag_samples``, ``tag_payloads``,
``tank_catalog``, ``tank_config`` and ``tank_factors`` as Parquet.  Optional
keyword parameters default to the standard report window and grid.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankflow.operators import catalog as C
from tankflow.operators import samples as S
from tankflow.operators.cycles import filled_series, pump_cycles, run_series
from tankflow.operators.grid import RunFrame, resample_hold as hold_tags, resample_linear as interpolate_tags
from tankflow.operators.payloads import payload_ingest as ingest_payloads
from tankflow.operators.phases import phase_summary as summarise_phases
from tankflow.operators.phases import weekly_unload_summary as weekly_summary
from tankflow.operators.readings import (
    exact_time_readings,
    interpolated_readings as interpolate_readings,
    lab_readings_runs,
    position_aligned_readings as align_by_position,
    public_readings,
    raw_readings as align_raw,
)
from tankflow.plans import pipeline as P
from tankflow.plans import runs as R
from tankflow.schemas import CALIBRATION_COLUMNS, REPORT_COLUMNS
from tankflow.session import use_utc
from tankflow.settings import DEFAULT_SETTINGS, ReportSettings
from tankflow.sources.tables import Tables

DEFAULT_RUN_DATE = date(2026, 3, 2)


def _tables(spark: SparkSession, root: str) -> Tables:
    use_utc(spark)
    return Tables.load(spark, root)


# ---------------------------------------------------------------- samples


def sample_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed landed samples, one row per landing sequence number."""
    return S.parse_samples(_tables(spark, root).samples)


def sample_dedup(spark: SparkSession, root: str) -> DataFrame:
    """First-landed sample per tag and whole second."""
    return S.dedup_samples(S.type_samples(_tables(spark, root).samples))


def good_quality_samples(spark: SparkSession, root: str) -> DataFrame:
    """Quality-3 samples without the quality column."""
    return S.good_quality(S.parse_samples(_tables(spark, root).samples))


def masked_quality_samples(spark: SparkSession, root: str) -> DataFrame:
    """Every sample, with quality-0 values blanked."""
    return S.mask_bad_quality(S.parse_samples(_tables(spark, root).samples))


def previous_day_samples(spark: SparkSession, root: str, run_date: date = DEFAULT_RUN_DATE) -> DataFrame:
    """Samples of the day before ``run_date``."""
    return S.filter_previous_day(_tables(spark, root).samples, run_date)


def late_sample_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per tag and day, samples that landed after the day closed."""
    return S.late_sample_audit(_tables(spark, root).samples)


def tagged_samples(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated samples relabelled with their tank and signal role."""
    t = _tables(spark, root)
    return C.tagged_samples(S.dedup_samples(S.type_samples(t.samples)), t.catalog)


def catalog_signals(spark: SparkSession, root: str) -> DataFrame:
    """Catalog roles with blank / shared / unmatched / ok status."""
    t = _tables(spark, root)
    return C.catalog_signals(t.catalog, t.samples)


def extra_pump_list(spark: SparkSession, root: str) -> DataFrame:
    """Extra unload pumps per listed tank, marked when they have no data."""
    t = _tables(spark, root)
    return C.extra_pump_list(t.config, t.samples)


# ---------------------------------------------------------------- extraction


def lab_readings(spark: SparkSession, root: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Lab-mode readings of every catalog tank on one grid over the window."""
    t = _tables(spark, root)
    frame = R.sized(RunFrame.one_run(settings), t)
    return public_readings(lab_readings_runs(R.role_samples(t, frame, C.matchable_roles(t.catalog)), frame))


def raw_readings(spark: SparkSession, root: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Raw-mode readings: good samples aligned on their exact seconds."""
    t = _tables(spark, root)
    tagged = R.role_samples(t, RunFrame.one_run(settings), C.matchable_roles(t.catalog))
    return public_readings(align_raw(tagged, settings.span_start, settings.span_end))


def interpolated_readings(spark: SparkSession, root: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Interpolated-mode readings on the window's grid."""
    t = _tables(spark, root)
    frame = R.sized(RunFrame.one_run(settings), t)
    return interpolate_readings(R.role_samples(t, frame, C.matchable_roles(t.catalog)), frame)


def resample_hold(spark: SparkSession, root: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every tag on the window's grid, holding its last sample."""
    t = _tables(spark, root)
    frame = RunFrame.one_run(settings)
    return hold_tags(R.windowed_samples(t, frame), frame)


def resample_linear(spark: SparkSession, root: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every tag on the window's grid by time-weighted interpolation."""
    t = _tables(spark, root)
    frame = RunFrame.one_run(settings)
    deduped = S.dedup_samples(R.windowed_samples(t, frame))
    return interpolate_tags(deduped, frame)


def position_aligned_readings(spark: SparkSession, root: str, day: date = date(2026, 3, 1)) -> DataFrame:
    """Lab-mode pairing of a tank's tags by row position on one day."""
    t = _tables(spark, root)
    start = datetime(day.year, day.month, day.day)
    typed = R.windowed_samples(t, RunFrame(start, start + timedelta(days=1, seconds=-1), 120, True))
    return align_by_position(S.dedup_samples(typed), t.catalog, day)


def payload_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed samples of the readable landed JSON responses."""
    return ingest_payloads(_tables(spark, root).payloads)


def payload_readings(spark: SparkSession, root: str) -> DataFrame:
    """Per-tank readings from lab-mode JSON responses, aligned by timestamp."""
    t = _tables(spark, root)
    tagged = R.lab_payload_samples(t).join(C.matchable_roles(t.catalog).select("tank", "signal", "tag"), "tag")
    return public_readings(exact_time_readings(tagged))


# ---------------------------------------------------------------- transformation


def _daily_runs(spark: SparkSession, root: str, settings: ReportSettings, only_eligible: bool) -> DataFrame:
    return R.lab_runs(_tables(spark, root), settings, daily=True, only_eligible=only_eligible)


def combined_pump_state(spark: SparkSession, root: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Main and extra unload pumps combined per reading row of each tank-day."""
    filled = filled_series(_daily_runs(spark, root, settings, only_eligible=False))
    return filled.select("tank", F.col("run").alias("day"), "ts", "pump")


def filled_readings(spark: SparkSession, root: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Gap-filled tank-day series with lagged level and level change."""
    filled = filled_series(_daily_runs(spark, root, settings, only_eligible=False))
    return filled.select(
        "tank", "ts", "level", "temp", "density", "kilos", "gcas", "pump", "discharge_pct",
        "level_prev", "level_roc",
    )


def pump_cycles_job(spark: SparkSession, root: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Pump cycles of each tank-day: start flags and cycle ids."""
    cycles = pump_cycles(filled_series(_daily_runs(spark, root, settings, only_eligible=False)))
    return cycles.select("tank", "ts", "pump", "is_start", "event_id")


def tank_capacity(spark: SparkSession, root: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Mass per level percent, usable volume and the run's tank size."""
    series = run_series(_daily_runs(spark, root, settings, only_eligible=False))
    return series.select("tank", "ts", "kg_per_pct", "usable_volume", "tank_size")


def phase_summary(spark: SparkSession, root: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every discharge and unloading phase with its statistics, unfiltered."""
    phases = summarise_phases(run_series(_daily_runs(spark, root, settings, only_eligible=False)))
    return phases.drop("run", "tank_size")


def tank_quarantine(spark: SparkSession, root: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Tank-days left out of the report, with every reason that applies."""
    return P.quarantine(_tables(spark, root), settings)


def daily_calibration(spark: SparkSession, root: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Daily capacity and density calibration per tank."""
    runs = _daily_runs(spark, root, settings, only_eligible=True)
    return P.calibration_rows(runs).select(*CALIBRATION_COLUMNS)


# ---------------------------------------------------------------- reports


def tank_event_report(spark: SparkSession, root: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The 25-column event report of every tank-day in the window."""
    t = _tables(spark, root)
    runs = R.lab_runs(t, settings, daily=True)
    return P.report_rows(runs, t, settings).select(*REPORT_COLUMNS)


def raw_mode_event_report(spark: SparkSession, root: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The event report from raw-mode readings instead of the lab grid."""
    t = _tables(spark, root)
    return P.report_rows(R.raw_runs(t, settings), t, settings).select(*REPORT_COLUMNS)


def payload_event_report(spark: SparkSession, root: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The event report from the landed JSON responses."""
    t = _tables(spark, root)
    return P.report_rows(R.payload_runs(t, settings), t, settings).select(*REPORT_COLUMNS)


def span_event_report(spark: SparkSession, root: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The event report over each tank's whole window as one series."""
    t = _tables(spark, root)
    runs = R.lab_runs(t, settings, daily=False)
    return P.report_rows(runs, t, settings).select(*REPORT_COLUMNS)


def phase_measures(spark: SparkSession, root: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every phase with the report's measures and its drop reason."""
    t = _tables(spark, root)
    return P.audit_rows(R.lab_runs(t, settings, daily=True), t, settings)


def weekly_unload_summary(spark: SparkSession, root: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Deliveries per tank and report week."""
    return weekly_summary(tank_event_report(spark, root, settings))
