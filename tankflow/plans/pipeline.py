"""The transformation chain shared by every report: runs to phases.

``derive`` turns prepared runs into per-row series; ``report_rows`` turns
them into report rows.  Runs that took bad text are dropped here, all or
nothing per run, so other tanks are unaffected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankflow.operators.catalog import REQUIRED_ROLES, catalog_roles, is_blank
from tankflow.operators.cycles import run_series
from tankflow.operators.phases import audited_phases, daily_calibration, event_report, phase_summary
from tankflow.plans.runs import eligible_tanks, lab_runs, tank_rejects
from tankflow.settings import ReportSettings
from tankflow.sources.tables import Tables


def good_series(runs: DataFrame) -> DataFrame:
    """Derived series of runs that took no bad text."""
    return run_series(runs).where(~F.col("bad_run"))


def report_rows(runs: DataFrame, tables: Tables, settings: ReportSettings) -> DataFrame:
    """Report rows (25 columns plus ``run``) of runs that may report."""
    phases = phase_summary(good_series(runs))
    return event_report(phases, tables.factors, settings, extra=["run"])


def audit_rows(runs: DataFrame, tables: Tables, settings: ReportSettings) -> DataFrame:
    phases = phase_summary(good_series(runs))
    return audited_phases(phases, tables.factors, settings)


def calibration_rows(runs: DataFrame) -> DataFrame:
    return daily_calibration(good_series(runs))


def quarantine(tables: Tables, settings: ReportSettings) -> DataFrame:
    """Rejects table ``(tank, day, reason)`` for the listed tanks.

    ``not_in_catalog`` and ``missing_tag`` reject a tank on every day of the
    window; ``bad_text`` rejects a tank-day whose lab readings took a value
    that is neither a number nor NaN from a usable sample.
    """
    days = F.explode(F.sequence(F.lit(settings.span_start.date()), F.lit(settings.span_end.date())))
    whole = tank_rejects(tables).select("tank", days.alias("day"), "reason")
    runs = lab_runs(tables, settings, daily=True, only_eligible=False)
    bad = runs.groupBy("tank", "run").agg(F.max("bad").alias("bad")).where("bad").select(
        "tank", F.col("run").alias("day"), F.lit("bad_text").alias("reason")
    )
    return whole.unionByName(bad)


__all__ = [
    "REQUIRED_ROLES", "catalog_roles", "is_blank", "eligible_tanks", "good_series",
    "report_rows", "audit_rows", "calibration_rows", "quarantine",
]
