"""Run parameters of the tank reports.

Every threshold the report applies is a parameter here instead of a literal in
the operators, so a site can change them without touching the plan.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta


@dataclass(frozen=True)
class ReportSettings:
    """Window, grid and business constants of one report run."""

    # Data window of the history that is reported on, both ends included.
    span_start: datetime = datetime(2026, 2, 25, 0, 0, 0)
    span_end: datetime = datetime(2026, 3, 3, 23, 59, 59)
    # Sampling interval of the lab-mode grid, in seconds.
    interval_s: int = 120
    # Site label and plant code written on every report row.
    site: str = "Lima"
    plant_code: int = 1702
    # Phases must last strictly longer than this many minutes.
    min_minutes: float = 20.0
    # Kilograms of one rail car, used for the rail-spot ratio.
    rail_divisor: float = 79000.0
    # Valid level range in percent; null levels are kept.
    level_low: float = 0.0
    level_high: float = 100.0
    # Kilograms per tonne, for the report's tonne columns.
    kg_per_tonne: float = 1000.0

    def with_window(self, start: datetime, end: datetime) -> "ReportSettings":
        return replace(self, span_start=start, span_end=end)

    def for_day(self, day: date) -> "ReportSettings":
        """Settings whose window is the single UTC day ``day``."""
        start = datetime(day.year, day.month, day.day)
        return self.with_window(start, start + timedelta(days=1, seconds=-1))

    def days(self) -> list[date]:
        """The UTC days the window touches, in order."""
        first, last = self.span_start.date(), self.span_end.date()
        return [first + timedelta(days=i) for i in range((last - first).days + 1)]


DEFAULT_SETTINGS = ReportSettings()
