"""Fixed-interval grids: holding and interpolating irregular samples.

A run is one series cut out of the history: a tank's UTC day, or a whole
window.  Within a run, grid instant ``k`` is ``run_start + k * interval``.
A sample at ``ts`` can only be seen by grid instants at or after it, so it is
assigned to slot ``ceil((ts - run_start) / interval)``.

Per slot only the latest (and, for interpolation, the earliest) sample
matters, so samples are first reduced with an ordinary grouped aggregate
that combines map-side: a tag with a third of all rows shrinks to one row per
slot before anything is shuffled.  One window pass over the reduced slots then
carries values forward and an ``explode`` lays out the empty slots, with no
join and no unbounded-following frame.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tankflow.functions.parsing import ntz_sql
from tankflow.operators.series import spread_runs
from tankflow.settings import ReportSettings


@dataclass(frozen=True)
class RunFrame:
    """How samples are cut into runs and where each run's grid lies.

    ``daily`` runs are the UTC days from ``start``'s date to ``end``'s date,
    each 00:00:00 to 23:59:59.  Otherwise the whole ``[start, end]`` window is
    one run, keyed by ``start``'s date.  ``series_rows`` is about how many rows the
    series of all tanks have, 0 if unknown; large numbers are dealt out to more tasks.
    """

    start: datetime
    end: datetime
    interval_s: int
    daily: bool
    series_rows: int = 0

    @classmethod
    def daily_runs(cls, settings: ReportSettings) -> "RunFrame":
        first = datetime.combine(settings.span_start.date(), datetime.min.time())
        last = datetime.combine(settings.span_end.date(), datetime.min.time())
        return cls(first, last + timedelta(days=1, seconds=-1), settings.interval_s, True)

    @classmethod
    def one_run(cls, settings: ReportSettings) -> "RunFrame":
        return cls(settings.span_start, settings.span_end, settings.interval_s, False)

    def for_tanks(self, tanks: int) -> "RunFrame":
        """The same runs, with the grid rows that so many tanks have."""
        days = (self.end.date() - self.start.date()).days + 1 if self.daily else 1
        return replace(self, series_rows=tanks * days * (self.last_slot + 1))

    def in_window_sql(self, ts: str = "ts") -> str:
        return f"{ts} BETWEEN {ntz_sql(self.start)} AND {ntz_sql(self.end)}"

    def in_window(self, ts: str = "ts") -> Column:
        return F.expr(self.in_window_sql(ts))

    def run_sql(self, ts: str = "ts") -> str:
        return f"to_date({ts})" if self.daily else f"DATE '{self.start.date().isoformat()}'"

    def run_start_sql(self, run: str = "run") -> str:
        return f"CAST({run} AS TIMESTAMP_NTZ)" if self.daily else ntz_sql(self.start)

    def run_keys(self, series: str = "tank") -> list[str]:
        """Columns that tell runs apart; a whole window is one run, whose ``run`` is the same everywhere."""
        return [series, "run"] if self.daily else [series]

    @property
    def last_slot(self) -> int:
        length = 86399 if self.daily else int((self.end - self.start).total_seconds())
        return length // self.interval_s

    def slot_sql(self, ts: str = "ts", run: str = "run") -> str:
        step = self.interval_s
        offset = f"timestampdiff(SECOND, {self.run_start_sql(run)}, {ts})"
        return f"CAST(floor(({offset} + {step - 1}) / {step}) AS BIGINT)"

    def grid_ts_sql(self, run: str = "run", slot: str = "slot") -> str:
        return f"{self.run_start_sql(run)} + make_dt_interval(0, 0, 0, {slot} * {self.interval_s})"

    def grid_ts(self, run: str = "run", slot: str = "slot") -> Column:
        return F.expr(self.grid_ts_sql(run, slot))

    def assign(self, samples: DataFrame) -> DataFrame:
        """Keep samples inside the window and add ``run`` and ``slot``."""
        return self.place(samples.where(self.in_window()))

    def place(self, samples: DataFrame) -> DataFrame:
        """Add ``run`` and ``slot`` to samples that all lie inside the window."""
        return samples.selectExpr("*", f"{self.run_sql()} AS run").selectExpr("*", f"{self.slot_sql()} AS slot")


def fill_grid(
    slotted: DataFrame,
    keys: list[str],
    frame: RunFrame,
    hold: list[str],
    ahead: list[str] = (),
    carry: list[str] = (),
) -> DataFrame:
    """Expand per-slot rows to every grid slot of each run.

    ``slotted`` has one row per ``keys`` group and occupied ``slot``.  For
    each column in ``hold`` the result carries the latest non-null value at or
    before the slot (null before the first).  For each column in ``ahead``
    it carries, as ``<col>_next``, the first non-null value in a strictly later
    occupied slot.  ``carry`` columns are copied from the occupied row.  Every
    group spans slots ``0 .. frame.last_slot``; slots past the grid only mark
    the group as present.
    """
    part = ", ".join(keys)
    order = f"PARTITION BY {part} ORDER BY slot"
    past = f"OVER ({order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    later = f"OVER (PARTITION BY {part} ORDER BY slot DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    k = frame.last_slot
    spans = slotted.selectExpr(
        *keys,
        "slot AS occupied",
        f"CAST(CASE WHEN row_number() OVER ({order}) = 1 THEN 0 ELSE slot END AS BIGINT) AS lo",
        f"CAST(least(coalesce(lead(slot) OVER ({order}) - 1, {k}), {k}) AS BIGINT) AS hi",
        *[f"last({c}, true) {past} AS {c}" for c in hold],
        *[f"last({c}, true) {later} AS {c}_next" for c in ahead],
        *carry,
    )
    grid = spans.selectExpr(
        "*", "explode(CASE WHEN lo <= hi THEN sequence(lo, hi) ELSE CAST(array() AS ARRAY<BIGINT>) END) AS slot"
    )
    return grid.selectExpr(
        *keys,
        "slot",
        *[f"CASE WHEN slot >= occupied THEN {c} END AS {c}" for c in hold],
        *[f"{c}_next" for c in ahead],
        *[f"CASE WHEN slot = occupied THEN {c} END AS {c}" for c in carry],
    )


def latest_sample_sql(keep: str | None = None) -> str:
    """The per-slot winner: greatest ``ts``, then lowest ``seq``.

    Ordering structs field by field makes ``max`` pick exactly that row, which
    also de-duplicates replays and same-second resends in the same pass.
    """
    sample = (
        "named_struct('ts', ts, 'nseq', -seq, 'value', value, 'value_text', value_text, "
        "'quality', quality, 'bad_text', bad_text)"
    )
    return sample if keep is None else f"CASE WHEN {keep} THEN {sample} END"


def interpolate_at_sql(prev: str, nxt: str, at: str) -> str:
    """Time-weighted value at ``at`` between ``prev`` and ``nxt`` samples.

    A sample exactly at ``at`` wins; otherwise both neighbours are needed.
    """
    span = f"timestampdiff(SECOND, {prev}.ts, {nxt}.ts)"
    part = f"timestampdiff(SECOND, {prev}.ts, {at})"
    blend = f"{prev}.value + try_divide(({nxt}.value - {prev}.value) * {part}, CAST({span} AS DOUBLE))"
    return (
        f"CASE WHEN {prev}.ts = {at} THEN {prev}.value "
        f"WHEN {prev} IS NOT NULL AND {nxt} IS NOT NULL THEN {blend} END"
    )


def resample_hold(typed: DataFrame, frame: RunFrame) -> DataFrame:
    """Every tag on the grid, holding its last sample (any quality).

    ``typed`` is typed samples; replays and same-second resends are resolved
    by the per-slot winner rule.
    """
    slotted = (
        frame.assign(typed.where("ts IS NOT NULL"))
        .groupBy("tag", "run", "slot")
        .agg(F.expr(f"max({latest_sample_sql()}) AS s"))
    )
    grid = fill_grid(spread_runs(slotted, frame.run_keys("tag")), ["tag", "run"], frame, hold=["s"])
    return grid.selectExpr(
        "tag",
        f"{frame.grid_ts_sql()} AS ts",
        "s.ts AS sample_ts",
        "s.value AS value",
        "s.value_text AS value_text",
        "s.quality AS quality",
    )


def resample_linear(deduped: DataFrame, frame: RunFrame) -> DataFrame:
    """Every tag on the grid by time-weighted interpolation.

    ``deduped`` must already hold one row per ``(tag, ts)``; rows without a
    numeric value are skipped.  Null before the first and after the last
    sample.
    """
    usable = frame.assign(deduped.where("value IS NOT NULL"))
    slotted = usable.groupBy("tag", "run", "slot").agg(
        F.expr("max(named_struct('ts', ts, 'value', value)) AS last"),
        F.expr("min(named_struct('ts', ts, 'value', value)) AS first"),
    )
    grid = fill_grid(spread_runs(slotted, frame.run_keys("tag")), ["tag", "run"], frame, hold=["last"], ahead=["first"])
    at = frame.grid_ts_sql()
    return grid.selectExpr("tag", f"{at} AS ts", f"{interpolate_at_sql('last', 'first_next', at)} AS value")
