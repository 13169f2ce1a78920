"""Runs: the per-tank series the transformation works on, in each mode.

A run is one tank's series for one UTC day (as the daily job cuts it), or
for a whole window.  Each builder returns readings ready for
:func:`tankflow.operators.cycles.run_series`: ``tank, run, pos, ts``, the
signal columns, ``bad``, ``has_extras`` and ``extra_pump``, restricted to
tanks that may report (listed, catalogued, no blank required tag).

The tank lists are small; they are combined by a single join of the config
with the catalog, and every eligibility rule is a per-row expression on that
join, so the plan carries one small broadcast instead of a cascade of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankflow.functions.parsing import ntz_sql, strip_text_sql
from tankflow.operators.catalog import REQUIRED_ROLES, ROLE_COLUMNS, catalog_roles, extra_pump_entries, is_blank
from tankflow.operators.grid import RunFrame
from tankflow.operators.payloads import failed_payload_days, payload_samples
from tankflow.operators.pumps import combine_pump_state, extra_pumps_at_rows, extra_pumps_on_grid, pump_tags
from tankflow.operators.readings import daily_positions, exact_time_readings, lab_readings_runs
from tankflow.operators.samples import type_samples
from tankflow.settings import ReportSettings
from tankflow.sources.tables import Tables, time_text_window

_REQUIRED_COLUMNS = [column for role, column in ROLE_COLUMNS if role in REQUIRED_ROLES]


def _blank_sql(column: str) -> str:
    return f"({column} IS NULL OR {strip_text_sql(column)} = '')"


def listed(tables: Tables) -> DataFrame:
    """Every listed tank with its catalog row (null tags when uncatalogued).

    ``in_catalog`` and ``tags_complete`` flag the two whole-tank rejections.
    """

    def build() -> DataFrame:
        catalog = tables.catalog.withColumn("in_catalog", F.lit(True))
        joined = tables.config.join(catalog, "tank", "left")
        complete = " AND ".join(f"NOT {_blank_sql(c)}" for c in _REQUIRED_COLUMNS)
        return joined.selectExpr(
            "*", "coalesce(in_catalog, false) AS catalogued", f"coalesce({complete}, false) AS tags_complete"
        ).drop("in_catalog")

    return tables.memo("listed", build)


def tank_rejects(tables: Tables) -> DataFrame:
    """Listed tanks that cannot report at all: ``tank, reason``.

    ``not_in_catalog`` when the catalog has no row for the tank,
    ``missing_tag`` when a required role's tag is null or blank.
    """
    reason = "CASE WHEN NOT catalogued THEN 'not_in_catalog' WHEN NOT tags_complete THEN 'missing_tag' END"
    return listed(tables).selectExpr("tank", f"{reason} AS reason").where("reason IS NOT NULL")


def _tanks(tables: Tables, only_eligible: bool) -> DataFrame:
    keep = "catalogued AND tags_complete" if only_eligible else "catalogued"
    return listed(tables).where(keep)


def eligible_tanks(tables: Tables) -> DataFrame:
    """Listed, catalogued tanks with every required tag named."""
    return _tanks(tables, True).select("tank")


def listed_tanks(tables: Tables) -> DataFrame:
    """Listed tanks that have a catalog entry, whatever their tags."""
    return _tanks(tables, False).select("tank")


def report_roles(tables: Tables, only_eligible: bool = True) -> DataFrame:
    """Matchable catalog roles (``tank, signal, tag``) of the tanks that may report."""
    rows = _tanks(tables, only_eligible).select("tank", *[c for _, c in ROLE_COLUMNS])
    return catalog_roles(rows).where(~is_blank("tag")).select("tank", "signal", "tag")


def report_config(tables: Tables, only_eligible: bool = True) -> DataFrame:
    """Tank config rows of the tanks that may report."""
    return _tanks(tables, only_eligible).select("tank", "extra_pumps", "list_position")


def sized(frame: RunFrame, tables: Tables) -> RunFrame:
    """The frame with the number of grid rows that the catalog's tanks have in it."""
    return frame.for_tanks(tables.memo("tank_count", tables.catalog.count))


def _window_raw(tables: Tables, frame: RunFrame) -> DataFrame:
    return tables.samples.where(time_text_window(F.col("time_stamp"), frame.start, frame.end))


def windowed_samples(tables: Tables, frame: RunFrame) -> DataFrame:
    """Typed samples of the frame's window; the time-text prefilter reaches
    the Parquet scan so other days are skipped before parsing."""
    return type_samples(_window_raw(tables, frame)).where(frame.in_window("ts"))


def role_samples(tables: Tables, frame: RunFrame, roles: DataFrame) -> DataFrame:
    """Typed samples of the window labelled with ``tank`` and ``signal``.

    The role join comes first, so only samples some tank reads are parsed.  The
    hand-kept lists are sent to the samples, which are not shuffled for it.
    """
    raw = _window_raw(tables, frame).join(F.broadcast(roles.select("tank", "signal", "tag")), "tag")
    return type_samples(raw, keep=["tank", "signal"]).where(_ends_in_window(frame))


def _ends_in_window(frame: RunFrame) -> str:
    """What is left to test of a time whose text lies in the window; Spark parses the text once per comparison."""
    return f"ts <= {ntz_sql(frame.end)}"


def pump_samples(tables: Tables, frame: RunFrame, config: DataFrame) -> DataFrame:
    """Typed samples of extra pump tags, labelled with ``tank`` and ``pump_pos``."""
    raw = _window_raw(tables, frame).join(F.broadcast(pump_tags(config)), "tag")
    # Naming pump_pos keeps the test behind the join, so times of other tags are not parsed.
    return type_samples(raw, keep=["tank", "pump_pos"]).where(f"CASE WHEN pump_pos >= 0 THEN {_ends_in_window(frame)} END")


def samples_of_runs(labelled: DataFrame, runs: DataFrame) -> DataFrame:
    """The labelled samples of the given tank-days (``tank, run``), which are sent to the samples.

    All these samples have a time.  Comparing it with ``=`` would make Spark test that
    for every stored sample, and parse the times of other tags too.
    """
    days = F.broadcast(runs.selectExpr("tank AS run_tank", "run AS run_day"))
    return labelled.join(days, F.expr("tank = run_tank AND to_date(ts) <=> run_day"), "left_semi")


def lab_runs(
    tables: Tables, settings: ReportSettings, daily: bool = True, only_eligible: bool = True,
    only_runs: DataFrame | None = None,
) -> DataFrame:
    """Lab-mode runs: every tank-day (or the whole window) on the lab grid.

    ``only_eligible`` leaves out tanks with a blank required tag; tanks must
    be listed and catalogued either way.  ``only_runs`` names the tank-days to
    build, all by default.
    """
    frame = sized(RunFrame.daily_runs(settings) if daily else RunFrame.one_run(settings), tables)
    config = report_config(tables, only_eligible)
    labelled = role_samples(tables, frame, report_roles(tables, only_eligible))
    pumps = pump_samples(tables, frame, config)
    if only_runs is not None:
        labelled, pumps = samples_of_runs(labelled, only_runs), samples_of_runs(pumps, only_runs)
    readings, extras = lab_readings_runs(labelled, frame), extra_pumps_on_grid(pumps, frame)
    return combine_pump_state(readings, extras, config)


def _first_pump_values(samples: DataFrame) -> DataFrame:
    """One value per extra-pump tag and second (lowest ``seq`` wins)."""
    first = "min(named_struct('seq', seq, 'value', CASE WHEN quality <> 0 THEN value END)) AS s"
    return samples.groupBy("tag", "ts").agg(F.expr(first)).selectExpr("tag", "ts", "s.value AS value")


def _rows_with_pumps(tagged: DataFrame, config: DataFrame, series_rows: int) -> DataFrame:
    """Places and times of the exact-time readings of those tanks that have extra pumps."""
    tanks = F.broadcast(pump_tags(config).select("tank").distinct())
    return daily_positions(exact_time_readings(tagged.join(tanks, "tank", "left_semi")), series_rows)


def raw_runs(tables: Tables, settings: ReportSettings) -> DataFrame:
    """Raw-mode runs: good samples at their own seconds, cut by UTC day."""
    frame = RunFrame.daily_runs(settings)
    config = report_config(tables)
    # Readings have no grid: there may be as many as samples, which are counted by their time text alone.
    most = _window_raw(tables, frame).count()
    tagged = role_samples(tables, frame, report_roles(tables)).where("quality = 3")
    readings = daily_positions(exact_time_readings(tagged), most)
    pumps = pump_samples(tables, frame, config).where("quality = 3")
    extras = extra_pumps_at_rows(_rows_with_pumps(tagged, config, most), _first_pump_values(pumps), config, most)
    return combine_pump_state(readings, extras, config)


def lab_payload_samples(tables: Tables) -> DataFrame:
    """Samples of readable lab-mode payloads, ordered by payload and place."""
    samples = payload_samples(tables.payloads).where(F.lower(F.col("mode")) == "lab")
    return samples.where(F.col("ts").isNotNull()).withColumn("seq", F.struct("payload_id", "pos"))


def payload_runs(tables: Tables, settings: ReportSettings) -> DataFrame:
    """Payload-mode runs: lab-mode responses aligned by timestamp, per UTC day.

    Runs whose required tag has only rejected payloads that day are dropped
    (see :func:`payload_failures`).
    """
    frame = sized(RunFrame.daily_runs(settings), tables)
    samples = lab_payload_samples(tables).where(frame.in_window("ts"))
    config = report_config(tables)
    tagged = samples.join(report_roles(tables), "tag")
    readings = daily_positions(exact_time_readings(tagged), frame.series_rows)
    readings = readings.join(payload_failures(tables), ["tank", "run"], "left_anti")
    pumps = samples.join(pump_tags(config).select("tag").distinct(), "tag", "left_semi")
    extras = extra_pumps_at_rows(readings, _first_pump_values(pumps), config, frame.series_rows)
    return combine_pump_state(readings, extras, config)


def payload_failures(tables: Tables) -> DataFrame:
    """``(tank, run)`` whose required tag had only rejected payloads that day."""
    roles = report_roles(tables).where(F.col("signal").isin(*REQUIRED_ROLES))
    failed = failed_payload_days(tables.payloads)
    return roles.join(failed, "tag").select("tank", F.col("day").alias("run")).distinct()
