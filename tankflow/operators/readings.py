"""Extraction: per-tank readings from tag samples, in each retrieval mode.

Readings have one row per tank and time with the standard signal columns
(level, temp, density, kilos, gcas, pump, discharge_pct).  Internally every
reading also carries its run key (``run``), its 1-based row position in the
run (``pos``) and ``bad``: whether a numeric value it took came from bad text.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tankflow.functions.parsing import ntz_literal, ntz_sql
from tankflow.operators.catalog import NUMERIC_ROLES, ROLE_COLUMNS, tag_samples_by_role
from tankflow.operators.grid import RunFrame, fill_grid, interpolate_at_sql, latest_sample_sql
from tankflow.operators.series import spread_runs
from tankflow.schemas import READING_COLUMNS

ROLES = [role for role, _ in ROLE_COLUMNS]
# Reading column fed by each role.
ROLE_TO_COLUMN = {
    "temp": "temp",
    "level": "level",
    "pump": "pump",
    "density": "density",
    "kilos": "kilos",
    "gcas": "gcas",
    "discharge": "discharge_pct",
}


def _signal_sql(pick) -> list[str]:
    """Reading columns in standard order, as SQL, from a role -> SQL function."""
    by_column = {ROLE_TO_COLUMN[role]: f"{pick(role)} AS {ROLE_TO_COLUMN[role]}" for role in ROLES}
    return [by_column[c] for c in READING_COLUMNS[2:]]


def _bad_sql(taken) -> str:
    """True when a numeric role took a bad-text value from a usable sample."""
    return " OR ".join(f"coalesce({taken(role)}, false)" for role in NUMERIC_ROLES)


def _is_role(role: str) -> str:
    return f"signal = '{role}'"


def _value_sql(role: str, struct: str) -> str:
    """The reading a held sample gives: its value (text for gcas), null for quality 0."""
    field = "value_text" if role == "gcas" else "value"
    return f"CASE WHEN {struct}.quality <> 0 THEN {struct}.{field} END"


def _took_bad_sql(struct: str) -> str:
    return f"({struct}.quality <> 0 AND {struct}.bad_text)"


def lab_readings_runs(role_samples: DataFrame, frame: RunFrame) -> DataFrame:
    """Lab mode: each role held onto the run's grid, quality-0 values blanked.

    ``role_samples`` are typed samples of the frame's window, labelled with ``tank`` and ``signal``.
    Grid instant ``g`` takes the latest sample at or before ``g`` within the
    run (nothing before the run's start); a quality-0 winner gives null.  A
    tank has rows in a run when any of its role tags has a sample in the
    run's window.
    """
    samples = frame.place(role_samples)
    winners = [F.expr(f"max({latest_sample_sql(_is_role(role))}) AS {role}") for role in ROLES]
    # Of each winner only what its reading needs goes on into the long series.
    taken = [
        f"CASE WHEN {role} IS NOT NULL THEN named_struct('reading', {_value_sql(role, role)}, 'bad', "
        f"{_took_bad_sql(role)}) END AS {role}"
        for role in ROLES
    ]
    slotted = samples.groupBy("tank", "run", "slot").agg(*winners).selectExpr("tank", "run", "slot", *taken)
    grid = fill_grid(spread_runs(slotted, frame.run_keys(), frame.series_rows), ["tank", "run"], frame, hold=ROLES)
    return grid.selectExpr(
        "tank",
        f"{frame.grid_ts_sql()} AS ts",
        *_signal_sql(lambda role: f"{role}.reading"),
        "run",
        "slot + 1 AS pos",
        f"{_bad_sql(lambda role: f'{role}.bad')} AS bad",
    )


def exact_time_readings(tagged: DataFrame) -> DataFrame:
    """Align role samples on their exact seconds into one row per tank and ts.

    ``tagged`` holds role-labelled samples (``tank``, ``signal``, ``ts``,
    ``seq``, ``value``, ``value_text``, ``quality``, ``bad_text``).  Per role
    the lowest ``seq`` at a second wins; a quality-0 winner gives null.  One
    grouped aggregate both de-duplicates and pivots, combining map-side.
    """
    sample = "named_struct('seq', seq, 'value', value, 'value_text', value_text, 'quality', quality, 'bad_text', bad_text)"
    firsts = [F.expr(f"min(CASE WHEN signal = '{role}' THEN {sample} END) AS {role}") for role in ROLES]
    aligned = tagged.groupBy("tank", "ts").agg(*firsts)
    return aligned.selectExpr(
        "tank", "ts", *_signal_sql(lambda role: _value_sql(role, role)), f"{_bad_sql(_took_bad_sql)} AS bad"
    )


def raw_readings(role_samples: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Raw mode: good (quality 3) role samples aligned on their exact seconds."""
    good = role_samples.where(f"quality = 3 AND ts BETWEEN {ntz_sql(start)} AND {ntz_sql(end)}")
    return exact_time_readings(good)


def daily_positions(readings: DataFrame, series_rows: int = 0) -> DataFrame:
    """Cut exact-time readings, about ``series_rows`` of them, into UTC-day runs with 1-based row positions."""
    with_run = spread_runs(readings.selectExpr("*", "to_date(ts) AS run"), ["tank", "run"], series_rows)
    return with_run.selectExpr("*", "row_number() OVER (PARTITION BY tank, run ORDER BY ts) AS pos")


def interpolated_readings(role_samples: DataFrame, frame: RunFrame) -> DataFrame:
    """Interpolated mode: good samples interpolated in time onto the grid.

    Numeric roles use time-weighted interpolation between the nearest earlier
    and later good samples (null when either is missing); gcas holds the text
    of the latest good sample.
    """
    samples = frame.assign(role_samples.where("quality = 3 AND ts IS NOT NULL"))
    numeric = [r for r in ROLES if r != "gcas"]
    is_numeric_value = "(signal IN ({}) AND value IS NOT NULL)".format(", ".join(f"'{r}'" for r in numeric))
    aggs = []
    for role in numeric:
        keep = f"signal = '{role}' AND value IS NOT NULL"
        aggs.append(F.expr(f"max(CASE WHEN {keep} THEN named_struct('ts', ts, 'nseq', -seq, 'value', value) END) AS {role}_last"))
        aggs.append(F.expr(f"min(CASE WHEN {keep} THEN named_struct('ts', ts, 'seq', seq, 'value', value) END) AS {role}_first"))
    aggs.append(F.expr(f"max({latest_sample_sql(_is_role('gcas'))}) AS gcas_last"))
    aggs.append(F.expr(f"max({is_numeric_value}) AS has_value"))
    slotted = samples.where(f"{is_numeric_value} OR signal = 'gcas'").groupBy("tank", "run", "slot").agg(*aggs)
    # Decided before the grid is laid: a value after its last instant counts too.
    dealt = spread_runs(slotted, frame.run_keys(), frame.series_rows)
    present = dealt.selectExpr("*", "max(coalesce(has_value, false)) OVER (PARTITION BY tank, run) AS present")
    grid = fill_grid(
        present.where("present").drop("present", "has_value"),
        ["tank", "run"],
        frame,
        hold=[f"{r}_last" for r in numeric] + ["gcas_last"],
        ahead=[f"{r}_first" for r in numeric],
    )
    at = frame.grid_ts_sql()

    def value(role: str) -> str:
        if role == "gcas":
            return "gcas_last.value_text"
        return interpolate_at_sql(f"{role}_last", f"{role}_first_next", at)

    return grid.selectExpr("tank", f"{at} AS ts", *_signal_sql(value))


def position_aligned_readings(deduped: DataFrame, catalog: DataFrame, day: date) -> DataFrame:
    """Pair each tank's six required tags by row position on one UTC day.

    The first non-empty role sets the row count; the last non-empty role
    supplies the timestamps.  Values of quality-0 samples are blanked.
    """
    start = datetime(day.year, day.month, day.day)
    end = start + timedelta(days=1, seconds=-1)
    required = [(i, role, col) for i, (role, col) in enumerate(ROLE_COLUMNS) if role != "discharge"]
    roles = catalog.select(
        "tank",
        F.inline(F.array(*[
            F.struct(F.lit(role).alias("signal"), F.col(col).alias("tag"), F.lit(i).alias("role_pos"))
            for i, role, col in required
        ])),
    ).where(F.col("tag").isNotNull())
    day_samples = deduped.where(F.col("ts").between(ntz_literal(start), ntz_literal(end)))
    by_tank = Window.partitionBy("tank")
    numbered = day_samples.join(roles, "tag").select(
        "*",
        F.min("role_pos").over(by_tank).alias("count_role"),
        F.max("role_pos").over(by_tank).alias("ts_role"),
    ).withColumn("position", F.row_number().over(Window.partitionBy("tank", "role_pos").orderBy("ts")))
    masked_value = F.when(F.col("quality") != 0, F.col("value"))
    masked_text = F.when(F.col("quality") != 0, F.col("value_text"))
    cells = numbered.groupBy("tank", "position").agg(
        *[
            F.max(F.when(F.col("signal") == role, masked_text if role == "gcas" else masked_value)).alias(role)
            for _, role, _ in required
        ],
        F.max(F.when(F.col("role_pos") == F.col("ts_role"), F.col("ts"))).alias("ts"),
        F.max(F.col("role_pos") == F.col("count_role")).alias("counted"),
    )
    return cells.where("counted").select(
        "tank",
        F.col("position").cast("int").alias("position"),
        "ts",
        F.col("level").cast("double").alias("level"),
        F.col("temp").cast("double").alias("temp"),
        F.col("density").cast("double").alias("density"),
        F.col("kilos").cast("double").alias("kilos"),
        F.col("gcas").cast("string").alias("gcas"),
        F.col("pump").cast("double").alias("pump"),
        F.lit(None).cast("double").alias("discharge_pct"),
    )


def public_readings(readings: DataFrame) -> DataFrame:
    """Readings with the standard columns only."""
    return readings.select(*READING_COLUMNS)
