"""Column functions of the report's arithmetic and labels.

Every variable divisor goes through ``try_divide`` so a zero level or a
one-row phase gives null instead of an error or an infinity.  Each function
takes the SQL text of its inputs (column names or expressions); the ``*_sql``
forms return SQL text for composing larger expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def kg_per_pct_sql(kilos: str, level: str) -> str:
    """Mass per level percent; null for a zero or missing level."""
    return f"try_divide({kilos}, {level})"


def usable_volume_sql(kilos: str, level: str) -> str:
    """Mass the whole tank would hold at 100 percent."""
    return f"try_divide({kilos}, {level}) * 100.0D"


def phase_seconds_sql(first_ts: str, last_ts: str) -> str:
    """Seconds from a phase's first to its last row; a one-row phase lasts 0."""
    return f"CAST(timestampdiff(SECOND, {first_ts}, {last_ts}) AS DOUBLE)"


def duration_label_sql(seconds: str) -> str:
    """``'1 hours 30 minutes'``, or ``' 22 minutes'`` under an hour.

    Hours and minutes are truncated.  The leading space under an hour and the
    plural without a singular are part of the published format.
    """
    hours = f"floor({seconds} / 3600.0D)"
    minutes = f"floor({seconds} / 60.0D) % 60"
    return (
        f"concat(CASE WHEN {hours} > 0 THEN concat(CAST({hours} AS STRING), ' hours') ELSE '' END, "
        f"' ', CAST({minutes} AS STRING), ' minutes')"
    )


def approx_flow_rate_sql(span: str, tank_size: str, seconds: str) -> str:
    """Approximate rate per minute from the level span and the tank size."""
    return f"try_divide({span} / 100.0D * {tank_size}, {seconds}) * 60.0D"


def moved_mass_sql(span: str, density_mean: str, kg_per_pct_mean: str) -> str:
    """Mass moved in a phase: span times mean density times mean kg per percent."""
    return f"{span} * {density_mean} * {kg_per_pct_mean}"


def moved_quantity_sql(span: str, factor: str, mass: str) -> str:
    """A fixed tank factor replaces the mass estimate where the tank has one."""
    return f"CASE WHEN {factor} IS NOT NULL THEN {span} * {factor} ELSE {mass} END"


def rail_spot_ratio_sql(quantity: str, event_type: str, divisor: float) -> str:
    """Unloaded kilograms over one rail car; 0 for draw-downs and unknowns."""
    return f"coalesce(CASE WHEN {event_type} = 'Unloading' THEN try_divide({quantity}, {float(divisor)!r}D) END, 0.0D)"


def sunday_week_sql(ts: str) -> str:
    """Week of the year as text ``00``-``53``; weeks begin on Sunday.

    Days before the year's first Sunday are week ``00`` (the C ``%U`` rule,
    which ISO ``weekofyear`` does not follow).
    """
    return f"lpad(CAST(floor((dayofyear({ts}) + 7 - dayofweek({ts})) / 7) AS STRING), 2, '0')"


def in_range_or_null_sql(value: str, low: float, high: float) -> str:
    """True when ``value`` lies in ``[low, high]``; missing values pass."""
    return f"coalesce({value} BETWEEN {float(low)!r}D AND {float(high)!r}D, true)"


def duration_label(seconds: str) -> Column:
    return F.expr(duration_label_sql(seconds))


def sunday_week(ts: str) -> Column:
    return F.expr(sunday_week_sql(ts))


def kg_per_pct(kilos: str, level: str) -> Column:
    return F.expr(kg_per_pct_sql(kilos, level))
