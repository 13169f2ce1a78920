"""Window building blocks for per-run series.

All windows are partitioned by the run keys (tank and run) and ordered by the
row position, so consecutive steps share one exchange.  Frames that look
ahead are written as backward frames over the reversed order: Spark evaluates
a growing frame incrementally, while a current-row-to-unbounded-following
frame is re-evaluated per row.

Expressions are composed as SQL text and handed to Spark once per column,
which keeps plan construction cheap however many columns are filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Rows of long series that one task sorts comfortably in memory.
TASK_ROWS = 250_000


def spread_runs(rows: DataFrame, keys: list[str], series_rows: int = 0) -> DataFrame:
    """Deal rows out by run, into all of the session's shuffle partitions or more.

    A run's few stored rows become a long series.  Left to itself, Spark merges
    partitions by their size before that, and one task then sorts far more rows
    than its memory holds.  ``series_rows`` says about how many rows all series
    will have: the partitions grow with it, so that a task's share does not.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(partitions, -(-series_rows // TASK_ROWS)), *keys)


def over(keys: list[str], order: str = "pos", reverse: bool = False, frame: str | None = "past") -> str:
    """``OVER (...)`` text: the run's rows in order (or reversed).

    ``frame`` is ``past`` (first row to current), ``before`` (first row to the
    previous one) or ``None`` (no frame, as ranking and offset functions need).
    """
    spec = f"PARTITION BY {', '.join(keys)} ORDER BY {order}{' DESC' if reverse else ''}"
    if frame == "past":
        spec += " ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    elif frame == "before":
        spec += " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"OVER ({spec})"


def whole_sql(keys: list[str]) -> str:
    """``OVER (...)`` text for the entire run, evaluated once per partition."""
    return f"OVER (PARTITION BY {', '.join(keys)})"


def forward_fill_sql(col: str, keys: list[str], order: str = "pos") -> str:
    return f"last({col}, true) {over(keys, order)}"


def backward_fill_sql(col: str, keys: list[str], order: str = "pos") -> str:
    return f"last({col}, true) {over(keys, order, reverse=True)}"


def forward_fill(col: str, keys: list[str], order: str = "pos") -> Column:
    """Last known value at or before each row, without limit."""
    return F.expr(forward_fill_sql(col, keys, order))


def backward_fill(col: str, keys: list[str], order: str = "pos") -> Column:
    """Next known value at or after each row."""
    return F.expr(backward_fill_sql(col, keys, order))


def known_point_sql(col: str, keys: list[str], order: str = "pos", reverse: bool = False) -> str:
    """Place ``p`` and value ``v`` of the last known value at or before each row, or of the next if ``reverse``."""
    point = f"CASE WHEN {col} IS NOT NULL THEN named_struct('p', {order}, 'v', {col}) END"
    return f"(last({point}, true) {over(keys, order, reverse)})"


def interpolate_by_position_sql(
    col: str, keys: list[str], order: str = "pos", before: str | None = None, after: str | None = None
) -> str:
    """``before`` and ``after`` name columns that hold the last and the next known points already."""
    before = before or known_point_sql(col, keys, order)
    after = after or known_point_sql(col, keys, order, reverse=True)
    blend = f"{before}.v + ({after}.v - {before}.v) * ({order} - {before}.p) / ({after}.p - {before}.p)"
    return f"coalesce({col}, CASE WHEN {after} IS NOT NULL THEN {blend} END, {before}.v)"


def interpolate_by_position(col: str, keys: list[str], order: str = "pos") -> Column:
    """Linear fill by row position, as the report has always filled gaps.

    A null at position ``k`` between known values at ``i < k < j`` becomes
    ``v_i + (v_j - v_i)(k - i)/(j - i)``; nulls before the first known value
    stay null, nulls after the last take it.  Known values never change.
    Spacing in time is deliberately ignored.
    """
    return F.expr(interpolate_by_position_sql(col, keys, order))
