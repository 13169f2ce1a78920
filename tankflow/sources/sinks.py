"""Writers of the files that a daily run leaves, in one folder per date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tankflow.schemas import REPORT_COLUMNS, REPORT_DISPLAY_NAMES

CSV_OPTIONS = {
    "header": "true",
    # Duration labels under an hour start with a space; keep it.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}


def display_report(report: DataFrame) -> DataFrame:
    """Report rows in file order with the published display names."""
    ordered = report.orderBy("run_date", "tank_order", "event_type", "event_id")
    named = [F.col(c).alias(n) for c, n in zip(REPORT_COLUMNS, REPORT_DISPLAY_NAMES)]
    return ordered.select(*named, "run_date")


def write_daily_csv(report: DataFrame, path: str, run_dates: list[date]) -> None:
    """Write the report as CSV under ``<path>/run_date=<date>/``.

    The folders of ``run_dates`` are replaced, with a header alone where the
    report has no rows; other dates' earlier output stays.  Rows are ordered by
    tank list position, Discharge before Unloading, then cycle start.
    """
    _replace_dates(display_report(report), path, run_dates)


def write_rejects(rejects: DataFrame, path: str, run_dates: list[date]) -> None:
    """Write the rejects table ``(tank, day, reason)`` under each of ``run_dates``."""
    _replace_dates(rejects, path, run_dates)


def write_days(rows: DataFrame, path: str, days: list[date]) -> None:
    """Write rows with a ``day`` as Parquet under ``<path>/day=<day>/``, replacing only ``days``."""
    _replace_dates(rows, path, days, "day", "parquet")


def _replace_dates(rows: DataFrame, path: str, dates: list[date], key: str = "run_date", kind: str = "csv") -> None:
    options = CSV_OPTIONS if kind == "csv" else {}
    seen = Observation()
    watched = rows.observe(seen, F.collect_set(key).alias("dates"))
    writer = watched.write.format(kind).mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.options(**options).partitionBy(key).save(path)
    empty = rows.sparkSession.createDataFrame([], rows.drop(key).schema)
    for one in sorted(set(dates) - set(seen.get["dates"] or [])):
        empty.write.format(kind).mode("overwrite").options(**options).save(f"{path}/{key}={one}")
