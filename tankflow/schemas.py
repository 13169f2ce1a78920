"""Declared schemas of every input and the column lists of the outputs."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


TAG_SAMPLES = _schema(
    ("seq", LongType()),
    ("tag", StringType()),
    ("time_stamp", StringType()),
    ("value", StringType()),
    ("quality", IntegerType()),
    ("received_at", TimestampNTZType()),
)

TAG_PAYLOADS = _schema(
    ("payload_id", LongType()),
    ("tag", StringType()),
    ("mode", StringType()),
    ("interval_ms", IntegerType()),
    ("request_start", TimestampNTZType()),
    ("request_end", TimestampNTZType()),
    ("fetched_at", TimestampNTZType()),
    ("body", StringType()),
)

TANK_CATALOG = _schema(
    ("tank", StringType()),
    ("temp_tag", StringType()),
    ("level_tag", StringType()),
    ("pump_tag", StringType()),
    ("density_tag", StringType()),
    ("kilos_tag", StringType()),
    ("gcas_tag", StringType()),
    ("discharge_tag", StringType()),
)

TANK_CONFIG = _schema(
    ("tank", StringType()),
    ("extra_pumps", StringType()),
    ("list_position", IntegerType()),
)

TANK_FACTORS = _schema(("tank", StringType()), ("factor", DoubleType()))

TAG_SITES = _schema(("tag", StringType()), ("site", StringType()), ("plant_code", IntegerType()))

TABLES = {
    "tag_samples": TAG_SAMPLES,
    "tag_payloads": TAG_PAYLOADS,
    "tank_catalog": TANK_CATALOG,
    "tank_config": TANK_CONFIG,
    "tank_factors": TANK_FACTORS,
    "tag_sites": TAG_SITES,
}

# Per-tank readings, the input of the transformation.
READING_COLUMNS = [
    "tank", "ts", "level", "temp", "density", "kilos", "gcas", "pump", "discharge_pct",
]

READINGS = _schema(
    ("tank", StringType()),
    ("ts", TimestampNTZType()),
    ("level", DoubleType()),
    ("temp", DoubleType()),
    ("density", DoubleType()),
    ("kilos", DoubleType()),
    ("gcas", StringType()),
    ("pump", DoubleType()),
    ("discharge_pct", DoubleType()),
)

# The 25-column event report, in output order.
REPORT_DDL = (
    "event_id timestamp_ntz, duration_label string, first_ts timestamp_ntz, last_ts timestamp_ntz, "
    "level_mean double, level_min double, level_max double, temp_mean double, temp_min double, temp_max double, "
    "seconds double, total_volume double, approx_rate double, minutes double, hours double, quantity double, "
    "rate_per_hour double, rate_per_minute double, event_type string, tank string, discharge_pct_mean double, "
    "rail_spot_ratio double, week string, site string, plant_code int"
)
REPORT_COLUMNS = [column.split()[0] for column in REPORT_DDL.split(", ")]

# Display names of the report file, in the same order.
REPORT_DISPLAY_NAMES = [
    "Event_Id", "Time (Duration)", "Time (First)", "Time (Last)", "Level (Mean)",
    "Level (Min*)", "Level (Max*)", "Temp. (Mean)", "Temp. (Min*)", "Temp. (Max*)",
    "Seconds", "Total Volume", "Event_rate(Appr.)", "Minutes", "Hours", "Quantity",
    "Event_rate(hr)", "Event_rate(min)", "Event Type", "Tank", "Supply discharge pump%",
    "TFMEUnloadSpotRail", "TFMEWeek_", "Site", "Plant Code",
]

CALIBRATION_DDL = (
    "tank string, day date, kg_per_pct_mean double, kg_per_pct_min double, kg_per_pct_max double, "
    "usable_volume_mean double, usable_volume_min double, usable_volume_max double, density_mean double, "
    "year int, month int, day_of_month int"
)
CALIBRATION_COLUMNS = [column.split()[0] for column in CALIBRATION_DDL.split(", ")]

__all__ = [
    "BooleanType", "TAG_SAMPLES", "TAG_PAYLOADS", "TANK_CATALOG", "TANK_CONFIG",
    "TANK_FACTORS", "TAG_SITES", "TABLES", "READINGS", "READING_COLUMNS", "REPORT_COLUMNS",
    "REPORT_DISPLAY_NAMES", "CALIBRATION_COLUMNS", "REPORT_DDL", "CALIBRATION_DDL",
]
