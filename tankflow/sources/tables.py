"""Scans of the landed tables, always against a declared schema.

A table root is a folder holding one Parquet dataset per table, named
``<table>.parquet``.  The hand-kept lists may also arrive as CSV files; those
readers keep every id as text so tank ids such as ``100104`` stay strings.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tankflow.schemas import TABLES, TANK_CATALOG, TANK_CONFIG


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the five telemetry tables of one table root."""

    samples: DataFrame
    payloads: DataFrame
    catalog: DataFrame
    config: DataFrame
    factors: DataFrame
    # What follows from the small lists (catalog roles, eligible tanks, their
    # number), built once per table set so every job plan reuses the same subtree.
    derived: dict = field(default_factory=dict, compare=False, repr=False)

    def memo(self, name: str, build):
        if name not in self.derived:
            self.derived[name] = build()
        return self.derived[name]

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Tables":
        return cls(
            samples=read_table(spark, root, "tag_samples"),
            payloads=read_table(spark, root, "tag_payloads"),
            catalog=read_table(spark, root, "tank_catalog"),
            config=read_table(spark, root, "tank_config"),
            factors=read_table(spark, root, "tank_factors"),
        )

    def with_samples(self, samples: DataFrame) -> "Tables":
        """The same lists with other samples; list-derived frames are shared."""
        return Tables(samples, self.payloads, self.catalog, self.config, self.factors, self.derived)


def _iso_text(instant: datetime) -> str:
    return instant.strftime("%Y-%m-%dT%H:%M:%S")


def time_text_window(text: Column, start: datetime, end: datetime) -> Column:
    """A pushdown-friendly superset filter on ISO sample-time text.

    Valid sample times start with ``yyyy-MM-ddTHH:mm:ss``, so their text sorts
    like their instant.  Comparing the raw string lets Parquet row-group
    statistics skip data outside ``[start, end]`` before anything is parsed;
    the exact test on the parsed time still follows.
    """
    return (text >= F.lit(_iso_text(start))) & (text < F.lit(_iso_text(end + timedelta(seconds=1))))


def scan_raw_samples(
    spark: SparkSession, path: str, tags: DataFrame | list[str] | None, start: datetime, end: datetime
) -> DataFrame:
    """Stored samples of some tags between two instants (both included).

    ``tags`` is a list of tag names or a one-column DataFrame of them (kept
    with a semi join, so it may be large); ``None`` keeps every tag.
    """
    from tankflow.schemas import TAG_SAMPLES
    from tankflow.functions.parsing import ntz_literal, sample_time

    samples = spark.read.schema(TAG_SAMPLES).parquet(path)
    samples = samples.where(time_text_window(F.col("time_stamp"), start, end))
    if isinstance(tags, list):
        samples = samples.where(F.col("tag").isin(tags))
    elif tags is not None:
        samples = samples.join(tags.select(F.col(tags.columns[0]).alias("tag")), "tag", "left_semi")
    ts = sample_time("time_stamp")
    return samples.where(ts.between(ntz_literal(start), ntz_literal(end)))


# Header names of the two hand-kept CSV lists, by column of ours.
CATALOG_HEADER = {
    "tank": "Tank number", "temp_tag": "tIT", "level_tag": "LIT", "pump_tag": "Unload Pump",
    "density_tag": "Density", "kilos_tag": "Kilo", "gcas_tag": "GCAS",
}
CONFIG_HEADER = {"tank": "Tank", "extra_pumps": "Extra Pumps"}


def _scan_list(spark: SparkSession, path: str, header: dict[str, str]) -> DataFrame:
    """The named columns of a CSV list as text, and each row's number in the file.

    A missing column is an error, others are ignored.  Empty cells are null.  With
    ``multiLine`` one task reads the file, so its row ids count up without gaps.
    """
    rows = spark.read.options(header=True, multiLine=True, escape='"').csv(path)
    cells = [F.nullif(F.col(f"`{name}`"), F.lit("")).alias(column) for column, name in header.items()]
    numbered = rows.select(*cells, (F.monotonically_increasing_id() + 1).cast("int").alias("list_position"))
    return numbered.where("tank IS NOT NULL")


def scan_tag_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The tag catalog from its CSV list, which names no discharge tags."""
    return _scan_list(spark, path, CATALOG_HEADER).select(
        "*", F.lit(None).cast("string").alias("discharge_tag")
    ).select(*TANK_CATALOG.fieldNames())


def scan_tank_config(spark: SparkSession, path: str) -> DataFrame:
    """The tanks to report with their extra pumps, in the order of their CSV list."""
    return _scan_list(spark, path, CONFIG_HEADER).select(*TANK_CONFIG.fieldNames())


def tank_lists(spark: SparkSession, catalog_path: str, config_path: str) -> DataFrame:
    """One row per tank of either CSV list, with ``in_catalog`` and its list position."""
    catalog = scan_tag_catalog(spark, catalog_path).drop("discharge_tag").withColumn("in_catalog", F.lit(True))
    joined = catalog.join(scan_tank_config(spark, config_path), "tank", "full")
    tags = [column for column in CATALOG_HEADER if column != "tank"]
    return joined.select(
        "tank", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"), *tags, "extra_pumps", "list_position"
    )
