"""Reports by plant: a tank belongs to the plant where its level tag stands."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankflow.plans import daily, jobs
from tankflow.plans import pipeline as P
from tankflow.plans.jobs_sql import TANK_EVENT_REPORT_SQL, TANK_QUARANTINE_SQL
from tankflow.schemas import REPORT_COLUMNS, REPORT_DISPLAY_NAMES
from tankflow.session import use_utc
from tankflow.settings import DEFAULT_SETTINGS, ReportSettings
from tankflow.sources.sinks import CSV_OPTIONS
from tankflow.sources.tables import Tables, read_table


def tank_plants(tables: Tables, sites: DataFrame) -> DataFrame:
    """Site and plant code of each tank to report on, null where its level tag has none."""
    levels = tables.catalog.select("tank", F.col("level_tag").alias("tag"))
    placed = tables.config.select("tank").join(levels, "tank", "left").join(sites, "tag", "left")
    return placed.select("tank", "site", "plant_code")


def plant_daily_overview(spark: SparkSession, root: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Tanks, phases and tonnes per plant and day; tanks without a plant have a row of their own.

    Summed over the plants, each day's numbers are those of the whole report.
    """
    use_utc(spark)
    tables = Tables.load(spark, root)
    days = F.explode(F.sequence(F.lit(settings.span_start.date()), F.lit(settings.span_end.date())))
    tank_days = tank_plants(tables, read_table(spark, root, "tag_sites")).withColumn("day", days)
    rejected = P.quarantine(tables, settings).select("tank", "day").distinct().withColumn("rejected", F.lit(True))
    phases = jobs.tank_event_report(spark, root, settings).groupBy("tank", F.to_date("event_id").alias("day")).agg(*[F.expr(e) for e in [
        "count_if(event_type = 'Unloading') AS unloadings", "count_if(event_type = 'Discharge') AS discharges",
        "sum(quantity) FILTER (WHERE event_type = 'Unloading') AS unloaded",
        "sum(quantity) FILTER (WHERE event_type = 'Discharge') AS discharged", "sum(rail_spot_ratio) AS spots",
    ]])
    joined = tank_days.join(rejected, ["tank", "day"], "left").join(phases, ["tank", "day"], "left")
    return joined.groupBy("site", "plant_code", "day").agg(*[F.expr(e) for e in [
        "count(*) AS tanks", "count(rejected) AS quarantined", "count(unloadings) AS reported",
        "coalesce(sum(unloadings), 0L) AS unloadings", "coalesce(sum(discharges), 0L) AS discharges",
        "coalesce(sum(unloaded), 0.0D) AS unloaded_t", "coalesce(sum(discharged), 0.0D) AS discharged_t",
        "coalesce(sum(spots), 0.0D) AS rail_spots",
    ]])


def write_plant_reports(
    spark: SparkSession, root: str, out_dir: str, run_date: date, settings: ReportSettings = DEFAULT_SETTINGS
) -> None:
    """Write the daily report as CSV, one folder per plant, each with its own site and plant code.

    The folders are ``run_date=<d>/at_site=<s>/at_plant=<p>``; a plant without rows has none.
    A rerun replaces those of its own date.
    """
    report = daily.daily_tank_report(spark, root, run_date, settings).drop("site", "plant_code")
    plants = tank_plants(Tables.load(spark, root), read_table(spark, root, "tag_sites"))
    named = [F.col(c).alias(n) for c, n in zip(REPORT_COLUMNS, REPORT_DISPLAY_NAMES)]
    keys = [F.col("site").alias("at_site"), F.col("plant_code").alias("at_plant")]
    rows = report.join(plants, "tank").orderBy("site", "plant_code", "tank_order", "event_type", "event_id").select(*named, *keys)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static").options(**CSV_OPTIONS)
    writer.partitionBy("at_site", "at_plant").csv(f"{out_dir}/run_date={run_date}")


PLANT_DAILY_OVERVIEW_SQL = f"""
WITH t AS (
  SELECT c.tank, s.site, s.plant_code, CAST(d.day AS DATE) AS day
  FROM tank_config c LEFT JOIN tank_catalog k ON k.tank = c.tank LEFT JOIN tag_sites s ON s.tag = k.level_tag,
    generate_series(TIMESTAMP '2026-02-25', TIMESTAMP '2026-03-03', INTERVAL 1 DAY) d(day)
),
q AS (SELECT DISTINCT tank, CAST(day AS DATE) AS day FROM ({TANK_QUARANTINE_SQL})),
r AS (SELECT *, CAST(event_id AS DATE) AS day FROM ({TANK_EVENT_REPORT_SQL})),
a AS (SELECT site, plant_code, day, count(*) AS tanks, count(q.tank) AS quarantined FROM t LEFT JOIN q USING (tank, day) GROUP BY ALL),
b AS (
  SELECT t.site, t.plant_code, day, count(DISTINCT tank) AS reported, count(*) FILTER (WHERE event_type = 'Unloading') AS unloadings,
    count(*) FILTER (WHERE event_type = 'Discharge') AS discharges, sum(quantity) FILTER (WHERE event_type = 'Unloading') AS unloaded_t,
    sum(quantity) FILTER (WHERE event_type = 'Discharge') AS discharged_t, sum(rail_spot_ratio) AS rail_spots
  FROM t JOIN r USING (tank, day) GROUP BY ALL
)
SELECT a.*, coalesce(reported, 0) AS reported, coalesce(unloadings, 0) AS unloadings, coalesce(discharges, 0) AS discharges,
  coalesce(unloaded_t, 0) AS unloaded_t, coalesce(discharged_t, 0) AS discharged_t, coalesce(rail_spots, 0) AS rail_spots
FROM a LEFT JOIN b ON a.day = b.day AND a.site IS NOT DISTINCT FROM b.site AND a.plant_code IS NOT DISTINCT FROM b.plant_code
"""
