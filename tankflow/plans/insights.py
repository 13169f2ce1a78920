"""Jobs on top of the report and the calibration: stock, products, occupancy, outliers.

Each takes ``(spark, root)`` like the jobs in :mod:`tankflow.plans.jobs`.  The
``*_SQL`` constants state some of the results in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankflow.functions.parsing import whole_json_sql
from tankflow.operators import samples as S
from tankflow.operators.payloads import payload_ingest
from tankflow.operators.phases import audited_phases, event_report, phase_summary
from tankflow.plans import jobs
from tankflow.plans import pipeline as P
from tankflow.plans import runs as R
from tankflow.plans.jobs_sql import DAILY_CALIBRATION_SQL, PAYLOAD_INGEST_SQL, SAMPLE_DEDUP_SQL, TANK_EVENT_REPORT_SQL
from tankflow.session import accept_repeated_keys, fresh_folder, use_utc
from tankflow.settings import DEFAULT_SETTINGS, ReportSettings
from tankflow.sources.tables import Tables


def calibration_drift(spark: SparkSession, root: str, limit: float = 0.05) -> DataFrame:
    """Change of each tank's calibration since its last calibrated day.

    A day drifts when its mean kilograms per level percent moved by more than the
    share ``limit``; ``tank_drifts`` marks all days of a tank that has such a day.
    """
    before = "OVER (PARTITION BY tank ORDER BY day)"
    changes = jobs.daily_calibration(spark, root).selectExpr(
        "tank", "day", f"lag(day) {before} AS prev_day", "kg_per_pct_mean", "usable_volume_mean",
        f"kg_per_pct_mean - lag(kg_per_pct_mean) {before} AS kg_per_pct_change",
        f"usable_volume_mean - lag(usable_volume_mean) {before} AS usable_volume_change",
        f"try_divide(kg_per_pct_mean - lag(kg_per_pct_mean) {before}, abs(lag(kg_per_pct_mean) {before})) AS change_share",
    )
    flagged = changes.withColumn("is_drift", F.coalesce(F.abs("change_share") > limit, F.lit(False)))
    return flagged.selectExpr("*", "max(is_drift) OVER (PARTITION BY tank) AS tank_drifts")


CALIBRATION_DRIFT_SQL = f"""
WITH c AS ({DAILY_CALIBRATION_SQL}),
p AS (
  SELECT c.*, (SELECT max(e.day) FROM c e WHERE e.tank = c.tank AND e.day < c.day) AS prev_day FROM c
),
d AS (
  SELECT p.tank, p.day, p.prev_day, p.kg_per_pct_mean, p.usable_volume_mean,
    p.kg_per_pct_mean - e.kg_per_pct_mean AS kg_per_pct_change,
    p.usable_volume_mean - e.usable_volume_mean AS usable_volume_change,
    (p.kg_per_pct_mean - e.kg_per_pct_mean) / nullif(abs(e.kg_per_pct_mean), 0) AS change_share
  FROM p LEFT JOIN c e ON e.tank = p.tank AND e.day = p.prev_day
),
f AS (SELECT *, coalesce(change_share > 0.05 OR change_share < -0.05, false) AS is_drift FROM d)
SELECT f.*, tank IN (SELECT tank FROM f WHERE is_drift) AS tank_drifts FROM f
"""


def phase_rate_outliers(spark: SparkSession, root: str, factor: float = 3.0) -> DataFrame:
    """Report phases whose hourly rate is far from the tank's median for that type.

    Deliveries and draw-downs have medians of their own.  A phase is an outlier above
    ``factor`` times the median or below its ``factor``-th part.
    """
    peers = "OVER (PARTITION BY tank, event_type)"
    rates = jobs.tank_event_report(spark, root).selectExpr(
        "tank", "event_id", "event_type", "rate_per_hour",
        f"median(rate_per_hour) {peers} AS median_rate", f"count(rate_per_hour) {peers} AS phase_count",
    )
    ratio = rates.selectExpr("*", "try_divide(rate_per_hour, median_rate) AS ratio")
    return ratio.withColumn("is_outlier", (F.col("ratio") > factor) | (F.col("ratio") < 1 / factor))


PHASE_RATE_OUTLIERS_SQL = f"""
WITH r AS ({TANK_EVENT_REPORT_SQL}),
m AS (
  SELECT tank, event_type, median(rate_per_hour) AS median_rate, count(rate_per_hour) AS phase_count
  FROM r GROUP BY ALL
)
SELECT tank, event_id, event_type, rate_per_hour, median_rate, phase_count,
  rate_per_hour / nullif(median_rate, 0) AS ratio, ratio > 3 OR ratio < 1.0 / 3 AS is_outlier
FROM r JOIN m USING (tank, event_type)
"""


def unload_occupancy(spark: SparkSession, root: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Deliveries running in each hour of the window, and the most at one instant.

    A delivery runs up to, but not including, its last reading's time.  Starts and
    ends are summed per instant first, so an hour has at most 3,601 of them.
    """
    runs = jobs.tank_event_report(spark, root, settings).where("event_type = 'Unloading' AND first_ts < last_ts")
    hours = "sequence(CAST(date_trunc('HOUR', first_ts) AS TIMESTAMP_NTZ), last_ts, INTERVAL 1 HOUR)"
    pieces = runs.selectExpr("first_ts", "last_ts", f"explode({hours}) AS hour").selectExpr(
        "hour", "greatest(first_ts, hour) AS starts", "least(last_ts, hour + INTERVAL 1 HOUR) AS ends"
    ).where("starts < ends")
    totals = pieces.groupBy("hour").agg(
        F.expr("count(1) AS deliveries"), F.expr("sum(timestampdiff(SECOND, starts, ends)) / 60.0D AS tank_minutes")
    )
    steps = pieces.selectExpr("hour", "inline(array(struct(starts AS at, 1 AS step), struct(ends AS at, -1 AS step)))")
    running = steps.groupBy("hour", "at").agg(F.sum("step").alias("step")).selectExpr(
        "hour", "at", "sum(step) OVER (PARTITION BY hour ORDER BY at) AS running"
    )
    peaks = running.groupBy("hour").agg(
        F.max("running").alias("peak"), F.expr("min_by(at, struct(-running, at)) AS peak_start")
    )
    every = spark.range(1).select(F.explode(F.expr(
        f"sequence(TIMESTAMP_NTZ '{settings.span_start}', TIMESTAMP_NTZ '{settings.span_end}', INTERVAL 1 HOUR)"
    )).alias("hour"))
    return every.join(totals, "hour", "left").join(peaks, "hour", "left").selectExpr(
        "hour", "coalesce(deliveries, 0) AS deliveries", "coalesce(peak, 0) AS peak", "peak_start",
        "coalesce(tank_minutes, 0.0D) AS tank_minutes",
    )


UNLOAD_OCCUPANCY_SQL = f"""
WITH r AS (SELECT first_ts, last_ts FROM ({TANK_EVENT_REPORT_SQL}) WHERE event_type = 'Unloading'),
h AS (
  SELECT unnest(generate_series(TIMESTAMP '2026-02-25', TIMESTAMP '2026-03-03 23:00:00', INTERVAL 1 HOUR)) AS hour
),
p AS (
  SELECT hour, greatest(first_ts, hour) AS s, least(last_ts, hour + INTERVAL 1 HOUR) AS e
  FROM h JOIN r ON first_ts < hour + INTERVAL 1 HOUR AND last_ts > hour
),
c AS (
  SELECT a.hour, a.s, count(*) AS running
  FROM (SELECT DISTINCT hour, s FROM p) a JOIN p b ON b.hour = a.hour AND b.s <= a.s AND b.e > a.s GROUP BY ALL
)
SELECT hour, (SELECT count(*) FROM p WHERE p.hour = h.hour) AS deliveries,
  coalesce((SELECT max(running) FROM c WHERE c.hour = h.hour), 0) AS peak,
  (SELECT arg_min(s, (-running, s)) FROM c WHERE c.hour = h.hour) AS peak_start,
  coalesce((SELECT sum(epoch(e) - epoch(s)) / 60 FROM p WHERE p.hour = h.hour), 0) AS tank_minutes
FROM h
"""


def _good_series(spark: SparkSession, root: str, settings: ReportSettings) -> tuple[DataFrame, Tables]:
    use_utc(spark)
    tables = Tables.load(spark, root)
    return P.good_series(R.lab_runs(tables, settings)), tables


def stock_balance(spark: SparkSession, root: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Opening and closing mass per tank-day, and the change by pump state.

    The three changes add up to closing minus opening mass; the quantities that the
    report states for the day stand beside them.
    """
    series, tables = _good_series(spark, root, settings)
    steps = series.selectExpr("*", "lead(kilos) OVER (PARTITION BY tank, run ORDER BY pos) - kilos AS change")
    known = "FILTER (WHERE kilos IS NOT NULL)"
    phases = phase_summary(steps, others=True, more=[
        f"min(struct(pos, kilos)) {known} AS opening", f"max(struct(pos, kilos)) {known} AS closing", "sum(change) AS change",
    ])
    measured = audited_phases(phases, tables.factors, settings, extra=["run", "opening", "closing", "change"])
    return measured.groupBy("tank", F.col("run").alias("day")).agg(*[F.expr(e) for e in [
        "min(opening).kilos AS opening_kg", "max(closing).kilos AS closing_kg",
        "coalesce(sum(change) FILTER (WHERE event_type = 'Unloading'), 0.0D) AS unload_change_kg",
        "coalesce(sum(change) FILTER (WHERE event_type = 'Discharge'), 0.0D) AS discharge_change_kg",
        "coalesce(sum(change) FILTER (WHERE event_type IS NULL), 0.0D) AS other_change_kg",
        *[f"coalesce(1000 * sum(quantity) FILTER (WHERE drop_reason IS NULL AND event_type = '{kind}'), 0.0D) AS {name}"
          for kind, name in [("Unloading", "reported_unload_kg"), ("Discharge", "reported_discharge_kg")]],
    ]]).where("opening_kg IS NOT NULL")


def product_movements(spark: SparkSession, root: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Tonnes delivered and drawn down per product code and day.

    A phase's product is the first code its tank reports in it, null if there is none.
    """
    series, tables = _good_series(spark, root, settings)
    sums = {
        "product": r"min_by(gcas, pos) FILTER (WHERE gcas RLIKE '\\S')",
        "density_sum": "sum(density)", "density_count": "count(density)",
    }
    phases = phase_summary(series, more=[f"{sql} AS {name}" for name, sql in sums.items()])
    moved = event_report(phases, tables.factors, settings, extra=[*sums])
    return moved.groupBy("product", F.to_date("event_id").alias("day")).agg(*[F.expr(e) for e in [
        "count(DISTINCT tank) AS tanks",
        "count_if(event_type = 'Unloading') AS unloadings", "count_if(event_type = 'Discharge') AS discharges",
        "coalesce(sum(IF(event_type = 'Unloading', quantity, NULL)), 0.0D) AS unloaded_t",
        "coalesce(sum(IF(event_type = 'Discharge', quantity, NULL)), 0.0D) AS discharged_t",
        "try_divide(sum(density_sum), sum(density_count)) AS density_mean",
    ]])


def payload_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Landed responses per tag and fetch day: unreadable, without data, empty, and samples loaded.

    ``error_message`` is that of the latest response without data.
    """
    use_utc(spark)
    accept_repeated_keys(spark)
    payloads = Tables.load(spark, root).payloads
    first = "try_variant_get(body, '$.Data[0]', 'variant')"
    sample = "try_variant_get(body, '$.Data[0].Samples[0]', 'variant')"
    responses = payloads.selectExpr(
        "payload_id", "tag", "fetched_at", "to_date(fetched_at) AS fetch_day", f"{whole_json_sql('body')} AS body"
    ).selectExpr(
        "payload_id", "tag", "fetched_at", "fetch_day", "try_variant_get(body, '$.ErrorMessage', 'string') AS message",
        f"CASE WHEN body IS NULL THEN 'corrupt' WHEN {first} IS NULL THEN 'no_data' WHEN {sample} IS NULL THEN 'empty' END AS fault",
    )
    loaded = payload_ingest(payloads).groupBy("payload_id").agg(F.count(F.lit(1)).alias("loaded"))
    latest = "max(IF(fault = 'no_data', struct(fetched_at, payload_id, message), NULL)).message AS error_message"
    return responses.join(loaded, "payload_id", "left").groupBy("tag", "fetch_day").agg(*[F.expr(e) for e in [
        "count(1) AS responses", "count_if(fault = 'corrupt') AS corrupt", "count_if(fault = 'no_data') AS no_data",
        "count_if(fault = 'empty') AS empty", latest, "coalesce(sum(loaded), 0) AS samples",
    ]])


def longest_overlaps(intervals: DataFrame) -> DataFrame:
    """For each interval (tank, event_id, first_ts, last_ts), the one of another tank that overlaps it longest.

    Intervals meet in the hour in which their overlap starts, so each pair is found
    once, and only those that run at the same time are compared.
    """
    hours = "sequence(date_trunc('hour', first_ts), date_trunc('hour', last_ts - INTERVAL 1 SECOND), INTERVAL 1 HOUR)"
    spread = intervals.selectExpr("*", f"explode({hours}) AS hour")
    other = spread.selectExpr("tank AS other_tank", "event_id AS other_event_id", "first_ts AS a", "last_ts AS b", "hour")
    pairs = spread.join(other, "hour").where(
        "tank <> other_tank AND a < last_ts AND first_ts < b AND hour = date_trunc('hour', greatest(a, first_ts))"
    ).selectExpr(
        "tank", "event_id", "other_tank", "other_event_id", "greatest(a, first_ts) AS a", "least(b, last_ts) AS b"
    )
    # The part of each overlap that no earlier one covers.
    before = "max(b) OVER (PARTITION BY tank, event_id ORDER BY a, b, other_tank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    fresh = pairs.selectExpr("*", f"greatest(a, coalesce({before}, a)) AS fresh_from", "timestampdiff(SECOND, a, b) AS seconds")
    best = "min(struct(-seconds AS order, other_event_id, other_tank))"
    found = fresh.groupBy("tank", "event_id").agg(
        F.count(F.lit(1)).alias("others"), F.expr(f"{best} AS best"),
        F.expr("sum(greatest(timestampdiff(SECOND, fresh_from, b), 0)) AS shared"),
    )
    return intervals.join(found, ["tank", "event_id"], "left").selectExpr(
        "tank", "event_id", "coalesce(others, 0) AS others", "best.other_tank", "best.other_event_id",
        "coalesce(-best.order, 0) / 60D AS overlap_minutes", "coalesce(shared, 0) / 60D AS shared_minutes",
    )


def unload_overlaps(spark: SparkSession, root: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """For each delivery, the other tank's delivery that runs alongside it longest, and how long any does."""
    report = jobs.tank_event_report(spark, root, settings).where("event_type = 'Unloading'")
    path = fresh_folder(spark, "deliveries")  # read three times below
    report.select("tank", "event_id", "first_ts", "last_ts").write.parquet(path)
    return longest_overlaps(spark.read.parquet(path))


UNLOAD_OVERLAPS_SQL = f"""
WITH d AS (SELECT tank, event_id, first_ts, last_ts FROM ({TANK_EVENT_REPORT_SQL}) WHERE event_type = 'Unloading'),
p AS (
  SELECT x.tank, x.event_id, y.tank AS other_tank, y.event_id AS other_event_id,
    greatest(x.first_ts, y.first_ts) AS a, least(x.last_ts, y.last_ts) AS b
  FROM d x JOIN d y ON x.tank <> y.tank AND x.first_ts < y.last_ts AND y.first_ts < x.last_ts
),
best AS (
  SELECT *, count(*) OVER (PARTITION BY tank, event_id) AS others FROM p
  QUALIFY row_number() OVER (PARTITION BY tank, event_id ORDER BY b - a DESC, other_event_id, other_tank) = 1
),
shared AS (
  SELECT tank, event_id, count(DISTINCT minute) AS minutes
  FROM (SELECT tank, event_id, unnest(generate_series(a, b - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS minute FROM p) GROUP BY ALL
)
SELECT d.tank, d.event_id, coalesce(others, 0) AS others, other_tank, other_event_id,
  coalesce(epoch(b - a) / 60, 0) AS overlap_minutes, coalesce(minutes, 0) AS shared_minutes
FROM d LEFT JOIN best USING (tank, event_id) LEFT JOIN shared USING (tank, event_id)
"""


def refill_forecast(
    spark: SparkSession, root: str, reorder_level: float = 20.0, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """When each reported tank will be down to ``reorder_level`` percent, from its use in the report's window.

    Use is the level drawn per hour of the tank's draw-down phases.  A tank without use,
    or with enough for over a year, has no due time; one at or below the level is due at once.
    """
    use_utc(spark)
    t = Tables.load(spark, root)
    levels = t.catalog.join(t.config, "tank", "left_semi").select("tank", F.col("level_tag").alias("tag"))
    read = S.dedup_samples(S.type_samples(t.samples.join(levels, "tag", "left_semi")))
    good = read.where(F.col("ts").between(F.lit(settings.span_start).cast("timestamp_ntz"), F.lit(settings.span_end).cast("timestamp_ntz")))
    latest = good.where("quality <> 0 AND value IS NOT NULL").groupBy("tag").agg(
        F.max("ts").alias("level_ts"), F.max_by("value", "ts").alias("level")
    )
    drawn = jobs.tank_event_report(spark, root, settings).where(
        "event_type = 'Discharge' AND level_min IS NOT NULL AND level_max IS NOT NULL"
    ).groupBy("tank").agg(F.sum("hours").alias("hours"), F.sum(F.expr("level_max - level_min")).alias("used"))
    tanks = levels.join(latest, "tag").join(drawn, "tank", "left").selectExpr(
        "tank", "level_ts", "level", "coalesce(hours, 0.0D) AS draw_hours", "try_divide(used, hours) AS use_per_hour"
    )
    left = f"IF(level <= {reorder_level}D, 0.0D, try_divide(level - {reorder_level}D, use_per_hour))"
    return tanks.withColumn("hours_left", F.expr(left)).withColumn(
        "refill_due", F.expr("IF(hours_left <= 8760, timestampadd(SECOND, CAST(floor(hours_left * 3600) AS INT), level_ts), NULL)")
    )


REFILL_FORECAST_SQL = f"""
WITH d AS (
  SELECT tank, sum(hours) AS hours, sum(level_max - level_min) AS used FROM ({TANK_EVENT_REPORT_SQL})
  WHERE event_type = 'Discharge' AND level_min IS NOT NULL AND level_max IS NOT NULL GROUP BY tank
),
s AS (
  SELECT tag, ts, value FROM ({SAMPLE_DEDUP_SQL}) WHERE quality <> 0 AND value IS NOT NULL
    AND ts BETWEEN TIMESTAMP '2026-02-25 00:00:00' AND TIMESTAMP '2026-03-03 23:59:59'
  QUALIFY row_number() OVER (PARTITION BY tag ORDER BY ts DESC) = 1
),
u AS (
  SELECT c.tank, s.ts AS level_ts, s.value AS level, coalesce(d.hours, 0) AS draw_hours, d.used / nullif(d.hours, 0) AS use_per_hour
  FROM tank_config JOIN tank_catalog c USING (tank) JOIN s ON s.tag = c.level_tag LEFT JOIN d ON d.tank = c.tank
),
h AS (SELECT *, CASE WHEN level <= 20 THEN 0 ELSE (level - 20) / nullif(use_per_hour, 0) END AS hours_left FROM u)
SELECT *, CASE WHEN hours_left <= 8760 THEN level_ts + to_seconds(CAST(floor(hours_left * 3600) AS BIGINT)) END AS refill_due FROM h
"""


def fetch_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per tag and day, how the stored samples differ from the historian's own responses.

    Each response row is held against the latest stored sample of its day that is not
    later.  Bad-quality values count as missing on both sides.  Fetching a response again
    changes nothing.
    """
    use_utc(spark)
    t = Tables.load(spark, root)
    known = ["IF(quality = 0, NULL, value) AS value", "IF(quality = 0, NULL, value_text) AS text"]
    fetched = payload_ingest(t.payloads).where("ts IS NOT NULL").groupBy("tag", "ts").agg(
        F.min_by(F.struct("value", "value_text", "quality"), F.struct("payload_id", "pos")).alias("r")
    ).select("tag", "ts", "r.*").selectExpr("tag", "ts", *known)
    stored = S.dedup_samples(S.type_samples(t.samples.join(t.payloads.select("tag"), "tag", "left_semi")))
    # At the same second the stored sample comes first, so the response row sees it.
    both = stored.selectExpr("tag", "ts", *known).selectExpr(
        "tag", "ts", "0 AS side", "CAST(NULL AS DOUBLE) AS value", "CAST(NULL AS STRING) AS text", "struct(value, text) AS held"
    ).unionByName(fetched.selectExpr("tag", "ts", "1 AS side", "value", "text", "NULL AS held"))
    held = both.selectExpr(
        "tag", "to_date(ts) AS day", "side", "value", "text",
        "last_value(held) IGNORE NULLS OVER (PARTITION BY tag, to_date(ts) ORDER BY ts, side ROWS UNBOUNDED PRECEDING) AS held",
    ).where("side = 1")
    return held.groupBy("tag", "day").agg(*[F.expr(e) for e in [
        "count(*) AS samples",
        "count_if(text IS NOT NULL AND held.text IS NULL) AS not_stored",
        "count_if(text IS NULL AND held.text IS NOT NULL) AS only_stored",
        "count(value - held.value) AS compared",
        "avg(abs(value - held.value)) AS mean_abs_diff", "max(abs(value - held.value)) AS max_abs_diff",
        "count_if((value IS NULL OR held.value IS NULL) AND text <> held.text) AS text_diffs",
    ]])


FETCH_RECONCILE_SQL = f"""
WITH r AS (
  SELECT * FROM ({PAYLOAD_INGEST_SQL}) WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tag, ts ORDER BY payload_id, pos) = 1
),
s AS (SELECT * FROM ({SAMPLE_DEDUP_SQL})),
j AS (
  SELECT r.tag, CAST(r.ts AS DATE) AS day,
    CASE WHEN r.quality = 0 THEN NULL ELSE r.value END AS rv, CASE WHEN r.quality = 0 THEN NULL ELSE r.value_text END AS rt,
    CASE WHEN s.quality <> 0 AND CAST(s.ts AS DATE) = CAST(r.ts AS DATE) THEN s.value END AS sv,
    CASE WHEN s.quality <> 0 AND CAST(s.ts AS DATE) = CAST(r.ts AS DATE) THEN s.value_text END AS st
  FROM r ASOF LEFT JOIN s ON r.tag = s.tag AND r.ts >= s.ts
)
SELECT tag, day, count(*) AS samples, count(*) FILTER (WHERE rt IS NOT NULL AND st IS NULL) AS not_stored,
  count(*) FILTER (WHERE rt IS NULL AND st IS NOT NULL) AS only_stored, count(rv - sv) AS compared,
  avg(abs(rv - sv)) AS mean_abs_diff, max(abs(rv - sv)) AS max_abs_diff,
  count(*) FILTER (WHERE (rv IS NULL OR sv IS NULL) AND rt <> st) AS text_diffs
FROM j GROUP BY tag, day
"""
