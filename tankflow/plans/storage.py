"""Jobs that keep the sample history small and quick to read.

The ``*_SQL`` constants state results in DuckDB SQL over the same tables.
"""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankflow.operators.samples import dedup_samples, type_samples
from tankflow.plans.jobs_sql import TYPED_SAMPLES_CTE
from tankflow.session import fresh_folder, use_utc
from tankflow.sources.sinks import write_days
from tankflow.sources.store import BatchStore
from tankflow.sources.tables import read_table

STORED_SAMPLES = "seq long, tag string, ts timestamp_ntz, value double, value_text string, quality int"


def sample_store(spark: SparkSession, path: str) -> BatchStore:
    """The de-duplicated sample table at path: per tag and second the row with the lowest ``seq``."""
    return BatchStore(spark, path, STORED_SAMPLES, ["ts", "tag"], dedup_samples)


def load_landing_days(raw: DataFrame, store: BatchStore) -> None:
    """Store landed samples as one batch per UTC day of arrival; days that are stored already stay."""
    day = F.to_date("received_at")
    landed = sorted(row.day for row in raw.select(day.alias("day")).distinct().collect())
    for arrived in landed:
        store.add(type_samples(raw.where(day == F.lit(arrived))), arrived.toordinal())


def compaction_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per day of sample time, rows over all batches (``before``) and in the merged version (``after``)."""
    day = F.to_date("ts").alias("day")
    batches = before.groupBy(day, "batch").agg(F.count(F.lit(1)).alias("rows"))
    batches = batches.groupBy("day").agg(F.count(F.lit(1)).alias("batches"), F.sum("rows").alias("rows_before"))
    tags = after.groupBy(day, "tag").agg(F.count(F.lit(1)).alias("rows"))
    tags = tags.groupBy("day").agg(F.sum("rows").alias("rows_after"), F.count(F.lit(1)).alias("tags"))
    return batches.join(tags, "day").select("day", "batches", "rows_before", "rows_after", "tags")


def compact_store(store: BatchStore, report_path: str) -> DataFrame:
    """Merge a sample store's batches, then delete them; per day, the rows before and after.

    The report is written to ``report_path`` first, since it counts rows of the old batches.
    """
    before = store.stored_rows()
    store.merge_batches()
    compaction_report(before, store.read()).write.parquet(report_path)
    store.drop_merged()
    return store.spark.read.parquet(report_path)


def sample_store_compact(spark: SparkSession, root: str) -> DataFrame:
    """Store the landed samples by day of arrival and merge these batches into one clean version."""
    use_utc(spark)
    folder = fresh_folder(spark, "sample-store")
    store = sample_store(spark, f"{folder}/samples")
    load_landing_days(read_table(spark, root, "tag_samples"), store)
    return compact_store(store, f"{folder}/report")


SAMPLE_STORE_COMPACT_SQL = f"""
WITH {TYPED_SAMPLES_CTE},
landed AS (SELECT DISTINCT tag, ts, CAST(received_at AS DATE) AS batch FROM typed WHERE ts IS NOT NULL),
before AS (
  SELECT CAST(ts AS DATE) AS day, count(DISTINCT batch) AS batches, count(*) AS rows_before FROM landed GROUP BY ALL
),
after AS (SELECT CAST(ts AS DATE) AS day, count(*) AS rows_after, count(DISTINCT tag) AS tags FROM dedup GROUP BY ALL)
SELECT day, batches, rows_before, rows_after, tags FROM before JOIN after USING (day)
"""


# ---------------------------------------------------------------- long-term archive


def archive_days(samples: DataFrame, share: float = 0.005) -> DataFrame:
    """The samples that straight lines between their neighbours cannot rebuild, per tag and UTC day.

    A good sample (quality 3 with a number) is left out if it lies within ``max_dev``
    of the line between the kept samples around it.  ``max_dev`` is ``share`` times the
    day's range of good values.  All other samples are kept and end a line.
    """
    good = "IF(quality = 3, value, NULL)"
    tag_day = "OVER (PARTITION BY tag, day)"
    ranged = samples.selectExpr("*", "to_date(ts) AS day").selectExpr(
        "*", f"{share}D * (max({good}) {tag_day} - min({good}) {tag_day}) AS max_dev"
    )

    def thin(day: pa.Table) -> pa.Table:
        day = day.sort_by("ts")
        seconds = pc.cast(day.column("ts"), pa.int64()).to_numpy() / 1e6
        usable = pc.and_(pc.equal(day.column("quality"), 3), pc.is_valid(day.column("value")))
        limit = day.column("max_dev")[0].as_py()
        kept = kept_samples(seconds, day.column("value").to_numpy(), pc.fill_null(usable, False).to_numpy(), limit)
        return day.take(pa.array(kept))

    return ranged.groupBy("tag", "day").applyInArrow(thin, ranged.schema)


def kept_samples(seconds: np.ndarray, values: np.ndarray, good: np.ndarray, limit: float | None) -> list[int]:
    """Places of the samples to keep.

    From a kept sample, the lines to each later one must pass all between them within
    ``limit``.  Their slopes stay in a corridor that narrows with each sample, so one
    comparison tells whether a line still does.
    """
    kept, count = [], len(values)
    t, v, ok = seconds.tolist(), values.tolist(), good.tolist()
    place = 0
    while place < count:
        kept.append(place)
        if not ok[place]:
            place += 1
            continue
        start, low, high, at = place, -math.inf, math.inf, place + 1
        while at < count and ok[at]:
            run = t[at] - t[start]
            slope = (v[at] - v[start]) / run
            slack = 1e-9 * (abs(slope) + limit / run)
            misses = slope < low - slack or slope > high + slack
            if not misses and limit and (slope < low + slack or slope > high - slack):  # too close to tell by slopes
                line = v[start] + slope * (seconds[start + 1 : at] - t[start])
                misses = bool((abs(values[start + 1 : at] - line) > limit).any())
            if misses:
                kept.append(at - 1)
                start, low, high = at - 1, -math.inf, math.inf
                run = t[at] - t[start]
            low, high = max(low, (v[at] - limit - v[start]) / run), min(high, (v[at] + limit - v[start]) / run)
            at += 1
        if at - 1 > start:
            kept.append(at - 1)
        place = at
    return kept


def write_archive(samples: DataFrame, path: str, days: list[date], share: float = 0.005) -> None:
    """Archive the samples of some days under ``<path>/day=<day>/``, replacing only these days."""
    write_days(archive_days(samples.where(F.to_date("ts").isin(days)), share), path, days)


def _sample_days(samples: DataFrame) -> list[date]:
    return sorted(row.day for row in samples.select(F.to_date("ts").alias("day")).distinct().collect())


def sample_archive(spark: SparkSession, root: str, share: float = 0.005) -> DataFrame:
    """Write the archive of all days and read it back."""
    use_utc(spark)
    samples = dedup_samples(type_samples(read_table(spark, root, "tag_samples")))
    path = fresh_folder(spark, "sample-archive")
    write_archive(samples, path, _sample_days(samples), share)
    return spark.read.schema(f"{STORED_SAMPLES}, max_dev double").parquet(path).select(
        "tag", "ts", "seq", "value", "value_text", "quality", "max_dev"
    )


# ---------------------------------------------------------------- value ranges

#: Size of a quantile summary.  Ranks are off by about 0.1 percent of the rows, and by none up to this many rows.
SUMMARY_SIZE = 4000


def write_day_summaries(samples: DataFrame, path: str, days: list[date]) -> None:
    """Store one summary of usable values per tag and day, replacing those of ``days`` only."""
    usable = samples.where("quality <> 0 AND value IS NOT NULL").withColumn("day", F.to_date("ts"))
    summaries = usable.where(F.col("day").isin(days)).groupBy("day", "tag").agg(
        F.count(F.lit(1)).alias("samples"), F.min("value").alias("value_min"), F.max("value").alias("value_max"),
        F.expr(f"kll_sketch_agg_double(value, {SUMMARY_SIZE}) AS sketch"),
    )
    write_days(summaries, path, days)


def combined_quantiles(summaries: DataFrame) -> DataFrame:
    """Range and quantiles of each tag over all its stored days, without reading samples."""
    merged = summaries.groupBy("tag").agg(
        F.sum("samples").alias("samples"), F.count(F.lit(1)).alias("days"), F.min("value_min").alias("value_min"),
        F.max("value_max").alias("value_max"), F.expr(f"kll_merge_agg_double(sketch, {SUMMARY_SIZE}) AS sketch"),
    )
    ranks = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    return merged.selectExpr(
        "tag", "samples", "days", "value_min", "value_max",
        *[f"kll_sketch_get_quantile_double(sketch, {rank}D) AS {name}" for name, rank in ranks.items()],
    )


def signal_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Each tag's normal range of values, from stored summaries of its days."""
    use_utc(spark)
    samples = dedup_samples(type_samples(read_table(spark, root, "tag_samples")))
    path = fresh_folder(spark, "day-summaries")
    write_day_summaries(samples, path, _sample_days(samples))
    return combined_quantiles(spark.read.parquet(path))
