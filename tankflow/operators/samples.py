"""Operators on landed samples: typing, de-duplication, quality rules, audits."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankflow.functions.parsing import decimal_sql, finite_sql, no_number_sql, ntz_literal, sample_time_sql, strip_text_sql
from tankflow.sources.tables import time_text_window

TYPED_COLUMNS = ["seq", "tag", "ts", "value", "value_text", "bad_text", "quality", "received_at"]


def type_samples(raw: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Type raw sample rows without removing replays.

    Replayed landing batches repeat a row exactly, ``seq`` included; operators
    that key on ``(tag, ts)`` absorb them, so this stays a narrow projection.
    ``keep`` names extra columns (such as ``tank`` and ``signal`` after a
    role join) to carry along.
    """
    # In steps, so that each text is trimmed, matched and cast once.
    parsed = raw.selectExpr(
        *keep, "seq", "tag", f"{sample_time_sql('time_stamp')} AS ts", "value AS value_text", "quality", "received_at",
        f"{strip_text_sql('value')} AS body",
    ).selectExpr("*", f"{decimal_sql('body')} AS number")
    return parsed.selectExpr(
        *keep,
        "seq",
        "tag",
        "ts",
        f"{finite_sql('number')} AS value",
        "value_text",
        f"{no_number_sql('body', 'number')} AS bad_text",
        "quality",
        "received_at",
    )


def parse_samples(raw: DataFrame) -> DataFrame:
    """One typed row per landed sample (distinct ``seq``).

    ``received_at`` is returned as a UTC ``timestamp``.
    """
    typed = type_samples(raw.dropDuplicates(["seq"]))
    return typed.withColumn("received_at", F.col("received_at").cast("timestamp"))


def dedup_samples(typed: DataFrame) -> DataFrame:
    """Keep the first-landed sample per tag and whole second.

    Arrival order (lowest ``seq``) decides, whatever the quality.  The
    aggregate combines map-side, so a hot tag shrinks before the shuffle.
    """
    first = F.min(F.struct("seq", "value", "value_text", "quality")).alias("first")
    return (
        typed.where(F.col("ts").isNotNull())
        .groupBy("tag", "ts")
        .agg(first)
        .select("first.seq", "tag", "ts", "first.value", "first.value_text", "first.quality")
    )


def good_quality(samples: DataFrame) -> DataFrame:
    """Every retrieval mode but lab: keep quality 3 and drop the quality column."""
    kept = samples.where(F.col("ts").isNotNull() & (F.col("quality") == 3))
    return kept.select("seq", "tag", "ts", "value", "value_text")


def mask_bad_quality(samples: DataFrame) -> DataFrame:
    """Lab mode: blank the value of quality-0 samples but keep the row."""
    bad = F.col("quality") == 0
    return samples.where(F.col("ts").isNotNull()).select(
        "seq",
        "tag",
        "ts",
        F.when(~bad, F.col("value")).alias("value"),
        F.when(~bad, F.col("value_text")).alias("value_text"),
        "quality",
    )


def day_bounds(day: date) -> tuple[datetime, datetime]:
    start = datetime(day.year, day.month, day.day)
    return start, start + timedelta(days=1, seconds=-1)


def previous_day_window(run_date: date) -> tuple[datetime, datetime]:
    """00:00:00 to 23:59:59 of the day before ``run_date``."""
    return day_bounds(run_date - timedelta(days=1))


def filter_previous_day(raw: DataFrame, run_date: date) -> DataFrame:
    """Typed samples of the day before ``run_date``, whatever their arrival.

    The time-text prefilter reaches the Parquet scan, so other days are
    skipped by row-group statistics before any parsing.
    """
    start, end = previous_day_window(run_date)
    pruned = raw.where(time_text_window(F.col("time_stamp"), start, end))
    typed = parse_samples(pruned)
    return typed.where(F.col("ts").between(ntz_literal(start), ntz_literal(end))).select(
        "seq", "tag", "ts", "value", "value_text", "quality"
    )


def late_sample_audit(raw: DataFrame) -> DataFrame:
    """Per tag and UTC day: samples, those landed after the day closed, last landing."""
    typed = parse_samples(raw).where(F.col("ts").isNotNull())
    day = F.to_date("ts")
    closes = F.date_add(day, 1).cast("timestamp")
    late = F.when(F.col("received_at") >= closes, 1).otherwise(0)
    return (
        typed.groupBy("tag", day.alias("day"))
        .agg(
            F.count(F.lit(1)).alias("sample_count"),
            F.sum(late).cast("long").alias("late_count"),
            F.max("received_at").alias("last_received"),
        )
    )
