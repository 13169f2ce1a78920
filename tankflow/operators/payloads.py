"""Landed historian JSON responses: parsing, rejects and readings.

A response body is ``{"Data": [{"Samples": [{"TimeStamp", "Value",
"Quality"}, ...]}, ...]}``; only the first ``Data`` element counts.  Bodies
are parsed once against a declared schema.  A body that is not JSON, or has
no ``Data`` list, is set aside with a reason so every other payload still
loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tankflow.functions.parsing import is_bad_text, numeric_value, sample_time, whole_json_sql
from tankflow.session import accept_repeated_keys

SAMPLE = StructType([
    StructField("TimeStamp", StringType()),
    StructField("Value", StringType()),
    StructField("Quality", IntegerType()),
])
BODY = StructType([
    StructField("Data", ArrayType(StructType([
        StructField("TagName", StringType()),
        StructField("Samples", ArrayType(SAMPLE)),
    ]))),
])


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """One row per fetched payload: re-fetches of the same tag, request and
    body collapse to the lowest ``payload_id``."""
    keys = ["tag", "request_start", "request_end", "body"]
    return payloads.groupBy(*keys).agg(
        F.min("payload_id").alias("payload_id"),
        F.min("mode").alias("mode"),
    )


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each distinct payload and mark it readable or rejected.

    ``reason`` is ``corrupt`` for text that is not one JSON value and ``no_data`` for
    JSON without a non-empty ``Data`` list; null for readable payloads.
    """
    accept_repeated_keys(payloads.sparkSession)
    unique = distinct_payloads(payloads)
    parsed = unique.select(
        "payload_id", "tag", "mode", "request_start", "request_end",
        F.expr(whole_json_sql("body")).isNotNull().alias("is_json"),
        F.from_json("body", BODY)["Data"].alias("data"),
    )
    reason = F.when(~F.col("is_json"), F.lit("corrupt")).when(
        F.coalesce(F.size("data") < 1, F.lit(True)), F.lit("no_data")
    )
    return parsed.withColumn("reason", reason)


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """The rejects table: ``payload_id, tag, reason``."""
    return classify_payloads(payloads).where(F.col("reason").isNotNull()).select("payload_id", "tag", "reason")


def payload_samples(payloads: DataFrame) -> DataFrame:
    """Typed samples of every readable payload, one row per sample.

    ``value_text`` keeps the JSON text of the value (string or number).
    """
    readable = classify_payloads(payloads).where(F.col("reason").isNull())
    exploded = readable.select(
        "payload_id", "tag", "mode", "request_start",
        F.posexplode(F.get(F.col("data"), 0)["Samples"]).alias("pos", "s"),
    )
    return exploded.select(
        "payload_id",
        F.col("pos").cast("int").alias("pos"),
        "tag",
        sample_time("s.TimeStamp").alias("ts"),
        numeric_value("s.Value").alias("value"),
        F.col("s.Value").alias("value_text"),
        F.col("s.Quality").alias("quality"),
        is_bad_text("s.Value").alias("bad_text"),
        "mode",
        "request_start",
    )


def payload_ingest(payloads: DataFrame) -> DataFrame:
    """Readable payload samples with the public columns."""
    return payload_samples(payloads).select("payload_id", "pos", "tag", "ts", "value", "value_text", "quality")


def failed_payload_days(payloads: DataFrame) -> DataFrame:
    """``(tag, day)`` pairs whose every payload was rejected."""
    classified = classify_payloads(payloads).withColumn("day", F.to_date("request_start"))
    per_day = classified.groupBy("tag", "day").agg(
        F.max(F.col("reason").isNull()).alias("any_readable"),
        F.max(F.col("reason").isNotNull()).alias("any_rejected"),
    )
    return per_day.where(F.col("any_rejected") & ~F.col("any_readable")).select("tag", "day")
