"""Structured Streaming jobs over landed tag samples.

Every job reads the landing folder as a file stream against the declared
sample schema and does its work in ``foreachBatch``, where each micro-batch
is an ordinary DataFrame:

* ``start_sample_ingest`` keeps a typed, de-duplicated sample table (one row
  per tag and whole second, lowest ``seq``).
* ``LiveTankState`` keeps the latest value of every tank's signals.
* ``start_report_stream`` keeps the event report current per tank-day.
* ``start_calibration_stream`` keeps the daily calibration current per tank-day.

No job holds streaming state, and no batch rewrites what an earlier one stored:
each adds a folder of its own (see :mod:`tankflow.sources.batches`), and readers
take the lowest ``seq`` or the latest version of a tank-day.  Progress (source
offsets and commits) lives in the checkpoint location, so a restarted query
resumes after the last committed batch without losing or repeating rows.
Late rows are handled by recomputing the tank-days they touch, however late
they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tankflow.operators.catalog import matchable_roles
from tankflow.operators.samples import type_samples
from tankflow.plans import pipeline as P
from tankflow.plans.daily import recompute_runs, tank_tags, touched_runs
from tankflow.plans.jobs_sql import ROLES_CTE, TYPED_SAMPLES_CTE
from tankflow.plans.runs import lab_runs
from tankflow.plans.storage import sample_store
from tankflow.schemas import CALIBRATION_DDL, REPORT_DDL, TAG_SAMPLES
from tankflow.settings import DEFAULT_SETTINGS, ReportSettings
from tankflow.sources.batches import read_batches, read_runs, write_batch, write_runs
from tankflow.sources.store import BatchStore
from tankflow.sources.tables import Tables

LANDED_ROWS = (
    "seq long, tag string, time_stamp string, value string, quality int, received_at timestamp_ntz, "
    "day date, bucket int"
)

DAY_OF_TEXT = "try_to_date(substring(time_stamp, 1, 10))"

# Tags of one tank share the text before the '#', so a tank's rows mostly lie in one
# bucket of a day.  Any other naming only means that more buckets are read.
BUCKETS = 8
BUCKET_OF_TAG = f"CAST(pmod(xxhash64(substring_index(tag, '#', 1)), {BUCKETS}) AS INT)"


def read_sample_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder of raw sample files as a stream, in landing order.

    Files are taken oldest first; ``files_per_batch`` bounds how many files
    one micro-batch reads.  Extra columns (such as partition folders of the
    landing layout) are dropped.
    """
    reader = spark.readStream.schema(TAG_SAMPLES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing).select(*TAG_SAMPLES.fieldNames())


def _start(stream: DataFrame, handle, progress: str, available_now: bool, name: str) -> StreamingQuery:
    writer = stream.writeStream.queryName(name).foreachBatch(handle).option("checkpointLocation", progress)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------- de-duplicated sample table


def start_sample_ingest(
    stream: DataFrame, path: str, progress: str, available_now: bool = True, merge_every: int = 100
) -> StreamingQuery:
    """Keep the de-duplicated sample table at ``path`` up to date from ``stream``.

    Every ``merge_every`` batches are merged into one clean version.
    """
    return _start(stream, _keep(sample_store(stream.sparkSession, path), type_samples, merge_every), progress,
                  available_now, "sample-ingest")


def _keep(store: BatchStore, prepare, merge_every: int):
    """A batch handler that adds prepared rows to a store and merges it from time to time."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.add(prepare(batch), batch_id)
        if (batch_id + 1) % merge_every == 0:
            store.merge_batches()
            store.drop_merged()

    return handle


def read_sample_table(spark: SparkSession, path: str) -> DataFrame:
    """The sample table: over all batches, the lowest ``seq`` per tag and second."""
    return sample_store(spark, path).read()


# ---------------------------------------------------------------- latest values

LATEST_SIGNALS = (
    "tank string, signal string, ts timestamp_ntz, seq long, value double, value_text string, quality int, "
    "received_at timestamp"
)


def latest_samples(rows: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys`` the sample with the greatest ``ts``, of several at that second the lowest ``seq``."""
    sample = "struct(ts, -seq AS nseq, value, value_text, quality, received_at)"
    latest = rows.where("ts IS NOT NULL").groupBy(*keys).agg(F.expr(f"max({sample}) AS s"))
    return latest.selectExpr(
        *keys, "s.ts", "-s.nseq AS seq", "s.value", "s.value_text", "s.quality", "CAST(s.received_at AS TIMESTAMP) AS received_at"
    )


class LiveTankState:
    """The latest value of every catalog tank's signals, kept current from a sample stream.

    Each batch shrinks to one row per tank and signal before it is stored, so the
    table's size follows the number of tags.  The newest sample time wins, in
    whatever order rows arrive.
    """

    def __init__(self, catalog: DataFrame, path: str, merge_every: int = 100) -> None:
        self.roles = matchable_roles(catalog).select("tank", "signal", "tag")
        self.merge_every = merge_every
        keys = ["tank", "signal"]
        self.store = BatchStore(catalog.sparkSession, path, LATEST_SIGNALS, keys, lambda rows: latest_samples(rows, *keys))

    def _by_signal(self, batch: DataFrame) -> DataFrame:
        return latest_samples(type_samples(batch), "tag").join(self.roles, "tag")

    def start(self, stream: DataFrame, progress: str, available_now: bool = True) -> StreamingQuery:
        return _start(stream, _keep(self.store, self._by_signal, self.merge_every), progress, available_now, "live-tanks")

    def read(self) -> DataFrame:
        """One row per tank and signal; a value of quality 0 is blank."""
        return self.store.read().selectExpr(
            "tank", "signal", "ts", "CASE WHEN quality <> 0 THEN value END AS value",
            "CASE WHEN quality <> 0 THEN value_text END AS value_text", "quality", "received_at",
        )


LIVE_TANK_STATE_SQL = f"""
WITH {TYPED_SAMPLES_CTE}, {ROLES_CTE},
latest AS (SELECT * FROM dedup QUALIFY row_number() OVER (PARTITION BY tag ORDER BY ts DESC) = 1)
SELECT r.tank, r.signal, l.ts, CASE WHEN l.quality <> 0 THEN l.value END AS value,
  CASE WHEN l.quality <> 0 THEN l.value_text END AS value_text, l.quality, t.received_at
FROM latest l JOIN usable_roles r ON r.tag = l.tag JOIN typed t ON t.seq = l.seq
"""


# ---------------------------------------------------------------- tank-day tables


class TankDayStream:
    """A table of rows keyed by tank-day, kept current from a sample stream.

    ``store`` holds three tables of batches: ``landed``, the raw rows by day and
    tag bucket; ``touched``, the tank-days that each batch has rows for; and
    ``versions``, the published rows.  Each batch recomputes the tank-days it
    touches with ``build``, from the landed rows of their days and buckets alone,
    and publishes them as a new version; one whose rows all disappear is withdrawn.
    """

    def __init__(self, tables: Tables, store: str, build, columns: str):
        self.tables = tables
        self.store = store.rstrip("/")
        self.build = build
        self.columns = columns

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed, touched = f"{self.store}/landed", f"{self.store}/touched"
        keyed = batch.selectExpr("*", f"{DAY_OF_TEXT} AS day", f"{BUCKET_OF_TAG} AS bucket")
        write_batch(keyed.where("day IS NOT NULL"), landed, batch_id, "day", "bucket")
        stored = read_batches(spark, landed, LANDED_ROWS)
        own = stored.where(F.col("batch") == batch_id).select(*TAG_SAMPLES.fieldNames())
        write_batch(touched_runs(own, self.tables), touched, batch_id)
        runs = read_batches(spark, touched, "tank string, run date").where(F.col("batch") == batch_id)
        # At most the days of history and the fixed number of buckets.
        tags = runs.join(tank_tags(self.tables), "tank")
        found = tags.agg(F.collect_set("run").alias("days"), F.collect_set(F.expr(BUCKET_OF_TAG)).alias("buckets")).first()
        if not found.days:
            return
        needed = stored.where(F.col("day").isin(found.days) & F.col("bucket").isin(found.buckets))
        subset = self.tables.with_samples(needed.select(*TAG_SAMPLES.fieldNames()))
        runs = runs.select("tank", "run")
        write_runs(self.build(subset, runs), runs, f"{self.store}/versions", batch_id)

    def start(self, stream: DataFrame, progress: str, available_now: bool = True, name: str = "tank-days"):
        return _start(stream, self.apply, progress, available_now, name)

    def read(self, spark: SparkSession) -> DataFrame:
        names = [column.split()[0] for column in self.columns.split(", ")]
        return read_runs(spark, f"{self.store}/versions", self.columns).select(*names)


def report_stream(tables: Tables, store: str, settings: ReportSettings = DEFAULT_SETTINGS) -> TankDayStream:
    """The event report (lab grid, daily runs) kept per tank-day."""

    def build(subset: Tables, runs: DataFrame) -> DataFrame:
        return recompute_runs(subset, runs, settings)

    return TankDayStream(tables, store, build, REPORT_DDL)


def calibration_stream(tables: Tables, store: str, settings: ReportSettings = DEFAULT_SETTINGS) -> TankDayStream:
    """The daily calibration kept per tank-day (``run`` is the calibration day)."""

    def build(subset: Tables, runs: DataFrame) -> DataFrame:
        rows = P.calibration_rows(lab_runs(subset, settings, daily=True, only_runs=runs))
        return rows.withColumn("run", F.col("day")).join(runs, ["tank", "run"], "left_semi")

    return TankDayStream(tables, store, build, CALIBRATION_DDL)


def start_report_stream(
    stream: DataFrame, tables: Tables, store: str, progress: str,
    settings: ReportSettings = DEFAULT_SETTINGS, available_now: bool = True,
) -> StreamingQuery:
    """Keep the event report under ``store`` current from a sample stream."""
    return report_stream(tables, store, settings).start(stream, progress, available_now, "event-report")


def start_calibration_stream(
    stream: DataFrame, tables: Tables, store: str, progress: str,
    settings: ReportSettings = DEFAULT_SETTINGS, available_now: bool = True,
) -> StreamingQuery:
    """Keep the daily calibration under ``store`` current from a sample stream."""
    return calibration_stream(tables, store, settings).start(stream, progress, available_now, "calibration")
