"""Tables that only ever grow: one folder per batch, never rewritten.

Each batch writes ``<path>/batch=<id>``.  Once Spark has marked that folder as
complete it stays as it is, and handling the batch again after a stop writes
nothing.  A folder that a stop left unfinished is written anew.  No write touches
the rows of another batch, so a stop at any point loses nothing.

Batch ids come from a stream's progress, so a table belongs to the one progress
folder it was started with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether the path's file system holds a file or folder there."""
    context = spark.sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(context._jsc.hadoopConfiguration()).exists(place)


def is_complete(spark: SparkSession, path: str, batch_id: int) -> bool:
    return path_exists(spark, f"{path}/batch={batch_id}/_SUCCESS")


def write_batch(rows: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    """Write the rows of one batch, unless an earlier attempt completed it."""
    if is_complete(rows.sparkSession, path, batch_id):
        return
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partitions).parquet(f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """Rows of all batches with their ``batch``; ``columns`` declares the others.

    A table without any batch yet has no rows.
    """
    schema = f"{columns}, batch long"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_runs(rows: DataFrame, runs: DataFrame, path: str, batch_id: int) -> None:
    """Publish a new version of the rows of ``runs`` (``tank, run``).

    The rows come first and the list of runs last.  Until a run is listed,
    readers keep its version before; a listed run without rows is withdrawn.
    """
    write_batch(rows, f"{path}/rows", batch_id)
    write_batch(runs.select("tank", "run"), f"{path}/runs", batch_id)


def read_runs(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The latest version of each run's rows, with ``run`` and ``batch``."""
    latest = read_batches(spark, f"{path}/runs", "tank string, run date").groupBy("tank", "run").agg(
        F.max("batch").alias("batch")
    )
    rows = read_batches(spark, f"{path}/rows", f"{columns}, run date")
    return rows.join(latest, ["tank", "run", "batch"], "left_semi")
