"""Written intermediate tables that cut long jobs into steps."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from tankflow.session import fresh_folder


class Steps:
    """Intermediate tables of one run, in a new folder of the cluster's shared storage.

    Later steps neither repeat the work behind a written table nor depend on
    the executors that did it.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark, self.folder = spark, fresh_folder(spark, job)
        self.written: set[str] = set()

    def write(self, frame: DataFrame, name: str) -> DataFrame:
        """Write frame as a table of this run and read it back."""
        if name in self.written:
            raise ValueError(f"step {name} is already written")
        frame.write.option("compression", "zstd").parquet(f"{self.folder}/{name}")
        self.written.add(name)
        self.free_shuffles()
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def free_shuffles(self) -> None:
        """Let Spark delete the shuffle files of finished steps, which else stay until the driver is short of memory."""
        gc.collect()
        self.spark.sparkContext._jvm.System.gc()

    def drop(self, *names: str) -> None:
        """Delete tables that this run wrote and no later step reads."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            self.written.remove(name)
            path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(conf).delete(path, True)


def settle(frame: DataFrame, name: str) -> DataFrame:
    """Write frame to a folder of its own in the shared storage and read it back."""
    return Steps(frame.sparkSession, name).write(frame, "table")
