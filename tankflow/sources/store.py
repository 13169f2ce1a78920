"""A stored table that grows by batches and is merged into clean versions.

``<path>/batch=<id>`` holds the rows of one batch, as :mod:`tankflow.sources.batches`
writes them.  ``<path>/_versions/<n>`` holds all batches up to some id as one
table.  A version counts from the moment its ``upto`` is written, which happens
last.  Readers take the newest such version and the batches after it, so a stop at
any point leaves a complete table.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tankflow.sources.batches import is_complete, path_exists, read_batches, write_batch


class BatchStore:
    """A table at ``path`` whose state is ``merge`` of all rows that its batches hold.

    ``columns`` declares the stored columns.  ``merge`` keeps one of them per
    ``keys``, and may be applied again to its own result together with further
    rows.  Batch ids ascend; a batch that is added again changes nothing.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: str, keys: list[str], merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        self.spark, self.path, self.columns, self.keys, self.merge = spark, path.rstrip("/"), columns, keys, merge
        self.versions = f"{self.path}/_versions"
        self._written: list[str] = []  # folders that this object made and may delete

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of one batch, unless it is stored or merged already."""
        if batch_id <= self.merged_upto() or is_complete(self.spark, self.path, batch_id):
            return
        write_batch(self.merge(rows), self.path, batch_id)
        self._written.append(f"{self.path}/batch={batch_id}")

    def _folders(self, path: str) -> list[str]:
        """Names of the folders in path."""
        if not path_exists(self.spark, path):
            return []
        context = self.spark.sparkContext
        place = context._jvm.org.apache.hadoop.fs.Path(path)
        found = place.getFileSystem(context._jsc.hadoopConfiguration()).listStatus(place)
        return [status.getPath().getName() for status in found if status.isDirectory()]

    def _latest(self) -> tuple[str | None, int]:
        """Folder of the newest published version and the last batch in it."""
        numbers = sorted((int(name) for name in self._folders(self.versions) if name.isdigit()), reverse=True)
        for number in numbers:
            folder = f"{self.versions}/{number}"
            if path_exists(self.spark, f"{folder}/upto/_SUCCESS"):
                return folder, self.spark.read.schema("upto long").parquet(f"{folder}/upto").first().upto
        return None, -1

    def merged_upto(self) -> int:
        """Id of the last batch that the newest version holds, -1 without a version."""
        return self._latest()[1]

    def stored_rows(self) -> DataFrame:
        """Rows of the newest version (``batch`` is null) and of the batches after it, not merged."""
        folder, upto = self._latest()
        later = read_batches(self.spark, self.path, self.columns).where(F.col("batch") > upto)
        if folder is None:
            return later
        version = self.spark.read.schema(self.columns).parquet(f"{folder}/rows")
        return version.withColumn("batch", F.lit(None).cast("long")).unionByName(later)

    def _later_batches(self) -> list[int]:
        """Ids of the batches after the newest version, unfinished ones included."""
        upto, names = self.merged_upto(), (name.partition("=") for name in self._folders(self.path))
        return sorted(int(number) for key, _, number in names if key == "batch" and int(number) > upto)

    def read(self) -> DataFrame:
        """The table as it stands."""
        folder, _ = self._latest()
        if folder is not None and not self._later_batches():
            return self.spark.read.schema(self.columns).parquet(f"{folder}/rows")
        return self.merge(self.stored_rows().drop("batch"))

    def merge_batches(self) -> bool:
        """Publish a version with all batches before the first unfinished one; false if that is nothing new.

        Rows are laid out in ranges of the keys.  The same shuffle serves the merge,
        and no single key makes a task large.
        """
        batches = list(takewhile(lambda batch: is_complete(self.spark, self.path, batch), self._later_batches()))
        if not batches:
            return False
        rows = self.stored_rows().where(F.col("batch").isNull() | (F.col("batch") <= batches[-1])).drop("batch")
        merged = self.merge(rows.repartitionByRange(*self.keys)).sortWithinPartitions(*reversed(self.keys))
        taken = [int(name) for name in self._folders(self.versions) if name.isdigit()]
        folder = f"{self.versions}/{max(taken, default=-1) + 1}"
        merged.write.parquet(f"{folder}/rows")
        self._publish(folder, batches[-1])
        self._written.append(folder)
        return True

    def _publish(self, folder: str, upto: int) -> None:
        self.spark.createDataFrame([(upto,)], "upto long").coalesce(1).write.parquet(f"{folder}/upto")

    def superseded(self) -> list[str]:
        """Folders that no reader needs since the newest version was published."""
        newest, upto = self._latest()
        old = [f"{self.versions}/{n}" for n in self._folders(self.versions) if n.isdigit()]
        number = -1 if newest is None else int(newest.rpartition("/")[2])
        versions = [folder for folder in old if int(folder.rpartition("/")[2]) < number]
        names = [name for name in self._folders(self.path) if name.startswith("batch=")]
        return versions + [f"{self.path}/{name}" for name in names if int(name.partition("=")[2]) <= upto]

    def drop_merged(self) -> list[str]:
        """Delete the superseded folders that this object wrote; return those that remain.

        Folders of earlier runs are left to the site's own clean-up.
        """
        context, rest = self.spark.sparkContext, []
        for folder in self.superseded():
            if folder not in self._written:
                rest.append(folder)
                continue
            place = context._jvm.org.apache.hadoop.fs.Path(folder)
            place.getFileSystem(context._jsc.hadoopConfiguration()).delete(place, True)
            self._written.remove(folder)
        return rest
