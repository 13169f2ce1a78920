"""Token ids of documents in binary shards with constant-time access by document.

A store is a folder with two Parquet tables.  ``shards`` has one row per shard:
the raw ids of consecutive documents in ascending order of doc_id, and an index
that maps a document to its place in them by minimal perfect hashing.
``starts`` says how many ids lie in front of each shard and which doc_ids it
spans, so that a lookup reads only the shards of the wanted documents.  Spark writes both, so
a store works on any file system that the cluster reads, and a task that is run
again leaves no partial file.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tankflow.llm.blocks import text_blocks
from tankflow.llm.encoding import MEMO_BYTES, pack_ids, word_encoder
from tankflow.llm.perfect_hash import PerfectHash

SHARD_IDS = 400_000
_SHARDS = (
    "part int, shard int, first_id long, last_id long, n_ids long, width int, ids binary, doc_ids binary, ends binary,"
    " sizes binary, taken binary, fingerprints binary, before binary, places binary"
)


@dataclass
class Shard:
    """Ids of consecutive documents and the index of their places."""

    doc_ids: np.ndarray  # ascending; copies of an id stand side by side
    ends: np.ndarray  # end of each document's ids
    ids: np.ndarray
    index: PerfectHash
    places: np.ndarray  # by number of the key in index, its first document here

    @classmethod
    def build(cls, doc_ids: list[int], payloads: list[bytes], width: int) -> Shard:
        keys = np.array(doc_ids, np.int64)
        distinct, first = np.unique(keys, return_index=True)
        index = PerfectHash.build(distinct)
        places = np.zeros(len(distinct), np.int32)
        places[index.find(distinct)] = first
        ids = np.frombuffer(b"".join(payloads), "<u4").astype(f"<u{width}")
        return cls(keys, np.cumsum([len(x) // 4 for x in payloads], dtype=np.int64), ids, index, places)

    def row(self, part: int, number: int) -> dict:
        return {
            "part": part,
            "shard": number,
            "first_id": int(self.doc_ids[0]),
            "last_id": int(self.doc_ids[-1]),
            "n_ids": len(self.ids),
            "width": self.ids.itemsize,
            "ids": self.ids.tobytes(),
            "doc_ids": self.doc_ids.tobytes(),
            "ends": self.ends.tobytes(),
            "sizes": self.index.sizes.tobytes(),
            "taken": self.index.taken.tobytes(),
            "fingerprints": self.index.fingerprints.tobytes(),
            "before": self.index.before.tobytes(),
            "places": self.places.tobytes(),
        }

    @classmethod
    def read(cls, row: dict) -> Shard:
        index = PerfectHash(
            np.frombuffer(row["sizes"], np.int64),
            np.frombuffer(row["taken"], np.uint8),
            np.frombuffer(row["fingerprints"], np.uint32),
            np.frombuffer(row["before"], np.uint32),
        )
        return cls(
            np.frombuffer(row["doc_ids"], np.int64),
            np.frombuffer(row["ends"], np.int64),
            np.frombuffer(row["ids"], f"<u{row['width']}"),
            index,
            np.frombuffer(row["places"], np.int32),
        )

    def place(self, doc_ids: np.ndarray) -> np.ndarray:
        """Where the first document with each id stands, -1 if the shard has none."""
        numbers = self.index.find(doc_ids)
        return np.where(numbers >= 0, self.places[numbers], -1)

    def span(self, place: int) -> tuple[int, int]:
        return int(self.ends[place - 1]) if place else 0, int(self.ends[place])


def write_store(
    documents: DataFrame, path: str, tokenizer: str, *, end_id: int = 2, shard_ids: int = SHARD_IDS
) -> None:
    """Write the ids of every text, each followed by end_id, in ascending order of doc_id.

    A null or empty text is the end id alone.  Rows with the same doc_id are all
    kept, side by side; access by id finds the first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer, MEMO_BYTES), pack_ids([end_id])
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        part, number = TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        payloads: list[bytes] = []
        held = 0

        def flush() -> pa.RecordBatch:
            row = Shard.build(doc_ids, payloads, width).row(part, number)
            arrays = [pa.array([row[f.name]], f.type) for f in schema]
            return pa.RecordBatch.from_arrays(arrays, schema=schema)

        kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
        schema = pa.schema([(n, kinds[k]) for n, k in (x.split() for x in _SHARDS.split(","))])
        for block in text_blocks(batches, "text"):
            for doc_id, text in zip(block.column("doc_id").to_pylist(), block.column("text").to_pylist()):
                doc_ids.append(doc_id)
                payloads.append(encoder.encode(text) + end)
                held += len(payloads[-1]) // 4
                if held >= shard_ids:
                    yield flush()
                    doc_ids, payloads, held, number = [], [], 0, number + 1
        if doc_ids:
            yield flush()

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    shards = ordered.sortWithinPartitions("doc_id").mapInArrow(run, _SHARDS)
    # A row group for each shard lets a lookup skip the others.
    shards.write.options(**{"compression": "none", "parquet.block.row.count.limit": 1}).parquet(f"{path}/shards")

    sizes = documents.sparkSession.read.parquet(f"{path}/shards").select("part", "shard", "first_id", "last_id", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n_part"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n_part").over(before), F.lit(0)).alias("part_start"))
    starts = sizes.join(parts, "part").select(
        "part", "shard", "first_id", "last_id", (F.col("part_start") + F.coalesce(F.sum("n_ids").over(inside), F.lit(0))).alias("shard_start")
    )
    starts.write.parquet(f"{path}/starts")


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: doc_id, start (ids of all documents before it) and its ids.

    The ids are packed as little-endian unsigned 32-bit integers.  Each document
    is looked up by its key in the shard's index.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                (row,) = batch.slice(k, 1).to_pylist()
                shard = Shard.read(row)
                places = shard.place(shard.doc_ids)
                same = np.arange(len(places)) - np.searchsorted(shard.doc_ids, shard.doc_ids)
                spans = [shard.span(place) for place in (places + same).tolist()]
                ids = [shard.ids[a:b].astype("<u4").tobytes() for a, b in spans]
                starts = np.array([a for a, _ in spans], np.int64) + row["shard_start"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.doc_ids), pa.array(starts), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "ids"],
                )

    shards, starts = spark.read.parquet(f"{path}/shards"), spark.read.parquet(f"{path}/starts")
    starts = starts.select("part", "shard", "shard_start")
    return shards.join(starts, ["part", "shard"]).mapInArrow(run, "doc_id long, start long, ids binary")


def find_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The documents of a store with the given ids, as read_store returns them.

    Only shards that span one of the ids are read, and each id is looked up in
    their indexes.  Ids that the store lacks have no row; copies have one each.
    """
    wanted = np.unique(np.array(doc_ids, np.int64))
    spans = spark.read.parquet(f"{path}/starts").toArrow()
    first, last = (spans.column(c).to_numpy() for c in ("first_id", "last_id"))
    spans = spans.filter(pa.array(np.searchsorted(wanted, first) < np.searchsorted(wanted, last, side="right")))
    starts = {(row["part"], row["shard"]): row["shard_start"] for row in spans.to_pylist()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start = starts.get((row["part"], row["shard"]))
                if start is None:
                    continue
                shard, found = Shard.read(row), []
                for doc_id, place in zip(wanted.tolist(), shard.place(wanted).tolist()):
                    while 0 <= place < len(shard.doc_ids) and shard.doc_ids[place] == doc_id:
                        a, b = shard.span(place)
                        found.append({"doc_id": doc_id, "start": start + a, "ids": shard.ids[a:b].astype("<u4").tobytes()})
                        place += 1
                yield pa.RecordBatch.from_pylist(found, pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}))

    shards = spark.read.parquet(f"{path}/shards").where(F.col("first_id").isin(spans.column("first_id").to_pylist()))
    return shards.mapInArrow(run, "doc_id long, start long, ids binary")
