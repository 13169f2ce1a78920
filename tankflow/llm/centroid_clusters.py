"""Clustering of whole-number vectors around centroids, with a vector-approximation file.

Each component is also stored as the number of its cell, one byte.  Before a pass, tables give the least and
greatest squared distance from every cell to every centroid.  Their sums over a
vector's cells enclose its distance to each centroid, and its full components are
compared only with centroids whose intervals reach below the least upper end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankflow.llm.stages import Steps

ROWS = 4096
LONGEST = np.iinfo(np.int64).max
#: Squared distances of components below it fit in 64 bits, for up to 64 of them.
SAFE = 1 << 27


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.int64).reshape(-1, size)


@dataclass
class Cells:
    """Per component the inner borders of its cells, and the least and greatest value of each."""

    borders: list[np.ndarray]
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, low: np.ndarray, high: np.ndarray, bits: int) -> Cells:
        """Half of the borders part the sample values evenly by count, half by width.

        low and high are the components' limits over all vectors.
        """
        half = 1 << (bits - 1)
        shares = np.arange(1, half) / half
        borders = [
            np.unique([*np.quantile(x, shares, method="higher"), *np.linspace(x.min(), x.max(), half).round()]) for x in sample.T
        ]
        count = max(map(len, borders)) + 1
        lows, highs = np.empty((len(borders), count)), np.empty((len(borders), count))
        for d, inner in enumerate(borders):
            fill = count - len(inner) - 1
            lows[d] = np.concatenate([[low[d]], inner, np.full(fill, high[d])])
            highs[d] = np.concatenate([inner, np.full(fill + 1, high[d])])
        return cls(borders, lows, highs)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of every component, one row per component."""
        return np.stack([np.searchsorted(b, column, side="right") for b, column in zip(self.borders, vectors.T)]).astype(np.uint8)

    def tables(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """By component, cell and centroid, the least and greatest squared distance."""
        places = centroids.T.astype(float)[:, None, :]
        below, above = self.lows[:, :, None] - places, self.highs[:, :, None] - places
        inside = (below <= 0) & (above >= 0)
        squares = np.stack([below**2, above**2])
        return np.where(inside, 0.0, squares.min(0)), squares.max(0)


def nearest(vectors: np.ndarray, cells: np.ndarray, tables, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first if tied, and how many it was compared with in full."""
    low, high = (sum(table[d][cells[d]] for d in range(len(cells))) for table in tables)
    # Rounding of the sums is far below this share.
    open_pairs = low * (1 - 1e-9) <= high.min(1, keepdims=True) * (1 + 1e-9)
    compared = open_pairs.sum(1)
    best = open_pairs.argmax(1)
    unsure = np.flatnonzero(compared > 1)
    rows, numbers = np.nonzero(open_pairs[unsure])
    distances = squared(vectors[unsure[rows]], centroids[numbers])
    order = np.lexsort((numbers, distances, rows))
    first = np.searchsorted(rows[order], np.arange(len(unsure)))
    best[unsure] = numbers[order[first]]
    return best, np.where(compared > 1, compared, 0)


def squared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row of left from that of right."""
    if not left.size or (abs(left.astype(float)).max() < SAFE and abs(right.astype(float)).max() < SAFE and left.shape[1] <= 64):
        return ((left - right.astype(np.int64)) ** 2).sum(1)
    return ((left.astype(object) - right.astype(object)) ** 2).sum(1)


def _limits(vectors: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest value of each component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = np.full(size, LONGEST), np.full(size, -LONGEST - 1)
        for batch in batches:
            if batch.num_rows:
                values = _matrix(batch.column("vector"), size)
                low, high = np.minimum(low, values.min(0)), np.maximum(high, values.max(0))
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(low), pa.array(high)], names=["d", "low", "high"])

    parts = vectors.select("vector").mapInArrow(run, "d int, low long, high long")
    rows = parts.groupBy("d").agg(F.min("low").alias("low"), F.max("high").alias("high")).orderBy("d").collect()
    return np.array([r.low for r in rows]), np.array([r.high for r in rows])


def cluster_vectors(
    vectors: DataFrame, seeds: list[list[int]], *, rounds: int = 5, bits: int = 8, sample_rows: int = 10_000
) -> DataFrame:
    """Assign every row of vectors (vec_id, vector array<long>) to the nearest of some moving centroids.

    Centroids start as ``seeds``.  Each round assigns all vectors and then moves each
    centroid to the floor of its vectors' mean; one without vectors stays.  Returns
    vec_id, cluster (the centroid's number, the smaller if tied), distance (squared),
    compared (centroids that the full vector was compared with; 0 if its cells decided),
    cluster_inertia, inertia (distances summed over the cluster and over all) and
    centroid_sha256.

    Vectors that are null, hold a null or have another length than the seeds are left
    out.  Equal vectors share a cluster, and repeated rows stay.  Without seeds or
    vectors the result is empty.  Distances beyond a long count as the greatest long.
    Cells are fitted to about ``sample_rows`` vectors, chosen by hash; that affects how
    often full vectors are compared, not the result.
    """
    spark, size = vectors.sparkSession, len(seeds[0]) if seeds else 0
    whole = F.expr(f"size(vector) = {size} AND NOT exists(vector, x -> x IS NULL)")
    vectors = vectors.where(whole).select("vec_id", F.col("vector").cast("array<long>").alias("vector"))
    result = (
        "vec_id long, cluster int, distance long, compared int, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    count = vectors.count() if seeds else 0
    if not count:
        return spark.createDataFrame([], result)

    share = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(1 << 40)) < F.lit(int(min(1.0, sample_rows / count) * (1 << 40)))
    sample = [r.vector for r in vectors.where(share).select("vector").limit(2 * sample_rows).collect()]
    cells = Cells.fit(np.array([*sample, *seeds], np.int64), *_limits(vectors, size), bits)

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = cells.of(_matrix(batch.column("vector"), size)).T
            raw = pa.array([row.tobytes() for row in np.ascontiguousarray(codes)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, raw], names=[*batch.schema.names, "cells"])

    steps = Steps(spark, "centroid-clusters")
    approximated = vectors.mapInArrow(approximate, "vec_id long, vector array<long>, cells binary")
    stored = steps.write(approximated, "approximations")

    def blocks(batches: Iterator[pa.RecordBatch], centroids: np.ndarray):
        tables = cells.tables(centroids)
        for batch in batches:
            for row in range(0, batch.num_rows, ROWS):
                block = batch.slice(row, ROWS)
                values = _matrix(block.column("vector"), size)
                codes = np.frombuffer(b"".join(block.column("cells").to_pylist()), np.uint8).reshape(-1, size).T
                yield block, values, *nearest(values, codes, tables, centroids)

    def means(centroids: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros((len(centroids), size), object), np.zeros(len(centroids), np.int64)
            for _, values, best, _ in blocks(batches, centroids):
                order = np.argsort(best, kind="stable")
                numbers, starts = np.unique(best[order], return_index=True)
                kind = np.int64 if abs(values.astype(float)).max() < SAFE else object
                sums[numbers] += np.add.reduceat(values[order].astype(kind), starts, axis=0).astype(object)
                counts += np.bincount(best, minlength=len(centroids))
            used = np.flatnonzero(counts)
            sums = [[Decimal(int(x)) for x in sums[k]] for k in used]
            yield pa.RecordBatch.from_arrays(
                [pa.array(used, pa.int32()), pa.array(counts[used]), pa.array(sums, pa.list_(pa.decimal128(38, 0)))],
                names=["cluster", "n", "sums"],
            )

        parts = stored.mapInArrow(run, "cluster int, n long, sums array<decimal(38,0)>")
        total = [F.sum(F.col("sums")[d]).alias(f"s{d}") for d in range(size)]
        moved = centroids.copy()
        for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), *total).collect():
            moved[row.cluster] = [int(row[f"s{d}"]) // row.n for d in range(size)]
        return moved

    centroids = np.array(seeds, np.int64)
    for _ in range(rounds):
        centroids = means(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, values, best, compared in blocks(batches, centroids):
            distances = np.minimum(squared(values, centroids[best]), LONGEST).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [block.column("vec_id"), pa.array(best, pa.int32()), pa.array(distances), pa.array(compared, pa.int32())],
                names=["vec_id", "cluster", "distance", "compared"],
            )

    assigned = steps.write(stored.mapInArrow(assign, "vec_id long, cluster int, distance long, compared int"), "assigned")
    steps.drop("approximations")
    spread = {r.cluster: int(r.spread) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("spread")
    ).collect()}
    inertia = min(sum(spread.values()), int(LONGEST))
    rows = [
        (k, min(total, int(LONGEST)), inertia, hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest())
        for k, total in spread.items()
    ]
    facts = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select(*(part.split()[0] for part in result.split(", ")))
