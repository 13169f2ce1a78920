"""Exact search for the highest inner products with M-trees.

Vectors get one more component that makes them equally long; the nearest
vectors are then those with the highest inner products.  An M-tree keeps them in
pages under nodes with a centre, a covering radius and the distance to the
centre above.  A search visits nodes in order of the best score they could
hold, and the triangle inequality over stored distances rules out nodes and
vectors before their own distance is computed.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tankflow.llm.stages import settle

PAGE = 256
BRANCHES = 16
#: Relative room for rounding when bounds are compared; scores themselves are exact.
SLACK = 1e-9
LONGEST = 2**63 - 1
#: Products of vectors with a smaller sum of squares are exact in floating point.
EXACT = 2.0**53


@dataclass
class Node:
    """Rows of a page, or children, with the distance of each to this node's centre."""

    center: np.ndarray
    radius: float
    distances: np.ndarray
    rows: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)

    def pack(self) -> None:
        self.centers = np.array([child.center for child in self.children])
        self.radii = np.array([child.radius for child in self.children])


def _distances(points: np.ndarray, center: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - center) ** 2).sum(1))


class MetricTree:
    """M-tree over integer vectors, for inner products with others."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.whole, self.vectors = ids[order], vectors[order], vectors[order].astype(np.float64)
        squares = (self.vectors**2).sum(1)
        self.limit = float(squares.max(initial=0))
        self.points = np.concatenate([self.vectors, np.sqrt(self.limit - squares)[:, None]], 1)
        self.root = self._build(np.arange(len(ids)), self.points.mean(0) if len(ids) else None)

    def _build(self, rows: np.ndarray, center: np.ndarray) -> Node:
        distances = _distances(self.points[rows], center) if len(rows) else np.zeros(0)
        radius = float(distances.max(initial=0))
        if len(rows) <= PAGE or radius == 0:
            return Node(center, radius, distances, rows)
        picks = self.points[rows[np.linspace(0, len(rows) - 1, BRANCHES).astype(int)]]
        picks[0] = self.points[rows[distances.argmax()]]
        near = ((picks**2).sum(1) - 2 * self.points[rows] @ picks.T).argmin(1)
        groups = [rows[near == k] for k in np.unique(near)]
        if len(groups) == 1:
            groups = np.array_split(rows, BRANCHES)
        children = [self._build(group, self.points[group].mean(0)) for group in groups]
        node = Node(center, radius, _distances(np.array([c.center for c in children]), center), None, children)
        node.pack()
        return node

    def search(self, query_id: int, query: np.ndarray, count: int) -> list[tuple[int, int]]:
        """Score and id of the count best vectors but query_id's own; ties go to smaller ids."""
        whole, query = query.astype(object), query.astype(np.float64)
        point = np.append(query, 0.0)
        base = float(query @ query) + self.limit
        room = SLACK * (base + 1)
        rounded = base >= EXACT
        best: list[tuple[int, int]] = []  # score and negated id, worst first
        reach = np.inf  # no vector farther away can be among the best
        start = float(np.sqrt(((point - self.root.center) ** 2).sum()))
        heap = [(max(0.0, start - self.root.radius), 0, start, self.root)]
        pushed = 0
        while heap:
            bound, _, distance, node = heapq.heappop(heap)
            if bound > reach:
                break
            gaps = np.abs(distance - node.distances)
            if node.rows is None:
                near = np.flatnonzero(gaps - node.radii <= reach)
                own = _distances(node.centers[near], point)
                for k, d in zip(near.tolist(), own.tolist()):
                    bound = max(0.0, d - node.radii[k])
                    if bound <= reach:
                        pushed += 1
                        heapq.heappush(heap, (bound, pushed, d, node.children[k]))
                continue
            rows = node.rows[gaps <= reach]
            scores = self.vectors[rows] @ query
            if len(best) == count:
                hit = scores >= best[0][0] - room * rounded
                rows, scores = rows[hit], scores[hit]
            if rounded and len(rows):  # what rounding may have moved is multiplied again in whole numbers
                least = np.sort(scores)[-count - 1 :][0] - room
                rows = rows[scores >= least]
                scores = self.whole[rows].astype(object) @ whole
            elif len(rows) > count + 1:  # of one page only so many can count
                top = np.lexsort((self.ids[rows], -scores))[: count + 1]
                rows, scores = rows[top], scores[top]
            for score, one in zip(scores.tolist(), self.ids[rows].tolist()):
                if one == query_id:
                    continue
                if len(best) < count:
                    heapq.heappush(best, (int(score), -one))
                elif (int(score), -one) > best[0]:
                    heapq.heapreplace(best, (int(score), -one))
            if len(best) == count:
                reach = float(np.sqrt(max(0.0, base - 2 * best[0][0]) + room))
        return [(score, -one) for score, one in sorted(best, key=lambda x: (-x[0], -x[1]))]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def top_products(
    vectors: DataFrame, queries: DataFrame, *, count: int = 10, tree_rows: int = 20_000, query_rows: int = 2_000
) -> DataFrame:
    """query_id, rank, vec_id and score of the count best vectors for each query.

    Both tables have vec_id and vector, an array of whole numbers.  Products
    are exact; one beyond a long counts as the greatest or least long.  A query is not its own neighbour and
    meets only vectors of its own length.  Null and empty vectors take no part.
    Vectors are dealt into trees and queries into blocks; each tree answers each
    block, and the answers are merged per query.
    """
    good = F.size("vector") > 0

    def dealt(rows: DataFrame, name: str, size: int) -> tuple[DataFrame, int]:
        groups = rows.where(good).count() // size + 1
        return rows.where(good).select(
            "vec_id", "vector", F.size("vector").alias("width"), F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias(name)
        ), groups

    trees, n_trees = dealt(vectors, "tree", tree_rows)
    blocks, n_blocks = dealt(queries, "block", query_rows)
    trees = trees.withColumn("block", F.explode(F.expr(f"sequence(0L, {n_blocks - 1}L)")))
    blocks = blocks.withColumn("tree", F.explode(F.expr(f"sequence(0L, {n_trees - 1}L)")))
    keys = ["tree", "block", "width"]

    def search(_, held: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if len(held) and len(asked):
            tree = MetricTree(held.column("vec_id").to_numpy(), _matrix(held.column("vector")))
            for query_id, query in zip(asked.column("vec_id").to_pylist(), _matrix(asked.column("vector"))):
                found = tree.search(query_id, query, count)
                out += [(query_id, one, min(max(score, -LONGEST - 1), LONGEST)) for score, one in found]
        columns = np.array(out, np.int64).reshape(-1, 3).T
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))

    found = trees.groupBy(keys).cogroup(blocks.groupBy(keys)).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    found = settle(found, "tree-answers")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")
