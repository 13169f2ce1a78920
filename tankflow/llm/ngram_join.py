"""Groups of near-duplicate texts by an exact Jaccard join on word n-grams.

The global order of n-grams is cut into fragments, and each text's set into the
parts that fall into them.  The overlap of two texts is counted per fragment
and summed.  Three exact steps keep the join small:

* Texts with equal sets are one class.  Only its first document goes on.
* A text of which over a fifth of the n-grams occur nowhere else cannot reach
  the threshold.  One fragment of all texts rules most of them out.
* In the order of frequency, linked texts share an n-gram among the rarest
  fifth of each set.  Only these meet in the join.

In a large group of copies each text is first compared with a few central ones.
Only texts that are not in one component by then are compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tankflow.llm.blocks import text_blocks
from tankflow.llm.components import components
from tankflow.llm.stages import settle
from tankflow.llm.words import mix, split_words

GRAM_WORDS = 5
FRAGMENTS = 4


def gram_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the distinct n-grams of each text, in ascending order.

    A text with fewer than GRAM_WORDS words has its whole sequence as its one n-gram.
    """
    words = split_words(column, lower=True)
    starts, hashes = words.grams(GRAM_WORDS)
    rows, count = words.text_of_word(), np.diff(words.first)
    rows = rows[starts]
    for size in range(1, GRAM_WORDS):
        short = np.flatnonzero(count == size)
        at, whole = words.grams(size)
        whole = whole[np.searchsorted(at, words.first[short])]
        rows, hashes = np.concatenate([rows, short]), np.concatenate([hashes, mix(whole + np.uint64(size))])
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[fresh], hashes[fresh]


def _fragment(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(62)).astype(np.int64)


def _sizes(documents: DataFrame) -> DataFrame:
    """n_shingles of each document, and a signature that equal sets have in common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            rows, hashes = gram_sets(block.column("text"))
            ends = np.searchsorted(rows, np.arange(block.num_rows + 1))
            sums = []
            for salt in (0x1F83D9ABFB41BD6B, 0x5BE0CD19137E2179):
                running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(salt)))])
                sums.append((running[ends[1:]] - running[ends[:-1]]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), *map(pa.array, (np.diff(ends), *sums))],
                names=["doc_id", "n_shingles", "sign_a", "sign_b"],
            )

    return documents.mapInArrow(run, "doc_id long, n_shingles long, sign_a long, sign_b long")


def _one_fragment(documents: DataFrame) -> DataFrame:
    """Documents and n-grams of the first fragment."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            rows, hashes = gram_sets(block.column("text"))
            here = _fragment(hashes) == 0
            doc_ids = np.asarray(block.column("doc_id"))[rows[here]]
            yield pa.RecordBatch.from_arrays([pa.array(hashes[here].view(np.int64)), pa.array(doc_ids)], names=["gram", "doc_id"])

    return documents.mapInArrow(run, "gram long, doc_id long")


def _parts(documents: DataFrame) -> DataFrame:
    """Each document's set, one row per fragment that it has n-grams in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            rows, hashes = gram_sets(block.column("text"))
            key = rows * FRAGMENTS + _fragment(hashes)
            edges = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][: len(key)])
            lists = pa.ListArray.from_arrays(
                pa.array(np.r_[edges, len(key)], pa.int32()), pa.array(hashes.view(np.int64))
            )
            doc_ids = np.asarray(block.column("doc_id"))[rows[edges]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids), pa.array(key[edges] % FRAGMENTS), lists], names=["doc_id", "fragment", "grams"]
            )

    return documents.mapInArrow(run, "doc_id long, fragment long, grams array<long>")


def _alone(grams: DataFrame) -> DataFrame:
    """How many of each document's n-grams no other document has."""
    owners = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("texts"), F.min("doc_id").alias("doc_id"))
    return owners.where("texts = 1").groupBy("doc_id").agg(F.count(F.lit(1)).alias("alone"))


def _linked(pairs: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b, n_a, n_b) whose similarity reaches percent, by summed overlaps of fragments."""
    left = parts.select(F.col("doc_id").alias("a"), "fragment", F.col("grams").alias("grams_a"))
    right = parts.select(F.col("doc_id").alias("b"), "fragment", F.col("grams").alias("grams_b"))
    partial = pairs.join(left, "a").join(right, ["b", "fragment"]).select(
        "a", "b", "n_a", "n_b", F.size(F.array_intersect("grams_a", "grams_b")).alias("common")
    )
    common = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("common").alias("common"))
    return common.where(f"100 * common >= {percent} * (n_a + n_b - common)").select("a", "b")


def near_duplicates(documents: DataFrame, *, percent: int = 80, star_rounds: int = 2) -> DataFrame:
    """n_shingles and component_id of each document.

    Two documents are linked if the Jaccard similarity of their sets of distinct
    5-word n-grams, with A-Z as small letters, is at least percent (80 or more).
    component_id is the smallest doc_id that links lead to.  A text without
    words, or null, is linked with nothing.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sizes = settle(_sizes(documents), "set-sizes")
    alone = settle(_alone(_one_fragment(documents)), "unshared-grams")

    spare = f"100 * alone <= {100 - percent} * n_shingles"  # what may be missing from the other set
    same = ["n_shingles", "sign_a", "sign_b"]
    first = sizes.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("doc_id"))
    possible = first.join(alone, "doc_id", "left").fillna(0, ["alone"]).where(spare).select("doc_id")
    parts = settle(_parts(documents.join(possible, "doc_id")), "gram-sets")
    grams = parts.select("doc_id", F.explode("grams").alias("gram"))
    shared = settle(grams.groupBy("gram").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1"), "shared-grams")
    meeting = settle(_rarest(grams.join(shared, "gram"), sizes, percent), "rarest-grams")

    links, labels = None, None
    for turn in range(star_rounds + 1):
        pairs = _star_pairs(meeting, labels, turn) if turn < star_rounds else _open_pairs(meeting, labels)
        # A pair's overlap is at most what neither keeps to itself, and its union holds that too.
        most = "least(n_a - alone_a, n_b - alone_b)"
        pairs = pairs.where(f"100 * {most} >= {percent} * ({most} + alone_a + alone_b)")
        # At the first n-gram in the order that both have, all common ones are still to come.
        rest = "(1 + least(n_a - place_a, n_b - place_b))"
        pairs = pairs.where(f"{100 + percent} * {rest} >= {percent} * (n_a + n_b)")
        pairs = pairs.select("a", "b", "n_a", "n_b").distinct()
        found = settle(_linked(settle(pairs, "pairs"), parts, percent), "links")
        links = found if links is None else links.unionByName(found)
        labels = components(links)

    members = first.withColumnRenamed("doc_id", "node").join(labels, "node", "left")
    members = members.withColumn("component", F.coalesce("component", "node")).select(*same, "component")
    # Written first, so that Spark can split the join where one text has very many copies.
    members = settle(members, "classes")
    joined = sizes.join(members, same, "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _rarest(shared: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """The n-grams by which each document must meet any that it is linked with."""
    by_rarity = Window.partitionBy("doc_id").orderBy("texts", "gram")
    ranked = shared.select(
        "doc_id",
        "gram",
        F.row_number().over(by_rarity).alias("place"),
        F.count(F.lit(1)).over(Window.partitionBy("doc_id")).alias("n_shared"),
    ).join(sizes.select("doc_id", "n_shingles"), "doc_id")
    # N-grams of one text come first in the order, and use up part of the prefix.
    kept = ranked.where(f"n_shingles - n_shared + place <= floor({100 - percent} * n_shingles / 100) + 1")
    alone = F.col("n_shingles") - F.col("n_shared")
    return kept.select("gram", "doc_id", "n_shingles", alone.alias("alone"), (alone + F.col("place")).alias("place"))


def _labelled(meeting: DataFrame, labels: DataFrame | None) -> DataFrame:
    if labels is None:
        return meeting.withColumn("component", F.col("doc_id"))
    joined = meeting.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _side(rows: DataFrame, name: str) -> DataFrame:
    """rows with their columns named for one side of a pair."""
    renamed = {"doc_id": name, "component": f"c_{name}", "n_shingles": f"n_{name}"}
    renamed |= {"alone": f"alone_{name}", "place": f"place_{name}"}
    return rows.select("gram", *(F.col(old).alias(new) for old, new in renamed.items()))


def _star_pairs(meeting: DataFrame, labels: DataFrame | None, turn: int) -> DataFrame:
    """Each document with one text for each n-gram that it shares, if not in its component yet.

    At first that is the text with the fewest n-grams of its own, the original
    of edited copies.  Later each n-gram draws its text by chance, so that a
    document meets many others of a large group.
    """
    rows = _labelled(meeting, labels)
    order = F.col("alone") if turn == 0 else F.xxhash64("doc_id", "gram", F.lit(turn))
    center = F.struct(order.alias("order"), "doc_id", "n_shingles", "alone", "place", "component")
    centers = rows.groupBy("gram").agg(F.min(center).alias("center")).select("gram", "center.*")
    return _side(centers, "a").join(_side(rows, "b"), "gram").where("c_a != c_b")


def _open_pairs(meeting: DataFrame, labels: DataFrame) -> DataFrame:
    """All pairs that share an n-gram and are not in one component yet."""
    rows = _labelled(meeting, labels)
    mixed = rows.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    rows = settle(rows.join(mixed.where("low < high").select("gram"), "gram"), "open-grams")
    return _side(rows, "a").join(_side(rows, "b"), "gram").where("c_a < c_b")
