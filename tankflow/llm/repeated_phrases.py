"""Removal of passages that an earlier document has already, with Aho-Corasick automata.

A passage recurs if a window of its words also starts in another document.
Each window has an anchor, the least hash of the short word runs inside it, and
equal windows have equal anchors.  There are far fewer anchors than windows, so
anchors seen in two documents tell cheaply where to look, and only windows at
such anchors are compared over the whole corpus.

Documents are dealt into shards of a few megabytes.  The recurring windows that
a shard's documents hold are compiled into automata, and all documents of the
shard are streamed through them to locate every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankflow.llm.blocks import text_blocks
from tankflow.llm.stages import Steps
from tankflow.llm.words import Words, covered, split_words

ANCHOR_WORDS = 5


def anchored_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, hash and anchor of every run of size words within one text."""
    starts, hashes = words.grams(size)
    if not len(starts):
        return starts, hashes, hashes
    short = np.full(len(words.hashes), np.iinfo(np.uint64).max, np.uint64)
    at, value = words.grams(ANCHOR_WORDS)
    short[at] = value
    least = short[starts]
    for k in range(1, size - ANCHOR_WORDS + 1):
        np.minimum(least, short[starts + k], out=least)
    return starts, hashes, least


def _anchors(documents: DataFrame, size: int) -> DataFrame:
    """The distinct anchors of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            words = split_words(block.column("text"))
            starts, _, anchors = anchored_windows(words, size)
            rows = words.text_of_word()[starts]
            fresh = np.ones(len(rows), bool)  # an anchor serves a stretch of windows
            fresh[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
            doc_ids = np.asarray(block.column("doc_id"))[rows[fresh]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors[fresh].view(np.int64)), pa.array(doc_ids)], names=["anchor", "doc_id"]
            )

    return documents.mapInArrow(run, "anchor long, doc_id long")


def spell(words: Words) -> tuple[str, int]:
    """All words as one string in which equal words have equal spelling, and the letters of each.

    Few distinct letters keep the automata's nodes small.  The first letter of a
    word comes from an alphabet of its own, so a match begins where a word does.
    """
    numbers = np.unique(words.hashes, return_inverse=True)[1]
    letters = max(1, (int(numbers.max(initial=0)).bit_length() + 5) // 6)
    digits = np.stack([(numbers >> (6 * k)) & 63 for k in range(letters)], 1).astype(np.uint8)
    digits[:, 0] += 64
    return digits.tobytes().decode("latin-1"), letters


def find_phrases(group: Words, doc_ids: np.ndarray, size: int, wanted: np.ndarray, first: np.ndarray, at_once: int):
    """Starts of the windows in wanted that a document before the one they are in has.

    wanted are ascending window hashes and first the earliest document of each.
    Automata of at_once phrases each locate them in the texts.
    """
    starts, hashes = group.grams(size)
    if not len(wanted) or not len(starts):
        return np.zeros(0, np.int64)
    places = np.searchsorted(wanted, hashes)
    places[places == len(wanted)] = 0
    held = np.flatnonzero(wanted[places] == hashes)
    numbers, samples = np.unique(places[held], return_index=True)
    samples = starts[held[samples]]
    spelling, letters = spell(group)
    owner, found = group.text_of_word(), [np.zeros(0, np.int64)]
    for part in range(0, len(numbers), at_once):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        some = slice(part, part + at_once)
        for number, start in zip(numbers[some].tolist(), samples[some].tolist()):
            automaton.add_word(spelling[start * letters : (start + size) * letters], number)
        automaton.make_automaton()
        hits = np.array(list(automaton.iter(spelling)), np.int64).reshape(-1, 2)
        ends = hits[:, 0] // letters
        begins = ends - size + 1
        inside = owner[begins] == owner[ends]
        found.append(begins[inside & (first[hits[:, 1]] < doc_ids[owner[begins]])])
    return np.concatenate(found)


def remove_repeats(
    documents: DataFrame, *, size: int = 13, layout: bool = False, shard_bytes: int = 1 << 20, automaton_phrases: int = 20_000
) -> DataFrame:
    """Take out every word in a window of size words that also starts in a document with a smaller doc_id.

    Returns doc_id, text (the words left, joined by single spaces), n_words and
    n_removed for each document.  Windows are judged on the input.  Null and
    empty texts have no words and come back empty.  With ``layout`` the passages are
    cut out of the text as it is, each with the white space behind it, so that a text
    without repeats stays the same.  Rows with the same doc_id
    are one document to this rule, so they keep what they share.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(total // shard_bytes + 1)).alias("shard")

    steps = Steps(documents.sparkSession, "repeated-phrases")
    anchors = _anchors(documents, size)
    ends = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    recurring = steps.write(ends.where("low < high").select("anchor"), "recurring")
    places = anchors.join(recurring, "anchor").select(shard, "anchor").distinct()
    places = steps.write(places, "places")

    def candidates(_, docs: pa.Table, held: pa.Table) -> pa.Table:
        docs = docs.combine_chunks()
        known = np.unique(held.column("anchor").to_numpy())
        out = [np.zeros((0, 3), np.int64)]
        for block in text_blocks(docs.to_batches(), "text"):
            words = split_words(block.column("text"))
            starts, hashes, anchors = anchored_windows(words, size)
            hit = np.isin(anchors.view(np.int64), known)
            ids = np.asarray(block.column("doc_id"))[words.text_of_word()[starts[hit]]]
            out.append(np.stack([hashes[hit].view(np.int64), ids, ids], 1))
        windows = np.concatenate(out)
        windows = windows[np.lexsort((windows[:, 1], windows[:, 0]))]
        edge = np.flatnonzero(np.r_[True, windows[1:, 0] != windows[:-1, 0]][: len(windows)])
        last = np.r_[edge[1:], len(windows)][: len(edge)] - 1
        number = held.column("shard")[0].as_py() if len(held) else 0
        return pa.table(
            {
                "shard": pa.array(np.full(len(edge), number, np.int64)),
                "phrase": windows[edge, 0],
                "low": windows[edge, 1],
                "high": windows[last, 1],
            }
        )

    dealt = documents.withColumn("shard", shard).groupBy("shard")
    windows = dealt.cogroup(places.groupBy("shard")).applyInArrow(
        candidates, "shard long, phrase long, low long, high long"
    )
    windows = steps.write(windows, "windows")
    steps.drop("recurring", "places")
    first = windows.groupBy("phrase").agg(F.min("low").alias("first"), F.max("high").alias("last"))
    confirmed = windows.join(first.where("first < last"), "phrase").where("high > first")
    phrases = steps.write(confirmed.select("shard", "phrase", "first"), "phrases")
    steps.drop("windows")

    def clean(_, docs: pa.Table, phrases: pa.Table) -> pa.Table:
        wanted = phrases.column("phrase").to_numpy().view(np.uint64)
        order = np.argsort(wanted)
        wanted, first = wanted[order], phrases.column("first").to_numpy()[order]
        out = []
        for block in text_blocks(docs.combine_chunks().to_batches(), "text"):
            words, doc_ids = split_words(block.column("text")), np.asarray(block.column("doc_id"))
            starts = find_phrases(words, doc_ids, size, wanted, first, automaton_phrases)
            keep = ~covered(starts, size, len(words.hashes))
            kept = np.concatenate([[0], np.cumsum(keep)])
            left = kept[words.first[1:]] - kept[words.first[:-1]]
            count = np.diff(words.first)
            texts, flags = [], keep.tolist()
            if layout:
                follow = np.minimum(np.append(words.starts, len(words.data))[1:], words.offsets[words.text_of_word() + 1])
                stays = ~covered(words.starts[~keep], (follow - words.starts)[~keep], len(words.data))
                for a, b in zip(words.offsets[:-1], words.offsets[1:]):
                    texts.append(words.data[a:b][stays[a:b]].tobytes())
            for row in range(0 if layout else len(doc_ids)):
                parts = words.data[words.offsets[row] : words.offsets[row + 1]].tobytes().split()
                if left[row] < count[row]:
                    parts = compress(parts, flags[words.first[row] : words.first[row + 1]])
                texts.append(b" ".join(parts))
            out.append(
                pa.table(
                    {
                        "doc_id": doc_ids,
                        "text": pa.array(texts, pa.binary()).cast(pa.string()),
                        "n_words": count.astype(np.int64),
                        "n_removed": (count - left).astype(np.int64),
                    }
                )
            )
        return pa.concat_tables(out) if out else result.empty_table()

    result = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])
    return dealt.cogroup(phrases.groupBy("shard")).applyInArrow(
        clean, "doc_id long, text string, n_words long, n_removed long"
    )
