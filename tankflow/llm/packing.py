"""Packing of tokenized documents into sequences of fixed length.

Full windows are cut off each document first.  The lengths of what remains
form a histogram.  Combinations of two or three lengths that fill a window
exactly are enumerated, non-negative least squares finds how often to use each,
and the rounded counts are carried out.  Documents left over are packed
greedily, longest first, and cut where a window is full.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tankflow.llm.blocks import text_blocks
from tankflow.llm.encoding import MEMO_BYTES, pack_ids, word_encoder

Piece = tuple[int, int, int]  # document, first token, tokens


def combinations(histogram: np.ndarray, window: int, common: int = 64) -> np.ndarray:
    """Rows of three lengths, the last possibly 0, that occur and add up to window.

    Every pair is listed, and every triple of which two lengths are among the
    most common ones.
    """
    present = histogram > 0
    present[0] = False
    low = np.flatnonzero(present[: window // 2 + 1])
    low = low[present[window - low]]
    pairs = np.stack([low, window - low, np.zeros_like(low)], 1)
    top = np.argsort(-histogram[1:], kind="stable")[:common] + 1
    top = top[histogram[top] > 0]
    a, b = (x.ravel() for x in np.meshgrid(top, top, indexing="ij"))
    c = window - a - b
    fits = (a <= b) & (c > 0)
    triples = np.stack([a[fits], b[fits], c[fits]], 1)
    triples = np.unique(np.sort(triples[present[triples[:, 2]]], 1), axis=0)
    return np.concatenate([pairs, triples]) if len(triples) else pairs


def repeat_counts(histogram: np.ndarray, columns: np.ndarray, sweeps: int = 12) -> np.ndarray:
    """Non-negative least squares by coordinate descent: uses of each column that rebuild the histogram."""
    rest, uses = histogram.astype(float).tolist(), [0.0] * len(columns)
    parts = [[(x, row.count(x)) for x in set(row) if x] for row in columns.tolist()]
    norms = [sum(n * n for _, n in row) for row in parts]
    for _ in range(sweeps):
        moved = 0.0
        for j, row in enumerate(parts):
            step = max(-uses[j], sum(n * rest[x] for x, n in row) / norms[j])
            if step:
                uses[j] += step
                moved = max(moved, abs(step))
                for x, n in row:
                    rest[x] -= n * step
        if moved < 0.05:
            break
    return np.array(uses)


def pack_lengths(lengths: np.ndarray, window: int) -> Iterator[list[Piece]]:
    """Sequences of pieces that together hold documents of these lengths.

    Each sequence is full, but for the last ones, whose lengths are powers of
    two, so none needs padding.
    """
    waiting: dict[int, list[Piece]] = defaultdict(list)
    for document, length in enumerate(lengths.tolist()):
        start = 0
        while length - start >= window:
            yield [(document, start, window)]
            start += window
        if length > start:
            waiting[length - start].append((document, start, length - start))
    histogram = np.zeros(window + 1, np.int64)
    for length, pieces in waiting.items():
        histogram[length] = len(pieces)
    columns = combinations(histogram, window)
    uses = repeat_counts(histogram, columns)
    for j in np.argsort(-uses, kind="stable"):
        parts = [x for x in columns[j].tolist() if x]
        possible = min(len(waiting[x]) // parts.count(x) for x in set(parts))
        for _ in range(min(round(uses[j]), possible)):
            yield [waiting[x].pop() for x in parts]
    yield from _greedy(sorted((n, d, s) for pieces in waiting.values() for d, s, n in pieces), window)


def _greedy(rest: list[tuple[int, int, int]], window: int) -> Iterator[list[Piece]]:
    """Fill each window with the longest pieces that fit, and cut one to close the gap."""
    while sum_at_least(rest, window):
        sequence, room = [], window
        while room:
            k = bisect_right(rest, (room, float("inf"), 0)) - 1
            if k >= 0:
                length, document, start = rest.pop(k)
            else:
                length, document, start = rest.pop(0)
                insort(rest, (length - room, document, start + room))
                length = room
            sequence.append((document, start, length))
            room -= length
        yield sequence
    left = sum(n for n, _, _ in rest)
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        sequence = []
        while room:
            length, document, start = rest.pop()
            if length > room:
                rest.append((length - room, document, start + room))
                length = room
            sequence.append((document, start, length))
            room -= length
        yield sequence


def sum_at_least(rest: list[tuple[int, int, int]], total: int) -> bool:
    """Whether the lengths add up to total; looks at the longest first."""
    for length, _, _ in reversed(rest):
        total -= length
        if total <= 0:
            return True
    return False


def pack_documents(
    frame: DataFrame,
    tokenizer: str,
    *,
    end_id: int = 2,
    window: int = 4096,
    block_tokens: int = 3_000_000,
) -> DataFrame:
    """Pack the texts of frame, each followed by end_id, into sequences of at most window tokens.

    One row per piece: doc_id, start and length in its document, ids (packed as
    little-endian unsigned 32-bit integers), doc_tokens, sequence_id and offset
    in the sequence.  Each task packs blocks of block_tokens tokens by
    themselves, so no shuffle is needed and memory does not grow with the table.
    A null or empty text is the end id alone; repeated rows are packed like others.
    """
    doc_id = frame.schema["doc_id"].dataType.simpleString()
    schema = StructType.fromDDL(
        f"doc_id {doc_id}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer, MEMO_BYTES), pack_ids([end_id])
        sequence_id = TaskContext.get().partitionId() << 33
        keys, ids, held = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequence_id
            rows, size = [], 0
            for sequence in pack_lengths(np.array([len(x) // 4 for x in ids], np.int64), window):
                offset = 0
                for document, start, length in sequence:
                    payload = ids[document][4 * start : 4 * (start + length)]
                    rows.append((keys[document], start, length, payload, len(ids[document]) // 4, sequence_id, offset))
                    offset += length
                sequence_id += 1
                size += offset
                if size > 500_000:
                    yield _batch(rows, schema)
                    rows, size = [], 0
            if rows:
                yield _batch(rows, schema)

        for block in text_blocks(batches, "text"):
            keys += block.column("doc_id").to_pylist()
            for text in block.column("text").to_pylist():
                ids.append(encoder.encode(text) + end)
                held += len(ids[-1]) // 4
            if held >= block_tokens:
                yield from flush()
                keys, ids, held = [], [], 0
        yield from flush()

    return frame.select("doc_id", "text").mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: StructType) -> pa.RecordBatch:
    kinds = [pa.int64()] * len(schema)
    columns = [
        pa.array(values, pa.binary() if name == "ids" else None if name == "doc_id" else kind)
        for name, kind, values in zip(schema.names, kinds, zip(*rows))
    ]
    return pa.RecordBatch.from_arrays(columns, names=schema.names)
