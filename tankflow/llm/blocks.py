"""Blockwise work on text columns: bounded slices of Arrow batches and appended columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its rows in them; null counts as empty."""
    texts = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def text_blocks(
    batches: Iterable[pa.RecordBatch], column: str, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each slice holds about block_bytes of text, or one longer text."""
    for batch in batches:
        _, offsets = utf8(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield batch.slice(row, end - row)
            row = end


def append_columns(
    frame: DataFrame,
    make: Callable[[], Callable[[pa.Array], dict]],
    schema: str,
    *,
    column: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """The rows of frame with columns computed from one text column.

    ``make`` runs once per task and returns the function from a block of texts
    to the new columns.  ``keep`` names the input columns that stay, all by
    default.  An input column with the name of a new one gives way to it.
    """
    added = StructType.fromDDL(schema)
    kept = [c for c in (frame.columns if keep is None else keep) if c not in added.names]
    names = [*dict.fromkeys([*kept, column])]
    result = StructType([frame.schema[c] for c in kept] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for block in text_blocks(batches, column):
            new = compute(block.column(column))
            yield pa.RecordBatch.from_arrays(
                [block.column(c) for c in kept] + [pa.array(new[c]) for c in added.names],
                names=[*kept, *added.names],
            )

    return frame.select(*(f"`{c}`" for c in names)).mapInArrow(run, result)
