"""Token counts of documents of any length.

A text of up to ``chunk`` characters is encoded word by word.  A longer one is
cut into overlapping chunks, encoded with offsets.  Two neighbours are spliced
at a position inside their overlap where both have a token boundary that no
context can move: in front of a space that a character other than white space
follows, and between a letter or digit and a line break or common punctuation.  Where an overlap has no such position it is widened.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tankflow.llm.blocks import append_columns
from tankflow.llm.encoding import word_encoder

_STABLE = re.compile(r" (?=\S)|(?<=[^\W_])(?=[,.;:!?、。，！？；：\n])")


def _token_starts(tokenizer: Tokenizer, text: str, spans: list[tuple[int, int]]) -> list[np.ndarray]:
    """For each span of text, encoded by itself, where in text its tokens start."""
    found = tokenizer.encode_batch([text[low:end] for low, end in spans], add_special_tokens=False)
    return [np.array([s for s, _ in one.offsets], np.int64) + low for one, (low, _) in zip(found, spans)]


def _common_boundaries(text: str, left: np.ndarray, right: np.ndarray, low: int, end: int) -> np.ndarray:
    """Stable positions between low and end where both encodings start a token."""
    stable = np.array([m.start() for m in _STABLE.finditer(text, low, end)], np.int64)
    return np.intersect1d(np.intersect1d(stable, left), right)


def count_by_chunks(tokenizer: Tokenizer, text: str, chunk: int, overlap: int, together: int = 8) -> int:
    """Tokens of one text from overlapping chunks, of which together are encoded at a time."""
    total = splice = left_end = 0
    left = np.zeros(0, np.int64)
    cuts = range(0, len(text), chunk)
    for group in range(0, len(cuts), together):
        spans = [(max(0, cut - overlap), min(len(text), cut + chunk)) for cut in cuts[group : group + together]]
        for (low, end), right in zip(spans, _token_starts(tokenizer, text, spans)):
            width = overlap
            while left_end:
                low = max(low, splice)
                common = _common_boundaries(text, left, right, low, left_end)
                common = common[common > splice]
                if len(common):
                    total += int(((left >= splice) & (left < common[-1])).sum())
                    splice = int(common[-1])
                    break
                if low == splice:  # this chunk now holds all that follows the last splice
                    (right,) = _token_starts(tokenizer, text, [(splice, end)])
                    break
                width *= 2
                low = max(splice, left_end - width)
                (right,) = _token_starts(tokenizer, text, [(low, end)])
            left, left_end = right, end
    return total + int((left >= splice).sum())


def token_counts(
    frame: DataFrame,
    tokenizer: str,
    *,
    limit: int = 512,
    chunk: int = 65_536,
    overlap: int = 256,
    keep: list[str] | None = None,
) -> DataFrame:
    """frame with n_bytes, n_tokens and over_limit (more than limit tokens) of its text.

    ``tokenizer`` is a tokenizers file that every worker can read.  Null and
    empty texts have no bytes and no tokens.  Each row is counted by itself, so
    repeated rows stay.
    """

    def make():
        encoder = word_encoder(tokenizer)

        def count(text: str | None) -> int:
            if text and len(text) > chunk:
                return count_by_chunks(encoder.tokenizer, text, chunk, overlap)
            return len(encoder.encode(text)) // 4

        def compute(texts: pa.Array) -> dict:
            tokens = np.fromiter(map(count, texts.to_pylist()), np.int64, len(texts))
            size = pc.cast(pc.fill_null(pc.binary_length(texts), 0), pa.int64())
            return {"n_bytes": size, "n_tokens": tokens, "over_limit": tokens > limit}

        return compute

    return append_columns(frame, make, "n_bytes long, n_tokens long, over_limit boolean", keep=keep)
