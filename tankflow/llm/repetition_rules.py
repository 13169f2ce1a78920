"""Quality rules on repetition inside a text, found with suffix arrays over words.

Neighbouring suffixes that share a long prefix mark repeated substrings.  The
longest such prefix at each word gives the maximal repeats; their spans are
joined, and a text is rejected if they cover too much of it or one repeat is
too long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tankflow.llm.blocks import append_columns
from tankflow.llm.words import Words, covered, split_words

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array of a word sequence and the common prefix of each suffix with the one before it.

    Built by prefix doubling: suffixes are ranked by 1, 2, 4, ... words until
    all differ.  Equal words must have equal numbers.
    """
    n = len(words)
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64) + 1
    levels, width = [rank], 1
    while True:
        follow = np.zeros(n, np.int64)
        follow[: max(n - width, 0)] = rank[width:]
        key = rank * (n + 2) + follow
        order = np.argsort(key, kind="stable")
        fresh = np.ones(n, bool)
        fresh[1:] = key[order[1:]] != key[order[:-1]]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(fresh)
        width *= 2
        if fresh.all():
            break
        levels.append(rank)
    # The kept ranks compare prefixes of 2^k words, longest first.
    common = np.zeros(n, np.int64)
    a, b = order[:-1].copy(), order[1:].copy()
    for k in range(len(levels) - 1, -1, -1):
        inside = (a < n) & (b < n)
        same = np.zeros(n - 1, bool)
        same[inside] = levels[k][a[inside]] == levels[k][b[inside]]
        # A rank equal near the end means that the suffixes themselves are equal, which cannot be.
        a[same] += 1 << k
        b[same] += 1 << k
        common[1:][same] += 1 << k
    return order, common


def repeats(words: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest substring from it that occurs elsewhere too."""
    order, common = suffix_order(words)
    longest = common.copy()
    longest[:-1] = np.maximum(common[:-1], common[1:])
    out = np.empty(len(words), np.int64)
    out[order] = longest
    return out


def _repeated_grams(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Start word of each gram that is found twice or more in its text, and that text."""
    starts, hashes = words.grams(size)
    text = words.text_of_word()[starts]
    order = np.lexsort((hashes, text))
    same = (hashes[order[1:]] == hashes[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    again = np.zeros(len(starts), bool)
    again[order[1:]] |= same
    again[order[:-1]] |= same
    return starts[again], text[again]


def _duplicate_lines(texts: list[str | None]) -> list[int]:
    """Lines with a word that are equal to an earlier line of their text."""
    out = []
    for text in texts:
        if not text or "\n" not in text:
            out.append(0)
            continue
        lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
        out.append(len(lines) - len(set(lines)))
    return out


def measure_repetition(
    frame: DataFrame,
    *,
    least_repeat: int = 10,
    most_covered: float = 0.1,
    longest_repeat: int = 100,
    keep: list[str] | None = None,
) -> DataFrame:
    """frame with quality measures of its text and the verdict kept.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines and
    n_repeat_words (words in 5-word runs found twice or more) are counts.
    base_failed marks texts of under 10 words, or with over a fifth of their
    words repeated.  Of the others kept is false if repeated substrings of at
    least ``least_repeat`` words cover more than ``most_covered`` of the words
    (``repeat_share``), or one (``repeat_longest``) has over ``longest_repeat``.
    Long repeats are rarer by chance than short ones, so their limit is lower: a
    tenth, as in the published Gopher rules for repeated runs of 10 words.
    Null and empty texts have no words, so they fail.  Rows count by themselves.
    """

    def make():
        def compute(texts: pa.Array) -> dict:
            words = split_words(texts)
            count = len(texts)
            n_words = np.diff(words.first)
            # Code points are the bytes that do not continue a character.
            points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
            in_words = np.concatenate([[0], np.cumsum(points[words.ends] - points[words.starts])])
            symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[words.data])])
            starts, owner = _repeated_grams(words)
            hit = covered(starts, 5, len(words.hashes))
            sums = np.concatenate([[0], np.cumsum(hit)])
            n_repeat = sums[words.first[1:]] - sums[words.first[:-1]]
            base_failed = (n_words < 10) | (100 * n_repeat > 20 * n_words)
            share, longest = np.zeros(count), np.zeros(count, np.int64)
            for row in np.unique(owner):  # a text without a repeated 5-word run has no longer repeat
                low, high = words.first[row], words.first[row + 1]
                length = repeats(words.hashes[low:high])
                long = np.flatnonzero(length >= least_repeat)
                longest[row] = length.max()
                share[row] = covered(long, length[long], high - low).mean()
            return {
                "n_words": n_words.astype(np.int64),
                "word_chars": in_words[words.first[1:]] - in_words[words.first[:-1]],
                "n_symbols": symbols[words.offsets[1:]] - symbols[words.offsets[:-1]],
                "n_dup_lines": _duplicate_lines(texts.to_pylist()),
                "n_repeat_words": n_repeat.astype(np.int64),
                "base_failed": base_failed,
                "repeat_share": share,
                "repeat_longest": longest,
                "kept": ~base_failed & (share <= most_covered) & (longest <= longest_repeat),
            }

        return compute

    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " base_failed boolean, repeat_share double, repeat_longest long, kept boolean"
    )
    return append_columns(frame, make, schema, keep=keep)
