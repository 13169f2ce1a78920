"""Runs of repeated words in whole texts, found with minimizers at several scales.

A run is a stretch of words in which words ``period`` apart are equal, at least
``times`` periods and ``least`` words long, that no neighbouring word extends.

Short periods are found by comparing every word with the one ``period`` before it.
For longer ones, a text is sampled at the minima of a sliding window over hashes of
word runs.  Inside a run these minima recur one period later, with equal words
behind them.  So for each scale the nearest pairs of sampled places with equal words
are the seeds, and comparing words to both sides of a seed gives the run's ends.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tankflow.llm.blocks import append_columns, utf8
from tankflow.llm.words import mix

#: Periods up to this number of words are found by direct comparison.
SHORT = 16
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LAST = np.iinfo(np.uint64).max


def _double(values: np.ndarray, width: int) -> np.ndarray:
    """Hashes of runs of 2 * width words from those of width words."""
    if len(values) <= width:
        return values[:0]
    return mix(values[:-width] * _FACTOR + values[width:])


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """pick (minimum or maximum) over each window of width values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = pick(values[:-step], values[step:]), done + step
    return values


def _minimizers(order: np.ndarray, width: int) -> np.ndarray:
    """Places that hold the least value of some window of width places."""
    if len(order) < width:
        return np.zeros(0, np.int64)
    least = _sliding(order, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)  # a place near an end lies in fewer windows
    return np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), width, np.maximum) == order)


def _stretch(words: np.ndarray, low: int, high: int, place: int, lag: int) -> tuple[int, int]:
    """The widest [a, b) around place, inside [low, high), in which words lag apart are equal."""
    end, step = place, 64
    while end + lag < high:
        stop = min(end + step, high - lag)
        differ = np.flatnonzero(words[end:stop] != words[end + lag : stop + lag])
        if len(differ):
            end += int(differ[0])
            break
        end, step = stop, step * 2
    start, step = place, 64
    while start > low:
        stop = max(start - step, low)
        differ = np.flatnonzero(words[stop:start] != words[stop + lag : start + lag])
        if len(differ):
            start = stop + int(differ[-1]) + 1
            break
        start, step = stop, step * 2
    return start, end + lag


def find_runs(words: np.ndarray, first: np.ndarray, least: int = 6, times: int = 4) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and then period.

    words holds numbers that are equal for equal words, and first the place of each
    text's first word and their total.  times is 4 or more: minima are sure to
    recur in runs of four periods.
    """
    if times < 4:
        raise ValueError("times must be 4 or more")
    found = [np.zeros((0, 3), np.int64)]
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    for lag in range(1, min(SHORT, len(words) // times) + 1):
        same = np.zeros(len(words) - lag + 2, np.int8)
        same[1:-1] = (words[lag:] == words[:-lag]) & (owner[lag:] == owner[:-lag])
        edges = np.flatnonzero(np.diff(same))
        starts, lengths = edges[::2], edges[1::2] - edges[::2] + lag
        long = lengths >= max(least, times * lag)
        found.append(np.stack([starts[long], lengths[long], np.full(long.sum(), lag)], 1))

    order = mix(words.astype(np.uint64) + np.uint64(1))
    for width in (1, 2, 4, 8):
        order = _double(order, width)
    grams, scale, longest = order, 2 * SHORT, int(np.diff(first).max(initial=0))
    while times * (scale // 2 + 1) <= longest:  # periods over scale / 2 and up to scale
        grams = _double(grams, scale // 2)
        places = _minimizers(order, scale // 2)
        places = places[places < len(grams)]
        places = places[places + scale <= first[owner[places] + 1]]
        by_words = places[np.lexsort((places, grams[places], owner[places]))]
        left, right = by_words[:-1], by_words[1:]
        lags = right - left
        seeds = (grams[left] == grams[right]) & (owner[left] == owner[right]) & (lags > scale // 2) & (lags <= scale)
        ends: dict[int, int] = {}
        for place, lag in sorted(zip(left[seeds].tolist(), lags[seeds].tolist())):
            if place < ends.get(lag, 0):
                continue  # in the stretch that an earlier seed of this period gave
            text = owner[place]
            start, end = _stretch(words, int(first[text]), int(first[text + 1]), place, lag)
            ends[lag] = end - lag
            if end - start >= max(least, times * lag):
                found.append(np.array([[start, end - start, lag]]))
        scale *= 2

    runs = np.concatenate(found)
    # A stretch also has each multiple of its smallest period.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[fresh]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(frame: DataFrame, *, least: int = 6, times: int = 4, keep: list[str] | None = None) -> DataFrame:
    """frame with the runs of its texts, and collapsed: the text with one period of each run.

    ``runs`` lists (start, length, period) in words from 0, by start and then
    period.  ``collapsed`` has the words that no run repeats, joined by single
    spaces.  A null or blank text has no runs and collapses to an empty one.
    Repeated rows stay.  Input columns named runs or collapsed give way.
    """

    def make():
        def compute(texts: pa.Array) -> dict:
            data, offsets = utf8(texts)
            data = data.tobytes()
            parts = [data[a:b].split() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            first = np.concatenate([[0], np.cumsum([len(part) for part in parts], dtype=np.int64)])
            words = pa.array([word for part in parts for word in part], pa.large_binary()).dictionary_encode()
            runs = find_runs(np.asarray(words.indices, np.int64), first, least, times)
            steps = np.zeros(first[-1] + 1, np.int64)
            np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
            np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(steps[:-1]) == 0
            bounds = np.searchsorted(runs[:, 0], first)
            collapsed = []
            for row, part in enumerate(parts):
                if bounds[row] < bounds[row + 1]:
                    part = compress(part, kept[first[row] : first[row + 1]].tolist())
                collapsed.append(b" ".join(part))
            owner = np.searchsorted(first, runs[:, 0], side="right") - 1
            columns = [pa.array(runs[:, 0] - first[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
            spans = pa.StructArray.from_arrays(columns, names=["start", "length", "period"])
            return {
                "runs": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans),
                "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string()),
            }

        return compute

    schema = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return append_columns(frame, make, schema, keep=keep)
