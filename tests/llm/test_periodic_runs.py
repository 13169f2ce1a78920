"""Runs of repeated words against a search over all periods."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tankflow.llm.periodic_runs import collapse_runs, find_runs


def all_runs(words, least=6, times=4):
    """Every run by definition: for each period, the widest stretches that keep it and no smaller one."""
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least, times * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_text(rng, longest):
    """Words from small and large vocabularies, with repeated stretches of many periods."""
    words = []
    while len(words) < longest:
        vocabulary = rng.choice([2, 3, 50, 5000])
        stretch = [rng.randrange(vocabulary) for _ in range(rng.choice([1, 2, 5, 16, 17, 31, 32, 33, 64, 100, 150]))]
        words += (stretch * rng.choice([1, 1, 3, 4, 5, 9]))[: rng.choice([None, -1, -3])]
    return words


@pytest.mark.parametrize("seed", range(40))
def test_finds_all_runs(seed):
    rng = random.Random(seed)
    texts = [made_up_text(rng, rng.choice([0, 5, 60, 900, 2500])) for _ in range(4)] + [[]]
    first = np.cumsum([0, *map(len, texts)])
    got = find_runs(np.array([w for text in texts for w in text], np.int64), first).tolist()
    want = [[a + start, n, p] for start, text in zip(first.tolist(), texts) for a, n, p in all_runs(text)]
    assert got == want


def test_texts_collapse_to_one_period(spark):
    twenty = " ".join(f"w{i}" for i in range(20))
    texts = [None, "", " \n ", "a b\ta b a\nb  a b a", "no no no no no", "x " + f"{twenty} " * 5 + "y", "\u00e9 " * 6 + "e\u0301"]
    frame = spark.createDataFrame([(i, text, "mine") for i, text in enumerate(texts)], "id long, text string, runs string")
    rows = {r.id: r for r in collapse_runs(frame, keep=["id", "runs"]).collect()}
    assert [list(map(tuple, rows[i].runs)) for i in range(7)] == [[], [], [], [(0, 9, 2)], [], [(1, 100, 20)], [(0, 6, 1)]]
    assert [rows[i].collapsed for i in range(7)] == ["", "", "", "a b", texts[4], f"x {twenty} y", "\u00e9 e\u0301"]
    assert collapse_runs(frame.limit(0)).collect() == []
