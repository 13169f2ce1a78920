"""Stages of the corpus pipeline keep what they do not mean to change."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, n_chars long, score double, kept string, n_words string, component_id int"


def made_up_documents():
    """Texts with layout in two languages of invented words, a copied passage, and odd rows."""
    random.seed(5)
    words = {lang: ["".join(random.choices(letters, k=5)) for _ in range(3000)] for lang, letters in [("xx", "abcde"), ("yy", "vwxyz")]}
    passage = " ".join(random.sample(words["xx"], 40))
    texts = []
    for i in range(40):
        lang = ("xx", "yy")[i % 2]
        lines = [" ".join(random.sample(words[lang], 30)) for _ in range(3)]
        texts.append((f"{lines[0]}\n\n    {lines[1]}  \t{lines[2]}\n", lang))
    texts[30] = (texts[30][0] + passage + "\n  end", "xx")
    texts[32] = ("start\n\n" + passage + "\n  " + texts[32][0], "xx")
    texts += [(None, None), ("", "xx"), (" 12 34 ", "yy")]
    return [(i, t, lang, len(t or ""), i / 2, "mine", f"w{i}", -i) for i, (t, lang) in enumerate(texts)], passage


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_keeps_columns_and_layout(spark, name, stage):
    rows, passage = made_up_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    got = {row.doc_id: tuple(row) for row in found.collect()}
    for row in rows[:40]:
        want = row
        if name == "repeated_passages" and row[0] == 32:
            text = row[1].replace(passage + "\n  ", "")
            want = (32, text, "xx", len(text), *row[4:])
        assert got[row[0]] == want
    assert stage(spark, docs.limit(0), "").count() == 0
