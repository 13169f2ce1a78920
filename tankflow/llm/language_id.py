"""Language identification with bit-sliced Bloom filters.

One filter holds the n-grams of all languages: each slot is a bit mask with a
bit per language, so one lookup returns every language that may contain an
n-gram.  The languages' bits are counted over all n-grams of a text, the count
expected from false positives is taken off, and the highest share wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankflow.llm.blocks import append_columns, text_blocks, utf8
from tankflow.llm.words import _LOWER, _SPACE, mix

GRAM_BYTES = 4
UNDETERMINED = "und"
HASH_RANGE = 1 << 40
#: In place of an n-gram where the texts of a language are counted.
ALL_TEXTS = -1


def text_grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every run of GRAM_BYTES bytes of each text as an integer, and the row it is from.

    Capital A-Z count as small letters and white space as one kind of byte.
    Runs with a digit or other ASCII sign are left out: they tell no language.
    """
    data, offsets = utf8(column)
    if len(data) < GRAM_BYTES:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    data = np.where(_SPACE[data], np.uint8(0x20), _LOWER[data])
    telling = (data >= 0x80) | (data == 0x20) | ((data >= ord("a")) & (data <= ord("z")))
    count = len(data) - GRAM_BYTES + 1
    grams, valid = np.zeros(count, np.uint64), np.ones(count, bool)
    for k in range(GRAM_BYTES):
        grams = (grams << np.uint64(8)) | data[k : k + count]
        valid &= telling[k : k + count]
    rows = np.repeat(np.arange(len(column)), np.diff(offsets))[:count]
    valid &= np.arange(count) + GRAM_BYTES <= offsets[rows + 1]
    return grams[valid], rows[valid]


@dataclass
class LanguageFilter:
    """Masks by slot with a bit per language, in as many rows as their number needs."""

    languages: list[str]
    masks: np.ndarray
    hashes: int = 2

    @classmethod
    def build(cls, languages: list[str], grams: np.ndarray, owners: np.ndarray, bits: int = 22) -> LanguageFilter:
        """The filter of n-grams, each with the number of a language that has it."""
        kinds = (k for k in (np.uint8, np.uint16, np.uint32) if np.dtype(k).itemsize * 8 >= len(languages))
        kind = next(kinds, np.uint64)
        width = np.dtype(kind).itemsize * 8
        out = cls(languages, np.zeros((-(-len(languages) // width), 1 << bits), kind))
        for slots in out._slots(grams):
            np.bitwise_or.at(out.masks, (owners // width, slots), kind(1) << (owners % width).astype(kind))
        return out

    def _has(self, masks: np.ndarray, language: int) -> np.ndarray:
        """Whether the language's bit is set in each column of masks."""
        row, bit = divmod(language, self.masks.itemsize * 8)
        return (masks[row] & (self.masks.dtype.type(1) << self.masks.dtype.type(bit))) != 0

    def _slots(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        mixed, top = mix(grams), np.uint64(self.masks.shape[1] - 1)
        for k in range(self.hashes):
            yield ((mixed >> np.uint64(32 * k)) & top).astype(np.int64)

    def false_rates(self) -> np.ndarray:
        """By language, the chance that an n-gram it lacks seems to be in it."""
        fill = [np.count_nonzero(self._has(self.masks, k)) for k in range(len(self.languages))]
        return (np.array(fill) / self.masks.shape[1]) ** self.hashes

    def shares(self, grams: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
        """Per row and language, the share of the row's n-grams that the language contains."""
        found = np.full((len(self.masks), len(grams)), np.iinfo(self.masks.dtype).max, self.masks.dtype)
        for slots in self._slots(grams):
            found &= self.masks[:, slots]
        total = np.maximum(np.bincount(rows, minlength=count), 1)
        out = np.zeros((count, len(self.languages)))
        for k in range(len(self.languages)):
            out[:, k] = np.bincount(rows[self._has(found, k)], minlength=count) / total
        rates = self.false_rates()
        return np.clip((out - rates) / (1 - rates), 0, 1)


def train_language_filter(
    labelled: DataFrame, *, sample_rows: int = 12_000, least_texts: int = 3, least_share: float = 0.02
) -> LanguageFilter:
    """Learn the n-grams of each language from rows with text and lang.

    Of each language about ``sample_rows`` rows are used whole, chosen by a hash
    of their text, or all if it has no more.  An n-gram belongs to a language if
    at least ``least_texts`` of its texts have it, and its share of the
    language's texts is at least ``least_share`` of the sum of these shares over
    all languages.  So single mislabelled or mixed texts teach nothing, and a
    small language keeps what it has in common with a large one.
    """
    labelled = labelled.where("text is not null and lang is not null").select("lang", "text")
    sizes = labelled.groupBy("lang").count().where(F.col("count") > sample_rows).collect()
    if sizes:
        limits = {row["lang"]: int(sample_rows / row["count"] * HASH_RANGE) for row in sizes}
        limit = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair))
        limit = F.coalesce(F.try_element_at(limit, F.col("lang")), F.lit(HASH_RANGE))
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(HASH_RANGE)) < limit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            grams, rows = text_grams(block.column("text"))
            langs = block.column("lang").dictionary_encode()
            codes = np.asarray(langs.indices).astype(np.uint64)
            # One entry for each n-gram of a text, then their number by language.
            once = np.unique((rows.astype(np.uint64) << np.uint64(8 * GRAM_BYTES)) | grams)
            owner = codes[(once >> np.uint64(8 * GRAM_BYTES)).astype(np.int64)] << np.uint64(8 * GRAM_BYTES)
            keys, texts = np.unique(owner | (once & np.uint64((1 << 8 * GRAM_BYTES) - 1)), return_counts=True)
            names = langs.dictionary.take(pa.array((keys >> np.uint64(8 * GRAM_BYTES)).astype(np.int64)))
            low = (keys & np.uint64((1 << 8 * GRAM_BYTES) - 1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([names, pa.array(low), pa.array(texts)], names=["lang", "gram", "texts"])
            sizes = np.bincount(codes.astype(np.int64), minlength=len(langs.dictionary))
            every = np.full(len(sizes), ALL_TEXTS)
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary, pa.array(every), pa.array(sizes)], names=["lang", "gram", "texts"]
            )

    counts = labelled.mapInArrow(run, "lang string, gram long, texts long")
    rows = counts.groupBy("lang", "gram").agg(F.sum("texts").alias("texts")).where(F.col("texts") >= least_texts)
    table = rows.toArrow().to_pandas()
    sizes = table[table.gram == ALL_TEXTS].set_index("lang").texts
    table = table[table.gram != ALL_TEXTS]
    if not len(table):
        return LanguageFilter([], np.zeros((1, 1), np.uint8))
    share = table.texts / table.lang.map(sizes)
    table = table[share >= least_share * share.groupby(table.gram).transform("sum")]
    languages = sorted(table.lang.unique())
    owners = table.lang.map({name: k for k, name in enumerate(languages)}).to_numpy(np.int64)
    return LanguageFilter.build(languages, table.gram.to_numpy(np.uint64), owners)


def identify_language(frame: DataFrame, model: LanguageFilter, *, keep: list[str] | None = None) -> DataFrame:
    """frame with lang_pred and score (0 to 1) of its whole texts.

    The score is the share of the text's n-grams that the language contains,
    times its lead over chance among languages.  lang_pred is ``und`` and score
    0 for a text that is null, empty or without letters, or if model is empty.
    """
    shared = frame.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)

        def compute(texts: pa.Array) -> dict:
            grams, rows = text_grams(texts)
            best, score = np.full(len(texts), len(model.languages)), np.zeros(len(texts))
            if model.languages:
                shares = model.shares(grams, rows, len(texts))
                best, score = shares.argmax(1), shares.max(1)
            lettered = np.array([has_letter(text) for text in texts.to_pylist()], bool)
            best[~lettered] = len(model.languages)
            return {"lang_pred": pa.array(names[best], pa.string()), "score": np.where(lettered, score, 0.0)}

        return compute

    return append_columns(frame, make, "lang_pred string, score double", keep=keep)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))
