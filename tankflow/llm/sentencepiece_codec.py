"""SentencePiece models on the tokenizers library.

The model's protobuf is read here and its normaliser, space marker, scores and
byte fallback are rebuilt with the tokenizers library.  Parts between single
spaces are encoded once each, in batches, and each new part is checked against
the sentencepiece library.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from struct import unpack

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from tankflow.llm.blocks import append_columns

MARK = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


def fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field number and value of each entry of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, varint()
            continue
        size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
        yield tag >> 3, data[at : at + size]
        at += size


@dataclass
class Model:
    """What a SentencePiece model file says about pieces, training and normalisation."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)  # text, score, type
    trainer: dict = field(default_factory=dict)
    normalizer: dict = field(default_factory=dict)

    @classmethod
    def parse(cls, data: bytes) -> Model:
        out = cls()
        for number, value in fields(data):
            if number == 1:
                piece = dict(fields(value))
                score = unpack("<f", piece[2])[0] if 2 in piece else 0.0
                out.pieces.append((piece[1].decode(), score, piece.get(3, NORMAL)))
            elif number in (2, 3):
                (out.trainer if number == 2 else out.normalizer).update(fields(value))
        return out

    @property
    def is_bpe(self) -> bool:
        return self.trainer.get(3, 1) == 2

    @property
    def byte_fallback(self) -> bool:
        return bool(self.trainer.get(35, 0))

    @property
    def adds_prefix(self) -> bool:
        return bool(self.normalizer.get(3, 1))

    @property
    def trims(self) -> bool:
        return bool(self.normalizer.get(4, 1))


def _merges(model: Model) -> list[tuple[str, str]]:
    """Pairs of pieces that make up a piece, the best-scored piece first."""
    ids = {text: k for k, (text, _, kind) in enumerate(model.pieces) if kind == NORMAL}
    found = []
    for text, k in ids.items():
        splits = [(text[:i], text[i:]) for i in range(1, len(text)) if text[:i] in ids and text[i:] in ids]
        splits.sort(key=lambda pair: (ids[pair[0]], ids[pair[1]]))
        found += [(-model.pieces[k][1], k, n, pair) for n, pair in enumerate(splits)]
    return [pair for *_, pair in sorted(found)]


def build_tokenizer(model: Model) -> Tokenizer:
    """The model as a tokenizers-library tokenizer."""
    unknown = next(k for k, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN)
    if model.is_bpe:
        vocabulary = {text: k for k, (text, _, _) in enumerate(model.pieces)}
        core = models.BPE(
            vocabulary,
            _merges(model),
            unk_token=model.pieces[unknown][0],
            fuse_unk=True,
            byte_fallback=model.byte_fallback,
        )
    else:
        core = models.Unigram(
            [(text, score) for text, score, _ in model.pieces], unk_id=unknown, byte_fallback=model.byte_fallback
        )
    tokenizer = Tokenizer(core)
    steps: list = []
    if charsmap := model.normalizer.get(2):
        steps.append(normalizers.Precompiled(charsmap))
    if model.trims:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.adds_prefix:
        steps.append(normalizers.Prepend(MARK))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    tail = [decoders.Strip(" ", 1, 0)] if model.adds_prefix else []
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *tail]
    )
    return tokenizer


class Codec:
    """Encodes and decodes texts with a SentencePiece model file.

    A text is cut at single spaces, which is exact when no piece of the model
    has a space marker after another character; otherwise texts stay whole.
    """

    def __init__(self, path: str, memo_bytes: int = 64 << 20) -> None:
        with open(path, "rb") as file:
            model = Model.parse(file.read())
        self.tokenizer = build_tokenizer(model)
        self.check = SentencePieceProcessor(model_file=path)
        cuts = model.adds_prefix and not any(re.search(f"[^{MARK}]{MARK}", text) for text, _, _ in model.pieces)
        self.cut = re.compile(r"(?<=[^ ]) (?=[^ ])") if cuts else None
        self.prefixed = model.adds_prefix
        self.bytes_of = [
            bytes([int(text[1:-1], 16)]) if kind == BYTE else text.replace(MARK, " ").encode()
            for text, _, kind in model.pieces
        ]
        self.memo: dict[str, bytes] = {}
        self.differing: set[str] = set()  # parts that sentencepiece encodes otherwise
        self.held, self.limit = 0, memo_bytes

    def _parts(self, text: str) -> list[str]:
        if not text:
            return []
        if self.cut is None or MARK in text:
            return [text]
        if "  " in text or text[0] == " " or text[-1] == " ":
            return self.cut.split(text)
        return text.split(" ")

    def encode(self, texts: list[str | None]) -> tuple[list[bytes], list[int]]:
        """Ids of each text as little-endian unsigned 32-bit integers, and its parts that sentencepiece encodes otherwise."""
        parts = [self._parts(text or "") for text in texts]
        if self.held > self.limit:
            self.memo.clear()
            self.differing.clear()
            self.held = 0
        new = [*{part for one in parts for part in one if part not in self.memo}]
        found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        for part, mine, theirs in zip(new, found, self.check.encode(new, num_threads=1)):
            ids = mine.ids
            if ids != theirs:
                self.differing.add(part)
            self.memo[part] = array("I", ids).tobytes()
            self.held += 150 + len(part) + len(self.memo[part])
        mismatches = [sum(map(self.differing.__contains__, one)) if self.differing else 0 for one in parts]
        return [b"".join(map(self.memo.__getitem__, one)) for one in parts], mismatches

    def decode(self, ids: list[bytes]) -> list[str]:
        """Texts of ids; bytes that are no valid UTF-8 are left to the library's decoder."""
        out = []
        for one in ids:
            numbers = array("I", one)
            try:
                text = b"".join(map(self.bytes_of.__getitem__, numbers)).decode()
                out.append(text[1:] if self.prefixed and text[:1] == " " else text)
            except UnicodeDecodeError:
                out.append(self.tokenizer.decode(numbers.tolist(), skip_special_tokens=False))
        return out


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec of this Python worker, kept from task to task."""
    return Codec(path)


def sentencepiece_ids(frame: DataFrame, model: str, *, keep: list[str] | None = None) -> DataFrame:
    """frame with ids, decoded and mismatches of its text under a SentencePiece model file.

    ``ids`` are little-endian unsigned 32-bit integers without begin or end id.
    ``decoded`` is the text that they stand for.  ``mismatches`` counts the
    parts of the text that the sentencepiece library encodes otherwise; the ids
    are those of the tokenizers library.  Null and empty texts have no ids.
    Repeated rows stay.
    """

    def make():
        coder = codec(model)

        def compute(texts: pa.Array) -> dict:
            ids, mismatches = coder.encode(texts.to_pylist())
            return {"ids": pa.array(ids, pa.binary()), "decoded": coder.decode(ids), "mismatches": mismatches}

        return compute

    return append_columns(frame, make, "ids binary, decoded string, mismatches long", keep=keep)
