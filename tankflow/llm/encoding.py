"""Token ids of whole texts, with the ids of each distinct word computed once.

No match of the tokenizers' split patterns goes on across a space that a
character other than white space follows, so a text may be cut before each such
space and the ids of the parts joined: the result is what the library returns
for the whole text.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

_RUN_OF_SPACE = re.compile(r" \s")
_CUT = re.compile(r" (?=\S)")
#: Letters below it have one lower-case form and are already composed.
_LIMIT = "İ"
_LETTERS = "[" + "".join(c for c in map(chr, range(ord(_LIMIT))) if c.isalpha()) + "]+"
#: ASCII marks but the apostrophe, which the split patterns may take together with letters.
_MARKS = r"[!-&(-/:-@\[-`{-~]*"
#: Letters with marks or one line break behind them, and perhaps the first word of the next line.
_PLAIN = re.compile(rf"({_LETTERS})({_MARKS}\n?)(?:(?<=\n)({_LETTERS})({_MARKS}))?")
#: Longest word that is remembered, and the memory that an entry takes on average.
_LONG, _ENTRY = 64, 200
#: Memory for the known words of a large vocabulary: with less, words that come back are encoded again and again.
MEMO_BYTES = 256 << 20


def pack_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return array("I", ids).tobytes()


class _Memo(dict):
    """Ids by word, filled on first use, in up to about limit bytes.

    When half of the memory is full, only words that are used again stay.
    Longer words than _LONG characters are encoded each time.
    """

    def __init__(self, encode, limit: int) -> None:
        self.encode, self.limit, self.older = encode, limit // _ENTRY // 2, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode(word)
        if len(word) <= _LONG:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts like the tokenizer file at path, without added special tokens.

    It remembers words in up to about ``memo_bytes`` of memory.
    """

    def __init__(self, path: str, memo_bytes: int = 64 << 20) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        self.lower = "Lowercase" in json.dumps(spec["normalizer"])
        # A space in front of a word is part of its first token, unless the pattern drops it.
        self.space = "" if "Removed" in json.dumps(spec["pre_tokenizer"]) else " "
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        # The characters that stand for the bytes of each character below _LIMIT.
        self.stand_ins = {c: byte_level.pre_tokenize_str(chr(c))[0][0] for c in range(ord(_LIMIT))}
        self.letters = _Memo(self._letters, memo_bytes // 2)
        self.words = _Memo(self._word, memo_bytes // 2)
        self.marks = _Memo(self._whole, memo_bytes // 64)

    def _whole(self, text: str) -> bytes:
        return pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _letters(self, letters: str) -> bytes:
        """Letters, with the space in front of them if there is one, match the split patterns as a whole."""
        return pack_ids([token.id for token in self.tokenizer.model.tokenize(letters.translate(self.stand_ins))])

    def _word(self, word: str) -> bytes:
        """Ids of a word that follows a space."""
        plain = _PLAIN.fullmatch(word)
        if not plain:
            return self._whole(" " + word)
        first, marks, second, last = plain.groups()
        if self.lower:
            first, second = first.lower(), second and second.lower()
        ids = self.letters[self.space + first] + self.marks[marks]
        return ids + self.letters[second] + self.marks[last] if second else ids

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text, packed; none for null."""
        if not text:
            return b""
        parts = _CUT.split(text) if _RUN_OF_SPACE.search(text) else text.split(" ")
        return self._whole(parts[0]) + b"".join(map(self.words.__getitem__, parts[1:]))


@lru_cache(maxsize=2)
def word_encoder(path: str, memo_bytes: int = 64 << 20) -> WordEncoder:
    """The encoder of this Python worker, kept from task to task."""
    return WordEncoder(path, memo_bytes)
