"""Turning texts into token ids, encoding each distinct word once."""

from __future__ import annotations

import struct
from functools import lru_cache
from string import punctuation

from tokenizers import Tokenizer

#: Words whose ids are remembered.  When half as many are new, those not met since then are forgotten.
REMEMBERED_WORDS = 1_300_000
#: Likewise, runs of punctuation after a word; further ones are encoded each time.
REMEMBERED_ENDS = 10_000


def _byte_characters() -> dict[int, str]:
    """The visible character that byte-level vocabularies write for each byte."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordTokenizer(dict):
    """Encodes whole texts with a lower-casing tokenizer that drops white space.

    Such a tokenizer treats each word by itself, so the ids of a text are those
    of its words in turn; as a dictionary it maps the words met so far to their
    ids, of which it remembers about ``remembered``.  Plain Western words go
    straight to the vocabulary's merge rules; everything else takes the
    tokenizer's full path.
    """

    def __init__(self, definition: str, remembered: int = REMEMBERED_WORDS):
        super().__init__()
        self.remembered = remembered
        self.older: dict[bytes, bytes] = {}
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.byte_characters = _byte_characters()
        self.ends: dict[str, bytes] = {"": b""}
        probe = "Über-Maß,  42 it's\nA 'b"
        if self._ids(probe) != self.encode(probe):
            raise ValueError("the tokenizer must drop white space and lower-case its input")

    def _ids(self, text: str) -> bytes:
        return pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._word(word.decode("utf-8"))
        self[word] = ids
        return ids

    def _word(self, text: str) -> bytes:
        """The ids of a word whose A-Z are in lower case."""
        stem = text.rstrip(punctuation)
        if not stem.isalpha() or not (stem.isascii() or max(stem) <= "\xff"):
            return self._ids(text)
        written = stem if stem.isascii() else stem.lower().encode("utf-8").decode("latin-1").translate(self.byte_characters)
        ids = pack_ids([t.id for t in self.model.tokenize(written)])
        end = text[len(stem):]
        if end not in self.ends and len(self.ends) < REMEMBERED_ENDS:
            self.ends[end] = self._ids(end)
        return ids + (self.ends[end] if end in self.ends else self._ids(end))

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        if "<|" in text:  # marks in a text can be special tokens, which depend on their case
            return self._ids(text)
        if len(self) > self.remembered // 2:
            self.older = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, text.encode("utf-8").lower().split()))


def pack_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def word_tokenizer(definition: str, remembered: int = REMEMBERED_WORDS) -> WordTokenizer:
    """One tokenizer per process and definition, so tasks share its memory of words."""
    return WordTokenizer(definition, remembered)
