"""Encode whole texts with a public tokenizer, where possible a word at a time and each word once.

Many tokenizers never join characters across white space, so a text's ids are
the ids of its space-separated parts in order.  A worker then remembers the
ids of the parts it has met and asks the tokenizer only for new ones.  With
any other tokenizer whole texts are encoded.  Each task makes its own encoder,
so that workers do not hold its memory afterwards.
"""

from __future__ import annotations

import os
import re
import weakref
from array import array

import numpy as np
from tokenizers import Tokenizer

_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
_SAMPLES = ["the", "Word", "tHe.", "internationalisation,", "s", "zyxwvut.", "RE", "Élève", "größer,", "ÀÿÖß.", "ð"]
_SPACED = "The word's  end,\nand a\n\n\tnew (line) 12 345 .x y "
REMEMBERED = 200_000  # parts whose ids a worker keeps; others are encoded again when met

# Byte-level tokenizers write each byte as a character: printable ones as themselves, the others from U+0100 on.
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_AS_CHARACTER = dict(zip(sorted(set(range(256)) - set(_PRINTED)), range(256, 512)))


class _PartIds(dict):
    """Ids of text parts as bytes, found when first asked for."""

    def __init__(self, find):
        super().__init__({"": b""})
        self.find = find

    def __missing__(self, part: str) -> bytes:
        ids = self.find(part)
        if len(self) < REMEMBERED:
            self[part] = ids
        return ids


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.apart = b"".join(map(self._whole, _SPACED.replace("\n", " ").split(" "))) == self._whole(_SPACED)
        # Most parts are plain words.  Where the tokenizer folds case and sets words apart from marks,
        # its model alone gives their ids, in a quarter of the time.
        self.marks = {mark: self._whole(mark) for mark in ("", ".", ",")}
        plain = [self._word(*_PLAIN.fullmatch(s).groups()) for s in _SAMPLES] == list(map(self._whole, _SAMPLES))
        # Without a reference to itself the encoder is freed as soon as its task is done.
        me = weakref.ref(self)
        self.known = _PartIds((lambda part: me()._part(part)) if plain else (lambda part: me()._whole(part)))

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _word(self, word: str, mark: str) -> bytes:
        word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_AS_CHARACTER)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(word)]).tobytes() + self.marks[mark]

    def _part(self, part: str) -> bytes:
        found = _PLAIN.fullmatch(part)
        return self._word(*found.groups()) if found else self._whole(part)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each whole text without special tokens; null counts as empty."""
        if not self.apart:
            return [self._whole(text or "") for text in texts]
        ids = self.known.__getitem__
        return [b"".join(map(ids, text.replace("\n", " ").split(" "))) if text else b"" for text in texts]


def vocabulary_size(tokenizer_file: str) -> int:
    """Number of ids of a tokenizer, special ones included."""
    return Tokenizer.from_file(tokenizer_file).get_vocab_size(with_added_tokens=True)


def text_groups(lengths: list[int], size: int = 1 << 20):
    """Ranges of consecutive texts of about ``size`` characters together."""
    lo, total = 0, 0
    for i, n in enumerate(lengths):
        total += n
        if total >= size:
            yield lo, i + 1
            lo, total = i + 1, 0
    if lo < len(lengths):
        yield lo, len(lengths)
