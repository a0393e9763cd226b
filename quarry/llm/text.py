"""Whole-batch word handling: find and hash every word of many texts with NumPy.

A word is a maximal run of characters other than space and the five ASCII
control characters that count as white space (tab to carriage return).  Words
are found and hashed on the UTF-8 bytes of a batch of texts at once, so the
cost is a few array operations per byte and no Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18  # text handled at once in a task; one longer text is a slice of its own

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20260301).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    """base**0 ... base**(count-1) modulo 2**64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        size = max(count, SLICE_BYTES + 1)
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        known = np.multiply.accumulate(factors)
        _powers[base] = known
    return known[:count]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class Words(NamedTuple):
    """The words of consecutive texts: text i owns words first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool) -> Words:
    """Words of the texts data[offsets[i]:offsets[i + 1]]; ``lower`` folds A to Z first."""
    if lower:
        data = _LOWER[data]
    n = len(data)
    letter = ~_SEPARATOR[data]
    cut = np.zeros(n + 1, dtype=bool)
    cut[offsets] = True
    before = np.empty(n + 1, dtype=bool)  # whether the byte before position i belongs to a word
    before[0] = False
    before[1:] = letter
    starts = np.flatnonzero(letter & (~before[:-1] | cut[:-1]))
    after = np.empty(n + 1, dtype=bool)
    after[:-1] = letter
    after[-1] = False
    ends = np.flatnonzero(before & (~after | cut))
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers_of(_BASE, n), out=total[1:])
    hashes = (total[ends] - total[starts]) * _powers_of(_INVERSE, n + 1)[starts]
    return Words(mix(hashes), np.searchsorted(starts, offsets), starts, ends, data)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into (first row, end row, bytes, offsets) of about ``size`` bytes.

    Null texts count as empty.  Texts are never cut.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, raw, body = texts.buffers()
    offsets = np.frombuffer(raw, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, side="right")) - 1)
        yield lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def window_hashes(words: np.ndarray, width: int, salt: int = 0) -> np.ndarray:
    """Hash of every ``width`` consecutive words; entry i covers words i to i + width - 1."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    if salt:
        words = mix(words + np.uint64(salt))
    total = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _powers_of(_BASE, len(words)), out=total[1:])
    return mix((total[width:] - total[:-width]) * _powers_of(_INVERSE, n))
