"""Texts as numpy arrays: code points, words and word shingles of many documents at once.

The functions run inside Spark tasks on slices of an Arrow batch. A slice holds
a bounded number of texts and characters, or one text if that is longer, so memory
follows the slice and the longest text, not the table.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_CHARS = 1 << 18
SLICE_TEXTS = 512
SPACE, LETTER, NUMBER, MARK, OTHER = range(5)
_SPACES = (*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
# Where letters, numbers and marks can lie; the rest of Unicode is private or not in use.
_ASSIGNED = ((0, 0x20000), (0x20000, 0x34000), (0xE0000, 0xE0200))
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection, so distinct inputs stay distinct)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@cache
def code_classes() -> np.ndarray:
    """The class of every code point: space, letter, number, mark or other."""
    by_initial = {"L": LETTER, "N": NUMBER, "M": MARK}
    table = np.full(0x110000, OTHER, np.uint8)
    for start, end in _ASSIGNED:
        table[start:end] = [by_initial.get(unicodedata.category(chr(c))[0], OTHER) for c in range(start, end)]
    table[list(_SPACES)] = SPACE
    return table


@cache
def _code_hashes() -> np.ndarray:
    return mix(np.arange(1, 0x110001, dtype=np.uint64) * np.uint64(_BASE))


_powers: list[np.ndarray] = []


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 .. n - 1 of the hash base and of its inverse, modulo 2**64; kept for later calls."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, SLICE_CHARS + 4096)
        _powers.clear()
        for base in (_BASE, _BASE_INVERSE):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            _powers.append(np.cumprod(p, dtype=np.uint64))
    return _powers[0][:n], _powers[1][:n]


def _ranges(sizes: Iterable[int], most: int) -> Iterator[tuple[int, int]]:
    start = held = 0
    end = -1
    for end, size in enumerate(sizes):
        if end > start and (held + size > most or end - start == SLICE_TEXTS):
            yield start, end
            start, held = end, 0
        held += size
    if end >= 0:
        yield start, end + 1


def slices(texts: Sequence[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of a bounded number and size, at least one text each."""
    return _ranges((len(t or "") + 1 for t in texts), SLICE_CHARS)


def batch_slices(batches: Iterable[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Parts of Arrow batches with the texts of one column, so that only a slice's texts exist in Python at a time."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        for a, b in _ranges(sizes.tolist(), SLICE_CHARS):
            part = batch.slice(a, b - a)
            yield part, part.column(column).to_pylist()


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the texts, a line feed after each, and where each text starts (one entry more at the end)."""
    codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=starts[1:])
    return codes, starts


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span [start, end) of code points; equal spans have equal hashes."""
    powers, inverses = _base_powers(len(codes))
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_code_hashes()[codes] * powers, out=total[1:])
    return mix((total[ends] - total[starts]) * inverses[starts])


class Words(NamedTuple):
    """The words of some texts: `hashes` and code point spans of all, and the first word of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def words(texts: Sequence[str | None]) -> Words:
    """Lower-case words (runs of letters, marks and digits) of each text; a null text has none.

    Spans count code points of the lower-case texts joined by line feeds.
    """
    codes, text_starts = code_points([(t or "").lower() for t in texts])
    kind = code_classes()[codes]
    inside = np.zeros(len(codes) + 1, np.int8)
    inside[:-1] = (kind != SPACE) & (kind != OTHER)
    edges = np.flatnonzero(np.diff(inside, prepend=np.int8(0)))
    starts, ends = edges[::2], edges[1::2]
    return Words(span_hashes(codes, starts, ends), starts, ends, np.searchsorted(starts, text_starts))


def shingles(found: Words, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `length` words and the index of each one's text.

    A text of fewer words has one shingle of all its words; one without words has none.
    """
    n = len(found.hashes)
    counts = np.diff(found.first)
    text = np.repeat(np.arange(len(counts)), counts)
    left = found.first[1:][text] - np.arange(n)
    whole = counts[text]
    at = np.flatnonzero((left >= length) | (left == whole))
    size = np.minimum(left[at], length)
    padded = np.concatenate([found.hashes, np.zeros(length, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    for j in range(length):
        out = out * np.uint64(_BASE) + np.where(j < size, padded[at + j], np.uint64(0))
    return mix(out), text[at]
