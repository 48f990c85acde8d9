"""Credentials in documents: found by keywords, read by patterns, checked by their checksums.

One pass of an Aho-Corasick automaton finds every keyword in a text. A pattern
runs only where a keyword was hit, anchored there, so texts without keywords
cost no pattern matching. Long hexadecimal strings have no keyword; for them a
run of 32 hexadecimal digits is searched for instead. Tokens that carry a
checksum (GitHub's and npm's end in one) count only if it is right.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import textarrays as ta

# Kinds in the order in which spans with one start are listed.
ASSIGN, ACCESS, HEX, CHECKED = KINDS = ("assign", "access", "hex", "checked")
MASK = "[secret]"
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_CHECKED = re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_KEYWORDS = {
    **dict.fromkeys(("password", "passwd", "secret", "token", "api_key", "apikey"), ASSIGN),
    "akia": ACCESS,
    **dict.fromkeys(("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"), CHECKED),
}
_HEX_CLASS = bytes(1 if chr(c) in "0123456789abcdef" else 0 for c in range(256))
_HEX_RUN = b"\x01" * 32


class Span(NamedTuple):
    """Where a secret stands in a text, in code points; `end` is the first one after it."""

    start: int
    order: int
    end: int

    @property
    def kind(self) -> str:
        return KINDS[self.order]


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, kind in _KEYWORDS.items():
        found.add_word(word, (len(word), kind))
    found.make_automaton()
    return found


def checksum_holds(secret: str, checksum: str) -> bool:
    """Whether six base-62 digits are the CRC-32 of the characters before them."""
    value = 0
    for digit in checksum:
        value = value * 62 + _DIGITS.index(digit)
    return value == zlib.crc32(secret.encode())


def find_secrets(text: str) -> list[Span]:
    """All secrets of a text by start, then by kind; per kind the leftmost that don't overlap.

    A match that is too short (8 characters of an assigned value, 16 of an
    access key, 32 hexadecimal digits) or fails its checksum is left out, and
    the search goes on behind it.
    """
    spans = []
    raw = text.encode("utf-8", "surrogatepass")
    behind = dict.fromkeys(KINDS, 0)
    # Bytes are put in lower case, which leaves letters outside ASCII and so all positions alone.
    for last, (length, kind) in _automaton().iter(raw.lower().decode("utf-8", "surrogatepass")):
        at = last - length + 1
        if at < behind[kind]:
            continue
        if kind == ASSIGN:
            m = _ASSIGN.match(text, at)
            good = m and len(m[2]) >= 8
        elif kind == ACCESS:
            m = _ACCESS.match(text, at)
            good = m and len(m[0]) >= 16
        else:
            m = _CHECKED.match(text, at)
            good = m and checksum_holds(m[1], m[2])
        if m:
            behind[kind] = m.end()
            if good:
                spans.append(Span(at, KINDS.index(kind), m.end()))
    classes = raw.translate(_HEX_CLASS)
    byte = point = 0
    while (hit := classes.find(_HEX_RUN, byte)) >= 0:
        point += len(raw[byte:hit].decode("utf-8", "surrogatepass"))
        end = _HEX.match(text, point).end()
        spans.append(Span(point, KINDS.index(HEX), end))
        byte, point = hit + end - point, end
    return sorted(spans)


def mask_secrets(text: str, spans: Sequence[Span]) -> str:
    """The text with each secret, or group of overlapping ones, replaced by a mark."""
    parts, done = [], 0
    for span in sorted(spans):
        if span.start >= done:
            parts += [text[done : span.start], MASK]
        done = max(done, span.end)
    return "".join([*parts, text[done:]])


def scan_documents(docs: DataFrame) -> DataFrame:
    """Secrets of every document's whole text: doc_id and `spans`, an array of (kind, start, end).

    One row per input row; a null or empty text has an empty array. Only
    doc_id and text are read, so other columns may have any names.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch, texts in ta.batch_slices(batches, 1):
            found = [[{"kind": s.kind, "start": s.start, "end": s.end} for s in find_secrets(t or "")] for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(item))], names=["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, spans array<struct<kind:string,start:bigint,end:bigint>>"
    )


def span_list(spans: Column) -> Column:
    """Spans as text, kind:start:end, joined by commas in their order."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def mask_documents(docs: DataFrame) -> DataFrame:
    """All documents with the secrets in their texts masked and `n_chars` set anew; other columns stay."""
    names = docs.columns
    text, size = names.index("text"), names.index("n_chars")

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in ta.batch_slices(batches, text):
            clean, sizes = [], []
            for old, n in zip(texts, batch.column(size).to_pylist(), strict=True):
                new = mask_secrets(old, spans) if old and (spans := find_secrets(old)) else old
                clean.append(new)
                sizes.append(n if new is old else len(new))
            columns = list(batch.columns)
            columns[text] = pa.array(clean, batch.schema.field(text).type)
            columns[size] = pa.array(sizes, batch.schema.field(size).type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.mapInArrow(mask, docs.schema)
