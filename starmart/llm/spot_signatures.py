"""Document fingerprints from spots: content words that follow common words.

Common words stand all over running text but hardly in menus, tables and other
page furniture. Each one anchors a signature made of itself and the next two
content words. Where a stretch of text has no common word, as in other languages,
lists and code, the word with the smallest hash is an anchor in its place, so that
signatures cover the whole of every text. The set of a text's signatures is its fingerprint; how alike two
texts are is the Jaccard similarity of their sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import textarrays as ta

# The commonest words of English, German, French and Spanish.
COMMON_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was were with "
    "als auf aus das dem den der des die ein eine ist mit nicht sich und von zu "
    "au avec dans de des du elle en est et il la le les par pas pour que qui un une "
    "al con del el es las lo los no para por se su una y"
).split()
# Every run of so many words has an anchor.
STRETCH = 8
_STEP = np.uint64(0x9E3779B97F4A7C15)


@cache
def _common_hashes() -> np.ndarray:
    return np.unique(ta.words(COMMON_WORDS).hashes)


def _stand_ins(found: ta.Words, common: np.ndarray) -> np.ndarray:
    """Places of the words with the smallest hash in each run of STRETCH words, or whole shorter text, without a common word."""
    counts = np.diff(found.first)
    size = np.minimum(np.repeat(counts, counts), STRETCH)
    last = np.repeat(found.first[1:], counts)
    before = np.concatenate([[0], np.cumsum(common)])
    starts = np.arange(len(common))
    starts = starts[starts + size <= last]
    starts = starts[before[starts + size[starts]] == before[starts]]
    rank = ta.mix(found.hashes + _STEP)
    inside = starts[:, None] + np.minimum(np.arange(STRETCH), size[starts][:, None] - 1)
    return np.unique(inside[np.arange(len(starts)), rank[inside].argmin(axis=1)])


def spot_sets(texts: Sequence[str | None]) -> list[np.ndarray]:
    """The signatures of each text as sorted distinct 32-bit numbers.

    The beginning of a text counts as one more anchor, so every text with a
    word has a signature. Where a text ends before the second content word,
    the chain is shorter. A null text and one without words have no signature.
    """
    out = []
    for a, b in ta.slices(texts):
        found = ta.words(texts[a:b])
        counts = np.diff(found.first)
        common = np.isin(found.hashes, _common_hashes())
        content = np.flatnonzero(~common)
        spots = np.concatenate([np.flatnonzero(common), _stand_ins(found, common)])
        anchor = np.concatenate([spots, found.first[:-1][counts > 0] - 1])
        text = np.concatenate([np.repeat(np.arange(b - a), counts)[spots], np.flatnonzero(counts)])
        begins = np.arange(len(anchor)) >= len(spots)
        spot = np.where(begins, _STEP, found.hashes[np.maximum(anchor, 0)] if len(found.hashes) else _STEP)
        first = np.searchsorted(content, anchor, "right")
        ends = found.first[1:][text]
        chained = np.zeros(len(anchor), bool)
        padded = np.append(content, [len(found.hashes)] * 2)
        for step in range(2):
            word = padded[first + step]
            inside = word < ends
            chained |= inside
            spot = spot * _STEP + np.where(inside, np.append(found.hashes, np.uint64(0))[np.minimum(word, len(found.hashes))], np.uint64(0))
        keep = chained | begins
        packed = np.unique(text[keep].astype(np.uint64) << np.uint64(32) | ta.mix(spot[keep]) >> np.uint64(32))
        cuts = np.searchsorted(packed, np.arange(b - a + 1, dtype=np.uint64) << np.uint64(32))
        short = packed.astype(np.uint32)
        out += [short[i:j] for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
    return out


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets, or 0 where it is below `least`; two empty sets are equal.

    The sizes alone bound the similarity, so sets whose lengths are too far
    apart are never compared.
    """
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if not small or small < least * large:
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    found = shared / (small + large - shared)
    return found if found >= least else 0.0


def fingerprint(spots: np.ndarray) -> str:
    """A signature set as text: eight hexadecimal digits for each signature, in order."""
    return spots.astype(">u4").tobytes().hex()


def edited(text: str, following: str) -> str:
    """`text` with its last quarter replaced by as much of the beginning of `following`."""
    cut = len(text) // 4
    return text[: len(text) - cut] + following[:cut]


def _with_successors(docs: DataFrame) -> DataFrame:
    """Documents in partitions by ranges of doc_id, in order; each range is followed by the next one's first document.

    Rows are (doc_id, text, follows), where `follows` marks that extra row.
    After the last range comes the first. The limits of the ranges, one
    number per partition, are fixed first, so that a repeated task sees the
    same ranges.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select("doc_id").where("doc_id is not null").repartitionByRange(parts, "doc_id")
    firsts = ids.groupBy(F.spark_partition_id().alias("part")).agg(F.min("doc_id").alias("first"))
    limits = np.array(sorted(r["first"] for r in firsts.collect()) or [0], np.int64)

    @F.pandas_udf("int")
    def place(ids: pd.Series) -> pd.Series:
        """Twice the range's number, and 1 more for its first document."""
        known = ids.notna().to_numpy()
        values = ids.fillna(int(limits[0])).to_numpy(np.int64)
        at = np.searchsorted(limits, values, "right") - 1
        return pd.Series(2 * at + (known & (limits[at] == values)))

    own = F.shiftright("_place", 1)
    targets = F.when(F.col("_place") % 2 == 1, F.array(own, F.pmod(own - 1, F.lit(len(limits))))).otherwise(F.array(own))
    routed = docs.select("doc_id", "text", place("doc_id").alias("_place"))
    routed = routed.select("doc_id", "text", F.posexplode(targets).alias("follows", "_part"))
    placed = routed.repartitionById(len(limits), F.col("_part")).sortWithinPartitions("follows", "doc_id", "text")
    return placed.select("doc_id", "text", "follows")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every document's whole text, and measure it against an edited text and the next document.

    Documents follow one another by ascending doc_id, and the first follows
    the last. The edited text is the document's with its last quarter replaced
    by the beginning of the next one's. Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next, the latter two
    from 0 to 1.

    A null text counts as empty. Equal ids are ordered by text. Documents
    without an id come first, and a document that has no other is followed by
    itself. One row per input row; only doc_id and text are read.
    """

    def compare(rows: list[tuple], spots: list[np.ndarray]) -> pa.RecordBatch:
        """A result for each row but the last, which only follows."""
        changed = [edited(a[1], b[1]) for a, b in zip(rows, rows[1:], strict=False)]
        new = spot_sets(changed)
        columns = [
            pa.array([r[0] for r in rows[:-1]], pa.int64()),
            pa.array([len(r[1]) for r in rows[:-1]], pa.int64()),
            pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in changed], pa.string()),
            pa.array([fingerprint(s) for s in spots[:-1]], pa.string()),
            pa.array([fingerprint(s) for s in new], pa.string()),
            pa.array([likeness(a, b) for a, b in zip(spots, new, strict=False)], pa.float64()),
            pa.array([likeness(a, b) for a, b in zip(spots, spots[1:], strict=False)], pa.float64()),
        ]
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        return pa.RecordBatch.from_arrays(columns, names=names)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, spots, ended = [], [], False
        for batch, texts in ta.batch_slices(batches, 1):
            if ended:
                continue
            ids, follows = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            part = list(zip(ids, [t or "" for t in texts], follows, strict=True))
            while len(part) > 1 and part[-2][2]:  # equal ids may bring several followers; the first counts
                part.pop()
            part, found = last + part, spots + spot_sets([r[1] for r in part])
            ended = bool(part[-1][2])
            if len(part) > 1:
                yield compare(part, found)
            last, spots = part[-1:], found[-1:]
        if last and not ended:
            yield compare(last * 2, spots * 2)

    plain = docs.select(F.col("doc_id").cast("bigint"), "text")
    return _with_successors(plain).mapInArrow(
        walk,
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
