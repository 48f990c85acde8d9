"""Packing tokenised documents into as few fixed-length training sequences as possible.

How pieces fit together depends on their lengths alone, and there are at most
`capacity` lengths. So the packing is planned on the number of pieces of each
length, a table that stays small for any corpus, and then every piece looks up
its place by its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import textarrays as ta
from starmart.llm import tokenizing
from starmart.operators import broadcast_if_small, running_total
from starmart.session import staged

CAPACITY = 4096
END_ID = 1


class Place(NamedTuple):
    """Where pieces of one length go: ranks from `first` up to `last` fill `each` per sequence.

    The first sequence is `sequence`, and a sequence's first such piece starts at `offset`.
    """

    length: int
    first: int
    last: int
    each: int
    sequence: int
    offset: int


def plan_sequences(counts: Mapping[int, int], capacity: int = CAPACITY) -> list[Place]:
    """Plan sequences for `counts` pieces of each length (1 .. capacity).

    Large pieces, above a third of the capacity, can stand at most two to a
    sequence: from the longest down, each is matched with the longest other
    one that fits. The smaller ones then fill the gaps, longest first, each in
    the smallest gap that holds it. Sequences with equal contents are planned
    as one with a count, so the work depends on the number of lengths.
    """
    gaps: list[int] = []  # sizes of the gaps there are, in order
    open_bins: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}  # by gap: (sequences, [(length, pieces)])
    closed: list[tuple[int, list[tuple[int, int]]]] = []

    def put(gap: int, bins: int, held: list[tuple[int, int]]) -> None:
        if bins and not gap:
            closed.append((bins, held))
        elif bins:
            if gap not in open_bins:
                open_bins[gap] = []
                insort(gaps, gap)
            open_bins[gap].append((bins, held))

    left = {int(k): int(n) for k, n in counts.items() if n}
    large = sorted(k for k in left if 3 * k > capacity)
    while large:
        longest = large[-1]
        at = bisect_left(large, capacity - longest + 1) - 1
        if at < 0:
            put(capacity - longest, left[longest], [(longest, 1)])
            large.pop()
            continue
        partner = large[at]
        if partner == longest:
            pairs, single = divmod(left[longest], 2)
            put(capacity - 2 * longest, pairs, [(longest, 2)])
            if single:
                left[longest] = 1
                rest = large[at - 1] if at else None
                held = [(longest, 1)] + ([(rest, 1)] if rest else [])
                put(capacity - longest - (rest or 0), 1, held)
                if rest:
                    left[rest] -= 1
                    if not left[rest]:
                        large.remove(rest)
            large.pop()
            continue
        pairs = min(left[longest], left[partner])
        put(capacity - longest - partner, pairs, [(longest, 1), (partner, 1)])
        for k in (longest, partner):
            left[k] -= pairs
            if not left[k]:
                large.remove(k)

    for length in sorted((k for k in left if 3 * k <= capacity), reverse=True):
        pieces = left[length]
        while pieces:
            at = bisect_left(gaps, length)
            gap = gaps[at] if at < len(gaps) else capacity
            each = gap // length
            if at < len(gaps):
                bins, held = open_bins[gap].pop()
                if not open_bins[gap]:
                    del open_bins[gap]
                    gaps.pop(at)
            else:
                bins, held = -(-pieces // each), []
            full = min(bins, pieces // each)
            put(gap - each * length, full, [*held, (length, each)])
            pieces -= full * each
            bins -= full
            if pieces and bins:  # the last sequence takes the few that remain
                put(gap - pieces * length, 1, [*held, (length, pieces)])
                pieces, bins = 0, bins - 1
            if bins and held:
                put(gap, bins, held)

    places, rank, sequence = [], dict.fromkeys(counts, 0), 0
    for bins, held in [*closed, *(b for bins in open_bins.values() for b in bins)]:
        offset = 0
        for length, each in held:
            places.append(Place(length, rank[length], rank[length] + bins * each, each, sequence, offset))
            rank[length] += bins * each
            offset += each * length
        sequence += bins
    return places


def tokenise(
    docs: DataFrame,
    tokenizer: str = "word_bpe_49k.json",
    folder: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Token ids of every document's whole text and `end_id` after them, cut only where they exceed `capacity`.

    Returns doc_id, piece (from 0), start (tokens of the document before the
    piece), length and ids (little-endian unsigned 32-bit numbers). A null
    text counts as empty and gives the end id alone. `tokenizer` is a file in
    `folder`, by default the folder that TOKENIZER_DIR names on each machine.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizing.word_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], tokenizer))
        for batch, texts in ta.batch_slices(batches, 1):
            ids, bounds = encoder.encode(texts)
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            bounds = bounds + np.arange(len(bounds))
            sizes = np.diff(bounds)
            parts = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), parts)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)
            start = piece * capacity
            length = np.minimum(capacity, sizes[doc] - start)
            ends = np.concatenate([[0], np.cumsum(length) * 4]).astype(np.int64)
            buffers = [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(ids.tobytes())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(doc)),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.Array.from_buffers(pa.large_binary(), len(doc), buffers).cast(pa.binary()),
                ],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids binary"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces, whose `length` is 1 to `capacity`.

    Pieces lie in their sequence without gaps from offset 0. All other columns
    are kept; equal rows are packed one by one. An empty table stays empty.
    """
    numbered = pieces.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
    rows = staged(numbered, "pieces")
    counts = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}  # at most `capacity` rows
    plan = rows.sparkSession.createDataFrame(
        [tuple(map(int, p)) for p in plan_sequences(counts, capacity)],
        "_length bigint, _first bigint, _last bigint, _each bigint, _sequence bigint, _place bigint",
    )
    # Only lengths are ranked; ids and other columns join their places once.
    ranked = running_total(rows.select("_row", "_part", "length"), ["length"], "_part", ["_row"], "_rank")
    fits = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_last"))
    placed = ranked.join(F.broadcast(plan), fits)
    nth = F.col("_rank") - F.col("_first")
    places = placed.select(
        "_row",
        (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
        (F.col("_place") + nth % F.col("_each") * F.col("length")).alias("offset"),
    )
    return rows.join(broadcast_if_small(staged(places, "places")), "_row").drop("_row", "_part")
