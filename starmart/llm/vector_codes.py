"""Compression of vectors to short codes, by a codebook of entries for each part of the vector.

Vectors are made integer and cut into equal parts. Within slices of the table
each part's points are sorted along a Hilbert curve and cut into flat blocks,
so that a block's points lie close together; it keeps their smallest box and
their sum. A round then compares boxes with entries first: only entries that
may be the nearest to some point of the box are compared with its points, and
where one entry is left the sum stands for all of them. All arithmetic is in
integers, so the codes do not depend on how the table is split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import broadcast_if_small
from starmart.session import staged

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Points of a flat block, and components of the vectors in one slice.
BLOCK = 256
SLICE = 1 << 19
# Integer components stay within this bound, so that squared distances fit 64 bits.
LARGEST = 1 << 27


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places of points (rows of `bits`-bit coordinates) along a Hilbert curve; coordinates times bits is 64 at most."""
    x = [c.astype(np.uint64) for c in points.T]
    none = np.uint64(0)
    for level in range(bits - 1, 0, -1):
        bit, low = np.uint64(1 << level), np.uint64((1 << level) - 1)
        for i in range(len(x)):
            inverted = (x[i] & bit) != 0
            change = np.where(inverted, low, (x[0] ^ x[i]) & low)
            x[0] = x[0] ^ change
            x[i] = x[i] ^ np.where(inverted, none, change)
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros(len(points), np.uint64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] & np.uint64(1 << level)) != 0, np.uint64((1 << level) - 1), none)
    keys = np.zeros(len(points), np.uint64)
    for level in range(bits - 1, -1, -1):
        for c in x:
            keys = (keys << np.uint64(1)) | (((c ^ flip) >> np.uint64(level)) & np.uint64(1))
    return keys


def curve_order(points: np.ndarray) -> np.ndarray:
    """The order of integer points along a Hilbert curve through their box (by the first 60 coordinates)."""
    points = points[:, :60].astype(np.int64)
    bits = min(12, 60 // points.shape[1])
    low = points.min(0)
    surplus = max(0, int((points.max(0) - low).max()).bit_length() - bits)
    return np.argsort(hilbert_keys((points - low) >> surplus, bits), kind="stable")


def whole_numbers(vectors: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """floor(scale * x) of every component, held within LARGEST."""
    return np.clip(np.floor(vectors.astype(np.float64) * scale), -LARGEST, LARGEST).astype(np.int32)


def _blocks(vectors: DataFrame, dims: int) -> DataFrame:
    """One row per slice of vectors: ids, labels, and for all parts in turn the order, points, boxes and sums of the blocks."""
    width = dims // PARTS

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), max(1, SLICE // dims)):
                part = batch.slice(at, max(1, SLICE // dims))
                numbers = whole_numbers(part.column(2).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims))
                starts = np.arange(0, len(part), BLOCK)
                held = {k: [] for k in ("sorted", "points", "low", "high", "total")}
                for p in range(PARTS):
                    points = numbers[:, p * width : (p + 1) * width]
                    order = curve_order(points)
                    points = points[order]
                    held["sorted"].append(order.astype(np.int32))
                    held["points"].append(points)
                    held["low"].append(np.minimum.reduceat(points, starts))
                    held["high"].append(np.maximum.reduceat(points, starts))
                    held["total"].append(np.add.reduceat(points.astype(np.int64), starts))
                whole = pa.array([0, len(part)], pa.int32())
                columns = [pa.ListArray.from_arrays(whole, part.column(i)) for i in (0, 1)]
                columns += [pa.array([np.stack(x).tobytes()], pa.binary()) for x in held.values()]
                yield pa.RecordBatch.from_arrays(columns, names=["ids", "labels", *held])

    ids, labels = (vectors.schema[c].dataType.simpleString() for c in ("id", "label"))
    return vectors.mapInArrow(
        build,
        f"ids array<{ids}>, labels array<{labels}>, sorted binary, points binary, low binary, high binary, total binary",
    )


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Which entries may be nearest to some point of each box: blocks x entries.

    An entry is out if even the box's closest corner to it is farther than the
    farthest corner from some other entry.
    """
    below, above = low[:, None].astype(np.int64) - entries, entries - high[:, None].astype(np.int64)
    nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(-1)
    farthest = (np.maximum(-below, -above) ** 2).sum(-1)
    return nearest <= farthest.min(1)[:, None]


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each point's nearest entry, the lowest of equally near ones, and its squared distance."""
    distances = ((points.astype(np.int64)[:, None] - entries) ** 2).sum(-1)
    found = distances.argmin(1)
    return found, distances[np.arange(len(points)), found]


class _Slice:
    """A row of blocks as arrays, with parts as their first axis."""

    def __init__(self, batch: pa.RecordBatch, i: int, width: int):
        def read(name: str, kind: type, *shape: int) -> np.ndarray:
            return np.frombuffer(batch.column(name)[i].as_py(), kind).reshape(PARTS, *shape)

        self.order = read("sorted", np.int32, -1)
        self.points = read("points", np.int32, -1, width)
        self.low, self.high = (read(c, np.int32, -1, width) for c in ("low", "high"))
        self.total = read("total", np.int64, -1, width)


def _part_sums(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Number and componentwise sum of the points nearest to each entry: parts x entries x (1 + components)."""
    shape = (*codebooks.shape[:2], codebooks.shape[2] + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            for i in range(len(batch)):
                held = _Slice(batch, i, codebooks.shape[2])
                for p, entries in enumerate(codebooks):
                    for b, listed in enumerate(shortlists(held.low[p], held.high[p], entries)):
                        points = held.points[p, b * BLOCK : (b + 1) * BLOCK]
                        near = np.flatnonzero(listed)
                        if len(near) == 1:
                            sums[p, near[0], 0] += len(points)
                            sums[p, near[0], 1:] += held.total[p, b]
                        else:
                            found = near[nearest_entries(points, entries[near])[0]]
                            np.add.at(sums[p, :, 0], found, 1)
                            np.add.at(sums[p, :, 1:], found, points)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used])], names=["place", "total"])

    parts = blocks.select("sorted", "points", "low", "high", "total").mapInArrow(add, "place bigint, total bigint")
    out = np.zeros(shape, np.int64)
    for place, total in parts.groupBy("place").agg(F.sum("total")).collect():  # as many rows as the codebooks have numbers
        out.flat[place] = total
    return out


def _codes(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """id, label, code (an entry number per part, two hexadecimal digits each) and error of every vector."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                held = _Slice(batch, i, codebooks.shape[2])
                codes = np.zeros((held.order.shape[1], PARTS), np.uint8)
                errors = np.zeros(len(codes), np.int64)
                for p, entries in enumerate(codebooks):
                    for b, listed in enumerate(shortlists(held.low[p], held.high[p], entries)):
                        at = slice(b * BLOCK, (b + 1) * BLOCK)
                        near = np.flatnonzero(listed)
                        found, distance = nearest_entries(held.points[p, at], entries[near])
                        codes[held.order[p, at], p] = near[found]
                        errors[held.order[p, at]] += distance
                text = codes.tobytes().hex()
                code = [text[j : j + 2 * PARTS] for j in range(0, len(text), 2 * PARTS)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[i].values, batch.column("labels")[i].values, pa.array(code, pa.string()), pa.array(errors)],
                    names=["id", "label", "code", "error"],
                )

    ids, labels = (blocks.schema[c].dataType.elementType.simpleString() for c in ("ids", "labels"))
    return blocks.mapInArrow(assign, f"id {ids}, label {labels}, code string, error bigint")


def compress(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (parts x entries x components).

    Returns rows of id, label, code and error, the squared distance between
    the integer vector and the one its code stands for. Vectors that are null,
    empty or hold null or non-finite components are left out; other columns are
    not read. Repeated ids are coded one by one. The codebooks start from the
    vectors with the smallest ids (of equal ids, the smaller vector), so fewer
    than 64 vectors give smaller codebooks. All vectors must have the same
    length, a multiple of 16; anything else raises a ValueError. Components
    above 2^19 or below -2^19 count as these.
    """
    value = F.col(vector_col)
    broken = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.where(value.isNotNull() & (F.size(value) > 0) & ~broken).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), value.alias("vector")
    )
    shortest, dims = kept.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if dims and (shortest != dims or dims % PARTS):
        raise ValueError(f"vectors have {shortest} to {dims} components instead of one multiple of {PARTS}")
    dims = dims or PARTS
    first = kept.orderBy(F.asc_nulls_last("id"), "vector").select("vector").limit(ENTRIES).collect()
    start = whole_numbers(np.array([r["vector"] for r in first], np.float64).reshape(-1, dims))
    codebooks = start.reshape(-1, PARTS, dims // PARTS).swapaxes(0, 1).astype(np.int64)
    blocks = staged(_blocks(kept, dims), "vector-blocks")
    for _ in range(rounds):
        sums = _part_sums(blocks, codebooks)
        used = sums[..., :1] > 0
        codebooks = np.where(used, sums[..., 1:] // np.maximum(sums[..., :1], 1), codebooks)
    return _codes(blocks, codebooks), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def with_label_errors(coded: DataFrame) -> DataFrame:
    """Add `label_error`, the sum of the errors of all vectors with the same label (nulls are one label)."""
    rows = staged(coded, "codes")
    totals = staged(rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return rows.join(broadcast_if_small(totals), F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
