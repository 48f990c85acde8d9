"""Near-duplicate documents by weighted min-hashing with darts.

A document is a weighted set of its runs of five words; a run that occurs c
times weighs 1 + ln(c), so that repeated lines count, but not in full. Hashed
darts are thrown at each element's weight: they arrive in an order that depends
on the element alone, only the earliest ones are looked at, and each of the
signature's coordinates keeps its earliest dart. Two sets agree in a coordinate
with a probability equal to their weighted Jaccard similarity. Documents that
agree in a whole band of coordinates are compared run by run with their
neighbours in the band. Where that leaves the documents of a crowded band in
different groups, all of them are compared with all that are not of their group,
block by block. Documents of crowded bands are also paired by their rarest runs,
of which two similar documents must share one; this finds some that share no band.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm import textarrays as ta
from starmart.llm.linking import (
    members_of_mixed_keys,
    neighbour_pairs,
    pairs_between_groups,
    pairs_of_blocks,
    row_groups,
)
from starmart.operators import broadcast_if_small, connected_components
from starmart.session import staged

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# 20 bands of 6 coordinates: a pair at 0.8 shares a band with probability 0.998, one at 0.5 with 0.27.
BANDS = 20
ROWS = 6
# Bands whose pairs are compared first; the rest only serve pairs that these leave in different groups.
FIRST_BANDS = 5
# Members of a band that follow each document in its order and are compared with it.
REACH = 2
# The same for documents that share a rare run and that crowded bands left in different groups.
RARE_REACH = 4
# Documents of a crowded band that are compared with as many others at once.
BLOCK = 512
# Shingles in one step of such a comparison, and the distance from the limit within which it is settled pair by pair.
_COLUMNS = 4096
_SLACK = 1e-5
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Elements(NamedTuple):
    """Distinct shingles of some texts: the text, the hash and the weight of each."""

    text: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray


def elements(texts: Sequence[str | None], length: int = SHINGLE_WORDS) -> Elements:
    """The weighted shingles of each text, in order of texts."""
    hashes, text = ta.shingles(ta.words(texts), length)
    own = hashes ^ ta.mix(text.astype(np.uint64) + _STEP)
    _, at, counts = np.unique(own, return_index=True, return_counts=True)
    order = np.argsort(text[at], kind="stable")
    return Elements(text[at][order], hashes[at][order], 1 + np.log(counts[order]))


def _uniform(bits: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1 from 64-bit hashes."""
    return ((bits >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53)


def signatures(found: Elements, texts: int, size: int = BANDS * ROWS) -> np.ndarray:
    """The earliest dart in each of `size` coordinates for each text; texts without elements keep zeros.

    The weight of an element is cut into strips of 1. Darts hit a strip one
    after another, at exponentially distributed distances; a dart that falls
    beyond the end of a part-filled last strip misses. Darts are thrown up to
    a limit at which all coordinates are likely to be hit, and again up to
    twice the limit for texts where one was not.
    """
    out = np.zeros((texts, size), np.uint64)
    total = np.bincount(found.text, found.weights, texts)
    limit = (size * np.log(size) + 2 * size) / np.where(total > 0, total, 1)
    strips = np.ceil(found.weights).astype(np.int64)
    element = np.repeat(np.arange(len(strips)), strips)
    strip = np.arange(len(element)) - np.repeat(np.cumsum(strips) - strips, strips)
    text = found.text[element]
    filled = np.minimum(found.weights[element] - strip, 1)
    seed = ta.mix(found.hashes[element] + strip.astype(np.uint64) * _STEP)
    todo = total > 0
    while todo.any():
        use = np.flatnonzero(todo[text])
        arrival, round_ = np.zeros(len(use)), 0
        best = np.full(texts * size, np.inf)
        darts = []
        while len(use):
            round_ += 1
            dart = ta.mix(seed[use] + np.uint64(round_ * int(_STEP) % (1 << 64)))
            arrival = arrival - np.log(_uniform(dart))
            early = arrival < limit[text[use]]
            use, arrival, dart = use[early], arrival[early], dart[early]
            spot = ta.mix(dart + _STEP)
            hit = _uniform(spot) <= filled[use]
            cell = text[use] * size + (dart % np.uint64(size)).astype(np.int64)
            darts.append((cell[hit], arrival[hit], spot[hit]))
        cell, when, dart = (np.concatenate(x) for x in zip(*darts, strict=True))
        np.minimum.at(best, cell, when)
        first = when == best[cell]
        out.reshape(-1)[cell[first]] = dart[first]
        todo &= ~np.isfinite(best.reshape(texts, size)).all(axis=1)
        limit = limit * 2
    return out


def band_keys(signature: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key for each band of each signature; keys of different bands differ."""
    parts = signature.reshape(len(signature), bands, -1)
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(signature), 1))
    for i in range(parts.shape[2]):
        keys = ta.mix(keys * _STEP + parts[:, :, i])
    return keys


def _sketch(docs: DataFrame) -> DataFrame:
    """doc_id, a digest of the text, and the band keys (none for a text without words)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in ta.batch_slices(batches, 1):
            found = elements(texts)
            keys = band_keys(signatures(found, len(texts))).view(np.int64)
            filled = np.bincount(found.text, minlength=len(texts)) > 0
            digests = [blake2b((t or "").encode("utf-8", "surrogatepass"), digest_size=16).digest() for t in texts]
            ends = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
            held = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[filled].reshape(-1)))
            columns = [batch.column(0), pa.array(digests, pa.binary()), held]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "digest", "bands"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        sketch, "doc_id bigint, digest binary, bands array<bigint>"
    )


def _shingle_sets(docs: DataFrame) -> DataFrame:
    """id and the shingles of its text: sorted 32-bit hashes and their weights, both as bytes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in ta.batch_slices(batches, 1):
            found = elements(texts)
            cuts = np.searchsorted(found.text, np.arange(len(texts) + 1))
            hashes, weights = [], []
            for i, j in zip(cuts[:-1], cuts[1:], strict=True):
                short, at = np.unique((found.hashes[i:j] >> np.uint64(32)).astype(np.uint32), return_index=True)
                hashes.append(short.tobytes())
                weights.append(found.weights[i:j][at].astype(np.float32).tobytes())
            columns = [batch.column(0), pa.array(hashes, pa.binary()), pa.array(weights, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "hashes", "weights"])

    return docs.mapInArrow(collect, "id bigint, hashes binary, weights binary")


def weighted_jaccard(a: tuple[bytes, bytes], b: tuple[bytes, bytes]) -> float:
    """Similarity of two sets given as sorted 32-bit hashes and 32-bit weights; 0 if either is empty."""
    (x, v), (y, w) = ((np.frombuffer(s[0], np.uint32), np.frombuffer(s[1], np.float32)) for s in (a, b))
    if not len(x) or not len(y):
        return 0.0
    at = np.minimum(np.searchsorted(x, y), len(x) - 1)
    same = x[at] == y
    shared = float(np.minimum(v[at[same]], w[same]).sum())
    return shared / (float(v.sum()) + float(w.sum()) - shared)


def rarest_shingles(sets: DataFrame, similarity: float) -> DataFrame:
    """Rows (key, id): as many of each set's rarest shingles as any set at least `similarity` like it must meet.

    Shingles stand in one order for all sets, rare ones first. If the sets'
    first common shingle came after more than 1 - `similarity` of a set's
    weight, too little weight would be left to share; so it comes before that
    in both sets. Shingles of a single set are counted but not returned.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, hashes, weights in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                keys = np.frombuffer(hashes, np.uint32).astype(np.int64)
                columns = [np.full(len(keys), i), keys, np.frombuffer(weights, np.float32).astype(np.float64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "key", "weight"])

    rows = sets.select("id", "hashes", "weights").mapInArrow(unpack, "id bigint, key bigint, weight double")
    rows = staged(rows, "crowded-shingles")
    shared = rows.groupBy("key").agg(F.count(F.lit(1)).alias("_sets")).where("_sets > 1")
    ranked = rows.join(broadcast_if_small(staged(shared, "shared-shingles")), "key", "left")
    own = Window.partitionBy("id")
    before = F.sum("weight").over(own.orderBy(F.coalesce("_sets", F.lit(1)), "key")) - F.col("weight")
    ranked = ranked.select("key", "id", "_sets", before.alias("_before"), F.sum("weight").over(own).alias("_total"))
    slack = 1 - similarity + 1e-6
    return ranked.where(F.col("_sets").isNotNull() & (F.col("_before") <= slack * F.col("_total"))).select("key", "id")


def _similar_pairs(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose texts are at least `least` similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(2, 6)]
            near = [weighted_jaccard((h, v), (k, w)) >= least for h, v, k, w in zip(*columns, strict=True)]
            yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))

    one = sets.select(F.col("id").alias("a"), F.col("hashes").alias("h"), F.col("weights").alias("v"))
    two = sets.select(F.col("id").alias("b"), F.col("hashes").alias("k"), F.col("weights").alias("w"))
    joined = pairs.join(one, "a").join(two, "b").select("a", "b", "h", "v", "k", "w")
    return joined.mapInArrow(compare, "a bigint, b bigint")


def similar_sets(sets: Sequence[tuple[bytes, bytes]], others: Sequence[tuple[bytes, bytes]], least: float) -> np.ndarray:
    """Which of `sets` (rows) are at least `least` similar to which of `others` (columns), as `weighted_jaccard` has it.

    The smaller of two weights is the sum of the steps between the weights in
    use that both reach. With a column for each step of each shingle, the
    shared weight of all pairs is a matrix product.
    """
    held = [*sets, *others]
    hashes = np.concatenate([np.frombuffer(h, np.uint32) for h, _ in held])
    weights = np.concatenate([np.frombuffer(w, np.float32) for _, w in held])
    row = np.repeat(np.arange(len(held)), [len(h) // 4 for h, _ in held])
    total = np.bincount(row, weights, len(held))
    steps, reached = np.unique(weights, return_inverse=True)
    again = np.repeat(np.arange(len(row)), reached + 1)
    step = np.arange(len(again)) - np.repeat(np.cumsum(reached + 1) - reached - 1, reached + 1)
    _, column, uses = np.unique(hashes[again].astype(np.int64) * len(steps) + step, return_inverse=True, return_counts=True)
    met = uses[column] > 1
    column = (np.cumsum(uses > 1) - 1)[column[met]]
    row, height = row[again[met]], np.sqrt(np.diff(steps, prepend=np.float32(0)))[step[met]]
    order = np.argsort(column, kind="stable")
    row, column, height = row[order], column[order], height[order]
    shared = np.zeros((len(sets), len(others)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [start, start + _COLUMNS])
        x = np.zeros((len(held), _COLUMNS), np.float32)
        x[row[a:b], column[a:b] - start] = height[a:b]
        shared += x[: len(sets)] @ x[len(sets) :].T
    union = total[: len(sets), None] + total[None, len(sets) :] - shared
    found = shared / np.where(union > 0, union, 1)
    near = found >= least + _SLACK
    for i, j in zip(*np.nonzero(~near & (found >= least - _SLACK)), strict=True):
        near[i, j] = weighted_jaccard(sets[i], others[j]) >= least
    return near


def _joining_links(members: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that join all groups with similar members in one key, from rows (key, id, component)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in row_groups(batches):
            ids, component, side = (group.column(i).to_numpy() for i in (1, 2, 3))
            held = list(zip(group.column(4).to_pylist(), group.column(5).to_pylist(), strict=True))
            one = np.flatnonzero(side == 0)
            two = np.flatnonzero(side == 1) if side.any() else one
            near = similar_sets([held[i] for i in one], [held[i] for i in two], least)
            joined, a, b = component.copy(), [], []
            for i, close in zip(one, near, strict=True):
                apart = two[close & (joined[two] != joined[i])]
                for other, at in zip(*np.unique(joined[apart], return_index=True), strict=True):
                    a.append(ids[i])
                    b.append(ids[apart[at]])
                    joined[joined == other] = joined[i]
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    rows = pairs_of_blocks(members, BLOCK).join(sets, "id").select("pair", "id", "component", "side", "hashes", "weights")
    return rows.repartition("pair").sortWithinPartitions("pair").mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Groups of equal and near-equal documents: doc_id, group_id, n_copies and kept.

    Documents belong together if a chain of links joins them: equal texts, or
    a weighted Jaccard similarity of at least `similarity` on runs of five
    words. `group_id` is the smallest doc_id of the group and the only one
    that is `kept`; `n_copies` counts the documents with the same text.

    A null text counts as empty, and all empty texts are equal. A text without
    words is only like its exact copies; one of fewer than five words is a
    single run. Rows that repeat a doc_id are one document with several texts,
    listed once. A row without a doc_id is in no group: group_id is null, and
    it is kept. Only doc_id and text are read.
    """
    sketches = staged(_sketch(docs), "sketches")
    copies = sketches.groupBy("digest").agg(F.min("doc_id").alias("text_id"), F.count(F.lit(1)).alias("n_copies"))
    copies = broadcast_if_small(staged(copies.where("n_copies > 1"), "copies"))
    known = sketches.join(copies, "digest", "left").withColumn("text_id", F.coalesce("text_id", "doc_id"))

    originals = known.where("doc_id = text_id")
    members = originals.select(F.col("doc_id").alias("id"), F.posexplode("bands").alias("band", "key"))
    first = staged(neighbour_pairs(members.where(F.col("band") < FIRST_BANDS), reach=1), "pairs")
    rest = staged(neighbour_pairs(members, REACH), "pairs")
    ends = rest.unionByName(first).select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    ends = broadcast_if_small(staged(ends, "pair-ends"))
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").join(ends, "doc_id", "left_semi")
    sets = staged(_shingle_sets(texts), "shingles")

    links = staged(_similar_pairs(first, sets, similarity), "similar")
    groups = broadcast_if_small(staged(connected_components(links), "groups"))
    more = _similar_pairs(pairs_between_groups(rest, groups), sets, similarity)
    grouped = groups.select(F.col("component").alias("a"), F.col("id").alias("b"))
    settled = broadcast_if_small(staged(connected_components(grouped.unionByName(more)), "groups"))
    mixed = staged(members_of_mixed_keys(members, settled, above=REACH + 1), "crowded-bands")
    whole = _joining_links(mixed, sets, similarity)
    rarest = rarest_shingles(sets.join(mixed.select("id").distinct(), "id", "left_semi"), similarity)
    close = neighbour_pairs(members_of_mixed_keys(rarest, settled), RARE_REACH)
    apart = staged(pairs_between_groups(close, settled), "pairs")
    last = _similar_pairs(apart, sets, similarity)
    same_text = known.where("doc_id <> text_id").select(F.col("text_id").alias("a"), F.col("doc_id").alias("b"))
    grouped = settled.select(F.col("component").alias("a"), F.col("id").alias("b"))
    found = connected_components(grouped.unionByName(whole).unionByName(last).unionByName(same_text))

    listed = known.groupBy("doc_id").agg(F.max(F.coalesce("n_copies", F.lit(1))).alias("n_copies"))
    joined = listed.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    group = F.coalesce("component", "doc_id")
    return joined.select("doc_id", group.alias("group_id"), "n_copies", F.coalesce(group == F.col("doc_id"), F.lit(True)).alias("kept"))

