"""Ranked full-text search of a fixed set of items over a whole corpus.

Only the items' own words can score, and a document's score depends on how
often it holds each of them and on its length. So every document is reduced to
its bag: the counts of the items' words. Documents with equal bags and equal
length norms, above all copies, form one class, which is scored once; the
class's documents then take their places in order of doc_id.

A term is a run of letters and digits of ASCII and of any other characters
above; only A to Z are lower-cased.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import staged

TOP = 20
# Bytes of item texts that are searched for at once; more items take more passes over the bags.
ITEM_BYTES = 8 << 20
# Bytes of a text that are split into terms at once, and (class, item) cells that are scored at once.
SLICE_BYTES = 1 << 20
CELLS = 1 << 21
# UTF-8 bytes of terms, in lower case; all other bytes become spaces.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def count_terms(text: bytes | None, known: Mapping[bytes, int]) -> tuple[int, dict[int, int]]:
    """How many terms a UTF-8 text has, and how often each known one occurs, by its number."""
    spaced = (text or b"").translate(_TERM_BYTES)
    total, counts, start = 0, Counter(), 0
    while start < len(spaced):
        end = spaced.find(b" ", start + SLICE_BYTES)
        end = len(spaced) if end < 0 else end
        terms = spaced[start:end].split()
        total += len(terms)
        counts.update(map(known.get, terms))
        start = end
    counts.pop(None, None)
    return total, counts


def _bags(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """doc_id, number of terms and bag of every document; a bag is a list of (term, count) pairs as 32-bit numbers."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, bags = [], []
            for text in batch.column(1):
                total, counts = count_terms(text.as_py(), shared.value)
                sizes.append(total)
                bags.append(np.array(sorted(counts.items()), "<i4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())], names=["doc_id", "size", "bag"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("binary"))
    return texts.mapInArrow(count, f"doc_id {kind}, size bigint, bag binary")


def _document_counts(bags: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each known term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(terms, np.int64)
        for batch in batches:
            pairs = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4").reshape(-1, 2)
            held += np.bincount(pairs[:, 0], minlength=terms)
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(held[found])], names=["term", "documents"])

    parts = bags.select("bag").mapInArrow(count, "term bigint, documents bigint")
    out = np.zeros(terms, np.int64)
    for term, documents in parts.groupBy("term").agg(F.sum("documents")).collect():  # one row per term of the items
        out[term] = documents
    return out


class ItemIndex(NamedTuple):
    """For each term, from `first` on, the items that hold it and how often; `weights` by term."""

    items: int
    first: np.ndarray
    item: np.ndarray
    times: np.ndarray
    weights: np.ndarray


def _index(held: Sequence[Mapping[int, int]], weights: np.ndarray) -> ItemIndex:
    rows = np.array([(t, i, n) for i, counts in enumerate(held) for t, n in counts.items()], np.int64).reshape(-1, 3)
    rows = rows[np.argsort(rows[:, 0], kind="stable")]
    return ItemIndex(len(held), np.searchsorted(rows[:, 0], np.arange(len(weights) + 1)), rows[:, 1], rows[:, 2], weights)


def class_scores(index: ItemIndex, bags: Sequence[bytes], norms: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Scores of classes for all items, exact in 64-bit integers: (first class, classes x items) for each slice."""
    sizes = np.array([len(b) // 8 for b in bags], np.int64)
    pairs = np.frombuffer(b"".join(bags), "<i4").reshape(-1, 2).astype(np.int64)
    at = np.repeat(np.arange(len(bags)), sizes)
    term, tf = pairs[:, 0], pairs[:, 1]
    worth = index.weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * norms[at]))
    postings = index.first[term + 1] - index.first[term]
    upto = np.concatenate([[0], np.cumsum(postings)])
    ends = np.cumsum(sizes)
    start = 0
    while start < len(bags):
        a = ends[start] - sizes[start]
        end = int(np.searchsorted(upto[ends], upto[a] + CELLS, "right"))
        end = max(start + 1, min(end, start + max(1, CELLS // index.items), len(bags)))
        b = ends[end - 1]
        pair = np.repeat(np.arange(a, b), postings[a:b])
        posting = np.arange(upto[a], upto[b]) - np.repeat(upto[a:b] - index.first[term[a:b]], postings[a:b])
        scores = np.zeros((end - start) * index.items, np.int64)
        np.add.at(scores, (at[pair] - start) * index.items + index.item[posting], worth[pair] * index.times[posting])
        yield start, scores.reshape(-1, index.items)
        start = end


def _best(item: np.ndarray, score: np.ndarray, first_id: np.ndarray, top: int) -> np.ndarray:
    """Indexes of the `top` best rows of each item: highest score, then smallest first_id."""
    order = np.lexsort((first_id, -score, item))
    begins = np.searchsorted(item[order], item[order])
    return order[np.arange(len(order)) - begins < top]


def _candidates(classes: DataFrame, index: ItemIndex, top: int) -> DataFrame:
    """From every task, its `top` best classes of each item: item number, score and the class's doc_ids."""
    shared = classes.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        least = np.ones(index.items, np.int64)  # a class needs this score to matter
        held = [np.zeros(0, np.int64)] * 3  # item, score, first doc_id
        members: list[list[int]] = []
        for batch in batches:
            ids = batch.column(2)
            first_id = pc.list_element(ids, 0).to_numpy()
            for start, scores in class_scores(index, batch.column(0).to_pylist(), batch.column(1).to_numpy()):
                if len(scores) > top:
                    least = np.maximum(least, np.partition(scores, len(scores) - top, axis=0)[len(scores) - top])
                row, item = np.nonzero(scores >= least)
                found = (item, scores[row, item], first_id[start + row])
                held = [np.concatenate(x) for x in zip(held, found, strict=True)]
                keep = _best(*held, top)
                fresh = len(members)
                members = [members[i] if i < fresh else ids[start + int(row[i - fresh])].as_py() for i in keep.tolist()]
                held = [x[keep] for x in held]
        yield pa.RecordBatch.from_arrays(
            [pa.array(held[0], pa.int32()), pa.array(held[1]), pa.array(members, pa.list_(pa.int64()))],
            names=["item", "score", "ids"],
        )

    return classes.select("bag", "norm", "ids").mapInArrow(search, "item int, score bigint, ids array<bigint>")


def _search_block(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    spark = docs.sparkSession
    rows = items.select("item_id", F.col("text").cast("binary").alias("text")).collect()
    words = sorted({t for r in rows for t in (r["text"] or b"").translate(_TERM_BYTES).split()})
    known = {t: i for i, t in enumerate(words)}
    held = [count_terms(r["text"], known)[1] for r in rows]
    bags = staged(_bags(docs, known), "bags")
    documents, terms = bags.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    within = _document_counts(bags, len(known)).tolist()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in within], np.int64)

    norm = F.expr(f"75 + (25 * size * {documents}L) div {max(terms, 1)}L")
    bag = bags.where((F.length("bag") > 0) & F.col("doc_id").isNotNull())
    bag = bag.select(F.col("doc_id").cast("bigint").alias("doc_id"), "bag", norm.alias("norm"))
    # The hash makes sorting cheap; rows are of one class only if bag and norm are equal too.
    same = ["hash", "norm", "bag"]
    nth = F.row_number().over(Window.partitionBy(*same).orderBy("doc_id"))
    members = bag.withColumn("hash", F.xxhash64("bag", "norm")).withColumn("nth", nth).where(F.col("nth") <= top)
    classes = members.groupBy(*same).agg(F.sort_array(F.collect_list("doc_id")).alias("ids"))  # `top` ids at most

    found = _candidates(classes, _index(held, weights), top)
    places = found.select("item", "score", F.explode("ids").alias("doc_id"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    best = places.withColumn("rank", rank).where(F.col("rank") <= top)
    kind = items.schema["item_id"].dataType.simpleString()
    names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"item int, item_id {kind}")
    return best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = TOP, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """The `top` best documents of each item: item_id, rank (from 1), doc_id and score, above 0.

    `docs` has an integer doc_id and a text, `items` an item_id and a text;
    other columns are not read. Equal scores rank by ascending doc_id. Null and
    empty texts have no terms and are never found. Documents without a doc_id
    count in the statistics only. Repeated documents each take a place of their
    own; repeated items are searched once, items with the same id and different
    texts each. With N documents that have terms, L terms in them, df documents
    that hold a term, tf times each, and n terms in a document, a term is worth
    floor(1000 ln((2N+2)/(2df+1))) * (10^9 tf div (1000 tf + 12 m)), where
    m = 75 + (25nN div L). All documents are searched, with items in blocks of
    about `item_bytes` of text.
    """
    items = items.select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // item_bytes))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return reduce(DataFrame.unionByName, [_search_block(docs, items.where(part == b), top) for b in range(blocks)])
