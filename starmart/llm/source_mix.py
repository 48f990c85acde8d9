"""Mixing sources to target weights with a low-discrepancy schedule, in Spark's own operations.

Each source's documents are shuffled into a stream and cut into blocks of equal
numbers of words. A van der Corput sequence deals the slots of the mix to the
sources in proportion to their targets, so that any stretch of the mix is close
to the target weights. The n-th slot of a source takes the n-th block of its
stream, which starts again when it is used up.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators import broadcast_if_small, running_total
from starmart.session import staged

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_WORDS = 1024
# Slices of a source's stream, and slots of one slice of the schedule: sizes of the parts that are sorted at once.
_STREAM_SLICES = 4096
_SLOT_SLICE_BITS = 12
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words wanted of each source, from rows of (source, size).

    Sources in code point order, null last, take the `weights` in turn and
    share the total of all sizes by them. No target exceeds `max_repeats`
    times its source's size; what is over goes to the others by weight. That
    is one water level: a source gets its weight times the level or its
    limit, and the level follows from the sources sorted by limit per weight.

    Returns source, source_size, target and `source_no` (from 0). The windows
    hold one row per source, not per document.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(order) - 1
    ring = F.array(*[F.lit(float(w)) for w in weights])
    limited = (
        totals.withColumn("source_no", place)
        .withColumn("_weight", F.get(ring, F.col("source_no") % len(weights)))
        .withColumn("_limit", F.col("source_size") * float(max_repeats))
    )
    everything = Window.partitionBy()
    earlier = Window.orderBy(F.col("_limit") / F.col("_weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    words_left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0))
    level = limited.withColumn("_level", words_left / weight_left)
    share = F.max("_level").over(everything) * F.col("_weight")
    return level.select("source", "source_no", "source_size", F.least("_limit", share).alias("target"))


def _deal_slots(quotas: DataFrame) -> DataFrame:
    """Slots (slot, source_no, nth) for quotas (source_no, blocks): exactly `blocks` slots for each source.

    Slot i stands for the van der Corput point of i, its bits in reverse. The
    points of one length are a permutation of 0 .. 2**bits - 1; those below
    the number of slots are used, and the source is the one in whose part of
    the cumulative quotas a point lies. Sources and points meet by ranges of
    points, so a source with most slots is spread over many of them.
    """
    spark = quotas.sparkSession
    total = quotas.agg(F.sum("blocks")).first()[0] or 0
    bits = max(1, math.ceil(math.log2(max(2, total))))
    point = F.conv(F.reverse(F.lpad(F.bin("slot"), bits, "0")), 2, 10).cast("bigint")
    slots = spark.range(1 << bits).withColumnRenamed("id", "slot").withColumn("point", point).where(F.col("point") < total)
    before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    parts = quotas.where("blocks > 0").withColumn("_from", F.coalesce(F.sum("blocks").over(before), F.lit(0)))
    cell = _SLOT_SLICE_BITS
    cells = F.sequence(F.shiftright("_from", cell), F.shiftright(F.col("_from") + F.col("blocks") - 1, cell))
    parts = parts.withColumn("cell", F.explode(cells))
    inside = (F.col("point") >= F.col("_from")) & (F.col("point") < F.col("_from") + F.col("blocks"))
    dealt = slots.withColumn("cell", F.shiftright("point", cell)).join(parts, "cell").where(inside)
    dealt = dealt.select("slot", "source_no", F.shiftright("slot", cell).alias("_slice"))
    return running_total(dealt, ["source_no"], "_slice", ["slot"], "nth").drop("_slice")


def mix_documents(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Mix all documents; returns (documents, pieces).

    `documents` has one row per input row: row_id, doc_id, source, size (its
    words; a null text has none), source_size and target. `pieces` is the mix:
    slot, row_id, repeat (0 for the first use), first_word and words, to be
    read by slot. A source yields its target to the word (rounded), and no
    document is taken more than `max_repeats` times. The result depends on
    doc_id, the texts and `seed` only. Null sources are one source. Equal rows
    count one by one. An empty table gives empty results.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("bigint")
    ordering = F.xxhash64("doc_id", F.lit(seed))
    sized = docs.select("doc_id", F.col("source").cast("string"), size.alias("size"), ordering.alias("_order"))
    sized = staged(sized.withColumn("row_id", F.monotonically_increasing_id()), "mix-sizes")
    targets = broadcast_if_small(staged(source_targets(sized, weights, max_repeats), "mix-targets"))
    targets = targets.withColumnRenamed("source", "_source")
    known = sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    known = known.withColumn("wanted", F.round("target").cast("bigint"))

    stream = known.where("size > 0 and wanted > 0").withColumn("_slice", F.pmod("_order", F.lit(_STREAM_SLICES)))
    stream = running_total(stream, ["source_no"], "_slice", ["_order", "doc_id", "size", "row_id"], "_start", "size")
    uses = F.sequence(F.lit(0).cast("bigint"), F.expr("(wanted - 1) div source_size"))
    used = stream.withColumn("repeat", F.explode(uses))
    used = used.withColumn("_from", F.col("_start") + F.col("repeat") * F.col("source_size"))
    used = used.withColumn("_to", F.least(F.col("_from") + F.col("size"), "wanted")).where("_from < _to")
    pieces = used.withColumn("nth", F.explode(F.expr(f"sequence(_from div {block_words}, (_to - 1) div {block_words})")))
    begin = F.greatest("_from", F.col("nth") * block_words)
    end = F.least("_to", (F.col("nth") + 1) * block_words)
    pieces = pieces.select(
        "source_no", "nth", "row_id", "repeat", (begin - F.col("_from")).alias("first_word"), (end - begin).alias("words")
    )
    blocks = F.ceil(F.round("target") / block_words).cast("bigint")
    slots = _deal_slots(targets.select("source_no", blocks.alias("blocks")))
    mixed = slots.join(pieces, ["source_no", "nth"]).select("slot", "row_id", "repeat", "first_word", "words")
    return known.select("row_id", "doc_id", "source", "size", "source_size", "target"), mixed


def words_taken(documents: DataFrame, pieces: DataFrame) -> DataFrame:
    """The documents with `taken`, how many of their words the mix takes, repeats counted, and `first_slot`, where it first does."""
    taken = pieces.groupBy("row_id").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    joined = documents.join(taken, "row_id", "left")
    return joined.withColumn("taken", F.coalesce("taken", F.lit(0).cast("bigint"))).drop("row_id")


def resample(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """The documents as the mix uses them: each as often as its words are taken, rounded to whole documents.

    They come in the order of the schedule, so that any stretch of them is near
    the target weights. Documents without words stay as they are, at the
    beginning. Rows that repeat a doc_id are repeated alike.
    """
    known, pieces = mix_documents(docs, weights, max_repeats, seed=seed)
    used = pieces.groupBy("row_id", "repeat").agg(F.sum("words").alias("words"), F.min("slot").alias("slot"))
    used = known.join(used, "row_id", "left").where("size = 0 or 2 * words >= size")
    uses = used.groupBy(F.col("doc_id").alias("id"), "repeat").agg(F.min("slot").alias("slot"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_doc"))
    placed = rows.join(broadcast_if_small(staged(uses, "uses")), F.col("row_doc").eqNullSafe(F.col("id")))
    return placed.repartitionByRange("slot", "id").sortWithinPartitions("slot", "id").select("row.*")
