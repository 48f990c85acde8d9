"""Candidate pairs from shared keys.

They hold for keys of any size: a key that a third of all rows share is split,
pairs grow with the number of members and not with its square, and no link
passes through Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators import broadcast_if_small
from starmart.session import staged

# Parts into which the members of a key are dealt before they are put in order.
KEY_PARTS = 64


def neighbour_pairs(members: DataFrame, reach: int = 2) -> DataFrame:
    """Pairs (a, b) with a < b of ids that share a key, from rows (key, id).

    The members of each key stand in an order of their own, drawn by hash, and
    each is paired with the next `reach`. Keys with up to `reach` + 1 members
    give all their pairs; with more, different keys shared by the same ids
    give different pairs. Members are first dealt into parts, each put in
    order by itself, and the first `reach` members of the parts are then
    ordered among themselves, so no task holds more than a part of a key.
    """
    mark = F.xxhash64("key", "id")
    dealt = members.select("key", "id", mark.alias("_mark"), F.pmod(mark, F.lit(KEY_PARTS)).alias("_part"))

    def next_ones(rows: DataFrame, *by: str) -> DataFrame:
        order = Window.partitionBy(*by).orderBy("_mark", "id")
        return rows.withColumn("_next", F.array(*[F.lead("id", i).over(order) for i in range(1, reach + 1)]))

    order = Window.partitionBy("key", "_part").orderBy("_mark", "id")
    inner = next_ones(dealt, "key", "_part").withColumn("_nth", F.row_number().over(order))
    inner = inner.select("id", "_next", F.when(F.col("_nth") <= reach, F.col("key")).alias("key"), "_mark")
    within = inner.select("id", F.explode("_next").alias("other"))
    first = next_ones(inner.where(F.col("key").isNotNull()).drop("_next"), "key")
    across = first.select("id", F.explode("_next").alias("other"))
    pairs = within.unionByName(across).where("other is not null and id <> other")
    return pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def members_of_mixed_keys(members: DataFrame, groups: DataFrame, above: int = 1) -> DataFrame:
    """Rows (key, id, component) of the keys that have more than `above` members, not all of one group.

    Members are rows (key, id), groups rows (id, component); an id without a
    component is a group of its own.
    """
    known = members.select("key", "id").join(groups.select("id", "component"), "id", "left")
    known = known.withColumn("component", F.coalesce("component", "id"))
    ends = known.groupBy("key").agg(
        F.min("component").alias("_low"), F.max("component").alias("_high"), F.count(F.lit(1)).alias("_members")
    )
    mixed = ends.where((F.col("_low") < F.col("_high")) & (F.col("_members") > above)).select("key")
    return known.join(mixed, "key", "left_semi")


def pairs_between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs (a, b) whose ends are not in one group, from rows (id, component)."""
    for end in ("a", "b"):
        own = groups.select(F.col("id").alias(end), F.col("component").alias(f"_{end}"))
        pairs = pairs.join(own, end, "left").withColumn(f"_{end}", F.coalesce(f"_{end}", end))
    return pairs.where("_a <> _b").select("a", "b")


def row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of one group at a time, from batches sorted by the group in their first column."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([held, batch] if held is not None else [batch]).combine_chunks()
        if not table.num_rows:
            continue
        whole = table.to_batches()[0]
        codes = whole.column(0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(codes[1:] != codes[:-1]) + 1
        begin = 0
        for end in cuts.tolist():
            yield whole.slice(begin, end - begin)
            begin = end
        held = whole.slice(begin)
    if held is not None:
        yield held


def pairs_of_blocks(members: DataFrame, size: int) -> DataFrame:
    """Rows (pair, id, component, side) in which all members of a key meet all that are not of their group.

    Members are rows (key, id, component). Those of a key are dealt into blocks
    of about `size`; a group that could fill half a block gets blocks of its
    own, which do not meet one another. Every other two blocks are a `pair`, with
    sides 0 and 1, and a block of several groups is also a pair by itself, with side 0 only.
    """
    counts = members.groupBy("key", "component").agg(F.count(F.lit(1)).alias("_n"))
    owner = F.when(F.col("_n") > size // 2, F.col("component"))
    counts = staged(counts.select("key", "component", "_n", owner.alias("_owner")), "group-sizes")
    parts = counts.groupBy("key", "_owner").agg(F.ceil(F.sum("_n") / size).alias("_parts"))
    parts = broadcast_if_small(staged(parts, "block-counts"))
    large = broadcast_if_small(counts.where("_owner is not null").select("key", "component", "_owner"))
    dealt = members.join(large, ["key", "component"], "left")
    same = dealt["key"].eqNullSafe(parts["key"]) & dealt["_owner"].eqNullSafe(parts["_owner"])
    part = F.pmod(F.xxhash64("id"), F.col("_parts"))
    dealt = dealt.join(parts, same).select(dealt["key"], "id", "component", F.xxhash64(dealt["_owner"], part).alias("_block"))

    blocks = parts.select("key", "_owner", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_parts") - 1)).alias("_part"))
    blocks = blocks.select("key", "_owner", F.xxhash64("_owner", "_part").alias("_block"))
    other = blocks.select("key", F.col("_owner").alias("_owner2"), F.col("_block").alias("_block2"))
    met = blocks.join(other, "key").where((F.col("_block") <= F.col("_block2")) & ~F.coalesce(F.col("_owner") == F.col("_owner2"), F.lit(False)))
    sides = F.when(F.col("_block") == F.col("_block2"), F.array("_block")).otherwise(F.array("_block", "_block2"))
    met = met.select("key", F.xxhash64("key", "_block", "_block2").alias("pair"), F.posexplode(sides).alias("side", "_block"))
    return dealt.join(broadcast_if_small(staged(met, "block-pairs")), ["key", "_block"]).select("pair", "id", "component", "side")
