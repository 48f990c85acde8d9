"""Survivorship: keep the whole first record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_by_precedence(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], *, last: bool = False
) -> DataFrame:
    """One row per key: the whole row that sorts first (or, with `last`, last) by `order_by`.

    Fields are never merged across rows. This is a grouped minimum of a struct
    whose leading fields are the ordering, so Spark combines partial minima on
    the map side before the shuffle: a key held by a third of all rows still
    sends only one row per input partition across the network. `order_by` must
    be a total order within a key for the result to be deterministic (rows that
    tie must be equal in every column).
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    leading: list[Column] = []
    named: list[str] = []
    for i, o in enumerate(order_by):
        if isinstance(o, str) and o in payload and o not in named:
            leading.append(F.col(f"`{o}`").alias(o))
            named.append(o)
        else:
            leading.append((F.col(o) if isinstance(o, str) else o).alias(f"_order_{i}"))
    # Ordering columns that are also payload travel once, at the front.
    packed = F.struct(*leading, *[F.col(f"`{c}`").alias(c) for c in payload if c not in named])
    pick = F.max if last else F.min
    first = df.groupBy(*keys).agg(pick(packed).alias("_first"))
    return first.select(
        *[F.col(f"`{k}`") for k in keys], *[F.col("_first").getField(c).alias(c) for c in payload]
    ).select(*df.columns)
