"""Set operations over sources: union all, union distinct and append-new."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import assign_consecutive_ids
from starmart.operators.precedence import first_by_precedence


def union_sources(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name; columns missing from a source become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """UNION DISTINCT by column name, deduplicated map-side first."""
    return union_sources(*[d.distinct() for d in dfs]).distinct()


def append_new(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    id_col: str = "id",
    id_order: Sequence[Column | str] | None = None,
    id_type: str = "int",
) -> DataFrame:
    """Append incoming rows whose key the existing table lacks; existing rows win.

    Among new rows the first by `order_by` survives per key, and new ids
    continue after the largest existing id in `id_order` order. The result is
    the whole table; appending the same rows twice adds nothing.
    """
    keys = list(keys)
    held = existing.select(*[F.col(k).alias(f"_held_{k}") for k in keys])
    same = [incoming[k].eqNullSafe(held[f"_held_{k}"]) for k in keys]  # a null key is a key like any other
    fresh = incoming.join(held, on=same, how="left_anti")
    fresh = first_by_precedence(fresh, keys, order_by)
    top = existing.agg(F.max(id_col)).first()[0] or 0
    numbered = assign_consecutive_ids(
        fresh, id_order or order_by, id_col, start=int(top) + 1, id_type=id_type
    )
    return existing.unionByName(numbered.select(*existing.columns))
