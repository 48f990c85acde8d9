"""Surrogate keys and key resolution."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import staged

# Largest dimension projection (natural key -> id) that is broadcast to a join.
BROADCAST_MAX_ROWS = 2_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after counting the rows; larger sides are left to the planner.

    Meant for materialised dimension projections, where the count is cheap.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def in_ranges(df: DataFrame, order_by: Sequence[Column | str], part_col: str = "_part") -> DataFrame:
    """Stage `df` in partitions that follow one another in `order_by` order, numbered by `part_col`.

    Spark draws the limits from a sample of the full ordering, so outlying keys
    or long common prefixes leave the partitions even. The rows are written
    before anyone counts them, as another run could draw other limits.
    """
    ranged = df.repartitionByRange(*[_col(c) for c in order_by]).withColumn(part_col, F.spark_partition_id())
    return staged(ranged, "ranges")


def assign_consecutive_ids(
    df: DataFrame,
    order_by: Sequence[Column | str],
    id_col: str = "id",
    *,
    start: int = 1,
    id_type: str = "bigint",
    weight: str | None = None,
) -> DataFrame:
    """Number rows start, start + 1, ... without gaps in `order_by` order, nulls first.

    A global row_number would run in one task. Instead rows are staged in
    range partitions, each is numbered by its own window, and the number of
    rows before it is added. Those offsets, one for each partition, pass
    through Spark's driver. `order_by` must be a total order for the numbering
    to be repeatable.

    With `weight`, each row stands for that many identical rows and takes the
    first id of a range of that length; expand_copies then makes the copies.
    Identical rows collapsed this way never crowd one window task.
    """
    ranges = in_ranges(df, order_by)
    size = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    offsets, total = [], start
    for part, rows in sorted(map(tuple, ranges.groupBy("_part").agg(F.sum(size)).collect())):
        offsets.append((part, total))
        total += rows
    small = df.sparkSession.createDataFrame(offsets, "_part int, _offset bigint")
    if len(offsets) > 1:  # one task for each range, where a hash would send several to one
        ranges = ranges.repartitionById(offsets[-1][0] + 1, F.col("_part"))
    earlier = Window.partitionBy("_part").orderBy(*[_col(c) for c in order_by])
    before = F.sum(size).over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    ranked = ranges.withColumn("_before", F.coalesce(before, F.lit(0))).join(F.broadcast(small), "_part")
    return ranked.withColumn(id_col, (F.col("_offset") + F.col("_before")).cast(id_type)).drop("_part", "_before", "_offset")


def running_total(
    df: DataFrame,
    by: Sequence[str],
    slice_col: str,
    order_by: Sequence[Column | str],
    out: str,
    weight: str | None = None,
) -> DataFrame:
    """Add how many rows of the same `by` group come before each row (with `weight`: their sum).

    A group may hold most of the table. Its rows lie in slices: `slice_col` is
    their number, and rows are ordered by it first and by `order_by` within.
    Only the slices' totals are summed along a group; rows are sorted within
    their slice. `df` is read twice, so it should be staged or cheap.
    """
    keys = [*by, slice_col]
    size = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    sums = df.groupBy(*keys).agg(F.sum(size).alias("_rows"))
    earlier = Window.partitionBy(*by) if by else Window.partitionBy()
    earlier = earlier.orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
    )
    within = Window.partitionBy(*keys).orderBy(*[_col(c) for c in order_by]).rowsBetween(Window.unboundedPreceding, -1)
    ranked = df.withColumn("_before", F.coalesce(F.sum(size).over(within), F.lit(0)))
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    joined = ranked.join(offsets, on=reduce(Column.__and__, same), how="inner")
    return joined.withColumn(out, F.col("_before") + F.col("_offset")).drop(
        "_before", "_offset", *[f"_k{i}" for i in range(len(keys))]
    )


# Largest group of identical rows that expand_copies expands inside one task.
COPY_CHUNK = 1 << 17


def expand_copies(
    df: DataFrame, weight: str, id_col: str = "id", chunk: int = COPY_CHUNK, max_weight: int | None = None
) -> DataFrame:
    """One row per copy: a row of weight m and id i becomes m rows with ids i .. i + m - 1.

    Groups of up to `chunk` copies expand where they are. Larger groups are
    cut into chunks that are first spread over tasks by a shuffle of the
    chunk rows alone, so even a group holding a third of all rows is
    produced by many tasks. A known `max_weight` (for example from a scan
    of the input before numbering) skips the branches that cannot occur.
    """
    w = F.col(weight).cast("bigint")
    zero = F.lit(0).cast("bigint")
    id_type = df.schema[id_col].dataType
    if max_weight is not None and max_weight <= 1:
        return df.drop(weight)
    if max_weight is not None and max_weight <= chunk:
        out = df.withColumn("_j", F.explode(F.sequence(zero, w - 1)))
        return out.withColumn(id_col, (F.col(id_col) + F.col("_j")).cast(id_type)).drop("_j", weight)
    small = df.where(w <= chunk).withColumn("_j", F.explode(F.sequence(zero, w - 1)))
    big = df.where(w > chunk).withColumn("_c", F.explode(F.sequence(zero, F.floor((w - 1) / chunk))))
    big = big.repartition(F.col(id_col), F.col("_c"))
    last = F.least((F.col("_c") + 1) * chunk, w) - 1
    big = big.withColumn("_j", F.explode(F.sequence(F.col("_c") * chunk, last))).drop("_c")
    out = small.unionByName(big)
    return out.withColumn(id_col, (F.col(id_col) + F.col("_j")).cast(id_type)).drop("_j", weight)


def resolve_key(
    df: DataFrame,
    dim: DataFrame,
    natural_keys: Sequence[str],
    id_col: str,
    *,
    dim_keys: Sequence[str] | None = None,
    dim_id: str = "id",
) -> DataFrame:
    """Add the dimension's surrogate id for each row's natural key (left join).

    Rows are never dropped: a miss leaves `id_col` null, and callers run
    unresolved_keys as an action and fail before writing anything. The
    dimension projection is broadcast when its counted size allows.
    """
    natural_keys = list(natural_keys)
    dim_keys = list(dim_keys or natural_keys)
    lookup = dim.select(
        *[F.col(dk).alias(f"_k{i}") for i, dk in enumerate(dim_keys)], F.col(dim_id).alias(id_col)
    )
    lookup = broadcast_if_small(lookup)
    cond = [df[nk] == lookup[f"_k{i}"] for i, nk in enumerate(natural_keys)]
    joined = df.join(lookup, on=cond, how="left")
    return joined.drop(*[f"_k{i}" for i in range(len(dim_keys))])


def unresolved_keys(df: DataFrame, checks: dict[str, Sequence[str]]) -> DataFrame:
    """Rows of (id_col, natural_key, rows) for every natural key that found no id."""
    parts = []
    for id_col, natural in checks.items():
        natural = list(natural)
        key_text = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in natural])
        parts.append(
            df.where(F.col(id_col).isNull())
            .groupBy(key_text.alias("natural_key"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(id_col).alias("id_col"), "natural_key", "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
