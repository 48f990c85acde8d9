"""The sales cube: dimensions, member filters and the OLAP operations.

Every operation aggregates the line-level fact. To keep shuffles small,
the fact is first aggregated by the surrogate keys it holds (combined
map-side), and only those partial totals are joined to the dimension tables
for their labels and aggregated again. Time needs no join: the fact carries
sale_date and its partition column sale_year.

total_sales is always the exact decimal sum of total_amount, given as double.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart import config
from starmart.functions import day_label, month_label, or_default, quarter_label
from starmart.operators import broadcast_if_small
from starmart.plans.mart import Mart


@dataclass(frozen=True)
class Dimension:
    """A named dimension: its mart table, the fact's foreign key and the label column."""

    name: str
    table: str
    fk: str
    label: str = "name"


MEMBER_DIMENSIONS = {
    "store": Dimension("store", "d_stores", "store_id"),
    "product": Dimension("product", "d_products", "product_id"),
    "customer": Dimension("customer", "d_customers", "customer_id"),
    "document_type": Dimension("document_type", "d_document_types", "document_type_id"),
}
TIME_DIMENSIONS = ("year", "month")
# Members of one name whose ids a filter lists.
LISTED_MEMBERS = 500
PIVOT_DIMENSIONS = ("store", "product", "document_type", "month", "year")


def total_sales(c: str = "total_amount") -> Column:
    """Exact decimal sum of the line amounts."""
    return F.sum(c)


def as_double(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def filter_date_range(
    mart: Mart,
    start: dt.date | None = None,
    end: dt.date | None = None,
    on_empty: str = "none",
) -> DataFrame:
    """Fact lines with start <= sale_date <= end; a None bound leaves that side open.

    With on_empty='none' a range without a known day (or with start after end)
    gives no lines. With on_empty='all' such a range applies no filter at all.
    A year predicate on the partition column lets Spark skip whole years.
    """
    sales = mart.sales
    if on_empty not in ("none", "all"):
        raise ValueError("on_empty must be 'none' or 'all'")
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("sale_date") >= F.lit(start)) & (F.col("sale_year") >= start.year)
    if end is not None:
        cond = cond & (F.col("sale_date") <= F.lit(end)) & (F.col("sale_year") <= end.year)
    if on_empty == "all":
        day_cond = F.lit(True)
        if start is not None:
            day_cond = day_cond & (F.col("date") >= F.lit(start))
        if end is not None:
            day_cond = day_cond & (F.col("date") <= F.lit(end))
        if mart.d_dates.where(day_cond).limit(1).count() == 0:
            return sales
    return sales.where(cond)


def filter_members(mart: Mart, members: Sequence[tuple[str, object]], sales: DataFrame | None = None) -> DataFrame:
    """Fact lines matching every (dimension, value) pair; values compare exactly.

    Names are matched case-sensitively against the dimension's label, so all
    namesake members match. A dimension may appear once only. Up to
    LISTED_MEMBERS ids are looked up first and become part of the scan's filter,
    so that files and row groups without them are skipped; more are joined.
    """
    names = [d for d, _ in members]
    if len(set(names)) != len(names):
        raise ValueError(f"a dimension appears twice: {names}")
    out = sales if sales is not None else mart.sales
    tables = mart.tables()
    for dim, value in members:
        if dim == "year":
            out = out.where(F.col("sale_year") == F.lit(int(value)))
        elif dim in MEMBER_DIMENSIONS:
            d = MEMBER_DIMENSIONS[dim]
            ids = tables[d.table].where(F.col(d.label) == F.lit(value)).select(F.col("id").alias(d.fk))
            few = [r[0] for r in ids.limit(LISTED_MEMBERS + 1).collect()]
            if len(few) <= LISTED_MEMBERS:
                out = out.where(F.col(d.fk).isin(few))
            else:
                out = out.join(broadcast_if_small(ids), d.fk, "left_semi")  # the fact stays where it is
        else:
            raise ValueError(f"unknown dimension {dim!r}")
    return out


def time_keys(level: str) -> list[Column]:
    d = F.col("sale_date")
    if level == "day":
        return [d.alias("_k_date")]
    if level == "month":
        return [F.col("sale_year").alias("_k_year"), F.month(d).alias("_k_month")]
    if level == "quarter":
        return [F.col("sale_year").alias("_k_year"), F.quarter(d).alias("_k_quarter")]
    if level == "year":
        return [F.col("sale_year").alias("_k_year")]
    raise ValueError(f"unknown time level {level!r}")


def period_label(level: str, text_year: bool = True) -> Column:
    if level == "day":
        return day_label("_k_date")
    if level == "month":
        return month_label(F.make_date("_k_year", "_k_month", F.lit(1)))
    if level == "quarter":
        return quarter_label(F.make_date("_k_year", (F.col("_k_quarter") * 3).cast("int"), F.lit(1)))
    return F.col("_k_year").cast("string") if text_year else F.col("_k_year")


# Chronological sort keys of each time level, as named by time_keys.
SORT_KEYS = {
    "day": ["_k_date"],
    "month": ["_k_year", "_k_month"],
    "quarter": ["_k_year", "_k_quarter"],
    "year": ["_k_year"],
}


def _sort_keys(level: str) -> list[str]:
    return SORT_KEYS[level]


def by_period(
    sales: DataFrame,
    level: str,
    *,
    limit: int | None = None,
    measures: Sequence[str] = ("total_sales",),
    label: str = "period",
) -> DataFrame:
    """Totals per period with lines, in calendar order, optionally the earliest `limit` periods.

    Measures: total_sales, num_transactions and avg_transaction_value.
    """
    aggs = [total_sales().alias("_total"), F.count(F.lit(1)).alias("num_transactions")]
    g = sales.groupBy(*time_keys(level)).agg(*aggs)
    keys = _sort_keys(level)
    g = g.orderBy(*keys)
    if limit is not None:
        g = g.limit(limit)
    cols = {
        "total_sales": as_double("_total").alias("total_sales"),
        "num_transactions": F.col("num_transactions"),
        "avg_transaction_value": (as_double("_total") / F.col("num_transactions")).alias("avg_transaction_value"),
    }
    out = g.select(period_label(level).alias(label), *[cols[m] for m in measures], *keys, "_total")
    return out.orderBy(*keys).drop(*keys, "_total")


def slice_cube(mart: Mart, dim: str, value, limit: int | None = config.PERIOD_LIMIT) -> DataFrame:
    """Monthly total_sales of one member of one dimension; no date filter."""
    return by_period(filter_members(mart, [(dim, value)]), "month", limit=limit)


def dice_cube(mart: Mart, members: Sequence[tuple[str, object]]) -> DataFrame:
    """Monthly total_sales for one member each of two different dimensions; no limit."""
    if len(members) != 2:
        raise ValueError("dice takes exactly two (dimension, value) pairs")
    return by_period(filter_members(mart, members), "month")


def drill_down(mart: Mart, level: str, sales: DataFrame | None = None) -> DataFrame:
    """total_sales by year (integer year), quarter, month or day (the earliest 100 days)."""
    s = sales if sales is not None else mart.sales
    if level == "year":
        g = s.groupBy(F.col("sale_year").alias("year")).agg(total_sales().alias("_total"))
        return g.select(F.col("year").cast("int"), as_double("_total").alias("total_sales")).orderBy("year")
    limit = config.PERIOD_LIMIT if level == "day" else None
    return by_period(s, level, limit=limit)


def rollup_time(mart: Mart, level: str, sales: DataFrame | None = None) -> DataFrame:
    """total_sales by day (earliest 100), month or year, plus period_total over the rows returned."""
    s = sales if sales is not None else mart.sales
    limit = config.PERIOD_LIMIT if level == "day" else None
    aggs = [total_sales().alias("_total")]
    keys = _sort_keys(level)
    g = s.groupBy(*time_keys(level)).agg(*aggs).orderBy(*keys)
    if limit is not None:
        g = g.limit(limit)
    everything = Window.partitionBy()
    out = g.select(
        period_label(level).alias("period"),
        as_double("_total").alias("total_sales"),
        as_double(F.sum("_total").over(everything)).alias("period_total"),
        *keys,
    )
    return out.orderBy(*keys).drop(*keys)


def _labelled(mart: Mart, dims: Sequence[str], sales: DataFrame | None = None, **extra: Column) -> DataFrame:
    """Fact totals per label of each dimension in `dims` (columns named after the dimensions).

    The fact is aggregated by surrogate keys first; the small result is then
    joined to the dimension tables and aggregated again by label.
    """
    s = sales if sales is not None else mart.sales
    keys: list[Column] = []
    for d in dims:
        if d in MEMBER_DIMENSIONS:
            keys.append(F.col(MEMBER_DIMENSIONS[d].fk))
        elif d == "month":
            keys.append(F.month("sale_date").alias("_k_month"))
        elif d != "year":
            raise ValueError(f"unknown dimension {d!r}")
    if {"year", "month"} & set(dims):
        keys.append(F.col("sale_year").alias("_k_year"))
    pre = s.groupBy(*keys).agg(total_sales().alias("_total"), **{k: v for k, v in extra.items()})
    tables = mart.tables()
    labels: list[Column] = []
    for d in dims:
        if d in MEMBER_DIMENSIONS:
            dim = MEMBER_DIMENSIONS[d]
            lookup = tables[dim.table].select(F.col("id").alias(dim.fk), F.col(dim.label).alias(d))
            if dim.table in ("d_stores", "d_document_types"):
                lookup = broadcast_if_small(lookup)
            pre = pre.join(lookup, dim.fk)
            labels.append(F.col(d))
        elif d == "year":
            labels.append(F.col("_k_year").cast("string").alias(d))
        else:
            labels.append(month_label(F.make_date("_k_year", "_k_month", F.lit(1))).alias(d))
    return pre.select(*labels, "_total", *extra.keys())


def pivot_long(mart: Mart, rows: str, cols: str, sales: DataFrame | None = None) -> DataFrame:
    """(row_dim, col_dim, total_sales) for two different dimensions, ordered as text."""
    if rows == cols:
        raise ValueError("pivot needs two different dimensions")
    for d in (rows, cols):
        if d not in PIVOT_DIMENSIONS:
            raise ValueError(f"cannot pivot on {d!r}")
    lab = _labelled(mart, [rows, cols], sales)
    g = lab.groupBy(F.col(rows).alias("row_dim"), F.col(cols).alias("col_dim")).agg(F.sum("_total").alias("_t"))
    return g.select("row_dim", "col_dim", as_double("_t").alias("total_sales")).orderBy("row_dim", "col_dim")


MAX_PIVOT_VALUES = 10_000


def pivot_wide(long: DataFrame, values: Sequence[str] | None = None) -> DataFrame:
    """Spread a long pivot into a matrix: one row per row_dim, one column per col_dim, 0 when empty.

    Without `values`, the column labels are discovered (bounded by MAX_PIVOT_VALUES);
    prefer the long form beyond that.
    """
    if values is None:
        found = long.select("col_dim").distinct().orderBy("col_dim").limit(MAX_PIVOT_VALUES + 1).collect()
        if len(found) > MAX_PIVOT_VALUES:
            raise ValueError("too many pivot columns; use the long form")
        values = [r[0] for r in found]
    wide = long.groupBy("row_dim").pivot("col_dim", list(values)).agg(F.sum("total_sales"))
    return wide.na.fill(0.0, subset=[str(v) for v in values]).orderBy("row_dim")


def rollup_material(mart: Mart, sales: DataFrame | None = None) -> DataFrame:
    """Per material category ('Não Especificado' for null): total_sales and distinct products sold."""
    s = sales if sales is not None else mart.sales
    per_product = s.groupBy("product_id").agg(total_sales().alias("_total"))
    products = mart.d_products.select(
        F.col("id").alias("product_id"), or_default("material", config.UNSPECIFIED_MATERIAL).alias("category")
    )
    g = per_product.join(products, "product_id").groupBy("category").agg(
        F.sum("_total").alias("_t"), F.count(F.lit(1)).alias("num_products")
    )
    return g.select("category", as_double("_t").alias("total_sales"), "num_products").orderBy(
        F.desc("total_sales"), "category"
    )


def rollup_location(mart: Mart, sales: DataFrame | None = None) -> DataFrame:
    """Per store location: total_sales and the number of stores with lines."""
    s = sales if sales is not None else mart.sales
    per_store = s.groupBy("store_id").agg(total_sales().alias("_total"))
    stores = broadcast_if_small(mart.d_stores.select(F.col("id").alias("store_id"), "location"))
    g = per_store.join(stores, "store_id").groupBy("location").agg(
        F.sum("_total").alias("_t"), F.count(F.lit(1)).alias("num_stores")
    )
    return g.select("location", as_double("_t").alias("total_sales"), "num_stores").orderBy(
        F.desc("total_sales"), "location"
    )


def dimension_members(mart: Mart, limit: int = config.MEMBER_LIMIT) -> DataFrame:
    """Members offered for slicing: all stores, types and years; the first `limit` product and customer names.

    Order is binary (code point) order of the text. A missing name is no member.
    """

    def names(df: DataFrame, dim: str, col: Column, cap: int | None) -> DataFrame:
        m = df.select(col.alias("member")).where("member is not null").distinct().orderBy("member")
        if cap is not None:
            m = m.limit(cap)
        return m.select(F.lit(dim).alias("dimension"), "member")

    parts = [
        names(mart.d_stores, "store", F.col("name"), None),
        names(mart.d_document_types, "document_type", F.col("name"), None),
        names(mart.d_dates, "year", F.col("year").cast("string"), None),
        names(mart.d_products, "product", F.col("name"), limit),
        names(mart.d_customers, "customer", F.col("name"), limit),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_join(mart: Mart, dims: Sequence[str], sales: DataFrame | None = None) -> DataFrame:
    """Fact lines with a label column for each named dimension, each dimension joined once.

    Member dimensions (store, product, customer, document_type) add their name
    under the dimension's own name; year and month add text labels computed from
    the fact's own date, with no join. Only the dimensions asked for are joined:
    the planner does not drop an unused inner join by itself. Stores and
    document types are broadcast after a size check; customers and products are
    left to the planner.
    """
    if len(set(dims)) != len(dims):
        raise ValueError(f"a dimension appears twice: {list(dims)}")
    out = sales if sales is not None else mart.sales
    tables = mart.tables()
    for d in dims:
        if d in MEMBER_DIMENSIONS:
            dim = MEMBER_DIMENSIONS[d]
            lookup = tables[dim.table].select(F.col("id").alias(dim.fk), F.col(dim.label).alias(d))
            if dim.table in ("d_stores", "d_document_types"):
                lookup = broadcast_if_small(lookup)
            out = out.join(lookup, dim.fk)
        elif d == "year":
            out = out.withColumn("year", F.col("sale_year").cast("string"))
        elif d == "month":
            out = out.withColumn("month", month_label("sale_date"))
        else:
            raise ValueError(f"unknown dimension {d!r}")
    return out
