"""All totals behind the dashboard's pivots, dices and roll-ups, computed in one pass and then only looked up.

The table has as many rows as there are combinations of members with sales,
however many lines there are. Written with its rows sorted by `grouping`, a
look-up reads few of its row groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import month_label
from starmart.operators import broadcast_if_small
from starmart.plans.mart import Mart

MEMBERS = ("store", "document_type", "product")
TIMES = ("year", "month")


def sales_cube(mart: Mart, sales: DataFrame | None = None) -> DataFrame:
    """Totals by every choice of store, document type and product, over all time, by year and by month.

    (grouping, store, document_type, product, period, total_sales, lines):
    `grouping` names what a row is grouped by, such as 'store,month', and is
    empty for the grand total; the other columns are null where they are not
    part of it. Products of one name are one member. Years are 'yyyy', months
    'MM/yyyy'. Every grouping sums to the grand total.

    The lines are first summed by their own keys, combined map-side; only those
    sums are joined to the names and expanded into the 24 groupings.
    """
    s = sales if sales is not None else mart.sales
    keys = ["store_id", "document_type_id", "product_id", "year", "month"]
    lines = s.withColumn("year", F.col("sale_year")).withColumn("month", F.trunc("sale_date", "month"))
    cells = lines.groupBy(*keys).agg(F.sum("total_amount").alias("_total"), F.count(F.lit(1)).alias("_lines"))
    stores, types, products = (
        table.select(F.col("id").alias(f"{name}_id"), F.col("name").alias(name))
        for name, table in zip(MEMBERS, (mart.d_stores, mart.d_document_types, mart.d_products), strict=True)
    )
    named = cells.join(broadcast_if_small(stores), "store_id").join(broadcast_if_small(types), "document_type_id")
    named = named.join(products, "product_id")

    choices = [list(c) for n in range(len(MEMBERS) + 1) for c in combinations(MEMBERS, n)]
    groupings = [[*members, *time] for members in choices for time in ([], ["year"], ["month"])]
    used = [F.when(F.grouping(c) == 0, F.lit(c)).alias(f"_by_{c}") for c in (*MEMBERS, *TIMES)]
    totals = named.groupingSets(groupings, *MEMBERS, *TIMES).agg(
        F.sum("_total").alias("_total"), F.sum("_lines").alias("lines"), *used
    )
    return totals.select(
        F.concat_ws(",", *[f"_by_{c}" for c in (*MEMBERS, *TIMES)]).alias("grouping"),
        *MEMBERS,
        F.coalesce(month_label("month"), F.col("year").cast("string")).alias("period"),
        F.col("_total").cast("double").alias("total_sales"),
        "lines",
    )


def look_up(cube: DataFrame, by: Sequence[str], members: Sequence[tuple[str, object]] = ()) -> DataFrame:
    """Sales by the dimensions `by`, for the given (dimension, value) members, from the rows of sales_cube.

    Dimensions are store, document_type, product, year and month. Returns a
    column for each of `by`, total_sales and lines; combinations without sales
    have no row. A pivot is a look-up by two dimensions, a dice one by month with two members.
    """
    wanted = {*by, *(dimension for dimension, _ in members)}
    unknown = wanted - {*MEMBERS, *TIMES}
    if unknown:
        raise ValueError(f"unknown dimensions {sorted(unknown)}")
    time = "month" if "month" in wanted else "year"  # a month tells its year
    grouping = [d for d in (*MEMBERS, *TIMES) if d in wanted and (d in MEMBERS or d == time)]
    labels = {d: F.col(d) for d in MEMBERS} | {"year": F.right("period", F.lit(4)), "month": F.col("period")}
    found = cube.where(F.col("grouping") == ",".join(grouping))
    for dimension, value in members:
        found = found.where(labels[dimension] == F.lit(str(value)))
    return found.select(*[labels[d].alias(d) for d in by], "total_sales", "lines")
