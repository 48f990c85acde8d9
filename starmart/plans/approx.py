"""Approximate aggregates over the sales fact, trading exactness for speed.

All three are single aggregation passes with map-side partial aggregates:
HyperLogLog++ sketches for distinct counts, Greenwald-Khanna summaries for
medians, and per-SKU line counts for heavy hitters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import month_label
from starmart.plans.mart import Mart


def approx_distinct_customers_by_month(mart: Mart, rsd: float = 0.01) -> DataFrame:
    """(period MM/yyyy, approx_customers): distinct customers per month, relative error about `rsd`."""
    g = mart.sales.groupBy(F.col("sale_year").alias("_y"), F.month("sale_date").alias("_m")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("_n")
    )
    return g.select(
        month_label(F.make_date("_y", "_m", F.lit(1))).alias("period"),
        F.col("_n").cast("double").alias("approx_customers"),
        "_y",
        "_m",
    ).orderBy("_y", "_m").drop("_y", "_m")


def approx_median_line_amount_by_store(mart: Mart, accuracy: int = 10_000) -> DataFrame:
    """(store_id, approx_median): a line amount whose rank is within n / accuracy of the median."""
    return (
        mart.sales.groupBy("store_id")
        .agg(F.percentile_approx(F.col("total_amount").cast("double"), 0.5, accuracy).alias("approx_median"))
        .orderBy("store_id")
    )


def approx_top_skus(mart: Mart, min_share: float = 0.01, floor_share: float = 0.0075) -> DataFrame:
    """SKUs holding at least `min_share` of all lines, with their line counts.

    Lines are counted per product id (partial counts combined map-side; the
    product dimension bounds the groups), then SKUs at or above `floor_share`
    of the line total are kept, which includes every SKU above `min_share`.
    """
    if not floor_share <= min_share:
        raise ValueError("floor_share must not exceed min_share")
    total = mart.sales.count()
    per_product = mart.sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("_lines"))
    top = per_product.where(F.col("_lines") >= F.lit(floor_share * total))
    skus = mart.d_products.select(F.col("id").alias("product_id"), "sku")
    return top.join(skus, "product_id").select("sku", F.col("_lines").cast("double").alias("approx_lines")).orderBy(
        F.desc("approx_lines"), "sku"
    )
