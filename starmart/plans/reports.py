"""The dashboard's sales reports over the mart.

Transactions are lines (till repeats count); total_sales is the exact decimal
sum of line amounts given as double, and averages are total / count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart import config
from starmart.functions import mask_email
from starmart.operators import broadcast_if_small
from starmart.plans.cube import SORT_KEYS, as_double, by_period, filter_date_range, period_label, time_keys, total_sales
from starmart.plans.mart import Mart


def sales_by_store(mart: Mart, sales: DataFrame | None = None) -> DataFrame:
    """Per store (name, location): total_sales and num_transactions, highest total first."""
    s = sales if sales is not None else mart.sales
    per_store = s.groupBy("store_id").agg(total_sales().alias("_total"), F.count(F.lit(1)).alias("_n"))
    stores = broadcast_if_small(mart.d_stores.select(F.col("id").alias("store_id"), "name", "location"))
    g = per_store.join(stores, "store_id").groupBy("name", "location").agg(
        F.sum("_total").alias("_t"), F.sum("_n").alias("num_transactions")
    )
    return g.select(
        "name", "location", as_double("_t").alias("total_sales"), F.col("num_transactions").cast("bigint")
    ).orderBy(F.desc("total_sales"), "name")


def sales_by_document_type(mart: Mart, sales: DataFrame | None = None) -> DataFrame:
    """Per document type name: total_sales and num_transactions, highest total first."""
    s = sales if sales is not None else mart.sales
    per_type = s.groupBy("document_type_id").agg(total_sales().alias("_total"), F.count(F.lit(1)).alias("_n"))
    types = broadcast_if_small(mart.d_document_types.select(F.col("id").alias("document_type_id"), "name"))
    g = per_type.join(types, "document_type_id").groupBy("name").agg(
        F.sum("_total").alias("_t"), F.sum("_n").alias("num_transactions")
    )
    return g.select("name", as_double("_t").alias("total_sales"), F.col("num_transactions").cast("bigint")).orderBy(
        F.desc("total_sales"), "name"
    )


def top_products(mart: Mart, n: int = config.TOP_N, sales: DataFrame | None = None) -> DataFrame:
    """The n products (name, sku, material) with the highest sales, with quantity and mean line price."""
    s = sales if sales is not None else mart.sales
    per_product = s.groupBy("product_id").agg(
        total_sales().alias("_total"),
        F.sum("quantity").alias("_qty"),
        F.sum("unit_price").alias("_price_sum"),
        F.count(F.lit(1)).alias("_n"),
    )
    products = mart.d_products.select(F.col("id").alias("product_id"), "name", "sku", "material")
    g = per_product.join(products, "product_id").groupBy("name", "sku", "material").agg(
        F.sum("_total").alias("_t"),
        F.sum("_qty").alias("total_quantity"),
        F.sum("_price_sum").alias("_ps"),
        F.sum("_n").alias("_n"),
    )
    out = g.select(
        "name",
        "sku",
        "material",
        as_double("_t").alias("total_sales"),
        F.col("total_quantity").cast("bigint"),
        (as_double("_ps") / F.col("_n")).alias("avg_price"),
    )
    return out.orderBy(F.desc("total_sales"), "name", "sku", F.asc_nulls_first("material")).limit(n)


def top_customers(mart: Mart, n: int = config.TOP_N, sales: DataFrame | None = None) -> DataFrame:
    """The n customers (name, email) with the highest sales; e-mails masked after ranking."""
    s = sales if sales is not None else mart.sales
    per_customer = s.groupBy("customer_id").agg(total_sales().alias("_total"), F.count(F.lit(1)).alias("_n"))
    customers = mart.d_customers.select(F.col("id").alias("customer_id"), "name", "email")
    g = per_customer.join(customers, "customer_id").groupBy("name", "email").agg(
        F.sum("_total").alias("_t"), F.sum("_n").alias("num_transactions")
    )
    ranked = g.orderBy(F.desc("_t"), "name", "email").limit(n)
    out = ranked.select(
        "name",
        mask_email("email").alias("email"),
        as_double("_t").alias("total_sales"),
        F.col("num_transactions").cast("bigint"),
        (as_double("_t") / F.col("num_transactions")).alias("avg_transaction_value"),
        "_t",
        F.col("email").alias("_email"),
    )
    return out.orderBy(F.desc("_t"), "name", "_email").drop("_t", "_email")


def sales_by_period(mart: Mart, grain: str, sales: DataFrame | None = None) -> DataFrame:
    """Time series by day, month or year: period label, total_sales, num_transactions, avg_transaction_value."""
    if grain not in ("day", "month", "year"):
        raise ValueError("grain must be day, month or year")
    s = sales if sales is not None else mart.sales
    return by_period(s, grain, measures=("total_sales", "num_transactions", "avg_transaction_value"))


def period_summary(mart: Mart, grain: str = "month", sales: DataFrame | None = None) -> DataFrame:
    """One row: grand_total, mean per period with sales, best_total and best_period (earliest on a tie)."""
    s = sales if sales is not None else mart.sales
    if grain not in ("day", "month", "year"):
        raise ValueError("grain must be day, month or year")
    per = s.groupBy(*time_keys(grain)).agg(total_sales().alias("_total"))
    rank = F.struct(-F.col("_total"), *[F.col(c) for c in SORT_KEYS[grain]])
    g = per.agg(
        F.sum("_total").alias("_grand"),
        F.count(F.lit(1)).alias("_periods"),
        F.max("_total").alias("_best"),
        F.min_by(period_label(grain), rank).alias("best_period"),
    )
    return g.select(
        as_double(F.coalesce(F.col("_grand"), F.lit(0))).alias("grand_total"),
        F.when(F.col("_periods") > 0, as_double("_grand") / F.col("_periods")).alias("mean_per_period"),
        as_double("_best").alias("best_total"),
        "best_period",
    )


def share_of_total(report: DataFrame, label: str, measure: str = "total_sales") -> DataFrame:
    """Each row's share of the summed measure: (label, measure, share)."""
    everything = Window.partitionBy()
    return report.select(label, measure, (F.col(measure) / F.sum(measure).over(everything)).alias("share"))


def date_id_bounds(d_dates: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Smallest and largest date id with start <= date <= end; both null when none."""
    inside = d_dates.where(F.col("date").between(F.lit(start), F.lit(end)))
    return inside.agg(F.min("id").cast("int").alias("min_date_id"), F.max("id").cast("int").alias("max_date_id"))


def trailing_window(as_of: dt.date, days: int = 365) -> tuple[dt.date, dt.date]:
    """The dashboard's default range: `days` days before `as_of` through `as_of`."""
    return as_of - dt.timedelta(days=days), as_of


def sales_by_store_in_range(
    mart: Mart, start: dt.date | None, end: dt.date | None, on_empty: str = "none"
) -> DataFrame:
    """sales_by_store over lines with start <= sale_date <= end."""
    return sales_by_store(mart, filter_date_range(mart, start, end, on_empty))
