"""How many customers come back, by the month of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import month_label
from starmart.plans.mart import Mart


def customer_retention(mart: Mart, sales: DataFrame | None = None) -> DataFrame:
    """Customers and sales of each cohort in each month: (cohort, months_since, customers, retention, total_sales).

    A customer's cohort is the month of its earliest sale in any store.
    `retention` is the share of the cohort that bought `months_since` months
    later, 1 at month 0; months in which none of them bought have no row.

    Lines are first summed by customer and month, combined map-side. So a
    customer's window holds one row per month, even that of the shared
    walk-in number.
    """
    s = sales if sales is not None else mart.sales
    active = s.groupBy("customer_id", F.trunc("sale_date", "month").alias("_month")).agg(F.sum("total_amount").alias("_total"))
    first = F.min("_month").over(Window.partitionBy("customer_id"))
    since = F.months_between("_month", "_first").cast("int")
    found = (
        active.withColumn("_first", first)
        .groupBy("_first", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("_total").alias("_total"))
    )
    whole = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("_first"))
    return found.select(
        month_label("_first").alias("cohort"),
        "months_since",
        "customers",
        (F.col("customers") / whole).alias("retention"),
        F.col("_total").cast("double").alias("total_sales"),
    )
