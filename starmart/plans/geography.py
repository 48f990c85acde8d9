"""Customer geography over the address history: where customers lived when they bought.

The address history is a series of dated events per customer with no end
date; the address in force on a day is the latest event dated on or before
that day. Both jobs resolve that point-in-time relation without pairing
every sale with every address: sales are first summed per customer and day,
then merged with the address events in one time-ordered window per customer,
which carries the latest address forward.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators import broadcast_if_small, first_by_precedence
from starmart.plans.mart import Mart


def customer_address_on_date(mart: Mart, as_of: dt.date) -> DataFrame:
    """Each customer's address in force on `as_of`: (nif, customer_id, address, city, postal_code, since).

    Customers whose first address event is later than `as_of` are absent.
    """
    events = mart.d_customer_addresses.where(F.to_date("created_at") <= F.lit(as_of))
    latest = first_by_precedence(events, ["customer_id"], ["created_at", "id"], last=True)
    customers = mart.d_customers.select(F.col("id").alias("customer_id"), "nif")
    return latest.join(customers, "customer_id").select(
        "nif", "customer_id", "address", "city", "postal_code", F.col("created_at").alias("since")
    )


def sales_with_city(mart: Mart, sales: DataFrame | None = None) -> DataFrame:
    """Per (customer_id, sale_date): total, lines and the city in force that day (null when none yet)."""
    s = sales if sales is not None else mart.sales
    daily = s.groupBy("customer_id", "sale_date").agg(
        F.sum("total_amount").alias("_total"), F.count(F.lit(1)).alias("_lines")
    )
    events = mart.d_customer_addresses.select(
        "customer_id",
        F.to_date("created_at").alias("sale_date"),
        F.lit(0).alias("_kind"),
        F.col("created_at").alias("_at"),
        F.col("id").alias("_event"),
        F.struct("city").alias("_place"),
    )
    merged = daily.select(
        "customer_id",
        "sale_date",
        F.lit(1).alias("_kind"),
        F.lit(None).cast("timestamp_ntz").alias("_at"),
        F.lit(None).cast("int").alias("_event"),
        F.lit(None).cast("struct<city:string>").alias("_place"),
        "_total",
        "_lines",
    ).unionByName(events, allowMissingColumns=True)
    # Events of a day come before that day's sales, in time order.
    upto = (
        Window.partitionBy("customer_id")
        .orderBy("sale_date", "_kind", "_at", "_event")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = merged.withColumn("_in_force", F.last("_place", ignorenulls=True).over(upto))
    return carried.where(F.col("_kind") == 1).select(
        "customer_id", "sale_date", F.col("_in_force.city").alias("city"), "_total", "_lines"
    )


def sales_by_city(mart: Mart, sales: DataFrame | None = None) -> DataFrame:
    """Sales by the customer's city on the sale day: (city, total_sales, customers), highest total first.

    Lines of customers without an address on that day fall under a null city.
    """
    per_customer = sales_with_city(mart, sales).groupBy("city", "customer_id").agg(F.sum("_total").alias("_t"))
    g = per_customer.groupBy("city").agg(F.sum("_t").alias("_t"), F.count(F.lit(1)).alias("customers"))
    return g.select("city", F.col("_t").cast("double").alias("total_sales"), "customers").orderBy(
        F.desc("total_sales"), F.asc_nulls_first("city")
    )


def basket_size_by_store(mart: Mart, sales: DataFrame | None = None) -> DataFrame:
    """Per store: documents, mean document value and mean lines per document.

    A document is one document number (an order, an order document or a
    rebuilt till document); lines are first summed per document, combined
    map-side, so only one row per document reaches the second aggregation.
    """
    s = sales if sales is not None else mart.sales
    per_doc = s.groupBy("store_id", "document_num").agg(
        F.sum("total_amount").alias("_value"), F.count(F.lit(1)).alias("_lines")
    )
    per_store = per_doc.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("_value").alias("_value"), F.sum("_lines").alias("_lines")
    )
    stores = broadcast_if_small(mart.d_stores.select(F.col("id").alias("store_id"), "name", "location"))
    return per_store.join(stores, "store_id").select(
        "name",
        "location",
        "documents",
        (F.col("_value").cast("double") / F.col("documents")).alias("avg_document_value"),
        (F.col("_lines") / F.col("documents")).alias("avg_lines_per_document"),
    ).orderBy(F.desc("documents"), "name")
