"""Dimension builders: dates, stores, document types, customers, addresses, products.

Each dimension keeps one member per natural key. The whole record of the
highest-precedence source wins (relational, then documents, then till), and
surrogate ids are consecutive in a documented order, so a rerun over the
same inputs gives the same ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import config
from starmart.functions import parse_iso_date, parse_sale_date, tag_email
from starmart.operators import (
    assign_consecutive_ids,
    first_by_precedence,
    resolve_key,
    union_distinct,
)
from starmart.plans.conform import _fail_if_null, conform_customers, conform_products, explode_order_items
from starmart.session import staged
from starmart.sources import Sources

PRECEDENCE = ("store_id", "_ord_num", "_ord_txt")


def sale_days(src: Sources, *, strict: bool = True) -> DataFrame:
    """Distinct days on which any store recorded an order (orders without lines included).

    With `strict`, a missing or unparsable date stops the job.
    """
    order_days = src.shop_orders.select(F.to_date("created_at").alias("date"))
    doc_days = src.order_docs.select(parse_iso_date("date").alias("date"))
    till_days = src.receipt_export.select(parse_sale_date("sale_date").alias("date"))
    if strict:
        order_days = order_days.select(_fail_if_null(F.col("date"), "order without created_at").alias("date"))
        doc_days = src.order_docs.select(
            _fail_if_null(parse_iso_date("date"), "order document with a bad date").alias("date")
        )
        till_days = src.receipt_export.select(
            _fail_if_null(parse_sale_date("sale_date"), "till line with a bad sale_date").alias("date")
        )
    return union_distinct(order_days, doc_days, till_days)


def number_days(days: DataFrame) -> DataFrame:
    """Number distinct days 1, 2, 3 ... in calendar order and add their parts."""
    numbered = assign_consecutive_ids(days, ["date"], "id", id_type="int")
    return numbered.select(
        "id",
        "date",
        F.year("date").cast("smallint").alias("year"),
        F.month("date").cast("smallint").alias("month"),
        F.dayofmonth("date").cast("smallint").alias("day"),
    )


def dim_date(src: Sources) -> DataFrame:
    """One row per observed day, ids 1, 2, 3 ... in calendar order, with its parts."""
    return number_days(sale_days(src))


def dim_store(spark: SparkSession, stores=config.STORES) -> DataFrame:
    """The stores of the chain from configuration."""
    return spark.createDataFrame(list(stores), "id smallint, name string, location string")


def dim_document_type(spark: SparkSession, types=config.DOCUMENT_TYPES) -> DataFrame:
    """The document types from configuration."""
    return spark.createDataFrame(list(types), "id smallint, name string")


def customer_winners(src: Sources) -> DataFrame:
    """The winning candidate record per NIF, with store and source order.

    A missing or unparsable NIF stops the job.
    """
    cand = conform_customers(src, with_order=True)
    cand = cand.withColumn("nif", _fail_if_null(F.col("nif"), "customer record without a valid nif"))
    return first_by_precedence(cand, ["nif"], list(PRECEDENCE))


def email_rewrites(winners: DataFrame) -> DataFrame:
    """Winners whose e-mail an earlier winner already holds: (nif, original_email, email).

    The first holder by (store, source order) keeps an address; every later
    holder gets local+nif@host. Matching is exact and case-sensitive, null
    e-mails never collide and rewritten addresses are not checked again.
    The first holder is found with a map-side-combined aggregation. It is
    written before the join, so that Spark can split the holders of a hot
    address (its skew join needs a shuffle right below both sides).
    """
    order = F.struct(*[F.col(c) for c in PRECEDENCE])
    holders = winners.where(F.col("email").isNotNull())
    first = staged(holders.groupBy("email").agg(F.min(order).alias("_first")), "first-holders")
    later = holders.join(first, "email").where(order != F.col("_first"))
    return later.select("nif", F.col("email").alias("original_email"), tag_email("email", "nif").alias("email"))


def customer_members(
    src: Sources, load_ts: dt.datetime = config.DEFAULT_LOAD_TS, *, winners: DataFrame | None = None
) -> DataFrame:
    """The customers of the mart before numbering: winning record, unique e-mail, winning store_id."""
    w = winners if winners is not None else customer_winners(src)
    rewrites = email_rewrites(w).select("nif", F.col("email").alias("_new_email"))
    return w.join(rewrites, "nif", "left").select(
        "nif",
        "name",
        F.coalesce("_new_email", "email").alias("email"),
        "phone",
        F.when(F.col("store_id") == config.RELATIONAL_STORE, F.col("registered_at"))
        .otherwise(F.lit(load_ts).cast("timestamp_ntz"))
        .alias("registered_at"),
        "store_id",
    )


def number_customers(members: DataFrame) -> DataFrame:
    """Customer ids 1, 2, 3 ... by (winning store, nif)."""
    numbered = assign_consecutive_ids(
        members,
        ["store_id", "nif"],
        "id",
        id_type="int",
    )
    return numbered.select("id", "nif", "name", "email", "phone", "registered_at", "store_id")


def dim_customer(src: Sources, load_ts: dt.datetime = config.DEFAULT_LOAD_TS, *, winners: DataFrame | None = None):
    """One customer per NIF: the whole first record, unique e-mails, ids by (store, nif).

    Returns (id, nif, name, email, phone, registered_at, store_id); callers that
    publish the mart drop store_id, which load_counts uses.
    """
    return number_customers(customer_members(src, load_ts, winners=winners))


def first_seen_addresses(docs: DataFrame) -> DataFrame:
    """Each distinct embedded (nif, address, city, postal_code) with its earliest order date."""
    return docs.groupBy(
        F.col("customer.nif").alias("nif"),
        F.col("customer.address").alias("address"),
        F.col("customer.city").alias("city"),
        F.col("customer.postal_code").alias("postal_code"),
    ).agg(F.min(parse_iso_date("date")).alias("first_seen"))


def new_addresses(seen: DataFrame, history: DataFrame) -> DataFrame:
    """Document addresses the relational history of the same customer lacks (null equals null)."""
    h = history.select(
        F.col("customerNif").alias("_nif"),
        F.col("address").alias("_address"),
        F.col("city").alias("_city"),
        F.col("postal_code").alias("_postal_code"),
    )
    cond = [
        seen["nif"].eqNullSafe(h["_nif"]),
        seen["address"].eqNullSafe(h["_address"]),
        seen["city"].eqNullSafe(h["_city"]),
        seen["postal_code"].eqNullSafe(h["_postal_code"]),
    ]
    return seen.join(h, cond, "left_anti")


def dim_customer_address(src: Sources, customers: DataFrame) -> DataFrame:
    """Relational address history plus addresses first seen in documents, numbered per customer in time."""
    rel = src.shop_addresses.select(
        F.col("customerNif").alias("nif"),
        "address",
        "city",
        "postal_code",
        "created_at",
        F.lit(1).alias("_src"),
        F.col("id").alias("_rid"),
    )
    fresh = new_addresses(first_seen_addresses(src.order_docs), src.shop_addresses).select(
        "nif",
        "address",
        "city",
        "postal_code",
        F.col("first_seen").cast("timestamp_ntz").alias("created_at"),
        F.lit(2).alias("_src"),
        F.lit(None).cast("bigint").alias("_rid"),
    )
    rows = resolve_key(rel.unionByName(fresh), customers, ["nif"], "customer_id", dim_keys=["nif"])
    rows = rows.withColumn(
        "customer_id", _fail_if_null(F.col("customer_id"), "address of a customer missing from the mart")
    )
    numbered = assign_consecutive_ids(
        rows,
        ["customer_id", "created_at", "_src", "_rid", "address", "city", "postal_code"],
        "id",
        id_type="int",
    )
    return numbered.select("id", "address", "city", "postal_code", "created_at", "customer_id")


def document_products(docs: DataFrame) -> DataFrame:
    """Each embedded SKU with the product fields of its first occurrence by (_id, position)."""
    items = explode_order_items(docs)
    first = first_by_precedence(
        items.select("sku", "name", "price", "material", "doc_id", "pos"), ["sku"], ["doc_id", "pos"]
    )
    return first.select("sku", "name", "price", "material")


def product_winners(src: Sources) -> DataFrame:
    """The winning candidate record per SKU, with its store."""
    cand = conform_products(src, with_order=True)
    return first_by_precedence(cand, ["sku"], ["store_id", "_ord_num", "_ord_txt", "_ord_pos"])


def number_products(winners: DataFrame, start: int = 1) -> DataFrame:
    """Product ids start, start + 1, ... by (winning store, sku)."""
    numbered = assign_consecutive_ids(
        winners,
        ["store_id", "sku"],
        "id",
        start=start,
        id_type="int",
    )
    return numbered.select("id", "sku", "name", "description", "price", "material", "store_id")


def dim_product(src: Sources, *, winners: DataFrame | None = None) -> DataFrame:
    """One product per SKU: the whole first record, ids by (store, sku).

    Returns (id, sku, name, description, price, material, store_id).
    """
    return number_products(winners if winners is not None else product_winners(src))


def relational_product_dimension(src: Sources) -> DataFrame:
    """A product dimension of the relational store alone: ids 1..n by SKU."""
    cand = conform_products(src, with_order=True).where(F.col("store_id") == config.RELATIONAL_STORE)
    w = first_by_precedence(cand, ["sku"], ["store_id", "_ord_num", "_ord_txt", "_ord_pos"])
    return dim_product(src, winners=w)


def append_products(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Append the incoming candidates' SKUs that `existing` lacks; existing rows and ids stay.

    `incoming` is in the candidate shape of conform_products(with_order=True).
    New ids continue after the largest existing id in (store, sku) order.
    """
    from starmart.operators import append_new

    cols = ["id", "sku", "name", "description", "price", "material"]
    return append_new(
        existing.select(*cols),
        incoming,
        ["sku"],
        ["store_id", "_ord_num", "_ord_txt", "_ord_pos"],
        id_order=["store_id", "sku"],
    )
