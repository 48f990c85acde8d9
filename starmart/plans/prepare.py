"""Source preparation: table-in, table-out steps that shape store inputs.

Random choices are seeded hashes of a row key, so results do not depend on
partitioning, row order or reruns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import config
from starmart.functions import full_name, parse_decimal, round_money
from starmart.operators import (
    assign_consecutive_ids,
    broadcast_if_small,
    first_by_precedence,
    union_distinct,
)
from starmart.session import staged


def rescale_text_price(text: Column | str, divisor: int = 10) -> Column:
    """Leading decimal number of a price text divided by `divisor`, half-up to cents, as text."""
    exact = parse_decimal(text, 10, "decimal(38,10)")
    return F.round(exact / F.lit(divisor), 2).try_cast("decimal(18,2)").cast("string")


def rescale_prices(receipt: DataFrame, divisor: int = 10) -> DataFrame:
    """(sale_id, product_unit_price) with the price divided by `divisor` and written as '0.30'."""
    return receipt.select("sale_id", rescale_text_price("product_unit_price", divisor).alias("product_unit_price"))


def key_pools(shop_products: DataFrame, shop_customers: DataFrame, order_docs: DataFrame) -> DataFrame:
    """Distinct (kind, value) keys known to the relational and document stores: 'sku' and 'nif'."""
    doc_skus = order_docs.select(F.explode("items.product.sku").alias("value"))
    skus = union_distinct(shop_products.select(F.col("sku").alias("value")), doc_skus.where(F.col("value").isNotNull()))
    nifs = union_distinct(
        shop_customers.select(F.col("nif").cast("string").alias("value")),
        order_docs.select(F.col("customer.nif").cast("string").alias("value")).where(F.col("value").isNotNull()),
    )
    return skus.select(F.lit("sku").alias("kind"), "value").unionByName(
        nifs.select(F.lit("nif").alias("kind"), "value")
    )


def seeded_index(seed: int, key: Column | str, size: int) -> Column:
    """A uniform index in [0, size) from a seeded 64-bit hash of the key."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(F.lit(seed), k), F.lit(size))


def assign_keys_from_pool(
    df: DataFrame, pool: DataFrame, key: str, out_col: str, seed: int, value_col: str = "value"
) -> DataFrame:
    """Give each row a pool member chosen uniformly, with replacement, by a seeded hash of `key`.

    The pool is numbered 0..n-1 in value order and joined on the hashed index;
    it is broadcast only when its counted size allows.
    """
    members = pool.select(F.col(value_col).alias("_member"))
    # Written once: it is counted, sized and joined.
    numbered = staged(assign_consecutive_ids(members, ["_member"], "_idx", start=0), "key-pool")
    size = numbered.count()
    if size == 0:
        raise ValueError("empty key pool")
    picked = df.withColumn("_idx", seeded_index(seed, key, size))
    return picked.join(broadcast_if_small(numbered), "_idx", "left").withColumnRenamed("_member", out_col).drop(
        "_idx"
    )


def enrich_sales_csv(seed_csv: DataFrame, pools: DataFrame, sku_seed: int = 11, nif_seed: int = 13) -> DataFrame:
    """Seven-column till rows to nine: rescaled price plus a known SKU and NIF chosen per sale_id."""
    rescaled = seed_csv.withColumn("product_unit_price", rescale_text_price("product_unit_price"))
    with_sku = assign_keys_from_pool(
        rescaled, pools.where(F.col("kind") == "sku"), "sale_id", "product_sku", sku_seed
    )
    with_nif = assign_keys_from_pool(
        with_sku, pools.where(F.col("kind") == "nif"), "sale_id", "customer_nif", nif_seed
    )
    return with_nif.select(
        "sale_id",
        "product_name",
        "product_qty",
        "product_unit_price",
        "sale_date",
        "customer_name",
        "customer_email",
        "product_sku",
        "customer_nif",
    )


def sample_catalog(catalog: DataFrame, n: int, seed: int, key: str = "nif") -> DataFrame:
    """min(n, rows) distinct rows chosen without replacement by a seeded hash of `key`.

    Rows are ranked by (hash, key) and the first n kept: each task keeps only
    its own n best before the merge, so nothing unbounded reaches one task.
    """
    ranked = catalog.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    return ranked.orderBy("_h", key).limit(n).drop("_h")


def dedupe_order_items(items: DataFrame) -> DataFrame:
    """One line per (order_id, product_id): the row with the smallest id; quantities are not summed."""
    return first_by_precedence(items, ["order_id", "product_id"], ["id"]).select(
        "id", "quantity", "product_id", "order_id"
    )


def initial_addresses(customers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each customer's catalog address dated at registration; nulls when the catalog lacks the NIF."""
    c = catalog.select(
        F.col("nif").alias("_nif"), "address", "city", F.col("postalCode").alias("postal_code")
    )
    return customers.join(c, customers["nif"] == c["_nif"], "left").select(
        "nif", "address", "city", "postal_code", F.col("registered_at").alias("created_at")
    )


def nest_orders(
    orders: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Order documents from relational orders: embedded customer, item array, exact total, ISO date.

    Items are collected per order (bounded by the order's lines) and sorted by
    item id; orders without lines get an empty array and a total of 0.
    Items are dealt out by order first and look up their product there, so that
    the shuffle carries numbers and not the products' names.
    """
    money = "decimal(18,2)"
    known = broadcast_if_small(products.select(F.col("id").alias("product_id"), "sku", "name", "price"))
    line = items.select("id", "quantity", "product_id", "order_id").repartition("order_id").join(known, "product_id")
    packed = line.select(
        "order_id",
        F.struct(
            F.col("id").alias("item_id"),
            F.struct("sku", "name", round_money("price").alias("price")).alias("product"),
            F.col("quantity").alias("qty"),
        ).alias("it"),
    )
    per_order = packed.groupBy("order_id").agg(F.array_sort(F.collect_list("it")).alias("_its"))
    cust = customers.select(
        F.col("nif").alias("_nif"),
        F.struct("nif", full_name("first_name", "last_name").alias("name"), "email").alias("customer"),
    )
    doc = (
        orders.join(cust, orders["customer_nif"] == cust["_nif"], "inner")
        .join(per_order, orders["id"] == per_order["order_id"], "left")
        .select(
            orders["id"].alias("order_id"),
            "customer",
            F.transform(
                F.coalesce("_its", F.array().cast("array<struct<item_id:bigint,product:struct<sku:string,name:string,price:decimal(18,2)>,qty:int>>")),
                lambda x: F.struct(x["product"].alias("product"), x["qty"].alias("qty")),
            ).alias("items"),
            F.date_format("created_at", "yyyy-MM-dd").alias("date"),
            orders["document_type_id"].alias("_type"),
        )
    )
    codes = None
    for code, type_id in config.DOCUMENT_CODES:
        cond = F.col("_type") == type_id
        codes = F.when(cond, F.lit(code)) if codes is None else codes.when(cond, F.lit(code))
    total = F.aggregate(
        "items",
        F.lit(0).cast(money),
        lambda acc, x: (acc + x["product"]["price"] * x["qty"]).cast(money),
    )
    return doc.select("order_id", "customer", "items", total.alias("total"), "date", codes.alias("document_type"))
