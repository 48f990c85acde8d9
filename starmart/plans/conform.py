"""Conform the three stores' raw rows into typed, tagged candidate shapes.

Every candidate row carries `store_id` and its source order, so that
"first" always means first by (store, source order) and never depends on
scan order. Source order is the primary key for the relational store, (_id,
item position) for documents and sale_id as a number for the till.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import config
from starmart.functions import full_name, parse_decimal, parse_int, parse_iso_date, parse_sale_date, round_money
from starmart.operators import union_sources
from starmart.sources import Sources


def _fail_if_null(value: Column, message: str) -> Column:
    """The value, or a runtime error that stops the job when it is null."""
    return F.coalesce(value, F.raise_error(F.lit(message)))


def type_receipt_lines(receipt: DataFrame) -> DataFrame:
    """Give each till field its type by column name; unparsable values become null."""
    return receipt.select(
        F.col("sale_id").try_cast("bigint").alias("sale_id"),
        F.col("product_name"),
        parse_int("product_qty", "int").alias("quantity"),
        parse_decimal("product_unit_price").alias("unit_price"),
        parse_sale_date("sale_date").alias("sale_date"),
        F.col("customer_name"),
        F.col("customer_email"),
        F.col("product_sku").alias("sku"),
        parse_int("customer_nif").alias("nif"),
    )


def explode_order_items(docs: DataFrame) -> DataFrame:
    """One row per embedded item with its 1-based position; empty or null arrays give none."""
    return docs.select("_id", F.posexplode("items").alias("_p", "it")).select(
        F.col("_id").alias("doc_id"),
        (F.col("_p") + 1).cast("int").alias("pos"),
        F.col("it.product.sku").alias("sku"),
        F.col("it.product.name").alias("name"),
        F.col("it.product.price").alias("price"),
        F.col("it.product.material").alias("material"),
        F.col("it.qty").alias("qty"),
    )


def order_lines(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    order_extra: tuple[str, ...] = (),
    product_extra: tuple[str, ...] = (),
) -> DataFrame:
    """Relational orders joined with their items and each product's SKU and current price.

    Inner equi-joins: items without their order or product give no row.
    `order_extra` and `product_extra` name further columns to carry along.
    """
    o = orders.select(
        F.col("id").alias("order_id"), "created_at", "customer_nif", "document_type_id", *order_extra
    )
    i = items.select(F.col("id").alias("item_id"), "quantity", "product_id", "order_id")
    p = products.select(F.col("id").alias("product_id"), "sku", "price", *product_extra)
    return (
        i.join(o, "order_id")
        .join(p, "product_id")
        .select(
            "order_id",
            "created_at",
            "customer_nif",
            "document_type_id",
            "item_id",
            "quantity",
            "product_id",
            "sku",
            "price",
            *order_extra,
            *product_extra,
        )
    )


def map_document_type(code: Column, *, strict: bool = True) -> Column:
    """Document code to type id (exact, case-sensitive). Unknown codes fail when strict."""
    mapped = None
    for name, type_id in config.DOCUMENT_CODES:
        hit = code == name
        mapped = F.when(hit, F.lit(type_id)) if mapped is None else mapped.when(hit, F.lit(type_id))
    mapped = mapped.cast("smallint")
    if strict:
        unknown = F.concat(F.lit("unknown document_type: "), F.coalesce(code, F.lit("null")))
        return F.coalesce(mapped, F.raise_error(unknown))
    return mapped


def conform_customers(src: Sources, *, with_order: bool = False) -> DataFrame:
    """Customer candidates of the three stores in one shape, tagged with store and source order.

    With `with_order`, adds `_ord_num` and `_ord_txt`, the sortable source order.
    """
    rel = src.shop_customers.select(
        F.lit(config.RELATIONAL_STORE).cast("smallint").alias("store_id"),
        F.col("nif").cast("string").alias("source_ref"),
        F.col("nif"),
        full_name("first_name", "last_name").alias("name"),
        F.col("email"),
        F.col("phone"),
        F.col("registered_at"),
        F.col("nif").alias("_ord_num"),
        F.lit(None).cast("string").alias("_ord_txt"),
    )
    doc = src.order_docs.select(
        F.lit(config.DOCUMENT_STORE).cast("smallint").alias("store_id"),
        F.col("_id").alias("source_ref"),
        F.col("customer.nif").alias("nif"),
        F.col("customer.name").alias("name"),
        F.col("customer.email").alias("email"),
        F.lit(None).cast("string").alias("phone"),
        F.lit(None).cast("timestamp_ntz").alias("registered_at"),
        F.lit(None).cast("bigint").alias("_ord_num"),
        F.col("_id").alias("_ord_txt"),
    )
    till = src.receipt_export.select(
        F.lit(config.TILL_STORE).cast("smallint").alias("store_id"),
        F.col("sale_id").alias("source_ref"),
        parse_int("customer_nif").alias("nif"),
        F.col("customer_name").alias("name"),
        F.col("customer_email").alias("email"),
        F.lit(None).cast("string").alias("phone"),
        F.lit(None).cast("timestamp_ntz").alias("registered_at"),
        F.col("sale_id").try_cast("bigint").alias("_ord_num"),
        F.lit(None).cast("string").alias("_ord_txt"),
    )
    out = union_sources(rel, doc, till)
    return out if with_order else out.drop("_ord_num", "_ord_txt")


def conform_products(src: Sources, *, with_order: bool = False) -> DataFrame:
    """Product candidates of the three stores in one shape, tagged with store and source order.

    Till rows with a null or empty SKU are not candidates. Prices are rounded
    half-up to cents. With `with_order`, adds `_ord_num`, `_ord_txt` and `_ord_pos`.
    """
    rel = src.shop_products.select(
        F.lit(config.RELATIONAL_STORE).cast("smallint").alias("store_id"),
        F.col("id").cast("string").alias("source_ref"),
        "sku",
        "name",
        "description",
        round_money("price").alias("price"),
        F.lit(None).cast("string").alias("material"),
        F.col("id").alias("_ord_num"),
        F.lit(None).cast("string").alias("_ord_txt"),
        F.lit(None).cast("int").alias("_ord_pos"),
    )
    items = explode_order_items(src.order_docs)
    doc = items.select(
        F.lit(config.DOCUMENT_STORE).cast("smallint").alias("store_id"),
        F.concat(F.col("doc_id"), F.lit("#"), F.col("pos").cast("string")).alias("source_ref"),
        "sku",
        "name",
        F.lit(None).cast("string").alias("description"),
        round_money("price").alias("price"),
        "material",
        F.lit(None).cast("bigint").alias("_ord_num"),
        F.col("doc_id").alias("_ord_txt"),
        F.col("pos").alias("_ord_pos"),
    )
    till = src.receipt_export.where(F.col("product_sku").isNotNull() & (F.col("product_sku") != "")).select(
        F.lit(config.TILL_STORE).cast("smallint").alias("store_id"),
        F.col("sale_id").alias("source_ref"),
        F.col("product_sku").alias("sku"),
        F.col("product_name").alias("name"),
        F.lit(None).cast("string").alias("description"),
        parse_decimal("product_unit_price").alias("price"),
        F.lit(None).cast("string").alias("material"),
        F.col("sale_id").try_cast("bigint").alias("_ord_num"),
        F.lit(None).cast("string").alias("_ord_txt"),
        F.lit(None).cast("int").alias("_ord_pos"),
    )
    out = union_sources(rel, doc, till)
    return out if with_order else out.drop("_ord_num", "_ord_txt", "_ord_pos")


PROBLEM_COLUMNS = ("table_name", "row_ref", "problem")


def validate_sources(src: Sources) -> DataFrame:
    """Every raw source value that would stop the load: (table_name, row_ref, problem).

    Till lines: bad_quantity, bad_price, bad_nif, bad_date, blank_sku. Documents:
    bad_document_type, bad_date, missing_nif, and missing_sku per item. A row with
    several problems gives several rows; no rows means the sources can load.
    """
    r = src.receipt_export
    till_checks = [
        ("bad_quantity", parse_int("product_qty", "int").isNull()),
        ("bad_price", parse_decimal("product_unit_price").isNull()),
        ("bad_nif", parse_int("customer_nif").isNull()),
        ("bad_date", parse_sale_date("sale_date").isNull()),
        ("blank_sku", F.col("product_sku").isNull() | (F.col("product_sku") == "")),
    ]
    till = r.select(
        F.col("sale_id").alias("row_ref"),
        F.explode(F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in till_checks]))).alias(
            "problem"
        ),
    ).select(F.lit("receipt_export").alias("table_name"), "row_ref", "problem")

    d = src.order_docs
    known = F.col("document_type").isin(*[code for code, _ in config.DOCUMENT_CODES])
    doc_checks = [
        ("bad_document_type", F.col("document_type").isNull() | ~known),
        ("bad_date", parse_iso_date("date").isNull()),
        ("missing_nif", F.col("customer.nif").isNull()),
    ]
    docs = d.select(
        F.col("_id").alias("row_ref"),
        F.explode(F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in doc_checks]))).alias(
            "problem"
        ),
    ).select(F.lit("order_docs").alias("table_name"), "row_ref", "problem")
    items = (
        explode_order_items(d)
        .where(F.col("sku").isNull())
        .select(
            F.lit("order_docs").alias("table_name"),
            F.concat(F.col("doc_id"), F.lit("#"), F.col("pos").cast("string")).alias("row_ref"),
            F.lit("missing_sku").alias("problem"),
        )
    )
    return till.unionByName(docs).unionByName(items)


def customers_by_source_overlap(src: Sources) -> DataFrame:
    """Distinct NIFs counted by the exact set of stores they appear in.

    Each store's NIFs are deduplicated map-side first, so a NIF on millions of
    till lines reaches the shuffle once per partition.
    """
    nifs = union_sources(
        src.shop_customers.select("nif", F.lit(1).alias("store_id")).distinct(),
        src.order_docs.select(F.col("customer.nif").alias("nif"), F.lit(2).alias("store_id")).distinct(),
        src.receipt_export.select(parse_int("customer_nif").alias("nif"), F.lit(3).alias("store_id")).distinct(),
    ).where(F.col("nif").isNotNull())
    per_nif = nifs.groupBy("nif").agg(
        *[F.max(F.col("store_id") == s).alias(f"in_store_{s}") for s in (1, 2, 3)]
    )
    return per_nif.groupBy("in_store_1", "in_store_2", "in_store_3").agg(F.count(F.lit(1)).alias("customers"))
