"""Sales fact builders: one line per sold item of the three stores.

Each store's lines carry natural keys (date, NIF, SKU) and their source
order; fact_lines resolves the keys against the dimensions and attaches
document numbers, and number_fact_lines numbers the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import config
from starmart.functions import iso_key, parse_decimal, parse_int, parse_iso_date, parse_sale_date, round_money
from starmart.functions.numbers import MONEY
from starmart.operators import (
    assign_consecutive_ids,
    expand_copies,
    resolve_key,
    union_sources,
)
from starmart.plans.conform import _fail_if_null, map_document_type, order_lines
from starmart.sources import Sources

LINE_COLUMNS = (
    "sale_date",
    "nif",
    "sku",
    "document_type_id",
    "quantity",
    "unit_price",
    "total_amount",
    "store_id",
)


def _amount(quantity, unit_price):
    return (quantity * unit_price).cast(MONEY)


def relational_sales(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    order_extra: tuple[str, ...] = (),
    product_extra: tuple[str, ...] = (),
) -> DataFrame:
    """Store-1 lines priced at the product's current price; lines missing their order or product give none."""
    lines = order_lines(orders, items, products, order_extra, product_extra)
    unit_price = round_money("price")
    return lines.select(
        "order_id",
        "item_id",
        F.to_date("created_at").alias("sale_date"),
        F.col("customer_nif").alias("nif"),
        "sku",
        F.col("document_type_id").cast("smallint").alias("document_type_id"),
        "quantity",
        unit_price.alias("unit_price"),
        _amount(F.col("quantity"), unit_price).alias("total_amount"),
        F.lit(config.RELATIONAL_STORE).cast("smallint").alias("store_id"),
        *order_extra,
        *product_extra,
    )


def _document_lines(docs: DataFrame, *extra: str) -> DataFrame:
    exploded = docs.select(
        "_id", "date", "customer", "document_type", *extra, F.posexplode("items").alias("_p", "it")
    )
    unit_price = round_money("it.product.price")
    return exploded.select(
        F.col("_id").alias("doc_id"),
        (F.col("_p") + 1).cast("int").alias("pos"),
        _fail_if_null(parse_iso_date("date"), "order document with a bad date").alias("sale_date"),
        F.col("customer.nif").alias("nif"),
        F.col("it.product.sku").alias("sku"),
        map_document_type(F.col("document_type")).alias("document_type_id"),
        F.col("it.qty").alias("quantity"),
        unit_price.alias("unit_price"),
        _amount(F.col("it.qty"), unit_price).alias("total_amount"),
        F.lit(config.DOCUMENT_STORE).cast("smallint").alias("store_id"),
        *extra,
    )


def document_sales(docs: DataFrame) -> DataFrame:
    """Store-2 lines, one per embedded item, priced at the embedded price; the stored total is ignored.

    An unknown document type or a bad date stops the job.
    """
    return _document_lines(docs)


def receipt_lines(receipt: DataFrame, *, strict: bool = True) -> DataFrame:
    """Typed till lines with the numeric sale_id kept as `_sale_no` for ordering."""
    quantity = parse_int("product_qty", "int")
    unit_price = parse_decimal("product_unit_price")
    nif = parse_int("customer_nif")
    sale_date = parse_sale_date("sale_date")
    sku = F.col("product_sku")
    if strict:
        quantity = _fail_if_null(quantity, "till line with a bad product_qty")
        unit_price = _fail_if_null(unit_price, "till line with a bad product_unit_price")
        nif = _fail_if_null(nif, "till line with a bad customer_nif")
        sale_date = _fail_if_null(sale_date, "till line with a bad sale_date")
        sku = F.when(sku.isNotNull() & (sku != ""), sku).otherwise(F.raise_error(F.lit("till line without sku")))
    typed = receipt.select(
        "sale_id",
        sale_date.alias("sale_date"),
        nif.alias("nif"),
        sku.alias("sku"),
        quantity.alias("quantity"),
        unit_price.alias("unit_price"),
    )
    return typed.select(
        "sale_id",
        "sale_date",
        "nif",
        "sku",
        F.lit(config.TILL_DOCUMENT_TYPE).cast("smallint").alias("document_type_id"),
        "quantity",
        "unit_price",
        _amount(F.col("quantity"), F.col("unit_price")).alias("total_amount"),
        F.lit(config.TILL_STORE).cast("smallint").alias("store_id"),
        F.col("sale_id").try_cast("bigint").alias("_sale_no"),
    )


def receipt_sales(receipt: DataFrame) -> DataFrame:
    """Store-3 lines, one per till row (exact repeats kept), priced at the row's own price."""
    return receipt_lines(receipt).drop("_sale_no")


def receipt_documents(receipt: DataFrame) -> DataFrame:
    """Till documents: all rows of one customer on one day, adjacent or not.

    (sale_date, nif, first_sale_id, lines). A row without a valid date or NIF
    stops the job. Partial aggregation before the shuffle keeps a busy walk-in
    customer from piling up in one task.
    """
    return (
        receipt.select(
            _fail_if_null(parse_sale_date("sale_date"), "till line with a bad sale_date").alias("sale_date"),
            _fail_if_null(parse_int("customer_nif"), "till line with a bad customer_nif").alias("nif"),
            F.col("sale_id").try_cast("bigint").alias("_sale_no"),
        )
        .groupBy("sale_date", "nif")
        .agg(F.min("_sale_no").alias("first_sale_id"), F.count(F.lit(1)).alias("lines"))
    )


def till_document_ref(sale_date, nif):
    """Source reference of a rebuilt till document: 'yyyy-MM-dd|nif'."""
    return F.concat(iso_key(sale_date), F.lit("|"), nif.cast("string"))


def numbered_documents(
    src: Sources,
    first: int = config.FIRST_DOCUMENT_NUMBER,
    till_docs: DataFrame | None = None,
    known_till: DataFrame | None = None,
):
    """Document numbers from one counter: orders by id, then documents by _id, then till documents.

    Returns (orders, docs, till_docs): each source's headers with `document_num`.
    The offsets between stores are the preceding stores' document counts.
    `till_docs` may pass receipt_documents already materialised. Till documents
    in `known_till` (sale_date, nif, document_num) keep the number they have.
    """
    orders = src.shop_orders
    n_orders = orders.count()
    numbered_orders = assign_consecutive_ids(
        orders, ["id"], "document_num", start=first
    )
    docs = src.order_docs
    n_docs = docs.count()
    numbered_docs = assign_consecutive_ids(
        docs, ["_id"], "document_num", start=first + n_orders
    )
    till_docs = till_docs if till_docs is not None else receipt_documents(src.receipt_export)
    days = ["sale_date", "nif"]
    numbered_till = assign_consecutive_ids(
        till_docs.join(known_till, days, "left_anti") if known_till is not None else till_docs,
        ["first_sale_id", "sale_date", "nif"],
        "document_num",
        start=first + n_orders + n_docs,
    )
    if known_till is not None:
        numbered_till = numbered_till.unionByName(till_docs.join(known_till, days).select(numbered_till.columns))
    return numbered_orders, numbered_docs, numbered_till


def number_documents(src: Sources, first: int = config.FIRST_DOCUMENT_NUMBER) -> DataFrame:
    """(store_id, source_ref, document_num) for every order, document and till document."""
    o, d, t = numbered_documents(src, first)
    return union_sources(
        o.select(
            F.lit(config.RELATIONAL_STORE).cast("smallint").alias("store_id"),
            F.col("id").cast("string").alias("source_ref"),
            "document_num",
        ),
        d.select(
            F.lit(config.DOCUMENT_STORE).cast("smallint").alias("store_id"),
            F.col("_id").alias("source_ref"),
            "document_num",
        ),
        t.select(
            F.lit(config.TILL_STORE).cast("smallint").alias("store_id"),
            till_document_ref(F.col("sale_date"), F.col("nif")).alias("source_ref"),
            "document_num",
        ),
    )


def _resolve_header(headers: DataFrame, day: Column, nif: Column, dates: DataFrame, customers: DataFrame) -> DataFrame:
    """Add date_id and customer_id to orders, order documents or till documents."""
    keyed = headers.withColumn("_day", day).withColumn("_nif", nif)
    dated = resolve_key(keyed, dates, ["_day"], "date_id", dim_keys=["date"])
    return resolve_key(dated, customers, ["_nif"], "customer_id", dim_keys=["nif"]).drop("_day", "_nif")


HEADER = ("document_num", "date_id", "customer_id")


def relational_lines(src: Sources, orders: DataFrame, dates: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The shop's part of fact_lines, for `orders` with a document_num."""
    orders = _resolve_header(orders, F.to_date("created_at"), F.col("customer_nif"), dates, customers)
    shop_products = resolve_key(src.shop_products, products, ["sku"], "_mart_product", dim_keys=["sku"])
    lines = relational_sales(orders, src.shop_order_items, shop_products, HEADER, ("_mart_product",))
    return lines.select(
        *LINE_COLUMNS,
        *HEADER,
        F.col("_mart_product").alias("product_id"),
        F.col("order_id").alias("_ord_num"),
        F.lit(None).cast("string").alias("_ord_txt"),
        F.col("item_id").alias("_ord_pos"),
        F.lit(1).cast("bigint").alias("_copies"),
    )


def fact_lines(
    src: Sources,
    dates: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    documents: tuple[DataFrame, DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """All lines of the three stores with document numbers, surrogate keys and source order.

    Days and customers are looked up for the documents and relational products
    for the product list, before the far more numerous lines join them. Keys
    without a match stay null for the caller to report. `documents` may pass
    what numbered_documents returned.

    Order columns: `_ord_num` (order id or till sale number), `_ord_txt`
    (document _id) and `_ord_pos` (item id or position). Identical till rows
    (exact repeats) are collapsed into one row with `_copies`, combined
    map-side, so however many repeats a sale has they travel as one row
    until number_fact_lines expands them.
    """
    orders, docs, till_docs = documents or numbered_documents(src)
    docs = _resolve_header(docs, parse_iso_date("date"), F.col("customer.nif"), dates, customers)
    till_docs = _resolve_header(till_docs, F.col("sale_date"), F.col("nif"), dates, customers)
    rel = relational_lines(src, orders, dates, customers, products)
    doc = _document_lines(docs, *HEADER).select(
        *LINE_COLUMNS,
        *HEADER,
        F.lit(None).cast("bigint").alias("_ord_num"),
        F.col("doc_id").alias("_ord_txt"),
        F.col("pos").cast("bigint").alias("_ord_pos"),
        F.lit(1).cast("bigint").alias("_copies"),
    )
    typed = receipt_lines(src.receipt_export)
    till = typed.groupBy(*typed.columns).agg(F.count(F.lit(1)).alias("_copies")).join(
        till_docs.select("sale_date", "nif", *HEADER), ["sale_date", "nif"], "left"
    )
    till = till.select(
        *LINE_COLUMNS,
        *HEADER,
        F.col("_sale_no").alias("_ord_num"),
        F.lit(None).cast("string").alias("_ord_txt"),
        F.lit(None).cast("bigint").alias("_ord_pos"),
        "_copies",
    )
    return union_sources(rel, resolve_key(union_sources(doc, till), products, ["sku"], "product_id", dim_keys=["sku"]))


FACT_KEY_CHECKS = {
    "date_id": ["sale_date"],
    "customer_id": ["nif"],
    "product_id": ["sku"],
    "document_num": ["store_id", "_ord_num", "_ord_txt"],
}


def number_fact_lines(resolved: DataFrame, start: int = 1) -> DataFrame:
    """Fact ids start, start + 1, ... by store, then source order; the columns in the files of the sales."""
    # Source order, then the line's own fields so that distinct rows never tie.
    order = ["store_id", "_ord_num", "_ord_txt", "_ord_pos", "sale_date", "nif", "sku", "quantity", "unit_price"]
    numbered = assign_consecutive_ids(resolved, order, "id", start=start, weight="_copies")
    most = resolved.agg(F.max("_copies")).first()[0]
    return expand_copies(numbered, "_copies", "id", max_weight=most).select(
        "id",
        "quantity",
        "unit_price",
        "total_amount",
        "document_num",
        "date_id",
        "customer_id",
        "store_id",
        "product_id",
        "document_type_id",
        "sale_date",
        F.year("sale_date").alias("sale_year"),
        F.when(F.col("store_id") == config.RELATIONAL_STORE, F.col("_ord_pos")).alias("item_id"),
    )
