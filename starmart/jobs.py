"""Ready-made jobs: each takes (spark, location of the source tables) and returns a DataFrame.

Jobs over the mart build it once per Spark application and source location
into a fresh folder under the session's shared checkpoint folder, then read
the published tables, so a batch of reports does not repeat the load. They also
report on a mart with integrity problems, such as customers without a name;
the check_ jobs list these, and build_mart refuses to publish them.
"""

from __future__ import annotations

import datetime as dt
import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import config
from starmart.functions import (
    day_label,
    email_key,
    format_eur,
    full_name,
    iso_key,
    mask_email,
    month_label,
    parse_decimal,
    parse_int,
    quarter_label,
    tag_email,
    trailing_start,
    year_label,
)
from starmart import streaming
from starmart.plans import (
    approx,
    baskets,
    conform,
    cube,
    cube_totals,
    demand,
    dimensions,
    facts,
    geography,
    links,
    prepare,
    quarantine,
    reports,
    restatement,
    retention,
    returning,
    seeding,
)
from starmart.plans import mart as mart_plan
from starmart.session import fresh_location
from starmart.sources import export_csv, read_order_documents, read_source_table, read_sources, write_documents

_MARTS: dict[tuple[str, str], tuple[str, mart_plan.Mart]] = {}
_LOCK = threading.Lock()


def mart_location(spark: SparkSession, sf_dir: str) -> str:
    """Location of the mart built from `sf_dir` in this application, building it on first use."""
    key = (spark.sparkContext.applicationId, os.path.abspath(sf_dir))
    with _LOCK:
        if key not in _MARTS:
            location = fresh_location(spark, "mart")
            mart_plan.build_mart(spark, read_sources(spark, sf_dir), location, checks=())
            _MARTS[key] = (location, mart_plan.read_mart(spark, location))
        return _MARTS[key][0]


def mart_for(spark: SparkSession, sf_dir: str) -> mart_plan.Mart:
    """The published mart built from `sf_dir` in this application."""
    mart_location(spark, sf_dir)
    return _MARTS[(spark.sparkContext.applicationId, os.path.abspath(sf_dir))][1]


# ---------------------------------------------------------------- dimensions


def dim_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dimensions.dim_date(read_sources(spark, sf_dir))


def dim_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dimensions.dim_store(spark)


def dim_document_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dimensions.dim_document_type(spark)


def dim_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dimensions.dim_customer(read_sources(spark, sf_dir)).drop("store_id")


def resolve_email_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dimensions.email_rewrites(dimensions.customer_winners(read_sources(spark, sf_dir)))


def first_seen_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dimensions.first_seen_addresses(read_sources(spark, sf_dir).order_docs)


def new_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    src = read_sources(spark, sf_dir)
    return dimensions.new_addresses(dimensions.first_seen_addresses(src.order_docs), src.shop_addresses)


def dim_customer_address(spark: SparkSession, sf_dir: str) -> DataFrame:
    src = read_sources(spark, sf_dir)
    return dimensions.dim_customer_address(src, dimensions.dim_customer(src))


def document_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dimensions.document_products(read_sources(spark, sf_dir).order_docs)


def dim_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dimensions.dim_product(read_sources(spark, sf_dir)).drop("store_id")


# ---------------------------------------------------------------- facts


def relational_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    src = read_sources(spark, sf_dir)
    return facts.relational_sales(src.shop_orders, src.shop_order_items, src.shop_products)


def document_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return facts.document_sales(read_sources(spark, sf_dir).order_docs)


def receipt_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return facts.receipt_sales(read_sources(spark, sf_dir).receipt_export)


def receipt_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return facts.receipt_documents(read_sources(spark, sf_dir).receipt_export)


def number_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return facts.number_documents(read_sources(spark, sf_dir))


def fact_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mart_for(spark, sf_dir).sales


# ---------------------------------------------------------------- conformance


def order_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    src = read_sources(spark, sf_dir)
    return conform.order_lines(src.shop_orders, src.shop_order_items, src.shop_products)


def explode_order_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    return conform.explode_order_items(read_sources(spark, sf_dir).order_docs)


def type_receipt_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return conform.type_receipt_lines(read_sources(spark, sf_dir).receipt_export)


def conform_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return conform.conform_customers(read_sources(spark, sf_dir))


def conform_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    return conform.conform_products(read_sources(spark, sf_dir))


def validate_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    return conform.validate_sources(read_sources(spark, sf_dir))


# ---------------------------------------------------------------- scalar rules


def string_functions(spark: SparkSession, sf_dir: str) -> DataFrame:
    c = read_sources(spark, sf_dir).shop_customers
    return c.select(
        "nif",
        full_name("first_name", "last_name").alias("full_name"),
        mask_email("email").alias("masked_email"),
        tag_email("email", "nif").alias("tagged_email"),
        email_key("email").alias("email_key"),
    )


def date_functions(spark: SparkSession, sf_dir: str) -> DataFrame:
    d = dimensions.sale_days(read_sources(spark, sf_dir))
    return d.select(
        "date",
        iso_key("date").alias("iso_key"),
        day_label("date").alias("day_label"),
        month_label("date").alias("month_label"),
        year_label("date").alias("year_label"),
        quarter_label("date").alias("quarter_label"),
        trailing_start("date").alias("trailing_start"),
    )


def numeric_functions(spark: SparkSession, sf_dir: str) -> DataFrame:
    r = read_sources(spark, sf_dir).receipt_export
    quantity = parse_int("product_qty", "int")
    exact = parse_decimal("product_unit_price", 10)
    unit_price = parse_decimal("product_unit_price")
    return r.select(
        "sale_id",
        quantity.alias("quantity"),
        unit_price.alias("unit_price"),
        F.round(exact / F.lit(10), 2).cast("decimal(18,2)").alias("price_tenth"),
        format_eur(quantity * unit_price).alias("amount_label"),
    )


# ---------------------------------------------------------------- the load


def build_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    location = fresh_location(spark, "mart")
    mart = mart_plan.build_mart(spark, read_sources(spark, sf_dir), location)
    return mart_plan.control_counts(mart)


def build_mart_with_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quarantine.build_mart_with_quarantine(spark, read_sources(spark, sf_dir), fresh_location(spark, "mart"))


def load_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mart_plan.read_load_counts(spark, mart_location(spark, sf_dir))


def check_unique_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mart_plan.check_unique_keys(mart_for(spark, sf_dir))


def check_references(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mart_plan.check_mart_references(mart_for(spark, sf_dir))


def check_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mart_plan.check_mart_columns(mart_for(spark, sf_dir))


def denormalized_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mart_plan.denormalize(mart_for(spark, sf_dir))


def customers_by_source_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    return conform.customers_by_source_overlap(read_sources(spark, sf_dir))


# ---------------------------------------------------------------- reports and cube


def sales_by_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.sales_by_store(mart_for(spark, sf_dir))


def sales_by_document_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.sales_by_document_type(mart_for(spark, sf_dir))


def top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.top_products(mart_for(spark, sf_dir))


def top_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.top_customers(mart_for(spark, sf_dir))


def sales_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.sales_by_period(mart_for(spark, sf_dir), "day")


def sales_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.sales_by_period(mart_for(spark, sf_dir), "month")


def sales_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.sales_by_period(mart_for(spark, sf_dir), "year")


def period_summary_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.period_summary(mart_for(spark, sf_dir), "month")


def document_type_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.share_of_total(reports.sales_by_document_type(mart_for(spark, sf_dir)), "name")


def material_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.share_of_total(cube.rollup_material(mart_for(spark, sf_dir)), "category")


DATE_BOUNDS_RANGE = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))
TRAILING_AS_OF = dt.date(2025, 12, 31)
STORE_RANGE = (dt.date(2023, 3, 1), dt.date(2023, 5, 31))


def date_id_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    days = dimensions.dim_date(read_sources(spark, sf_dir))
    return reports.date_id_bounds(days, *DATE_BOUNDS_RANGE)


def trailing_year_sales_by_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    start, end = reports.trailing_window(TRAILING_AS_OF)
    return reports.sales_by_store_in_range(mart_for(spark, sf_dir), start, end)


def sales_by_store_in_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reports.sales_by_store_in_range(mart_for(spark, sf_dir), *STORE_RANGE)


def rollup_month_with_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cube.rollup_time(mart_for(spark, sf_dir), "month")


def rollup_day_with_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cube.rollup_time(mart_for(spark, sf_dir), "day")


def sales_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cube_totals.sales_cube(mart_for(spark, sf_dir))


def rollup_material(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cube.rollup_material(mart_for(spark, sf_dir))


def rollup_location(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cube.rollup_location(mart_for(spark, sf_dir))


def pivot_store_month_long(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cube.pivot_long(mart_for(spark, sf_dir), "store", "month")


def pivot_product_year_long(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cube.pivot_long(mart_for(spark, sf_dir), "product", "year")


def _store_type_wide(spark: SparkSession, sf_dir: str) -> DataFrame:
    long = cube.pivot_long(mart_for(spark, sf_dir), "store", "document_type")
    names = sorted(name for _, name in config.DOCUMENT_TYPES)
    wide = cube.pivot_wide(long, names)
    return wide.select(
        F.col("row_dim").alias("linha"),
        *[F.col(f"`{n}`").alias(n.lower().replace(" ", "_")) for n in names],
    )


def pivot_store_type_wide(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _store_type_wide(spark, sf_dir)


def pivot_store_month_wide(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cube.pivot_wide(cube.pivot_long(mart_for(spark, sf_dir), "store", "month"))


def dimension_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cube.dimension_members(mart_for(spark, sf_dir))


def slice_store_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cube.slice_cube(mart_for(spark, sf_dir), "store", "Pastel & Tradição")


def slice_year_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cube.slice_cube(mart_for(spark, sf_dir), "year", 2024)


def slice_product_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cube.slice_cube(mart_for(spark, sf_dir), "product", "Pão de Trigo 500g")


def slice_customer_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cube.slice_cube(mart_for(spark, sf_dir), "customer", "Ana Silva")


def slice_document_type_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cube.slice_cube(mart_for(spark, sf_dir), "document_type", "Recibo")


def dice_store_type_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cube.dice_cube(mart_for(spark, sf_dir), [("store", "Aroma da Sé"), ("document_type", "Recibo")])


def dice_store_product_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cube.dice_cube(mart_for(spark, sf_dir), [("store", "Doce Norte"), ("product", "Pão de Trigo 500g")])


def drill_down_quarter(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cube.drill_down(mart_for(spark, sf_dir), "quarter")


def drill_down_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cube.drill_down(mart_for(spark, sf_dir), "year")


def drill_down_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cube.drill_down(mart_for(spark, sf_dir), "day")


# ---------------------------------------------------------------- source preparation


def rescale_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    return prepare.rescale_prices(read_sources(spark, sf_dir).receipt_export)


def _pools(src) -> DataFrame:
    return prepare.key_pools(src.shop_products, src.shop_customers, src.order_docs)


def key_pools(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _pools(read_sources(spark, sf_dir))


NIF_POOL_SEED = 7


def assign_keys_from_pool(spark: SparkSession, sf_dir: str) -> DataFrame:
    src = read_sources(spark, sf_dir)
    pool = _pools(src).where(F.col("kind") == "nif")
    till = src.receipt_export.select("sale_id")
    return prepare.assign_keys_from_pool(till, pool, "sale_id", "customer_nif", NIF_POOL_SEED)


CATALOG_SAMPLE = (1000, 5)


def sample_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    catalog = read_source_table(spark, sf_dir, "customer_catalog")
    n, seed = CATALOG_SAMPLE
    return prepare.sample_catalog(catalog, n, seed)


def nest_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nest relational orders into documents, write them as compressed JSON lines and read them back."""
    src = read_sources(spark, sf_dir)
    docs = prepare.nest_orders(src.shop_orders, src.shop_order_items, src.shop_products, src.shop_customers)
    path = fresh_location(spark, "nested-orders")
    write_documents(docs, path, compression="gzip")
    return read_order_documents(spark, path, docs.schema)


def dedupe_order_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    return prepare.dedupe_order_items(read_sources(spark, sf_dir).shop_order_items)


def initial_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    src = read_sources(spark, sf_dir)
    return prepare.initial_addresses(src.shop_customers, read_source_table(spark, sf_dir, "customer_catalog"))


PIVOT_CSV_HEADER = ["Linha", "Fatura", "Fatura Simplificada", "Recibo"]


def export_pivot_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the store by document type pivot as one CSV file (a few rows) and return its rows."""
    wide = _store_type_wide(spark, sf_dir)
    export_csv(wide, fresh_location(spark, "pivot-csv"), PIVOT_CSV_HEADER, single_file=True)
    return wide


# ---------------------------------------------------------------- approximate aggregates


def approx_distinct_customers_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_by_month(mart_for(spark, sf_dir))


def approx_median_line_amount_by_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx.approx_median_line_amount_by_store(mart_for(spark, sf_dir))


def approx_top_skus(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx.approx_top_skus(mart_for(spark, sf_dir))


# ---------------------------------------------------------------- streams


def stream_document_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    base = fresh_location(spark, "stream-document-sales")
    streaming.stream_document_sales(spark, sf_dir, f"{base}/sink", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/sink")


def stream_receipt_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    base = fresh_location(spark, "stream-receipt-sales")
    streaming.stream_receipt_sales(spark, sf_dir, f"{base}/sink", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/sink")


def stream_relational_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    base = fresh_location(spark, "stream-relational-sales")
    streaming.stream_relational_sales(spark, sf_dir, f"{base}/sink", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/sink")


def stream_daily_store_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    base = fresh_location(spark, "stream-daily-totals")
    lines = f"{base}/relational-lines"
    streaming.stream_relational_sales(spark, sf_dir, lines, f"{base}/lines-checkpoint").awaitTermination()
    streaming.stream_daily_store_totals(spark, sf_dir, lines, f"{base}/sink", f"{base}/checkpoint").awaitTermination()
    return streaming.latest_totals(spark, f"{base}/sink")


# ---------------------------------------------------------------- customer geography and baskets

ADDRESS_AS_OF = dt.date(2025, 12, 31)


def customer_address_on_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    return geography.customer_address_on_date(mart_for(spark, sf_dir), ADDRESS_AS_OF)


def sales_by_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    return geography.sales_by_city(mart_for(spark, sf_dir))


def basket_size_by_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    return geography.basket_size_by_store(mart_for(spark, sf_dir))


def products_bought_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    return baskets.products_bought_together(mart_for(spark, sf_dir))


def customer_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    return retention.customer_retention(mart_for(spark, sf_dir))


FORECAST_START = dt.date(2025, 12, 4)


def forecast_product_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    return demand.forecast_product_demand(mart_for(spark, sf_dir), FORECAST_START)


def restate_closed_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    arrivals = [read_source_table(spark, sf_dir, name) for name in ("order_arrivals", "receipt_arrivals")]
    return restatement.restate_closed_months(restatement.arrived_lines(read_sources(spark, sf_dir), *arrivals))


RETURN_WINDOW_START = dt.date(2025, 10, 3)


def predict_customer_return(spark: SparkSession, sf_dir: str) -> DataFrame:
    return returning.predict_customer_return(mart_for(spark, sf_dir), RETURN_WINDOW_START)


SHOP_SEED = 11


def seed_relational_shop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seed a shop from the catalogs and return its order lines with their orders."""
    location = fresh_location(spark, "seeded-shop")
    seeding.seed_relational_shop(
        read_source_table(spark, sf_dir, "customer_catalog"), read_source_table(spark, sf_dir, "product_catalog"), location, SHOP_SEED
    )
    shop = seeding.current_shop(spark, location)
    orders = shop["shop_orders"].withColumnRenamed("id", "order_id")
    return shop["shop_order_items"].join(orders, "order_id").select(
        F.col("id").alias("item_id"), "order_id", "created_at", "customer_nif", "document_type_id", "product_id", "quantity"
    )


def link_customer_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return links.link_customer_records(dimensions.customer_winners(read_sources(spark, sf_dir)))
