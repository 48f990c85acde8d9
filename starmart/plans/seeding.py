"""Filling the relational shop anew with invented customers and orders drawn from the catalogs.

Every choice is a seeded hash of a row's own number, so the same seed gives the
same shop, however the rows are spread over tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import config, schemas
from starmart.operators import assign_consecutive_ids, broadcast_if_small
from starmart.plans.mart import Published, new_run_folder, publish, published, published_versions
from starmart.plans.prepare import seeded_index
from starmart.session import staged
from starmart.sources import read_source_table, write_table

END = dt.datetime(2026, 1, 1)
YEARS = 5
FROM_CATALOG = 0.7
ORDERS_PER_CUSTOMER = 10
MOST_LINES = 10
MOST_PIECES = 5
# Customers in a hundred that move, and how often at most.
MOVERS = 10
MOST_MOVES = 3
# Up to so many products, an order draws from a shuffled list of all; from more, it draws again after a repeat.
LISTED_PRODUCTS = 64
SHOP_TABLES = ("shop_customers", "shop_addresses", "shop_products", "document_types", "shop_orders", "shop_order_items")

# Names and places of invented customers.
FIRST_NAMES = "Ana André Beatriz Carla Diogo Inês João Luís Maria Marta Nuno Pedro Rita Rui Sofia Tiago".split()
LAST_NAMES = "Almeida Carvalho Costa Ferreira Gomes Lopes Martins Oliveira Pereira Ribeiro Santos Silva Sousa".split()
STREETS = ("Rua da Fonte", "Rua das Flores", "Avenida da Liberdade", "Travessa do Forno", "Largo da Igreja", "Rua Nova")
PLACES = (("Viseu", "3500"), ("Lisboa", "1100"), ("Coimbra", "3000"), ("Porto", "4000"), ("Faro", "8000"), ("Braga", "4700"))


def _pick(values, seed: int, key: str) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (seeded_index(seed, key, len(values)) + 1).cast("int"))


def _moment(seed: int, key: str) -> Column:
    """A second of the five years before END."""
    start = END.replace(year=END.year - YEARS)
    return F.timestamp_add("SECOND", seeded_index(seed, key, int((END - start).total_seconds())), F.lit(start).cast("timestamp_ntz"))


def _address(seed: int, key: str) -> list[Column]:
    place = F.element_at(F.array(*[F.struct(F.lit(c), F.lit(p)) for c, p in PLACES]), (seeded_index(seed, key, len(PLACES)) + 1).cast("int"))
    code = F.concat(place["col2"], F.lit("-"), F.lpad((seeded_index(seed + 1, key, 999) + 1).cast("string"), 3, "0"))
    street = F.concat(_pick(STREETS, seed + 2, key), F.lit(", "), (seeded_index(seed + 3, key, 200) + 1).cast("string"))
    return [street.alias("address"), place["col1"].alias("city"), code.alias("postal_code")]


def invented_customers(catalog: DataFrame, seed: int) -> DataFrame:
    """As many customers as the catalog has, 70% of them from it, with their first address and a number from 0 on.

    The others have nine-digit NIFs that the catalog lacks: candidates run
    through the nine-digit numbers without repeats, and there are enough of
    them even if the catalog holds as many as it has rows.
    """
    spark = catalog.sparkSession
    drawn = assign_consecutive_ids(catalog, [F.xxhash64(F.lit(seed), "nif"), "nif"], "no", start=0)
    total = catalog.count()
    taken = int(total * FROM_CATALOG)
    known = drawn.where(F.col("no") < taken).select(
        "no", "nif", F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "email", "phone",
        "address", "city", F.col("postalCode").alias("postal_code"),
    )
    # 899,999,963 is a prime below the nine hundred million nine-digit numbers.
    candidate = F.pmod(F.col("id") * 7_654_321 + seed, F.lit(899_999_963)) + 100_000_000
    free = spark.range(2 * total - taken).select("id", candidate.alias("nif")).join(catalog.select("nif"), "nif", "left_anti")
    fresh = assign_consecutive_ids(free, ["id"], "no", start=taken).where(F.col("no") < total)
    first, last = _pick(FIRST_NAMES, seed + 10, "nif"), _pick(LAST_NAMES, seed + 11, "nif")
    made = fresh.select(
        "no", "nif", first.alias("first_name"), last.alias("last_name"),
        F.concat(F.lit("cliente."), F.col("nif").cast("string"), F.lit("@example.pt")).alias("email"),
        F.concat(F.lit("+3519"), F.lpad(seeded_index(seed + 12, "nif", 10**8).cast("string"), 8, "0")).alias("phone"),
        *_address(seed + 13, "nif"),
    )
    return known.unionByName(made).withColumn("registered_at", _moment(seed + 20, "nif"))


def _addresses(customers: DataFrame, seed: int) -> DataFrame:
    """The first address at registration, and one to three later ones for about a tenth of the customers."""
    first = customers.select("address", "city", "postal_code", F.col("registered_at").alias("created_at"), "nif")
    moves = F.sequence(F.lit(1).cast("bigint"), seeded_index(seed + 30, "nif", MOST_MOVES) + 1)
    moving = customers.where(seeded_index(seed + 31, "nif", 100) < MOVERS).select("nif", "registered_at", F.explode(moves).alias("_move"))
    moving = moving.withColumn("_key", F.xxhash64("nif", "_move"))
    left = F.timestamp_diff("SECOND", "registered_at", F.lit(END).cast("timestamp_ntz"))
    later = F.timestamp_add("SECOND", F.pmod(F.xxhash64(F.lit(seed + 32), "_key"), left), F.col("registered_at"))
    rows = first.unionByName(moving.select(*_address(seed + 33, "_key"), later.alias("created_at"), "nif"))
    numbered = assign_consecutive_ids(rows, ["created_at", "nif", "address", "city", "postal_code"], "id")
    return numbered.withColumnRenamed("nif", "customerNif")


def _drawn_products(seed: int, products: int) -> Column:
    """Different product numbers for an order with `lines` lines, in a random order."""
    if products <= LISTED_PRODUCTS:
        ranked = F.transform(F.sequence(F.lit(0), F.lit(max(products - 1, 0))), lambda i: F.struct(F.xxhash64(F.lit(seed), "id", i), i.alias("no")))
        drawn = F.transform(F.array_sort(ranked), lambda r: r["no"])
    else:
        draws = F.sequence(F.lit(1), F.lit(4 * MOST_LINES))
        drawn = F.array_distinct(F.transform(draws, lambda i: F.pmod(F.xxhash64(F.lit(seed), "id", i), F.lit(products)).cast("int")))
    return F.slice(drawn, 1, F.col("lines"))


def invent_shop(customer_catalog: DataFrame, product_catalog: DataFrame, seed: int = 0) -> dict[str, DataFrame]:
    """The six tables of a relational shop: customers, addresses, products, document types, orders and order lines.

    There are ten orders for each customer on average, each of a customer drawn
    from all, with 1 to 10 different products and 1 to 5 pieces of each. Orders
    and lines are numbered 1, 2, 3 ...; orders fall in the five years before
    2026. Without products there are no orders.
    """
    spark = customer_catalog.sparkSession
    customers = staged(invented_customers(customer_catalog, seed), "invented-customers")
    products = staged(assign_consecutive_ids(product_catalog.select("id"), ["id"], "no", start=0, id_type="int"), "product-numbers")
    n_customers, n_products = customers.count(), products.count()

    orders = spark.range(1, ORDERS_PER_CUSTOMER * n_customers * min(n_products, 1) + 1).select(
        "id",
        _moment(seed + 40, "id").alias("created_at"),
        seeded_index(seed + 41, "id", max(n_customers, 1)).alias("no"),
        (seeded_index(seed + 42, "id", len(config.DOCUMENT_TYPES)) + 1).alias("document_type_id"),
        (seeded_index(seed + 43, "id", max(min(MOST_LINES, n_products), 1)) + 1).cast("int").alias("lines"),
    )
    lines = assign_consecutive_ids(orders.select("id", "lines"), ["id"], "first_item", weight="lines")
    lines = lines.select(F.col("id").alias("order_id"), "first_item", F.posexplode(_drawn_products(seed + 44, n_products)).alias("nth", "no"))
    lines = lines.select("order_id", (F.col("first_item") + F.col("nth")).alias("id"), "no")
    lines = lines.join(broadcast_if_small(products.withColumnRenamed("id", "product_id")), "no")
    tables = {
        "shop_customers": customers,
        "shop_addresses": _addresses(customers, seed),
        "shop_products": product_catalog.withColumn("created_at", F.lit(END.replace(year=END.year - YEARS)).cast("timestamp_ntz")),
        "document_types": spark.createDataFrame(list(config.DOCUMENT_TYPES), "id bigint, name string"),
        "shop_orders": orders.join(broadcast_if_small(customers.select("no", F.col("nif").alias("customer_nif"))), "no"),
        "shop_order_items": lines.withColumn("quantity", (seeded_index(seed + 45, "id", MOST_PIECES) + 1).cast("int")),
    }
    return {name: tables[name].select(*schemas.SOURCE_SCHEMAS[name].fieldNames()) for name in SHOP_TABLES}


def seed_relational_shop(customer_catalog: DataFrame, product_catalog: DataFrame, location: str, seed: int = 0) -> str:
    """Replace all tables of the shop below `location` by an invented one; returns the folder of the new tables.

    The new tables are written to a folder of their own and take effect
    together, by one small file; current_shop names the folder in effect.
    Earlier tables are not deleted, so whoever reads them is not disturbed.
    """
    spark = customer_catalog.sparkSession
    folder = new_run_folder(location)
    for name, table in invent_shop(customer_catalog, product_catalog, seed).items():
        write_table(table, f"{folder}/{name}.parquet")
    version = max((v for v, _ in published_versions(spark, location)), default=-1) + 1
    publish(spark, location, Published(folder, version=version))
    return folder


def current_shop(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """The tables of the shop that was last seeded below `location`."""
    folder = published(spark, location).run
    return {name: read_source_table(spark, folder, name) for name in SHOP_TABLES}
