"""The invented shop: its numbers, its spread, and the same rows for the same seed."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.plans import mart as mart_plan
from starmart.plans import seeding
from starmart.sources import Sources, read_source_table


@pytest.fixture(scope="module")
def catalogs(spark, data_dir):
    return [read_source_table(spark, f"{data_dir}/sf0.001", name) for name in ("customer_catalog", "product_catalog")]


@pytest.fixture(scope="module")
def shop(spark, catalogs, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("shop"))
    seeding.seed_relational_shop(*catalogs, location, seed=3)
    return location, seeding.current_shop(spark, location)


def test_customers_come_from_the_catalog_or_are_new(catalogs, shop):
    known = {r["nif"] for r in catalogs[0].collect()}
    found = shop[1]["shop_customers"].collect()
    nifs = {r["nif"] for r in found}
    assert len(found) == len(nifs) == len(known) == len({r["email"] for r in found})
    assert len(nifs & known) == int(0.7 * len(known)) and all(10**8 <= n < 10**9 for n in nifs)
    held = defaultdict(list)
    for r in shop[1]["shop_addresses"].collect():
        held[r["customerNif"]].append(r["created_at"])
    assert all(min(held[r["nif"]]) == r["registered_at"] for r in found)
    assert 0 < sum(len(v) > 1 for v in held.values()) <= 0.2 * len(known) and max(map(len, held.values())) <= 4


@pytest.mark.parametrize("products", [None, 12, 3])
def test_orders_have_different_products_and_gapless_numbers(catalogs, products):
    customers, catalog = catalogs
    tables = seeding.invent_shop(customers, catalog if products is None else catalog.orderBy("id").limit(products), seed=5)
    orders, items = tables["shop_orders"].collect(), tables["shop_order_items"].collect()
    assert sorted(r["id"] for r in orders) == list(range(1, 10 * customers.count() + 1))
    assert sorted(r["id"] for r in items) == list(range(1, len(items) + 1))
    held = defaultdict(list)
    for r in items:
        held[r["order_id"]].append(r["product_id"])
    assert set(held) == {r["id"] for r in orders}
    most = min(10, products or 10)
    assert all(len(set(p)) == len(p) for p in held.values()) and {len(p) for p in held.values()} == set(range(1, most + 1))
    assert len(items) / len(orders) == pytest.approx((1 + most) / 2, rel=0.1)
    assert sum(r["quantity"] for r in items) / len(items) == pytest.approx(3, rel=0.1)
    types = Counter(r["document_type_id"] for r in orders)
    assert set(types) == {1, 2, 3} and max(types.values()) < 0.4 * len(orders)
    assert all(2021 <= r["created_at"].year <= 2025 for r in orders)


def test_a_new_shop_replaces_the_old_one(spark, catalogs, shop):
    location, before = shop
    rows = {name: sorted(map(str, table.collect())) for name, table in before.items()}
    seeding.seed_relational_shop(*catalogs, location, seed=4)
    other = seeding.current_shop(spark, location)
    assert sorted(map(str, other["shop_orders"].collect())) != rows["shop_orders"]
    assert sorted(map(str, before["shop_orders"].collect())) == rows["shop_orders"]  # old readers go on
    seeding.seed_relational_shop(*[c.repartition(3) for c in catalogs], location, seed=3)
    again = seeding.current_shop(spark, location)
    assert {name: sorted(map(str, table.collect())) for name, table in again.items()} == rows


def test_a_seeded_shop_can_be_loaded(spark, shop, scratch):
    empty = {name: spark.createDataFrame([], schemas.SOURCE_SCHEMAS[name]) for name in ("order_docs", "receipt_export")}
    mart = mart_plan.build_mart(spark, Sources(**shop[1], **empty), scratch)
    assert mart.sales.count() == shop[1]["shop_order_items"].count()


def test_empty_catalogs_give_an_empty_shop(catalogs):
    customers, products = catalogs
    assert seeding.invent_shop(customers, products.limit(0))["shop_orders"].count() == 0
    empty = seeding.invent_shop(customers.limit(0), products)
    assert [empty[n].count() for n in ("shop_customers", "shop_addresses", "shop_orders", "shop_order_items")] == [0] * 4
    assert empty["shop_products"].agg(F.count("sku")).first()[0] == products.count()
