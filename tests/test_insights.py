"""Products bought together, returning customers and demand, on small marts and on made-up sales."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from compare import compare, duckdb_over
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import baskets, demand, retention
from starmart.plans.reference_sql import REFERENCE_SQL

START = dt.date(2025, 12, 4)


@pytest.fixture(scope="module")
def mart(spark, data_dir):
    return jobs.mart_for(spark, f"{data_dir}/sf0.001")


@pytest.mark.parametrize("name", ["products_bought_together", "customer_retention", "restate_closed_months"])
def test_larger_tables_match_reference_sql(spark, data_dir, name):
    location = f"{data_dir}/sf0.01"
    assert compare(getattr(jobs, name)(spark, location), duckdb_over(location), REFERENCE_SQL[name]) is None


def test_pairs_of_a_basket_with_very_many_products(spark, mart, monkeypatch):
    """Baskets that are dealt to several tasks give each pair once."""
    monkeypatch.setattr(baskets, "WHOLE_BASKET", 4)
    rng = random.Random(1)
    made = [(i, sorted(rng.sample(range(40), n))) for i, n in enumerate([1, 2, 4, 5, 9, 40, 3, 8])]
    found = baskets._pairs(spark.createDataFrame(made, "document_num bigint, items array<int>")).collect()
    assert Counter(map(tuple, found)) == Counter(p for _, items in made for p in combinations(items, 2))


def test_rare_products_have_no_rules(spark, mart):
    skus = {r["id"]: r["sku"] for r in mart.d_products.limit(5).collect()}
    a, b, c, d, e = skus
    rows = [(n, p) for n in range(1998) for p in ((a, b) if n % 2 else (a,))] + [(0, a), (0, c), (0, d), (1, c), (1, d), (2, d), (3, e)]
    sales = spark.createDataFrame(rows, "document_num bigint, product_id int")
    found = {(r["sku"], r["other_sku"]): tuple(r)[2:] for r in baskets.products_bought_together(mart, sales).collect()}
    names = [(a, b), (a, c), (a, d), (c, d)]
    assert set(found) == {(skus[x], skus[y]) for pair in names for x, y in (pair, pair[::-1])}
    assert found[skus[c], skus[d]] == (2, 2 / 1998, 1.0, pytest.approx(1998 / 3))
    assert found[skus[d], skus[c]][2] == pytest.approx(2 / 3)


def test_retention_laws(mart):
    found = retention.customer_retention(mart).collect()
    assert all(r["retention"] == 1 for r in found if r["months_since"] == 0)
    total = mart.sales.agg(F.sum("total_amount")).first()[0]
    assert sum(Decimal(str(r["total_sales"])) for r in found) == total


def expected_forecasts(mart):
    """The same forecast in numpy, from the lines."""
    series = defaultdict(lambda: np.zeros(26))
    for r in mart.sales.where(F.col("sale_date") < START).select("store_id", "product_id", "quantity", "sale_date").collect():
        age = ((START - r["sale_date"]).days - 1) // 28
        series[r["store_id"], r["product_id"]][min(age, 25)] += r["quantity"] if age < 26 else 0
    table = np.array(list(series.values()))

    def signals(ahead):
        past = table[:, ahead + 1 :]
        return np.stack([past[:, 0], past[:, 12], past[:, :3].mean(1), past[:, :13].mean(1)], 1)

    x, y = np.concatenate([signals(t) for t in range(13)]), np.concatenate([table[:, t] for t in range(13)])
    prior = 1e-3 * np.trace(x.T @ x) / 4
    weights = np.linalg.solve(x.T @ x + prior * np.eye(4), x.T @ y + prior / 4)
    return dict(zip(series, np.maximum(signals(-1) @ weights, 0), strict=True))


def test_forecasts_follow_their_definition(mart):
    skus = {r["sku"]: r["id"] for r in mart.d_products.collect()}
    found = {(r["store_id"], skus[r["sku"]]): r["forecast_quantity"] for r in demand.forecast_product_demand(mart, START).collect()}
    want = expected_forecasts(mart)
    assert set(found) == set(want)
    assert all(found[k] == pytest.approx(want[k], abs=1e-6) for k in want)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecasts_beat_repeating_the_last_four_weeks(spark, data_dir, scale):
    mart = jobs.mart_for(spark, f"{data_dir}/{scale}")
    window = (F.col("sale_date") >= START - dt.timedelta(28)) & (F.col("sale_date") < START)
    last = mart.sales.where(window).join(mart.d_products.select(F.col("id").alias("product_id"), "sku"), "product_id")
    last = last.groupBy("store_id", "sku").agg(F.sum("quantity").alias("last"))
    found = demand.forecast_product_demand(mart, START).join(last, ["store_id", "sku"], "left").na.fill(0)
    errors = found.agg(*[F.sum((F.col(c) - F.col("actual_quantity")) ** 2) for c in ("forecast_quantity", "last")]).first()
    assert errors[0] < 0.9 * errors[1]


def test_later_lines_change_no_forecast(mart):
    def forecasts(sales):
        rows = demand.forecast_product_demand(mart, START, sales).collect()
        return {(r["store_id"], r["sku"]): r["forecast_quantity"] for r in rows}

    later = F.col("sale_date") >= START
    changed = mart.sales.withColumn("quantity", F.when(later, F.col("quantity") * 50).otherwise(F.col("quantity")))
    want = pytest.approx(forecasts(mart.sales.where(~later)))
    assert forecasts(mart.sales) == want and forecasts(changed) == want
    assert forecasts(mart.sales.limit(0)) == {}


WINDOW = dt.date(2025, 10, 3)
