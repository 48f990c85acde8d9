"""Member filters and slices against brute-force computations over the same mart."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import cube


@pytest.fixture(scope="module")
def mart(spark, data_dir):
    return jobs.mart_for(spark, f"{data_dir}/sf0.001")


def brute_monthly(mart, table, fk, name):
    ids = {r["id"] for r in mart.tables()[table].where(F.col("name") == name).collect()}
    totals = defaultdict(float)
    for r in mart.sales.select(fk, "sale_date", "total_amount").collect():
        if r[fk] in ids:
            totals[(r["sale_date"].year, r["sale_date"].month)] += float(r["total_amount"])
    return [(f"{m:02d}/{y}", pytest.approx(t)) for (y, m), t in sorted(totals.items())][:100]


def test_slice_matches_names_with_apostrophes_literally(mart):
    names = [r["name"] for r in mart.d_customers.where(F.col("name").contains("'")).select("name").distinct().collect()]
    assert names, "the small tables hold names with apostrophes"
    for name in names[:3]:
        got = [tuple(r) for r in cube.slice_cube(mart, "customer", name).collect()]
        assert got == brute_monthly(mart, "d_customers", "customer_id", name)


def test_namesake_products_merge_in_a_slice(mart):
    top = (
        mart.d_products.groupBy("name").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "name").first()
    )
    got = [tuple(r) for r in cube.slice_cube(mart, "product", top["name"]).collect()]
    assert got == brute_monthly(mart, "d_products", "product_id", top["name"])


def test_unknown_member_gives_no_rows(mart):
    assert cube.slice_cube(mart, "customer", "Nobody At All").count() == 0


def test_pivot_needs_two_dimensions(mart):
    with pytest.raises(ValueError):
        cube.pivot_long(mart, "store", "store")
    with pytest.raises(ValueError):
        cube.pivot_long(mart, "store", "customer_city")


def test_unlimited_groupings_sum_to_the_same_total(mart):
    grand = float(mart.sales.agg(F.sum("total_amount")).first()[0])
    for df in (
        cube.drill_down(mart, "year"),
        cube.drill_down(mart, "quarter"),
        cube.rollup_material(mart),
        cube.rollup_location(mart),
        cube.pivot_long(mart, "product", "year"),
        cube.pivot_long(mart, "document_type", "month"),
    ):
        assert sum(r["total_sales"] for r in df.collect()) == pytest.approx(grand)


def test_star_join_keeps_every_line_and_joins_only_what_is_asked(mart):
    joined = cube.star_join(mart, ["store", "document_type", "month"])
    assert joined.count() == mart.sales.count()
    assert {"store", "document_type", "month"} <= set(joined.columns)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "d_products" not in plan and "d_customers" not in plan
    with pytest.raises(ValueError):
        cube.star_join(mart, ["store", "store"])
