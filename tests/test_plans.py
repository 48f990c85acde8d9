"""Physical plans: no Python row functions, no cartesian products, pushed-down filters."""

import datetime as dt

import pytest

from starmart import jobs
from starmart.plans import cube, prepare, reports
from starmart.sources import read_sources

REPORTS = [
    "sales_by_store",
    "sales_by_document_type",
    "top_products",
    "top_customers",
    "sales_by_month",
    "rollup_material",
    "rollup_location",
    "pivot_store_month_long",
    "pivot_product_year_long",
    "slice_customer_by_month",
    "dice_store_product_by_month",
    "drill_down_day",
    "denormalized_sales",
    "fact_sales",
    "dimension_members",
    "approx_top_skus",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def location(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_no_cartesian(spark, location, name):
    plan = plan_of(getattr(jobs, name)(spark, location))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_date_range_reaches_the_scan(spark, location):
    mart = jobs.mart_for(spark, location)
    df = reports.sales_by_store_in_range(mart, dt.date(2023, 3, 1), dt.date(2023, 5, 31))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sale_year" in plan
    assert "GreaterThanOrEqual(sale_date,2023-03-01)" in plan


def test_reports_aggregate_before_joining_dimensions(spark, location):
    mart = jobs.mart_for(spark, location)
    plan = plan_of(reports.top_customers(mart))
    join_at = plan.index("Join")
    assert "partial_sum(total_amount" in plan[join_at:], "fact must be summed per customer below the join"


def test_slice_by_year_needs_no_join(spark, location):
    mart = jobs.mart_for(spark, location)
    plan = plan_of(cube.slice_cube(mart, "year", 2024))
    assert "Join" not in plan
    assert "PartitionFilters: [isnotnull(sale_year" in plan


def test_numbering_never_funnels_rows_through_one_partition(spark, data_dir, scratch):
    from starmart.plans import dimensions, facts
    from starmart.sources import read_sources

    location = f"{data_dir}/sf0.001"
    mart = jobs.mart_for(spark, location)
    src = read_sources(spark, location)
    lines = facts.fact_lines(src, mart.d_dates, mart.d_customers, mart.d_products)
    lines.write.parquet(f"{scratch}/lines")
    staged = spark.read.parquet(f"{scratch}/lines")
    for df in (facts.number_fact_lines(staged), dimensions.dim_customer(src), dimensions.dim_product(src)):
        plan = plan_of(df)
        assert "SinglePartition" not in plan
        assert "Window" in plan


def test_nested_orders_shuffle_numbers_and_write_compressed_files(spark, location):
    src = read_sources(spark, location)
    docs = prepare.nest_orders(src.shop_orders, src.shop_order_items, src.shop_products, src.shop_customers)
    plan = docs._jdf.queryExecution().optimizedPlan().toString().splitlines()
    dealt = [i for i, line in enumerate(plan) if "RepartitionByExpression [order_id" in line]
    assert dealt and all("product_id" in plan[i + 1] and "sku" not in plan[i + 1] for i in dealt)
    files = jobs.nest_orders(spark, location).inputFiles()
    assert files and all(f.endswith(".json.gz") for f in files)
