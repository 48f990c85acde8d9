"""Customers whose name and e-mail no store recorded, on made-up till rows."""

import pyarrow.parquet as pq
import pytest
from compare import compare, duckdb_over
from golden import N4, golden_sources

from starmart import jobs
from starmart.plans import mart as mart_plan
from starmart.plans.reference_sql import REFERENCE_SQL, SOURCE_TABLES

TILL = [
    ("1", "Pão", "1", "3.00", "2025-01-15", "Zé Lima", "ze@x.pt", "AAA111", str(N4)),
    ("2", "Pão", "2", "3.00", "2025-01-16", None, None, "AAA111", "999999981"),
    ("3", "Pão", "3", "3.00", "2025-01-17", None, None, "AAA111", "999999982"),
]
LATER = [("4", "Pão", "1", "3.00", "2025-01-18", None, None, "AAA111", "999999983")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The source tables as files."""
    path, src = tmp_path_factory.mktemp("nameless"), golden_sources(spark, TILL)
    for name in SOURCE_TABLES:
        if hasattr(src, name):
            pq.write_table(getattr(src, name).toArrow(), path / f"{name}.parquet")
    return str(path)


def test_the_plain_load_refuses_them(spark, scratch):
    with pytest.raises(mart_plan.LoadError, match="not_null"):
        mart_plan.build_mart(spark, golden_sources(spark, TILL), scratch)
    assert mart_plan.published_versions(spark, scratch) == []


REPORTS = """
check_columns check_unique_keys check_references dimension_members fact_sales denormalized_sales top_customers
basket_size_by_store customer_address_on_date customer_retention dice_store_product_by_month dice_store_type_by_month
document_type_share drill_down_quarter drill_down_day drill_down_year export_pivot_csv
""".split()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_cover_them(spark, folder, name):
    con = duckdb_over(folder, [t for t in SOURCE_TABLES if not t.endswith(("catalog", "arrivals"))])
    problem = compare(getattr(jobs, name)(spark, folder), con, REFERENCE_SQL[name])
    assert problem is None, problem


def test_checks_report_what_is_missing(spark, folder):
    columns = {tuple(r) for r in jobs.check_columns(spark, folder).collect()}
    assert columns == {("d_customers", "name", "not_null", 2), ("d_customers", "email", "not_null", 2)}
    assert [tuple(r) for r in jobs.check_unique_keys(spark, folder).collect()] == [("d_customers", "email", None, 2)]


def test_estimates_cover_them(spark, folder):
    top = {r["sku"]: r["approx_lines"] for r in jobs.approx_top_skus(spark, folder).collect()}
    assert top == {"AAA111": 6, "BBB222": 1, "CCC333": 3}
    medians = {r["store_id"]: r["approx_median"] for r in jobs.approx_median_line_amount_by_store(spark, folder).collect()}
    assert medians == {1: 5, 2: 4, 3: 6}
    assert jobs.forecast_product_demand(spark, folder).count() > 0
