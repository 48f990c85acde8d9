"""Every job with reference SQL returns what the SQL states, on the small and the odd tables."""

import pytest
from compare import compare, duckdb_over

from starmart import jobs
from starmart.plans.reference_sql import REFERENCE_SQL

# Jobs whose inputs are derived first live outside the library's job module.
NOT_IN_JOBS = {"append_new_products"}
ALL = sorted(n for n in REFERENCE_SQL if n not in NOT_IN_JOBS)

# On the odd tables (nulls, repeated rows and keys) these jobs must fail,
# because a source value they need cannot be parsed or resolved.
STRICT = {
    "dim_date",
    "dim_customer",
    "resolve_email_collisions",
    "dim_customer_address",
    "document_sales",
    "receipt_sales",
    "receipt_documents",
    "number_documents",
    "date_functions",
    "date_id_bounds",
    "stream_document_sales",
    "stream_receipt_sales",
    "stream_daily_store_totals",
    "restate_closed_months",
}
MART_BASED = {n for n in ALL if n not in STRICT} - {
    "first_seen_addresses",
    "new_addresses",
    "document_products",
    "dim_product",
    "relational_sales",
    "stream_relational_sales",
    "build_mart_with_quarantine",
    "order_lines",
    "explode_order_items",
    "type_receipt_lines",
    "conform_customers",
    "conform_products",
    "string_functions",
    "numeric_functions",
    "validate_sources",
    "customers_by_source_overlap",
    "rescale_prices",
    "key_pools",
    "dedupe_order_items",
    "initial_addresses",
    "dim_store",
    "dim_document_type",
}
LENIENT = sorted(set(ALL) - STRICT - MART_BASED)


@pytest.fixture(scope="module")
def small(data_dir):
    location = f"{data_dir}/sf0.001"
    return location, duckdb_over(location)


@pytest.fixture(scope="module")
def odd(data_dir):
    location = f"{data_dir}/odd"
    return location, duckdb_over(location)


@pytest.mark.parametrize("name", ALL)
def test_matches_reference_sql(spark, small, name):
    location, con = small
    problem = compare(getattr(jobs, name)(spark, location), con, REFERENCE_SQL[name])
    assert problem is None, problem


@pytest.mark.parametrize("name", LENIENT)
def test_odd_tables_match_reference_sql(spark, odd, name):
    location, con = odd
    problem = compare(getattr(jobs, name)(spark, location), con, REFERENCE_SQL[name])
    assert problem is None, problem


@pytest.mark.parametrize("name", sorted(STRICT | {"build_mart", "sales_by_store"}))
def test_odd_tables_fail_strict_jobs(spark, odd, name):
    location, _ = odd
    with pytest.raises(Exception):
        getattr(jobs, name)(spark, location).collect()


def test_odd_tables_report_every_problem(spark, odd):
    location, _ = odd
    problems = {r["problem"] for r in jobs.validate_sources(spark, location).collect()}
    assert {"bad_quantity", "bad_price", "bad_nif", "bad_date", "blank_sku", "bad_document_type"} <= problems
