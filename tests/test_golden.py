"""The hand-worked fixture: dimensions, fact lines and every report over them."""

import datetime as dt
from decimal import Decimal

import pytest
from golden import N1, N3, N4, golden_sources

from starmart.plans import cube, mart as mart_plan, reports
from starmart.plans.dimensions import dim_date


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    src = golden_sources(spark)
    location = str(tmp_path_factory.mktemp("golden-mart"))
    mart_plan.build_mart(spark, src, location)
    return src, location, mart_plan.read_mart(spark, location)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_dates_include_days_without_lines(built):
    _, _, mart = built
    got = rows(mart.d_dates.orderBy("id").select("id", "date"))
    days = ["2024-12-31", "2025-01-02", "2025-01-15", "2025-02-10", "2025-04-01"]
    assert got == [(i + 1, dt.date.fromisoformat(d)) for i, d in enumerate(days)]


def test_customers_precedence_and_email_rewrite(built):
    _, _, mart = built
    got = rows(mart.d_customers.orderBy("id").select("id", "nif", "name", "email", "phone"))
    assert got == [
        (1, N1, "Ana Silva", "ana@x.pt", "+351910000001"),
        (2, 100000002, "Rui Costa", "rui@x.pt", "+351910000002"),
        (3, N3, "Eva Reis", "ana+100000003@x.pt", None),
        (4, N4, "Zé Lima", "ze@x.pt", None),
    ]
    load_ts = dt.datetime(2026, 1, 1)
    assert [r[0] for r in mart.d_customers.orderBy("id").select("registered_at").collect()][2:] == [load_ts, load_ts]


def test_address_history(built):
    _, _, mart = built
    got = rows(mart.d_customer_addresses.orderBy("id").select("address", "created_at", "customer_id"))
    assert got == [
        ("Rua A", dt.datetime(2023, 1, 1), 1),
        ("Rua B", dt.datetime(2023, 6, 1), 1),
        ("Rua A", dt.datetime(2024, 1, 1), 1),
        ("Rua C", dt.datetime(2025, 2, 10), 3),
    ]


def test_products_whole_record_wins(built):
    _, _, mart = built
    got = rows(mart.d_products.orderBy("id").select("id", "sku", "price", "material"))
    assert got == [
        (1, "AAA111", Decimal("2.00"), None),
        (2, "BBB222", Decimal("5.00"), None),
        (3, "EEE555", Decimal("1.00"), None),
        (4, "CCC333", Decimal("4.00"), "Milho"),
        (5, "DDD444", Decimal("1.50"), None),
    ]


def test_fact_lines_and_document_numbers(built):
    _, _, mart = built
    got = sorted((r["document_num"] - 100_000_000, r["total_amount"]) for r in mart.sales.collect())
    expected = sorted(
        (n, Decimal(a))
        for n, amounts in {0: [4, 5], 2: [6], 3: [5], 4: [4, 8], 5: [4], 6: [3, 3], 7: [5]}.items()
        for a in amounts
    )
    assert got == expected
    assert [r[0] for r in mart.sales.orderBy("id").select("id").collect()] == list(range(1, 11))
    assert sum(a for _, a in got) == Decimal("47.00")


def test_sales_by_store(built):
    _, _, mart = built
    assert rows(reports.sales_by_store(mart)) == [
        ("Aroma da Sé", "Lisboa", 21.0, 4),
        ("Doce Norte", "Viseu", 15.0, 3),
        ("Pastel & Tradição", "Coimbra", 11.0, 3),
    ]


def test_sales_by_document_type(built):
    _, _, mart = built
    assert rows(reports.sales_by_document_type(mart)) == [
        ("Recibo", 23.0, 5),
        ("Fatura", 14.0, 3),
        ("Fatura Simplificada", 10.0, 2),
    ]


def test_top_products(built):
    _, _, mart = built
    got = [(r["sku"], r["total_sales"], r["total_quantity"], r["avg_price"]) for r in reports.top_products(mart).collect()]
    assert got == [("AAA111", 18.0, 8, 2.375), ("CCC333", 16.0, 4, 4.0), ("DDD444", 8.0, 6, 1.375), ("BBB222", 5.0, 1, 5.0)]


def test_top_customers_masks_after_ranking(built):
    _, _, mart = built
    got = [(r["name"], r["email"], r["total_sales"], r["num_transactions"]) for r in reports.top_customers(mart).collect()]
    assert got == [
        ("Ana Silva", "ana***@x.pt", 19.0, 4),
        ("Eva Reis", "ana***@x.pt", 16.0, 3),
        ("Rui Costa", "rui***@x.pt", 6.0, 1),
        ("Zé Lima", "ze***@x.pt", 6.0, 2),
    ]


def test_time_series_and_summary(built):
    _, _, mart = built
    assert [(r[0], r[1]) for r in reports.sales_by_period(mart, "month").collect()] == [
        ("12/2024", 9.0), ("01/2025", 17.0), ("02/2025", 4.0), ("04/2025", 17.0)
    ]
    assert rows(reports.period_summary(mart, "month")) == [(47.0, 11.75, 17.0, "01/2025")]
    assert rows(cube.drill_down(mart, "quarter")) == [("2024-Q4", 9.0), ("2025-Q1", 21.0), ("2025-Q2", 17.0)]
    assert rows(cube.slice_cube(mart, "year", 2025)) == [("01/2025", 17.0), ("02/2025", 4.0), ("04/2025", 17.0)]


def test_dice_and_material(built):
    _, _, mart = built
    assert rows(cube.dice_cube(mart, [("store", "Aroma da Sé"), ("document_type", "Recibo")])) == [("04/2025", 12.0)]
    assert rows(cube.rollup_material(mart)) == [("Não Especificado", 31.0, 3), ("Milho", 16.0, 1)]
    with pytest.raises(ValueError):
        cube.dice_cube(mart, [("store", "Aroma da Sé"), ("store", "Doce Norte")])


def test_wide_pivot_sorts_months_as_text(built):
    _, _, mart = built
    wide = cube.pivot_wide(cube.pivot_long(mart, "store", "month"))
    assert wide.columns == ["row_dim", "01/2025", "02/2025", "04/2025", "12/2024"]
    assert rows(wide) == [
        ("Aroma da Sé", 5.0, 4.0, 12.0, 0.0),
        ("Doce Norte", 6.0, 0.0, 0.0, 9.0),
        ("Pastel & Tradição", 6.0, 0.0, 5.0, 0.0),
    ]


def test_date_ranges(built):
    _, _, mart = built
    assert rows(reports.sales_by_store_in_range(mart, dt.date(2030, 1, 1), dt.date(2030, 12, 31))) == []
    assert len(rows(reports.sales_by_store_in_range(mart, dt.date(2030, 1, 1), dt.date(2030, 12, 31), "all"))) == 3
    assert rows(reports.sales_by_store_in_range(mart, dt.date(2025, 1, 2), dt.date(2025, 1, 2), "all")) == []
    assert rows(reports.sales_by_store_in_range(mart, dt.date(2025, 2, 1), dt.date(2025, 1, 1))) == []


def test_date_id_bounds(built):
    src, _, _ = built
    days = dim_date(src)
    assert rows(reports.date_id_bounds(days, dt.date(2025, 1, 1), dt.date(2025, 3, 1))) == [(2, 4)]
    assert rows(reports.date_id_bounds(days, dt.date(2030, 1, 1), dt.date(2030, 3, 1))) == [(None, None)]


def test_blank_till_sku_fails_the_load(spark, tmp_path):
    bad = [("1", "Pão CSV", "1", "3.00", "2025-01-15", "Zé Lima", "ze@x.pt", "", str(N4))]
    src = golden_sources(spark, bad)
    with pytest.raises(mart_plan.LoadError, match="blank_sku"):
        mart_plan.build_mart(spark, src, str(tmp_path / "mart"))
    assert not (tmp_path / "mart" / "_published").exists()


def test_rerun_gives_identical_mart(spark, built, tmp_path):
    src, _, first = built
    mart_plan.build_mart(spark, src, str(tmp_path / "again"))
    second = mart_plan.read_mart(spark, str(tmp_path / "again"))
    for name, df in first.tables().items():
        a = sorted(map(tuple, df.collect()), key=str)
        b = sorted(map(tuple, second.tables()[name].collect()), key=str)
        assert a == b, name


def test_sales_by_city_uses_the_address_in_force(built):
    from starmart.plans import geography

    _, _, mart = built
    assert rows(geography.sales_by_city(mart)) == [("Viseu", 19.0, 1), ("Lisboa", 16.0, 1), (None, 12.0, 2)]


def test_address_on_date(built):
    from starmart.plans import geography

    _, _, mart = built
    got = rows(geography.customer_address_on_date(mart, dt.date(2024, 6, 1)).select("nif", "address", "since"))
    assert got == [(N1, "Rua A", dt.datetime(2024, 1, 1))]
    later = {r["nif"]: r["city"] for r in geography.customer_address_on_date(mart, dt.date(2025, 12, 31)).collect()}
    assert later == {N1: "Viseu", N3: "Lisboa"}


def test_basket_size_by_store(built):
    from starmart.plans import geography

    _, _, mart = built
    assert rows(geography.basket_size_by_store(mart)) == [
        ("Aroma da Sé", "Lisboa", 3, 7.0, 4 / 3),
        ("Doce Norte", "Viseu", 2, 7.5, 1.5),
        ("Pastel & Tradição", "Coimbra", 2, 5.5, 1.5),
    ]
