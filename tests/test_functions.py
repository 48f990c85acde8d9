"""Scalar rules: parsing, rounding, labels and e-mail handling."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart import functions as X
from starmart.plans.prepare import rescale_text_price


def one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [("3", 3), ("3.7", 3), ("3.0", 3), ("  -5x", -5), ("+7", 7), ("x3", None), ("", None), (None, None), ("- 3", None)],
)
def test_parse_int(spark, text, expected):
    assert one(spark, lambda c: X.parse_int(c, "int"), text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2,50", Decimal("2.00")),
        ("2.50", Decimal("2.50")),
        ("3.", Decimal("3.00")),
        (".5", Decimal("0.50")),
        (" 1.005", Decimal("1.01")),
        ("-1.255", Decimal("-1.26")),
        ("abc", None),
        (None, None),
    ],
)
def test_parse_decimal(spark, text, expected):
    assert one(spark, X.parse_decimal, text) == expected


@pytest.mark.parametrize(
    "text, expected", [("10.45", "1.05"), ("3.00", "0.30"), ("2,50", "0.20"), ("14.45", "1.45"), ("x", None)]
)
def test_rescale_is_exact_half_up(spark, text, expected):
    assert one(spark, rescale_text_price, text) == expected


def test_round_money_uses_shortest_decimal_text(spark):
    assert one(spark, X.round_money, 2.675, "double") == Decimal("2.68")
    assert one(spark, X.round_money, 1.005, "double") == Decimal("1.01")


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-12-31", dt.date(2024, 12, 31)),
        ("1/5/2021", dt.date(2021, 1, 5)),
        ("01/05/2021", dt.date(2021, 1, 5)),
        ("12/31/2024", dt.date(2024, 12, 31)),
        ("2021-02-30", None),
        ("2021-1-5", None),
        ("31/12/2024", None),
        ("2024-12-31 ", None),
        (None, None),
    ],
)
def test_parse_sale_date(spark, text, expected):
    assert one(spark, X.parse_sale_date, text) == expected


def test_iso_date_is_strict(spark):
    assert one(spark, X.parse_iso_date, "1/5/2021") is None
    assert one(spark, X.parse_iso_date, "2025-01-15") == dt.date(2025, 1, 15)


@pytest.mark.parametrize(
    "email, masked", [("ana@x.pt", "ana***@x.pt"), ("jo@x.pt", "jo***@x.pt"), ("zeca", "zec***@"), ("a@b@c", "a***@b@c")]
)
def test_mask_email(spark, email, masked):
    assert one(spark, X.mask_email, email) == masked


def test_tag_email_splits_at_first_at(spark):
    df = spark.createDataFrame([("ana@x.pt", 100000003), ("a@b@c", 1), ("none", 2)], "e string, n bigint")
    got = [r[0] for r in df.select(X.tag_email("e", "n")).collect()]
    assert got == ["ana+100000003@x.pt", "a+1@b@c", "none+2@"]


def test_labels(spark):
    d = dt.date(2024, 12, 31)
    assert one(spark, X.day_label, d, "date") == "31/12/2024"
    assert one(spark, X.month_label, dt.date(2025, 1, 2), "date") == "01/2025"
    assert one(spark, X.year_label, d, "date") == "2024"
    assert one(spark, X.quarter_label, d, "date") == "2024-Q4"
    assert one(spark, X.quarter_label, dt.date(2025, 2, 1), "date") == "2025-Q1"
    assert one(spark, X.trailing_start, dt.date(2025, 12, 31), "date") == dt.date(2024, 12, 31)


def test_format_eur(spark):
    assert one(spark, X.format_eur, Decimal("1234.5"), "decimal(18,2)") == "1234.50 €"


def test_or_default_keeps_empty_string(spark):
    assert one(spark, lambda c: X.or_default(c, "Não Especificado"), None) == "Não Especificado"
    assert one(spark, lambda c: X.or_default(c, "Não Especificado"), "") == ""


def test_email_key_is_unicode_lower_only(spark):
    assert one(spark, X.email_key, " ÁNA@X.PT") == " ána@x.pt"


def test_prices_of_any_length_give_a_value_or_null(spark):
    from starmart.functions import parse_decimal
    from starmart.plans.prepare import rescale_text_price

    df = spark.createDataFrame([("123456789.50",), ("9" * 20,), ("9" * 60,), ("2,50",)], "t string")
    got = df.select(parse_decimal("t").cast("string"), rescale_text_price("t")).collect()
    assert [tuple(r) for r in got] == [
        ("123456789.50", "12345678.95"),
        (None, None),
        (None, None),
        ("2.00", "0.20"),
    ]
