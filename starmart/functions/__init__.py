"""Scalar Column expressions of the project: text, number and date rules.

Each function takes and returns pyspark Columns, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from starmart.functions.dates import (
    day_label,
    iso_key,
    month_label,
    parse_iso_date,
    parse_sale_date,
    quarter_label,
    trailing_start,
    year_label,
)
from starmart.functions.numbers import format_eur, parse_decimal, parse_int, round_money
from starmart.functions.text import (
    email_host,
    email_key,
    email_local,
    full_name,
    mask_email,
    or_default,
    tag_email,
)

__all__ = [
    "day_label",
    "email_host",
    "email_key",
    "email_local",
    "format_eur",
    "full_name",
    "iso_key",
    "mask_email",
    "month_label",
    "or_default",
    "parse_decimal",
    "parse_int",
    "parse_iso_date",
    "parse_sale_date",
    "quarter_label",
    "round_money",
    "tag_email",
    "trailing_start",
    "year_label",
]
