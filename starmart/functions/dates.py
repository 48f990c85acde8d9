"""Date rules: parsing the source texts and the report labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
_US = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(text: Column | str) -> Column:
    """Strict yyyy-MM-dd; null for anything else, impossible days included."""
    t = _col(text)
    return F.when(t.rlike(_ISO), F.try_to_date(t, "yyyy-MM-dd"))


def parse_sale_date(text: Column | str) -> Column:
    """yyyy-MM-dd, else M/d/yyyy with optional leading zeros; null otherwise."""
    t = _col(text)
    return F.coalesce(parse_iso_date(t), F.when(t.rlike(_US), F.try_to_date(t, "M/d/yyyy")))


def iso_key(d: Column | str) -> Column:
    return F.date_format(_col(d), "yyyy-MM-dd")


def day_label(d: Column | str) -> Column:
    return F.date_format(_col(d), "dd/MM/yyyy")


def month_label(d: Column | str) -> Column:
    return F.date_format(_col(d), "MM/yyyy")


def year_label(d: Column | str) -> Column:
    return F.date_format(_col(d), "yyyy")


def quarter_label(d: Column | str) -> Column:
    """'2024-Q4': the year, '-Q' and ceiling(month / 3)."""
    c = _col(d)
    return F.concat(F.date_format(c, "yyyy"), F.lit("-Q"), F.quarter(c).cast("string"))


def trailing_start(d: Column | str, days: int = 365) -> Column:
    """First day of the trailing window that ends on `d`: `days` days earlier."""
    return F.date_sub(_col(d), days)
