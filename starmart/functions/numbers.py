"""Number rules: leading-number parsing, cent rounding and euro formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# A leading integer: optional spaces, an optional sign, then digits.
_LEADING_INT = r"^\s*([+-]?[0-9]+)"
# A leading decimal number: optional spaces and sign, digits with an optional
# point and fraction, or a point and fraction. A decimal comma ends the number.
_LEADING_DECIMAL = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(text: Column | str, type_: str = "bigint") -> Column:
    """Leading integer of a text ('3.7' gives 3); null when there is none or it overflows."""
    return F.regexp_extract(_col(text), _LEADING_INT, 1).try_cast(type_)


def parse_decimal(text: Column | str, scale: int = 2, type_: str | None = None) -> Column:
    """Leading decimal number of a text, rounded half-up to `scale` places.

    '2,50' gives 2.00 because the comma ends the number; null when there is none
    or it does not fit `type_`, by default decimal(18, scale).
    """
    exact = F.regexp_extract(_col(text), _LEADING_DECIMAL, 1).try_cast("decimal(38,10)")
    return F.round(exact, scale).try_cast(type_ or f"decimal(18,{scale})")


def round_money(value: Column | str) -> Column:
    """Round to cents, half-up, as an exact decimal(18,2).

    Doubles are converted through their shortest decimal representation,
    so 2.675 becomes 2.68.
    """
    v = _col(value)
    return F.round(v.cast("decimal(38,10)"), 2).cast(MONEY)


def format_eur(value: Column | str) -> Column:
    """Two decimals, a point, no thousands separator, a space and the euro sign."""
    v = _col(value).cast("decimal(38,2)")
    return F.concat(v.cast("string"), F.lit(" €"))
