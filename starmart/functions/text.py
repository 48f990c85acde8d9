"""Text rules: names, e-mail masking, tagging and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space, stray spaces and case kept."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def email_local(email: Column | str) -> Column:
    """Text before the first '@' (the whole text when there is none)."""
    return F.substring_index(_col(email), "@", 1)


def email_host(email: Column | str) -> Column:
    """Text after the first '@'; empty when there is none."""
    e = _col(email)
    at = F.instr(e, "@")
    return F.when(at > 0, e.substr(at + 1, F.length(e))).otherwise(F.lit(""))


def mask_email(email: Column | str) -> Column:
    """Up to three leading characters of the local part, '***@', then the host."""
    e = _col(email)
    return F.concat(F.substring(email_local(e), 1, 3), F.lit("***@"), email_host(e))


def tag_email(email: Column | str, suffix: Column | str) -> Column:
    """'local+suffix@host', split at the first '@'."""
    e = _col(email)
    return F.concat(email_local(e), F.lit("+"), _col(suffix).cast("string"), F.lit("@"), email_host(e))


def email_key(email: Column | str) -> Column:
    """Lower-cased e-mail, nothing else changed."""
    return F.lower(_col(email))


def or_default(value: Column | str, label: str) -> Column:
    """Replace null (only null, not the empty string) by a label."""
    return F.coalesce(_col(value), F.lit(label))
