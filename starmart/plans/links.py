"""People who are in the mart under several tax numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators import broadcast_if_small, connected_components
from starmart.session import staged

PHONE_DIGITS = 9


def contact_keys(email: str = "email", phone: str = "phone") -> Column:
    """What identifies a person beside the tax number: the e-mail without case and outer spaces, and the phone's last nine digits."""
    address = F.lower(F.trim(email))
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.array_compact(
        F.array(
            F.when(address != "", F.concat(F.lit("@"), address)),
            F.when(F.length(digits) >= PHONE_DIGITS, F.concat(F.lit("#"), F.right(digits, F.lit(PHONE_DIGITS)))),
        )
    )


def link_customer_records(customers: DataFrame) -> DataFrame:
    """Groups of customers (nif, email, phone) who share an e-mail or phone, directly or through others.

    (nif, group_nif, customers): the group's smallest NIF and its number of
    NIFs. Customers who share nothing have no row. Each is linked to the
    smallest NIF with the same key only, so a key that very many share gives
    as many links as it has customers.
    """
    keyed = staged(customers.select("nif", F.explode(contact_keys()).alias("key")), "contact-keys")
    first = keyed.groupBy("key").agg(F.min("nif").alias("first"), F.max("nif").alias("last")).where("first < last")
    links = keyed.join(staged(first, "shared-contacts"), "key").select(F.col("nif").alias("a"), F.col("first").alias("b"))
    found = staged(connected_components(links), "customer-groups")
    sizes = found.groupBy("component").agg((F.count(F.lit(1)) + 1).alias("customers"))
    smallest = found.select("component").distinct().select(F.col("component").alias("id"), "component")
    grouped = found.select("id", "component").unionByName(smallest).join(broadcast_if_small(staged(sizes, "group-sizes")), "component")
    return grouped.select(F.col("id").alias("nif"), F.col("component").alias("group_nif"), "customers")
