"""A ten-line, three-store fixture whose mart and reports are worked out by hand.

Names, e-mails and addresses are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from starmart import schemas
from starmart.sources import Sources

N1, N2, N3, N4 = 100000001, 100000002, 100000003, 100000004


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def golden_sources(spark: SparkSession, receipt_rows=None) -> Sources:
    def df(name, rows):
        return spark.createDataFrame(rows, schemas.SOURCE_SCHEMAS[name])

    customers = [
        (N1, "Ana", "Silva", "ana@x.pt", "+351910000001", ts("2023-01-01")),
        (N2, "Rui", "Costa", "rui@x.pt", "+351910000002", ts("2023-02-01")),
    ]
    addresses = [
        (1, "Rua A", "Viseu", "3500-001", ts("2023-01-01"), N1),
        (2, "Rua B", "Porto", "4000-001", ts("2023-06-01"), N1),
        (3, "Rua A", "Viseu", "3500-001", ts("2024-01-01"), N1),
    ]
    products = [
        (1, "AAA111", "Pão", "pão de trigo", 2.00, ts("2020-01-01")),
        (2, "BBB222", "Bolo", "bolo", 5.00, ts("2020-01-01")),
        (3, "EEE555", "Broa", "broa", 1.00, ts("2020-01-01")),
    ]
    orders = [
        (1, ts("2024-12-31 10:00:00"), N1, 1),
        (2, ts("2025-01-02 11:00:00"), N2, 2),
        (3, ts("2025-01-15 12:00:00"), N2, 3),
    ]
    items = [(1, 2, 1, 1), (2, 1, 2, 1), (3, 3, 1, 3)]
    pao = ("AAA111", "Pão", 2.50, "Trigo")
    tarte = ("CCC333", "Tarte", 4.00, "Milho")
    eva = (N3, "Eva Reis", "ana@x.pt", "Rua C", "Lisboa", "1000-001")
    docs = [
        ("000000000000000000000001", (N1, "Ana S.", "ana2@x.pt", "Rua A", "Viseu", "3500-001"), [(pao, 2)], 5.0,
         "2025-01-15", "fatura"),
        ("000000000000000000000002", eva, [(tarte, 1), (tarte, 2)], 12.0, "2025-04-01", "recibo"),
        ("000000000000000000000003", eva, [(tarte, 1)], 4.0, "2025-02-10", "fatura_simplificada"),
    ]
    till = receipt_rows or [
        ("1", "Pão CSV", "1", "3.00", "2025-01-15", "Zé Lima", "ze@x.pt", "AAA111", str(N4)),
        ("2", "Queque", "2", "1.50", "2025-01-15", "José Lima", "jose@x.pt", "DDD444", str(N4)),
        ("3", "Queque", "4", "1.25", "2025-04-01", "Outro", "o@x.pt", "DDD444", str(N1)),
    ]
    return Sources(
        shop_customers=df("shop_customers", customers),
        shop_addresses=df("shop_addresses", addresses),
        shop_products=df("shop_products", products),
        document_types=df("document_types", [(1, "Fatura"), (2, "Recibo"), (3, "Fatura Simplificada")]),
        shop_orders=df("shop_orders", orders),
        shop_order_items=df("shop_order_items", items),
        order_docs=df("order_docs", docs),
        receipt_export=df("receipt_export", till),
    )
