"""Fixed configuration of the mart: stores, document types and load defaults."""

from __future__ import annotations

import datetime as dt

# The three stores, in precedence order: the relational shop database (1),
# the order-document store (2) and the till export (3). (id, name, location).
STORES = (
    (1, "Doce Norte", "Viseu"),
    (2, "Aroma da Sé", "Lisboa"),
    (3, "Pastel & Tradição", "Coimbra"),
)

RELATIONAL_STORE = 1
DOCUMENT_STORE = 2
TILL_STORE = 3

# Document types of the mart: (id, name).
DOCUMENT_TYPES = (
    (1, "Fatura"),
    (2, "Recibo"),
    (3, "Fatura Simplificada"),
)

# Document codes used by the order documents, mapped to document type ids.
DOCUMENT_CODES = (
    ("fatura", 1),
    ("recibo", 2),
    ("fatura_simplificada", 3),
)

# Till lines are always receipts.
TILL_DOCUMENT_TYPE = 2

# First document number of the counter shared by the three stores.
FIRST_DOCUMENT_NUMBER = 100_000_000

# Registration time given to customers that only the document or till stores know.
DEFAULT_LOAD_TS = dt.datetime(2026, 1, 1, 0, 0, 0)

# Category shown for products without a material.
UNSPECIFIED_MATERIAL = "Não Especificado"

# Limits of the dashboard views.
PERIOD_LIMIT = 100
MEMBER_LIMIT = 100
TOP_N = 10
