"""Sources and sinks: the three stores, the catalogs, and mart/file writers."""

from starmart.sources.files import (
    export_csv,
    read_catalog,
    read_order_documents,
    read_sales_csv,
    write_documents,
    write_table,
)
from starmart.sources.tables import Sources, read_relational, read_source_table, read_sources

__all__ = [
    "Sources",
    "export_csv",
    "read_catalog",
    "read_order_documents",
    "read_relational",
    "read_sales_csv",
    "read_source_table",
    "read_sources",
    "write_documents",
    "write_table",
]
