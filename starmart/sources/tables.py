"""Reading the three stores' tables with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas


def read_source_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one Parquet source table `name` below `location` with its declared schema.

    Columns are matched by name, so a file with reordered columns reads the same.
    """
    schema = schemas.SOURCE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(f"{location.rstrip('/')}/{name}.parquet")
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_relational(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Scan a table of the relational shop database over JDBC.

    With a numeric `partition_column` and bounds, Spark splits the scan into
    `num_partitions` range queries that run in parallel instead of paging.
    """
    if partition_column is not None:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=properties or {},
        )
    return spark.read.jdbc(url, table, properties=properties or {})


@dataclass(frozen=True)
class Sources:
    """The raw inputs of one load: six relational tables, the documents and the till export."""

    shop_customers: DataFrame
    shop_addresses: DataFrame
    shop_products: DataFrame
    document_types: DataFrame
    shop_orders: DataFrame
    shop_order_items: DataFrame
    order_docs: DataFrame
    receipt_export: DataFrame


def read_sources(spark: SparkSession, location: str) -> Sources:
    """Read the eight source tables of a load from Parquet files below `location`."""
    return Sources(**{name: read_source_table(spark, location, name) for name in Sources.__dataclass_fields__})
