"""File sources and sinks: the till CSV, JSON-lines documents and catalogs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart import schemas


def read_sales_csv(
    spark: SparkSession,
    path: str,
    columns: tuple[str, ...] = schemas.RECEIPT_COLUMNS,
    *,
    multi_line: bool = True,
) -> DataFrame:
    """Read a till export CSV with a header, keeping every field as text.

    Columns are taken by header name, never by position; blank lines are
    skipped. Quoted fields may hold commas, doubled quotes and line breaks.
    `multi_line=False` makes large files splittable when no field spans lines.
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("inferSchema", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"till export lacks columns {missing}")
    return raw.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in columns])


def read_order_documents(spark: SparkSession, path: str, schema: StructType = schemas.ORDER_DOCS) -> DataFrame:
    """Read order documents exported as JSON lines with the declared nested schema."""
    return spark.read.schema(schema).json(path)


def read_catalog(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a catalog file holding one JSON array of records."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def write_documents(df: DataFrame, path: str, mode: str = "errorifexists", *, compression: str = "none") -> None:
    """Write nested documents as JSON lines.

    With `compression="gzip"` files take a fraction of the space, and each is read by one task.
    """
    df.write.mode(mode).json(path, compression=compression)


def export_csv(
    df: DataFrame,
    path: str,
    header: list[str] | None = None,
    *,
    single_file: bool = False,
    mode: str = "errorifexists",
) -> None:
    """Write UTF-8 CSV with a header row; fields with commas, quotes or line breaks are quoted.

    Spaces around a value are kept.

    `header` renames the columns in order. `single_file=True` writes one part
    file and is meant for small, bounded results such as a pivot.
    """
    out = df
    if header is not None:
        out = df.toDF(*header)
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def write_table(
    df: DataFrame,
    path: str,
    *,
    partition_by: str | list[str] | None = None,
    sort_within: list[str] | None = None,
    bloom_filters: Sequence[str] = (),
    mode: str = "errorifexists",
) -> None:
    """Write a table as Parquet, optionally partitioned and sorted within files.

    Sorting within files keeps Parquet row-group statistics tight for the
    sort columns, so range filters on them skip row groups. Bloom filters do
    the same for filters on single values of columns that are spread over the files.
    """
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    w = out.write.mode(mode)
    for column in bloom_filters:
        w = w.option(f"parquet.bloom.filter.enabled#{column}", True)
        w = w.option(f"parquet.bloom.filter.adaptive.enabled#{column}", True)
    if partition_by:
        w = w.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    w.parquet(path)
