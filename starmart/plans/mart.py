"""The whole load: sources to a checked, published star schema.

A load writes every table to a fresh run folder below the mart location,
runs the source validation, the key-resolution gate and the integrity
checks, and only then publishes the run by adding a pointer to it. A failed
load publishes nothing and leaves earlier runs untouched; a rerun over the
same inputs writes identical tables, because every id follows a documented
order.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, fields
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import config, schemas
from starmart.operators import (
    ColumnRules,
    broadcast_if_small,
    check_columns,
    check_references,
    check_unique,
    unresolved_keys,
)
from starmart.operators.quality import SMALLINT_MAX, SMALLINT_MIN
from starmart.plans.conform import validate_sources
from starmart.plans.dimensions import (
    customer_members,
    dim_customer_address,
    dim_document_type,
    dim_store,
    number_customers,
    number_days,
    number_products,
    product_winners,
    sale_days,
)
from starmart.plans.facts import (
    FACT_KEY_CHECKS,
    fact_lines,
    number_fact_lines,
    numbered_documents,
    receipt_documents,
)
from starmart.sources import Sources, write_table


class LoadError(RuntimeError):
    """The sources or the built mart break a rule; nothing was published."""


@dataclass(frozen=True)
class Mart:
    """The seven tables of a published mart."""

    d_dates: DataFrame
    d_stores: DataFrame
    d_document_types: DataFrame
    d_customers: DataFrame
    d_customer_addresses: DataFrame
    d_products: DataFrame
    sales: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def register_views(self) -> None:
        """Expose the tables to SQL users as temporary views under their names."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)


UNIQUE_KEYS = (
    ("sales", ("id",)),
    ("d_dates", ("id",)),
    ("d_dates", ("year", "month", "day")),
    ("d_customers", ("id",)),
    ("d_customers", ("nif",)),
    ("d_customers", ("email",)),
    ("d_customer_addresses", ("id",)),
    ("d_stores", ("id",)),
    ("d_products", ("id",)),
    ("d_products", ("sku",)),
    ("d_document_types", ("id",)),
)

REFERENCES = (
    ("sales", "date_id", "d_dates"),
    ("sales", "customer_id", "d_customers"),
    ("sales", "store_id", "d_stores"),
    ("sales", "product_id", "d_products"),
    ("sales", "document_type_id", "d_document_types"),
    ("d_customer_addresses", "customer_id", "d_customers"),
)

_NULLABLE = {("d_customers", "phone"), ("d_products", "description"), ("d_products", "material")}


def _rules(table: str, max_length: dict[str, int], smallint: tuple[str, ...] = ()) -> ColumnRules:
    cols = [name for name, _ in schemas.MART_COLUMNS[table]]
    return ColumnRules(
        not_null=tuple(c for c in cols if (table, c) not in _NULLABLE),
        max_length=max_length,
        smallint=smallint,
    )


COLUMN_RULES = {
    "sales": _rules("sales", {}, ("quantity", "store_id", "document_type_id")),
    "d_dates": _rules("d_dates", {}, ("year", "month", "day")),
    "d_customers": _rules("d_customers", {"name": 64, "email": 320, "phone": 32}),
    "d_customer_addresses": _rules("d_customer_addresses", {"address": 128, "city": 40, "postal_code": 8}),
    "d_stores": _rules("d_stores", {"location": 128, "name": 64}, ("id",)),
    "d_products": _rules("d_products", {"sku": 64, "name": 64, "material": 64}),
    "d_document_types": _rules("d_document_types", {"name": 32}, ("id",)),
}


def check_unique_keys(mart: Mart) -> DataFrame:
    """Every mart key value held by two or more rows."""
    t = mart.tables()
    parts = [check_unique(t[table], table, keys) for table, keys in UNIQUE_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_mart_references(mart: Mart) -> DataFrame:
    """Mart rows whose foreign key points at no row of the referenced table."""
    t = mart.tables()
    parts = [check_references(t[child], child, col, t[parent]) for child, col, parent in REFERENCES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_mart_columns(mart: Mart) -> DataFrame:
    """Mart values that break the declared not-null, length or small-integer rules."""
    t = mart.tables()
    parts = [check_columns(t[table], table, rules) for table, rules in COLUMN_RULES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def integrity_problems(mart: Mart) -> DataFrame:
    """All three integrity checks in one shape, so a load runs them as one job.

    (check, table_name, subject, value, rows): check is 'unique_key',
    'reference' or 'column'; subject the key, column or column:rule; value the
    offending key value or missing reference (null for column rules).
    """
    unique = check_unique_keys(mart).select(
        F.lit("unique_key").alias("check"), "table_name", F.col("key_name").alias("subject"),
        F.col("key_value").alias("value"), "rows",
    )
    refs = check_mart_references(mart).select(
        F.lit("reference").alias("check"), "table_name", F.col("column_name").alias("subject"),
        F.col("missing_value").alias("value"), "rows",
    )
    cols = check_mart_columns(mart).select(
        F.lit("column").alias("check"), "table_name",
        F.concat("column_name", F.lit(":"), "rule").alias("subject"),
        F.lit(None).cast("string").alias("value"), "rows",
    )
    return unique.unionByName(refs).unionByName(cols)


# The integrity checks that stop a load unless it says otherwise.
CHECKS = ("unique_key", "reference", "column")


def stopping_problems(mart: Mart, checks: Sequence[str]) -> list[dict]:
    """The first problems of `mart` found by `checks`, those that stop a load.

    Rows without a value do not share a key: two customers whose e-mail nobody
    recorded are no duplicates. That the value is missing is up to the column check.
    """
    missing = (F.col("check") == "unique_key") & F.col("value").isNull()
    return _first_rows(integrity_problems(mart).where(F.col("check").isin(list(checks)) & ~missing))


def _typed(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(name).cast(type_).alias(name) for name, type_ in schemas.stored_columns(table)])


# Tables to which increments add rows.
GROWING_TABLES = ("d_dates", "d_customers", "d_customer_addresses", "d_products", "sales")
POINTER = (
    "run string, increments array<string>, batches array<string>, documents bigint, "
    "corrections array<string>, retired bigint, checks array<string>"
)


# Columns of the sales by whose single values slices filter.
SLICED = ("customer_id", "product_id")


def _write(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    write_table(df, path, partition_by=partition_by, bloom_filters=SLICED if partition_by else ())


def _first_rows(df: DataFrame, n: int = 20) -> list:
    return [r.asDict() for r in df.limit(n).collect()]


def _delete_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this load created itself."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


@dataclass(frozen=True)
class Published:
    """What readers see: a full load's folder, the folders that later increments add, and the ids of their batches.

    `documents` is how many document numbers were given out, and `version` how
    many states were published before this one. `corrections` are those of the
    increments that replace or remove earlier sale lines, and `retired` counts
    the ids of removed lines, which are not given out again. `checks` are the
    integrity checks that the full load had to pass; what is added later has to
    pass the same ones.
    """

    run: str
    increments: tuple[str, ...] = ()
    batches: tuple[str, ...] = ()
    documents: int = 0
    version: int = 0
    corrections: tuple[str, ...] = ()
    retired: int = 0
    checks: tuple[str, ...] = CHECKS


def stored_rows(spark: SparkSession, state: Published, name: str, *more: str) -> list[DataFrame]:
    """The rows of a table by the folder that holds them, with `more` columns of their files.

    Sale lines that a later correction replaced are left out, by a join with
    their ids that compaction makes unnecessary.
    """
    parts = []
    for folder in [state.run, *state.increments] if name in GROWING_TABLES else [state.run]:
        if name == "sales" and folder in state.corrections:
            replaced = broadcast_if_small(spark.read.schema("id bigint").parquet(f"{folder}/replaced_sales"))
            parts = [part.join(replaced, "id", "left_anti") for part in parts]
        parts.append(spark.read.schema(schemas.mart_ddl(name)).parquet(f"{folder}/{name}").select("*", *more))
    return parts


def read_tables(spark: SparkSession, state: Published) -> Mart:
    """Read the seven tables of a published state."""

    def read(name: str) -> DataFrame:
        rows = reduce(DataFrame.unionByName, stored_rows(spark, state, name))
        return rows.select(*[column for column, _ in schemas.MART_COLUMNS[name]])

    return Mart(**{name: read(name) for name in schemas.MART_TABLES})


def read_order_numbers(spark: SparkSession, state: Published) -> DataFrame:
    """(order_id, document_num) of all orders loaded from the relational shop, with lines or without."""
    folders = [f for f in (state.run, *state.increments) if f not in state.corrections]
    return spark.read.schema("order_id bigint, document_num bigint").parquet(*[f"{f}/order_documents" for f in folders])


def write_order_numbers(numbered_orders: DataFrame, folder: str) -> None:
    """Keep the document numbers of orders beside the tables of a load."""
    _write(numbered_orders.select(F.col("id").alias("order_id"), "document_num"), f"{folder}/order_documents")


def published_versions(spark: SparkSession, location: str) -> list[tuple[int, str]]:
    """Numbers and paths of the published states, the latest first."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{location.rstrip('/')}/_published")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = [f.getPath() for f in fs.listStatus(root)] if fs.exists(root) else []
    return sorted(((int(f.getName().split(".")[0]), f.toString()) for f in files), reverse=True)


def published(spark: SparkSession, location: str) -> Published:
    """The latest published state below a mart location."""
    for version, path in published_versions(spark, location):
        row = spark.read.schema(POINTER).json(path).first()
        if row is not None:  # else it is being written
            return Published(
                row["run"],
                tuple(row["increments"]),
                tuple(row["batches"]),
                row["documents"],
                version,
                tuple(row["corrections"] or ()),
                row["retired"] or 0,
                CHECKS if row["checks"] is None else tuple(row["checks"]),
            )
    raise LoadError(f"no published mart below {location}")


def publish(spark: SparkSession, location: str, state: Published) -> None:
    """Let readers see `state`, by one small file named for its version.

    A version is given out once: of two loads that follow the same state, the
    second to finish fails, and what it wrote stays unseen.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{location.rstrip('/')}/_published/{state.version:012d}.json")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path):
        raise LoadError(f"another load published version {state.version} first")
    row = {name: value for name, value in asdict(state).items() if name != "version"}
    out = fs.create(path, False)
    out.write(bytearray(json.dumps(row).encode()))
    out.close()
    if published(spark, location) != state:
        raise LoadError(f"another load published version {state.version} at the same time")


def new_run_folder(location: str) -> str:
    """An unused folder for the tables of a load."""
    return f"{location.rstrip('/')}/runs/{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"


def read_mart(spark: SparkSession, location: str) -> Mart:
    """The latest published mart below `location`."""
    state = published(spark, location)
    return read_tables(spark, state)


def read_load_counts(spark: SparkSession, location: str) -> DataFrame:
    """Control totals recorded by the latest published load."""
    state = published(spark, location)
    return spark.read.schema("table_name string, store_id smallint, row_count bigint").parquet(
        f"{[state.run, *state.increments][-1]}/_load_counts"
    )


def check_lines(lines: DataFrame) -> None:
    """Raise LoadError if staged fact_lines have keys without a match or quantities that the sales cannot hold."""
    misses = _first_rows(unresolved_keys(lines, FACT_KEY_CHECKS))
    if misses:
        raise LoadError(f"unresolved keys in sales: {misses}")
    out_of_range = lines.where((F.col("quantity") < SMALLINT_MIN) | (F.col("quantity") > SMALLINT_MAX))
    bad = _first_rows(out_of_range.select("store_id", "_ord_num", "_ord_txt", "_ord_pos", "quantity"))
    if bad:
        raise LoadError(f"quantities outside smallint: {bad}")


def last_ids(spark: SparkSession, location: str, state: Published) -> dict[str, int]:
    """The highest id of each table, from its rows: ids have no gaps but those of removed sale lines."""
    counts = {r["table_name"]: r["row_count"] for r in read_load_counts(spark, location).where("store_id is null").collect()}
    return counts | {"sales": counts["sales"] + state.retired}


def build_mart(
    spark: SparkSession,
    src: Sources,
    location: str,
    load_ts: dt.datetime = config.DEFAULT_LOAD_TS,
    *,
    checks: Sequence[str] = CHECKS,
    beside: Mapping[str, DataFrame] | None = None,
    before_publishing: Callable[[Mart], None] | None = None,
) -> Mart:
    """Run the whole load into a fresh run folder below `location` and publish it.

    Raises LoadError, publishing nothing, when a source value fails to parse,
    a key fails to resolve or one of the integrity `checks` reports anything.
    Later increments and corrections of this mart have to pass the same checks.
    Tables in `beside` are written next to the mart's own under their names.
    `before_publishing` sees the finished mart and stops the load by raising.
    """
    problems = _first_rows(validate_sources(src))
    if problems:
        raise LoadError(f"sources cannot load: {problems}")

    run = new_run_folder(location)
    stage = f"{run}/_stage"

    # Several steps read each of these tables, so they are staged once and read back.
    def staged(df: DataFrame, name: str) -> DataFrame:
        _write(df, f"{stage}/{name}")
        return spark.read.parquet(f"{stage}/{name}")

    days = staged(sale_days(src), "days")
    _write(_typed(number_days(days), "d_dates"), f"{run}/d_dates")
    _write(dim_store(spark), f"{run}/d_stores")
    _write(dim_document_type(spark), f"{run}/d_document_types")
    d_dates = spark.read.parquet(f"{run}/d_dates")

    members = staged(customer_members(src, load_ts), "customer_members")
    _write(_typed(number_customers(members), "d_customers"), f"{run}/d_customers")
    d_customers = spark.read.parquet(f"{run}/d_customers")

    _write(_typed(dim_customer_address(src, d_customers), "d_customer_addresses"), f"{run}/d_customer_addresses")

    winners = staged(product_winners(src), "product_winners")
    _write(_typed(number_products(winners), "d_products"), f"{run}/d_products")
    d_products = spark.read.parquet(f"{run}/d_products")

    till_docs = staged(receipt_documents(src.receipt_export), "till_documents")
    documents = numbered_documents(src, till_docs=till_docs)
    write_order_numbers(documents[0], run)
    lines = fact_lines(src, d_dates, d_customers, d_products, documents)
    staged_lines = staged(lines, "sales_lines")
    check_lines(staged_lines)

    sales = _typed(number_fact_lines(staged_lines), "sales")
    # Files are split by year; within each file rows are sorted by date, so
    # row-group statistics prune date ranges. A range repartition would run
    # the numbering a second time just to sample it.
    sales = sales.sortWithinPartitions("sale_year", "sale_date", "id")
    _write(sales, f"{run}/sales", partition_by="sale_year")

    mart = read_tables(spark, Published(run))
    found = stopping_problems(mart, checks)
    if found:
        raise LoadError(f"integrity checks failed: {found}")

    counts = control_counts(mart).unionByName(winner_counts(members, winners))
    _write(counts.coalesce(1), f"{run}/_load_counts")
    for name, table in (beside or {}).items():
        _write(table, f"{run}/{name}")
    if before_publishing:
        before_publishing(mart)
    given_out = src.shop_orders.count() + src.order_docs.count() + till_docs.count()
    _delete_own_folder(spark, stage)

    version = max((v for v, _ in published_versions(spark, location)), default=-1) + 1
    publish(spark, location, Published(run, documents=given_out, version=version, checks=tuple(checks)))
    return mart


def control_counts(mart: Mart) -> DataFrame:
    """Rows per mart table (store_id null) plus sale lines per store with lines."""
    per_table = None
    for name, df in mart.tables().items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(None).cast("smallint").alias("store_id"), "row_count"
        )
        per_table = part if per_table is None else per_table.unionByName(part)
    per_store = mart.sales.groupBy("store_id").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("sales").alias("table_name"), F.col("store_id").cast("smallint"), "row_count"
    )
    return per_table.unionByName(per_store)


def winner_counts(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Members won by each store in the customer and product dimensions."""

    def per_store(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("store_id").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("store_id").cast("smallint"), "row_count"
        )

    return per_store(customers, "d_customers").unionByName(per_store(products, "d_products"))


def denormalize(mart: Mart) -> DataFrame:
    """Every fact line joined to all its dimensions, for ad hoc analysis.

    Inner joins on ids that the load has checked, so no line is lost or
    repeated. Stores and document types are broadcast after a size check;
    customers and products are left to the planner.
    """
    stores = broadcast_if_small(
        mart.d_stores.select(F.col("id").alias("store_id"), F.col("name").alias("store_name"), "location")
    )
    types = broadcast_if_small(
        mart.d_document_types.select(F.col("id").alias("document_type_id"), F.col("name").alias("document_type"))
    )
    customers = mart.d_customers.select(
        F.col("id").alias("customer_id"), "nif", F.col("name").alias("customer_name"), "email"
    )
    products = mart.d_products.select(
        F.col("id").alias("product_id"), "sku", F.col("name").alias("product_name"), "material"
    )
    joined = (
        mart.sales.join(stores, "store_id")
        .join(types, "document_type_id")
        .join(customers, "customer_id")
        .join(products, "product_id")
    )
    return joined.select(
        "id",
        "sale_date",
        "store_name",
        "location",
        "document_type",
        "nif",
        "customer_name",
        "email",
        "sku",
        "product_name",
        "material",
        "quantity",
        "unit_price",
        "total_amount",
        "document_num",
    )
