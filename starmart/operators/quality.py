"""Integrity checks: unique keys, foreign keys and column rules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALLINT_MIN, SMALLINT_MAX = -32768, 32767


def _key_text(cols: Sequence[str]):
    if len(cols) == 1:
        return F.col(cols[0]).cast("string")
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def check_unique(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Key values held by two or more rows: (table_name, key_name, key_value, rows).

    Nulls group together, so two rows with a null key are reported too.
    """
    keys = list(keys)
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(",".join(keys)).alias("key_name"),
            _key_text(keys).alias("key_value"),
            "rows",
        )
    )


def check_references(
    child: DataFrame, table_name: str, column_name: str, parent: DataFrame, parent_key: str = "id"
) -> DataFrame:
    """Child rows whose foreign key matches no parent row, null keys included.

    Returns (table_name, column_name, missing_value, rows). The child is first
    counted per key value (combined map-side), so only distinct keys meet the
    parent in the anti join, however large the child is.
    """
    per_key = child.groupBy(F.col(column_name).alias("_fk")).agg(F.count(F.lit(1)).alias("rows"))
    keys = parent.select(F.col(parent_key).alias("_pk"))
    orphans = per_key.join(keys, F.col("_fk") == F.col("_pk"), "left_anti")
    return orphans.select(
        F.lit(table_name).alias("table_name"),
        F.lit(column_name).alias("column_name"),
        F.col("_fk").cast("string").alias("missing_value"),
        "rows",
    )


@dataclass(frozen=True)
class ColumnRules:
    """Declared column rules of one table."""

    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    smallint: tuple[str, ...] = ()


def check_columns(df: DataFrame, table_name: str, rules: ColumnRules) -> DataFrame:
    """Counts of values breaking the rules: (table_name, column_name, rule, rows), violations only.

    All rules of a table are evaluated in one aggregation pass.
    """
    measures = []
    for c in rules.not_null:
        measures.append((c, "not_null", F.count_if(F.col(c).isNull())))
    for c, n in rules.max_length.items():
        measures.append((c, "max_length", F.count_if(F.char_length(F.col(c)) > n)))
    for c in rules.smallint:
        v = F.col(c)
        measures.append((c, "smallint", F.count_if((v < SMALLINT_MIN) | (v > SMALLINT_MAX))))
    if not measures:
        raise ValueError("no rules given")
    counts = df.agg(*[m.alias(f"_m{i}") for i, (_, _, m) in enumerate(measures)])
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"), F.col(f"_m{i}").alias("rows"))
                for i, (c, r, _) in enumerate(measures)
            ]
        )
    )
    return (
        counts.select(stacked.alias("v"))
        .select(F.lit(table_name).alias("table_name"), "v.column_name", "v.rule", F.col("v.rows").cast("bigint").alias("rows"))
        .where(F.col("rows") > 0)
    )
