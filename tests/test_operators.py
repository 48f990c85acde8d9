"""Generic operators against brute-force versions, plus the integrity checks."""

import random

import pytest
from pyspark.sql import functions as F

from starmart.operators import (
    ColumnRules,
    assign_consecutive_ids,
    check_columns,
    check_references,
    check_unique,
    first_by_precedence,
)
from starmart.operators.keys import in_ranges
from starmart.operators.sets import append_new


def _rows(n, seed=1):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        key = rng.choice([None, -7, 0, 3, 4, 5, 1 << 23, (1 << 40) + 1]) if i % 5 == 0 else rng.randint(-50, 10**9)
        text = rng.choice([None, "", "a", "ab", "b", "Zé", "é", "zz"])
        out.append((i, key, text))
    return out


def test_consecutive_ids_match_a_global_ranking(spark):
    rows = _rows(500)
    df = spark.createDataFrame(rows, "i int, k bigint, t string").repartition(7)
    got = assign_consecutive_ids(df, ["k", "t", "i"], "id", start=10)
    ids = {r["i"]: r["id"] for r in got.collect()}

    def order(r):
        i, k, t = r
        return (k is not None, k if k is not None else 0, t is not None, t or "", i)

    expected = {r[0]: 10 + pos for pos, r in enumerate(sorted(rows, key=order))}
    assert ids == expected


def test_consecutive_ids_keep_rows_with_a_null_key(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, None)], "i int, k bigint")
    got = assign_consecutive_ids(df, ["k", "i"], "id")
    assert sorted((r["i"], r["id"]) for r in got.collect()) == [(1, 1), (2, 3), (3, 2)]


def test_first_by_precedence_keeps_whole_first_record(spark):
    rows = [(k, o, p) for k, o, p in [("a", 2, "late"), ("a", 1, None), ("b", 3, "x"), (None, 5, "n1"), (None, 4, "n0")]]
    df = spark.createDataFrame(rows, "k string, o int, p string")
    got = sorted(map(tuple, first_by_precedence(df, ["k"], ["o"]).collect()), key=str)
    assert got == sorted([("a", 1, None), ("b", 3, "x"), (None, 4, "n0")], key=str)


def test_first_by_precedence_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 20), rng.randint(0, 10**6), rng.choice([None, "p", "q"]), i) for i in range(800)]
    df = spark.createDataFrame(rows, "k int, o int, p string, i int").repartition(5)
    got = {r["k"]: tuple(r) for r in first_by_precedence(df, ["k"], ["o", "i"]).collect()}
    best = {}
    for r in rows:
        if r[0] not in best or (r[1], r[3]) < (best[r[0]][1], best[r[0]][3]):
            best[r[0]] = r
    assert got == best


def test_checks_report_violations(spark):
    df = spark.createDataFrame([(1, "a" * 70), (1, None), (2, "ok"), (None, "x"), (None, "y")], "id int, name string")
    dup = {(r["key_value"], r["rows"]) for r in check_unique(df, "t", ["id"]).collect()}
    assert dup == {("1", 2), (None, 2)}
    parent = spark.createDataFrame([(1,)], "id int")
    orphans = {(r["missing_value"], r["rows"]) for r in check_references(df, "t", "id", parent).collect()}
    assert orphans == {("2", 1), (None, 2)}
    rules = ColumnRules(not_null=("name",), max_length={"name": 64}, smallint=("id",))
    bad = {(r["column_name"], r["rule"], r["rows"]) for r in check_columns(df, "t", rules).collect()}
    assert bad == {("name", "not_null", 1), ("name", "max_length", 1)}


def test_append_new_is_idempotent(spark):
    existing = spark.createDataFrame([(1, "A"), (2, "C")], "id int, sku string")
    incoming = spark.createDataFrame([("B", 2, 1), ("A", 2, 2), ("D", 3, 1), ("B", 3, 0)], "sku string, store int, o int")
    once = append_new(existing, incoming.withColumn("id", F.lit(None).cast("int")), ["sku"], ["store", "o"],
                      id_order=["store", "sku"])
    rows = sorted(tuple(r) for r in once.select("id", "sku").collect())
    assert rows == [(1, "A"), (2, "C"), (3, "B"), (4, "D")]
    twice = append_new(once, incoming.withColumn("id", F.lit(None).cast("int")), ["sku"], ["store", "o"],
                       id_order=["store", "sku"])
    assert sorted(tuple(r) for r in twice.select("id", "sku").collect()) == rows


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_dimensions_do_not_depend_on_partitioning(spark, data_dir, parts):
    import dataclasses

    from starmart.plans import dimensions
    from starmart.sources import read_sources

    src = read_sources(spark, f"{data_dir}/sf0.001")
    shuffled = dataclasses.replace(
        src,
        receipt_export=src.receipt_export.repartition(parts),
        order_docs=src.order_docs.repartition(parts),
    )
    a = sorted(map(tuple, dimensions.dim_customer(src).collect()), key=str)
    b = sorted(map(tuple, dimensions.dim_customer(shuffled).collect()), key=str)
    assert a == b


@pytest.mark.parametrize("chunk", [2, 1 << 17])
def test_weighted_ids_and_copies_match_plain_numbering(spark, chunk):
    from starmart.operators import expand_copies

    rows = [(k, t) for k, t, n in [(1, "a", 1), (2, "b", 5), (3, "c", 1), (7, "d", 3)] for _ in range(n)]
    plain = assign_consecutive_ids(spark.createDataFrame(rows, "k int, t string"), ["k", "t"], "id", start=5)
    grouped = spark.createDataFrame(rows, "k int, t string").groupBy("k", "t").agg(F.count(F.lit(1)).alias("n"))
    weighted = assign_consecutive_ids(grouped, ["k", "t"], "id", start=5, weight="n")
    expanded = expand_copies(weighted, "n", "id", chunk=chunk)
    assert sorted(map(tuple, expanded.select("k", "t", "id").collect())) == sorted(
        map(tuple, plain.select("k", "t", "id").collect())
    )


@pytest.mark.parametrize("known", [None, 5, 1])
def test_expand_copies_with_known_largest_group(spark, known):
    from starmart.operators import expand_copies

    rows = [(10, 3), (20, 1), (30, 2)] if known != 1 else [(10, 1), (20, 1)]
    df = spark.createDataFrame(rows, "id bigint, n bigint")
    got = sorted(r["id"] for r in expand_copies(df, "n", "id", max_weight=known).collect())
    assert got == sorted(i + j for i, n in rows for j in range(n))


def test_integrity_problems_report_a_broken_mart(spark, data_dir):
    import dataclasses

    from starmart import jobs
    from starmart.plans.mart import integrity_problems

    mart = jobs.mart_for(spark, f"{data_dir}/sf0.001")
    assert integrity_problems(mart).count() == 0
    broken = dataclasses.replace(
        mart,
        sales=mart.sales.unionByName(mart.sales.limit(1)),
        d_products=mart.d_products.where(F.col("id") != 1),
    )
    checks = {r["check"] for r in integrity_problems(broken).collect()}
    assert {"unique_key", "reference"} <= checks


@pytest.mark.parametrize("key", ["if(id = 5, 1L << 50, id)", "concat('PT-STORE-', lpad(string(id), 9, '0'))"])
def test_ranges_stay_even(spark, key):
    """Neither one outlying key nor a long common prefix may crowd a partition."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = in_ranges(spark.range(20_000).selectExpr(f"{key} as k"), ["k"]).groupBy("_part").count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(parts) == 8
    assert max(r["count"] for r in parts) < 2 * 20_000 / 8


def test_a_null_key_is_appended_once(spark):
    held = spark.createDataFrame([(1, "a")], "id int, sku string")
    new = spark.createDataFrame([(None,), ("b",), ("a",)], "sku string")
    once = append_new(held, new, ["sku"], ["sku"])
    twice = append_new(once, new, ["sku"], ["sku"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    assert once.count() == 3
