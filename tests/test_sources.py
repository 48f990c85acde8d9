"""File sources and sinks: CSV by header name, JSON catalogs and JSON-lines documents."""

import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starmart import schemas
from starmart.sources import (
    export_csv,
    read_catalog,
    read_order_documents,
    read_sales_csv,
    write_documents,
    write_table,
)


def test_csv_reads_by_name_and_keeps_awkward_fields(spark, scratch):
    # Made-up till lines; the columns are written in a different order than the export's.
    path = f"{scratch}/till.csv"
    header = "customer_nif,product_sku,sale_id,product_name,product_qty,product_unit_price,sale_date,customer_name,customer_email"
    lines = [
        header,
        '100000004,AAA111,1,"Pão, ""grande""",1,"2,50",2025-01-15,"Zé\nLima",ze@x.pt',
        "",
        "100000001,DDD444,3,Queque,4,1.25,2025-04-01,D'Ávila,o@x.pt",
    ]
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    df = read_sales_csv(spark, path)
    assert df.columns == list(schemas.RECEIPT_COLUMNS)
    rows = sorted(tuple(r) for r in df.collect())
    assert rows[0] == ("1", 'Pão, "grande"', "1", "2,50", "2025-01-15", "Zé\nLima", "ze@x.pt", "AAA111", "100000004")
    assert rows[1][5] == "D'Ávila"
    assert len(rows) == 2


def test_csv_export_round_trip(spark, scratch):
    df = spark.createDataFrame(
        [("Pastel & Tradição", 'a "q", b', 1.5), ("Aroma da Sé", "x\ny", 0.0)], "linha string, note string, v double"
    )
    export_csv(df, f"{scratch}/out", ["Linha", "Note", "Valor"], single_file=True)
    back = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(f"{scratch}/out")
    assert back.columns == ["Linha", "Note", "Valor"]
    assert sorted(tuple(r) for r in back.collect()) == [
        ("Aroma da Sé", "x\ny", "0.0"),
        ("Pastel & Tradição", 'a "q", b', "1.5"),
    ]


def test_catalog_json_array(spark, scratch):
    # A made-up catalog entry.
    path = f"{scratch}/catalog.json"
    records = [{"nif": 100000001, "firstName": "Ana", "lastName": "D'Ávila", "email": "ana@x.pt",
                "address": "Rua A", "city": "Viseu", "postalCode": "3500-001", "phone": "912345678"}]
    with open(path, "w", encoding="utf-8") as f:
        json.dump(records, f, ensure_ascii=False)
    df = read_catalog(spark, path, schemas.CUSTOMER_CATALOG)
    assert [tuple(r) for r in df.collect()] == [tuple(records[0].values())]


def test_documents_json_lines_round_trip(spark, data_dir, scratch):
    docs = spark.read.schema(schemas.ORDER_DOCS).parquet(f"{data_dir}/sf0.001/order_docs.parquet")
    write_documents(docs, f"{scratch}/docs")
    back = read_order_documents(spark, f"{scratch}/docs")
    assert back.exceptAll(docs).count() == 0 and docs.exceptAll(back).count() == 0


def test_exported_csv_keeps_spaces_around_values(spark, scratch):
    from starmart.sources import export_csv

    rows = [(" a ", "x"), ("b ", " y")]
    export_csv(spark.createDataFrame(rows, "p string, q string"), f"{scratch}/spaces")
    assert sorted(map(tuple, spark.read.option("header", True).csv(f"{scratch}/spaces").collect())) == sorted(rows)


def test_filters_on_single_values_skip_row_groups(spark, scratch):
    """Values spread over all row groups are found by the Bloom filters alone."""
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    settings.set("parquet.block.size", str(1 << 18))
    try:
        rows = spark.range(0, 400_000, 1, 1).select("id", F.pmod(F.xxhash64("id"), F.lit(200_000)).alias("customer_id"))
        write_table(rows, f"{scratch}/sales", bloom_filters=["customer_id"])
    finally:
        settings.unset("parquet.block.size")
    found = spark.read.parquet(f"{scratch}/sales").where("customer_id = 4711")
    assert found.collect() == rows.where("customer_id = 4711").collect()

    def scanned(plan):
        own = plan.metrics().apply("numOutputRows").value() if "Scan" in plan.nodeName() else 0
        return own + sum(scanned(plan.children().apply(i)) for i in range(plan.children().size()))

    assert scanned(found._jdf.queryExecution().executedPlan()) < 200_000


def test_a_table_is_replaced_only_on_demand(spark, scratch):
    path = f"{scratch}/table"
    write_table(spark.range(100).withColumn("part", F.col("id") % 3), path, partition_by="part")
    with pytest.raises(AnalysisException):
        write_table(spark.range(5), path)
    assert spark.read.parquet(path).count() == 100
    write_table(spark.range(5).withColumn("part", F.lit(9)), path, partition_by="part", mode="overwrite")
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [(i, 9) for i in range(5)]
