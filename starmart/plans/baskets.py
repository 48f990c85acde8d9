"""Products that customers buy together, from the documents' sets of products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import broadcast_if_small
from starmart.plans.mart import Mart
from starmart.session import staged

# A rule needs this many of a thousand baskets.
PER_THOUSAND = 1
# Products of a basket whose pairs are made in one task; larger baskets are dealt to several.
WHOLE_BASKET = 128


def _pairs(baskets: DataFrame) -> DataFrame:
    """All pairs (a, b), a < b, of the sorted `items` of each basket.

    A basket of all of a day's unnamed customers can hold every product, so
    the first products of its pairs are dealt to as many tasks as it needs.
    """
    parts = F.ceil(F.size("items") / WHOLE_BASKET).cast("int")
    sized = baskets.where(F.size("items") > 1).withColumn("_parts", parts)
    small = sized.where("_parts = 1").withColumn("_part", F.lit(0))
    large = sized.where("_parts > 1").withColumn("_part", F.explode(F.expr("sequence(0, _parts - 1)")))
    dealt = small.unionByName(large.repartition("document_num", "_part")).where("_part < size(items) - 1")
    first = dealt.select("items", F.explode(F.expr("sequence(_part, size(items) - 2, _parts)")).alias("_at"))
    return first.select(F.expr("items[_at]").alias("a"), F.explode(F.expr("slice(items, _at + 2, size(items))")).alias("b"))


def products_bought_together(mart: Mart, sales: DataFrame | None = None, per_thousand: int = PER_THOUSAND) -> DataFrame:
    """Rules between products that at least `per_thousand` of a thousand baskets hold together.

    (sku, other_sku, baskets, support, confidence, lift), each pair in both
    directions. A basket is the set of products of one document number.
    `support` is the share of all baskets that hold both, `confidence` the
    share of the baskets with `sku` that also hold `other_sku`, and `lift` how
    many times more often that is than by chance.

    Products that too few baskets hold are dropped before pairs are made, as
    none of their pairs can be frequent. At most 1000 times the mean basket
    size of them remain, however many products and baskets there are. Pairs
    are counted map-side before they are shuffled.
    """
    s = sales if sales is not None else mart.sales
    held = staged(s.select("document_num", "product_id").distinct(), "basket-products")
    total = held.select("document_num").distinct().count()

    def frequent(counted: DataFrame) -> DataFrame:
        return counted.where(F.col("baskets") * 1000 >= total * per_thousand)

    products = frequent(held.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets")))
    products = products.join(mart.d_products.select(F.col("id").alias("product_id"), "sku"), "product_id")
    products = staged(products, "frequent-products")
    known = held.join(broadcast_if_small(products.select("product_id")), "product_id", "left_semi")
    baskets = known.groupBy("document_num").agg(F.sort_array(F.collect_list("product_id")).alias("items"))
    pairs = frequent(_pairs(baskets).groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets")))

    ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    ruled = pairs.select("baskets", ways.alias("_way")).select("baskets", "_way.*")
    for end, sku, alone in (("a", "sku", "_with_sku"), ("b", "other_sku", "_with_other")):
        names = products.select(F.col("product_id").alias(end), F.col("sku").alias(sku), F.col("baskets").alias(alone))
        ruled = ruled.join(broadcast_if_small(names), end)
    both = F.col("baskets").cast("double")
    return ruled.select(
        "sku",
        "other_sku",
        "baskets",
        (both / F.lit(total)).alias("support"),
        (both / F.col("_with_sku")).alias("confidence"),
        (both * F.lit(total) / (F.col("_with_sku").cast("double") * F.col("_with_other"))).alias("lift"),
    )
