"""Increments on a published mart: late till rows, replays, failures and counts."""

import dataclasses

import pytest

from golden import  golden_sources

from starmart import config, schemas
from starmart.plans import mart as mart_plan
from starmart.sources import read_sources


def _counts(df):
    return {(r["table_name"], r["store_id"]): r["row_count"] for r in df.collect() if r["row_count"]}


def made_up(spark, src, **rows):
    """New rows that a test invents, with the current products and customers and nothing else."""
    kept = {"shop_products", "shop_customers"}
    nothing = {f.name: getattr(src, f.name).limit(0) for f in dataclasses.fields(src) if f.name not in kept}
    tables = {name: spark.createDataFrame(held, schemas.SOURCE_SCHEMAS[name]) for name, held in rows.items()}
    return dataclasses.replace(src, **(nothing | tables))


def contents(mart):
    return {name: sorted(map(str, df.collect())) for name, df in mart.tables().items()}


def test_of_two_loads_after_one_state_the_second_fails(spark, scratch):
    src = golden_sources(spark)
    mart_plan.build_mart(spark, src, scratch)
    state = mart_plan.published(spark, scratch)
    following = dataclasses.replace(state, batches=("one",), version=state.version + 1)
    mart_plan.publish(spark, scratch, following)
    with pytest.raises(mart_plan.LoadError, match="first"):
        mart_plan.publish(spark, scratch, dataclasses.replace(following, batches=("two",)))
    assert mart_plan.published(spark, scratch) == following
