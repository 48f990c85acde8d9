"""Forecasts of how much of each product each store will sell in the next four weeks."""

from __future__ import annotations

import datetime as dt
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.plans.mart import Mart

PERIOD_DAYS = 28
# Periods in a year, whose last one lies in the same season as the next; and periods that weights are learned from.
YEAR = 13
LEARNED = 13
# Weight of the rule that the parts of a forecast count alike, against what the past periods show.
_PRIOR = 1e-3


def _signals(ahead: int) -> list[Column]:
    """What is known before the period `ahead`: sales of the last one, of the season a year ago, and means of three and a year.

    `sold` holds the quantities of past periods, the latest first; `ahead` is
    -1 for the coming period and 0 for the latest past one.
    """

    def mean(periods: int) -> Column:
        return F.aggregate(F.slice("sold", ahead + 2, periods), F.lit(0.0), lambda total, x: total + x) / periods

    return [F.get("sold", F.lit(ahead + 1)), F.get("sold", F.lit(ahead + YEAR)), mean(3), mean(YEAR)]


def signal_weights(history: DataFrame) -> np.ndarray:
    """Weights that would have forecast the past periods best, by least squares over all series.

    Spark sums the products of all signals; only those few sums reach the driver.
    """
    cases = F.explode(F.array(*[F.array(*_signals(t), F.get("sold", F.lit(t))) for t in range(LEARNED)]))
    known = history.select(cases.alias("x"))
    size = len(_signals(0)) + 1
    places = list(combinations_with_replacement(range(size), 2))
    sums = known.agg(*[F.coalesce(F.sum(F.get("x", F.lit(i)) * F.get("x", F.lit(j))), F.lit(0.0)) for i, j in places]).first()
    moments = np.zeros((size, size))
    for (i, j), value in zip(places, sums, strict=True):
        moments[i, j] = moments[j, i] = value
    squares, with_target = moments[:-1, :-1], moments[:-1, -1]
    prior = _PRIOR * max(np.trace(squares), 1.0) / len(squares)
    return np.linalg.solve(squares + prior * np.eye(len(squares)), with_target + prior / len(squares))


def forecast_product_demand(mart: Mart, start: dt.date, sales: DataFrame | None = None) -> DataFrame:
    """Quantity of each product expected in each store in the 28 days from `start`, beside the quantity sold.

    (store_id, sku, forecast_quantity, actual_quantity): one row per store and
    product with a line before `start`. The forecast weighs the latest four
    weeks, the same season a year ago, and the means of three and of thirteen
    such periods, with weights learned from earlier periods of all products.
    Lines from `start` on only count for `actual_quantity`.

    Lines are summed once by store, product and period, combined map-side;
    everything else works on one row per store and product.
    """
    s = sales if sales is not None else mart.sales
    periods = LEARNED + YEAR
    days = F.datediff(F.lit(start), "sale_date")
    period = F.floor((days - 1) / PERIOD_DAYS)
    quantity = F.col("quantity").cast("bigint")

    def sold(when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, quantity)), F.lit(0).cast("bigint"))

    series = s.groupBy("store_id", "product_id").agg(
        F.array(*[sold(period == t).cast("double") for t in range(periods)]).alias("sold"),
        sold(period == -1).alias("actual_quantity"),
        F.min("sale_date").alias("_first"),
    )
    series = series.where(F.col("_first") < F.lit(start))
    weights = signal_weights(series)
    expected = sum((F.lit(float(w)) * signal for w, signal in zip(weights, _signals(-1), strict=True)), F.lit(0.0))
    products = mart.d_products.select(F.col("id").alias("product_id"), "sku")
    return series.join(products, "product_id").select(
        "store_id", "sku", F.greatest(expected, F.lit(0.0)).alias("forecast_quantity"), "actual_quantity"
    )
