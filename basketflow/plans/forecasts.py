"""Forecasts of what customers will order and how many units of a product will sell.

Sales are first added up per month.  A forecast learns at earlier points in
time: what was known then is the input, and what happened next the answer.
Both are taken on a log scale, where twice as much and half as much are equal
errors, so a forecast is a typical value and not a mean.  Nothing from the
cutoff on is used for learning.

Each model is a linear regression fitted by Spark on all members, and applied
as column arithmetic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.functions.dates import month_index
from basketflow.operators.ranking import freeze

VALUE_MONTHS = 6
DEMAND_MONTHS = 3
# Months before the cutoff at which customers' later orders are learned from.
VALUE_LESSONS = (6, 8, 10)
# Demand is learned a year earlier, in the same season, or else just before the cutoff.
DEMAND_LESSONS = (12, DEMAND_MONTHS)


def _month_number(day: dt.date) -> int:
    if day.day != 1:
        raise ValueError(f"the cutoff must be the first day of a month, not {day}")
    return day.year * 12 + day.month - 1


def _seen_from(monthly: DataFrame, points: list[int]) -> DataFrame:
    """Every monthly row once for each point in time, with its ``age``: -1 is the month before the point."""
    at = monthly.withColumn("point", F.explode(F.array(*[F.lit(p) for p in points])))
    return at.withColumn("age", F.col("month") - F.col("point"))


def _total(value: str | Column, first: int, last: int) -> Column:
    """Sum of ``value`` over the months of age ``first`` to ``last``, 0 without any."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(F.col("age").between(first, last), value)), F.lit(0))


def _log(value: Column) -> Column:
    return F.log1p(value.cast("double"))


def _fitted(lessons: DataFrame, inputs: list[str], answer: str, otherwise: str) -> Column:
    """Forecast of ``answer`` from ``inputs``, both on a log scale; column ``otherwise`` if there are no lessons."""
    if lessons.isEmpty():
        return F.col(otherwise).cast("double")
    assembled = VectorAssembler(inputCols=inputs, outputCol="features").transform(
        lessons.select(*inputs, _log(F.col(answer)).alias("label"))
    )
    model = LinearRegression(solver="normal", regParam=0.001).fit(assembled)
    logged = F.lit(float(model.intercept))
    for name, weight in zip(inputs, model.coefficients):
        logged = logged + F.lit(float(weight)) * F.col(name)
    return F.greatest(F.expm1(logged), F.lit(0.0))


def _season(monthly: DataFrame, now: int) -> list[float]:
    """Orders of each calendar month, from January, relative to the mean of the year before ``now``.

    All 1 unless every month of that year had orders.
    """
    year = monthly.where(F.col("month").between(now - 12, now - 1)).groupBy(F.col("month") % 12).agg(F.sum("orders"))
    orders = dict(map(tuple, year.collect()))  # at most twelve rows
    if len(orders) < 12 or not all(orders.values()):
        return [1.0] * 12
    return [12 * orders[m] / sum(orders.values()) for m in range(12)]


CUSTOMER_INPUTS = ["orders_1", "orders_3", "orders_6", "orders_12", "orders_all", "spend_all", "since_last", "since_first", "pace"]


def _customer_histories(monthly: DataFrame, points: list[int]) -> DataFrame:
    """Per customer and point in time: the inputs known then and the orders and spend of the months after."""
    age = F.when(F.col("age") < 0, -F.col("age"))
    first, ever = F.max(age), -1_000_000
    return (
        _seen_from(monthly, points)
        .groupBy("customer_id", "point")
        .agg(
            *[_log(_total("orders", -n, -1)).alias(f"orders_{n}") for n in (1, 3, 6, 12)],
            _log(_total("orders", ever, -1)).alias("orders_all"),
            _log(_total("spend", ever, -1)).alias("spend_all"),
            _log(F.min(age)).alias("since_last"),
            _log(first).alias("since_first"),
            _log(_total("orders", ever, -1) / first).alias("pace"),
            _total("orders", 0, VALUE_MONTHS - 1).alias("later_orders"),
            _total("spend", 0, VALUE_MONTHS - 1).alias("later_spend"),
            _total("orders", -VALUE_MONTHS, -1).alias("recent_orders"),
            _total("spend", -VALUE_MONTHS, -1).alias("recent_spend"),
        )
        .where(F.col("since_first").isNotNull())
    )


def forecast_customer_value(silver: DataFrame, cutoff: dt.date = dt.date(2025, 6, 1)) -> DataFrame:
    """Orders and spend expected of each earlier customer in the six months from ``cutoff``, beside the real ones.

    ``orders_before`` are the orders of the six months before.  With too short
    a history to learn from, those six months are the forecast.  Months are
    learned from as if all were equally busy, and the season is put back into
    the forecast: otherwise what was learned before a busy season would be
    expected after it too.
    """
    now = _month_number(cutoff)
    sold = silver.where(F.col("invoicedate").isNotNull()).withColumn("month", month_index(F.col("invoicedate")))
    monthly = freeze(
        sold.groupBy("customer_id", "month").agg(
            F.count_distinct("invoice").alias("orders"), F.sum("total_price").cast("double").alias("spend")
        ),
        "customer-months",
    )
    season = _season(monthly, now)
    ahead = sum(season[(now + n) % 12] for n in range(VALUE_MONTHS)) / VALUE_MONTHS
    busy = F.element_at(F.array(*[F.lit(x) for x in season]), (F.col("month") % 12 + 1).cast("int"))
    even = monthly.select("customer_id", "month", *[(F.col(c) / busy).alias(c) for c in ("orders", "spend")])
    histories = freeze(_customer_histories(even, [now, *[now - n for n in VALUE_LESSONS]]), "customer-histories")
    lessons = histories.where(F.col("point") < now)
    forecast = histories.where(F.col("point") == now).select(
        "customer_id",
        (_fitted(lessons, CUSTOMER_INPUTS, "later_orders", "recent_orders") * ahead).alias("expected_orders"),
        (_fitted(lessons, CUSTOMER_INPUTS, "later_spend", "recent_spend") * ahead).alias("expected_spend"),
    )
    # An order can have lines in two months, so real orders are counted over the whole half-year.
    near = sold.where(F.col("month").between(now - VALUE_MONTHS, now + VALUE_MONTHS - 1))
    halves = near.groupBy("customer_id", (F.col("month") >= now).alias("after")).agg(
        F.count_distinct("invoice").alias("orders"), F.sum("total_price").alias("spend")
    )
    real = halves.groupBy("customer_id").agg(
        F.max(F.when(F.col("after"), F.col("orders"))).alias("orders"),
        F.max(F.when(F.col("after"), F.col("spend"))).alias("spend"),
        F.max(F.when(~F.col("after"), F.col("orders"))).alias("orders_before"),
    )
    zero = F.lit(0).cast("long")
    return forecast.join(real, "customer_id", "left").select(
        "customer_id",
        "expected_orders",
        "expected_spend",
        F.coalesce("orders", zero).alias("orders"),
        F.coalesce("spend", zero).cast("decimal(38,4)").alias("spend"),
        F.coalesce("orders_before", zero).alias("orders_before"),
    )


PRODUCT_INPUTS = ["units_1", "units_3", "units_6", "typical_6", "pace", "typical", "months_6", "since_last"]


def _product_histories(monthly: DataFrame, points: list[int]) -> DataFrame:
    """Per stock code and point in time: the inputs known then, and units of the months after and a year before those."""
    age = F.when(F.col("age") < 0, -F.col("age"))
    first, ever = F.max(age), -1_000_000
    following = range(DEMAND_MONTHS)
    return (
        _seen_from(monthly, points)
        .groupBy("stockcode", "point")
        .agg(
            *[_log(_total("units", -n, -1) / n).alias(f"units_{n}") for n in (1, 3, 6)],
            (_total(_log(F.col("units")), -6, -1) / 6).alias("typical_6"),
            _log(_total("units", ever, -1) / first).alias("pace"),
            (_total(_log(F.col("units")), ever, -1) / first).alias("typical"),
            _total(F.lit(1.0), -6, -1).alias("months_6"),
            _log(F.min(age)).alias("since_last"),
            *[_total("units", n, n).alias(f"later_{n}") for n in following],
            *[_total("units", n - 12, n - 12).alias(f"last_year_{n}") for n in following],
        )
        .where(F.col("since_last").isNotNull())
    )


def forecast_product_demand(silver: DataFrame, cutoff: dt.date = dt.date(2025, 9, 1)) -> DataFrame:
    """Units expected of each stock code in each of the three months from ``cutoff``, beside the real ones.

    Each month has its own model, learned on the same month a year earlier, so
    that the season is part of it.  Without sales before that, the three months
    just before the cutoff are learned from; without those, last year's units
    are the forecast.
    """
    now = _month_number(cutoff)
    monthly = (
        silver.where(F.col("stockcode").isNotNull() & F.col("invoicedate").isNotNull())
        .groupBy("stockcode", month_index(F.col("invoicedate")).alias("month"))
        .agg(F.sum("quantity").alias("units"))
    )
    histories = freeze(_product_histories(monthly, [now, *[now - n for n in DEMAND_LESSONS]]), "product-histories")
    learned_at = histories.where(F.col("point") < now).agg(F.min("point")).first()[0]
    lessons = histories.where(F.col("point") == F.lit(learned_at))
    months = [
        F.struct(
            F.add_months(F.lit(cutoff), n).alias("month"),
            _fitted(lessons, PRODUCT_INPUTS, f"later_{n}", f"last_year_{n}").alias("forecast_units"),
            F.col(f"later_{n}").alias("units"),
            F.col(f"last_year_{n}").alias("units_last_year"),
        )
        for n in range(DEMAND_MONTHS)
    ]
    return histories.where(F.col("point") == now).select("stockcode", F.inline(F.array(*months)))


# Reference SQL (DuckDB dialect) over CTE ``silver`` for all but the forecasts, at the default cutoffs.
CUSTOMER_OUTCOMES_SQL = """
SELECT customer_id,
       count(DISTINCT invoice) FILTER (WHERE invoicedate >= DATE '2025-06-01' AND invoicedate < DATE '2025-12-01') AS orders,
       CAST(coalesce(sum(total_price) FILTER (WHERE invoicedate >= DATE '2025-06-01' AND invoicedate < DATE '2025-12-01'), 0)
            AS DECIMAL(38,4)) AS spend,
       count(DISTINCT invoice) FILTER (WHERE invoicedate >= DATE '2024-12-01' AND invoicedate < DATE '2025-06-01') AS orders_before
FROM silver GROUP BY customer_id HAVING min(invoicedate) < DATE '2025-06-01'
"""
PRODUCT_OUTCOMES_SQL = """
, months AS (SELECT unnest([DATE '2025-09-01', DATE '2025-10-01', DATE '2025-11-01']) AS month)
SELECT stockcode, month,
       CAST(coalesce(sum(quantity) FILTER (WHERE date_trunc('month', invoicedate) = month), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(quantity) FILTER (WHERE date_trunc('month', invoicedate) = month - INTERVAL 1 YEAR), 0) AS BIGINT)
         AS units_last_year
FROM silver, months WHERE stockcode IS NOT NULL
GROUP BY stockcode, month HAVING min(invoicedate) < DATE '2025-09-01'
"""
