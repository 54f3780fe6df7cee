"""Forecasts beat carrying the last known figures forward, and never see what they forecast."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from basketflow import queries
from basketflow.plans import forecasts
from basketflow.plans.silver import with_silver
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = {
    "customers": (forecasts.forecast_customer_value, ["expected_orders", "expected_spend"], forecasts.CUSTOMER_OUTCOMES_SQL),
    "products": (forecasts.forecast_product_demand, ["forecast_units"], forecasts.PRODUCT_OUTCOMES_SQL),
}
MEASURED = {"customers": ("expected_orders", "orders", "orders_before"), "products": ("forecast_units", "units", "units_last_year")}


@pytest.mark.parametrize("case", CASES)
def test_outcomes_match_sql(spark, tables_medium, case):
    forecast, expected, sql = CASES[case]
    found = forecast(queries.silver_lines(spark, tables_medium))
    assert_same(found.drop(*expected), tables_medium, with_silver(sql))


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("case", CASES)
def test_error_is_well_below_that_of_the_last_known_figures(spark, case, tables):
    rows = CASES[case][0](queries.silver_lines(spark, os.path.join(data_root(), tables))).collect()
    forecast, real, known = MEASURED[case]

    def error(column):
        return sum((math.log1p(r[column]) - math.log1p(r[real])) ** 2 for r in rows) / len(rows)

    assert all(r[c] is not None and 0 <= r[c] < math.inf for r in rows for c in CASES[case][1])
    assert error(forecast) <= 0.75 * error(known)


def test_customers_are_also_forecast_well_after_the_busy_season(spark, tables_medium):
    found = forecasts.forecast_customer_value(queries.silver_lines(spark, tables_medium), dt.date(2024, 12, 1))
    errors = found.selectExpr(*[f"avg(pow(log1p({c}) - log1p(orders), 2))" for c in ("expected_orders", "orders_before")])
    ours, known = errors.first()
    assert ours <= 0.75 * known


@pytest.mark.parametrize("case", CASES)
def test_later_sales_change_no_forecast(spark, tables_small, case):
    forecast, expected, _ = CASES[case]
    silver, cutoff = queries.silver_lines(spark, tables_small), dt.date(2025, 5, 1)
    earlier = silver.where(F.col("invoicedate") < F.lit(cutoff))
    key = [c for c in ("customer_id", "stockcode", "month") if c in forecast(earlier, cutoff).columns]
    one, other = ({tuple(r[k] for k in key): [r[c] for c in expected] for r in forecast(s, cutoff).collect()} for s in (silver, earlier))
    assert one.keys() == other.keys() and one
    assert all(one[k] == pytest.approx(other[k]) for k in one)


@pytest.mark.parametrize("case", CASES)
def test_short_histories_and_no_lines(spark, tables_small, case):
    forecast, expected, _ = CASES[case]
    silver = queries.silver_lines(spark, tables_small)
    first_month = forecast(silver, dt.date(2024, 1, 1)).collect()
    assert first_month and all(r[c] is not None and r[c] >= 0 for r in first_month for c in expected)
    assert forecast(silver.where("false")).collect() == []
    with pytest.raises(ValueError):
        forecast(silver, dt.date(2024, 1, 2))
