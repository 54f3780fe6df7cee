"""Sales over time: guest share, daily rolling totals, month-over-month, weekday-hour, AOV, rollups.

Time series are aggregated to one row per calendar day or month before any
window runs, so windows see a few thousand rows, bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions import cleaning as rules
from basketflow.functions.dates import iso_weekday, month_index, month_start
from basketflow.operators.skew import grouped_distinct


def guest_revenue_by_month(bronze: DataFrame) -> DataFrame:
    """Monthly sales value of lines without a customer beside that of lines with one."""
    sale = (
        F.col("invoicedate").isNotNull()
        & rules.positive_quantity()
        & rules.positive_price()
        & ~rules.is_cancellation()
    )
    amount = rules.exact_amount(F.col("quantity"), rules.exact_price())
    guest = ~rules.has_customer()
    zero = F.lit(0).cast("decimal(38,4)")
    agg = bronze.where(sale).groupBy(month_start(F.col("invoicedate")).alias("month")).agg(
        F.coalesce(F.sum(F.when(guest, amount)), zero).alias("_guest"),
        F.coalesce(F.sum(F.when(~guest, amount)), zero).alias("_customer"),
    )
    return agg.select(
        "month",
        F.col("_guest").cast("double").alias("guest_revenue"),
        F.col("_customer").cast("double").alias("customer_revenue"),
        (F.col("_guest").cast("double") / (F.col("_guest") + F.col("_customer")).cast("double")).alias(
            "guest_share"
        ),
    )


def daily_sales_rolling(silver: DataFrame, days: int = 7) -> DataFrame:
    """Daily revenue, orders and customers with a trailing ``days``-day revenue total.

    The trailing total is an exact decimal sum over a range window on the
    day number; it runs on one row per sale date.
    """
    daily = (
        silver.where(F.col("invoicedate").isNotNull())
        .groupBy(F.to_date("invoicedate").alias("sale_date"))
        .agg(
            F.sum("total_price").alias("_rev"),
            F.count_distinct("invoice").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .withColumn("_day", F.unix_date("sale_date"))
    )
    trailing = Window.orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "sale_date",
        F.col("_rev").cast("double").alias("revenue"),
        "orders",
        "customers",
        F.sum("_rev").over(trailing).cast("double").alias("revenue_7d"),
    )


def month_over_month_by_country(silver: DataFrame) -> DataFrame:
    """Monthly revenue per country of sale with the previous calendar month's revenue and growth."""
    monthly = (
        silver.where(F.col("invoicedate").isNotNull() & F.col("country").isNotNull())
        .groupBy("country", month_start(F.col("invoicedate")).alias("month"))
        .agg(F.sum("total_price").alias("_rev"))
        .withColumn("_m", month_index(F.col("month")))
    )
    w = Window.partitionBy("country").orderBy("_m")
    prev_rev = F.lag("_rev").over(w)
    prev_m = F.lag("_m").over(w)
    with_prev = monthly.select(
        "country",
        "month",
        "_rev",
        F.when(prev_m == F.col("_m") - 1, prev_rev).alias("_prev"),
    )
    return with_prev.select(
        "country",
        "month",
        F.col("_rev").cast("double").alias("revenue"),
        F.col("_prev").cast("double").alias("prev_revenue"),
        ((F.col("_rev") - F.col("_prev")).cast("double") / F.col("_prev").cast("double")).alias("growth"),
    )


def weekday_hour_sales(silver: DataFrame) -> DataFrame:
    """Revenue, lines and orders by ISO weekday (1 = Monday) and hour of the wall-clock time."""
    dated = silver.where(F.col("invoicedate").isNotNull())
    grouped = grouped_distinct(
        dated,
        [iso_weekday(F.col("invoicedate")).alias("weekday"), F.hour("invoicedate").alias("hour")],
        "invoice",
        "orders",
        [("_revenue", "sum", "total_price"), ("lines", "count", F.lit(1))],
    )
    return grouped.select(
        "weekday", "hour", F.col("_revenue").cast("double").alias("revenue"), F.col("lines").cast("long"), "orders"
    )


def average_order_value_by_month(silver: DataFrame) -> DataFrame:
    """Orders, revenue and revenue per order for each calendar month."""
    return (
        grouped_distinct(
            silver.where(F.col("invoice").isNotNull() & F.col("invoicedate").isNotNull()),
            [month_start(F.col("invoicedate")).alias("month")],
            "invoice",
            "orders",
            [("_rev", "sum", "total_price")],
        )
        .select(
            "month",
            "orders",
            F.col("_rev").cast("double").alias("revenue"),
            (F.col("_rev").cast("double") / F.col("orders")).alias("aov"),
        )
    )


def revenue_rollup_country_quarter(silver: DataFrame) -> DataFrame:
    """Revenue per (country, year, quarter), per country, and in total, in one grouping-sets pass."""
    dated = silver.where(F.col("invoicedate").isNotNull()).select(
        "country",
        F.year("invoicedate").alias("year"),
        F.quarter("invoicedate").alias("quarter"),
        "total_price",
    )
    grouped = dated.groupingSets(
        [["country", "year", "quarter"], ["country"], []], "country", "year", "quarter"
    ).agg(F.sum("total_price").alias("_rev"), F.grouping_id().alias("_gid"))
    level = (
        F.when(F.col("_gid") == 0, "country_quarter").when(F.col("_gid") == 3, "country").otherwise("total")
    )
    return grouped.select(
        level.alias("level"),
        "country",
        F.col("year").cast("int"),
        F.col("quarter").cast("int"),
        F.col("_rev").cast("double").alias("revenue"),
    )


# Reference SQL (DuckDB dialect).  GUEST_REVENUE_SQL runs over retail_lines;
# the others over the CTEs of ``plans.gold.gold_sql``.
GUEST_REVENUE_SQL = """
WITH s AS (
  SELECT date_trunc('month', invoicedate)::DATE AS month,
         customer_id IS NULL OR isnan(customer_id) AS guest,
         quantity * CAST(price AS DECIMAL(18,4)) AS amount
  FROM retail_lines
  WHERE invoicedate IS NOT NULL AND quantity > 0 AND price > 0 AND NOT isnan(price)
    AND NOT coalesce(starts_with(invoice, 'C'), false))
SELECT month, CAST(coalesce(sum(amount) FILTER (WHERE guest), 0) AS DOUBLE) AS guest_revenue,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT guest), 0) AS DOUBLE) AS customer_revenue,
       CAST(coalesce(sum(amount) FILTER (WHERE guest), 0) AS DOUBLE) / CAST(sum(amount) AS DOUBLE) AS guest_share
FROM s GROUP BY month
"""
DAILY_ROLLING_SQL = """
, d AS (SELECT CAST(invoicedate AS DATE) AS sale_date, sum(total_price) AS rev,
               count(DISTINCT invoice) AS orders, count(DISTINCT customer_id) AS customers
        FROM silver WHERE invoicedate IS NOT NULL GROUP BY 1)
SELECT sale_date, CAST(rev AS DOUBLE) AS revenue, orders, customers,
       CAST(sum(rev) OVER (ORDER BY sale_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS DOUBLE) AS revenue_7d
FROM d
"""
MONTH_OVER_MONTH_SQL = """
, m AS (SELECT country, date_trunc('month', invoicedate)::DATE AS month, sum(total_price) AS rev
        FROM silver WHERE invoicedate IS NOT NULL AND country IS NOT NULL GROUP BY ALL)
SELECT a.country, a.month, CAST(a.rev AS DOUBLE) AS revenue, CAST(b.rev AS DOUBLE) AS prev_revenue,
       CAST(a.rev - b.rev AS DOUBLE) / CAST(b.rev AS DOUBLE) AS growth
FROM m a LEFT JOIN m b ON a.country = b.country AND b.month = a.month - INTERVAL 1 MONTH
"""
WEEKDAY_HOUR_SQL = """
SELECT CAST(isodow(invoicedate) AS INTEGER) AS weekday, CAST(hour(invoicedate) AS INTEGER) AS hour,
       CAST(sum(total_price) AS DOUBLE) AS revenue, count(*) AS lines, count(DISTINCT invoice) AS orders
FROM silver WHERE invoicedate IS NOT NULL GROUP BY ALL
"""
AOV_SQL = """
SELECT date_trunc('month', invoicedate)::DATE AS month, count(DISTINCT invoice) AS orders,
       CAST(sum(total_price) AS DOUBLE) AS revenue, CAST(sum(total_price) AS DOUBLE) / count(DISTINCT invoice) AS aov
FROM silver WHERE invoice IS NOT NULL AND invoicedate IS NOT NULL GROUP BY 1
"""
ROLLUP_SQL = """
, d AS (SELECT country, CAST(year(invoicedate) AS INTEGER) AS year, CAST(quarter(invoicedate) AS INTEGER) AS quarter, total_price
        FROM silver WHERE invoicedate IS NOT NULL)
SELECT 'country_quarter' AS level, country, year, quarter, CAST(sum(total_price) AS DOUBLE) AS revenue FROM d GROUP BY country, year, quarter
UNION ALL
SELECT 'country', country, NULL, NULL, CAST(sum(total_price) AS DOUBLE) FROM d GROUP BY country
UNION ALL
SELECT 'total', NULL, NULL, NULL, CAST(sum(total_price) AS DOUBLE) FROM d
"""
