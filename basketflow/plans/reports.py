"""Dashboard reports over the gold tables.

Money is summed as exact decimals and converted to double only in the
output, so totals and top-k cuts do not depend on partitioning.  Top-k
reports sort on the exact value with a declared tie-break and are planned
as a partial top-k per partition plus one small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.dates import period_label
from basketflow.functions.segments import segment_label
from basketflow.operators.topk import top_k


def _money(col: str) -> F.Column:
    return F.col(col).cast("double")


def sales_by_country(silver: DataFrame, customers: DataFrame, k: int = 15) -> DataFrame:
    """Top ``k`` countries by revenue, each line credited to its customer's modal country."""
    # One row per customer and invoice, so a customer with very many lines joins few rows.
    invoices = silver.groupBy("customer_id", "invoice").agg(F.sum("total_price").alias("_amount"))
    grouped = (
        invoices.join(customers, "customer_id")
        .groupBy("country")
        .agg(F.count_distinct("invoice").alias("orders"), F.sum("_amount").alias("_revenue"))
    )
    best = top_k(grouped, [F.desc("_revenue"), F.asc_nulls_last("country")], k)
    return best.select("country", _money("_revenue").alias("revenue"), "orders")


def top_products(silver: DataFrame, products: DataFrame, k: int = 15) -> DataFrame:
    """Top ``k`` product descriptions by revenue with units; undescribed codes drop out."""
    per_code = silver.groupBy(F.col("stockcode").alias("stock_code")).agg(
        F.sum("quantity").alias("_units"), F.sum("total_price").alias("_amount")
    )
    grouped = (
        per_code.join(products.select("stock_code", "description"), "stock_code")
        .groupBy("description")
        .agg(F.sum("_units").alias("units"), F.sum("_amount").alias("_revenue"))
    )
    best = top_k(grouped, [F.desc("_revenue"), F.asc("description")], k)
    return best.select("description", "units", _money("_revenue").alias("revenue"))


def sales_by_month(silver: DataFrame, dates_dim: DataFrame) -> DataFrame:
    """Revenue per calendar month with a ``YYYY-MM`` label, in time order."""
    per_day = silver.groupBy(F.to_date("invoicedate").alias("full_date")).agg(F.sum("total_price").alias("_amount"))
    return (
        per_day.join(F.broadcast(dates_dim.select("full_date", "year", "month")), "full_date")
        .groupBy("year", "month")
        .agg(F.sum("_amount").alias("_revenue"))
        .select(
            "year",
            "month",
            _money("_revenue").alias("revenue"),
            period_label(F.col("year"), F.col("month")).alias("period"),
        )
        .orderBy("year", "month")
    )


def top_customers(rfm_country: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the highest spend, ties to the smaller customer id."""
    best = top_k(rfm_country, [F.desc("monetary"), F.asc("customer_id")], k)
    return best.select(
        "customer_id", "country", "recency", "frequency", "monetary", "rfm_score", "segment"
    )


def customer_kpis(scores: DataFrame) -> DataFrame:
    """Customer count, total and mean spend per customer, and mean order frequency."""
    return scores.agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").alias("_total"),
        F.avg(F.col("frequency").cast("double")).alias("mean_frequency"),
    ).select(
        "customers",
        _money("_total").alias("total_monetary"),
        (F.col("_total").cast("double") / F.col("customers")).alias("mean_monetary"),
        "mean_frequency",
    )


def segment_counts(scores: DataFrame) -> DataFrame:
    """Customers per segment, largest first, then by segment name."""
    return (
        scores.groupBy("segment")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.desc("customers"), F.asc("segment"))
    )


def segment_summary(scores: DataFrame) -> DataFrame:
    """Size, customer and revenue shares, and mean metrics per segment."""
    per_segment = scores.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("recency").cast("double")).alias("avg_recency"),
        F.avg(F.col("frequency").cast("double")).alias("avg_frequency"),
        F.avg(F.col("monetary").cast("double")).alias("avg_monetary"),
        F.sum("monetary").alias("_revenue"),
    )
    totals = scores.agg(
        F.count(F.lit(1)).alias("_all_customers"), F.sum("monetary").alias("_all_revenue")
    )
    return per_segment.crossJoin(F.broadcast(totals)).select(
        "segment",
        "customers",
        (F.col("customers") / F.col("_all_customers")).alias("customer_share"),
        "avg_recency",
        "avg_frequency",
        "avg_monetary",
        _money("_revenue").alias("revenue"),
        (F.col("_revenue").cast("double") / F.col("_all_revenue").cast("double")).alias("revenue_share"),
    )


def rfm_score_distribution(scores: DataFrame) -> DataFrame:
    """Customers per three-digit score, with its digits and segment."""
    return (
        scores.where(F.col("rfm_score").isNotNull())
        .groupBy("rfm_score", "recency_score", "frequency_score", "monetary_score")
        .agg(F.count(F.lit(1)).alias("customers"))
        .select(
            "rfm_score",
            "recency_score",
            "frequency_score",
            "monetary_score",
            segment_label(F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")).alias(
                "segment"
            ),
            "customers",
        )
    )


def segment_country_matrix(rfm_country: DataFrame) -> DataFrame:
    """Customers per (modal country, segment)."""
    return rfm_country.groupBy("country", "segment").agg(F.count(F.lit(1)).alias("customers"))


def segment_revenue_by_month(silver: DataFrame, scores: DataFrame) -> DataFrame:
    """Monthly revenue and customers split by each customer's current segment."""
    day = F.col("invoicedate")
    per_customer = (
        silver.where(day.isNotNull())
        .groupBy("customer_id", F.year(day).alias("year"), F.month(day).alias("month"))
        .agg(F.sum("total_price").alias("_amount"))
    )
    return (
        per_customer.join(scores.select("customer_id", "segment"), "customer_id", "left")
        .groupBy("year", "month", "segment")
        .agg(F.sum("_amount").cast("double").alias("revenue"), F.count(F.lit(1)).alias("customers"))
    )


def table_preview(df: DataFrame, rows: int = 5) -> DataFrame:
    """Any ``rows`` rows of a table."""
    return df.limit(rows)


# The ten best-selling products of every customer segment, for ``GoldTables.sql``.
BEST_SELLERS_BY_SEGMENT = """
SELECT segment, rank, description, customers, units, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY segment ORDER BY revenue DESC, description) AS rank FROM (
    SELECT s.segment, p.description, count(DISTINCT l.customer_id) AS customers,
           sum(l.quantity) AS units, sum(l.line_total) AS revenue
    FROM gold.fact_order_line l
    JOIN gold.dim_product p ON p.product_id = l.product_id
    JOIN gold.fact_rfm_customer s ON s.customer_id = l.customer_id
    WHERE s.segment IS NOT NULL
    GROUP BY s.segment, p.description) AS sold) AS ranked
WHERE rank <= 10
"""


# Reference SQL bodies (DuckDB dialect), run after ``plans.gold.gold_sql``'s CTEs.
SALES_BY_COUNTRY_SQL = """
SELECT c.country, CAST(sum(l.line_total) AS DOUBLE) AS revenue, count(DISTINCT l.invoice_no) AS orders
FROM fact_order_line l JOIN dim_customer c USING (customer_id)
GROUP BY c.country ORDER BY sum(l.line_total) DESC, c.country ASC NULLS LAST LIMIT 15
"""
TOP_PRODUCTS_SQL = """
SELECT p.description, sum(l.quantity) AS units, CAST(sum(l.line_total) AS DOUBLE) AS revenue
FROM fact_order_line l JOIN dim_product p USING (product_id)
GROUP BY p.description ORDER BY sum(l.line_total) DESC, p.description LIMIT 15
"""
SALES_BY_MONTH_SQL = """
SELECT d.year, d.month, CAST(sum(l.line_total) AS DOUBLE) AS revenue,
       CAST(d.year AS VARCHAR) || '-' || lpad(CAST(d.month AS VARCHAR), 2, '0') AS period
FROM fact_order_line l JOIN dim_date d ON l.invoice_date_id = d.date_id
GROUP BY d.year, d.month ORDER BY d.year, d.month
"""
TOP_CUSTOMERS_SQL = """
SELECT customer_id, country, recency, frequency, monetary, rfm_score, segment
FROM rfm_with_country ORDER BY monetary DESC, customer_id LIMIT 20
"""
CUSTOMER_KPIS_SQL = """
SELECT count(*) AS customers, CAST(sum(monetary) AS DOUBLE) AS total_monetary,
       CAST(sum(monetary) AS DOUBLE) / count(*) AS mean_monetary, avg(frequency) AS mean_frequency
FROM fact_rfm_customer
"""
SEGMENT_COUNTS_SQL = """
SELECT segment, count(*) AS customers FROM fact_rfm_customer
GROUP BY segment ORDER BY customers DESC, segment
"""
SEGMENT_SUMMARY_SQL = """
SELECT segment, count(*) AS customers,
       count(*) / (SELECT count(*) FROM fact_rfm_customer) AS customer_share,
       avg(recency) AS avg_recency, avg(frequency) AS avg_frequency, avg(CAST(monetary AS DOUBLE)) AS avg_monetary,
       CAST(sum(monetary) AS DOUBLE) AS revenue,
       CAST(sum(monetary) AS DOUBLE) / (SELECT CAST(sum(monetary) AS DOUBLE) FROM fact_rfm_customer) AS revenue_share
FROM fact_rfm_customer GROUP BY segment
"""
RFM_SCORE_DISTRIBUTION_SQL = """
SELECT rfm_score, recency_score, frequency_score, monetary_score, any_value(segment) AS segment, count(*) AS customers
FROM fact_rfm_customer WHERE rfm_score IS NOT NULL
GROUP BY rfm_score, recency_score, frequency_score, monetary_score
"""
SEGMENT_COUNTRY_MATRIX_SQL = """
SELECT country, segment, count(*) AS customers FROM rfm_with_country GROUP BY country, segment
"""
SEGMENT_REVENUE_BY_MONTH_SQL = """
SELECT d.year, d.month, f.segment, CAST(sum(l.line_total) AS DOUBLE) AS revenue, count(DISTINCT l.customer_id) AS customers
FROM fact_order_line l JOIN dim_date d ON l.invoice_date_id = d.date_id
LEFT JOIN fact_rfm_customer f USING (customer_id)
GROUP BY d.year, d.month, f.segment
"""
