"""Gold star schema: customer, product and date dimensions and the line fact.

Surrogate ids are dense 1..n in a declared order (binary text order of the
stock code, date order, line lineage), computed with the distributed
positions of ``operators.ranking``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.operators import modal, ranking

def utc_today() -> dt.date:
    """The run's snapshot date by default: today's UTC date, taken once."""
    return dt.datetime.now(dt.timezone.utc).date()


def dim_customer(silver: DataFrame) -> DataFrame:
    """One row per customer with the country of most of its lines (ties: smallest text)."""
    return modal.modal_value(silver, ["customer_id"], "country")


def dim_product(silver: DataFrame) -> DataFrame:
    """One numbered row per described stock code with its most frequent description.

    A line without a stock code names no product, so it adds no row.
    """
    described = silver.where(F.col("description").isNotNull() & F.col("stockcode").isNotNull())
    modal_desc = modal.modal_value(described, ["stockcode"], "description")
    numbered = ranking.row_positions(modal_desc, ["stockcode"], out="product_id")
    return numbered.select(
        F.col("product_id").cast("long"),
        F.col("stockcode").alias("stock_code"),
        "description",
    )


def _date_parts(df: DataFrame) -> DataFrame:
    d = F.col("full_date")
    return df.select(
        F.col("date_id").cast("long"),
        d,
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
    )


def sale_dates(silver: DataFrame) -> DataFrame:
    """Distinct calendar dates with a sale, numbered 1..n in date order."""
    days = silver.where(F.col("invoicedate").isNotNull()).select(
        F.to_date("invoicedate").alias("full_date")
    ).distinct()
    # One row per calendar day: a few thousand rows for decades of sales.  They are
    # stored, as several tables use them and would read all lines again each time.
    days = ranking.freeze(days, "sale-dates")
    return days.withColumn("date_id", F.row_number().over(Window.orderBy("full_date")))


def dim_date(silver: DataFrame, snapshot_date: dt.date | None = None) -> DataFrame:
    """Sale dates numbered in date order, plus the snapshot date as id n + 1 if absent."""
    snapshot_date = snapshot_date or utc_today()
    numbered = sale_dates(silver)
    snap = numbered.sparkSession.createDataFrame([(snapshot_date,)], "full_date date")
    extra = (
        snap.join(numbered, "full_date", "left_anti")
        .crossJoin(numbered.agg(F.coalesce(F.max("date_id"), F.lit(0)).alias("_max")))
        .select("full_date", (F.col("_max") + 1).alias("date_id"))
    )
    return _date_parts(numbered.unionByName(extra))


def snapshot_date_id(dim_dates: DataFrame, snapshot_date: dt.date) -> int:
    """The date id of ``snapshot_date`` in a date dimension that holds it."""
    row = dim_dates.where(F.col("full_date") == F.lit(snapshot_date)).select("date_id").first()
    if row is None:
        raise ValueError(f"snapshot date {snapshot_date} is not in the date dimension")
    return int(row[0])


def number_lines(silver: DataFrame) -> DataFrame:
    """Add ``order_line_id`` = 1..n in (source_file, sheet, row_num) order.

    Rows repeated in full share their lineage and take consecutive ids in
    any order; a random tie-breaker lets a very large group of copies span
    several ranges instead of one task.
    """
    return ranking.row_positions(
        silver, ["source_file", "sheet", "row_num"], out="order_line_id", split_ties=True
    )


def fact_order_line(silver: DataFrame, products: DataFrame, dates_dim: DataFrame) -> DataFrame:
    """One keyed row per silver line with product and date surrogate keys and a dense line id.

    The date dimension is one row per day and is broadcast.  So is the product
    dimension up to a bounded number of rows: lines of a best-selling product
    then stay where they are, instead of meeting in one task.
    """
    # Numbering sorts and stores the lines, so columns that the fact lacks go first.
    lines = number_lines(silver.drop("description", "country"))
    product_keys = products.select(F.col("stock_code").alias("stockcode"), "product_id")
    date_keys = dates_dim.select(F.col("full_date").alias("_day"), F.col("date_id").alias("invoice_date_id"))
    return (
        ranking.join_lookup(lines, product_keys, ["stockcode"], null_safe=False)
        .join(F.broadcast(date_keys), F.to_date("invoicedate") == F.col("_day"), "left")
        .select(
            F.col("order_line_id").cast("long"),
            F.col("invoice").alias("invoice_no"),
            "customer_id",
            "product_id",
            "invoice_date_id",
            "quantity",
            F.col("price").alias("unit_price"),
            F.col("total_price").alias("line_total"),
        )
    )


# Reference SQL (DuckDB dialect) over CTE ``silver``; the snapshot date is
# today's date of the SQL session, as the default of the Spark jobs.
STAR_SQL = """
, dim_customer AS (
  SELECT customer_id, country FROM (
    SELECT customer_id, country,
           row_number() OVER (PARTITION BY customer_id ORDER BY (country IS NULL), cnt DESC, country) AS rn
    FROM (SELECT customer_id, country, count(*) AS cnt FROM silver GROUP BY customer_id, country))
  WHERE rn = 1),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY stockcode) AS BIGINT) AS product_id, stockcode AS stock_code, description
  FROM (
    SELECT stockcode, description,
           row_number() OVER (PARTITION BY stockcode ORDER BY cnt DESC, description) AS rn
    FROM (SELECT stockcode, description, count(*) AS cnt FROM silver
          WHERE description IS NOT NULL AND stockcode IS NOT NULL GROUP BY stockcode, description))
  WHERE rn = 1),
sale_dates AS (
  SELECT CAST(row_number() OVER (ORDER BY full_date) AS BIGINT) AS date_id, full_date
  FROM (SELECT DISTINCT CAST(invoicedate AS DATE) AS full_date FROM silver WHERE invoicedate IS NOT NULL)),
all_dates AS (
  SELECT * FROM sale_dates
  UNION ALL
  SELECT (SELECT coalesce(max(date_id), 0) + 1 FROM sale_dates), current_date
  WHERE current_date NOT IN (SELECT full_date FROM sale_dates)),
dim_date AS (
  SELECT date_id, full_date, CAST(day(full_date) AS INTEGER) AS day, CAST(month(full_date) AS INTEGER) AS month,
         CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter
  FROM all_dates),
snapshot AS (SELECT date_id AS snapshot_date_id FROM dim_date WHERE full_date = current_date),
fact_order_line AS (
  SELECT CAST(row_number() OVER (ORDER BY s.source_file, s.sheet, s.row_num) AS BIGINT) AS order_line_id,
         s.invoice AS invoice_no, s.customer_id, p.product_id, d.date_id AS invoice_date_id,
         s.quantity, s.price AS unit_price, s.total_price AS line_total
  FROM silver s
  LEFT JOIN dim_product p ON p.stock_code = s.stockcode
  LEFT JOIN dim_date d ON d.full_date = CAST(s.invoicedate AS DATE))
"""
