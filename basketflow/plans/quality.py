"""Data-quality checks on bronze and reconciliation of silver with gold.

Profiles and duplicate searches are single grouped aggregations over the
bronze scan; reconciliation compares totals of already-built tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketflow.functions.dates import month_start
from basketflow.operators.repeats import possibly_repeated
from basketflow.operators.skew import grouped_distinct

DUPLICATE_KEY = [
    "source_file", "invoice", "stockcode", "description", "quantity",
    "invoicedate", "price", "customer_id", "country",
]


def column_profile(bronze: DataFrame) -> DataFrame:
    """NULLs, NaNs and exact distinct non-NULL values for every column of a table.

    One aggregation pass; NaN is one value for the distinct count because
    Spark normalises NaN in grouping keys.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for field in bronze.schema.fields:
        c = F.col(field.name)
        aggs.append(F.count_if(c.isNull()).alias(f"{field.name}__nulls"))
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"{field.name}__nans"))
        aggs.append(F.count_distinct(c).alias(f"{field.name}__distinct"))
    wide = bronze.agg(*aggs)
    rows = []
    for field in bronze.schema.fields:
        nans = (
            F.col(f"{field.name}__nans")
            if isinstance(field.dataType, (T.DoubleType, T.FloatType))
            else F.lit(0).cast("long")
        )
        rows.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.col(f"{field.name}__nulls").alias("nulls"),
                nans.alias("nans"),
                F.col(f"{field.name}__distinct").alias("distinct_values"),
            )
        )
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def duplicate_lines(bronze: DataFrame) -> DataFrame:
    """Groups of bronze lines equal in file and all values, with copies and distinct positions."""
    grouped = grouped_distinct(
        possibly_repeated(bronze, DUPLICATE_KEY),
        DUPLICATE_KEY,
        F.struct("sheet", "row_num"),
        "positions",
        [("copies", "count", F.lit(1))],
    )
    return grouped.where(F.col("copies") > 1).select(
        *DUPLICATE_KEY, F.col("copies").cast("long"), "positions"
    )


def late_row(invoicedate: F.Column, loaded_at: F.Column) -> F.Column:
    """True when the invoice lies before the first day of the month before the load month."""
    cutoff = F.add_months(month_start(loaded_at), -1)
    return F.coalesce(invoicedate < cutoff, F.lit(False))


def file_load_summary(bronze: DataFrame) -> DataFrame:
    """Per workbook file: load time, rows, sheets, invoice date range and rows that came late."""
    return bronze.groupBy("source_file").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("sheet").alias("sheets"),
        F.min("invoicedate").alias("first_invoicedate"),
        F.max("invoicedate").alias("last_invoicedate"),
        F.count_if(late_row(F.col("invoicedate"), F.col("loaded_at"))).alias("late_rows"),
    )


def _dense(df: DataFrame, col: str) -> F.Column:
    """One-row check that ``col`` runs exactly 1..n: n rows, n distinct values, min 1, max n."""
    return df.agg(
        (
            (F.count(F.lit(1)) == F.count_distinct(col))
            & (F.coalesce(F.min(col), F.lit(1)) == 1)
            & (F.coalesce(F.max(col), F.lit(0)) == F.count(F.lit(1)))
        ).alias("ok")
    )


def gold_reconciliation(silver: DataFrame, gold, sales_by_month: DataFrame | None = None) -> DataFrame:
    """Checks that silver and gold agree: row counts, money totals, dense ids, customer sets."""
    spark = silver.sparkSession
    lines = gold.fact_order_line
    checks = []
    silver_rows = silver.count()
    fact_rows = lines.count()
    checks.append(("fact_rows_match_silver", silver_rows == fact_rows))
    line_total = lines.agg(F.sum("line_total")).first()[0]
    monetary = gold.fact_rfm_customer.agg(F.sum("monetary")).first()[0]
    checks.append(("line_total_matches_monetary", line_total == monetary))
    month_lines = (
        lines.where(F.col("invoice_date_id").isNotNull())
        .join(F.broadcast(gold.dim_date.select(F.col("date_id").alias("invoice_date_id"), "year", "month")), "invoice_date_id")
        .groupBy("year", "month")
        .agg(F.sum("line_total").alias("r"))
        .agg(F.sum("r"))
        .first()[0]
    )
    dated = lines.where(F.col("invoice_date_id").isNotNull()).agg(F.sum("line_total")).first()[0]
    checks.append(("month_revenue_matches_lines", month_lines == dated))
    dense = all(
        _dense(df, col).first()[0]
        for df, col in (
            (lines, "order_line_id"),
            (gold.dim_product, "product_id"),
            (gold.dim_date, "date_id"),
            (gold.fact_rfm_customer, "rfm_id"),
        )
    )
    checks.append(("ids_dense", bool(dense)))
    a = gold.dim_customer.select("customer_id")
    b = gold.fact_rfm_customer.select("customer_id")
    same = a.exceptAll(b).limit(1).count() == 0 and b.exceptAll(a).limit(1).count() == 0
    checks.append(("customers_match", same))
    return spark.createDataFrame(checks, "check_name string, passed boolean")


# Reference SQL (DuckDB dialect) over retail_lines.
COLUMN_PROFILE_SQL = """
SELECT * FROM (VALUES
 ('source_file', (SELECT count(*) FILTER (WHERE source_file IS NULL) FROM retail_lines), 0, (SELECT count(DISTINCT source_file) FROM retail_lines)),
 ('sheet', (SELECT count(*) FILTER (WHERE sheet IS NULL) FROM retail_lines), 0, (SELECT count(DISTINCT sheet) FROM retail_lines)),
 ('row_num', (SELECT count(*) FILTER (WHERE row_num IS NULL) FROM retail_lines), 0, (SELECT count(DISTINCT row_num) FROM retail_lines)),
 ('loaded_at', (SELECT count(*) FILTER (WHERE loaded_at IS NULL) FROM retail_lines), 0, (SELECT count(DISTINCT loaded_at) FROM retail_lines)),
 ('invoice', (SELECT count(*) FILTER (WHERE invoice IS NULL) FROM retail_lines), 0, (SELECT count(DISTINCT invoice) FROM retail_lines)),
 ('stockcode', (SELECT count(*) FILTER (WHERE stockcode IS NULL) FROM retail_lines), 0, (SELECT count(DISTINCT stockcode) FROM retail_lines)),
 ('description', (SELECT count(*) FILTER (WHERE description IS NULL) FROM retail_lines), 0, (SELECT count(DISTINCT description) FROM retail_lines)),
 ('quantity', (SELECT count(*) FILTER (WHERE quantity IS NULL) FROM retail_lines), 0, (SELECT count(DISTINCT quantity) FROM retail_lines)),
 ('invoicedate', (SELECT count(*) FILTER (WHERE invoicedate IS NULL) FROM retail_lines), 0, (SELECT count(DISTINCT invoicedate) FROM retail_lines)),
 ('price', (SELECT count(*) FILTER (WHERE price IS NULL) FROM retail_lines), (SELECT count(*) FILTER (WHERE isnan(price)) FROM retail_lines), (SELECT count(DISTINCT price) FROM retail_lines)),
 ('customer_id', (SELECT count(*) FILTER (WHERE customer_id IS NULL) FROM retail_lines), (SELECT count(*) FILTER (WHERE isnan(customer_id)) FROM retail_lines), (SELECT count(DISTINCT customer_id) FROM retail_lines)),
 ('country', (SELECT count(*) FILTER (WHERE country IS NULL) FROM retail_lines), 0, (SELECT count(DISTINCT country) FROM retail_lines))
) AS t(column_name, nulls, nans, distinct_values)
"""
DUPLICATE_LINES_SQL = """
SELECT source_file, invoice, stockcode, description, quantity, invoicedate, price, customer_id, country,
       count(*) AS copies, count(DISTINCT (sheet, row_num)) AS positions
FROM retail_lines GROUP BY ALL HAVING count(*) > 1
"""
FILE_LOAD_SUMMARY_SQL = """
SELECT source_file, min(loaded_at) AS loaded_at, count(*) AS rows, count(DISTINCT sheet) AS sheets,
       min(invoicedate) AS first_invoicedate, max(invoicedate) AS last_invoicedate,
       count(*) FILTER (WHERE invoicedate < date_trunc('month', loaded_at) - INTERVAL 1 MONTH) AS late_rows
FROM retail_lines GROUP BY source_file
"""
