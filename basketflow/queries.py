"""Ready-to-run queries over a folder of source tables.

Each function takes a ``SparkSession`` and the folder holding the Parquet
tables (``retail_lines.parquet``, ``upload_sheets.parquet``, ...) and returns
a DataFrame.  They wire the readers to the plans with default parameters;
use the plan functions directly to change a parameter.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from basketflow.plans import (
    approx,
    cancellations,
    customers,
    forecasts,
    learning,
    quality,
    recommendations,
    reports,
    rfm,
    sales,
    silver,
    snapshots,
)
from basketflow.plans.gold import GoldTables
from basketflow.plans.silver import clean_lines
from basketflow.session import ensure_checkpoint_dir
from basketflow.sources import tables, workbook

log = logging.getLogger(__name__)


def _new_path(spark: SparkSession, label: str) -> str:
    """An unused path inside the checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}_{uuid.uuid4().hex}"


def silver_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Silver sale lines cleaned from the folder's bronze lines."""
    return clean_lines(tables.read_retail_lines(spark, folder))


def gold_tables(spark: SparkSession, folder: str, snapshot_date: dt.date | None = None) -> GoldTables:
    return GoldTables(silver_lines(spark, folder), snapshot_date)


def customer_rfm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.customer_metrics(silver_lines(spark, folder))


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return gold_tables(spark, folder).dim_customer


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return gold_tables(spark, folder).dim_product


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return gold_tables(spark, folder).dim_date


def fact_order_line(spark: SparkSession, folder: str) -> DataFrame:
    return gold_tables(spark, folder).fact_order_line


def fact_rfm_customer(spark: SparkSession, folder: str) -> DataFrame:
    return gold_tables(spark, folder).fact_rfm_customer


def rfm_with_country(spark: SparkSession, folder: str) -> DataFrame:
    return gold_tables(spark, folder).rfm_with_country


def sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    g = gold_tables(spark, folder)
    return reports.sales_by_country(g.silver, g.dim_customer)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    g = gold_tables(spark, folder)
    return reports.top_products(g.silver, g.dim_product)


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    g = gold_tables(spark, folder)
    return reports.sales_by_month(g.silver, g.dim_date)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers(gold_tables(spark, folder).rfm_with_country)


def customer_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_kpis(gold_tables(spark, folder).fact_rfm_customer)


def segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.segment_counts(gold_tables(spark, folder).fact_rfm_customer)


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    return reports.table_preview(gold_tables(spark, folder).fact_rfm_customer)


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.segment_summary(gold_tables(spark, folder).fact_rfm_customer)


def rfm_score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rfm_score_distribution(gold_tables(spark, folder).fact_rfm_customer)


def segment_country_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.segment_country_matrix(gold_tables(spark, folder).rfm_with_country)


def segment_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    g = gold_tables(spark, folder)
    return reports.segment_revenue_by_month(g.silver, g.fact_rfm_customer)


def bronze_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze sale lines of the folder, read with their declared schema."""
    return tables.read_retail_lines(spark, folder)


def silver_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that cleaning removes, stored beside silver."""
    return tables.store(silver.quarantined_lines(bronze_lines(spark, folder)), tables.QUARANTINE_TABLE)


def net_revenue_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    return customers.net_revenue_by_customer(bronze_lines(spark, folder))


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_lifetime_summary(silver_lines(spark, folder))


def inter_purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return customers.inter_purchase_gaps(silver_lines(spark, folder))


def new_vs_returning_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return customers.new_vs_returning_by_month(silver_lines(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.cohort_retention(silver_lines(spark, folder))


def pareto_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.pareto_customers(gold_tables(spark, folder).fact_rfm_customer)


def top_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    g = gold_tables(spark, folder)
    return customers.top_customers_by_country(g.fact_rfm_customer, g.dim_customer)


def customer_country_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_country_conflicts(silver_lines(spark, folder))


def customer_360(spark: SparkSession, folder: str) -> DataFrame:
    g = gold_tables(spark, folder)
    return customers.customer_360(g.silver, g.rfm_with_country)


def gold_sql_report(spark: SparkSession, folder: str, text: str = reports.BEST_SELLERS_BY_SEGMENT) -> DataFrame:
    """Rows of any SQL query over the gold tables."""
    return gold_tables(spark, folder).sql(text)


def match_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    return cancellations.match_cancellations(bronze_lines(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return recommendations.recommend_products(silver_lines(spark, folder))


def guest_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return sales.guest_revenue_by_month(bronze_lines(spark, folder))


def daily_sales_rolling(spark: SparkSession, folder: str) -> DataFrame:
    return sales.daily_sales_rolling(silver_lines(spark, folder))


def month_over_month_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return sales.month_over_month_by_country(silver_lines(spark, folder))


def weekday_hour_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales.weekday_hour_sales(silver_lines(spark, folder))


def average_order_value_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return sales.average_order_value_by_month(silver_lines(spark, folder))


def revenue_rollup_country_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return sales.revenue_rollup_country_quarter(silver_lines(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.column_profile(bronze_lines(spark, folder))


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_lines(bronze_lines(spark, folder))


def file_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.file_load_summary(bronze_lines(spark, folder))


def gold_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    g = gold_tables(spark, folder)
    return quality.gold_reconciliation(g.silver, g)


def upload_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tables.read_upload_sheets(spark, folder), tables.read_upload_rows(spark, folder)


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.segment_migration(silver_lines(spark, folder))


def rfm_monthly_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.rfm_monthly_snapshots(silver_lines(spark, folder))


def rfm_history_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the default snapshots to a new history folder inside the checkpoint folder."""
    return snapshots.rfm_history_upsert(silver_lines(spark, folder), _new_path(spark, "rfm_history"))


def approx_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_rfm_scores(silver_lines(spark, folder))


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_customers_by_month(silver_lines(spark, folder))


def approx_monetary_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_monetary_quantiles(silver_lines(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx.frequent_stock_codes(silver_lines(spark, folder))


def customer_sample_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return approx.customer_sample_by_segment(gold_tables(spark, folder).fact_rfm_customer)


def kmeans_rfm_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return learning.kmeans_rfm_clusters(rfm.customer_metrics(silver_lines(spark, folder)))


def workbook_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of every sheet of every archived workbook."""
    contents = workbook.workbook_contents(tables.read_workbook_files(spark, folder))
    return workbook.typed_workbook_rows(contents)


def churn_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    scores, _auc = learning.churn_risk_model(silver_lines(spark, folder))
    return scores


def forecast_customer_value(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts.forecast_customer_value(silver_lines(spark, folder))


def forecast_product_demand(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts.forecast_product_demand(silver_lines(spark, folder))
