"""Silver, gold and dashboard queries against reference SQL on the medium test tables."""

from __future__ import annotations

import os

import pytest

from basketflow import queries
from basketflow.plans import reports
from basketflow.plans.gold import gold_sql
from basketflow.plans.rfm import CUSTOMER_METRICS_SQL
from basketflow.plans.silver import SILVER_LINES_SQL, with_silver
from tests.conftest import data_root
from tests.oracle import assert_same

FOLDERS = ["sf0.01", "odd"]

GOLD_CASES = {
    "dim_customer": "SELECT * FROM dim_customer",
    "dim_product": "SELECT * FROM dim_product",
    "dim_date": "SELECT * FROM dim_date",
    "fact_order_line": "SELECT * FROM fact_order_line",
    "fact_rfm_customer": "SELECT * FROM fact_rfm_customer",
    "rfm_with_country": "SELECT * FROM rfm_with_country",
    "sales_by_country": reports.SALES_BY_COUNTRY_SQL,
    "top_products": reports.TOP_PRODUCTS_SQL,
    "sales_by_month": reports.SALES_BY_MONTH_SQL,
    "top_customers": reports.TOP_CUSTOMERS_SQL,
    "customer_kpis": reports.CUSTOMER_KPIS_SQL,
    "segment_counts": reports.SEGMENT_COUNTS_SQL,
    "segment_summary": reports.SEGMENT_SUMMARY_SQL,
    "rfm_score_distribution": reports.RFM_SCORE_DISTRIBUTION_SQL,
    "segment_country_matrix": reports.SEGMENT_COUNTRY_MATRIX_SQL,
    "segment_revenue_by_month": reports.SEGMENT_REVENUE_BY_MONTH_SQL,
    "gold_sql_report": reports.BEST_SELLERS_BY_SEGMENT.replace("gold.", ""),
}
ORDERED = {"sales_by_country", "top_products", "sales_by_month", "top_customers", "segment_counts"}


def test_silver_lines(spark, tables_medium):
    assert_same(queries.silver_lines(spark, tables_medium), tables_medium, SILVER_LINES_SQL)


def test_customer_metrics(spark, tables_medium):
    sql = with_silver(CUSTOMER_METRICS_SQL + " SELECT * FROM metrics")
    assert_same(queries.customer_rfm_metrics(spark, tables_medium), tables_medium, sql)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(GOLD_CASES))
def test_gold_query(spark, name, folder):
    path = os.path.join(data_root(), folder)
    df = getattr(queries, name)(spark, path)
    assert_same(df, path, gold_sql(GOLD_CASES[name]), ordered=name in ORDERED)


def test_quarantine_matches_sql(spark, tables_medium):
    from basketflow.plans.silver import QUARANTINE_SQL

    assert_same(queries.silver_quarantine(spark, tables_medium), tables_medium, QUARANTINE_SQL)
    stored = spark.table(queries.tables.QUARANTINE_TABLE)
    assert stored.count() == queries.silver_quarantine(spark, tables_medium).count() > 0


def test_report_text_keeps_its_literals(spark, tables_small):
    text = "SELECT 'it is gold.dim_date' AS said, count(*) AS days FROM GOLD.dim_date"
    row = queries.gold_sql_report(spark, tables_small, text).first()
    assert row["said"] == "it is gold.dim_date" and row["days"] > 0


def test_gold_names_may_be_quoted(spark, tables_small):
    text = """SELECT 'gold.dim_date' AS a, "gold.dim_date" AS b, count(*) > 0 AS c
              FROM `gold`.`dim_customer` JOIN gold.`fact_rfm_customer` USING (customer_id)"""
    assert tuple(queries.gold_sql_report(spark, tables_small, text).first()) == ("gold.dim_date", "gold.dim_date", True)
