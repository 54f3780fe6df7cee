"""A 20-row hand-checked workbook: every gold table and report, and the scoring edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from basketflow import schemas
from basketflow.plans import reports
from basketflow.plans.gold import GoldTables
from basketflow.plans.silver import clean_lines

SNAPSHOT = dt.date(2021, 6, 30)

# Made-up sale lines covering duplicates, returns, zero and negative prices,
# a lowercase cancellation prefix, a missing customer and a code without a
# description: (sheet, row, invoice, stockcode, description, quantity,
# invoicedate, price, customer_id, country).
ROWS = """\
0,1,1001,10,MUG,2,2020-11-02 09:00:00,5.00,105,France
0,2,1002,9,LAMP,5,2020-12-15 10:00:00,20.00,107,Spain
0,3,1003,10,MUG,4,2020-12-15 11:00:00,5.00,101,France
0,4,1003,10,MUG,4,2020-12-15 11:00:00,5.00,101,France
0,5,1004,9,LAMP,3,2020-12-20 12:00:00,20.00,104,Germany
0,6,1005,10,CUP,6,2020-12-20 13:00:00,5.00,106,Spain
0,7,1006,10,MUG,1,2020-12-21 09:00:00,5.00,,France
0,8,C1007,9,LAMP,1,2020-12-22 09:00:00,20.00,104,Germany
1,1,1008,10A,MUG,4,2021-01-10 10:00:00,7.50,106,Italy
1,2,1009,9,LAMP,2,2021-01-10 14:00:00,20.00,104,Germany
1,3,1010,10,MUG,3,2021-02-01 09:00:00,5.00,102,France
1,4,1011,9,LAMP,4,2021-02-01 10:00:00,20.00,101,Belgium
1,5,1012,9,,1,2021-03-01 16:00:00,20.00,104,Germany
1,6,c1013,77,,8,2021-03-25 09:00:00,2.50,103,Italy
1,7,1014,10A,MUG,2,2021-03-31 18:00:00,7.50,102,France
1,8,1015,9,LAMP,2,2021-04-01 12:00:00,20.00,101,France
1,9,1016,10,MUG,-2,2021-04-02 09:00:00,5.00,105,France
1,10,1017,10,MUG,0,2021-04-03 09:00:00,5.00,105,France
1,11,1018,10,MUG,1,2021-04-04 09:00:00,0.00,108,France
1,12,1019,10,MUG,1,2021-04-05 09:00:00,-5.00,108,France
"""


def _bronze(spark, text=ROWS):
    rows = []
    for line in text.strip().splitlines():
        sheet, row, inv, code, desc, qty, ts, price, cust, country = line.split(",")
        rows.append(
            (
                f"book_{sheet}.xlsx", str(sheet), int(row), dt.datetime(2021, 5, 1), inv, code, desc or None, int(qty),
                dt.datetime.fromisoformat(ts), float(price), float(cust) if cust else None, country,
            )
        )
    return spark.createDataFrame(rows, schemas.RETAIL_LINES)


@pytest.fixture(scope="module")
def gold(spark):
    return GoldTables(clean_lines(_bronze(spark)), SNAPSHOT)


def test_silver(gold):
    rows = gold.silver.collect()
    assert len(rows) == 14
    assert sum(r["total_price"] for r in rows) == Decimal("500.0000")


def test_scores(gold):
    got = {
        r["customer_id"]: (r["recency"], r["frequency"], int(r["monetary"]), r["rfm_score"], r["segment"])
        for r in gold.fact_rfm_customer.collect()
    }
    assert got == {
        101: (1, 3, 160, "555", "Champions"),
        102: (1, 2, 30, "532", "Loyal"),
        103: (8, 1, 20, "411", "Recent"),
        104: (31, 3, 120, "355", "At Risk"),
        105: (151, 1, 10, "111", "Lost"),
        106: (82, 2, 60, "243", "Others"),
        107: (108, 1, 100, "124", "Lost"),
    }
    countries = {r["customer_id"]: r["country"] for r in gold.dim_customer.collect()}
    assert countries == {101: "France", 102: "France", 103: "Italy", 104: "Germany", 105: "France", 106: "Italy", 107: "Spain"}


def test_dimensions_and_fact(gold):
    assert [tuple(r) for r in gold.dim_product.orderBy("product_id").collect()] == [
        (1, "10", "MUG"), (2, "10A", "MUG"), (3, "9", "LAMP"),
    ]
    dates = [(r["date_id"], r["full_date"]) for r in gold.dim_date.orderBy("date_id").collect()]
    assert [d for _, d in dates] == [
        dt.date(2020, 11, 2), dt.date(2020, 12, 15), dt.date(2020, 12, 20), dt.date(2021, 1, 10),
        dt.date(2021, 2, 1), dt.date(2021, 3, 1), dt.date(2021, 3, 25), dt.date(2021, 3, 31),
        dt.date(2021, 4, 1), SNAPSHOT,
    ]
    assert [i for i, _ in dates] == list(range(1, 11))
    fact = gold.fact_order_line.orderBy("order_line_id").collect()
    assert [r["order_line_id"] for r in fact] == list(range(1, 15))
    assert [r["order_line_id"] for r in fact if r["product_id"] is None] == [12]
    assert {r["snapshot_date_id"] for r in gold.fact_rfm_customer.collect()} == {10}


def test_reports(gold):
    by_country = [(r["country"], r["revenue"], r["orders"]) for r in reports.sales_by_country(gold.silver, gold.dim_customer).collect()]
    assert by_country == [("France", 200.0, 6), ("Germany", 120.0, 3), ("Spain", 100.0, 1), ("Italy", 80.0, 3)]
    products = [(r["description"], r["units"], r["revenue"]) for r in reports.top_products(gold.silver, gold.dim_product).collect()]
    assert products == [("LAMP", 17, 340.0), ("MUG", 25, 140.0)]
    months = [(r["period"], r["revenue"]) for r in reports.sales_by_month(gold.silver, gold.dim_date).collect()]
    assert months == [("2020-11", 10.0), ("2020-12", 230.0), ("2021-01", 70.0), ("2021-02", 95.0), ("2021-03", 55.0), ("2021-04", 40.0)]
    kpi = reports.customer_kpis(gold.fact_rfm_customer).first()
    assert kpi["customers"] == 7 and kpi["total_monetary"] == 500.0
    assert abs(kpi["mean_monetary"] - 500 / 7) < 1e-9 and abs(kpi["mean_frequency"] - 13 / 7) < 1e-9
    counts = {r["segment"]: r["customers"] for r in reports.segment_counts(gold.fact_rfm_customer).collect()}
    assert counts == {"Lost": 2, "Champions": 1, "Loyal": 1, "Recent": 1, "At Risk": 1, "Others": 1}
    top = [r["customer_id"] for r in reports.top_customers(gold.rfm_with_country).collect()]
    assert top == [101, 104, 107, 106, 102, 103, 105]


def test_snapshot_dates(spark):
    silver = clean_lines(_bronze(spark))
    existing = GoldTables(silver, dt.date(2021, 2, 1))
    assert existing.dim_date.count() == 9 and existing.snapshot_date_id == 5
    earliest = GoldTables(silver, dt.date(2020, 1, 1))
    assert earliest.snapshot_date_id == 10


def test_sql_report_over_gold_views(gold):
    rows = gold.sql(
        "SELECT c.country, SUM(l.line_total) AS revenue FROM fact_order_line l "
        "JOIN dim_customer c USING (customer_id) GROUP BY c.country ORDER BY revenue DESC"
    ).collect()
    assert [(r["country"], float(r["revenue"])) for r in rows] == [
        ("France", 200.0), ("Germany", 120.0), ("Spain", 100.0), ("Italy", 80.0)
    ]


def test_table_preview_rows_come_from_the_table(spark, tables_small):
    from basketflow import queries

    full = {tuple(r) for r in queries.fact_rfm_customer(spark, tables_small).collect()}
    preview = [tuple(r) for r in queries.table_preview(spark, tables_small).collect()]
    assert len(preview) == min(5, len(full)) == len(set(preview))
    assert set(preview) <= full
