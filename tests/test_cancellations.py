"""Cancelled units traced to sales, against a plain loop over every line."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from basketflow import queries, schemas
from basketflow.plans.cancellations import match_cancellations


def _by_hand(lines):
    """Units per (cancelled row, sale row), taking one unit at a time."""
    groups = defaultdict(list)
    for line in set(lines):
        groups[line["customer_id"], line["stockcode"]].append(line)
    taken = defaultdict(int)
    for group in groups.values():
        stack = []
        for line in sorted(group, key=lambda r: (r["invoicedate"], r["quantity"] < 0, r["row_num"])):
            for _ in range(abs(line["quantity"])):
                if line["quantity"] > 0:
                    stack.append(line["row_num"])
                else:
                    taken[line["row_num"], stack.pop() if stack else None] += 1
    return dict(taken)


def _lines(spark, rows):
    names = schemas.RETAIL_LINES.fieldNames()
    base = {"source_file": "a.xlsx", "sheet": "Orders", "loaded_at": dt.datetime(2025, 12, 1), "price": 1.0}
    return spark.createDataFrame([tuple((base | r).get(n) for n in names) for r in rows], schemas.RETAIL_LINES)


def test_units_come_from_the_latest_open_sales(spark):
    draw = random.Random(3)
    rows = []
    for n in range(1, 400):
        back = draw.random() < 0.4
        rows.append(
            {
                "row_num": n,
                "customer_id": float(draw.randrange(1, 4)),
                "stockcode": draw.choice("AB"),
                "invoicedate": dt.datetime(2025, 1, draw.randrange(1, 28)),
                "quantity": draw.randrange(1, 9) * (-1 if back else 1),
                "invoice": f" c{n}" if back else str(n),
            }
        )
    lines = _lines(spark, rows + rows[:50])
    got = match_cancellations(lines).collect()
    assert {(r["row_num"], r["sale_row_num"]): r["units"] for r in got} == _by_hand(lines.drop("loaded_at").collect())
    assert len(got) == len({(r["row_num"], r["sale_row_num"]) for r in got})


def test_incomplete_lines(spark):
    day = dt.datetime(2025, 1, 1)
    back = {"customer_id": 1.0, "quantity": -2, "invoice": "C1", "invoicedate": day, "stockcode": "A"}
    lines = _lines(
        spark,
        [
            {**back, "row_num": 1, "stockcode": None},
            {**back, "row_num": 2, "invoicedate": None},
            {**back, "row_num": 3, "customer_id": float("nan")},
            {**back, "row_num": 4, "customer_id": None},
            {**back, "row_num": 5},
            {**back, "row_num": 6, "quantity": 2, "invoice": None},
            {**back, "row_num": 7, "quantity": 5, "invoice": "7", "invoicedate": None},
        ],
    )
    got = {(r["row_num"], r["sale_row_num"], r["units"]) for r in match_cancellations(lines).collect()}
    assert got == {(1, None, 2), (2, None, 2), (5, 6, 2)}


def test_all_cancelled_units_are_accounted_for(spark, tables_medium):
    found = queries.match_cancellations(spark, tables_medium).selectExpr("sum(units)").first()[0]
    cancelled = (
        queries.bronze_lines(spark, tables_medium)
        .distinct()
        .where("customer_id is not null and not isnan(customer_id) and quantity < 0 and upper(trim(invoice)) like 'C%'")
    )
    assert found == -cancelled.selectExpr("sum(quantity)").first()[0] > 0
