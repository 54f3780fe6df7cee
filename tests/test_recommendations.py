"""Recommendations on made-up purchases with a known pattern, and their rules on whole tables."""

from __future__ import annotations

from basketflow import queries
from basketflow.plans.recommendations import recommend_products


def test_held_out_products_come_first(spark):
    # Customers buy from one of two ranges of five products; each misses one.
    lines = [
        (c, f"i{c}", f"{'AB'[c % 2]}{p}", 1)
        for c in range(40)
        for p in range(5)
        if p != c // 2 % 5
    ]
    silver = spark.createDataFrame([*lines, (99, "i99", "Z", 1), (99, "i99", None, 1)], "customer_id long, invoice string, stockcode string, quantity long")
    got = recommend_products(silver, k=3).collect()
    first = {r["customer_id"]: r["stockcode"] for r in got if r["rank"] == 1}
    assert all(first[c] == f"{'AB'[c % 2]}{c // 2 % 5}" for c in range(40))
    # Nobody else buys Z, so its buyer is offered the best-selling products.
    assert [r["stockcode"] for r in sorted(got, key=lambda r: r["rank"]) if r["customer_id"] == 99] == ["A0", "A1", "A2"]


def test_rare_pairs_and_all_neighbours_count(spark):
    lines = [(c, f"i{c}", "best", 1) for c in range(3000)]
    # Two of over 3000 invoices hold both R1 and R2; H shares two invoices with each of 60 products.
    lines += [(c, f"r{c}", p, 1) for c in (5000, 5001) for p in ("R1", "R2")] + [(5002, "r", "R1", 1), (5003, "h", "H", 1)]
    lines += [(6000 + c, f"h{c}", p, 1) for c in range(120) for p in ("H", f"N{c // 2}")]
    silver = spark.createDataFrame(lines, "customer_id long, invoice string, stockcode string, quantity long")
    got = recommend_products(silver, k=60).where("customer_id in (5002, 5003) and score > 0").collect()
    assert [r["stockcode"] for r in got if r["customer_id"] == 5002] == ["R2"]
    assert {r["stockcode"] for r in got if r["customer_id"] == 5003} == {f"N{i}" for i in range(60)}


def test_every_customer_gets_ten_new_products(spark, tables_medium):
    got = queries.product_recommendations(spark, tables_medium).cache()
    bought = queries.silver_lines(spark, tables_medium).select("customer_id", "stockcode").distinct()
    assert got.join(bought, ["customer_id", "stockcode"]).count() == 0
    customers = bought.where("stockcode is not null").select("customer_id").distinct().count()
    assert got.count() == got.select("customer_id", "stockcode").distinct().count() == 10 * customers
