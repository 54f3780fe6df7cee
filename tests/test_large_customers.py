"""Order lines of a customer or product with very many of them are never sorted to join them."""

from __future__ import annotations

import contextlib
import io

import pytest

from basketflow import queries
from basketflow.operators import ranking


def _plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return plan.getvalue()


@pytest.fixture
def no_automatic_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_order_lines_stay_in_place_to_find_their_product(spark, tables_small, no_automatic_broadcast):
    assert "SortMergeJoin [stockcode" not in _plan(queries.fact_order_line(spark, tables_small))


def test_sql_over_many_customers_hashes_the_customers(spark, tables_small, no_automatic_broadcast, monkeypatch):
    gold = queries.gold_tables(spark, tables_small)
    text = "SELECT s.segment, count(*) AS lines FROM gold.fact_order_line l JOIN gold.fact_rfm_customer s ON s.customer_id = l.customer_id GROUP BY s.segment"
    few = gold.sql(text)
    gold.fact_order_line
    monkeypatch.setattr(ranking, "BROADCAST_LOOKUP_ROWS", 0)
    many = gold.sql(text)
    assert "BroadcastHashJoin [customer_id" in _plan(few)
    assert "ShuffledHashJoin [customer_id" in _plan(many)
    assert sorted(few.collect(), key=str) == sorted(many.collect(), key=str)
