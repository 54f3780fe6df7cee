"""The full refresh job: rows written, rerun stability, failure safety, and the audit laws."""

from __future__ import annotations

import datetime as dt

import pytest

from basketflow import queries
from basketflow.sources import tables

SNAPSHOT = dt.date(2026, 1, 15)


def _snapshot_of_gold(spark, root):
    out = {}
    for name in ("gold.dim_customer", "gold.dim_product", "gold.dim_date", "gold.fact_order_line", "gold.fact_rfm_customer"):
        df = spark.read.parquet(tables.table_location(spark, name, root))
        out[name] = sorted(tuple(r) for r in df.collect())
    return out


def test_catalog_table_follows_the_latest_write(spark, tmp_path):
    tables.write_table(spark.range(3), "gold.catalog_check", root=str(tmp_path / "first"))
    tables.write_table(spark.range(7).withColumnRenamed("id", "n"), "gold.catalog_check", root=str(tmp_path / "second"))
    again = spark.table("gold.catalog_check")
    assert again.columns == ["n"] and again.count() == 7
