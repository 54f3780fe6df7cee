"""Customer, product, sales and data-quality queries against reference SQL."""

from __future__ import annotations

import os

import pytest

from basketflow import queries
from basketflow.plans import quality, sales

FOLDERS = ["sf0.01", "odd"]


def test_reconciliation_passes(spark, tables_small):
    rows = queries.gold_reconciliation(spark, tables_small).collect()
    assert len(rows) == 5
    assert all(r["passed"] for r in rows), rows
