"""As-of scoring jobs against reference SQL, and the idempotent history upsert."""

from __future__ import annotations

import datetime as dt

from basketflow import queries
from basketflow.plans import snapshots
from basketflow.plans.silver import with_silver
from tests.oracle import assert_same


def test_segment_migration(spark, tables_medium):
    assert_same(queries.segment_migration(spark, tables_medium), tables_medium, with_silver(snapshots.SEGMENT_MIGRATION_SQL))


def test_monthly_snapshots(spark, tables_medium):
    assert_same(queries.rfm_monthly_snapshots(spark, tables_medium), tables_medium, with_silver(snapshots.MONTHLY_SNAPSHOTS_SQL))


def test_history_upsert(spark, tables_medium):
    assert_same(queries.rfm_history_upsert(spark, tables_medium), tables_medium, with_silver(snapshots.HISTORY_SQL))


def test_history_reapply_replaces(spark, tables_small, tmp_path):
    silver = queries.silver_lines(spark, tables_small)
    path = str(tmp_path / "history")
    once = snapshots.rfm_history_upsert(silver, path, (dt.date(2025, 11, 1),)).count()
    twice = snapshots.rfm_history_upsert(silver, path, (dt.date(2025, 11, 1), dt.date(2025, 11, 1))).count()
    assert once == twice > 0


def test_month_starts():
    assert snapshots.month_starts(dt.date(2024, 11, 1), dt.date(2025, 2, 1)) == [
        dt.date(2024, 11, 1), dt.date(2024, 12, 1), dt.date(2025, 1, 1), dt.date(2025, 2, 1),
    ]
