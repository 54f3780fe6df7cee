"""Metrics under streaming uploads equal those of a full rebuild, in any order and after a stop."""

from __future__ import annotations

import pytest

from basketflow import queries
from basketflow.streaming import corrections, jobs


def test_a_customer_can_vanish_and_shrink(spark, tmp_path):
    """Made-up lines: file a is replaced by an upload without customer 1."""
    bronze = spark.createDataFrame(
        [("a", "S", 1, None, "i1", "c", "d", 2, None, 3.0, 1.0, "x"), ("a", "S", 2, None, "i2", "c", "d", 1, None, 5.0, 2.0, "x"),
         ("b", "S", 1, None, "i2", "c", "d", 1, None, 7.0, 2.0, "x")],
        queries.tables.schemas.RETAIL_LINES,
    )
    out, ck, sheet_files, row_files = (str(tmp_path / n) for n in ("out", "ck", "sheets", "rows"))
    corrections.start_metrics(bronze, out)
    assert {tuple(r)[::2] for r in corrections.read_metrics(spark, out).collect()} == {(1, 1), (2, 1)}
    spark.sql(
        "select 1L sheet_id, 1L upload_id, 'a' source_file, 'S' sheet, 0 sheet_index, timestamp_ntz'2025-01-01 00:00:00' uploaded_at, "
        "array('Invoice') headers"
    ).write.parquet(sheet_files)
    spark.sql("select 1L sheet_id, 1 row_num, array('i9') cells").write.parquet(row_files)
    jobs.run(corrections.apply_uploads(jobs.read_upload_sheet_stream(spark, sheet_files), jobs.read_upload_row_stream(spark, row_files), out, ck))
    assert [(r.customer_id, r.frequency, int(r.monetary)) for r in corrections.read_metrics(spark, out).collect()] == [(2, 1, 7)]
