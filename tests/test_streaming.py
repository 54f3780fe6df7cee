"""Streaming jobs give the batch answers, whatever the batch boundaries and after a restart."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from basketflow import queries
from basketflow.plans import rfm
from basketflow.streaming import jobs


def _stage(df, folder: str, order_col: str, chunks: int, start: int = 0, stop: int | None = None) -> None:
    """Append ``df`` to ``folder`` in ``chunks`` separate writes, in ``order_col`` order."""
    ranked = df.withColumn("_chunk", F.ntile(chunks).over(Window.orderBy(order_col)))
    for i in range(start + 1, (stop or chunks) + 1):
        ranked.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.mode("append").parquet(folder)


def _rows(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and v != v else v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=str)


def test_silver_stream_survives_restart(spark, tables_small, tmp_path):
    bronze = queries.bronze_lines(spark, tables_small)
    src, out, ck = (str(tmp_path / n) for n in ("src", "out", "ck"))
    _stage(bronze, src, "loaded_at", 6, 0, 3)
    jobs.run(jobs.bronze_to_silver(jobs.read_bronze_stream(spark, src, 1), out, ck))
    _stage(bronze, src, "loaded_at", 6, 3, 6)
    jobs.run(jobs.bronze_to_silver(jobs.read_bronze_stream(spark, src, 2), out, ck))
    got = spark.read.parquet(out)
    assert _rows(got) == _rows(queries.silver_lines(spark, tables_small))


def test_month_totals_and_customer_metrics_stream(spark, tables_small, tmp_path):
    bronze = queries.bronze_lines(spark, tables_small)
    src = str(tmp_path / "src")
    _stage(bronze, src, "loaded_at", 5, 0, 2)
    months, mck = str(tmp_path / "months"), str(tmp_path / "mck")
    pairs, pck = str(tmp_path / "pairs"), str(tmp_path / "pck")
    jobs.run(jobs.sales_by_month(jobs.read_bronze_stream(spark, src, 1), months, mck))
    jobs.run(jobs.customer_invoice_totals(jobs.read_bronze_stream(spark, src, 1), pairs, pck))
    _stage(bronze, src, "loaded_at", 5, 2, 5)
    jobs.run(jobs.sales_by_month(jobs.read_bronze_stream(spark, src, 1), months, mck))
    jobs.run(jobs.customer_invoice_totals(jobs.read_bronze_stream(spark, src, 1), pairs, pck))

    silver = queries.silver_lines(spark, tables_small).where(F.col("invoicedate").isNotNull())
    expected = silver.groupBy(F.trunc(F.to_date("invoicedate"), "month").alias("month")).agg(
        F.sum("total_price").cast("double").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    assert _rows(jobs.read_sales_by_month(spark, months)) == _rows(expected)
    metrics = rfm.customer_metrics(queries.silver_lines(spark, tables_small)).select(
        "customer_id", "last_purchase", "frequency", "monetary"
    )
    assert _rows(jobs.read_customer_metrics(spark, pairs)) == _rows(metrics)


def test_late_and_dedup_streams(spark, tables_small, tmp_path):
    bronze = queries.bronze_lines(spark, tables_small)
    src = str(tmp_path / "src")
    _stage(bronze, src, "loaded_at", 4)
    late, lck = str(tmp_path / "late"), str(tmp_path / "lck")
    dedup, dck = str(tmp_path / "dedup"), str(tmp_path / "dck")
    jobs.run(jobs.late_lines(jobs.read_bronze_stream(spark, src, 1), late, lck))
    jobs.run(jobs.dedup_bronze(jobs.read_bronze_stream(spark, src, 1), dedup, dck))
    cutoff = F.add_months(F.trunc(F.to_date("loaded_at"), "month"), -1)
    expected_late = bronze.where(F.col("invoicedate") < cutoff).count()
    assert spark.read.parquet(late).count() == expected_late
    got = spark.read.parquet(dedup)
    assert got.count() == bronze.select("source_file", "sheet", "row_num").distinct().count()
    assert _rows(got) == _rows(bronze.dropDuplicates(["source_file", "sheet", "row_num"]))


def test_old_files_after_new_ones_lose_no_rows(spark, tables_small, tmp_path):
    bronze = queries.bronze_lines(spark, tables_small)
    src, out, ck = (str(tmp_path / n) for n in ("src", "out", "ck"))
    middle = bronze.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    for part in (F.col("loaded_at") > middle, F.col("loaded_at") <= middle, F.col("loaded_at") > middle):
        bronze.where(part).coalesce(1).write.mode("append").parquet(src)
        jobs.run(jobs.dedup_bronze(jobs.read_bronze_stream(spark, src, 1), out, ck))
    assert _rows(spark.read.parquet(out)) == _rows(bronze.dropDuplicates(["source_file", "sheet", "row_num"]))
