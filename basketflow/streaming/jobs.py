"""Structured Streaming jobs over workbook rows arriving as files.

Each job reads a folder of Parquet files as a stream with a declared schema,
applies the same column expressions as the batch jobs, and writes with a
checkpoint, so a stopped job resumes where it left off.  ``run`` drives a
query to the end of the currently available files (``availableNow``), which
is also how a scheduled incremental run would use them.

Sinks:
- file sinks in append mode (silver lines, late lines, deduplicated bronze,
  uploaded rows) are exactly-once through the sink's own commit log;
- keyed running totals are written per micro-batch with ``foreachBatch``
  into a folder named by the batch id, which a rerun of the same batch
  overwrites, and read back as the latest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketflow import schemas
from basketflow.functions.dates import month_start
from basketflow.operators.ranking import sized_join
from basketflow.plans.ingest import sheet_layout, typed_rows
from basketflow.plans.quality import late_row
from basketflow.plans.silver import clean_lines
from basketflow.session import temporary_settings

LINEAGE = ["source_file", "sheet", "row_num"]


# State that grows with the rows is kept on disk, in a bounded amount of memory per
# executor; a batch saves only what it changed.
LARGE_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _state(spark: SparkSession, partitions: int | None, large: bool = True):
    """Start a stateful query with ``partitions`` state partitions, by default the session's shuffle partitions.

    These settings are read when a query starts, so they only need to be set
    around ``start()``.  Small state (one row per month) needs few partitions
    and fits in memory; state per row or customer needs many.
    """
    settings = LARGE_STATE if large else {}
    if partitions:
        settings = settings | {"spark.sql.shuffle.partitions": str(partitions)}
    return temporary_settings(spark, settings)


def read_bronze_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Bronze rows of the Parquet files arriving in ``folder``, oldest file first."""
    reader = spark.readStream.schema(schemas.RETAIL_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def read_upload_sheet_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.UPLOAD_SHEETS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def read_upload_row_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.UPLOAD_ROWS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait until the query has processed everything available, then return it."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    return query


def _append_files(df: DataFrame, path: str, checkpoint: str, name: str) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )


def bronze_to_silver(stream: DataFrame, silver_path: str, checkpoint: str) -> StreamingQuery:
    """Clean arriving bronze rows exactly as the batch silver job and append them to silver."""
    return _append_files(clean_lines(stream), silver_path, checkpoint, "bronze_to_silver")


def late_lines(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Write rows whose invoice month lies well before their workbook's load month.

    Late means the invoice is dated before the first day of the month before
    the load month; ``months_late`` counts whole months beyond that one.
    """
    months = (
        (F.year("loaded_at") * 12 + F.month("loaded_at"))
        - (F.year("invoicedate") * 12 + F.month("invoicedate"))
        - 1
    ).cast("int")
    late = stream.where(late_row(F.col("invoicedate"), F.col("loaded_at"))).select(
        *LINEAGE, "invoice", "invoicedate", "loaded_at", months.alias("months_late")
    )
    return _append_files(late, path, checkpoint, "late_lines")


def dedup_bronze(
    stream: DataFrame, path: str, checkpoint: str, state_partitions: int | None = None
) -> StreamingQuery:
    """Keep each workbook row (file, sheet, row number) once across batches and restarts.

    Every key is remembered for good: workbooks may arrive in any order and
    be sent again at any time.  The state therefore grows with the distinct
    rows; it is kept on disk.
    """
    with _state(stream.sparkSession, state_partitions):
        return _append_files(stream.dropDuplicates(LINEAGE), path, checkpoint, "dedup_bronze")


def write_batch_folder(path: str, batch: DataFrame, batch_id: int) -> None:
    """Write the changed keys of one batch, replacing what an earlier attempt at it wrote."""
    batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
        f"{path.rstrip('/')}/batch={batch_id}"
    )


def _batch_folder_writer(path: str):
    return lambda batch, batch_id: write_batch_folder(path, batch, batch_id)


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Newest row of every key among the per-batch folders written by a keyed job."""
    rows = spark.read.parquet(path)
    newest = Window.partitionBy(*keys).orderBy(F.desc("_batch"))
    return rows.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") == 1).drop("_r", "_batch", "batch")


def sales_by_month(stream: DataFrame, path: str, checkpoint: str, state_partitions: int | None = 4) -> StreamingQuery:
    """Running revenue and line count per invoice month, late rows included.

    The aggregation keeps one state row per month with no watermark, so a
    row updates its month however late it arrives; months are bounded by
    the calendar.  Changed months are written each batch.
    """
    monthly = (
        clean_lines(stream)
        .where(F.col("invoicedate").isNotNull())
        .groupBy(month_start(F.col("invoicedate")).alias("month"))
        .agg(F.sum("total_price").alias("revenue_exact"), F.count(F.lit(1)).alias("lines"))
    )
    with _state(stream.sparkSession, state_partitions, large=False):
        return (
            monthly.writeStream.outputMode("update")
            .foreachBatch(_batch_folder_writer(path))
            .option("checkpointLocation", checkpoint)
            .queryName("sales_by_month")
            .trigger(availableNow=True)
            .start()
        )


def read_sales_by_month(spark: SparkSession, path: str) -> DataFrame:
    latest = latest_per_key(spark, path, ["month"])
    return latest.select("month", F.col("revenue_exact").cast("double").alias("revenue"), "lines")


def customer_invoice_totals(
    stream: DataFrame, path: str, checkpoint: str, state_partitions: int | None = None
) -> StreamingQuery:
    """Running last purchase and spend per (customer, invoice) of cleaned rows.

    State is keyed by customer and invoice, so a customer with a tenth of all
    lines is spread over many state partitions; a late row of a known
    invoice only updates that invoice's totals.
    """
    pairs = (
        clean_lines(stream)
        .groupBy("customer_id", "invoice")
        .agg(F.max("invoicedate").alias("last_purchase"), F.sum("total_price").alias("monetary"))
    )
    with _state(stream.sparkSession, state_partitions):
        return (
            pairs.writeStream.outputMode("update")
            .foreachBatch(_batch_folder_writer(path))
            .option("checkpointLocation", checkpoint)
            .queryName("customer_invoice_totals")
            .trigger(availableNow=True)
            .start()
        )


def read_customer_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Per customer last purchase, distinct invoices and exact spend from the running pair totals."""
    pairs = latest_per_key(spark, path, ["customer_id", "invoice"])
    return pairs.groupBy("customer_id").agg(
        F.max("last_purchase").alias("last_purchase"),
        F.count("invoice").alias("frequency"),
        F.sum("monetary").cast("decimal(38,4)").alias("monetary"),
    )


def upload_ingest(
    stream: DataFrame, sheets: DataFrame, path: str, checkpoint: str, state_partitions: int | None = None
) -> StreamingQuery:
    """Type arriving upload rows against the fixed sheet table and append them to bronze.

    Rows repeated in full are emitted once even across batches, however far
    apart: the key (sheet, row number) is remembered for good.
    """
    typed = typed_rows(sheets, stream.dropDuplicates(["sheet_id", "row_num"]), deduplicate=False)
    with _state(stream.sparkSession, state_partitions):
        return _append_files(typed, path, checkpoint, "upload_ingest")


# Reference SQL (DuckDB dialect) for the final tables of the stream jobs.
# Over retail_lines: the late rows and the deduplicated bronze rows.
LATE_LINES_SQL = """
SELECT source_file, sheet, row_num, invoice, invoicedate, loaded_at,
       CAST((year(loaded_at) * 12 + month(loaded_at)) - (year(invoicedate) * 12 + month(invoicedate)) - 1 AS INTEGER) AS months_late
FROM retail_lines
WHERE invoicedate < date_trunc('month', loaded_at) - INTERVAL 1 MONTH
"""
DEDUP_BRONZE_SQL = """
SELECT DISTINCT ON (source_file, sheet, row_num) * FROM retail_lines
"""
# Over CTE ``silver``: running month totals once every row has arrived.
SALES_BY_MONTH_SQL = """
SELECT date_trunc('month', invoicedate)::DATE AS month, CAST(sum(total_price) AS DOUBLE) AS revenue, count(*) AS lines
FROM silver WHERE invoicedate IS NOT NULL GROUP BY 1
"""
