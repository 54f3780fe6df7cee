"""Customer metrics that stay right while uploads stream in and replace earlier files.

The lines of a workbook file are held as totals per customer and invoice.
Replacing a file replaces its totals, which takes its earlier lines back; the
metrics of a customer are then merged anew from the totals of all files.  That
is done only for customers who are in the old or the new file.

Everything stored may be written again by a batch that was stopped: uploaded
sheets and rows count once however often they are stored, totals are replaced
per file, and the customers of a file are noted before its old totals go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketflow import schemas
from basketflow.operators.ranking import freeze
from basketflow.operators.repeats import each_once
from basketflow.plans import ingest
from basketflow.plans.rfm import CUSTOMER_METRICS_SQL
from basketflow.plans.silver import clean_lines, with_silver
from basketflow.streaming.jobs import latest_per_key, write_batch_folder

TOTALS = "customer_id long, invoice string, last_purchase timestamp_ntz, monetary decimal(38,4), source_file string"


def _invoice_totals(silver: DataFrame) -> DataFrame:
    return silver.groupBy("customer_id", "invoice", "source_file").agg(
        F.max("invoicedate").alias("last_purchase"), F.sum("total_price").cast("decimal(38,4)").alias("monetary")
    ).select("customer_id", "invoice", "last_purchase", "monetary", "source_file")


def _metrics(totals: DataFrame) -> DataFrame:
    return totals.groupBy("customer_id").agg(
        F.max("last_purchase").alias("last_purchase"),
        F.count_distinct("invoice").alias("frequency"),
        F.sum("monetary").cast("decimal(38,4)").alias("monetary"),
    )


def _totals(spark: SparkSession, path: str) -> DataFrame:
    # A file without valid lines keeps one row without a customer.
    return spark.read.schema(TOTALS).parquet(f"{path}/totals").where("customer_id is not null")


def start_metrics(bronze: DataFrame, path: str) -> None:
    """Store totals and metrics of ``bronze``, each workbook row once, below the new folder ``path``."""
    spark = bronze.sparkSession
    lines = clean_lines(each_once(bronze, ingest.LINEAGE))
    _invoice_totals(lines).hint("rebalance", "source_file").write.partitionBy("source_file").parquet(f"{path}/totals")
    write_batch_folder(f"{path}/metrics", _metrics(_totals(spark, path)), -1)


def _apply(batch: DataFrame, batch_id: int, path: str) -> None:
    spark = batch.sparkSession
    batch.where("sheet is not null").select("sheet.*").write.mode("append").parquet(f"{path}/sheets")
    rows = batch.where("row is not null").select("row.*")
    rows.hint("rebalance", "sheet_id").write.mode("append").partitionBy("sheet_id").parquet(f"{path}/rows")

    sheets = spark.read.schema(schemas.UPLOAD_SHEETS).parquet(f"{path}/sheets").dropDuplicates(["sheet_id"])
    arrived = batch.select(F.coalesce("sheet.sheet_id", "row.sheet_id").alias("sheet_id")).distinct()
    named = sheets.join(arrived, "sheet_id", "left_semi").select("source_file").distinct()
    files = freeze(ingest.latest_uploads(sheets).join(named, "source_file", "left_semi"), "replaced-files")
    if files.isEmpty():  # rows whose sheets are still to come
        return
    # Joining on the folder's partition column reads only the rows of these uploads.
    current = sheets.join(files, "upload_id", "left_semi")
    stored = spark.read.schema(schemas.UPLOAD_ROWS).parquet(f"{path}/rows")
    replacing = freeze(_invoice_totals(clean_lines(ingest.typed_rows(current, stored))), "replacing-totals")

    replaced = _totals(spark, path).join(files, "source_file", "left_semi")
    touched = replaced.select("customer_id").unionByName(replacing.select("customer_id")).distinct()
    touched.withColumn("at_batch", F.lit(batch_id)).write.mode("append").parquet(f"{path}/touched")
    noted = spark.read.schema("customer_id long, at_batch long").parquet(f"{path}/touched")
    customers = noted.where(F.col("at_batch") == batch_id).select("customer_id").distinct()

    ingest.replace_files(replacing, files, f"{path}/totals")
    merged = _metrics(_totals(spark, path).join(customers, "customer_id", "left_semi"))
    # A customer without any line left keeps a row without a frequency.
    write_batch_folder(f"{path}/metrics", customers.join(merged, "customer_id", "left"), batch_id)


def apply_uploads(sheets: DataFrame, rows: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Apply streams of uploaded sheets and rows, in any order, to the metrics of ``start_metrics``.

    An upload replaces all rows of its file unless a later upload of the file
    has arrived.  A row may come before its sheet, and more than once.
    """
    kind = {"sheet": schemas.UPLOAD_SHEETS, "row": schemas.UPLOAD_ROWS}
    events = [
        stream.select(*[F.struct("*").alias(n) if n == name else F.lit(None).cast(kind[n]).alias(n) for n in kind])
        for name, stream in (("sheet", sheets), ("row", rows))
    ]
    return (
        events[0]
        .unionByName(events[1])
        .writeStream.foreachBatch(lambda batch, batch_id: _apply(batch, batch_id, path))
        .option("checkpointLocation", checkpoint)
        .queryName("upload_corrections")
        .trigger(availableNow=True)
        .start()
    )


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """``customer_id, last_purchase, frequency, monetary`` as they stand after the last batch."""
    return latest_per_key(spark, f"{path}/metrics", ["customer_id"]).where("frequency is not null")


# Reference SQL (DuckDB dialect) over retail_lines, upload_sheets and upload_rows.
_SILVER_SQL = with_silver(CUSTOMER_METRICS_SQL).strip().removeprefix("WITH ").replace("retail_lines", "merged")
CORRECTED_METRICS_SQL = (
    f"WITH merged AS ({ingest.MERGE_SQL}), {_SILVER_SQL} SELECT customer_id, last_purchase, frequency, monetary FROM metrics"
)
