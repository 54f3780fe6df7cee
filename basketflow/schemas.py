"""Declared schemas of every stored table.

Tables are read with these schemas instead of inferring them, so a changed
file fails fast and Parquet scans prune to the named columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Bronze sale lines: one row per workbook sheet row, values as exported.
RETAIL_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_num", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("invoice", T.StringType()),
        T.StructField("stockcode", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoicedate", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer_id", T.DoubleType()),
        T.StructField("country", T.StringType()),
    ]
)

# Archived workbooks: one row per XLSX file, with the file itself.
WORKBOOK_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# The eight business columns a workbook sheet is expected to carry,
# named as they are after header normalisation, in bronze order.
BRONZE_VALUE_COLUMNS = (
    "invoice",
    "stockcode",
    "description",
    "quantity",
    "invoicedate",
    "price",
    "customer_id",
    "country",
)

UPLOAD_SHEETS = T.StructType(
    [
        T.StructField("sheet_id", T.LongType()),
        T.StructField("upload_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("sheet_index", T.IntegerType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
        T.StructField("headers", T.ArrayType(T.StringType())),
    ]
)

UPLOAD_ROWS = T.StructType(
    [
        T.StructField("sheet_id", T.LongType()),
        T.StructField("row_num", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

INGEST_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("upload_id", T.LongType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

# Typed bronze rows produced from uploaded sheets.
UPLOADED_BRONZE = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_num", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("invoice", T.StringType()),
        T.StructField("stockcode", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoicedate", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer_id", T.DoubleType()),
        T.StructField("country", T.StringType()),
    ]
)

PRICE_TYPE = T.DecimalType(18, 4)
MONEY_TYPE = T.DecimalType(38, 4)

SILVER_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_num", T.IntegerType()),
        T.StructField("invoice", T.StringType()),
        T.StructField("stockcode", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoicedate", T.TimestampNTZType()),
        T.StructField("price", PRICE_TYPE),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("total_price", MONEY_TYPE),
    ]
)


def require_columns(df: DataFrame, schema: T.StructType, what: str) -> None:
    """Fail early when ``df`` lacks a column of ``schema`` or holds it with another type."""
    present = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in present:
            problems.append(f"missing {field.name}")
        elif present[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {present[field.name].simpleString()},"
                f" expected {field.dataType.simpleString()}"
            )
    if problems:
        raise ValueError(f"{what}: " + "; ".join(problems))
