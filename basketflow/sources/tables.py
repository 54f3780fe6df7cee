"""Parquet tables and the bronze, silver and gold catalog layers.

Source tables live as ``<folder>/<name>.parquet``; they are always read with
their declared schema.  Layer tables are catalog tables (``bronze.*``,
``silver.*``, ``gold.*``) stored as Parquet in the session's warehouse.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketflow import schemas

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")

BRONZE_TABLE = "bronze.raw_online_retail"
SILVER_TABLE = "silver.cleaned_transactions"
QUARANTINE_TABLE = "silver.quarantined_transactions"
SILVER_BY_FILE_TABLE = "silver.lines_by_file"
UNREADABLE_CELLS_TABLE = "bronze.unreadable_cells"


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet_table(
    spark: SparkSession, folder: str, name: str, schema: T.StructType
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with a declared schema (no inference)."""
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_retail_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze sale lines of ``folder``."""
    return read_parquet_table(spark, folder, "retail_lines", schemas.RETAIL_LINES)


def read_upload_sheets(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, "upload_sheets", schemas.UPLOAD_SHEETS)


def read_upload_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, "upload_rows", schemas.UPLOAD_ROWS)


def read_ingest_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, "ingest_runs", schemas.INGEST_RUNS)


def read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, "workbook_files", schemas.WORKBOOK_FILES)


def ensure_layers(spark: SparkSession, layers: tuple[str, ...] = LAYERS) -> list[str]:
    """Create the layer databases if missing; return the databases that now exist."""
    for layer in layers:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    return [r[0] for r in spark.sql("SHOW DATABASES").collect()]


def table_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Folder of layer table ``name`` (``layer.table``): ``<root>/<layer>.db/<table>``.

    ``root`` defaults to the session's warehouse folder.
    """
    layer, table = name.split(".")
    base = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
    return f"{base}/{layer}.db/{table}"


def write_table(df: DataFrame, name: str, mode: str = "overwrite", root: str | None = None) -> int:
    """Write ``df`` as layer table ``name`` and return the rows written.

    The table is Parquet at a fixed location, registered in the catalog as
    an external table, so reruns from new sessions replace it in place.
    ``overwrite`` replaces schema and rows.  The row count is observed while
    writing, so the data is not scanned a second time.
    """
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    spark = df.sparkSession
    location = table_location(spark, name, root)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    registered = spark.catalog.tableExists(name)
    if registered and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} is a managed table; it is not replaced")
    obs = Observation(f"rows_{name.replace('.', '_')}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(location)
    rows = int(obs.get["rows"])
    if registered:
        # Dropping an external table removes only its catalog entry; it is
        # registered again so that its location and schema follow this write.
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    log.info("wrote %s (%d rows, %s)", name, rows, mode)
    return rows


def store(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Replace layer table ``name`` by ``df`` and return the stored rows."""
    write_table(df, name, root=root)
    return df.sparkSession.read.schema(df.schema).parquet(table_location(df.sparkSession, name, root))


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """All columns of catalog table ``name``."""
    return spark.table(name)
