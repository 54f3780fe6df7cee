"""Byte-level text helpers shared by the Python tasks, and their Spark SQL twins."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASCII_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

# White space is these six ASCII characters everywhere in this package, which
# is also what bytes.split() and bytes.strip() mean by it.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``, a file or a folder of files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def words(text: bytes) -> list[bytes]:
    """Lower-case (A-Z only) words of a UTF-8 text, split at ASCII white space."""
    return text.translate(ASCII_LOWER).split()


def texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column, null as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def batches(rows: Iterator[pa.RecordBatch], limit: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Cut record batches whose texts are long into slices of about ``limit`` bytes."""
    for batch in rows:
        step = max(1, int(batch.num_rows * limit / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def text_or_empty(column: str | Column = "text") -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters as they are."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.lower(text) == text, text).otherwise(F.translate(text, letters, letters.lower()))
