"""XLSX workbooks as a Spark data source: ``spark.read.format("workbook").load(folder)``.

Call ``register(spark)`` once per session first.
Every sheet is a partition of its own and is read in batches.  Files are
opened with pyarrow, so the folder may be local or in any store that pyarrow
knows; ``workbook.read_workbooks`` opens them with Spark's own readers instead.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from basketflow.sources import workbook

_ROW = pa.schema(
    [
        ("path", pa.string()), ("sheet", pa.string()), ("sheet_index", pa.int32()), ("row_num", pa.int32()),
        ("cells", pa.list_(pa.string())), ("loaded_at", pa.timestamp("us")),
    ]
)


@dataclass
class Sheet(InputPartition):
    """One sheet of a workbook file."""

    path: str
    index: int


class WorkbookReader(DataSourceReader):
    def __init__(self, folder: str):
        self.folder = folder

    def partitions(self) -> list[Sheet]:
        store, folder = fs.FileSystem.from_uri(self.folder)
        found = store.get_file_info(fs.FileSelector(folder, recursive=True))
        sheets = []
        for file in sorted(f.path for f in found if f.is_file and f.path.endswith(".xlsx")):
            with store.open_input_file(file) as content:
                try:
                    count = workbook.sheet_count(content)
                except workbook.DAMAGE:
                    count = 1  # reading it will tell
            sheets += [Sheet(file, i) for i in range(count)]
        return sheets

    def read(self, sheet: Sheet) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.folder)
        loaded = store.get_file_info(sheet.path).mtime.replace(tzinfo=None)
        with store.open_input_file(sheet.path) as content:
            for rows in workbook.decoded_rows(sheet.path, sheet.index, loaded, content):
                yield pa.RecordBatch.from_pylist([dict(zip(_ROW.names, row)) for row in rows], _ROW)


class WorkbookFormat(DataSource):
    """Raw rows of every sheet of every workbook below a folder, as ``workbook.workbook_contents`` gives them.

    A damaged file has a row numbered ``workbook.UNREADABLE`` besides the rows
    read before the damage; ``workbook.without_damaged_files`` removes those.
    """

    @classmethod
    def name(cls) -> str:
        return "workbook"

    def schema(self) -> str:
        return workbook.ROW_SCHEMA

    def reader(self, schema) -> WorkbookReader:
        path = self.options["path"]
        return WorkbookReader(path if ":/" in path else f"file://{path}")


def register(spark) -> None:
    """Make the format known to ``spark``; executors then need pyarrow and pandas, but not this package."""
    for module in (sys.modules[__name__], workbook):
        cloudpickle.register_pickle_by_value(module)
    spark.dataSource.register(WorkbookFormat)
