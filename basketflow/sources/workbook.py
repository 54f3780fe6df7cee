"""Read XLSX workbooks as a Spark job: one task per sheet, raw cell texts.

``spark.read.format("binaryFile")`` lists and loads the files.  Each file's
sheets are listed and spread over tasks, which decode them with the standard
library (``zipfile`` and streaming XML parsing) and emit one row per sheet
row, in batches: path, sheet, sheet position, row number (0 for the header
row) and the cell texts in column order.  The rows then go through the same
header normalisation and strict cell typing as uploaded sheets, so a workbook
on disk and an uploaded one give identical bronze rows.

Cell texts follow the upload conventions: numbers in plain notation (whole
numbers without a fraction), dates as ``YYYY-MM-DD HH:MM:SS``, booleans as
TRUE/FALSE, empty cells as NULL.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators.ranking import freeze, sized_join
from basketflow.plans.ingest import typed_rows

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_M = "{%s}" % _NS["m"]
_R = "{%s}" % _NS["r"]

# Built-in number formats that display dates or times (ECMA-376 part 1, 18.8.30).
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_DATE_TOKENS = re.compile(r"[dmyhs]", re.IGNORECASE)
# How strings hold characters that XML can't.
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")
_QUOTED = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')

ROW_SCHEMA = "path string, sheet string, sheet_index int, row_num int, cells array<string>, loaded_at timestamp_ntz"
BATCH_ROWS = 10_000
UNREADABLE = -1
# More sheets than this share tasks.
SHEET_TASKS = 10_000
# What decoding raises when a file is cut short, no workbook, or refers to parts or texts that it lacks.
DAMAGE = (
    zipfile.BadZipFile, zlib.error, EOFError, ET.ParseError, LookupError, ValueError, TypeError, ArithmeticError, RuntimeError,
)


def _column_index(ref: str) -> int:
    """0-based column of a cell reference such as ``AB12``."""
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _number_text(v: float) -> str:
    if not math.isfinite(v):
        return repr(v)
    return str(int(v)) if v == int(v) else format(Decimal(repr(v)), "f")


def _second(moment: dt.datetime) -> str:
    """The nearest second."""
    return (moment + dt.timedelta(microseconds=500_000)).strftime("%Y-%m-%d %H:%M:%S")


def _serial_to_text(v: float, date1904: bool) -> str:
    base = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
    try:
        return _second(base + dt.timedelta(days=v))
    except (ValueError, OverflowError):  # no date has this number, which stays one
        return _number_text(v)


def _iso_to_text(text: str) -> str:
    try:
        return _second(dt.datetime.fromisoformat(text.strip()).replace(tzinfo=None))
    except (ValueError, OverflowError):
        return text


def _string(node) -> str:
    """Text of a string item: its own and that of its formatted runs, without hints on pronunciation."""
    parts = [*node.findall("m:t", _NS), *node.findall("m:r/m:t", _NS)]
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), "".join(t.text or "" for t in parts))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out = []
    with z.open("xl/sharedStrings.xml") as f:
        for _, el in ET.iterparse(f):
            if el.tag == _M + "si":
                out.append(_string(el))
                el.clear()
    return out


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date or time."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for fmt in root.iter(_M + "numFmt"):
        code = _QUOTED.sub("", fmt.get("formatCode", ""))
        custom[int(fmt.get("numFmtId"))] = bool(_DATE_TOKENS.search(code))
    styles = set()
    xfs = root.find("m:cellXfs", _NS)
    for i, xf in enumerate(xfs if xfs is not None else []):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
            styles.add(i)
    return styles


def _sheets(z: zipfile.ZipFile) -> tuple[list[tuple[str, str]], bool]:
    """(sheet name, part path) in workbook order, and whether the 1904 date system is used."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    pr = wb.find("m:workbookPr", _NS)
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter("{%s}Relationship" % _NS["rel"])}
    out = []
    for s in wb.iter(_M + "sheet"):
        target = targets[s.get(_R + "id")]
        part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((s.get("name"), part))
    return out, date1904


def _cell_text(c, shared: list[str], date_styles: set[int], date1904: bool) -> str | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        node = c.find("m:is", _NS)
        return None if node is None else _string(node)
    v = c.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind in ("str", "e"):
        return v.text
    if kind == "d":
        return _iso_to_text(v.text)
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    number = float(v.text)
    if int(c.get("s", "0")) in date_styles:
        return _serial_to_text(number, date1904)
    return _number_text(number)


def sheet_count(file) -> int:
    """Number of sheets of the workbook in a binary file."""
    with zipfile.ZipFile(file) as z:
        return len(_sheets(z)[0])


def sheet_rows(file, index: int) -> Iterator[tuple[str, int, int, list[str | None]]]:
    """(sheet, sheet_index, row_num, cells) for every non-empty row of one sheet of a workbook."""
    with zipfile.ZipFile(file) as z:
        shared = _shared_strings(z)
        date_styles = _date_styles(z)
        sheets, date1904 = _sheets(z)
        sheet, part = sheets[index]
        with z.open(part) as f:
            header_row, sheet_row, rows = None, 0, None
            for event, el in ET.iterparse(f, ("start", "end")):
                if event == "start":
                    rows = el if el.tag == _M + "sheetData" else rows
                    continue
                if el.tag != _M + "row":
                    continue
                # References are optional: a row or cell without one follows the last.
                sheet_row = int(el.get("r")) if el.get("r") else sheet_row + 1
                cells: dict[int, str | None] = {}
                col = -1
                for c in el.iter(_M + "c"):
                    col = _column_index(c.get("r")) if c.get("r") else col + 1
                    cells[col] = _cell_text(c, shared, date_styles, date1904)
                rows.clear()
                if not any(v is not None for v in cells.values()):
                    continue
                values = [cells.get(i) for i in range(max(cells) + 1)]
                header_row = sheet_row if header_row is None else header_row
                yield sheet, index, sheet_row - header_row, values


def decoded_rows(path: str, index: int, loaded: dt.datetime, file) -> Iterator[list[tuple]]:
    """Rows of ``ROW_SCHEMA`` of one sheet in batches; the last is numbered ``UNREADABLE`` if the file is damaged."""
    rows = []
    try:
        for row in sheet_rows(file, index):
            rows.append((path, *row, loaded))
            if len(rows) == BATCH_ROWS:
                yield rows
                rows = []
    except DAMAGE:
        rows = [(path, None, None, UNREADABLE, None, loaded)]
    yield rows


def _list_sheets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each file once for each of its sheets; a file whose sheets can't be listed has one, which can't be read."""
    for batch in batches:
        counts = []
        for content in batch["content"]:
            try:
                counts.append(sheet_count(io.BytesIO(content)))
            except DAMAGE:
                counts.append(1)
        for i, count in enumerate(counts):
            for index in range(count):
                yield batch.iloc[i : i + 1].assign(sheet_index=index)


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["path", "sheet", "sheet_index", "row_num", "cells", "loaded_at"]
    for batch in batches:
        for path, modified, content, index in zip(*(batch[c] for c in ("path", "modified_at", "content", "sheet_index"))):
            loaded = pd.Timestamp(modified)
            if loaded.tzinfo is not None:
                loaded = loaded.tz_convert(None)
            for rows in decoded_rows(path, index, loaded, io.BytesIO(content)):
                yield pd.DataFrame(rows, columns=columns)


def workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """``path, modified_at, content`` of every ``.xlsx`` file in a folder and the folders below it."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    return files.select("path", F.col("modificationTime").alias("modified_at"), "content")


def workbook_contents(files: DataFrame) -> DataFrame:
    """Raw rows of every sheet of ``files`` (row 0 = header), decoded once and kept in the checkpoint folder.

    A file that is damaged or no workbook gives a single row numbered
    ``UNREADABLE``.  The decoder is shipped to the executors by value, so they
    need only the standard library and pandas, not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    named = files.select("path", F.col("modified_at").cast("timestamp_ntz").alias("modified_at"), "content")
    sheets = freeze(
        named.mapInPandas(_list_sheets, "path string, modified_at timestamp_ntz, content binary, sheet_index int"),
        "workbook-sheets",
    )
    tasks = min(max(sheets.count(), 1), SHEET_TASKS)
    return without_damaged_files(freeze(sheets.repartition(tasks).mapInPandas(_decode, ROW_SCHEMA), "workbook-rows"))


def without_damaged_files(contents: DataFrame) -> DataFrame:
    """Keep only one row, numbered ``UNREADABLE``, of each file with a damaged sheet: all of a file counts or none."""
    damaged = contents.where(F.col("row_num") == UNREADABLE).dropDuplicates(["path"])
    whole = sized_join(contents.where(F.col("row_num") != UNREADABLE), damaged.select("path"), "path", "left_anti")
    return whole.unionByName(damaged)


def unreadable_files(contents: DataFrame) -> DataFrame:
    """Paths of the files that could not be opened."""
    return contents.where(F.col("row_num") == UNREADABLE).select("path")


def typed_workbook_rows(contents: DataFrame) -> DataFrame:
    """Typed bronze rows of decoded workbooks.

    Headers are normalised per sheet before the sheets are unioned by column
    name; a sheet whose headers collide is rejected whole; absent columns are
    NULL.  Files are told apart by their whole path; ``source_file`` is the
    bare name and ``loaded_at`` the file's modification time.
    """
    sheet_key = F.xxhash64("path", "sheet_index")
    sheets = contents.where(F.col("row_num") == 0).select(
        sheet_key.alias("sheet_id"),
        F.xxhash64("path").alias("upload_id"),
        F.element_at(F.split("path", "/"), -1).alias("source_file"),
        "sheet",
        "sheet_index",
        F.col("loaded_at").alias("uploaded_at"),
        F.transform("cells", lambda h: F.coalesce(h, F.lit(""))).alias("headers"),
    )
    rows = contents.where(F.col("row_num") > 0).select(sheet_key.alias("sheet_id"), "row_num", "cells")
    return typed_rows(sheets, rows, deduplicate=False).drop("upload_id")


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Typed bronze rows of every workbook under ``path``."""
    return typed_workbook_rows(workbook_contents(workbook_files(spark, path)))
