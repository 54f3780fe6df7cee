"""Trace cancelled units back to the sales they reverse.

Each cancellation takes its units from the customer's latest earlier sales of
the same stock code, so the sales still open form a stack.  Only customers and
codes with a cancellation are sorted; a task reads its rows in order and holds
the open sales of one customer and code at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions import cleaning as rules

PAIR = ["customer_id", "stockcode"]
LINE = ["source_file", "sheet", "row_num", "customer_id", "stockcode", "invoice"]
MATCH_SCHEMA = (
    "source_file string, sheet string, row_num int, customer_id bigint, stockcode string, invoice string, "
    "sale_source_file string, sale_sheet string, sale_row_num int, sale_invoice string, units bigint"
)
_MATCHES = pa.schema(
    [(name, {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64()}[kind])
     for name, kind in (column.split() for column in MATCH_SCHEMA.split(", "))]
)
_NO_SALE = {"source_file": None, "sheet": None, "row_num": None, "invoice": None}


def _match(cancelled: dict, sale: dict, units: int) -> dict:
    return {c: cancelled[c] for c in LINE} | {f"sale_{c}": sale[c] for c in _NO_SALE} | {"units": units}


def _take_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches of lines that arrive sorted by customer, code and time."""
    pair, open_sales = None, []
    for batch in batches:
        found = []
        for line in batch.to_pylist():
            if pair != (line["customer_id"], line["stockcode"]):
                pair, open_sales = (line["customer_id"], line["stockcode"]), []
            if not line["cancelled"]:
                open_sales.append([line, line["quantity"]])
                continue
            left = -line["quantity"]
            while left and open_sales:
                sale, available = open_sales[-1]
                units = min(left, available)
                found.append(_match(line, sale, units))
                left -= units
                if units == available:
                    open_sales.pop()
                else:
                    open_sales[-1][1] -= units
            if left:
                found.append(_match(line, _NO_SALE, left))
        yield pa.RecordBatch.from_pylist(found, schema=_MATCHES)


def match_cancellations(bronze: DataFrame) -> DataFrame:
    """One row per cancellation and sale that it takes ``units`` from, latest sales first.

    Units that no earlier sale accounts for come in a row without a sale, as
    do all units of cancellations without a stock code or time.  Rows repeated
    in full count once; rows without a customer are left out.
    """
    loose = rules.is_loose_cancellation()
    kind = F.when(loose & (F.col("quantity") < 0), True).when(~loose & (F.col("quantity") > 0), False)
    lines = (
        bronze.where(rules.has_customer())
        .withColumns({"cancelled": kind, "whole_id": rules.whole_customer_id()})
        .where(F.col("cancelled").isNotNull())
    )
    copied = [F.col("whole_id").alias(c) if c == "customer_id" else F.col(c) for c in LINE]
    complete = F.col("stockcode").isNotNull() & F.col("invoicedate").isNotNull()
    pairs = lines.where(complete & F.col("cancelled")).select("whole_id", "stockcode").distinct()
    matches = (
        lines.where(complete)
        .join(pairs, ["whole_id", "stockcode"], "left_semi")
        .distinct()
        .select(*copied, "quantity", "invoicedate", "cancelled")
        .repartition(*PAIR)
        .sortWithinPartitions(*PAIR, "invoicedate", "cancelled", "source_file", "sheet", "row_num")
        .select(*LINE, "quantity", "cancelled")
        .mapInArrow(_take_back, MATCH_SCHEMA)
    )
    untraced = lines.where(~complete & F.col("cancelled")).distinct().select(
        *copied,
        *[F.lit(None).cast("int" if c == "row_num" else "string").alias(f"sale_{c}") for c in _NO_SALE],
        (-F.col("quantity")).alias("units"),
    )
    return matches.unionByName(untraced)
