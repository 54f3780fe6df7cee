"""Items that occur together in sets, such as products in invoices, counted without forming rows of pairs.

Items are numbered 0..n-1.  The table of all pairs of items is cut into blocks
of whole rows, each small enough for one task's memory.  A set goes once to each
block that has one of its items, and a task only adds to its block's counts.
So what is shuffled grows with the items of the sets, not with their pairs, and
memory depends neither on the number of sets nor on their size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.operators import ranking

# Pairs of items whose counts, or weights, one task holds at a time.
CELLS = 2**22
MIN_BLOCKS = 4
SHORT_NUMBERS = 2**15


def number_items(df: DataFrame, item_col: str) -> tuple[DataFrame, int]:
    """Every non-NULL value of ``item_col`` with its ``item`` number in ascending order, and how many there are."""
    values = df.where(F.col(item_col).isNotNull()).select(item_col).distinct()
    numbered = ranking.row_positions(values, [item_col], "item")
    n_items = numbered.count()
    kind = "smallint" if n_items < SHORT_NUMBERS else "int"
    return numbered.select(item_col, (F.col("item") - 1).cast(kind).alias("item")), n_items


def item_sets(df: DataFrame, owner: str, item_col: str, numbers: DataFrame) -> DataFrame:
    """``owner, items``: the distinct item numbers of each owner, ascending; stored once."""
    numbered = ranking.join_lookup(df.select(owner, item_col), numbers, [item_col], null_safe=False)
    return ranking.freeze(numbered.groupBy(owner).agg(F.array_sort(F.collect_set("item")).alias("items")), "item-sets")


def sets_per_item(sets: DataFrame, n_items: int) -> np.ndarray:
    """How many sets hold each item: one number per item."""
    counts = sets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n")).toArrow()
    out = np.zeros(n_items, np.int64)
    out[counts["item"].to_numpy()] = counts["n"].to_numpy()
    return out


def block_width(n_items: int) -> int:
    """Rows of the table of pairs that make up a block."""
    return max(1, min(CELLS // max(n_items, 1), -(-n_items // MIN_BLOCKS)))


def lists(column) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column in one array, and where each list starts, with the end."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _add_pairs(counts: np.ndarray, first: int, values: np.ndarray, starts: np.ndarray) -> None:
    """Add every pair of items in the same list whose one item is a row of ``counts``."""
    values, sizes = values.astype(np.int64), np.diff(starts)
    rows = np.flatnonzero((values >= first) & (values < first + len(counts)))
    of = np.repeat(np.arange(len(sizes)), sizes)[rows]
    done = np.cumsum(sizes[of])
    at = 0
    while at < len(rows):
        # As many rows as make up a bounded number of pairs, at least one.
        end = max(at + 1, int(np.searchsorted(done, (done[at - 1] if at else 0) + CELLS // 4, "right")))
        n = sizes[of[at:end]]
        others = np.arange(n.sum()) + np.repeat(starts[of[at:end]] - np.cumsum(n) + n, n)
        cells = np.repeat((values[rows[at:end]] - first) * counts.shape[1], n) + values[others]
        # A one of the table's own type: any other is converted anew for every pair.
        np.add.at(counts.reshape(-1), cells, counts.dtype.type(1))
        at = end


def neighbours(sets: DataFrame, n_items: int, min_sets: int = 2) -> DataFrame:
    """``item, others, times``: the items in ``min_sets`` or more sets with ``item``, and in how many."""
    width = block_width(n_items)
    kind = sets.schema["items"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = None
        for batch in batches:
            if batch.num_rows:
                first = batch["block"][0].as_py() * width
                if counts is None:
                    counts = np.zeros((min(width, n_items - first), n_items), np.int32)
                _add_pairs(counts, first, *lists(batch["items"]))
        if counts is None:
            return
        counts[np.arange(len(counts)), first + np.arange(len(counts))] = 0
        short = np.int16 if "smallint" in kind else np.int32
        step = max(1, CELLS // 16 // n_items)
        for at in range(0, len(counts), step):
            part = counts[at : at + step]
            found = part >= min_sets
            ends = np.concatenate([[0], np.cumsum(found.sum(axis=1))]).astype(np.int32)
            columns = [
                pa.array(np.arange(first + at, first + at + len(part)).astype(np.int32)),
                pa.ListArray.from_arrays(ends, np.nonzero(found)[1].astype(short)),
                pa.ListArray.from_arrays(ends, part[found]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["item", "others", "times"])

    blocks = F.array_distinct(F.transform("items", lambda i: F.floor(i / width).cast("int")))
    return (
        sets.where(F.size("items") > 1)
        .select("items", F.explode(blocks).alias("block"))
        .repartitionById(-(-n_items // width) or 1, "block")
        .mapInArrow(count, f"item int, others {kind}, times array<int>")
    )
