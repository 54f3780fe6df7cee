"""Grouped aggregates beside an exact distinct count.

Spark plans ``count_distinct(x)`` grouped by a key as an aggregation on
(key, x), which spreads a hot key over many tasks, and then counts partially
before the last shuffle, so no task sees all values of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_AGGREGATES = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.count}


def grouped_distinct(
    df: DataFrame,
    keys: list,
    distinct: Column | str,
    out: str,
    extra: list[tuple[str, str, Column | str]] | None = None,
) -> DataFrame:
    """Per group of ``keys``: ``out`` = exact distinct non-NULL count of ``distinct``, plus ``extra``.

    ``extra`` lists (output name, one of sum/max/min/count, column).
    ``keys`` may be names or aliased Columns.
    """
    return df.groupBy(*keys).agg(
        F.count_distinct(distinct).alias(out),
        *[_AGGREGATES[kind](column).alias(name) for name, kind, column in extra or []],
    )
