"""Most frequent value per group, ties to the smallest value in binary order.

Two grouped counts instead of one ``mode`` aggregate: the first counts lines
per (group, value) with map-side partial aggregation, so a customer holding a
tenth of all lines shrinks to a handful of rows before the shuffle; the
second picks, per group, the value with the highest count and then the
smallest text.  Both are hash aggregates inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, group_cols: list[str], value_col: str, out: str = "lines") -> DataFrame:
    """Lines per (group, value), NULL values included as their own value."""
    return df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias(out))


def modal_from_counts(
    counts: DataFrame, group_cols: list[str], value_col: str, count_col: str = "lines", out: str | None = None
) -> DataFrame:
    """One row per group with its modal non-NULL value (NULL if it has none)."""
    out = out or value_col
    best = F.min(
        F.when(
            F.col(value_col).isNotNull(),
            F.struct((-F.col(count_col)).alias("neg"), F.col(value_col).alias("v")),
        )
    )
    return counts.groupBy(*group_cols).agg(best.getField("v").alias(out))


def modal_value(df: DataFrame, group_cols: list[str], value_col: str, out: str | None = None) -> DataFrame:
    """Most frequent non-NULL ``value_col`` per group, counting every row."""
    return modal_from_counts(value_counts(df, group_cols, value_col), group_cols, value_col, out=out)
