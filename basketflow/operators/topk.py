"""Top-k rows per group and overall.

Per-group top-k ranks inside a window partitioned by the group.  To keep a
hot group from landing whole in one task, rows are first reduced to the k
best per (group, salt) bucket, then ranked again per group: at most
k x salt rows per group reach the final window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT_BUCKETS = 64


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
    salt: Column | None = None,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order), with ``rank_col``."""
    if salt is None:
        salt = F.xxhash64(*[F.col(c) for c in df.columns])
    salted = df.withColumn("_bf_salt", F.pmod(salt, F.lit(salt_buckets)))
    first = Window.partitionBy(*group_cols, "_bf_salt").orderBy(*order)
    reduced = (
        salted.withColumn("_bf_r", F.row_number().over(first))
        .where(F.col("_bf_r") <= k)
        .drop("_bf_r", "_bf_salt")
    )
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return reduced.withColumn(rank_col, F.row_number().over(final).cast("int")).where(
        F.col(rank_col) <= k
    )


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; Spark plans it as a per-partition top-k and a merge."""
    return df.orderBy(*order).limit(k)
