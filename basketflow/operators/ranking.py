"""Exact global positions and running sums without a single-task window.

``Window.orderBy`` with no partition sends every row to one task.  Here a
global order is split into ranges instead:

1. ``repartitionByRange`` on the full sort key gives ranges of similar size
   (adaptive execution merges neighbouring ranges of small data).  Rows
   with equal keys may get a random tie-breaker so that a key shared by a
   third of all rows still spreads over many ranges.
2. Each range is sorted locally and every row gets its index inside the
   range.  The result is written once to the checkpoint folder and read
   back ("frozen"): range boundaries come from a sample and the
   tie-breaker is random, so nothing may be recomputed differently later.
3. The size of each range (one row per range, read from two narrow
   columns) is collected, turned into running offsets exactly on the
   driver and broadcast back; position = offset + index.

Weighted running sums ("rows with a smaller value" when each row stands for
many) use a window partitioned by range id over the frozen table instead of
the index.
"""

from __future__ import annotations

import uuid
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketflow.session import ensure_checkpoint_dir

# A lookup table joined back to every row is broadcast only up to this many
# rows; larger lookups use a shuffle join, where AQE splits skewed keys.
BROADCAST_LOOKUP_ROWS = 500_000

_RANGE = "_bf_range"
_INDEX = "_bf_index"
_TIE = "_bf_tie"
_PARTITION_SHIFT = 2**33


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def freeze(df: DataFrame, label: str = "frozen") -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it back, cutting its lineage.

    Unlike an eager ``checkpoint``, the plan runs a single time, so random
    or sample-based values are computed once.  Files are left in place for
    the lifetime of the returned DataFrame.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _ranged(df: DataFrame, order: list[Column], partitions: int | None, split_ties: bool) -> tuple[DataFrame, list[Column]]:
    sort = list(order)
    if split_ties:
        df = df.withColumn(_TIE, F.rand(17))
        sort.append(F.col(_TIE))
    # Without an explicit count, adaptive execution merges neighbouring
    # ranges up to its advisory partition size, so the number of ranges
    # follows the data size; merged ranges stay contiguous and ordered.
    shuffled = df.repartitionByRange(partitions, *sort) if partitions else df.repartitionByRange(*sort)
    ranged = (
        shuffled
        .sortWithinPartitions(*sort)
        .withColumn(_RANGE, F.spark_partition_id())
        .withColumn(
            _INDEX,
            F.monotonically_increasing_id() - F.spark_partition_id().cast("long") * F.lit(_PARTITION_SHIFT),
        )
    )
    return ranged, sort


def _offsets(frozen: DataFrame, sizes: dict[str, Column]) -> DataFrame:
    """Per range, the total of each weight over all earlier ranges.

    There is one row per range, so the sizes are collected (a bounded,
    partition-count-sized result) and the running totals are added up
    exactly on the driver, then broadcast back as a small table.
    """
    per_range = frozen.groupBy(_RANGE).agg(*[w.alias(name) for name, w in sizes.items()])
    rows = sorted(per_range.collect(), key=lambda r: r[_RANGE])
    zero = {
        name: Decimal(0) if isinstance(per_range.schema[name].dataType, T.DecimalType) else 0 for name in sizes
    }
    running = dict(zero)
    out = []
    for r in rows:
        out.append((r[_RANGE], *[running[name] for name in sizes]))
        for name in sizes:
            running[name] = running[name] + (r[name] if r[name] is not None else zero[name])
    fields = [f"{_RANGE} int"] + [
        f"{name}_offset {per_range.schema[name].dataType.simpleString()}" for name in sizes
    ]
    spark = frozen.sparkSession
    return spark.createDataFrame(out, ", ".join(fields))


def row_positions(
    df: DataFrame,
    order_cols: list,
    out: str = "position",
    split_ties: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = 1..n in ``order_cols`` order: a dense row number over the whole table.

    Rows with equal keys take consecutive numbers in an arbitrary order; with
    ``split_ties`` a random tie-breaker lets a huge group of equal keys span
    several ranges.  One shuffle, one write, no window over all rows.
    """
    ranged, _ = _ranged(df, _cols(order_cols), partitions, split_ties)
    frozen = freeze(ranged, "positions")
    offsets = _offsets(frozen, {"rows": F.count(F.lit(1))})
    result = frozen.join(F.broadcast(offsets), _RANGE).withColumn(
        out, (F.col("rows_offset") + F.col(_INDEX) + 1).cast("long")
    )
    return result.drop(_RANGE, _INDEX, _TIE, "rows_offset")


def prefix_sums(
    df: DataFrame,
    order_cols: list,
    out: str,
    weight: str | None = None,
    partitions: int | None = None,
    extra: dict[str, str | None] | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` (1 per row if None) over all rows before this one.

    Rows are ordered by ``order_cols`` (names ascending, or sort Columns),
    NULLs first.  Rows with equal keys get consecutive sums in an arbitrary
    order, so pass a unique key when the order of ties matters.  ``extra``
    maps further output names to weights, summed in the same pass.  Integer
    weights give long sums; decimal weights give exact decimal sums.
    """
    outputs = {out: weight, **(extra or {})}
    if all(w is None for w in outputs.values()):
        ranked = row_positions(df, order_cols, "_bf_pos", partitions=partitions)
        for name in outputs:
            ranked = ranked.withColumn(name, F.col("_bf_pos") - 1)
        return ranked.drop("_bf_pos")
    order = _cols(order_cols)
    weights = {f"_bf_w{i}": (F.lit(1).cast("long") if w is None else F.col(w)) for i, w in enumerate(outputs.values())}
    with_weights = df
    for name, w in weights.items():
        with_weights = with_weights.withColumn(name, w)
    ranged, sort = _ranged(with_weights, order, partitions, split_ties=False)
    frozen = freeze(ranged, "prefix")
    offsets = _offsets(frozen, {w: F.sum(w) for w in weights})
    within = Window.partitionBy(_RANGE).orderBy(_INDEX).rowsBetween(Window.unboundedPreceding, -1)
    result = frozen
    for w in weights:
        result = result.withColumn(f"{w}_within", F.coalesce(F.sum(w).over(within), F.lit(0)))
    result = result.join(F.broadcast(offsets), _RANGE)
    for (name, given), w in zip(outputs.items(), weights):
        total = F.col(f"{w}_offset") + F.col(f"{w}_within")
        result = result.withColumn(name, total if given is not None else total.cast("long"))
    drop = [_RANGE, _INDEX] + [c for w in weights for c in (w, f"{w}_offset", f"{w}_within")]
    return result.drop(*drop)


def group_positions(
    df: DataFrame, group_cols: list[str], order_cols: list, out: str = "position"
) -> DataFrame:
    """Row number 1..n_g within each group, ordered by ``order_cols``.

    Groups may be arbitrarily large: the global order over ``group_cols +
    order_cols`` is split into ranges, and each group's start is subtracted.
    """
    if not group_cols:
        return row_positions(df, order_cols, out)
    ranked = row_positions(df, [*group_cols, *order_cols], "_bf_pos")
    starts = ranked.groupBy(*group_cols).agg(F.min("_bf_pos").alias("_bf_start"))
    return (
        join_lookup(ranked, starts, group_cols)
        .withColumn(out, F.col("_bf_pos") - F.col("_bf_start") + 1)
        .drop("_bf_pos", "_bf_start")
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: list[str], rows: int | None = None, null_safe: bool = True
) -> DataFrame:
    """Left-join a table unique on ``keys``, broadcasting it only when its size is known small.

    With ``null_safe`` keys are compared null-safely, so a NULL group finds
    its own lookup row; otherwise a NULL key matches nothing.
    """
    if rows is None:
        rows = lookup.count()
    right = lookup
    renamed = {k: f"_bf_k_{i}" for i, k in enumerate(keys)}
    for k, r in renamed.items():
        right = right.withColumnRenamed(k, r)
    if rows <= BROADCAST_LOOKUP_ROWS:
        right = F.broadcast(right)
    cond = None
    for k, r in renamed.items():
        c = df[k].eqNullSafe(right[r]) if null_safe else df[k] == right[r]
        cond = c if cond is None else cond & c
    return df.join(right, cond, "left").drop(*renamed.values())


def sized_join(df: DataFrame, other: DataFrame, on, how: str = "inner", rows: int | None = None) -> DataFrame:
    """Join ``other`` by broadcast when its row count is within the broadcast bound, else by shuffle.

    ``other`` is counted once (or ``rows`` is trusted); use it for sides
    that grow with the data, such as the list of uploads or files.
    """
    if rows is None:
        rows = other.count()
    right = F.broadcast(other) if rows <= BROADCAST_LOOKUP_ROWS else other
    return df.join(right, on, how)
