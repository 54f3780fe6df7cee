"""Approximate nearest neighbours by windows on several Hilbert curves.

A Hilbert curve visits the cells of a grid so that points close on the curve
are close in space.  The reverse fails at cell borders, so every curve runs
over its own random projection of the vectors, shifted by its own offset.  For
each curve the vectors are put in order by range partitioning and cut into
windows of equally many; a query is compared with the window it falls into and
those beside it.  What the curves find is merged and ranked by the exact
cosine.

In many dimensions a query's neighbours are spread over a fixed share of each
curve, however many vectors there are.  So the part of a curve that a query is
compared with grows with the table: by wider windows first, then by more.

Vectors that occur many times are one point: they would otherwise fill whole
windows.  The point keeps the smallest ids among its copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.operators.ranking import freeze, row_positions
from basketflow.operators.topk import top_k_per_group

NEIGHBOURS = 5
CURVES = 12
# A query is compared with at least this share of each curve.
SHARE = 0.08
# Windows are no narrower than the first while the second allows it; a task holds one window.
LEAST_ROWS = 2048
WINDOW_ROWS = 16_384
# Queries compared with a window at a time.
BLOCK = 256
# Each projection has so many axes, cut into 2**BITS cells between -SPAN and SPAN.
AXES = 16
BITS = 3
SPAN = 0.45
SHIFT = 0.05
SEED = 7


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of grid coordinates below ``2**bits``.

    The curve's cells are numbered one bit plane at a time (Skilling, 2004):
    coordinates are first turned back from the rotations of the planes above,
    then the Gray code over the axes is undone.
    """
    axes = cells.astype(np.int64).T.copy()
    count = len(axes)
    for plane in range(bits - 1, 0, -1):
        high, low = 1 << plane, (1 << plane) - 1
        for axis in range(count):
            flip = (axes[axis] & high) != 0
            swap = np.where(flip, 0, (axes[0] ^ axes[axis]) & low)
            axes[0] ^= np.where(flip, low, swap)
            axes[axis] ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    odd = np.zeros(axes.shape[1], np.int64)
    for plane in range(bits - 1, 0, -1):
        odd ^= np.where(axes[-1] & (1 << plane), (1 << plane) - 1, 0)
    axes ^= odd
    keys = np.zeros(axes.shape[1], np.int64)
    for plane in range(bits - 1, -1, -1):
        for axis in range(count):
            keys = (keys << 1) | ((axes[axis] >> plane) & 1)
    return keys


def _projections(size: int, curves: int) -> list[tuple[np.ndarray, np.ndarray]]:
    random = np.random.default_rng(SEED)
    axes = min(AXES, size)
    return [
        (np.linalg.qr(random.normal(size=(size, size)))[0][:, :axes], random.uniform(-SHIFT, SHIFT, axes))
        for _ in range(curves)
    ]


def window_plan(points: int, window_rows: int = WINDOW_ROWS) -> tuple[int, int]:
    """Rows of a window, and how many windows on either side of its own a query is compared with."""
    wanted = SHARE * points
    rows = min(max(math.ceil(wanted / 3), LEAST_ROWS), window_rows)
    return rows, max(1, math.ceil((wanted / rows - 1) / 2))


def _usable(vector: Column) -> Column:
    """True for vectors of finite numbers that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def distinct_points(vectors: DataFrame, ids: int) -> DataFrame:
    """``point, vector, ids``: one row per different vector with the ``ids`` smallest vec_ids that have it."""
    keyed = vectors.withColumn("point", F.xxhash64("vector", F.lit(0)))
    least = top_k_per_group(keyed.select("point", "vec_id").distinct(), ["point"], [F.col("vec_id")], ids)
    lists = least.groupBy("point").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    return keyed.groupBy("point").agg(F.first("vector").alias("vector")).join(lists, "point")


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    neighbours: int = NEIGHBOURS,
    curves: int = CURVES,
    window_rows: int = WINDOW_ROWS,
) -> DataFrame:
    """The ``neighbours`` rows of ``vectors`` with the largest cosine found for each query row.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    vec_id.  Returns ``query_id, rank`` (from 1), ``vec_id, score``; equal
    scores go to the smaller vec_id, a query is never its own neighbour, and
    queries get fewer rows if there are fewer candidates.  Rows without a
    vec_id and vectors that are null, zero, or hold null or non-finite numbers
    take no part.  Vectors of another length than the most common one are
    compared among themselves only if they are the most common, so they take
    no part either.  Repeated rows count once.  Windows have at most
    ``window_rows`` rows.
    """
    read = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    read = read.where(F.col("vec_id").isNotNull() & _usable(F.col("vector")))
    size = read.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = size["size"] if size else 1
    read = read.where(F.size("vector") == size)
    # One id more than neighbours are asked for, as the query itself may be among them.
    points = freeze(distinct_points(read, neighbours + 1), "points")
    rows_each, reach = window_plan(points.count(), window_rows)
    projections = _projections(size, curves)

    def keys(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            if not batch.num_rows:
                continue
            held = batch["vector"].flatten().to_numpy().reshape(-1, size)
            unit = held / np.abs(held).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            for curve, (axes, shift) in enumerate(projections):
                place = (unit @ axes + shift + SPAN) / (2 * SPAN) * (1 << BITS)
                key = hilbert_keys(np.clip(place, 0, (1 << BITS) - 1), BITS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(key), curve, np.int32)), pa.array(key), batch["point"]], ["curve", "key", "point"]
                )

    curved = points.select("point", "vector").mapInArrow(keys, "curve int, key long, point long")
    # One order over all curves: a window that spans two of them loses nothing
    # but a few rows at the end of one.
    placed = freeze(
        row_positions(curved, ["curve", "key", "point"], "place")
        .withColumn("window", F.floor((F.col("place") - 1) / rows_each))
        .select("curve", "window", "point"),
        "curve-windows",
    )
    asked = freeze(
        read.where(is_query).select("vec_id", F.xxhash64("vector", F.lit(0)).alias("point")).distinct(), "queries"
    )
    # Both sides of the comparison come from the same tables, so every column is named anew.
    candidates = placed.join(points.select("point", "vector"), "point").select(
        F.col("window").alias("at"), F.col("point").alias("candidate"), F.col("vector").alias("held")
    )
    sought = (
        placed.join(asked.select("point").distinct(), "point")
        .select("point", F.explode(F.sequence(F.col("window") - reach, F.col("window") + reach)).alias("window"))
        .distinct()
        .join(points.select("point", "vector"), "point")
        .select(F.col("window").alias("near"), F.col("point").alias("query"), F.col("vector").alias("asked"))
    )

    def rank(queries: pd.DataFrame, window: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query": [], "point": [], "score": []})]
        if not len(queries) or not len(window):
            return found[0]
        window = window.drop_duplicates("candidate")  # a window can span the ends of two curves
        held = np.stack(window["held"].to_numpy())
        held /= np.linalg.norm(held, axis=1, keepdims=True)
        # Every point has at least one id besides the query's, save the query's own point.
        last = max(len(held) - neighbours - 1, 0)
        for first in range(0, len(queries), BLOCK):
            block = queries.iloc[first : first + BLOCK]
            asked = np.stack(block["asked"].to_numpy())
            cosine = (asked / np.linalg.norm(asked, axis=1, keepdims=True)) @ held.T
            kth = np.partition(cosine, last, axis=1)[:, last : last + 1]
            row, column = np.nonzero(cosine >= kth - 1e-12)
            near = (block["query"].to_numpy()[row], window["candidate"].to_numpy()[column], cosine[row, column])
            found.append(pd.DataFrame(dict(zip(found[0].columns, near))))
        return pd.concat(found[1:])

    found = (
        sought.groupBy("near")
        .cogroup(candidates.groupBy("at"))
        .applyInPandas(rank, "query long, point long, score double")
        .groupBy("query", "point")
        .agg(F.max("score").alias("score"))
    )
    near = Window.partitionBy("query").orderBy(F.desc("score"), "least")
    best = (
        found.join(points.select("point", "ids"), "point")
        .withColumn("least", F.col("ids")[0])
        .withColumn("nth", F.row_number().over(near))
        .where(F.col("nth") <= neighbours + 1)
        .select("query", "score", F.explode("ids").alias("vec_id"))
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asked.select(F.col("vec_id").alias("query_id"), F.col("point").alias("query"))
        .join(best, "query")
        .where("query_id != vec_id")
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )
