"""Exact equal-frequency buckets without sorting the table.

Which of q buckets a value falls into depends only on the values at a few
places of the sorted column.  Those are found by narrowing: a mergeable
quantile summary (``percentile_approx``) proposes a small range around each
wanted place, one pass counts how many rows lie below and inside each range,
and the search goes on inside until few rows are left, which are fetched.
Every count is exact, so the summary's error costs time but never changes a
result.  A pass shuffles only counts; a value shared by very many rows is
recognised as such and counts as one.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from decimal import Context, Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows inside all ranges together that are fetched to end a search, as counts per value.
FETCHED_ROWS = 100_000
# The summary is read at this many evenly spaced points; its own error is a tenth of their distance.
SUMMARY_POINTS = 1_000

VALUE_TYPE = "decimal(38,4)"
_UNIT = Decimal("0.0001")
_DIGITS = Context(prec=40)


class DuplicateEdgesError(ValueError):
    """Quantile scoring is undefined: fewer than two values, or two equal bin edges."""


@dataclass
class _Range:
    """Rows of group ``key`` with values from ``least`` to ``greatest``; ``before`` rows lie below them."""

    key: tuple
    least: Decimal
    greatest: Decimal
    before: int
    rows: int
    places: list[int]
    edges: list[Decimal] = field(default_factory=list)


def _inside(df: DataFrame, value_col: str, group_cols: list[str], ranges: list[_Range]) -> DataFrame:
    """Rows within the ranges as ``_range`` (its number), ``_least``, ``_edges`` and ``_value``."""
    keys = [f"_key{i}" for i in range(len(group_cols))]
    types = [df.schema[c].dataType.simpleString() for c in group_cols]
    columns = [f"{k} {t}" for k, t in zip(keys, types)]
    table = df.sparkSession.createDataFrame(
        [(i, r.least, r.greatest, r.edges, *r.key) for i, r in enumerate(ranges)],
        ", ".join(
            ["_range int", f"_least {VALUE_TYPE}", f"_greatest {VALUE_TYPE}", f"_edges array<{VALUE_TYPE}>", *columns]
        ),
    )
    within = F.col("_value").between(F.col("_least"), F.col("_greatest"))
    for c, k in zip(group_cols, keys):
        within = within & F.col(c).eqNullSafe(F.col(k))
    rows = df.select(*group_cols, F.col(value_col).alias("_value"))
    # A few ranges per group, however many rows there are.
    return rows.join(F.broadcast(table), within).select("_range", "_least", "_edges", "_value")


def _propose_edges(df: DataFrame, value_col: str, group_cols: list[str], ranges: list[_Range]) -> None:
    """Set each range's ``edges`` to values that probably enclose its wanted places closely."""
    # Distances from the least value keep their precision as doubles while the ranges shrink.
    distance = (F.col("_value") - F.col("_least")).cast("double")
    points = [i / SUMMARY_POINTS for i in range(SUMMARY_POINTS + 1)]
    summaries = (
        _inside(df, value_col, group_cols, ranges)
        .groupBy("_range")
        .agg(F.percentile_approx(distance, points, 10 * SUMMARY_POINTS).alias("at"))
    )
    for row in summaries.collect():
        own = ranges[row["_range"]]
        # The middle is always an edge, so the search ends even where distances differ too little for a double.
        middle = _DIGITS.divide(_DIGITS.add(own.least, own.greatest), 2)
        edges = {own.least, middle.quantize(_UNIT, context=_DIGITS)}
        for place in own.places:
            point = (place - own.before) * SUMMARY_POINTS // own.rows
            for near in (max(point - 1, 0), min(point + 2, SUMMARY_POINTS)):
                value = _DIGITS.add(own.least, Decimal(row["at"][near])).quantize(_UNIT, context=_DIGITS)
                edges.add(min(value, own.greatest))
        own.edges = sorted(edges)


def _narrow(df: DataFrame, value_col: str, group_cols: list[str], ranges: list[_Range]) -> list[_Range]:
    """The parts of ``ranges``, cut at their edges, that hold wanted places."""
    below = F.size(F.filter("_edges", lambda e: e < F.col("_value")))
    # An edge value is a part of its own, between the values on either side of it.
    part = 2 * below + F.array_contains("_edges", F.col("_value")).cast("int")
    counted = (
        _inside(df, value_col, group_cols, ranges)
        .groupBy("_range", part.alias("part"))
        .agg(F.count(F.lit(1)).alias("rows"), F.min("_value").alias("least"), F.max("_value").alias("greatest"))
        .collect()
    )
    parts = []
    before = {i: r.before for i, r in enumerate(ranges)}
    for row in sorted(counted, key=lambda r: (r["_range"], r["part"])):
        own, start = ranges[row["_range"]], before[row["_range"]]
        end = before[row["_range"]] = start + row["rows"]
        places = [p for p in own.places if start <= p < end]
        if places:
            parts.append(_Range(own.key, row["least"], row["greatest"], start, row["rows"], places))
    return parts


def _fetch(df: DataFrame, value_col: str, group_cols: list[str], ranges: list[_Range]) -> Iterable[tuple[tuple, int, Decimal]]:
    """``(group, place, value)`` of every wanted place, from counts of the values inside the ranges."""
    counted = _inside(df, value_col, group_cols, ranges).groupBy("_range", "_value").count().collect()
    before = {i: r.before for i, r in enumerate(ranges)}
    for row in sorted(counted, key=lambda r: (r["_range"], r["_value"])):
        own, start = ranges[row["_range"]], before[row["_range"]]
        end = before[row["_range"]] = start + row["count"]
        yield from ((own.key, place, row["_value"]) for place in own.places if start <= place < end)


@dataclass
class QuantileEdges:
    """Where one group's values are cut into buckets.

    A value lies in the bucket 1 + (number of ``cuts`` below it).  ``distinct``
    tells whether the interpolated 0, 1/q, ..., 100 % quantiles all differ.
    """

    cuts: list[Decimal]
    distinct: bool


def quantile_edges(
    df: DataFrame, value_col: str, group_cols: list[str], q: int = 5, fetched_rows: int = FETCHED_ROWS
) -> dict[tuple, QuantileEdges]:
    """The edges of ``q`` equal-frequency buckets of ``value_col`` (``decimal(38,4)``) in every group.

    The buckets are those cut at the linearly interpolated quantiles,
    right-closed, the first including the least value: ties share the bucket
    of the lowest among them.  NULL values take no part; a group without
    others has no cuts.  There must be few groups.  ``df`` is read several
    times, so pass a stored table.
    """
    sizes = df.groupBy(*group_cols).agg(
        F.count(value_col).alias("n"), F.min(value_col).alias("least"), F.max(value_col).alias("greatest")
    )
    size, ranges = {}, []
    for row in sizes.collect():
        key = tuple(row[c] for c in group_cols)
        size[key] = n = row["n"]
        # Quantile k/q lies at place k * (n - 1) / q, or between the places around it.
        places = {k * (n - 1) // q + step for k in range(q + 1) for step in (0, 1)}
        if n:
            ranges.append(_Range(key, row["least"], row["greatest"], 0, n, sorted(p for p in places if p < n)))
    found: dict[tuple, dict[int, Decimal]] = {key: {} for key in size}
    while ranges:
        for own in ranges:
            if own.least == own.greatest:
                found[own.key].update(dict.fromkeys(own.places, own.least))
        ranges = [r for r in ranges if r.least != r.greatest]
        if sum(r.rows for r in ranges) <= fetched_rows:
            if ranges:
                for key, place, value in _fetch(df, value_col, group_cols, ranges):
                    found[key][place] = value
            break
        _propose_edges(df, value_col, group_cols, ranges)
        ranges = _narrow(df, value_col, group_cols, ranges)
    return {key: _edges(found[key], n, q) for key, n in size.items()}


def _edges(values: dict[int, Decimal], n: int, q: int) -> QuantileEdges:
    if n < 2:
        return QuantileEdges([], False)
    quantiles = []
    for k in range(q + 1):
        place, rest = divmod(k * (n - 1), q)
        # Fractions, so that rounding can't hide or make a tie.
        low = Fraction(values[place])
        quantiles.append(low + (Fraction(values[place + 1]) - low) * Fraction(rest, q) if rest else low)
    cuts = [values[k * (n - 1) // q] for k in range(1, q)]
    return QuantileEdges(cuts, len(set(quantiles)) == q + 1)


def bucket(value: Column, cuts: Column, q: int = 5) -> Column:
    """The bucket 1..q of ``value``, given its group's array of cuts; 1 for a NULL value or without cuts."""
    above = [F.when(value > F.get(cuts, F.lit(i)), 1).otherwise(0) for i in range(q - 1)]
    return sum(above, F.lit(1)).cast("long")
