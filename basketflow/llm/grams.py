"""Counting and looking up fixed-width byte n-grams of whole texts, many at a time.

A gram is the last byte of a window and the ``width - 1`` bytes before it,
packed into one integer with the last byte lowest.  Texts are preceded by
newlines for the first windows and followed by one newline, their end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE = 1 << 20
# Tables up to this many grams are sent to the tasks; rarer grams are joined.
TABLE_GRAMS = 2_000_000
# A counting task hands over its counts when it holds this many grams.
HELD_GRAMS = 2_000_000
_FREE = ~np.uint64(0)


def lay_out(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one buffer, and where the windows of each text begin and end."""
    gap = b"\n" * (width - 1)
    buffer = np.frombuffer(b"".join(part for t in texts for part in (gap, t, b"\n")), np.uint8)
    ends = np.cumsum([len(t) + width for t in texts], dtype=np.int64)
    return buffer, np.r_[0, ends[:-1]][: len(ends)] + width - 1, ends


def windows(buffer: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Grams of every window of the buffer in slices, each with the position of its first last byte."""
    for first in range(width - 1, len(buffer), SLICE):
        part = buffer[first - width + 1 : first + SLICE].astype(np.uint64)
        size = len(part) - width + 1
        grams = part[:size]
        for step in range(1, width):
            grams = (grams << np.uint64(8)) | part[step : step + size]
        yield first, grams


class GramCounts:
    """Adds up counts of grams; ``counted=False`` enters grams with a count of 0."""

    def __init__(self, width: int):
        self.width, self.grams, self.counts = width, [], []
        self.merged = 0

    def add(self, texts: list[bytes], counted: bool = True) -> None:
        if not texts:
            return
        buffer, starts, ends = lay_out(texts, self.width)
        inside = np.zeros(len(buffer) + 1, np.int8)
        inside[starts] += 1
        inside[ends] -= 1
        inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
        for first, grams in windows(buffer, self.width):
            found, counts = np.unique(grams[inside[first : first + len(grams)]], return_counts=True)
            self.grams.append(found)
            self.counts.append(counts if counted else np.zeros(len(counts), np.int64))
        # Merging only after the table has doubled keeps the total work linear.
        if sum(map(len, self.grams)) > 2 * max(SLICE, self.merged):
            self._merge()

    def _merge(self) -> None:
        if self.grams:
            grams, where = np.unique(np.concatenate(self.grams), return_inverse=True)
            counts = np.bincount(where, np.concatenate(self.counts), len(grams)).astype(np.int64)
            self.grams, self.counts, self.merged = [grams], [counts], len(grams)

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        self._merge()
        grams, counts = (self.grams[0], self.counts[0]) if self.grams else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        self.grams, self.counts, self.merged = [], [], 0
        return grams.view(np.int64), counts

    def hand_over(self, end: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Counts in slices, once there are many or at the ``end``; a gram may come again later."""
        if end or self.merged > HELD_GRAMS:
            grams, counts = self.take()
            for first in range(0, len(grams), SLICE):
                yield grams[first : first + SLICE], counts[first : first + SLICE]


class GramTable:
    """A value for each of many grams, found by open addressing on whole arrays."""

    def __init__(self, grams: np.ndarray, values: np.ndarray):
        self.bits = max(4, (2 * len(grams)).bit_length())
        self.keys = np.full(1 << self.bits, _FREE)
        self.values = np.full(1 << self.bits, np.nan, np.float32)
        grams, place = grams.view(np.uint64), self._home(grams.view(np.uint64))
        left = np.arange(len(grams))
        while len(left):
            at = place[left]
            free = self.keys[at] == _FREE
            self.keys[at[free]] = grams[left[free]]
            own = self.keys[at] == grams[left]
            self.values[at[own]] = values[left[own]]
            left = left[~own]
            place[left] = (place[left] + 1) & ((1 << self.bits) - 1)

    def _home(self, grams: np.ndarray) -> np.ndarray:
        return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def get(self, grams: np.ndarray) -> np.ndarray:
        """Values of ``grams``; NaN where the table has none."""
        place = self._home(grams)
        values = self.values[place]
        left = np.flatnonzero(self.keys[place] != grams)
        while len(left):
            place[left] = (place[left] + 1) & ((1 << self.bits) - 1)
            found = self.keys[place[left]]
            values[left] = self.values[place[left]]
            left = left[(found != grams[left]) & (found != _FREE)]
        return values

    def sums(self, texts: list[bytes], width: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Per text the sum of its grams' values, and the grams (with counts) that the table lacks."""
        if not texts:
            return np.zeros(0), []
        buffer, starts, ends = lay_out(texts, width)
        values = np.zeros(len(buffer) + 1, np.float32)
        for first, grams in windows(buffer, width):
            values[first : first + len(grams)] = self.get(grams)
        missing: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64),) * 2] * len(texts)
        lacking = np.isnan(values)
        if lacking.any():
            for i in np.flatnonzero(np.add.reduceat(lacking, np.c_[starts, ends].ravel(), dtype=np.int64)[::2]):
                own = buffer[starts[i] - width + 1 : ends[i]]
                grams = np.concatenate([g for _, g in windows(own, width)])[lacking[starts[i] : ends[i]]]
                found, counts = np.unique(grams, return_counts=True)
                missing[i] = found.view(np.int64), counts
            values[lacking] = 0
        return np.add.reduceat(values, np.c_[starts, ends].ravel(), dtype=np.float64)[::2], missing


def most_frequent(table: DataFrame, count: str, rows: int) -> DataFrame:
    """All rows of ``table`` if there are at most ``rows``, else those above the lowest count that fits."""
    sizes = table.groupBy(count).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc(count)).limit(rows).toArrow()
    fits = np.flatnonzero(np.cumsum(sizes["rows"].to_numpy()) <= rows)
    if len(fits) == len(sizes) < rows:
        return table
    return table.where(F.col(count) >= int(sizes[count][int(fits[-1])].as_py())) if len(fits) else table.limit(0)


def gram_table(values: DataFrame, column: str) -> GramTable:
    """The table of ``gram`` and ``column``; ``values`` must be bounded, see ``most_frequent``."""
    found = values.select("gram", F.col(column).cast("float").alias("value")).toArrow()
    return GramTable(
        np.array(found["gram"].to_numpy(), np.int64), np.array(found["value"].to_numpy(), np.float32)
    )


def gram_lists(missing: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    """``array<struct<gram: long, n: long>>`` from the second result of ``GramTable.sums``."""
    offsets = np.r_[0, np.cumsum([len(g) for g, _ in missing])].astype(np.int32)
    grams = np.concatenate([g for g, _ in missing]) if missing else np.zeros(0, np.int64)
    counts = np.concatenate([n for _, n in missing]) if missing else np.zeros(0, np.int64)
    rows = pa.StructArray.from_arrays([pa.array(grams), pa.array(counts.astype(np.int64))], ["gram", "n"])
    return pa.ListArray.from_arrays(pa.array(offsets), rows)
