"""Drop lines that many documents share, with an index that documents can enter and leave.

The index has two parts.  An exact reference-count table holds, for every
distinct line, the number of documents that contain it.  A cuckoo filter,
split into shards, holds a short fingerprint of each line found in at least
``least_documents`` documents; it is small enough to be sent to every task, so
documents are cleaned where they are read, without shuffling their texts.

Cuckoo filters support deletion.  Adding or removing documents changes the
counts, and only lines that cross the threshold enter or leave the filter, so
removing a document undoes what adding it did.

A filter can claim a line that it does not hold.  The exact table knows all
lines, so the few wrongly claimed ones are looked up beforehand and excepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketflow.llm.text import ASCII_LOWER, batches, texts
from basketflow.operators.ranking import freeze

LEAST_DOCUMENTS = 10
# A shard has BUCKETS x SLOTS cells and is filled to less than half.
BUCKETS = 4096
SLOTS = 4
SHARD_LINES = 7000
# Filters larger than this are not sent to the tasks; lines go to their filter's shard instead.
BROADCAST_BYTES = 64 << 20

_EMPTY = xxhash.xxh3_128_digest(b"")


def line_digests(text: bytes) -> list[bytes]:
    """128-bit digest of each line's key: white space stripped at both ends, A-Z lower-cased."""
    digest = xxhash.xxh3_128_digest
    return [digest(line.strip()) for line in text.translate(ASCII_LOWER).split(b"\n")]


def _halves(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


class CuckooFilter:
    """Cuckoo filter over 128-bit digests, split into shards by the digest's first half.

    ``cells`` has one row of four 32-bit fingerprints per bucket; 0 is free.
    """

    def __init__(self, shards: int, cells: np.ndarray | None = None):
        self.shards = shards
        self.cells = np.zeros((shards * BUCKETS, SLOTS), np.uint32) if cells is None else cells

    def _places(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        marks = (digests[:, 1] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        base = shard_of(digests[:, 0], self.shards) * BUCKETS
        first = (digests[:, 1] & np.uint64(BUCKETS - 1)).astype(np.int64)
        return marks, base + first, base + (first ^ _hop(marks))

    def contains(self, digests: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(digests)
        found = self.cells[first] == marks[:, None]
        found |= self.cells[second] == marks[:, None]
        return found.any(axis=1)

    def add(self, digests: np.ndarray) -> None:
        for mark, *places in zip(*self._places(digests)):
            for turn in range(10 * BUCKETS):
                for place in places:
                    free = np.flatnonzero(self.cells[place] == 0)
                    if len(free):
                        break
                if len(free):
                    self.cells[place, free[0]] = mark
                    break
                # Both buckets are full: take a cell over and move its mark to its other bucket.
                slot = turn % SLOTS
                mark, self.cells[place, slot] = self.cells[place, slot], mark
                inside = place % BUCKETS
                places = [place - inside + int(inside ^ _hop(np.array([mark]))[0])]
            else:
                raise OverflowError("cuckoo filter shard is full")

    def remove(self, digests: np.ndarray) -> None:
        """Remove digests that were added before."""
        for mark, *places in zip(*self._places(digests)):
            for place in places:
                held = np.flatnonzero(self.cells[place] == mark)
                if len(held):
                    self.cells[place, held[0]] = 0
                    break


def _hop(marks: np.ndarray) -> np.ndarray:
    return ((marks.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int64) & (BUCKETS - 1)


def shard_of(first_half: np.ndarray, shards: int) -> np.ndarray:
    return (first_half % np.uint64(shards)).astype(np.int64)


@dataclass
class LineIndex:
    """``counts``: ``low, high`` (digest), ``documents``; ``filters``: ``shard, cells``."""

    counts: DataFrame
    filters: DataFrame
    shards: int
    least_documents: int


def _document_lines(docs: DataFrame) -> DataFrame:
    """The distinct lines of each document: ``low, high``; empty lines are left out."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows):
            found = [d for text in texts(batch["text"]) for d in set(line_digests(text)) if d != _EMPTY]
            halves = _halves(found).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(halves[:, 0]), pa.array(halves[:, 1])], ["low", "high"])

    return docs.select("text").mapInArrow(run, "low long, high long")


def _with_shard(lines: DataFrame, shards: int) -> DataFrame:
    """Add ``shard``, as ``shard_of`` numbers it."""
    shard = f"cast(pmod(pmod(low, {shards}) + if(low < 0, {(1 << 64) % shards}, 0), {shards}) as int)"
    return lines.withColumn("shard", F.expr(shard))


def _change_filters(filters: DataFrame | None, changes: DataFrame, shards: int) -> DataFrame:
    """Enter lines with ``step`` 1 into their shard's filter and take those with -1 out."""
    keyed = _with_shard(changes, shards)

    def run(old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        cells = np.frombuffer(old["cells"].iloc[0], np.uint32).reshape(-1, SLOTS).copy() if len(old) else None
        # One shard alone: every digest lies in the filter's only shard.
        one = CuckooFilter(1, cells)
        digests = new[["low", "high"]].to_numpy(np.int64).view(np.uint64).reshape(-1, 2)
        step = new["step"].to_numpy()
        one.remove(digests[step < 0])
        one.add(digests[step > 0])
        number = (old if len(old) else new)["shard"].iloc[0]
        return pd.DataFrame({"shard": [number], "cells": [one.cells.tobytes()]})

    if filters is None:
        filters = changes.sparkSession.createDataFrame([], "shard int, cells binary")
    return filters.groupBy("shard").cogroup(keyed.groupBy("shard")).applyInPandas(run, "shard int, cells binary")


def update_index(
    index: LineIndex | None,
    added: DataFrame | None = None,
    removed: DataFrame | None = None,
    least_documents: int = LEAST_DOCUMENTS,
) -> LineIndex:
    """The index after ``added`` documents entered and ``removed`` ones left.

    Start with ``index=None``.  Removing documents that were added before gives
    the index as if they had never been there.  Null texts have no lines.
    Every row of ``docs`` counts as a document of its own.
    """
    parts = [] if index is None else [index.counts.withColumn("change", F.lit(0).cast("long"))]
    for docs, step in ((added, 1), (removed, -1)):
        if docs is not None:
            lines = _document_lines(docs).groupBy("low", "high").agg((F.count(F.lit(1)) * step).alias("change"))
            parts.append(lines.select("low", "high", F.lit(0).cast("long").alias("documents"), "change"))
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    if len(parts) > 1:
        merged = merged.groupBy("low", "high").agg(F.sum("documents").alias("documents"), F.sum("change").alias("change"))
    limit = least_documents if index is None else index.least_documents
    after = F.col("documents") + F.col("change")
    step = (after >= limit).cast("int") - (F.col("documents") >= limit).cast("int")
    counted = freeze(merged.select("low", "high", after.alias("documents"), step.alias("step")), "line-counts")
    counts = counted.where("documents > 0").select("low", "high", "documents")
    held = counts.where(F.col("documents") >= limit)
    lines = held.count()
    if index is not None and lines <= index.shards * SHARD_LINES:
        shards, filters = index.shards, _change_filters(index.filters, counted.where("step != 0").drop("documents"), index.shards)
    else:
        # The filter has outgrown its shards: fill a larger one from the exact table.
        shards = max(1, 2 * -(-lines // SHARD_LINES))
        filters = _change_filters(None, held.select("low", "high", F.lit(1).alias("step")), shards)
    return LineIndex(counts, freeze(filters, "line-filters"), shards, limit)


def _wrongly_claimed(index: LineIndex, filters) -> set[bytes]:
    """Lines in too few documents that the filter claims all the same; about one in 500 million."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            halves = np.column_stack([batch["low"].to_numpy(), batch["high"].to_numpy()]).view(np.uint64)
            yield batch.filter(pa.array(filters.value.contains(halves)))

    rare = index.counts.where(F.col("documents") < index.least_documents).select("low", "high")
    return {np.array([r.low, r.high], np.int64).tobytes() for r in rare.mapInArrow(run, rare.schema).collect()}


def _rewrite(docs: DataFrame, shared, report: bool) -> DataFrame:
    """Drop the lines for which ``shared(batch, digests of all its lines)`` is true."""
    kept = ["doc_id", "text"] if report else [c for c in docs.columns if c != "_shared"]
    place = kept.index("text")
    fields = [docs.schema[c] for c in kept]
    if report:
        fields += [T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())]

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows):
            held = texts(batch["text"])
            digests = [line_digests(t) for t in held]
            counts = np.array([len(d) for d in digests], np.int64)
            drop = shared(batch, [d for each in digests for d in each])
            ends = np.cumsum(counts)
            dropped = np.diff(np.r_[0, np.r_[0, np.cumsum(drop)][ends]])
            for i in np.flatnonzero(dropped):
                gone = drop[ends[i] - counts[i] : ends[i]]
                held[i] = b"\n".join(line for line, g in zip(held[i].split(b"\n"), gone) if not g)
            text = pa.array(held, pa.binary()).cast(batch["text"].type)
            columns = [batch[c] for c in kept]
            # Null texts stay null in documents; a report speaks of their one empty line.
            columns[place] = text if report else pa.compute.if_else(batch["text"].is_valid(), text, None)
            if report:
                columns += [pa.array(counts), pa.array(dropped)]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

    return docs.mapInArrow(run, T.StructType(fields))


def drop_shared_lines(
    docs: DataFrame, index: LineIndex, report: bool = False, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """``docs`` without the lines that the index finds in at least its ``least_documents`` documents.

    Texts are split at newlines and the remaining lines joined again; all rows
    and columns stay, null texts too.  ``report`` returns instead ``doc_id,
    text, n_lines`` (before dropping) and ``n_dropped``, with null texts as one
    empty line.  Empty lines never go.  ``docs`` must be in the index for exact
    results; a line that the index has never seen is dropped by mistake about
    once in 500 million.
    """
    docs = docs.select("doc_id", "text") if report else docs
    if index.shards * BUCKETS * SLOTS * 4 > broadcast_bytes:
        return _drop_by_shard(docs, index, report)
    cells = np.zeros((index.shards, BUCKETS, SLOTS), np.uint32)
    for row in index.filters.collect():
        cells[row.shard] = np.frombuffer(row.cells, np.uint32).reshape(-1, SLOTS)
    context = docs.sparkSession.sparkContext
    filters = context.broadcast(CuckooFilter(index.shards, cells.reshape(-1, SLOTS)))
    excepted = _wrongly_claimed(index, filters) | {_EMPTY}

    def shared(_: pa.RecordBatch, digests: list[bytes]) -> np.ndarray:
        claimed = filters.value.contains(_halves(digests))
        for i in np.flatnonzero(claimed):
            claimed[i] = digests[i] not in excepted
        return claimed

    return _rewrite(docs, shared, report)


def _claimed(lines: DataFrame, index: LineIndex) -> DataFrame:
    """The rows of ``lines`` (distinct ``low, high``) that their shard's filter claims to hold."""

    def run(own: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(held):
            return own[["low", "high"]].iloc[:0]
        one = CuckooFilter(1, np.frombuffer(held["cells"].iloc[0], np.uint32).reshape(-1, SLOTS))
        digests = own[["low", "high"]].to_numpy(np.int64).view(np.uint64).reshape(-1, 2)
        return own[["low", "high"]][one.contains(digests)]

    keyed = _with_shard(lines, index.shards).groupBy("shard")
    return keyed.cogroup(index.filters.groupBy("shard")).applyInPandas(run, "low long, high long")


def _drop_by_shard(docs: DataFrame, index: LineIndex, report: bool) -> DataFrame:
    """The same result when the filters are too large to send: each distinct line visits its shard once.

    Which lines go depends on the text alone, so equal texts share one row
    here and documents find it by a digest of their text.
    """

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows):
            found = [(xxhash.xxh3_128_digest(t), d) for t in texts(batch["text"]) for d in set(line_digests(t)) if d != _EMPTY]
            halves = _halves([d for _, d in found]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in found], pa.binary()), pa.array(halves[:, 0]), pa.array(halves[:, 1])],
                ["text_key", "low", "high"],
            )

    @F.pandas_udf("binary")
    def text_key(text: pd.Series) -> pd.Series:
        return text.map(lambda t: xxhash.xxh3_128_digest((t or "").encode()))

    lines = freeze(docs.select("text").mapInArrow(run, "text_key binary, low long, high long").distinct(), "text-lines")
    # The exact table settles what a filter claims by mistake.
    frequent = _claimed(lines.select("low", "high").distinct(), index).join(
        index.counts.where(F.col("documents") >= index.least_documents), ["low", "high"], "left_semi"
    )
    gone = (
        lines.join(frequent, ["low", "high"])
        .groupBy("text_key")
        .agg(F.collect_list(F.struct("low", "high")).alias("_shared"))
    )
    keyed = docs.withColumn("_text_key", text_key("text"))
    joined = keyed.join(gone, keyed["_text_key"] == gone["text_key"], "left").select(*docs.columns, "_shared")

    def shared(batch: pa.RecordBatch, digests: list[bytes]) -> np.ndarray:
        drop, at = [], 0
        for text, pairs in zip(texts(batch["text"]), batch["_shared"].to_pylist()):
            own = {np.array([p["low"], p["high"]], np.int64).tobytes() for p in pairs or ()}
            count = text.count(b"\n") + 1
            drop += [d in own for d in digests[at : at + count]]
            at += count
        return np.array(drop, bool)

    return _rewrite(joined, shared, report)
