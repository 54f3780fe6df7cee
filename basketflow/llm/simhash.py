"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint has 64 bits, each the majority vote of a text's hashed word
shingles.  Two fingerprints within ``max_bits`` differing bits agree exactly
on some choice of bit blocks (pigeonhole), so the top level of the index is a
masked bit pattern: Spark brings together the distinct fingerprints that share
one.  Below it each group is sorted by Gray rank, where neighbours differ in
few bits, and cut into a tree whose nodes hold the bits all their members
share.  A search walks the tree from the top, adds up the bits in which the
fingerprint differs from each node's pattern, and drops the whole node as soon
as there are too many (after Tang et al., "Efficient Processing of
Hamming-Distance-Based Similarity-Search Queries Over MapReduce", 2015).

Linked documents form groups, so each task only returns links that join parts
not connected yet: at most one per fingerprint, however dense the group.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.components import connected_components
from basketflow.llm.text import batches, texts, words
from basketflow.operators.ranking import freeze, sized_join

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# A masked pattern shared by more fingerprints than this is searched in parts.
GROUP_ROWS = 20_000
# More blocks mean longer shared patterns and so smaller groups: one block
# more each time the fingerprints outgrow the patterns of the last choice.
ROWS_PER_PATTERN = 1000
FAN_OUT = 8
STEP = 1 << 20


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of ``width``-word shingles, repeats counted; 0 for a text without words.

    Hashes are XXH64 of the space-joined words.  A text of fewer words is one
    shingle.
    """
    parts = words(text)
    if not parts:
        return 0
    joined = b" ".join(parts)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(joined)]
    digest = xxhash.xxh64_digest
    votes, total = np.zeros(64, np.int64), 0
    for first in range(0, max(1, len(parts) - width + 1), STEP):
        last = first + STEP
        hashes = [
            digest(joined[a:b], SEED) for a, b in zip(starts[first:last], ends[width - 1 :][first:last] or ends[-1:])
        ]
        total += len(hashes)
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(-1, 64)
        # Sums of up to 255 rows fit a byte, which lets numpy add whole rows at a time.
        whole = len(bits) // 255
        votes += bits[: 255 * whole].reshape(255, -1).sum(axis=0, dtype=np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64) if whole else 0
        votes += bits[255 * whole :].sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > total).tobytes(), "big")


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (long, two's complement) for every row of ``docs``."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows):
            found = np.array([fingerprint(t, width) for t in texts(batch["text"])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit value in the binary-reflected Gray order."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _connect(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the parts of ``a`` and ``b``; ``root`` names each member's part by its smallest position."""
    while True:
        left, right = root[a], root[b]
        apart = left != right
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(left, right)[apart], np.minimum(left, right)[apart])
        while not np.array_equal(root, above := root[root]):
            root = above


class GrayIndex:
    """Search tree over the fingerprints of one or more groups, for links within ``max_bits``.

    ``group`` numbers the group of each fingerprint; only members of the same
    group are compared.
    """

    def __init__(self, group: np.ndarray, values: np.ndarray, max_bits: int):
        order = np.lexsort((gray_rank(values), group))
        self.values, self.group, self.max_bits = values[order], group[order], max_bits
        n = len(values)
        # Level 0 holds the fingerprints; a node of level k covers up to FAN_OUT nodes of level k - 1.
        self.levels = [(np.arange(n + 1), np.full(n, ~np.uint64(0)), self.values)]
        owner = self.group
        while n and (owner[1:] == owner[:-1]).any():
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            size = np.diff(np.r_[first, len(owner)])
            place = np.arange(len(owner)) - np.repeat(first, size)
            starts = np.flatnonzero(place % FAN_OUT == 0)
            _, mask, pattern = self.levels[-1]
            ones = np.bitwise_and.reduceat(pattern, starts)
            spread = np.bitwise_or.reduceat(pattern, starts) ^ ones
            self.levels.append((np.r_[starts, len(owner)], np.bitwise_and.reduceat(mask, starts) & ~spread, ones))
            owner = owner[starts]
        self.top = owner

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (fingerprint, smallest connected one): the links that tie each connected part together."""
        n = len(self.values)
        root = np.arange(n)
        if n < 2:
            return self.values[:0], self.values[:0]
        # Gray neighbours first: dense parts are then mostly connected already,
        # and the search below skips what is.
        for step in (1, 2, 3):
            near = (self.group[step:] == self.group[:-step]) & (
                np.bitwise_count(self.values[step:] ^ self.values[:-step]) <= self.max_bits
            )
            at = np.flatnonzero(near)
            root = _connect(root, at, at + step)
        top_of = np.searchsorted(self.top, self.group)
        size = np.bincount(top_of)[top_of]
        # Searches run in slices whose worst case stays within memory.
        slices = np.cumsum(size) // (4 * STEP)
        for queries in np.split(np.arange(n), np.flatnonzero(np.diff(slices)) + 1):
            a, b = self._search(queries, top_of[queries], root)
            root = _connect(root, a, b)
        linked = np.flatnonzero(root != np.arange(n))
        return self.values[linked], self.values[root[linked]]

    def _search(self, query: np.ndarray, node: np.ndarray, root: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # The parts under each node: one part's number, or -1 where there are several.
        parts = [root]
        for starts, _, _ in self.levels[1:]:
            low = np.minimum.reduceat(parts[-1], starts[:-1])
            parts.append(np.where(low == np.maximum.reduceat(parts[-1], starts[:-1]), low, -1))
        _, mask, pattern = self.levels[-1]
        known = mask[node]
        apart = np.bitwise_count((self.values[query] ^ pattern[node]) & known)
        for level in range(len(self.levels) - 1, -1, -1):
            keep = (apart <= self.max_bits) & (parts[level][node] != root[query])
            query, node, known, apart = query[keep], node[keep], known[keep], apart[keep]
            if level == 0 or not len(query):
                break
            starts = self.levels[level][0]
            count = starts[node + 1] - starts[node]
            which = np.repeat(np.arange(len(node)), count)
            child = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + starts[node][which]
            query, known, apart = query[which], known[which], apart[which]
            _, mask, pattern = self.levels[level - 1]
            # Only the bits that the child shares beyond its parent's are new.
            apart = apart + np.bitwise_count((self.values[query] ^ pattern[child]) & mask[child] & ~known)
            node, known = child, mask[child]
        return query, node


def _patterns(blocks: int, max_bits: int) -> list[int]:
    """Masks of ``blocks - max_bits`` of the equal bit blocks; fingerprints within ``max_bits`` agree on one of them."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    block = [((1 << (b - a)) - 1) << a for a, b in itertools.pairwise(edges)]
    return [sum(chosen) for chosen in itertools.combinations(block, blocks - max_bits)]


def near_links(values: DataFrame, max_bits: int = MAX_BITS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links ``a, b`` that connect the distinct fingerprints of ``values`` exactly as all pairs within ``max_bits`` would."""
    rows = values.count()
    blocks = max_bits + 1
    while blocks < 16 and rows > ROWS_PER_PATTERN << (64 * (blocks - max_bits) // blocks):
        blocks += 1
    masks = _patterns(blocks, max_bits)

    def signed(mask: int) -> int:
        return mask - (1 << 64) if mask >> 63 else mask

    keyed = values.select(
        "fingerprint",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("pattern"))
                    for i, m in enumerate(masks)
                ]
            )
        ).alias("key"),
    ).select("key.mask", "key.pattern", "fingerprint")
    # Large groups are cut into parts, and every two parts meet in one unit.
    large = freeze(
        keyed.groupBy("mask", "pattern")
        .agg(F.count(F.lit(1)).alias("members"))
        .where(F.col("members") > group_rows)
        .select("mask", "pattern", F.ceil(F.col("members") / group_rows).cast("int").alias("parts")),
        "large-patterns",
    )
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    unit = F.transform(
        F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1),
        lambda other: F.least(F.coalesce("part", F.lit(0)), other) * 65536 + F.greatest(F.coalesce("part", F.lit(0)), other),
    )
    units = (
        sized_join(keyed, large, ["mask", "pattern"], "left")
        .withColumn("part", part)
        .select("mask", "pattern", F.explode(unit).alias("unit"), "fingerprint")
        .repartition("mask", "pattern", "unit")
        .sortWithinPartitions("mask", "pattern", "unit")
    )

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def search(table: pa.Table) -> pa.RecordBatch:
            mask, pattern, unit, value = (table[c].to_numpy() for c in ("mask", "pattern", "unit", "fingerprint"))
            change = (np.diff(mask) != 0) | (np.diff(pattern) != 0) | (np.diff(unit) != 0)
            a, b = GrayIndex(np.r_[0, np.cumsum(change)], value.view(np.uint64), max_bits).links()
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        held: list[pa.RecordBatch] = []
        for batch in found:
            if not batch.num_rows:
                continue
            held.append(batch)
            if sum(b.num_rows for b in held) >= 5 * group_rows:
                table = pa.Table.from_batches(held).combine_chunks()
                last = [table[c][-1].as_py() for c in ("mask", "pattern", "unit")]
                same = np.all([table[c].to_numpy() == v for c, v in zip(("mask", "pattern", "unit"), last)], axis=0)
                cut = int(np.argmax(same))  # the last group may go on in the next batch
                if cut:
                    yield search(table.slice(0, cut))
                    held = table.slice(cut).to_batches()
        if held:
            yield search(pa.Table.from_batches(held).combine_chunks())

    return units.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest doc_id reachable over links, the
    document itself included.  Null and blank texts have fingerprint 0 and are
    linked like any other.  Rows without a doc_id take part in links but give
    no component its id; it is null only where no member has a doc_id.  Other
    columns of ``docs`` are ignored.
    """
    marked = freeze(fingerprints(docs, width), "fingerprints")
    # Copies meet here, before any search: one row per distinct fingerprint.
    distinct = freeze(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    parts = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("root"), "least_id"
    )
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return marked.join(rooted.join(least, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def without_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document left of each group of near-duplicates, the one with the smallest doc_id."""
    copies = near_duplicates(docs, width, max_bits).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
