"""Shared prefixes of conversations, as a trie with one node for each distinct sequence of first turns.

Training on conversations that begin alike can encode the common turns once;
the trie tells what that saves below every prefix.

A node is named by its smallest conversation and its depth.  A stretch of
nodes with the same conversations never branches, so it is held as one vertex,
named by the smallest conversation and the number of conversations.  That
number falls from vertex to vertex, so a conversation passes few of them
however long it is: n vertices take over n * n / 2 turns.

Conversations are sorted by their vertices and split into shards.  Each shard
writes its part of the trie as balanced parentheses.  Their excess (opened less
closed) falls below a node's own where its subtree ends, which a tree of range
minima finds; leaf pairs and savings in between are differences of running
sums.  A vertex that several shards pass adds up its parts, and what it saves
by itself counts only in the shard of its smallest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.llm.text import WORD, text_or_empty
from basketflow.operators.ranking import freeze, group_positions, join_lookup, prefix_sums

# Lookup rows that match over a 1 / FREQUENT part of all rows are broadcast; there can't be more than FREQUENT.
FREQUENT = 10_000
_NO_ENDS = hashlib.sha256().hexdigest()


def digest_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn`` with two digests of role and text (null counts as empty) and the ``words`` of the text."""
    role, text = text_or_empty("role"), text_or_empty()
    return turns.select(
        "conv_id",
        F.col("turn").cast("long"),
        F.xxhash64(text, role).alias("a"),
        F.xxhash64(role, text).alias("b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )


def _join_split(rows: DataFrame, lookup: DataFrame, keys: list[str], matches: str) -> DataFrame:
    """Join ``lookup``, unique on ``keys``; its rows with many ``matches`` are broadcast, so no key is hot in the shuffle."""
    total = lookup.agg(F.sum(matches)).first()[0] or 0
    often = F.broadcast(lookup.where(F.col(matches) * FREQUENT > total))
    rest = rows.join(often.select(*keys), keys, "left_anti").join(lookup.where(F.col(matches) * FREQUENT <= total), keys)
    return rows.join(often, keys).unionByName(rest)


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, x, y, words, so_far, last`` for every prefix; equal ``depth, x, y`` mean equal turns.

    ``x`` and ``y`` add up digests of the turns so far, each bound to its depth.
    """
    roots = conversations.select("conv_id").distinct().select(
        "conv_id", F.lit(0).alias("own"), F.lit(None).cast("long").alias("turn"),
        *[F.lit(0).cast("long").alias(c) for c in ("a", "b", "words")],
    )
    placed = group_positions(
        roots.unionByName(turns.select("conv_id", F.lit(1).alias("own"), "turn", "a", "b", "words")),
        ["conv_id"], ["own", "turn", "a", "b"], "depth",
    ).withColumn("depth", F.col("depth") - 1)

    def bound(*columns: str) -> Column:
        """63 bits, so that running sums never fall."""
        digest = F.shiftrightunsigned(F.xxhash64(*columns), 1)
        return F.when(F.col("own") == 1, digest).otherwise(0).cast("decimal(28,0)")

    summed = prefix_sums(
        placed.select("conv_id", "depth", "words", bound("depth", "a", "b").alias("x"), bound("b", "depth", "a").alias("y")),
        ["conv_id", "depth"], "x_before", "x", extra={"y_before": "y", "words_before": "words"},
    )
    before = ["x_before", "y_before", "words_before"]
    starts = summed.groupBy("conv_id").agg(*[F.min(c).alias(f"first_{c}") for c in before], F.max("depth").alias("length"))

    def so_far(column: str) -> Column:
        return F.col(f"{column}_before") - F.col(f"first_{column}_before") + F.col(column)

    return join_lookup(summed, starts, ["conv_id"]).select(
        "conv_id", "depth", so_far("x").alias("x"), so_far("y").alias("y"), "words",
        so_far("words").alias("so_far"), (F.col("depth") == F.col("length")).cast("int").alias("last"),
    )


def subtree_ends(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Where each parenthesis opened at ``opens`` is closed: the next place with a lower excess."""
    minima = [excess]
    while len(minima[-1]) > 1:
        level = minima[-1]
        minima.append(np.r_[level, level[-1:]][: len(level) // 2 * 2 + len(level) % 2 * 2].reshape(-1, 2).min(axis=1))
    at, height, below = opens + 1, np.full(len(opens), -1), excess[opens] - 1
    for h, level in enumerate(minima):  # up, until a range reaches below
        left = np.flatnonzero(height < 0)
        found = level[at[left]] <= below[left]
        height[left[found]] = h
        at[left[~found]] = (at[left[~found]] + 1) >> 1
    for h in range(len(minima) - 1, 0, -1):  # down again, to the first place in it
        inside = np.flatnonzero(height == h)
        at[inside] *= 2
        at[inside] += minima[h - 1][at[inside]] > below[inside]
        height[inside] = h - 1
    return at


def _measure(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The part that one shard adds to each vertex on its conversations' paths."""
    batches = [batch for batch in rows if batch.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    paths = table["path"].combine_chunks()
    steps = {f: paths.flatten().field(f).to_pylist() for f in ("fewer", "owner", "saved", "leaf")}
    bounds = paths.offsets.to_numpy() - paths.offsets[0].as_py()
    names = list(zip(steps["owner"], steps["fewer"]))
    signs: list[int] = []
    opens, parents, first_seen, saved, owned = [], [], [], [], []
    stack: list[int] = []  # vertices from the root to the last conversation's end
    for conv, begin, end in zip(table["conv_id"].to_pylist(), bounds, bounds[1:]):
        shared = 0
        while shared < min(len(stack), end - begin) and names[first_seen[stack[shared]]] == names[begin + shared]:
            shared += 1
        signs += [-1] * (len(stack) - shared)
        del stack[shared:]
        for i in range(begin + shared, end):
            parents.append(stack[-1] if stack else -1)
            stack.append(len(opens))
            opens.append(len(signs))
            signs.append(1)
            first_seen.append(i)
            saved.append(0)
            owned.append(False)
        for vertex, i in zip(stack, range(begin, end)):
            if steps["owner"][i] == conv:
                saved[vertex], owned[vertex] = steps["saved"][i], True
    signs += [-1] * len(stack)

    sign, opened = np.array(signs, np.int64), np.array(opens)
    closed = subtree_ends(np.cumsum(sign), opened)
    savings, leaves = np.zeros(len(sign), np.int64), np.zeros(len(sign), np.int64)
    savings[opened] = saved
    # A conversation may end where others go on in the next shard, so a pair alone doesn't make a leaf.
    leaves[opened] = (sign[opened + 1] == -1) & np.array([steps["leaf"][i] for i in first_seen])
    savings, leaves = np.cumsum(savings), np.r_[0, np.cumsum(leaves)]
    children = np.bincount(np.array(parents)[np.array(owned)] + 1, minlength=len(opens) + 1)[1:]
    yield pa.RecordBatch.from_arrays(
        [
            pa.array([steps["owner"][i] for i in first_seen], pa.int64()),
            pa.array([-steps["fewer"][i] for i in first_seen], pa.int64()),
            pa.array([None if p < 0 else steps["owner"][first_seen[p]] for p in parents], pa.int64()),
            pa.array(savings[closed] - savings[opened]),
            pa.array(leaves[closed] - leaves[opened]),
            pa.array(children.astype(np.int64)),
        ],
        ["owner", "n_convs", "above", "saved_below", "n_leaves", "n_branches"],
    )


def _hash_ids(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ``conv_id`` of each run of ``owner, n_convs``; holds one batch at a time."""
    key, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"owner": key[0], "n_convs": key[1], "ends_sha256": digest.hexdigest()}])

    for batch in rows:
        owner, n, ids = (batch[c].to_numpy() for c in ("owner", "n_convs", "conv_id"))
        cuts = np.flatnonzero((owner[1:] != owner[:-1]) | (n[1:] != n[:-1])) + 1
        finished = []
        for first, last in zip(np.r_[0, cuts], np.r_[cuts, len(ids)]):
            joined = ",".join(map(str, ids[first:last].tolist()))
            if key == (owner[first], n[first]):
                digest.update(b",")
            else:
                if key:
                    finished.append(done())
                key, digest = (owner[first], n[first]), hashlib.sha256()
            digest.update(joined.encode())
        yield from finished
    if key:
        yield done()


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one (depth 0) included.

    ``turns`` comes from ``digest_turns``; turns are ordered by ``turn``, null
    first, and those with the same number by their digests.  Repeated rows are
    turns of their own.  ``conversations`` (``conv_id``) names all
    conversations, also those without turns; without any, there is no node.

    Returns ``conv_id`` (smallest conversation that begins so), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children in the subtree, itself included),
    ``saved_tokens`` (words of the subtree's turns that sharing saves) and
    ``ends_sha256`` (of the sorted, comma-joined conversations that end here).
    """
    prefixes = freeze(_prefixes(turns, conversations), "conversation-prefixes")
    same = ["depth", "x", "y"]
    nodes = freeze(
        prefixes.groupBy(*same).agg(
            F.min("conv_id").alias("owner"), F.count(F.lit(1)).alias("n_convs"), F.sum("last").alias("ends"),
            F.max("words").alias("words"), F.max("so_far").alias("so_far"),
        ),
        "conversation-nodes",
    )
    named = _join_split(prefixes.select("conv_id", *same, "last"), nodes.drop("so_far"), same, "n_convs")
    passed = freeze(
        named.groupBy("conv_id", "owner", "n_convs").agg(
            F.sum("words").alias("words"), F.max_by("ends", "depth").alias("ends"), F.max("last").alias("last")
        ),
        "conversation-vertices",
    )
    path = F.sort_array(
        F.collect_list(
            F.struct(
                (-F.col("n_convs")).alias("fewer"),
                "owner",
                ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
                (F.col("ends") == F.col("n_convs")).alias("leaf"),
            )
        )
    )
    # Every node's smallest conversation is also the smallest at its own end; the others add no node.
    paths = passed.groupBy("conv_id").agg(path.alias("path")).where(F.element_at("path", -1)["owner"] == F.col("conv_id"))
    vertex = ["owner", "n_convs"]
    measured = (
        paths.repartitionByRange("path")
        .sortWithinPartitions("path")
        .mapInArrow(_measure, "owner long, n_convs long, above long, saved_below long, n_leaves long, n_branches long")
        .groupBy(*vertex)
        .agg(F.max("above").alias("above"), *[F.sum(c).alias(c) for c in ("saved_below", "n_leaves", "n_branches")])
    )
    ends = (
        passed.where("last = 1")
        .select(*vertex, "conv_id")
        .repartition(*vertex)
        .sortWithinPartitions(*vertex, "conv_id")
        .mapInArrow(_hash_ids, "owner long, n_convs long, ends_sha256 string")
    )
    stretches = nodes.groupBy(*vertex).agg(
        F.min("depth").alias("top"), F.max("depth").alias("bottom"), F.max("so_far").alias("words_to_bottom"),
        F.count(F.lit(1)).alias("nodes"),
    )
    vertices = freeze(stretches.join(measured, vertex).join(ends, vertex, "left"), "conversation-trie")
    at_bottom = F.col("depth") == F.col("bottom")
    return _join_split(nodes, vertices, vertex, "nodes").select(
        F.col("owner").alias("conv_id"),
        "depth",
        F.when(F.col("depth") > F.col("top"), F.col("owner")).otherwise(F.col("above")).alias("parent_conv_id"),
        "n_convs",
        F.when(at_bottom, F.col("n_branches")).otherwise(1).alias("n_children"),
        "n_leaves",
        (
            F.col("saved_below") + (F.col("n_convs") - 1) * (F.col("words_to_bottom") - F.col("so_far") + F.col("words"))
        ).alias("saved_tokens"),
        F.when(at_bottom, F.coalesce("ends_sha256", F.lit(_NO_ENDS))).otherwise(_NO_ENDS).alias("ends_sha256"),
    )
