"""A Merkle manifest of a document table: one root digest, and for each row the proof that it belongs to it.

The rows of a source are the leaves of one tree, and the sources' roots are the
leaves of another.  A tree is cut into aligned blocks of ``RUN ** 2`` nodes.
A block keeps each of its levels as one string of hex digests of equal width,
so a parent is the hash of a fixed-width piece of the level below, and what
stands left and right of a node in its piece are the siblings that prove it.
Blocks reduce to one node each, and those nodes are the leaves of the next
round, until one is left: two rounds for 65,536 rows, four for four billion.
No task ever holds more than one block of a tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.operators.ranking import freeze, group_positions, row_positions

RUN = 16
BLOCK = RUN**2
WIDTH = 64  # hex digits of a digest
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_STEPS = "array<struct<before: string, after: string>>"


def leaf_digest(**changed: Column) -> Column:
    """Digest of a row: each field as its byte count, a colon and its value, or ``-`` if null.

    ``changed`` replaces fields by other columns, as in ``leaf_digest(text=...)``.
    """
    parts = []
    for name in FIELDS:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold_proof(leaf: Column, steps: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings ``steps``."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings_digest(steps: Column) -> Column:
    """Digest of all siblings of a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _parents(level: str) -> Column:
    """The next level: digests of all runs of ``level``; null once a whole tree has become one node."""
    runs = F.sequence(F.lit(0), F.expr(f"int((length({level}) - 1) div {RUN * WIDTH})"))
    digests = F.transform(runs, lambda i: F.sha2(F.col(level).substr(i * RUN * WIDTH + 1, F.lit(RUN * WIDTH)), 256))
    unfinished = (F.col("block") > 0) | (F.length(level) > WIDTH)
    return F.when(unfinished, F.array_join(digests, "").cast("binary"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes (``tree, place`` from 0, ``node``, others) as one row per block, with its levels and its ``top``."""
    carried = [c for c in nodes.columns if c != "tree"]
    return (
        nodes.groupBy("tree", F.expr(f"place div {BLOCK}").alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("place", *[c for c in carried if c != "place"]))).alias("nodes"))
        .withColumn("level0", F.array_join("nodes.node", "").cast("binary"))
        .withColumn("level1", _parents("level0"))
        .withColumn("level2", _parents("level1"))
        .withColumn("top", F.coalesce("level2", "level1", "level0").cast("string"))
    )


def _step(level: int) -> Column:
    """The siblings of node ``place`` on a level of its block, or null where that level is the last."""
    at = F.expr(f"int(place % {BLOCK} div {RUN**level})")
    run, index = F.floor(at / RUN).cast("int") * RUN * WIDTH, at % RUN
    own = F.col(f"level{level}")
    return F.when(
        F.col(f"level{level + 1}").isNotNull(),
        F.struct(
            own.substr(run + 1, index * WIDTH).cast("string").alias("before"),
            own.substr(run + (index + 1) * WIDTH + 1, (RUN - 1 - index) * WIDTH).cast("string").alias("after"),
        ),
    )


def _with_steps(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """The nodes of all blocks with their ``steps`` up to the ``root`` that ``above`` gives for each block's top."""
    higher = above.select("tree", F.col("place").alias("block"), F.col("steps").alias("higher"), "root")
    nodes = blocks.join(higher, ["tree", "block"]).select("*", F.inline("nodes"))
    own = F.filter(F.array(_step(0), _step(1)), lambda s: s.isNotNull())
    carried = [c for c in blocks.schema["nodes"].dataType.elementType.names]
    return nodes.select("tree", *carried, F.concat(own, "higher").alias("steps"), "root")


def _above(blocks: DataFrame) -> DataFrame:
    """``tree, place, steps, root`` for the top of each block, ``place`` being the block's number."""
    tops = blocks.select("tree", F.col("block").alias("place"), F.col("top").alias("node"))
    if blocks.where("block > 0").isEmpty():
        return tops.select("tree", "place", F.array().cast(_STEPS).alias("steps"), F.col("node").alias("root"))
    return _prove(tops)


def _prove(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their ``steps`` up to the ``root`` of their tree."""
    blocks = freeze(_blocks(nodes), "merkle-level")
    return _with_steps(blocks, _above(blocks))


def with_proofs(leaves: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root`` and ``steps`` to ``leaves`` (``doc_id, source, leaf`` and any others).

    ``steps`` holds a leaf's siblings for ``fold_proof``.  Leaves are ordered
    by doc_id within their source and sources by their bytes, null first in
    both; rows with the same doc_id follow their digests, and repeated rows
    are leaves of their own.  An empty table has no rows and no root.
    """
    # A null source becomes the smallest key, which joins like any other.
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    placed = group_positions(named.withColumnRenamed("leaf", "node"), ["tree"], ["doc_id", "node"], "place")
    blocks = freeze(_blocks(placed.withColumn("place", F.col("place") - 1)), "merkle-leaves")
    inner = freeze(_above(blocks).withColumnRenamed("root", "subroot"), "merkle-sources")
    subroots = row_positions(inner.where("place = 0").select("tree", "subroot"), ["tree"], "place")
    outer = _prove(
        subroots.select(
            F.lit("").alias("tree"), (F.col("place") - 1).alias("place"), F.col("subroot").alias("node"), F.col("tree").alias("name")
        )
    ).select(F.col("name").alias("tree"), F.col("steps").alias("last"), "root")
    # Sources have one row per block here, so a large one is no burden.
    above = inner.join(outer, "tree").select(
        "tree", "place", F.concat("steps", "last").alias("steps"), F.struct("subroot", "root").alias("root")
    )
    return _with_steps(blocks, above).select(
        *[F.col("node").alias("leaf") if c == "leaf" else F.col(c) for c in leaves.columns], "steps", "root.subroot", "root.root"
    )


def verify_rows(docs: DataFrame, presented: Column) -> DataFrame:
    """Build the manifest of ``docs`` and test against it the rows as they are with the text ``presented``.

    Returns one row per row of ``docs``: ``doc_id, leaf, subroot, root,
    proof_sha256`` (of all siblings of the proof), ``folded_root`` (which the
    presented row leads to) and ``verified`` (whether that is the root).
    Null fields are part of the digests; other columns are ignored.
    """
    same = presented.eqNullSafe(F.col("text"))
    leaves = docs.select(
        "doc_id", "source", leaf_digest().alias("leaf"), F.when(~same, leaf_digest(text=presented)).alias("presented")
    )
    return with_proofs(leaves).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        siblings_digest(F.col("steps")).alias("proof_sha256"),
        fold_proof(F.coalesce("presented", "leaf"), F.col("steps")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
