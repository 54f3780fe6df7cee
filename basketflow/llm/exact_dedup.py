"""Exact deduplication of documents that keeps frequent texts out of the shuffle.

Copies are unevenly spread: a handful of texts (error pages, boilerplate) can
make up a third of a crawl, and hashing rows by text would send each of them
to one task.  So frequent digests are split off first:

1. A frequent-items sketch (the Misra-Gries family) over all digests names
   every digest that can hold more than one row in ``1 / share``.
2. An exact count keeps those that really do.  There are at most ``1 / share``
   of them, whatever the size of the corpus, so they are broadcast and their
   rows are resolved where they are read.
3. The remaining rows are shuffled by digest; none of their groups is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.text import SPACE, text_or_empty
from basketflow.operators.ranking import freeze

FREQUENT_SHARE = 1 / 1000
# Sketch size per merged sketch: with 16 counters for each possible frequent
# digest, the sketch's error stays far below the share that must be found.
TRACKED_PER_ITEM = 16
MERGE_GROUPS = 64


def frequent_digests(digests: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Digests held by at least ``share`` of the rows: ``digest, keep_id, group_size``.

    Sketches are built per task, merged in ``MERGE_GROUPS`` groups and then
    once more, so no task reads more than a bounded number of sketches' items.
    """
    items = int(1 / share)
    k, tracked = 2 * items, TRACKED_PER_ITEM * items
    rows = digests.agg(F.count(F.lit(1)).alias("rows"))
    candidates = (
        digests.select(F.xxhash64("digest").alias("item"), (F.spark_partition_id() % MERGE_GROUPS).alias("part"))
        .groupBy("part")
        .agg(F.expr(f"approx_top_k_accumulate(item, {tracked})").alias("sketch"))
        .groupBy(F.lit("all"))  # unlike a global aggregate, no row for an empty table
        .agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {tracked}), {k})").alias("top"))
        .select(F.explode("top").alias("top"))
        .select(F.col("top.item").alias("item"))
    )
    return (
        digests.join(F.broadcast(candidates), F.xxhash64("digest") == F.col("item"), "left_semi")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .join(F.broadcast(rows), F.col("group_size") >= F.col("rows") * share)
        .select("digest", "keep_id", "group_size")
    )


def exact_duplicates(docs: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """For every row of ``docs`` the document that stands for its text.

    Texts are equal when they are identical after replacing each run of white
    space by one space; null counts as empty.  Returns one row per input row:
    ``doc_id, keep_id`` (smallest doc_id with that text), ``group_size``,
    ``kept``, ``text_sha256`` (of the normalised text).  Other columns of
    ``docs`` are ignored.

    Rows repeated with the same doc_id are one document and share its
    decision.  Rows without a doc_id give way to any row that has one; if no
    row of a group has one, keep_id is null and all of them are kept.
    """
    digests = freeze(
        docs.select(
            "doc_id", F.unhex(F.sha2(F.regexp_replace(text_or_empty(), SPACE, " "), 256)).alias("digest")
        ),
        "text-digests",
    )
    frequent = freeze(frequent_digests(digests, share), "frequent-digests")
    marked = digests.join(F.broadcast(frequent), "digest", "left")
    group = Window.partitionBy("digest")
    rest = marked.where(F.col("group_size").isNull()).select(
        "doc_id",
        "digest",
        F.min("doc_id").over(group).alias("keep_id"),
        F.count(F.lit(1)).over(group).alias("group_size"),
    )
    return (
        marked.where(F.col("group_size").isNotNull())
        .select("doc_id", "digest", "keep_id", "group_size")
        .unionByName(rest)
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )
