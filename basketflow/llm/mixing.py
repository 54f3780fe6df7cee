"""Mix document sources to target weights along a low-discrepancy schedule.

Every source is an endless stream: its documents in shuffled order, laid end
to end and cut into blocks of equally many words.  A van der Corput sequence
decides which source supplies the next block: slot ``t`` of the schedule is
the bit-reversed point ``p``, and the source whose share of the cumulative
weights covers ``p`` takes the slot.  Any stretch of the schedule therefore
holds each source close to its weight, and over the whole period each source
gets exactly the slots it needs.

The order of a slot among its source's slots is a closed formula of the
point's bits, so no window over the schedule is needed; offsets of documents
in their stream are prefix sums over small hash buckets, so a source with a
third of all documents spreads over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.text import WORD, text_or_empty
from basketflow.operators.ranking import freeze

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 1024
LEAST_SLOTS = 1 << 16
BUCKET_DOCUMENTS = 1000
# The schedule's points are looked up by cell; each cell joins only the
# sources that reach into it.
CELLS_LOG2 = 12


@dataclass
class Mix:
    """``sources``: targets; ``documents``: sizes and stream offsets; ``pieces``: the scheduled words."""

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = MIX_SHARE, repeats: int = MAX_REPEATS
) -> DataFrame:
    """Words to take from each source: ``source, source_size, source_docs, target``.

    Sources sorted by code point (null last) take ``weights`` in turn and
    divide ``share`` of all words by weight.  A target stops at ``repeats``
    times its source's size and the excess goes to the others by weight, until
    none is above.  In order of size per weight the capped sources come first,
    so one pass of running sums finds the level at which the rest settle.  The
    windows run over one row per source.
    """
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_docs")
    )
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("turn") % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    order = Window.orderBy((F.col("cap") / F.col("weight")).asc(), "turn")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(everything) * share
    level = (budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        totals.withColumn("turn", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size").cast("double") * repeats)
        .withColumn("level", level)
        # The first source that stays below its cap fixes the level for all after it.
        .withColumn(
            "settled",
            F.min(
                F.when(
                    F.col("cap") > F.col("level") * F.col("weight"),
                    F.struct((F.col("cap") / F.col("weight")).alias("ratio"), "turn", "level"),
                )
            ).over(everything)["level"],
        )
        .withColumn("target", F.least("cap", F.col("settled") * F.col("weight")))
        .select("source", "source_size", "source_docs", "turn", "target")
    )


def _slots(sources: DataFrame, block_words: int, least_slots: int) -> tuple[DataFrame, int, int]:
    """Give each source its interval of whole slots; return it with the block size and log2 of the period."""
    total = sources.agg(F.sum("target")).first()[0] or 0.0
    block = max(1, min(block_words, int(total / least_slots)))
    needed = F.ceil(F.round("target") / block)
    start = F.coalesce(F.sum("slots").over(Window.orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    dealt = freeze(sources.withColumn("slots", needed).withColumn("first_slot", start), "mix-sources")
    slots = dealt.agg(F.sum("slots")).first()[0] or 0
    return dealt, block, max(1, (slots - 1).bit_length())


def _points_below(time: Column, point: Column, bound: Column, bits: int) -> Column:
    """How many earlier slots of the van der Corput sequence have a point below ``bound``.

    Earlier slots fall into one run for each 1 bit of ``time``: the higher
    bits are shared, that bit is 0 and the lower ones are free.  Bit reversal
    turns a run into evenly spaced points, which are counted by a division.
    """

    def run(bit: int) -> Column:
        gap = 1 << (bits - bit)
        offset = point % (gap >> 1)
        hits = F.floor((bound - offset + (gap - 1)) / F.lit(gap))
        inside = F.least(F.greatest(hits, F.lit(0)), F.lit(1 << bit))
        return F.when(time.bitwiseAND(F.lit(1 << bit)) != 0, inside).otherwise(F.lit(0))

    return reduce(lambda a, b: a + b, [run(bit) for bit in range(bits)])


def schedule(sources: DataFrame, bits: int) -> DataFrame:
    """The period of ``2**bits`` slots: ``slot, turn, block`` (the source's how manieth slot this is, from 0).

    ``sources`` has ``turn``, ``first_slot`` and ``slots``.  Points beyond the
    last source leave their slot idle and are left out.
    """
    spark = sources.sparkSession
    width = 1 << max(0, bits - CELLS_LOG2)
    last = F.col("first_slot") + F.col("slots") - 1
    cells = sources.where("slots > 0").select(
        "turn",
        "first_slot",
        (last + 1).alias("end_slot"),
        F.explode(F.sequence(F.floor(F.col("first_slot") / width), F.floor(last / width))).alias("cell"),
    )
    reverse = F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10).cast("long")
    points = (
        spark.range(1 << bits)
        .withColumnRenamed("id", "point")
        .withColumn("slot", reverse)
        .withColumn("cell", F.floor(F.col("point") / width))
    )
    rank = _points_below(F.col("slot"), F.col("point"), F.col("end_slot"), bits) - _points_below(
        F.col("slot"), F.col("point"), F.col("first_slot"), bits
    )
    return (
        points.join(cells, "cell")
        .where((F.col("point") >= F.col("first_slot")) & (F.col("point") < F.col("end_slot")))
        .select("slot", "turn", rank.alias("block"))
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    share: float = MIX_SHARE,
    repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    least_slots: int = LEAST_SLOTS,
) -> Mix:
    """Schedule words of all ``docs`` so that each source meets its target.

    ``documents`` has one row per document: ``doc_id``, its ``key`` (a hash
    of doc_id and text), ``size`` in words and ``start``, its place in the
    stream of its source (numbered ``turn``).  ``pieces`` has one row for each
    stretch of a document in a scheduled block: ``slot`` (its place in the
    mix), ``turn`` and ``start`` of the document, ``repeat`` (0 for the first
    time round the source), ``first_word`` and ``words``.

    The order within a source depends only on doc_id and text, so reruns
    agree.  Null texts have no words and are never scheduled; documents
    without a source form a source of their own; rows repeated in full are
    scheduled one after the other.
    """
    sized = freeze(
        docs.select(
            "doc_id",
            "source",
            F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size"),
            F.xxhash64("doc_id", "text").alias("key"),
        ),
        "mix-sizes",
    )
    sources, block, bits = _slots(source_targets(sized, weights, share, repeats), block_words, least_slots)
    # One row per source, so the sources always fit a broadcast.
    own = F.broadcast(
        sources.select(F.col("source").alias("own_source"), "turn", "source_size", "source_docs", "target")
    )
    dealt = sized.join(own, F.col("source").eqNullSafe(F.col("own_source"))).withColumn(
        "bucket", F.pmod(F.col("key"), F.ceil(F.col("source_docs") / BUCKET_DOCUMENTS))
    )
    bucket_start = F.coalesce(
        F.sum("words").over(
            Window.partitionBy("turn").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    buckets = (
        dealt.groupBy("turn", "bucket").agg(F.sum("size").alias("words")).withColumn("bucket_start", bucket_start)
    )
    inside = Window.partitionBy("turn", "bucket").orderBy("key", "doc_id", "size")
    earlier = F.coalesce(F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    documents = freeze(
        dealt.withColumn("earlier", earlier)
        .join(buckets.drop("words"), ["turn", "bucket"])
        .select(
            "key", "doc_id", "source", "turn", "size", "source_size", "target",
            (F.col("bucket_start") + F.col("earlier")).alias("start"),
        ),
        "mix-documents",
    )
    wanted = F.round("target").cast("long")
    begin = F.col("start") + F.col("repeat") * F.col("source_size")
    end = F.least(begin + F.col("size"), wanted)
    stretches = (
        documents.where("size > 0")
        .withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
        .withColumn("begin", begin)
        .where(F.col("begin") < wanted)
        .withColumn("end", end)
        .withColumn(
            "block", F.explode(F.sequence(F.floor(F.col("begin") / block), F.floor((F.col("end") - 1) / block)))
        )
        .withColumn("from", F.greatest("begin", F.col("block") * block))
        .select(
            "turn",
            "block",
            "start",
            "repeat",
            (F.col("from") - F.col("begin")).alias("first_word"),
            (F.least(F.col("end"), (F.col("block") + 1) * block) - F.col("from")).alias("words"),
        )
    )
    pieces = stretches.join(schedule(sources, bits), ["turn", "block"]).select(
        "slot", "turn", "start", "repeat", "first_word", "words"
    )
    return Mix(sources, documents, pieces)


def words_taken(mix: Mix) -> DataFrame:
    """Per document: ``doc_id, key, size, source_size, target`` (its source's) and ``taken``, repeats counted."""
    taken = mix.pieces.groupBy("turn", "start").agg(F.sum("words").alias("taken"))
    # Documents without words share their place with the next one.
    return mix.documents.join(taken, ["turn", "start"], "left").select(
        "doc_id",
        "key",
        "size",
        "source_size",
        "target",
        F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("taken"),
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as its words are taken, rounded to whole documents.

    Columns are those of ``docs``.  Rows that the mix leaves out go; rows it
    takes twice appear twice.  Options are those of ``mix_sources``.
    """
    copies = (
        words_taken(mix_sources(docs, **options))
        .where("size > 0")
        .groupBy("key")
        .agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("copies"))
        .where("copies > 0")
        .select(F.col("key").alias("_mix_key"), "copies")
    )
    taken = docs.join(copies, F.xxhash64(docs["doc_id"], docs["text"]) == F.col("_mix_key"))
    nth = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return taken.select(*[docs[c] for c in docs.columns], nth.alias("_mix_nth")).drop("_mix_nth")
