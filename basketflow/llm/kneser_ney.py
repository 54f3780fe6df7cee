"""Judge text quality by its perplexity under an n-gram model of trusted text.

The model is interpolated modified Kneser-Ney (Chen and Goodman, 1999) over
bytes: discounts for n-grams seen once, twice and more often, and lower orders
that count in how many different contexts an n-gram occurs.

Counts, contexts and lower orders are tables, joined by context over as many
tasks as the session asks for.  The joins end in one log-probability for every
n-gram that any document has, so scoring a document is a sum of lookups.

Languages differ in how well they can be predicted, and short texts vary more
than long ones.  So a document's excess over its language's median is scaled
by the square root of its length, and the language's quartiles set how far
above it may lie.  Median and quartiles come from different texts labelled good
that the model has not counted: neither poor texts nor copies move them,
however many there are.  A language without such texts is judged by all its
different texts, where only a minority can stand out.  Toxic texts teach the
model nothing, but good ones help to set what is normal, as only quality is
judged here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.llm.grams import TABLE_GRAMS, GramCounts, gram_lists, gram_table, most_frequent
from basketflow.llm.text import batches, texts
from basketflow.operators.ranking import freeze, sized_join

ORDER = 5
# One in so many good texts is not counted but sets what is normal for its
# language.  Where that leaves fewer texts than the second number, half are held
# out, and how far texts may lie from their median comes from all languages.
HELD_OUT = 4
LEAST_HELD = 8
# Accepted distance above the third quartile, in interquartile ranges, and the
# excess over the median, in bits per byte, that is always accepted.
FENCE = 2.25
TOLERANCE = 0.15
# This share of the good texts held out is accepted in any case.
ACCEPTED = 0.99


def good_ids(labels: DataFrame) -> DataFrame:
    """``doc_id, trusted`` of all documents labelled good; toxic ones are not trusted."""
    good = labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull())
    trusted = F.min(F.coalesce("toxic", F.lit(0))) == 0
    return good.groupBy("doc_id").agg(trusted.alias("trusted"))


def _count(docs: DataFrame, order: int) -> DataFrame:
    """``gram, n``: how often the ``trusted`` rows of ``docs`` have it; 0 for grams of other rows only."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = GramCounts(order)

        def flush(end: bool = False) -> Iterator[pa.RecordBatch]:
            for grams, n in counts.hand_over(end):
                yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], ["gram", "n"])

        for batch in batches(rows):
            trusted = batch["trusted"].to_pylist()
            for flag in (True, False):
                counts.add([t for t, own in zip(texts(batch["text"]), trusted) if own == flag], counted=flag)
            yield from flush()
        yield from flush(end=True)

    return docs.select("text", "trusted").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> list[float]:
    """Modified Kneser-Ney discounts for n-grams counted once, twice, and three times or more."""
    found = counts.where("n between 1 and 4").groupBy("n").count().collect()
    seen = {r["n"]: r["count"] for r in found}
    n1, n2, n3, n4 = (seen.get(i, 0) for i in (1, 2, 3, 4))
    if not n1 * n2 * n3:
        return [0.5, 0.5, 0.5]  # too few counts to estimate from
    share = n1 / (n1 + 2 * n2)
    raw = (1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3)
    return [min(max(value, 0.1), top - 0.1) for value, top in zip(raw, (1, 2, 3))]


def _by_count(values: list[float]) -> Column:
    return F.when(F.col("n") == 1, values[0]).when(F.col("n") == 2, values[1]).otherwise(values[2])


def gram_probabilities(grams: DataFrame, order: int = ORDER) -> DataFrame:
    """``gram, n, log2`` of the last byte's probability, for every row of ``grams`` (``gram, n``).

    An order's grams keep their lowest bytes; a gram's context is the gram
    without its last byte.
    """
    levels = {order: grams}
    for level in range(order - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 8 * level) - 1))
        # A lower order counts in how many contexts a gram occurs, not how often.
        seen = F.sum((F.col("n") > 0).cast("long"))
        levels[level] = freeze(levels[level + 1].groupBy(shorter.alias("gram")).agg(seen.alias("n")), "gram-contexts")
    lower = None
    for level in range(1, order + 1):
        counts = levels[level]
        off = _discounts(counts)
        context = F.expr("shiftrightunsigned(gram, 8)")
        contexts = (
            counts.where("n > 0")
            .groupBy(context.alias("context"))
            .agg(F.sum("n").alias("total"), F.sum(_by_count(off)).alias("spared"))
        )
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 8 * (level - 1)) - 1))
        rows = counts.withColumn("context", context).join(contexts, "context", "left")
        if lower is None:
            rows = rows.withColumn("below", F.lit(1 / 256))
        else:
            below = lower.select(F.col("gram").alias("shorter"), F.col("chance").alias("below"))
            rows = rows.withColumn("shorter", shorter).join(below, "shorter")
        own = F.when(F.col("n") > 0, F.col("n") - _by_count(off)).otherwise(0.0)
        chance = F.when(F.col("total").isNull(), F.col("below")).otherwise(
            (own + F.col("spared") * F.col("below")) / F.col("total")
        )
        lower = freeze(rows.select("gram", "n", chance.alias("chance")), "gram-chances")
    return lower.select("gram", "n", F.log2("chance").alias("log2"))


def score_quality(docs: DataFrame, labels: DataFrame, order: int = ORDER, fence: float = FENCE) -> DataFrame:
    """``doc_id, lang, n_bytes, perplexity`` (per byte), ``highest, kept`` for every row of ``docs``.

    ``labels`` (``doc_id, quality, toxic``) names the trusted documents.
    ``highest`` is the perplexity accepted for the document's language and
    length.  Null texts count as empty.  Texts without bytes, and corpora
    without good texts to learn from, give no grounds to reject anything.
    Documents without a language form a language of their own.  Other columns
    are ignored; repeated rows score alike.
    """
    good = freeze(good_ids(labels), "good-texts")
    n_good = good.count()
    per_language = sized_join(docs.select("doc_id", "lang"), good, "doc_id", rows=n_good).groupBy("lang")
    small = per_language.agg(F.count_distinct("doc_id").alias("good")).where(F.col("good") < HELD_OUT * LEAST_HELD)
    small = F.broadcast(small.select(F.col("lang").alias("small_lang"), F.lit(2).alias("one_in")))
    # Copies share a key, so a text is held out with all its copies.
    keyed = docs.select("doc_id", "text", "lang", F.xxhash64("text").alias("key"))
    marked = (
        sized_join(keyed, good, "doc_id", "left", n_good)
        .join(small, F.col("lang").eqNullSafe(F.col("small_lang")), "left")
        .withColumn(
            "held", F.col("trusted").isNotNull() & (F.pmod("key", F.coalesce("one_in", F.lit(HELD_OUT))) == 0)
        )
        .withColumn("trusted", F.coalesce("trusted", F.lit(False)) & ~F.col("held"))
    )
    grams = freeze(_count(marked, order), "quality-grams")
    chances = gram_probabilities(grams, order)
    table = docs.sparkSession.sparkContext.broadcast(gram_table(most_frequent(chances, "n", TABLE_GRAMS), "log2"))

    kept = ["doc_id", "lang", "key", "held"]

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows):
            held = texts(batch["text"])
            sums, missing = table.value.sums(held, order)
            size = np.array([len(t) for t in held], np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(size), pa.array(-sums), gram_lists(missing)],
                [*kept, "n_bytes", "bits", "missing"],
            )

    kinds = {c: docs.schema[c].dataType.simpleString() for c in ("doc_id", "lang")}
    scored = freeze(
        marked.select(*kept, "text")
        .mapInArrow(
            run,
            f"doc_id {kinds['doc_id']}, lang {kinds['lang']}, key long, held boolean, n_bytes long, bits double, "
            "missing array<struct<gram: long, n: long>>",
        )
        .withColumn("row", F.monotonically_increasing_id()),
        "quality-scores",
    )
    if chances.count() > TABLE_GRAMS:
        rest = (
            scored.select("row", F.explode("missing").alias("item"))
            .select("row", "item.gram", F.col("item.n").alias("times"))
            .join(chances, "gram")
            .groupBy("row")
            .agg(F.sum(-F.col("times") * F.col("log2")).alias("more"))
        )
        scored = scored.join(rest, "row", "left").withColumn("bits", F.col("bits") + F.coalesce("more", F.lit(0.0)))
    rated = scored.select(*kept, "n_bytes", (F.col("bits") / (F.col("n_bytes") + 1)).alias("rate"))
    different = freeze(
        rated.where("n_bytes > 0")
        .groupBy("lang", "key")
        .agg(F.max("held").alias("held"), F.min("n_bytes").alias("n_bytes"), F.min("rate").alias("rate")),
        "quality-texts",
    )
    known = different.groupBy(F.col("lang").alias("known_lang")).agg(F.max("held").alias("known"))
    normal = different.join(F.broadcast(known), F.col("lang").eqNullSafe(F.col("known_lang"))).where("held or not known")
    median = normal.groupBy("lang").agg(F.percentile_approx("rate", 0.5, 10_000).alias("median"))
    scale = F.sqrt(F.greatest("n_bytes", F.lit(1)).cast("double"))
    off = (F.col("rate") - F.col("median")) * scale

    def with_median(rows: DataFrame) -> DataFrame:
        # One row per language.
        own = F.broadcast(median.withColumnRenamed("lang", "own_lang"))
        return rows.join(own, rows["lang"].eqNullSafe(own["own_lang"]), "left").drop("own_lang")

    offs = with_median(normal.select("lang", "held", "n_bytes", "rate")).select("lang", "held", off.alias("off"))
    offs = freeze(offs, "normal-texts")
    quartiles = F.percentile_approx("off", [0.25, 0.75, ACCEPTED], 10_000)
    everywhere = offs.where("held").agg(quartiles.alias("all_q"))
    own = offs.groupBy("lang").agg(
        quartiles.alias("own_q"), F.count(F.lit(1)).alias("texts"), F.max("held").alias("known")
    )
    q = F.when(~F.col("known") | (F.col("texts") >= LEAST_HELD), F.col("own_q")).otherwise(F.col("all_q"))
    quartiles = own.crossJoin(F.broadcast(everywhere)).select(
        F.col("lang").alias("q_lang"), q[0].alias("q1"), q[1].alias("q3"), F.when(F.col("known"), q[2]).alias("top")
    )
    spread = F.col("q3") - F.col("q1")
    taught = F.lit(grams.where("n > 0").limit(1).count() > 0)
    judged = with_median(rated).join(F.broadcast(quartiles), F.col("lang").eqNullSafe(F.col("q_lang")), "left")
    high = F.col("median") + F.greatest((F.col("q3") + fence * spread) / scale, F.col("top") / scale, F.lit(TOLERANCE))
    fits = F.coalesce(F.col("rate") <= high, F.lit(True))
    return judged.select(
        "doc_id",
        "lang",
        "n_bytes",
        F.pow(F.lit(2.0), "rate").alias("perplexity"),
        F.pow(F.lit(2.0), high).alias("highest"),
        (~taught | (F.col("n_bytes") == 0) | fits).alias("kept"),
    )
