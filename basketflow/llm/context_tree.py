"""Score texts by context-tree weighting, beside a smoothed word-frequency model.

Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) predicts each
bit of a byte from the bytes before it.  Every context of every length up to
``depth`` has a Krichevsky-Trofimov estimate for each of the byte's bits; the
weighting mixes the estimates along the path from the empty context to the
longest one by how well each has coded the training texts.

The tree is built as tables.  One pass over the texts counts byte n-grams;
contexts are then shortened by one byte at a time, which is a sum over a few
million rows at most, and weights flow back down through joins.  The result is
one log-probability per n-gram, covering all n-grams of all texts, so scoring a
text is a sum of lookups.  The counts come from all training texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.llm.grams import TABLE_GRAMS, GramCounts, gram_lists, gram_table, most_frequent
from basketflow.llm.text import batches, texts, words
from basketflow.operators.ranking import freeze

DEPTH = 5
SMOOTHING = 0.1
# Words sent to every task; the others meet their counts in a join.
TABLE_WORDS = 200_000
HELD_WORDS = 300_000


def held_out(doc_id: str = "doc_id") -> Column:
    """True for about a tenth of the documents, by their id; documents without an id train."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 10 == 0, F.lit(False))


def _count(docs: DataFrame, depth: int) -> DataFrame:
    """Counts ``n`` of each ``word`` and, in other rows, of each ``gram``; those of held-out texts enter with 0."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, found = GramCounts(depth + 1), Counter()

        def flush_words() -> pa.RecordBatch:
            n = len(found)
            batch = pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.binary()), pa.nulls(n, pa.int64()), pa.array(found.values(), pa.int64())],
                ["word", "gram", "n"],
            )
            found.clear()
            return batch

        def flush_grams(end: bool = False) -> Iterator[pa.RecordBatch]:
            for grams, n in counts.hand_over(end):
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(len(grams), pa.binary()), pa.array(grams), pa.array(n)], ["word", "gram", "n"]
                )

        for batch in batches(rows):
            split = [words(t) for t in texts(batch["text"])]
            held = batch["held_out"].to_pylist()
            for own, out in zip(split, held):
                if not out:
                    found.update(own)
            for out in (False, True):
                counts.add([b" ".join(own) for own, h in zip(split, held) if h == out], counted=not out)
            yield from flush_grams()
            if len(found) > HELD_WORDS:
                yield flush_words()
        yield flush_words()
        yield from flush_grams(end=True)

    partial = docs.select("text", held_out().alias("held_out")).mapInArrow(run, "word binary, gram long, n long")
    return partial.groupBy("word", "gram").agg(F.sum("n").alias("n"))


def _log_gamma(x: Column) -> Column:
    """Natural logarithm of the gamma function for x >= 1/2, by Stirling's series at x + 7."""
    y = x + 7
    series = (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y)
    return series - F.log(x * (x + 1) * (x + 2) * (x + 3)) - F.log((x + 4) * (x + 5) * (x + 6))


def _estimate(zeros: Column, ones: Column) -> Column:
    """Logarithm of the Krichevsky-Trofimov probability of a bit sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def tree_scores(grams: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``gram, n, log10`` (of the last byte's probability) for every row of ``grams`` (``gram, n``).

    A node of the tree is a context and the bits of the next byte seen so far
    (after a leading 1), packed as ``context * 256 + bits``.
    """
    steps = [
        F.struct(
            F.expr(f"shiftrightunsigned(gram, 8) * 256 + {1 << bit} + shiftright(gram & 255, {8 - bit})").alias("node"),
            F.expr(f"shiftright(gram & 255, {7 - bit}) & 1").alias("bit"),
        )
        for bit in range(8)
    ]
    bits = grams.select("n", F.explode(F.array(*steps)).alias("step")).select("n", "step.*")
    # What lies below a node has coded its bits with this (log) probability.
    levels = {}
    below = bits.groupBy("node").agg(
        F.sum(F.when(F.col("bit") == 0, F.col("n")).otherwise(0)).alias("zeros"),
        F.sum(F.when(F.col("bit") == 1, F.col("n")).otherwise(0)).alias("ones"),
    )
    own = _estimate(F.col("zeros"), F.col("ones"))
    levels[depth] = freeze(below.select("node", "zeros", "ones", F.lit(1.0).alias("share"), own.alias("coded")), "tree")
    for level in range(depth - 1, -1, -1):
        shorter = F.expr(f"(shiftright(node, 8) & {(1 << (8 * level)) - 1}L) * 256 + (node & 255)")
        below = (
            levels[level + 1]
            .groupBy(shorter.alias("node"))
            .agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("coded").alias("deeper"))
            .withColumn("own", own)
        )
        gap = F.col("deeper") - F.col("own")
        mixed = F.greatest("deeper", "own") + F.log1p(F.exp(-F.abs(gap))) - math.log(2)
        levels[level] = freeze(
            below.select("node", "zeros", "ones", (1 / (1 + F.exp(F.least(gap, F.lit(700.0))))).alias("share"), mixed.alias("coded")),
            "tree",
        )
    one = (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1.0)
    path = levels[0].select("node", (F.col("share") * one).alias("one"), (1 - F.col("share")).alias("rest"))
    for level in range(1, depth + 1):
        shorter = F.expr(f"(shiftright(node, 8) & {(1 << (8 * (level - 1))) - 1}L) * 256 + (node & 255)")
        above = path.select(F.col("node").alias("above"), F.col("one").alias("one_above"), "rest")
        path = (
            levels[level]
            .withColumn("above", shorter)
            .join(above, "above")
            .select(
                "node",
                (F.col("one_above") + F.col("rest") * F.col("share") * one).alias("one"),
                (F.col("rest") * (1 - F.col("share"))).alias("rest"),
            )
        )
    # All predictions in one context, at most 255, meet its n-grams in one row.
    contexts = path.groupBy(F.expr("shiftrightunsigned(node, 8)").alias("context")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.expr("int(node & 255)"), "one"))).alias("ones")
    )

    def log_chance(bit: int) -> Column:
        one = F.element_at("ones", F.expr(f"int({1 << bit} + shiftright(gram & 255, {8 - bit}))"))
        return F.log10(F.when(F.expr(f"shiftright(gram & 255, {7 - bit}) & 1") == 1, one).otherwise(1 - one))

    return (
        grams.withColumn("context", F.expr("shiftrightunsigned(gram, 8)"))
        .join(contexts, "context")
        .select("gram", "n", reduce(add, map(log_chance, range(8))).alias("log10"))
    )


def score_documents(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Score every row of ``docs`` by models of the documents that are not ``held_out``.

    A text is its lower-case (A-Z) words, split at white space, and one end;
    null counts as empty.  Returns ``doc_id, held_out, n_tokens, n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10 of the
    smoothed frequencies of the tokens), ``score`` (log10 probability of the
    same words, joined by spaces, under the context tree) and
    ``bits_per_byte``, the tree's code length.  Other columns are ignored and
    repeated rows score alike.
    """
    counted = freeze(_count(docs, depth), "corpus-counts")
    vocabulary = counted.where("word is not null").select("word", "n")
    trained = docs.where(~held_out()).count()
    totals = vocabulary.agg(F.count(F.lit(1)).alias("distinct"), F.sum("n").alias("n")).first()
    train_tokens = (totals["n"] or 0) + trained
    distinct = totals["distinct"] + (trained > 0)
    norm = math.log10(train_tokens + SMOOTHING * (distinct + 1))
    scores = freeze(tree_scores(counted.where("gram is not null").select("gram", "n"), depth), "gram-scores")

    context = docs.sparkSession.sparkContext
    common = most_frequent(vocabulary, "n", TABLE_WORDS).toArrow()
    logs = np.log10(common["n"].to_numpy() + SMOOTHING) - norm
    word_table = context.broadcast(dict(zip(common["word"].to_pylist(), logs.tolist())))
    tree_table = context.broadcast(gram_table(most_frequent(scores, "n", TABLE_GRAMS), "log10"))
    end_score = math.log10(trained + SMOOTHING) - norm

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = word_table.value
        for batch in batches(rows):
            split = [words(t) for t in texts(batch["text"])]
            joined = [b" ".join(own) for own in split]
            tree, missing = tree_table.value.sums(joined, depth + 1)
            known, base, rare = [], [], []
            for own in split:
                values = [logs.get(w) for w in own]
                other = Counter(w for w, v in zip(own, values) if v is None) if None in values else {}
                seen = [v for v in values if v is not None]
                known.append(len(seen) + (trained > 0))
                base.append(math.fsum(seen) + end_score)
                rare.append([{"word": w, "n": n} for w, n in other.items()])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    batch["held_out"],
                    pa.array([len(own) + 1 for own in split], pa.int64()),
                    pa.array([len(j) + 1 for j in joined], pa.int64()),
                    pa.array(known, pa.int64()),
                    pa.array(base, pa.float64()),
                    pa.array(tree, pa.float64()),
                    pa.array(rare, pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())]))),
                    gram_lists(missing),
                ],
                ["doc_id", "held_out", "n_tokens", "n_bytes", "known", "base", "tree", "rare", "missing"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    first = freeze(
        docs.select("doc_id", "text", held_out().alias("held_out"))
        .mapInArrow(
            run,
            f"doc_id {kind}, held_out boolean, n_tokens long, n_bytes long, known long, base double, tree double, "
            "rare array<struct<word: binary, n: long>>, missing array<struct<gram: long, n: long>>",
        )
        .withColumn("row", F.monotonically_increasing_id()),
        "first-scores",
    )
    rare = first.select("row", F.explode("rare").alias("item")).select("row", "item.word", F.col("item.n").alias("times"))
    found = F.coalesce("n", F.lit(0))
    more = (
        rare.join(vocabulary, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more_known"),
            F.sum(F.col("times") * (F.log10(found + SMOOTHING) - norm)).alias("more_base"),
            F.lit(0.0).alias("more_tree"),
        )
    )
    if scores.count() > TABLE_GRAMS:
        lacking = first.select("row", F.explode("missing").alias("item")).select(
            "row", "item.gram", F.col("item.n").alias("times")
        )
        more = more.unionByName(
            lacking.join(scores, "gram")
            .groupBy("row")
            .agg(
                F.lit(0).cast("long").alias("more_known"),
                F.lit(0.0).alias("more_base"),
                F.sum(F.col("times") * F.col("log10")).alias("more_tree"),
            )
        ).groupBy("row").agg(*[F.sum(c).alias(c) for c in ("more_known", "more_base", "more_tree")])
    score = F.col("tree") + F.coalesce("more_tree", F.lit(0.0))
    return first.drop("rare", "missing").join(more, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        score.alias("score"),
        (-score / math.log10(2) / F.col("n_bytes")).alias("bits_per_byte"),
    )
