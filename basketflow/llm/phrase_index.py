"""Finds phrases of test items in training texts through a positional inverted index.

The index lists, for every word that some item uses, where it stands in which
document; each document also has an entry for its end, which gives its length.
It is built in one pass over the texts and stored, and the texts are not read
again.

A phrase stands at an alignment: the place in the document where the item's
first word would be.  The place of each word less its offset in the item is an
alignment that the word speaks for.  For every window of an item, the lists of
its two rarest words are intersected by alignment, so the lists of frequent
words are never expanded.  The few alignments left are then tested against the
lists of all words.  With ``slack``, a word speaks for all alignments within
that many words, which finds phrases with words added, lost or swapped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.text import lower_ascii, text_or_empty
from basketflow.operators.ranking import freeze, sized_join

WIDTH = 10
# ASCII letters and digits and everything beyond ASCII; A-Z is lowered word by word.
INDEXED_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# No word is empty, so the empty word can stand for the end of a text.
END = ""


def _placed_words(table: DataFrame, *carried: str) -> DataFrame:
    """``place`` (from 0) and ``word`` of every word of ``text``, and of the end after the last."""
    found = F.array_append(F.regexp_extract_all(text_or_empty(), F.lit(INDEXED_WORD), F.lit(0)), F.lit(END))
    return table.select(*carried, F.posexplode(found).alias("place", "word")).withColumn("word", lower_ascii(F.col("word")))


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Stored postings ``row, doc_id, term, place`` of the words in ``terms`` (``word, term``).

    Rows are numbered, so that repeated rows stay apart; doc_id stands only
    with the end of a text, whose term is 0.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    postings = sized_join(_placed_words(rows, "row", "doc_id"), terms, "word")
    return freeze(
        postings.select("row", F.when(F.col("term") == 0, F.col("doc_id")).alias("doc_id"), "term", "place"), "postings"
    )


def _item_words(items: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """All words of all items as ``item, item_id, offset, term, need, start``, and the ``terms`` they use.

    ``need`` is the length of the item's windows and ``start`` tells whether one begins at the word.
    """
    numbered = items.select(F.monotonically_increasing_id().alias("item"), F.col("item_id").cast("string"), "text")
    words = freeze(_placed_words(numbered, "item", "item_id"), "item-words")
    terms = words.where(F.col("word") != END).select("word").distinct()
    terms = terms.select("word", (F.monotonically_increasing_id() + 1).alias("term"))
    end = items.sparkSession.createDataFrame([(END, 0)], "word string, term long")
    terms = freeze(terms.unionByName(end), "terms")
    size = F.max("place").over(Window.partitionBy("item"))
    placed = words.withColumn("size", size).where(F.col("word") != END)
    return sized_join(placed, terms, "word").select(
        "item",
        "item_id",
        F.col("place").alias("offset"),
        "term",
        F.least("size", F.lit(width)).alias("need"),
        (F.col("place") <= F.greatest(F.col("size") - width, F.lit(0))).alias("start"),
    ), terms


def _rarest_pairs(words: DataFrame, postings: DataFrame, width: int) -> DataFrame:
    """The two rarest words of each window: ``item, pair`` and, by ``second``, each one's ``offset`` and ``term``.

    Windows with a word that no document has are left out; a window of one word pairs it with itself.
    """
    counts = postings.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    window = Window.partitionBy("item").orderBy("offset").rowsBetween(0, width - 1)
    ranked = F.array_sort(F.collect_list(F.struct("n", "offset", "term")).over(window))
    found = (
        words.join(counts, "term", "left")
        .na.fill(0, ["n"])
        .select("item", "start", ranked.alias("ranked"))
        .where(F.col("start") & (F.col("ranked")[0]["n"] > 0))
        .select("item", F.col("ranked")[0].alias("a"), F.coalesce(F.get("ranked", F.lit(1)), F.col("ranked")[0]).alias("b"))
        .distinct()
    )
    sides = F.array(F.struct(F.lit(False).alias("second"), "a.*"), F.struct(F.lit(True).alias("second"), "b.*"))
    return found.withColumn("pair", F.monotonically_increasing_id()).select("item", "pair", F.inline(sides))


def _around(place: str, slack: int) -> F.Column:
    return F.explode(F.sequence(F.expr(f"{place} - {slack}"), F.expr(f"{place} + {slack}")))


def find_phrases(postings: DataFrame, words: DataFrame, width: int = WIDTH, slack: int = 0) -> DataFrame:
    """Where ``width`` or more consecutive words of an item stand in a document.

    Takes the tables of ``build_index`` and ``_item_words``.  An item of fewer
    words must stand there as a whole.  Returns ``row, item_id, first_word,
    last_word``, one row for each longest stretch at one alignment.  With
    ``slack`` above 0, each word may stand that many words before or after
    its place at the alignment, and neighbouring alignments are rows of their
    own.
    """
    pairs = freeze(_rarest_pairs(words, postings, width), "rarest-words")

    def alignments(second: bool) -> DataFrame:
        side = pairs.where(F.col("second") == second).drop("second", "n")
        return sized_join(postings.drop("doc_id"), side, "term").select(
            "row", "item", "pair", _around("place - offset", slack).alias("alignment")
        )

    both = alignments(False).join(alignments(True), ["row", "item", "pair", "alignment"])
    candidates = freeze(both.select("row", "item", "alignment").distinct(), "alignments")
    near = sized_join(postings.where("term > 0").drop("doc_id"), candidates, "row").select(
        "row", "item", "alignment", "term", _around("place - alignment", slack).alias("offset")
    )
    present = sized_join(near, words.drop("start"), ["item", "offset", "term"])
    present = present.select("row", "item", "item_id", "alignment", "need", "offset")
    if slack:
        present = present.distinct()
    # Consecutive offsets keep the same distance from their rank.
    rank = F.row_number().over(Window.partitionBy("row", "item", "alignment").orderBy("offset"))
    return (
        present.withColumn("stretch", F.col("offset") - rank)
        .groupBy("row", "item", "item_id", "alignment", "need", "stretch")
        .agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
        .where("last - first + 1 >= need")
        .select(
            "row", "item_id", F.expr("alignment + first").alias("first_word"), F.expr("alignment + last").alias("last_word")
        )
    )


def index_documents(docs: DataFrame, items: DataFrame, width: int = WIDTH) -> tuple[DataFrame, DataFrame]:
    """The stored postings of ``docs`` for the words of ``items``, and those words."""
    words, terms = _item_words(items, width)
    words = freeze(words, "item-places")
    return build_index(docs, terms), words


def contamination(docs: DataFrame, items: DataFrame, width: int = WIDTH) -> DataFrame:
    """How much of each document (``doc_id, text``) repeats test items (``item_id, text``).

    Words are runs of ASCII letters and digits and of anything beyond ASCII,
    compared without regard to the case of A-Z.  Returns one row per row of
    ``docs``: ``doc_id, n_words, n_hit`` (words within ``width`` or more
    consecutive words of an item, or within all words of a shorter one) and
    ``items`` (ids of those items as sorted strings).  Null texts have no
    words, and items without words stand nowhere.  Items that share an id
    count as one; items without an id hit words but are not listed.
    """
    postings, words = index_documents(docs, items, width)
    found = freeze(find_phrases(postings, words, width), "phrases")
    hits = (
        found.select("row", F.explode(F.sequence("first_word", "last_word")).alias("word"))
        .groupBy("row")
        .agg(F.count_distinct("word").alias("n_hit"))
    )
    named = found.groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    return (
        postings.where("term = 0")
        .join(hits.join(named, "row"), "row", "left")
        .select(
            "doc_id",
            F.col("place").cast("long").alias("n_words"),
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )
