import math
import random

import pytest
from pyspark.sql import functions as F

from basketflow.llm import kneser_ney
from tests.llm.rows import ODD_TEXTS, SCHEMA, documents, prose


def noise(seed):
    """Made-up junk: symbols and letters without any pattern."""
    rng = random.Random(seed)
    return "".join(rng.choice("abcdefghijklmnopqrstuvwxyz#$%&*@0123456789 ") for _ in range(600))


@pytest.fixture(scope="module")
def corpus(spark):
    texts = ODD_TEXTS + [noise(i) if i % 8 == 0 else prose(i, 60 + i) for i in range(400)]
    docs = documents(spark, texts)
    labels = [(i, int(i % 8 != len(ODD_TEXTS) % 8 + 1), 0) for i in range(len(ODD_TEXTS) + 1, len(texts), 3)]
    return docs, spark.createDataFrame([*labels, (None, 1, 0), (3, None, None)], "doc_id long, quality int, toxic int")


def test_junk_goes_and_good_texts_stay(corpus):
    docs, labels = corpus
    judged = {r.doc_id: r.kept for r in kneser_ney.score_quality(docs, labels).collect()}
    first = len(ODD_TEXTS) + 1
    junk = [judged[i] for i in judged if i >= first and (i - first) % 8 == 0]
    good = [judged[i] for i in judged if i >= first and (i - first) % 8]
    assert len(judged) == docs.count()
    assert sum(junk) == 0 and sum(good) >= 0.99 * len(good)
    assert judged[1] and judged[2]  # null and empty texts


def test_copies_do_not_move_the_limit(spark):
    clean = [prose(i, 60 + i, 100 + 40 * (i % 5)) for i in range(300)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(1, 301, 2)], "doc_id long, quality int, toxic int")
    for copied, good in ((noise(1), False), (clean[0], True)):
        docs = documents(spark, clean + [copied] * 900, langs=("en",))
        judged = {r.doc_id: r.kept for r in kneser_ney.score_quality(docs, labels).collect()}
        assert {judged[i] for i in range(301, 1201)} == {good}
        assert sum(judged[i] for i in range(1, 301)) >= 0.98 * 300


def test_junk_of_a_small_language_goes(spark):
    """Seven good texts and sixty times junk in a language, beside a large one."""
    large = [prose(i, 60 + i % 90) for i in range(300)]
    small = [prose(1000 + i, 80 + i) for i in range(12)]
    docs = documents(spark, large, langs=("en",)).unionByName(
        documents(spark, small + [noise(i) for i in range(60)], langs=("fy",)).withColumn("doc_id", F.col("doc_id") + 1000)
    )
    good = [*range(1, 301, 2), *range(1001, 1008)]
    labels = spark.createDataFrame([(i, 1, 0) for i in good], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in kneser_ney.score_quality(docs, labels).collect() if r.kept}
    assert kept.issuperset(range(1001, 1013)) and not kept & set(range(1013, 1073))


def test_junk_of_a_language_without_good_texts_goes(spark):
    texts = [prose(i, 60 + i % 90) for i in range(200)] + [noise(i) for i in range(20)]
    docs = documents(spark, texts, langs=("en", "fy"))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(2, 201, 2)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in kneser_ney.score_quality(docs, labels).collect() if r.kept}
    assert not kept & set(range(201, 221)) and len(kept) >= 0.98 * 200


def test_rare_grams_score_alike_by_join(corpus, monkeypatch):
    docs, labels = corpus
    want = {r.doc_id: r.perplexity for r in kneser_ney.score_quality(docs, labels).collect()}
    monkeypatch.setattr(kneser_ney, "TABLE_GRAMS", 200)
    for r in kneser_ney.score_quality(docs, labels).collect():
        assert math.isclose(r.perplexity, want[r.doc_id], rel_tol=1e-4)


def test_probabilities_of_a_context_add_up_to_one(spark):
    text = prose(3, 400).encode()
    counts = {}
    for i in range(2, len(text)):
        counts[int.from_bytes(text[i - 2 : i + 1])] = counts.get(int.from_bytes(text[i - 2 : i + 1]), 0) + 1
    context = int.from_bytes(b"ka") << 8
    rows = [(g, n) for g, n in counts.items()] + [(context | b, 0) for b in range(256) if context | b not in counts]
    chances = kneser_ney.gram_probabilities(spark.createDataFrame(rows, "gram long, n long"), 3)
    total = chances.where(f"shiftright(gram, 8) = {context >> 8}").selectExpr("sum(pow(2, log2)) as s").first().s
    assert math.isclose(total, 1, rel_tol=1e-6)


def test_without_labels_or_rows_nothing_is_rejected(spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = documents(spark, [prose(1, 50), noise(1), None])
    assert [r.kept for r in kneser_ney.score_quality(docs, none).collect()] == [True] * 3
    assert kneser_ney.score_quality(spark.createDataFrame([], SCHEMA), none).count() == 0


def test_every_good_document_counts(spark):
    labels = spark.range(60_000).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic")
    assert kneser_ney.good_ids(labels).count() == 60_000
