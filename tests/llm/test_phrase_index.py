import random
import re

import pytest

from basketflow.llm import phrase_index
from tests.llm.rows import ODD_TEXTS, SCHEMA, documents, prose


def split(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def windows(words, width):
    return [words[i : i + width] for i in range(max(len(words) - width, 0) + 1)] if words else []


def slow(text, items, width):
    words, hit, found = split(text), set(), set()
    for item_id, item in items:
        for window in windows(split(item), width):
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(item_id)
    return len(words), len(hit), sorted(str(i) for i in found if i is not None)


@pytest.fixture
def items(spark):
    rows = [(i, prose(100 + i, 25, 40)) for i in range(12)]
    rows += [(20, "one"), (21, None), (22, " ,"), (23, "Two words"), (3, prose(103, 25, 40)), (None, prose(1, 14, 40)), (24, "the the the")]
    return spark.createDataFrame(rows, "item_id long, text string")


@pytest.mark.parametrize("width", [4, 10])
def test_matches_a_search_of_every_place(spark, items, width):
    rng = random.Random(5)
    wanted = [tuple(r) for r in items.collect()]
    texts = [*ODD_TEXTS, "the " * 7, "x two WORDS one"]
    for i in range(60):
        own, other = prose(i, 40, 40).split(), split(wanted[i % 12][1])
        start = rng.randrange(20)
        own[15:15] = [w.upper() + "!" for w in other[start : start + rng.randrange(3, 16)]]
        texts.append(" ".join(own))
    docs = documents(spark, texts)
    docs = docs.unionByName(docs.where("doc_id = 20"))
    got = sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in phrase_index.contamination(docs, items, width).collect())
    assert got == sorted((r.doc_id, *slow(r.text, wanted, width)) for r in docs.collect())
    assert sum(n_hit > 0 for _, _, n_hit, _ in got) > 10


def test_near_phrases(spark):
    """A phrase with a word added or two swapped is found within one word's slack, and only then."""
    item = "alpha beta gamma delta epsilon zeta"
    texts = [item, "so alpha beta gamma well delta epsilon zeta", "alpha gamma beta delta epsilon zeta", "alpha beta gamma delta", "zeta alpha"]
    docs = documents(spark, texts)
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    postings, words = phrase_index.index_documents(docs, items)
    ids = {r.row: r.doc_id for r in postings.where("term = 0").collect()}

    def found(slack):
        return {ids[r.row] for r in phrase_index.find_phrases(postings, words, slack=slack).collect()}

    def near(text, slack):
        places, own = split(text), split(item)
        return any(
            all(w in places[max(a + i - slack, 0) : max(a + i + slack + 1, 0)] for i, w in enumerate(own))
            for a in range(-slack, len(places) + slack)
        )

    for slack in (0, 1, 2):
        assert found(slack) == {i for i, t in enumerate(texts, 1) if near(t, slack)}
    assert found(0) == {1} and found(1) == {1, 2, 3}


def test_empty_tables(spark, items):
    docs = documents(spark, ["one", None])
    assert phrase_index.contamination(spark.createDataFrame([], SCHEMA), items).count() == 0
    assert {(r.n_words, r.n_hit) for r in phrase_index.contamination(docs, items.limit(0)).collect()} == {(1, 0), (0, 0)}
