import math
import re
from collections import defaultdict

from basketflow.llm.mixing import mix_sources, mixed_documents, schedule, words_taken
from tests.llm.rows import ODD_TEXTS, SCHEMA, documents, prose


def targets(sizes, weights=(5.0, 2.0, 1.0), share=1.5, repeats=2):
    """Share out by weight, cap, and share the excess again until nothing is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode("utf-32-be")))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped, budget = {}, share * sum(sizes.values())
    while True:
        free = [s for s in order if s not in capped]
        level = (budget - sum(capped.values())) / max(sum(weight[s] for s in free), 1e-9)
        above = [s for s in free if level * weight[s] > repeats * sizes[s]]
        if not above:
            return capped | {s: level * weight[s] for s in free}
        capped |= {s: float(repeats * sizes[s]) for s in above}


def test_targets_are_met_and_no_document_is_overused(spark):
    texts = ODD_TEXTS + [prose(i, 5 + 7 * (i % 50)) for i in range(300)]
    docs = documents(spark, texts, sources=("a", "a", "a", "b", "￿", "\U0001f600", None, ""))
    source = {r.doc_id: r.source for r in docs.collect()}
    taken = words_taken(mix_sources(docs)).collect()
    assert sorted(r.doc_id for r in taken) == list(range(1, len(texts) + 1))
    sizes, words = defaultdict(int), defaultdict(int)
    for r in taken:
        assert r.size == len(re.findall("[^\x20\x09-\x0d]+", texts[r.doc_id - 1] or ""))
        assert 0 <= r.taken <= 2 * r.size
        sizes[source[r.doc_id]] += r.size
        words[source[r.doc_id]] += r.taken
    want = targets(sizes)
    for r in taken:
        own = source[r.doc_id]
        assert r.source_size == sizes[own] and math.isclose(r.target, want[own], rel_tol=1e-9)
        assert abs(words[own] - r.target) <= 1
    again = words_taken(mix_sources(docs.repartition(5))).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in taken}


def test_schedule_deals_every_slot_once_and_evenly(spark):
    sources = spark.createDataFrame([(0, 0, 600), (1, 600, 300), (2, 900, 1)], "turn int, first_slot long, slots long")
    rows = sorted(schedule(sources, 10).collect())
    assert len({r.slot for r in rows}) == 901
    for turn, slots in ((0, 600), (1, 300), (2, 1)):
        assert [r.block for r in rows if r.turn == turn] == list(range(slots))
    for end in range(50, 1024, 50):
        share = sum(r.turn == 0 for r in rows if r.slot < end)
        assert abs(share - end * 600 / 1024) < 6


def test_mixed_documents_repeat_and_drop_rows(spark):
    docs = documents(spark, [prose(i, 40) for i in range(90)])
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    counts = [r["count"] for r in mixed.groupBy("doc_id").count().collect()]
    assert max(counts) <= 2 and abs(sum(counts) - 135) <= 3
    repeated = docs.unionAll(docs.limit(5))
    assert words_taken(mix_sources(repeated)).count() == 95


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert words_taken(mix_sources(empty)).count() == 0 and mixed_documents(empty).count() == 0
    assert [r.taken for r in words_taken(mix_sources(documents(spark, [None, "", " "]))).collect()] == [0, 0, 0]
