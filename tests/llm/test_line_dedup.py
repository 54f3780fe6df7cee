from collections import Counter

import numpy as np

from basketflow.llm import line_dedup as ld
from tests.llm.rows import ODD_TEXTS, SCHEMA, documents, prose

SPACE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))


def brute_force(rows, least):
    found = Counter(k for _, t in rows for k in {key(line) for line in (t or "").split("\n")} if k)
    result = set()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if found[key(line)] < least]
        result.add((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return result


def corpus(n=80):
    footer = "  All RIGHTS reserved é\t"
    return ODD_TEXTS + [f"{prose(i, 30)}\n{footer if i % 2 else footer.strip()}\nline {i % 9}\n" for i in range(n)]


def test_matches_brute_force_by_filter_and_by_join(spark):
    docs = documents(spark, corpus())
    want = brute_force([(r.doc_id, r.text) for r in docs.collect()], 9)
    index = ld.update_index(None, docs, least_documents=9)
    for size in (ld.BROADCAST_BYTES, 0):
        got = ld.drop_shared_lines(docs, index, report=True, broadcast_bytes=size)
        assert {tuple(r) for r in got.collect()} == want


def test_removing_documents_undoes_adding_them(spark):
    first, second = documents(spark, corpus(40)), documents(spark, corpus(90))
    alone = ld.update_index(None, first, least_documents=9)
    both = ld.update_index(alone, added=second)
    back = ld.update_index(both, removed=second)
    assert {tuple(r) for r in back.counts.collect()} == {tuple(r) for r in alone.counts.collect()}

    def marks(index):
        return sorted(m for r in index.filters.collect() for m in np.frombuffer(r.cells, np.uint32) if m)

    assert marks(back) == marks(alone) != marks(both)
    cleaned = ld.drop_shared_lines(first, back, report=True)
    assert {tuple(r) for r in cleaned.collect()} == brute_force([(r.doc_id, r.text) for r in first.collect()], 9)


def test_filter_holds_what_is_added_and_forgets_what_is_removed():
    digests = np.random.default_rng(1).integers(0, 2**63, (12_000, 2)).astype(np.uint64)
    held = ld.CuckooFilter(1)
    held.add(digests)
    assert held.contains(digests).all()
    held.remove(digests[:6000])
    assert held.contains(digests[6000:]).all() and held.contains(digests[:6000]).sum() < 3


def test_rows_and_columns_stay(spark):
    docs = documents(spark, corpus(30))
    cleaned = ld.drop_shared_lines(docs, ld.update_index(None, docs))
    assert cleaned.schema == docs.schema and cleaned.count() == docs.count()
    assert cleaned.where("text is null").count() == 2
    empty = spark.createDataFrame([], SCHEMA)
    assert ld.drop_shared_lines(empty, ld.update_index(None, empty)).count() == 0
