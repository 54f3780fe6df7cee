import hashlib
import re

from basketflow.llm.exact_dedup import exact_duplicates, frequent_digests
from tests.llm.rows import ODD_TEXTS, SCHEMA, documents, prose


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", text or ""), []).append(doc_id)
    return {
        (d, min(ids), len(ids), d == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for d in ids
    }


def test_matches_brute_force_with_one_hot_text(spark):
    texts = ODD_TEXTS + [prose(i % 40, 20) for i in range(100)] + ["hot  text", "hot\ttext"] * 60
    docs = documents(spark, texts)
    want = expected([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
    for share in (1 / 1000, 1 / 10):  # nearly all groups by broadcast; only the hot ones
        got = exact_duplicates(docs, share)
        assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
        assert {tuple(r) for r in got.collect()} == want


def test_only_frequent_digests_are_found(spark):
    rows = spark.range(3000).selectExpr("id as doc_id", "unhex(sha2(string(if(id % 3 = 0, 0, id)), 256)) as digest")
    found = frequent_digests(rows, 1 / 100).collect()
    assert [(r.keep_id, r.group_size) for r in found] == [(0, 1000)]


def test_empty_table_and_missing_ids(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (None, "b"), (7, "b")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()), key=str)
    assert got == [(7, 7, 2, True), (None, 7, 2, False), (None, None, 2, True), (None, None, 2, True)]
