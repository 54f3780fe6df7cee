import random

import numpy as np
import pytest
import xxhash

from basketflow.llm import simhash
from basketflow.llm.components import connected_components
from tests.llm.rows import ODD_TEXTS, SCHEMA, documents, prose


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, max_bits=3):
    """Smallest reachable member of each value, by comparing all pairs."""
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in root:
            for b in root:
                if (a ^ b).bit_count() <= max_bits and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def clustered(n, seed):
    rng, values = random.Random(seed), set()
    while len(values) < n:
        centre = rng.getrandbits(64)
        for _ in range(rng.choice((1, 1, 40))):
            for _ in range(rng.randrange(4)):
                centre ^= 1 << rng.randrange(64)
            values.add(centre)
    return sorted(values)


def test_fingerprint_of_whole_texts():
    for text in [t for t in ODD_TEXTS if t is None or len(t) < 1000] + [prose(1, 900), "a b c d " * 400]:
        assert simhash.fingerprint((text or "").encode()) == slow_fingerprint(text)


@pytest.mark.parametrize("seed", range(3))
def test_index_connects_what_all_pairs_connect(seed):
    values = clustered(300, seed)
    a, b = simhash.GrayIndex(np.zeros(len(values), int), np.array(values, np.uint64), 3).links()
    root = {v: v for v in values}
    for x, y in zip(a.tolist(), b.tolist()):
        root[x] = y
    parts, want = {}, {}
    for v, r in groups(values).items():
        parts.setdefault(root[v], set()).add(v)
        want.setdefault(r, set()).add(v)
    assert sorted(map(sorted, parts.values())) == sorted(map(sorted, want.values()))


@pytest.mark.parametrize("group_rows", [20, 20_000])
def test_links_over_patterns_lose_nothing(spark, group_rows):
    values = clustered(400, 9)
    table = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fingerprint long")
    links = simhash.near_links(table, 3, group_rows)
    found = {r.node: r.component for r in connected_components(links).collect()}
    parts, want = {}, {}
    for v, r in groups(values).items():
        signed = v - (1 << 64) if v >> 63 else v
        parts.setdefault(found.get(signed, signed), set()).add(v)
        want.setdefault(r, set()).add(v)
    assert sorted(map(sorted, parts.values())) == sorted(map(sorted, want.values()))


def test_documents_and_odd_rows(spark):
    texts = ODD_TEXTS + [prose(i % 30, 200) + (" end" if i % 4 else "") for i in range(90)]
    docs = documents(spark, texts)
    marks = {i: slow_fingerprint(t) if t is None or len(t) < 9000 else simhash.fingerprint(t.encode()) for i, t in enumerate(texts, 1)}
    root = groups(set(marks.values()))
    least = {}
    for i, m in marks.items():
        least[root[m]] = min(i, least.get(root[m], i))
    got = simhash.near_duplicates(docs).collect()
    assert {(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got} == {
        (i, m, least[root[m]]) for i, m in marks.items()
    }
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(least.values())
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    unnamed = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (5, "a b c")], "doc_id long, text string")
    assert {r.component_id for r in simhash.near_duplicates(unnamed).collect()} == {5}
