import hashlib

from pyspark.sql import functions as F

from basketflow.llm import merkle
from tests.llm.rows import ODD_TEXTS, SCHEMA, documents


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def slow_leaf(row):
    values = [row[name] for name in merkle.FIELDS]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def slow_proofs(nodes):
    """Root of a list of digests, and for each of them its siblings up to the root."""
    proofs, above, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for i, at in enumerate(above):
            run = level[at // 16 * 16 : at // 16 * 16 + 16]
            proofs[i] += run[: at % 16] + run[at % 16 + 1 :]
        level = [digest(*level[i : i + 16]) for i in range(0, len(level), 16)]
        above = [at // 16 for at in above]
    return level[0], proofs


def expected(rows):
    by_source = {}
    for row in sorted(rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, slow_leaf(r))):
        by_source.setdefault(row["source"], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [slow_proofs([slow_leaf(r) for r in by_source[s]]) for s in sources]
    root, last = slow_proofs([subroot for subroot, _ in trees])
    return [
        (row["doc_id"], slow_leaf(row), subroot, root, digest(*proof, *top))
        for source, (subroot, proofs), top in zip(sources, trees, last)
        for row, proof in zip(by_source[source], proofs)
    ]


def proven(docs):
    return merkle.with_proofs(docs.select("doc_id", "source", merkle.leaf_digest().alias("leaf")))


def check(docs):
    found = proven(docs).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        merkle.siblings_digest(F.col("steps")),
        merkle.fold_proof(F.col("leaf"), F.col("steps")) == F.col("root"),
        merkle.fold_proof(F.sha2("leaf", 256), F.col("steps")) == F.col("root"),
    )
    rows = [tuple(r) for r in found.collect()]
    assert all(r[5] and not r[6] for r in rows)
    assert sorted((r[:5] for r in rows), key=str) == sorted(expected(docs.collect()), key=str)


def test_matches_a_plain_tree(spark):
    docs = documents(spark, [*ODD_TEXTS, *(f"text {i}" for i in range(40))])
    nameless = docs.where("doc_id in (5, 6)").withColumn("doc_id", F.lit(None).cast("long"))
    check(docs.unionByName(docs.where("doc_id < 4")).unionByName(nameless))


def test_trees_of_several_blocks_and_many_sources(spark):
    sizes = {"one": 1, "run": 16, "block": 256, "more": 257, "large": 600} | {f"s{i}": 1 + i % 3 for i in range(300)}
    rows = [(s, i) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(
        [(k * 7, f"t{i}", "en", s, i, 0, "") for k, (s, i) in enumerate(rows)], SCHEMA
    )
    check(docs)


def test_one_row_and_empty_table(spark):
    docs = documents(spark, ["only"])
    check(docs)
    assert proven(docs.limit(0)).count() == 0


def test_trees_of_over_three_levels_of_blocks(spark, monkeypatch):
    """With two children a node, a few rows need many rounds."""
    monkeypatch.setattr(merkle, "RUN", 2)
    monkeypatch.setattr(merkle, "BLOCK", 4)
    docs = documents(spark, [f"text {i}" for i in range(70)], sources=("a",))
    rows = proven(docs).withColumn("folded", merkle.fold_proof(F.col("leaf"), F.col("steps"))).collect()
    level = [slow_leaf(r) for r in sorted(docs.collect(), key=lambda r: r["doc_id"])]
    while len(level) > 1:
        level = [digest(*level[i : i + 2]) for i in range(0, len(level), 2)]
    assert {r["root"] for r in rows} == {r["folded"] for r in rows} == set(level)


def test_changed_rows_fail(spark):
    docs = documents(spark, [*ODD_TEXTS, "Same", "same"])
    rows = merkle.verify_rows(docs, F.lower("text")).collect()
    changed = {r.doc_id for r in docs.collect() if r.text is not None and r.text != r.text.lower()}
    assert len(rows) == docs.count() and changed
    assert {r.doc_id for r in rows if not r.verified} == changed
