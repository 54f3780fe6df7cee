import numpy as np
from pyspark.sql import functions as F

from basketflow.llm import nearest

SCHEMA = "vec_id long, embedding array<float>, label int, vector string"


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 1, "x") for i, v in rows], SCHEMA)


def brute_force(rows, neighbours=5):
    use = {i: np.array(v, np.float32).astype(float) for i, v in rows if i is not None and v is not None and None not in v}
    use = {i: v for i, v in use.items() if np.isfinite(v).all() and v.any()}
    result = {}
    for q, a in use.items():
        if q % 10 == 0:
            scores = [(-round(float(a @ b / np.linalg.norm(a) / np.linalg.norm(b)), 9), i) for i, b in use.items() if i != q]
            result[q] = [(i, -s) for s, i in sorted(scores)[:neighbours]]
    return result


def found(df):
    result = {}
    for r in df.orderBy("query_id", "rank").collect():
        result.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
        assert r.rank == len(result[r.query_id])
    return result


def test_odd_vectors_copies_and_ties(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8)) for i in range(60)] + [(i, [1, 2, 3, 4, 5, 6, 7, 8]) for i in range(100, 200)]
    odd = [None, [0] * 8, [None] * 8, [float("nan")] * 8, [float("inf")] + [1] * 7]
    rows += [(300 + 10 * i, v) for i, v in enumerate(odd)] + [(None, [1] * 8), rows[0]]
    got = found(nearest.nearest_neighbours(table(spark, rows), F.col("vec_id") % 10 == 0))
    assert got == brute_force(rows)


def test_few_candidates_and_empty_table(spark):
    rows = [(0, [1, 0]), (1, [1, 1]), (10, [0, 1])]
    assert found(nearest.nearest_neighbours(table(spark, rows), F.col("vec_id") % 10 == 0)) == brute_force(rows)
    assert nearest.nearest_neighbours(table(spark, []), F.col("vec_id") % 10 == 0).count() == 0


def test_recall_of_narrow_windows(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(150, 32))
    rows = [(i, centres[i % 150] + 0.3 * rng.normal(size=32)) for i in range(6000)]
    got = found(nearest.nearest_neighbours(table(spark, rows), F.col("vec_id") % 10 == 0, window_rows=200))
    want = brute_force(rows)
    hits = sum(len({i for i, _ in want[q]} & {i for i, _ in got[q]}) for q in want)
    assert hits >= 0.9 * 5 * len(want)


def test_recall_holds_when_the_table_outgrows_its_windows(spark):
    vectors = np.random.default_rng(5).normal(size=(6000, 64)).astype(np.float32)
    got = found(nearest.nearest_neighbours(table(spark, enumerate(vectors)), F.col("vec_id") % 10 == 0, window_rows=64))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = np.argsort(-(unit[::10] @ unit.T), axis=1)[:, 1:6]  # the first is the query itself
    hits = sum(len(set(near) & {i for i, _ in got[10 * q]}) for q, near in enumerate(want.tolist()))
    assert hits >= 0.9 * want.size


def test_hilbert_curve_visits_neighbouring_cells():
    for axes, bits in ((2, 4), (3, 3)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), -1).reshape(-1, axes)
        keys = nearest.hilbert_keys(cells, bits)
        assert sorted(keys.tolist()) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
