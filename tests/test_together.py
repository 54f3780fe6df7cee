"""Items counted in blocks: the same pairs and recommendations however small the blocks are."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

from basketflow.operators import together
from basketflow.plans import recommendations


def _lines(spark):
    rows = [(c % 30, f"i{c}", f"P{c * p % 23:02}", 1) for c in range(90) for p in (1, 2, 5, 7)]
    return spark.createDataFrame([*rows, (1, None, "P01", 1), (2, "i2", None, 1)], "customer_id long, invoice string, stockcode string, quantity long")


def test_neighbours_count_every_pair_once_per_set(spark, monkeypatch):
    monkeypatch.setattr(together, "CELLS", 60)  # blocks of two items
    lines = _lines(spark)
    numbers, n_items = together.number_items(lines, "stockcode")
    baskets = together.item_sets(lines.where("invoice is not null"), "invoice", "stockcode", numbers)
    expected = Counter(pair for row in baskets.collect() for pair in permutations(row["items"], 2))
    got = {(r["item"], o): t for r in together.neighbours(baskets, n_items).collect() for o, t in zip(r["others"], r["times"])}
    assert got == {pair: n for pair, n in expected.items() if n >= 2}


def test_recommendations_do_not_depend_on_blocks(spark, monkeypatch):
    lines = _lines(spark)

    def best():
        return {(r["customer_id"], r["rank"], r["stockcode"], round(r["score"], 9)) for r in recommendations.recommend_products(lines, 3).collect()}

    whole = best()
    monkeypatch.setattr(together, "CELLS", 60)
    monkeypatch.setattr(recommendations, "PART_PURCHASES", 50)
    assert len(whole) == 90 and best() == whole
