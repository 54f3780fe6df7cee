"""Products that each customer is likely to buy next, learned from all purchases.

A product's neighbours are all that share two or more invoices with it.  A customer's
score for a product adds up how strongly its purchases point there; the
best-selling products fill the list of customers whose purchases say little.

Scores are added up in blocks: a task holds the neighbours of some products and
goes through a part of the customers, and only each customer's best products of
the block leave it.  No row is formed per purchase and neighbour.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.operators import ranking, together

# Purchased products of the customers that one task goes through.
PART_PURCHASES = 2**24


def _best_products(k: int, n_codes: int, invoices: np.ndarray, places: np.ndarray):
    """A function from a block's neighbours and some customers to each customer's ``k`` best products of the block."""
    width = together.block_width(n_codes)

    def best(key: tuple[pa.Scalar, ...], neighbours: pa.Table, customers: pa.Table) -> pa.Table:
        first = key[0].as_py() * width
        place = places[first : first + width]
        # Row i, column j: the share of code i's invoices that also hold code first + j.
        weights = np.zeros((n_codes, len(place)))
        if neighbours.num_rows:
            others, starts = together.lists(neighbours["others"])
            columns = np.repeat(neighbours["item"].to_numpy() - first, np.diff(starts))
            weights[others, columns] = together.lists(neighbours["times"])[0] / invoices[others]
        bought, starts = together.lists(customers["items"])
        found = []
        for start, end in zip(starts[:-1], starts[1:]):
            owned = bought[start:end]
            score = weights[owned].sum(axis=0)
            # A customer who owns n products finds k others among the n + k most popular.
            filling = place <= len(owned) + k
            open_to = filling | (score > 0)
            open_to[owned[(owned >= first) & (owned < first + len(place))] - first] = False
            items = np.flatnonzero(open_to)
            if len(items) > k:
                items = items[score[items] >= np.partition(score[items], -k)[-k]]
            order = np.lexsort((items, np.where(filling, place, n_codes + 1)[items], -score[items]))[:k]
            items = items[order]
            found.append((items + first, score[items], np.where(filling, place, n_codes + 1)[items]))
        sizes = [len(items) for items, _, _ in found]
        item, score, place = (np.concatenate(column) for column in zip(*found)) if found else ([], [], [])
        customer = customers["customer_id"].take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
        return pa.table({"customer_id": customer, "item": pa.array(item, pa.int32()), "score": pa.array(score, pa.float64()), "place": pa.array(place, pa.int32())})

    return best


def recommend_products(silver: DataFrame, k: int = 10) -> DataFrame:
    """``customer_id, rank, stockcode, score``: ``k`` products per customer that it has not bought yet.

    Customers get fewer only if fewer products are left.  Lines without a
    stock code name no product and are left out.
    """
    lines = silver.where(F.col("stockcode").isNotNull())
    codes, n_codes = together.number_items(lines, "stockcode")
    baskets = together.item_sets(lines.where(F.col("invoice").isNotNull()), "invoice", "stockcode", codes)
    bought = together.item_sets(lines, "customer_id", "stockcode", codes)
    buyers = together.sets_per_item(bought, n_codes)
    places = np.empty(n_codes, np.int64)
    places[np.lexsort((np.arange(n_codes), -buyers))] = np.arange(1, n_codes + 1)

    width = together.block_width(n_codes)
    parts = 2 + int(buyers.sum()) // PART_PURCHASES
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(max(n_codes - 1, 0) // width))).alias("block")
    neighbours = together.neighbours(baskets, n_codes).select("*", F.floor(F.col("item") / width).cast("int").alias("block"), every_part)
    customers = bought.select("*", F.pmod(F.xxhash64("customer_id"), F.lit(parts)).cast("int").alias("part"), every_block)
    best = _best_products(k, n_codes, together.sets_per_item(baskets, n_codes), places)
    candidates = neighbours.groupBy("block", "part").cogroup(customers.groupBy("block", "part")).applyInArrow(
        best, f"customer_id {silver.schema['customer_id'].dataType.simpleString()}, item int, score double, place int"
    )
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), F.asc("place"), F.asc("item"))
    ranked = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranking.join_lookup(ranked, codes, ["item"], n_codes).select("customer_id", "rank", "stockcode", "score")
