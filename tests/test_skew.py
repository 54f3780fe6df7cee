"""Skew-proof operators against plain computations, with one key holding a third of all rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from basketflow.operators.modal import modal_value
from basketflow.operators.skew import grouped_distinct
from basketflow.operators.topk import top_k_per_group


def _rows(spark):
    # Made-up lines: key 1 holds a third of them; some values are NULL.
    data = []
    for i in range(3000):
        key = 1 if i % 3 == 0 else i % 97
        value = None if i % 41 == 0 else f"v{i % 211}"
        data.append((key, value, i % 13, float(i % 7)))
    return spark.createDataFrame(data, "k long, v string, x long, y double")


def test_grouped_distinct_matches_count_distinct(spark):
    df = _rows(spark)
    got = grouped_distinct(df, ["k"], "v", "n", [("sx", "sum", "x"), ("my", "max", "y"), ("c", "count", F.lit(1)), ("mn", "min", "x")])
    plain = df.groupBy("k").agg(
        F.count_distinct("v").alias("n"), F.sum("x").alias("sx"), F.max("y").alias("my"),
        F.count(F.lit(1)).alias("c"), F.min("x").alias("mn"),
    )
    assert sorted(map(tuple, got.select("k", "n", "sx", "my", "c", "mn").collect())) == sorted(map(tuple, plain.collect()))


def test_top_k_per_group_matches_plain_window(spark):
    df = _rows(spark).withColumn("id", F.monotonically_increasing_id())
    order = [F.desc("x"), F.asc("id")]
    got = top_k_per_group(df, ["k"], order, 3, salt=F.col("id"), salt_buckets=5)
    plain = df.withColumn("rank", F.row_number().over(Window.partitionBy("k").orderBy(*order))).where("rank <= 3")
    cols = ["k", "id", "rank"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, plain.select(*cols).collect()))


def test_modal_value_ties_to_smallest(spark):
    df = spark.createDataFrame(
        [(1, "b"), (1, "a"), (1, "b"), (1, "a"), (1, None), (1, None), (1, None), (2, None), (3, "z")],
        "k long, v string",
    )
    got = {r["k"]: r["v"] for r in modal_value(df, ["k"], "v").collect()}
    assert got == {1: "a", 2: None, 3: "z"}
