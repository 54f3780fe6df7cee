"""Approximate answers for very large customer bases: one aggregation pass, bounded memory.

Quantile edges come from ``percentile_approx`` (a mergeable quantile
summary, rank error at most n / accuracy); distinct counts from
``approx_count_distinct`` (HyperLogLog++).  Neither needs a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.segments import segment_label
from basketflow.functions.dates import month_start
from basketflow.operators.ranking import freeze, group_positions
from basketflow.plans import rfm
from basketflow.session import ensure_checkpoint_dir

QUINTILE_POINTS = [0.2, 0.4, 0.6, 0.8]
ACCURACY = 10_000
REPORT_PERCENTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def _bin(value: F.Column, edges: F.Column) -> F.Column:
    """1 + number of inner edges strictly below ``value`` (right-closed bins)."""
    return (F.lit(1) + F.size(F.filter(edges, lambda e: value > e))).cast("long")


def approx_rfm_scores(silver: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """RFM scores and segments from approximate quintile edges.

    Frequency is ordered by (frequency, customer_id) through a monotone
    proxy, ``frequency + (customer_id - min) / (max - min + 1)``, so equal
    frequencies are still split by customer id as in the exact scores.
    """
    ensure_checkpoint_dir(silver.sparkSession)
    metrics = freeze(rfm.customer_metrics(silver), "metrics")
    bounds = metrics.agg(F.min("customer_id").alias("lo"), F.max("customer_id").alias("hi")).first()
    lo, hi = bounds["lo"] or 0, bounds["hi"] or 0
    proxy = F.col("frequency") + (F.col("customer_id") - F.lit(lo)) / F.lit(float(hi - lo + 1))
    points = F.array(*[F.lit(p) for p in QUINTILE_POINTS])
    edges = metrics.agg(
        F.percentile_approx("recency", points, accuracy).alias("_r_edges"),
        F.percentile_approx(proxy, points, accuracy).alias("_f_edges"),
        F.percentile_approx(F.col("monetary").cast("double"), points, accuracy).alias("_m_edges"),
    )
    scored = metrics.crossJoin(F.broadcast(edges)).select(
        "customer_id",
        F.when(F.col("recency").isNotNull(), F.lit(6) - _bin(F.col("recency"), F.col("_r_edges")))
        .cast("long")
        .alias("recency_score"),
        _bin(proxy, F.col("_f_edges")).alias("frequency_score"),
        _bin(F.col("monetary").cast("double"), F.col("_m_edges")).alias("monetary_score"),
    )
    return scored.withColumn(
        "segment", segment_label(F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score"))
    )


def approx_distinct_customers_by_month(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per calendar month (HyperLogLog++, relative sd ``rsd``)."""
    return (
        silver.where(F.col("invoicedate").isNotNull())
        .groupBy(month_start(F.col("invoicedate")).alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).alias("customers_estimate"))
    )


def approx_monetary_quantiles(
    silver: DataFrame, percentiles: list[float] | None = None, accuracy: int = ACCURACY
) -> DataFrame:
    """Approximate percentiles of customer spend; each is the spend of an actual customer."""
    ps = percentiles or REPORT_PERCENTILES
    metrics = rfm.customer_aggregates(silver)
    values = metrics.agg(
        F.percentile_approx(F.col("monetary").cast("double"), F.array(*[F.lit(p) for p in ps]), accuracy).alias("v")
    )
    return values.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("v").alias("monetary"))).alias("z")
    ).select(F.col("z.p").alias("p"), F.col("z.monetary").alias("monetary"))


def frequent_stock_codes(silver: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Stock codes on at least ``min_share`` of silver lines, with their line counts.

    Counting per code is one partially aggregated pass with exact counts, so
    the reported counts have no estimation error.
    """
    counts = silver.groupBy("stockcode").agg(F.count(F.lit(1)).alias("lines_estimate"))
    total = silver.agg(F.count(F.lit(1)).alias("_l"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("lines_estimate") >= F.col("_l") * F.lit(min_share))
        .select("stockcode", "lines_estimate")
    )


def customer_sample_by_segment(scores: DataFrame, seed: int = 42, fraction: float = 0.1) -> DataFrame:
    """Exactly ceil(fraction x size) customers of every segment, uniformly and reproducibly chosen.

    Each customer gets a seeded hash as its random key; the customers with
    the smallest keys in each segment are taken.  Segments are large groups,
    so the ranking within them uses the distributed positions operator.
    """
    keyed = scores.select("customer_id", "segment").withColumn(
        "_key", F.xxhash64(F.lit(seed), F.col("customer_id"))
    )
    sizes = keyed.groupBy("segment").agg(F.count(F.lit(1)).alias("_n"))
    ranked = group_positions(keyed, ["segment"], [F.col("_key"), F.col("customer_id")], out="_pos")
    take = F.ceil(F.col("_n") * F.lit(str(fraction)).cast("decimal(12,8)"))
    return (
        ranked.join(F.broadcast(sizes), ranked["segment"].eqNullSafe(sizes["segment"]))
        .where(F.col("_pos") <= take)
        .select("customer_id", ranked["segment"])
    )


__all__ = [
    "approx_rfm_scores",
    "approx_distinct_customers_by_month",
    "approx_monetary_quantiles",
    "frequent_stock_codes",
    "customer_sample_by_segment",
]
