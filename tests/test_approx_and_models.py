"""Approximate queries against exact answers, and the laws of the learned models."""

from __future__ import annotations

import math

from pyspark.sql import Observation
from pyspark.sql import functions as F

from basketflow import queries
from basketflow.plans import approx, learning, rfm


def test_approx_scores_near_exact(spark, tables_medium):
    exact = {r["customer_id"]: r for r in queries.fact_rfm_customer(spark, tables_medium).collect()}
    approx_rows = queries.approx_rfm_scores(spark, tables_medium).collect()
    assert len(approx_rows) == len(exact)
    n = len(exact)
    by_monetary = sorted(exact.values(), key=lambda r: r["monetary"])
    m_rank = {}
    for i, r in enumerate(by_monetary):
        m_rank.setdefault(r["monetary"], i + 1)
    boundaries = [k * (n - 1) / 5 + 1 for k in range(1, 5)]
    for a in approx_rows:
        e = exact[a["customer_id"]]
        for col in ("recency_score", "frequency_score", "monetary_score"):
            assert 1 <= a[col] <= 5
            assert abs(a[col] - e[col]) <= 1
        if a["monetary_score"] != e["monetary_score"]:
            r = m_rank[e["monetary"]]
            assert min(abs(r - b) for b in boundaries) <= 0.01 * n + 1


def test_approx_distinct_within_five_percent(spark, tables_medium):
    est = {r["month"]: r["customers_estimate"] for r in queries.approx_distinct_customers_by_month(spark, tables_medium).collect()}
    silver = queries.silver_lines(spark, tables_medium).where(F.col("invoicedate").isNotNull())
    exact = {
        r["month"]: r["n"]
        for r in silver.groupBy(F.trunc(F.to_date("invoicedate"), "month").alias("month"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n


def test_approx_quantiles_positions(spark, tables_medium):
    values = sorted(float(r["monetary"]) for r in rfm.customer_aggregates(queries.silver_lines(spark, tables_medium)).collect())
    n = len(values)
    rows = queries.approx_monetary_quantiles(spark, tables_medium).orderBy("p").collect()
    assert [r["p"] for r in rows] == approx.REPORT_PERCENTILES
    last = -math.inf
    for r in rows:
        target = math.ceil(r["p"] * n)
        positions = [i + 1 for i, v in enumerate(values) if v == r["monetary"]]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n
        assert r["monetary"] >= last
        last = r["monetary"]


def test_approx_top_products_threshold(spark, tables_medium):
    silver = queries.silver_lines(spark, tables_medium)
    total = silver.count()
    exact = {r["stockcode"]: r["count"] for r in silver.groupBy("stockcode").count().collect()}
    got = {r["stockcode"]: r["lines_estimate"] for r in queries.approx_top_products(spark, tables_medium).collect()}
    for code, c in exact.items():
        if c >= 0.01 * total:
            assert code in got
        if c < 0.009 * total:
            assert code not in got
    for code, est in got.items():
        assert abs(est - exact[code]) <= 0.001 * total


def test_sample_by_segment_sizes_and_repeatability(spark, tables_small):
    scores = queries.fact_rfm_customer(spark, tables_small)
    sizes = {r["segment"]: r["count"] for r in scores.groupBy("segment").count().collect()}
    first = approx.customer_sample_by_segment(scores, seed=3).collect()
    again = approx.customer_sample_by_segment(scores, seed=3).collect()
    other = approx.customer_sample_by_segment(scores, seed=4).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert sorted(map(tuple, first)) != sorted(map(tuple, other))
    picked = {}
    for r in first:
        picked[r["segment"]] = picked.get(r["segment"], 0) + 1
    assert picked == {s: math.ceil(n / 10) for s, n in sizes.items()}


def test_kmeans_laws(spark, tables_small):
    rows = queries.kmeans_rfm_clusters(spark, tables_small).collect()
    feats = {
        r["customer_id"]: (r["f_recency"], r["f_frequency"], r["f_monetary"])
        for r in learning.standardized_log_rfm(rfm.customer_metrics(queries.silver_lines(spark, tables_small))).collect()
    }
    centers = {}
    members = {}
    for r in rows:
        centers[r["cluster"]] = (r["c_recency"], r["c_frequency"], r["c_monetary"])
        members.setdefault(r["cluster"], []).append(feats[r["customer_id"]])
    assert sorted(centers) == [0, 1, 2, 3]
    for c, pts in members.items():
        mean = tuple(sum(p[i] for p in pts) / len(pts) for i in range(3))
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(mean, centers[c]))
    for r in rows:
        x = feats[r["customer_id"]]
        own = math.dist(x, centers[r["cluster"]])
        assert math.isclose(own, r["distance"], abs_tol=1e-9)
        assert all(own <= math.dist(x, c) + 1e-9 for c in centers.values())


def test_churn_model_beats_chance(spark, tables_medium):
    # An observed query earlier in the session must not keep the model from being sent to the tasks.
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    scores, auc = learning.churn_risk_model(queries.silver_lines(spark, tables_medium))
    rows = scores.collect()
    assert auc() > 0.6
    assert len(rows) == scores.select("customer_id").distinct().count()
    assert all(0.0 <= r["churn_probability"] <= 1.0 for r in rows)
