"""Learned customer groupings and churn risk with Spark ML.

Features are built with DataFrame expressions; the models are Spark ML
estimators, trained and applied on the cluster.  Only model parameters (k
centroids, a few coefficients) ever reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.functions.dates import add_one_day, elapsed_days
from basketflow.operators.ranking import freeze
from basketflow.session import ensure_checkpoint_dir

FEATURES = ("f_recency", "f_frequency", "f_monetary")


def standardized_log_rfm(metrics: DataFrame) -> DataFrame:
    """ln(1 + x) of recency, frequency and spend, standardised with the population deviation."""
    base = metrics.where(F.col("recency").isNotNull()).select(
        "customer_id",
        F.log1p(F.col("recency").cast("double")).alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.col("monetary").cast("double")).alias("_m"),
    )
    stats = base.agg(
        *[F.avg(c).alias(f"{c}_mean") for c in ("_r", "_f", "_m")],
        *[F.stddev_pop(c).alias(f"{c}_sd") for c in ("_r", "_f", "_m")],
    )

    def z(c: str) -> F.Column:
        sd = F.col(f"{c}_sd")
        return F.when(sd > 0, (F.col(c) - F.col(f"{c}_mean")) / sd).otherwise(F.lit(0.0))

    return base.crossJoin(F.broadcast(stats)).select(
        "customer_id", z("_r").alias("f_recency"), z("_f").alias("f_frequency"), z("_m").alias("f_monetary")
    )


def _assign(points: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Nearest centre per point (lowest index on ties), as column arithmetic."""
    dists = [
        F.sqrt(sum((F.col(f) - F.lit(c[i])) ** 2 for i, f in enumerate(FEATURES)))
        for c in centers
    ]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    cluster = F.lit(len(centers) - 1)
    for j in range(len(centers) - 2, -1, -1):
        cluster = F.when(dists[j] == best, F.lit(j)).otherwise(cluster)
    return points.withColumn("cluster", cluster.cast("int"))


def kmeans_rfm_clusters(
    metrics: DataFrame, k: int = 4, seed: int = 7
) -> DataFrame:
    """k-means clusters of customers on standardised log RFM features.

    Spark ML's k-means (k-means|| start) finds the centres; Lloyd rounds in
    DataFrame form then repeat until assignments stop changing, so that each
    centroid is exactly the mean of its members and no other centroid is
    nearer to any customer.
    """
    ensure_checkpoint_dir(metrics.sparkSession)
    points = freeze(standardized_log_rfm(metrics), "features")
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features").fit(vectors)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = _assign(points, centers)
    # Each round lowers the total squared distance, so this ends.
    while True:
        means = assigned.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in FEATURES]).collect()
        by_id = {r["cluster"]: [r[f] for f in FEATURES] for r in means}
        new_centers = [by_id.get(j, centers[j]) for j in range(len(centers))]
        reassigned = freeze(_assign(points, new_centers), "clusters")
        moved = (
            assigned.select("customer_id", F.col("cluster").alias("_old"))
            .join(reassigned.select("customer_id", "cluster"), "customer_id")
            .where(F.col("_old") != F.col("cluster"))
            .limit(1)
            .count()
        )
        assigned, centers = reassigned, new_centers
        if not moved:
            break
    final = assigned.groupBy("cluster").agg(*[F.avg(f).alias(f"c_{f[2:]}") for f in FEATURES])
    joined = assigned.join(F.broadcast(final), "cluster")
    distance = F.sqrt(sum((F.col(f) - F.col(f"c_{f[2:]}")) ** 2 for f in FEATURES))
    return joined.select(
        "customer_id", "cluster", "c_recency", "c_frequency", "c_monetary", distance.alias("distance")
    )


FEATURE_COLUMNS = ["recency", "frequency", "monetary", "tenure", "lines"]


def _logged(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"l_{c}") for c in FEATURE_COLUMNS]
    )


def churn_training_set(silver: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Customers active before the cutoff, their features then, and whether they bought after.

    The cutoff is the latest sale time minus ``horizon_days``; ``churned`` is
    1 for a customer with no line in the horizon after the cutoff.
    """
    dated = silver.where(F.col("invoicedate").isNotNull())
    bounds = dated.agg(F.max("invoicedate").alias("_end"))
    cutoff = bounds.select((F.col("_end") - F.make_interval(days=F.lit(horizon_days))).alias("_cutoff"))
    with_cut = dated.crossJoin(F.broadcast(cutoff))
    before = with_cut.where(F.col("invoicedate") < F.col("_cutoff"))
    feats = before.groupBy("customer_id").agg(
        elapsed_days(F.max("invoicedate"), F.first("_cutoff")).alias("recency"),
        F.count_distinct("invoice").alias("frequency"),
        F.sum("total_price").cast("double").alias("monetary"),
        elapsed_days(F.min("invoicedate"), F.first("_cutoff")).alias("tenure"),
        F.count(F.lit(1)).alias("lines"),
    )
    after = with_cut.where(F.col("invoicedate") >= F.col("_cutoff")).select("customer_id").distinct()
    labelled = feats.join(after.withColumn("_active", F.lit(1)), "customer_id", "left")
    return _logged(labelled.withColumn("churned", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0)).drop("_active"))


def _fit_churn(train: DataFrame) -> Column:
    """``churn_probability`` of a row of ``_logged`` features, as column arithmetic with the fitted weights.

    A fitted model keeps its training summary, and with it the session, which
    can't always be sent to the tasks; its weights can.
    """
    inputs = [f"l_{c}" for c in FEATURE_COLUMNS]
    stages = [
        VectorAssembler(inputCols=inputs, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="churned", maxIter=100, regParam=0.01),
    ]
    _, scaler, model = Pipeline(stages=stages).fit(train).stages
    margin = F.lit(float(model.intercept))
    for name, weight, mean, deviation in zip(inputs, model.coefficients, scaler.mean, scaler.std):
        if deviation > 0:  # a feature that is always the same tells nothing
            margin = margin + F.lit(float(weight / deviation)) * (F.col(name) - float(mean))
    return (1 / (1 + F.exp(-margin))).alias("churn_probability")


def churn_risk_model(silver: DataFrame, horizon_days: int = 90, seed: int = 7, test_share: float = 0.2):
    """Train a churn classifier and score every customer on its current features.

    Returns ``(scores, auc)``: per customer the current recency, frequency,
    monetary, the churn probability and a yes/no prediction; and a function
    that computes the area under the ROC curve on held-out customers.
    """
    ensure_checkpoint_dir(silver.sparkSession)
    train_all = freeze(churn_training_set(silver, horizon_days), "churn-train")
    train, test = train_all.randomSplit([1 - test_share, test_share], seed=seed)
    churn_probability = _fit_churn(train)

    def auc() -> float | None:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="churn_probability", labelCol="churned", metricName="areaUnderROC"
        )
        value = evaluator.evaluate(test.select("churned", churn_probability))
        return None if math.isnan(value) else value

    dated = silver.where(F.col("invoicedate").isNotNull())
    now = dated.agg(add_one_day(F.max("invoicedate")).alias("_now"))
    # Customers whose lines have no date are scored on what is known of them.
    current = silver.crossJoin(F.broadcast(now)).groupBy("customer_id").agg(
        elapsed_days(F.max("invoicedate"), F.first("_now")).alias("recency"),
        F.count_distinct("invoice").alias("frequency"),
        F.sum("total_price").cast("double").alias("monetary"),
        elapsed_days(F.min("invoicedate"), F.first("_now")).alias("tenure"),
        F.count(F.lit(1)).alias("lines"),
    )
    out = _logged(current).select(
        "customer_id", "recency", "frequency", "monetary", churn_probability
    ).withColumn("predicted_churn", F.col("churn_probability") > 0.5)
    return out, auc


__all__ = ["kmeans_rfm_clusters", "churn_training_set", "churn_risk_model"]
