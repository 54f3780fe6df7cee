"""Recency, frequency and monetary value per customer, scored into quintiles and segments.

Metrics come from one grouped aggregation of silver lines by customer.  The
distinct-invoice count is bucketed by invoice hash (``operators.skew``), so a
customer holding a tenth of all lines is spread over many tasks.  Scores compare
each customer with the exact quintile edges of all, which ``operators.quantiles``
finds without sorting the customers.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions import dates
from basketflow.functions.segments import rfm_code, segment_label
from basketflow.operators import quantiles, ranking
from basketflow.operators.quantiles import DuplicateEdgesError
from basketflow.operators.skew import grouped_distinct
from basketflow.session import ensure_checkpoint_dir

QUINTILES = 5
# Orders customers by frequency, then id: ids take up less than this distance between two frequencies.
FREQUENCY_STEP = Decimal(2 * 10**19)
SCORED = ("recency", "frequency", "monetary")


def customer_aggregates(silver: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Per customer (and group): last purchase, distinct invoices and exact spend."""
    group_cols = list(group_cols or [])
    agg = grouped_distinct(
        silver,
        [*group_cols, "customer_id"],
        "invoice",
        "frequency",
        [("last_purchase", "max", "invoicedate"), ("monetary", "sum", "total_price")],
    )
    return agg.select(
        *group_cols, "customer_id", "last_purchase", "frequency", F.col("monetary").cast("decimal(38,4)").alias("monetary")
    )


def with_recency(
    aggregates: DataFrame, group_cols: list[str] | None = None, silver: DataFrame | None = None
) -> DataFrame:
    """Add ``recency``: whole 24-hour periods from the last purchase to the anchor.

    The anchor is the latest purchase of the group plus 24 hours, time of day
    kept; it is a one-row-per-group aggregate joined back by broadcast.  Without
    groups, pass the ``silver`` lines behind the aggregates: their latest date
    needs one column of them, where the aggregates would be computed again.
    """
    group_cols = list(group_cols or [])
    if silver is None:
        latest = aggregates.groupBy(*group_cols).agg(F.max("last_purchase").alias("_anchor"))
    else:
        latest = silver.agg(F.max("invoicedate").alias("_anchor"))
    anchor = latest.withColumn("_anchor", dates.add_one_day(F.col("_anchor")))
    if group_cols:
        joined = aggregates.join(F.broadcast(anchor), group_cols)
    else:
        joined = aggregates.crossJoin(F.broadcast(anchor))
    return joined.withColumn(
        "recency", dates.elapsed_days(F.col("last_purchase"), F.col("_anchor"))
    ).drop("_anchor")


def customer_metrics(silver: DataFrame) -> DataFrame:
    """customer_id, last_purchase, recency, frequency, monetary for every silver customer."""
    return with_recency(customer_aggregates(silver), silver=silver).select(
        "customer_id", "last_purchase", "recency", "frequency", "monetary"
    )


def score_metrics(
    metrics: DataFrame,
    group_cols: list[str] | None = None,
    on_duplicate_edges: str = "raise",
    q: int = QUINTILES,
) -> DataFrame:
    """Add recency, frequency and monetary scores (1..q), the RFM code and the segment.

    Per group (all customers when ``group_cols`` is empty), with n customers:
    monetary_score is the quantile bucket of the monetary rank (1 + customers
    with less spend); recency_score is q + 1 minus the bucket of the recency
    rank over the n' customers with a recency; frequency_score is the bucket
    of the position in (frequency, customer_id) order.

    Scoring is undefined when a group has fewer than two customers or two
    equal interpolated quantile edges of recency or monetary.  Then
    ``on_duplicate_edges="raise"`` fails the job, ``"drop"`` leaves the group
    out, and ``"allow"`` scores it with the formula as is.
    """
    if on_duplicate_edges not in ("raise", "drop", "allow"):
        raise ValueError("on_duplicate_edges must be raise, drop or allow")
    group_cols = list(group_cols or [])
    spark = metrics.sparkSession
    ensure_checkpoint_dir(spark)
    base = ranking.freeze(metrics, "metrics")

    place = F.col("frequency").cast("decimal(15,0)") * F.lit(FREQUENCY_STEP) + F.col("customer_id").cast("decimal(20,0)")
    values = {"recency": F.col("recency"), "frequency": place, "monetary": F.col("monetary")}
    values = {name: value.cast(quantiles.VALUE_TYPE) for name, value in values.items()}
    pairs = F.array(*[F.struct(F.lit(name).alias("metric"), value.alias("value")) for name, value in values.items()])
    edges = quantiles.quantile_edges(base.select(*group_cols, F.inline(pairs)), "value", [*group_cols, "metric"], q)

    groups = {key[:-1] for key in edges}
    tied = {key[:-1] for key, e in edges.items() if not e.distinct}
    if not group_cols and not edges:  # no customers at all
        tied.add(())
    if tied and on_duplicate_edges == "raise":
        raise DuplicateEdgesError(
            "cannot score: fewer than two customers or duplicate quantile edges"
            + (f" in groups {sorted(tied, key=str)[:10]}" if group_cols else "")
        )
    if on_duplicate_edges == "drop":
        groups -= tied
    # One row per group: the cuts of its three metrics.
    columns = [f"`_{c}` {base.schema[c].dataType.simpleString()}" for c in group_cols]
    columns += [f"_{name}_cuts array<{quantiles.VALUE_TYPE}>" for name in SCORED]
    cuts = spark.createDataFrame(
        [(*key, *[edges[*key, name].cuts for name in SCORED]) for key in groups], ", ".join(columns)
    )
    same_group = F.lit(True)
    for c in group_cols:
        same_group = same_group & base[c].eqNullSafe(cuts[f"_{c}"])
    bucket = {name: quantiles.bucket(value, F.col(f"_{name}_cuts"), q) for name, value in values.items()}
    r_score = F.when(F.col("recency").isNotNull(), F.lit(q + 1) - bucket["recency"]).cast("long")
    scores = F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")
    return (
        base.join(F.broadcast(cuts), same_group)
        .withColumns({"recency_score": r_score, "frequency_score": bucket["frequency"], "monetary_score": bucket["monetary"]})
        .withColumns({"rfm_score": rfm_code(*scores), "segment": segment_label(*scores)})
        .drop(*cuts.columns)
    )


def fact_rfm_customer(silver: DataFrame, snapshot_date_id, on_duplicate_edges: str = "raise") -> DataFrame:
    """One scored row per customer with its id, snapshot date id and segment.

    ``snapshot_date_id`` is an int, or a one-row DataFrame with a
    ``snapshot_date_id`` column that is broadcast into the plan.  rfm_id
    numbers customers 1..n by customer_id.
    """
    scored = score_metrics(customer_metrics(silver), on_duplicate_edges=on_duplicate_edges)
    scored = ranking.row_positions(scored, ["customer_id"], out="rfm_id")
    if isinstance(snapshot_date_id, DataFrame):
        scored = scored.crossJoin(F.broadcast(snapshot_date_id.select("snapshot_date_id")))
        sid = F.col("snapshot_date_id")
    else:
        sid = F.lit(snapshot_date_id)
    return scored.select(
        F.col("rfm_id").cast("long"),
        "customer_id",
        sid.cast("long").alias("snapshot_date_id"),
        "recency",
        "frequency",
        "monetary",
        "recency_score",
        "frequency_score",
        "monetary_score",
        "rfm_score",
        "segment",
    )


# Reference SQL (DuckDB dialect) over CTE ``silver``: raw metrics per customer.
CUSTOMER_METRICS_SQL = """
, agg AS (
  SELECT customer_id, max(invoicedate) AS last_purchase,
         count(DISTINCT invoice) AS frequency,
         CAST(sum(total_price) AS DECIMAL(38,4)) AS monetary
  FROM silver GROUP BY customer_id),
anchor AS (SELECT max(invoicedate) + INTERVAL 1 DAY AS a FROM silver),
metrics AS (
  SELECT customer_id, last_purchase, date_sub('day', last_purchase, a) AS recency, frequency, monetary
  FROM agg, anchor)
"""

# Reference SQL over CTE ``metrics``: quintile scores and segments.
RFM_SCORES_SQL = """
, sizes AS (SELECT count(*) AS n, count(recency) AS nr FROM metrics),
ranked AS (
  SELECT m.*, n, nr,
         CASE WHEN recency IS NOT NULL THEN rank() OVER (ORDER BY recency NULLS LAST) END AS r_rank,
         rank() OVER (ORDER BY monetary) AS m_rank,
         row_number() OVER (ORDER BY frequency, customer_id) AS f_pos
  FROM metrics m, sizes),
scored AS (
  SELECT customer_id, recency, frequency, monetary,
         CAST(6 - greatest(1, (5 * (r_rank - 1) + nr - 2) // (nr - 1)) AS BIGINT) AS recency_score,
         CAST(greatest(1, (5 * (f_pos - 1) + n - 2) // (n - 1)) AS BIGINT) AS frequency_score,
         CAST(greatest(1, (5 * (m_rank - 1) + n - 2) // (n - 1)) AS BIGINT) AS monetary_score
  FROM ranked),
labelled AS (
  SELECT *, CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) || CAST(monetary_score AS VARCHAR) AS rfm_score,
         CASE WHEN recency_score IS NULL THEN NULL
              WHEN recency_score >= 4 AND frequency_score >= 4 AND monetary_score >= 4 THEN 'Champions'
              WHEN recency_score >= 4 AND frequency_score >= 3 THEN 'Loyal'
              WHEN recency_score >= 4 THEN 'Recent'
              WHEN frequency_score >= 4 AND monetary_score >= 4 THEN 'At Risk'
              WHEN recency_score <= 2 AND frequency_score <= 2 THEN 'Lost'
              ELSE 'Others' END AS segment
  FROM scored)
"""
