"""RFM scores as of past dates: segment migration, monthly segment sizes, dated history.

Scoring as of a date d uses only silver lines dated before d (midnight),
with that subset's own anchor, ranks and failure rule.  All requested dates
are scored in one grouped job: lines are reduced to one row per (customer,
invoice, day), that row is repeated for every as-of date after its day
(the date list is small and broadcast), and the ranking operators run per
as-of date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.operators.quantiles import DuplicateEdgesError
from basketflow.operators.ranking import freeze
from basketflow.operators.skew import grouped_distinct
from basketflow.plans import rfm

AS_OF = "as_of"
NEW_SEGMENT = "New"


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of every month from ``first`` to ``last`` inclusive."""
    out, y, m = [], first.year, first.month
    while dt.date(y, m, 1) <= last:
        if dt.date(y, m, 1) >= first:
            out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def as_of_metrics(silver: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Per as-of date and customer: last purchase, recency, frequency and monetary before that date."""
    spark = silver.sparkSession
    days = (
        silver.where(F.col("invoicedate").isNotNull())
        .groupBy("customer_id", "invoice", F.to_date("invoicedate").alias("_day"))
        .agg(F.max("invoicedate").alias("_last"), F.sum("total_price").alias("_amount"))
    )
    snaps = spark.createDataFrame([(d,) for d in sorted(set(dates))], f"{AS_OF} date")
    expanded = days.join(F.broadcast(snaps), F.col("_day") < F.col(AS_OF))
    agg = grouped_distinct(
        expanded,
        [AS_OF, "customer_id"],
        "invoice",
        "frequency",
        [("last_purchase", "max", "_last"), ("monetary", "sum", "_amount")],
    ).withColumn("monetary", F.col("monetary").cast("decimal(38,4)"))
    return rfm.with_recency(agg, [AS_OF]).select(
        AS_OF, "customer_id", "last_purchase", "recency", "frequency", "monetary"
    )


def as_of_scores(silver: DataFrame, dates: list[dt.date], on_duplicate_edges: str = "drop") -> DataFrame:
    """Scores and segments per as-of date; dates that cannot be scored follow ``on_duplicate_edges``."""
    return rfm.score_metrics(as_of_metrics(silver, dates), [AS_OF], on_duplicate_edges=on_duplicate_edges)


def segment_migration(
    silver: DataFrame,
    from_date: dt.date = dt.date(2025, 6, 1),
    to_date: dt.date = dt.date(2025, 12, 1),
) -> DataFrame:
    """Customers per (segment as of ``from_date``, segment as of ``to_date``); New if unscored before."""
    scores = freeze(as_of_scores(silver, [from_date, to_date], on_duplicate_edges="raise"), "as-of-scores")
    scored = {r[0] for r in scores.select(AS_OF).distinct().collect()}
    if unscored := {from_date, to_date} - scored:
        # A date before all sales has no customers, which no edge check sees.
        raise DuplicateEdgesError(f"no customers to score as of {', '.join(map(str, sorted(unscored)))}")
    before = scores.where(F.col(AS_OF) == F.lit(from_date)).select(
        "customer_id", F.col("segment").alias("from_segment")
    )
    after = scores.where(F.col(AS_OF) == F.lit(to_date)).select(
        "customer_id", F.col("segment").alias("to_segment")
    )
    return (
        after.join(before, "customer_id", "left")
        .select(F.coalesce(F.col("from_segment"), F.lit(NEW_SEGMENT)).alias("from_segment"), "to_segment")
        .groupBy("from_segment", "to_segment")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def rfm_monthly_snapshots(
    silver: DataFrame,
    first: dt.date = dt.date(2024, 6, 1),
    last: dt.date = dt.date(2025, 12, 1),
) -> DataFrame:
    """Segment sizes as of the first day of every month; unscorable months give no rows."""
    scores = as_of_scores(silver, month_starts(first, last), on_duplicate_edges="drop")
    return scores.groupBy(F.col(AS_OF).alias("snapshot"), "segment").agg(
        F.count(F.lit(1)).alias("customers")
    )


HISTORY_COLUMNS = [
    "customer_id", "snapshot_date", "recency", "frequency", "monetary",
    "recency_score", "frequency_score", "monetary_score", "rfm_score", "segment",
]


def upsert_history(snapshot: DataFrame, history_path: str) -> None:
    """Merge one snapshot into the history folder, replacing rows of its snapshot dates.

    The history is partitioned by snapshot_date and written with dynamic
    partition overwrite: exactly the partitions present in ``snapshot`` are
    replaced, so reapplying a snapshot replaces rather than duplicates.
    """
    (
        snapshot.select(*HISTORY_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(history_path)
    )


def rfm_history_upsert(
    silver: DataFrame,
    history_path: str,
    dates: tuple[dt.date, ...] = (dt.date(2025, 10, 1), dt.date(2025, 11, 1), dt.date(2025, 12, 1), dt.date(2025, 12, 1)),
) -> DataFrame:
    """Apply dated snapshots in order to a history table and return the final history."""
    scores = as_of_scores(silver, list(dates), on_duplicate_edges="drop").withColumnRenamed(AS_OF, "snapshot_date")
    scores = freeze(scores, "as-of-scores")
    for d in dates:
        upsert_history(scores.where(F.col("snapshot_date") == F.lit(d)), history_path)
    spark = silver.sparkSession
    schema = ", ".join(
        [
            "customer_id bigint", "recency bigint", "frequency bigint", "monetary decimal(38,4)",
            "recency_score bigint", "frequency_score bigint", "monetary_score bigint",
            "rfm_score string", "segment string", "snapshot_date date",
        ]
    )
    if not scores.limit(1).count():
        return spark.createDataFrame([], schema).select(*HISTORY_COLUMNS)
    return spark.read.schema(schema).parquet(history_path).select(*HISTORY_COLUMNS)


def as_of_scores_sql(dates: list[dt.date]) -> str:
    """Reference SQL (DuckDB dialect) over CTE ``silver``: CTE ``scored_as_of`` of scores per as-of date.

    It does not apply the duplicate-edge rule; use it for dates that score.
    """
    values = ", ".join(f"(DATE '{d.isoformat()}')" for d in sorted(set(dates)))
    return f"""
, snaps(as_of) AS (VALUES {values}),
d AS (SELECT customer_id, invoice, CAST(invoicedate AS DATE) AS day, max(invoicedate) AS last, sum(total_price) AS amount
      FROM silver WHERE invoicedate IS NOT NULL GROUP BY ALL),
agg AS (SELECT as_of, customer_id, max(last) AS last_purchase, count(DISTINCT invoice) AS frequency,
               CAST(sum(amount) AS DECIMAL(38,4)) AS monetary
        FROM d JOIN snaps ON day < as_of GROUP BY ALL),
m AS (SELECT *, date_sub('day', last_purchase, max(last_purchase) OVER (PARTITION BY as_of) + INTERVAL 1 DAY) AS recency FROM agg),
r AS (SELECT *, count(*) OVER (PARTITION BY as_of) AS n,
             rank() OVER (PARTITION BY as_of ORDER BY recency) AS r_rank,
             rank() OVER (PARTITION BY as_of ORDER BY monetary) AS m_rank,
             row_number() OVER (PARTITION BY as_of ORDER BY frequency, customer_id) AS f_pos
      FROM m),
s AS (SELECT as_of, customer_id, recency, frequency, monetary,
             CAST(6 - greatest(1, (5 * (r_rank - 1) + n - 2) // (n - 1)) AS BIGINT) AS recency_score,
             CAST(greatest(1, (5 * (f_pos - 1) + n - 2) // (n - 1)) AS BIGINT) AS frequency_score,
             CAST(greatest(1, (5 * (m_rank - 1) + n - 2) // (n - 1)) AS BIGINT) AS monetary_score
      FROM r),
scored_as_of AS (SELECT *, CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) || CAST(monetary_score AS VARCHAR) AS rfm_score,
                CASE WHEN recency_score >= 4 AND frequency_score >= 4 AND monetary_score >= 4 THEN 'Champions'
                     WHEN recency_score >= 4 AND frequency_score >= 3 THEN 'Loyal'
                     WHEN recency_score >= 4 THEN 'Recent'
                     WHEN frequency_score >= 4 AND monetary_score >= 4 THEN 'At Risk'
                     WHEN recency_score <= 2 AND frequency_score <= 2 THEN 'Lost'
                     ELSE 'Others' END AS segment
         FROM s)
"""


SEGMENT_MIGRATION_SQL = as_of_scores_sql([dt.date(2025, 6, 1), dt.date(2025, 12, 1)]) + """
SELECT coalesce(b.segment, 'New') AS from_segment, a.segment AS to_segment, count(*) AS customers
FROM scored_as_of a LEFT JOIN scored_as_of b ON a.customer_id = b.customer_id AND b.as_of = DATE '2025-06-01'
WHERE a.as_of = DATE '2025-12-01' GROUP BY ALL
"""
MONTHLY_SNAPSHOTS_SQL = as_of_scores_sql(month_starts(dt.date(2024, 6, 1), dt.date(2025, 12, 1))) + """
SELECT as_of AS snapshot, segment, count(*) AS customers FROM scored_as_of GROUP BY ALL
"""
HISTORY_SQL = as_of_scores_sql([dt.date(2025, 10, 1), dt.date(2025, 11, 1), dt.date(2025, 12, 1)]) + """
SELECT customer_id, as_of AS snapshot_date, recency, frequency, monetary, recency_score, frequency_score,
       monetary_score, rfm_score, segment
FROM scored_as_of
"""


__all__ = [
    "month_starts",
    "as_of_metrics",
    "as_of_scores",
    "segment_migration",
    "rfm_monthly_snapshots",
    "upsert_history",
    "rfm_history_upsert",
]
