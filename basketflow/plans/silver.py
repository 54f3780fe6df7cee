"""Bronze to silver: keep valid sale lines, typed, with an exact line total.

One filter and one projection over the bronze scan: Catalyst fuses them
into a single stage with no shuffle, and pushes the NULL tests into the
Parquet reader.  Cleaning only removes rows; repeated lines and rows loaded
twice stay, one silver row per kept bronze row.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow import schemas
from basketflow.functions import cleaning as rules

log = logging.getLogger(__name__)

SILVER_COLUMNS = [f.name for f in schemas.SILVER_LINES.fields]


def clean_lines(
    bronze: DataFrame, prefix: str = rules.CANCELLATION_PREFIX, price_scale: int = 4
) -> DataFrame:
    """Valid, typed silver lines of ``bronze`` (see ``functions.cleaning`` for the rules)."""
    price = rules.exact_price(F.col("price"), price_scale)
    return bronze.where(rules.is_valid_sale(prefix)).select(
        "source_file",
        "sheet",
        "row_num",
        "invoice",
        "stockcode",
        "description",
        "quantity",
        "invoicedate",
        price.alias("price"),
        rules.whole_customer_id().alias("customer_id"),
        "country",
        rules.exact_amount(F.col("quantity"), price, price_scale).alias("total_price"),
    )


def quarantined_lines(bronze: DataFrame, prefix: str = rules.CANCELLATION_PREFIX) -> DataFrame:
    """Every bronze row cleaning removes, with the first rule it fails."""
    return (
        bronze.withColumn("reason", rules.removal_reason(prefix))
        .where(F.col("reason").isNotNull())
        .select(
            "source_file", "sheet", "row_num", "invoice", "stockcode",
            "quantity", "price", "customer_id", "reason",
        )
    )


def cleaning_counts(bronze: DataFrame, prefix: str = rules.CANCELLATION_PREFIX) -> DataFrame:
    """One row of counts: rows read, removed by each rule in order, and kept.

    A single aggregation pass with conditional counts, partially aggregated
    on every partition.
    """
    reason = rules.removal_reason(prefix)
    aggs = [F.count(F.lit(1)).alias("read")]
    aggs += [F.count_if(reason == F.lit(r)).alias(r) for r in rules.REASONS]
    aggs.append(F.count_if(reason.isNull()).alias("silver"))
    return bronze.agg(*aggs)


def log_cleaning(counts_row) -> None:
    removed = counts_row["read"] - counts_row["silver"]
    log.info("bronze rows read: %d; kept: %d; removed: %d", counts_row["read"], counts_row["silver"], removed)


# Reference SQL (DuckDB dialect) for the silver lines, over a view named
# retail_lines; tests compare ``clean_lines`` with it.
SILVER_LINES_SQL = """
SELECT source_file, sheet, row_num, invoice, stockcode, description, quantity, invoicedate,
       CAST(price AS DECIMAL(18,4)) AS price,
       CAST(trunc(customer_id) AS BIGINT) AS customer_id,
       country,
       CAST(quantity * CAST(price AS DECIMAL(18,4)) AS DECIMAL(38,4)) AS total_price
FROM retail_lines
WHERE customer_id IS NOT NULL AND NOT isnan(customer_id)
  AND quantity > 0
  AND price > 0 AND NOT isnan(price)
  AND NOT coalesce(starts_with(invoice, 'C'), false)
"""


def with_silver(body: str) -> str:
    """Prefix a reference query with the silver lines as CTE ``silver``."""
    return f"WITH silver AS ({SILVER_LINES_SQL})\n{body}"

# Reference SQL (DuckDB dialect) for the quarantined rows, over retail_lines.
QUARANTINE_SQL = """
SELECT source_file, sheet, row_num, invoice, stockcode, quantity, price, customer_id,
       CASE WHEN customer_id IS NULL OR isnan(customer_id) THEN 'no_customer'
            WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
            WHEN price IS NULL OR isnan(price) OR price <= 0 THEN 'bad_price'
            ELSE 'cancelled' END AS reason
FROM retail_lines
WHERE NOT coalesce(customer_id IS NOT NULL AND NOT isnan(customer_id) AND quantity > 0 AND price > 0 AND NOT isnan(price)
                    AND NOT coalesce(starts_with(invoice, 'C'), false), false)
"""
