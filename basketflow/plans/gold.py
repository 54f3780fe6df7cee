"""The gold layer of one run: the five star-schema tables built from silver lines.

Tables are built on first use and shared, so a report that needs only the
line fact and the customer dimension never scores customers.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.operators import ranking
from basketflow.plans import rfm, star

TABLES = ("gold.dim_customer", "gold.dim_product", "gold.dim_date", "gold.fact_order_line", "gold.fact_rfm_customer")


class GoldTables:
    """Star-schema tables over ``silver`` for one snapshot date."""

    def __init__(
        self,
        silver: DataFrame,
        snapshot_date: dt.date | None = None,
        on_duplicate_edges: str = "raise",
    ) -> None:
        self.silver = silver
        self.snapshot_date = snapshot_date or star.utc_today()
        self.on_duplicate_edges = on_duplicate_edges

    @cached_property
    def dim_customer(self) -> DataFrame:
        return star.dim_customer(self.silver)

    @cached_property
    def dim_product(self) -> DataFrame:
        return star.dim_product(self.silver)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.silver, self.snapshot_date)

    @cached_property
    def fact_order_line(self) -> DataFrame:
        return star.fact_order_line(self.silver, self.dim_product, self.dim_date)

    @cached_property
    def snapshot_date_id(self) -> int:
        return star.snapshot_date_id(self.dim_date, self.snapshot_date)

    @cached_property
    def snapshot_date_row(self) -> DataFrame:
        """One row: the date id of the snapshot date (the date dimension always holds it)."""
        return self.dim_date.where(F.col("full_date") == F.lit(self.snapshot_date)).select(
            F.col("date_id").alias("snapshot_date_id")
        )

    @cached_property
    def fact_rfm_customer(self) -> DataFrame:
        return rfm.fact_rfm_customer(
            self.silver, self.snapshot_date_row, on_duplicate_edges=self.on_duplicate_edges
        )

    @cached_property
    def rfm_with_country(self) -> DataFrame:
        """Every scored customer with all score columns and its modal country."""
        scores = self.fact_rfm_customer.withColumn("monetary", F.col("monetary").cast("double"))
        joined = scores.join(self.dim_customer, "customer_id", "left")
        return joined.select(*scores.columns, "country")

    def sql(self, query: str) -> DataFrame:
        """Run a SQL report that names gold tables as ``gold.dim_customer`` or just ``dim_customer``.

        Only the tables that the text names are built.  They are temporary
        views, which have no database, so the ``gold.`` before them goes.

        Order lines are joined to the other tables by hashing those, never by
        sorting the lines: one customer may hold a tenth of them.
        """
        available = [name.removeprefix("gold.") for name in TABLES]
        for view in [v for v in (*available, "rfm_with_country") if v in query.lower()]:
            table = getattr(self, view)
            if view != "fact_order_line":
                table = table.hint("broadcast" if table.count() <= ranking.BROADCAST_LOOKUP_ROWS else "shuffle_hash")
            table.createOrReplaceTempView(view)
        text = r"""('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")"""
        prefix = rf"(?:\bgold|`gold`)\.(?=`?(?:{'|'.join(available)})\b)"
        plain = re.sub(f"{text}|{prefix}", lambda m: m[1] or "", query, flags=re.IGNORECASE)
        return self.silver.sparkSession.sql(plain)

    def tables(self) -> dict[str, DataFrame]:
        """The five gold tables by catalog name."""
        return {name: getattr(self, name.removeprefix("gold.")) for name in TABLES}


def gold_sql(body: str) -> str:
    """A reference query (DuckDB dialect) over CTEs for silver, metrics and all gold tables.

    Over a view named retail_lines it defines ``silver``, ``metrics``,
    ``labelled`` (scores), ``dim_customer``, ``dim_product``, ``dim_date``,
    ``fact_order_line``, ``fact_rfm_customer`` and ``rfm_with_country``.
    """
    from basketflow.plans.rfm import CUSTOMER_METRICS_SQL, RFM_SCORES_SQL
    from basketflow.plans.silver import with_silver
    from basketflow.plans.star import STAR_SQL

    return with_silver(
        CUSTOMER_METRICS_SQL
        + RFM_SCORES_SQL
        + STAR_SQL
        + FACT_RFM_CUSTOMER_SQL
        + body
    )


# Reference SQL pieces (DuckDB dialect) for the scored fact and its dashboard view.
FACT_RFM_CUSTOMER_SQL = """
, fact_rfm_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS rfm_id, customer_id,
         CAST((SELECT snapshot_date_id FROM snapshot) AS BIGINT) AS snapshot_date_id,
         recency, frequency, monetary, recency_score, frequency_score, monetary_score, rfm_score, segment
  FROM labelled),
rfm_with_country AS (
  SELECT f.rfm_id, f.customer_id, f.snapshot_date_id, f.recency, f.frequency, CAST(f.monetary AS DOUBLE) AS monetary,
         f.recency_score, f.frequency_score, f.monetary_score, f.rfm_score, f.segment, c.country
  FROM fact_rfm_customer f LEFT JOIN dim_customer c USING (customer_id))
"""
