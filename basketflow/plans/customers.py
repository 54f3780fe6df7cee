"""Customer analytics beyond the RFM scores: lifetime, gaps, cohorts, Pareto and profiles.

Where a job needs per-customer detail over time, lines are first reduced to
(customer, month) or (customer, day) grain.  A customer holding a tenth of
all lines then contributes a few hundred rows, not millions, to every later
join or window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions import cleaning as rules
from basketflow.functions.dates import elapsed_days, elapsed_fractional_days, month_index, month_start
from basketflow.operators import modal, ranking
from basketflow.operators.skew import grouped_distinct
from basketflow.operators.topk import top_k_per_group


def net_revenue_by_customer(bronze: DataFrame) -> DataFrame:
    """Gross sales, cancelled value and net revenue per customer, netting cancellations.

    Uses bronze rows with a customer, a positive non-NaN price and a non-zero
    quantity.  A cancellation is an invoice whose trimmed text starts with C
    or c; its |quantity| x price is returned value.
    """
    used = bronze.where(
        rules.has_customer() & rules.positive_price() & F.coalesce(F.col("quantity") != 0, F.lit(False))
    )
    price = rules.exact_price()
    cancel = rules.is_loose_cancellation()
    zero = F.lit(0).cast("decimal(38,4)")
    gross = F.when(~cancel & (F.col("quantity") > 0), rules.exact_amount(F.col("quantity"), price))
    returned = F.when(cancel, rules.exact_amount(F.abs(F.col("quantity")), price))
    return (
        used.groupBy(rules.whole_customer_id().alias("customer_id"))
        .agg(
            F.coalesce(F.sum(gross), zero).cast("decimal(38,4)").alias("gross"),
            F.coalesce(F.sum(returned), zero).cast("decimal(38,4)").alias("returned"),
        )
        .withColumn("net", (F.col("gross") - F.col("returned")).cast("decimal(38,4)"))
    )


def customer_lifetime_summary(silver: DataFrame) -> DataFrame:
    """First and last purchase, tenure, orders, lines, units, revenue and order value per customer."""
    agg = grouped_distinct(
        silver,
        ["customer_id"],
        "invoice",
        "orders",
        [
            ("first_purchase", "min", "invoicedate"),
            ("last_purchase", "max", "invoicedate"),
            ("lines", "count", F.lit(1)),
            ("units", "sum", "quantity"),
            ("revenue", "sum", "total_price"),
        ],
    ).withColumn("revenue", F.col("revenue").cast("decimal(38,4)")).withColumn("lines", F.col("lines").cast("long"))
    return agg.select(
        "customer_id",
        "first_purchase",
        "last_purchase",
        elapsed_days(F.col("first_purchase"), F.col("last_purchase")).alias("tenure_days"),
        "orders",
        "lines",
        "units",
        "revenue",
        F.when(F.col("orders") > 0, F.col("revenue").cast("double") / F.col("orders")).alias("avg_order_value"),
    )


def inter_purchase_gaps(silver: DataFrame) -> DataFrame:
    """Purchase count and mean and longest gap (days, fractional) between purchase times.

    Gaps inside one calendar day are found with a window per (customer, day),
    which holds at most one row per second of that day; gaps across days with
    a window per customer over its day summaries, one row per active day.
    """
    times = (
        silver.where(F.col("invoicedate").isNotNull())
        .select("customer_id", F.col("invoicedate").alias("ts"))
        .distinct()
        .withColumn("day", F.to_date("ts"))
    )
    in_day = Window.partitionBy("customer_id", "day").orderBy("ts")
    days = (
        times.withColumn("_gap", elapsed_fractional_days(F.lag("ts").over(in_day), F.col("ts")))
        .groupBy("customer_id", "day")
        .agg(
            F.min("ts").alias("_first"),
            F.max("ts").alias("_last"),
            F.count(F.lit(1)).alias("_n"),
            F.max("_gap").alias("_inner_gap"),
        )
    )
    across = Window.partitionBy("customer_id").orderBy("day")
    days = days.withColumn(
        "_cross_gap", elapsed_fractional_days(F.lag("_last").over(across), F.col("_first"))
    )
    agg = days.groupBy("customer_id").agg(
        F.sum("_n").alias("purchases"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.greatest(F.max("_inner_gap"), F.max("_cross_gap")).alias("_max_gap"),
    )
    single = F.col("purchases") <= 1
    return agg.select(
        "customer_id",
        F.col("purchases").cast("long"),
        F.when(
            ~single,
            elapsed_fractional_days(F.col("_first"), F.col("_last")) / (F.col("purchases") - 1),
        ).alias("mean_gap_days"),
        F.when(~single, F.col("_max_gap")).alias("max_gap_days"),
    )


def _customer_months(silver: DataFrame) -> DataFrame:
    """Revenue per (customer, calendar month) of dated lines, with each customer's first month."""
    monthly = (
        silver.where(F.col("invoicedate").isNotNull())
        .groupBy("customer_id", month_start(F.col("invoicedate")).alias("month"))
        .agg(F.sum("total_price").alias("revenue"))
    )
    first = Window.partitionBy("customer_id")
    return monthly.withColumn("first_month", F.min("month").over(first))


def new_vs_returning_by_month(silver: DataFrame) -> DataFrame:
    """Active customers per month split into first-time and returning, with revenue of each."""
    cm = _customer_months(silver)
    is_new = F.col("month") == F.col("first_month")
    zero = F.lit(0).cast("decimal(38,4)")
    return cm.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(is_new).alias("new_customers"),
        F.count_if(~is_new).alias("returning_customers"),
        F.coalesce(F.sum(F.when(is_new, F.col("revenue"))), zero).cast("double").alias("new_revenue"),
        F.coalesce(F.sum(F.when(~is_new, F.col("revenue"))), zero).cast("double").alias("returning_revenue"),
    )


def cohort_retention(silver: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort active k months later."""
    cm = _customer_months(silver).withColumn(
        "months_since", (month_index(F.col("month")) - month_index(F.col("first_month"))).cast("int")
    )
    active = cm.groupBy(F.col("first_month").alias("cohort_month"), "months_since").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    sizes = active.where(F.col("months_since") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size")
    )
    return active.join(F.broadcast(sizes), "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def pareto_customers(scores: DataFrame, share: float = 0.8) -> DataFrame:
    """Customers by spend with running revenue share, marking those within the first ``share``.

    The running sum is an exact distributed prefix sum in (monetary desc,
    customer_id) order; the customer who crosses the threshold is included.
    """
    base = scores.select("customer_id", "monetary")
    order = [F.desc("monetary"), F.asc("customer_id")]
    summed = ranking.prefix_sums(base, order, "_before", weight="monetary", extra={"_pos": None})
    total = base.agg(F.sum("monetary").alias("_total"))
    threshold = F.lit(str(share)).cast("decimal(10,4)")
    cum = F.col("_before") + F.col("monetary")
    return summed.crossJoin(F.broadcast(total)).select(
        "customer_id",
        (F.col("_pos") + 1).cast("long").alias("position"),
        F.col("monetary").cast("double").alias("monetary"),
        cum.cast("double").alias("cumulative_revenue"),
        (cum.cast("double") / F.col("_total").cast("double")).alias("cumulative_share"),
        (F.col("_before") < F.col("_total") * threshold).alias("in_top_80"),
    )


def top_customers_by_country(scores: DataFrame, customers: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` biggest-spending customers of each modal country (NULL country included)."""
    joined = scores.select("customer_id", "monetary", "segment").join(customers, "customer_id", "left")
    best = top_k_per_group(
        joined, ["country"], [F.desc("monetary"), F.asc("customer_id")], k, salt=F.col("customer_id")
    )
    return best.select(
        "country", "rank", "customer_id", F.col("monetary").cast("double").alias("monetary"), "segment"
    )


def customer_country_conflicts(silver: DataFrame) -> DataFrame:
    """Customers buying under two or more countries, their countries, modal one and tie flag."""
    counts = modal.value_counts(silver.where(F.col("country").isNotNull()), ["customer_id"], "country")
    per_customer = counts.groupBy("customer_id").agg(
        F.array_sort(F.collect_list("country")).alias("countries"),
        F.max("lines").alias("_top"),
        F.min(F.struct((-F.col("lines")).alias("neg"), F.col("country").alias("v"))).getField("v").alias(
            "modal_country"
        ),
        F.collect_list("lines").alias("_counts"),
    )
    return per_customer.where(F.size("countries") >= 2).select(
        "customer_id",
        "countries",
        "modal_country",
        (F.size(F.filter("_counts", lambda c: c == F.col("_top"))) >= 2).alias("tied"),
    )


def customer_360(silver: DataFrame, rfm_country: DataFrame) -> DataFrame:
    """One profile row per scored customer: scores, first purchase, favourite product, range."""
    per_code = silver.where(F.col("stockcode").isNotNull()).groupBy("customer_id", "stockcode").agg(
        F.sum("quantity").alias("_units")
    )
    favourite = per_code.groupBy("customer_id").agg(
        F.min(F.struct((-F.col("_units")).alias("neg"), F.col("stockcode").alias("v"))).getField("v").alias(
            "favourite_stockcode"
        ),
        F.count(F.lit(1)).alias("distinct_products"),
    )
    firsts = silver.groupBy("customer_id").agg(F.min("invoicedate").alias("first_purchase"))
    return (
        rfm_country.select(
            "customer_id", "country", "recency", "frequency", "monetary", "rfm_score", "segment"
        )
        .join(firsts, "customer_id", "left")
        .join(favourite, "customer_id", "left")
        .select(
            "customer_id", "country", "recency", "frequency", "monetary", "rfm_score", "segment",
            "first_purchase", "favourite_stockcode",
            F.coalesce(F.col("distinct_products"), F.lit(0)).cast("long").alias("distinct_products"),
        )
    )


# Reference SQL (DuckDB dialect).  NET_REVENUE_SQL runs over retail_lines; the
# others over the CTEs of ``plans.gold.gold_sql``.
NET_REVENUE_SQL = """
WITH used AS (
  SELECT CAST(trunc(customer_id) AS BIGINT) AS customer_id, quantity,
         CAST(price AS DECIMAL(18,4)) AS p,
         coalesce(upper(substr(trim(invoice), 1, 1)) = 'C', false) AS cancel
  FROM retail_lines
  WHERE customer_id IS NOT NULL AND NOT isnan(customer_id) AND price > 0 AND NOT isnan(price)
    AND quantity IS NOT NULL AND quantity <> 0)
SELECT customer_id,
       CAST(coalesce(sum(CASE WHEN NOT cancel AND quantity > 0 THEN quantity * p END), 0) AS DECIMAL(38,4)) AS gross,
       CAST(coalesce(sum(CASE WHEN cancel THEN abs(quantity) * p END), 0) AS DECIMAL(38,4)) AS returned,
       CAST(coalesce(sum(CASE WHEN NOT cancel AND quantity > 0 THEN quantity * p END), 0)
            - coalesce(sum(CASE WHEN cancel THEN abs(quantity) * p END), 0) AS DECIMAL(38,4)) AS net
FROM used GROUP BY customer_id
"""
LIFETIME_SQL = """
SELECT customer_id, min(invoicedate) AS first_purchase, max(invoicedate) AS last_purchase,
       date_sub('day', min(invoicedate), max(invoicedate)) AS tenure_days,
       count(DISTINCT invoice) AS orders, count(*) AS lines, sum(quantity) AS units,
       CAST(sum(total_price) AS DECIMAL(38,4)) AS revenue,
       CASE WHEN count(DISTINCT invoice) > 0 THEN CAST(sum(total_price) AS DOUBLE) / count(DISTINCT invoice) END AS avg_order_value
FROM silver GROUP BY customer_id
"""
GAPS_SQL = """
, t AS (SELECT DISTINCT customer_id, invoicedate AS ts FROM silver WHERE invoicedate IS NOT NULL),
g AS (SELECT customer_id, ts,
             (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY customer_id ORDER BY ts))) / 86400000000.0 AS gap
      FROM t)
SELECT customer_id, count(*) AS purchases,
       CASE WHEN count(*) > 1 THEN (epoch_us(max(ts)) - epoch_us(min(ts))) / 86400000000.0 / (count(*) - 1) END AS mean_gap_days,
       CASE WHEN count(*) > 1 THEN max(gap) END AS max_gap_days
FROM g GROUP BY customer_id
"""
NEW_VS_RETURNING_SQL = """
, l AS (SELECT customer_id, date_trunc('month', invoicedate)::DATE AS month, total_price FROM silver WHERE invoicedate IS NOT NULL),
f AS (SELECT customer_id, min(month) AS first_month FROM l GROUP BY customer_id)
SELECT month, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT CASE WHEN month = first_month THEN customer_id END) AS new_customers,
       count(DISTINCT CASE WHEN month <> first_month THEN customer_id END) AS returning_customers,
       CAST(coalesce(sum(CASE WHEN month = first_month THEN total_price END), 0) AS DOUBLE) AS new_revenue,
       CAST(coalesce(sum(CASE WHEN month <> first_month THEN total_price END), 0) AS DOUBLE) AS returning_revenue
FROM l JOIN f USING (customer_id) GROUP BY month
"""
COHORT_SQL = """
, l AS (SELECT DISTINCT customer_id, date_trunc('month', invoicedate)::DATE AS month FROM silver WHERE invoicedate IS NOT NULL),
f AS (SELECT customer_id, min(month) AS cohort_month FROM l GROUP BY customer_id),
a AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS active_customers
      FROM l JOIN f USING (customer_id) GROUP BY ALL),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month)
SELECT cohort_month, months_since, cohort_size, active_customers, active_customers / cohort_size AS retention
FROM a JOIN s USING (cohort_month)
"""
PARETO_SQL = """
, o AS (SELECT customer_id, monetary,
               row_number() OVER (ORDER BY monetary DESC, customer_id) AS position,
               sum(monetary) OVER (ORDER BY monetary DESC, customer_id ROWS UNBOUNDED PRECEDING) AS cum
        FROM fact_rfm_customer),
t AS (SELECT sum(monetary) AS total FROM fact_rfm_customer)
SELECT customer_id, CAST(position AS BIGINT) AS position, CAST(monetary AS DOUBLE) AS monetary,
       CAST(cum AS DOUBLE) AS cumulative_revenue, CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       (cum - monetary) < total * 0.8 AS in_top_80
FROM o, t
"""
TOP_CUSTOMERS_BY_COUNTRY_SQL = """
SELECT country, CAST(rank AS INTEGER) AS rank, customer_id, monetary, segment FROM (
  SELECT c.country, f.customer_id, CAST(f.monetary AS DOUBLE) AS monetary, f.segment,
         row_number() OVER (PARTITION BY c.country ORDER BY f.monetary DESC, f.customer_id) AS rank
  FROM fact_rfm_customer f LEFT JOIN dim_customer c USING (customer_id))
WHERE rank <= 3
"""
COUNTRY_CONFLICTS_SQL = """
, c AS (SELECT customer_id, country, count(*) AS n FROM silver WHERE country IS NOT NULL GROUP BY ALL)
SELECT customer_id, list_sort(list(country)) AS countries,
       arg_min(country, (-n, country)) AS modal_country,
       count(*) FILTER (WHERE n = (SELECT max(n) FROM c c2 WHERE c2.customer_id = c.customer_id)) >= 2 AS tied
FROM c GROUP BY customer_id HAVING count(*) >= 2
"""
CUSTOMER_360_SQL = """
, fav AS (SELECT customer_id, arg_min(stockcode, (-u, stockcode)) AS favourite_stockcode, count(*) AS distinct_products
          FROM (SELECT customer_id, stockcode, sum(quantity) AS u FROM silver WHERE stockcode IS NOT NULL GROUP BY ALL)
          GROUP BY customer_id),
fp AS (SELECT customer_id, min(invoicedate) AS first_purchase FROM silver GROUP BY customer_id)
SELECT r.customer_id, r.country, r.recency, r.frequency, r.monetary, r.rfm_score, r.segment,
       fp.first_purchase, fav.favourite_stockcode, coalesce(fav.distinct_products, 0) AS distinct_products
FROM rfm_with_country r LEFT JOIN fp USING (customer_id) LEFT JOIN fav USING (customer_id)
"""
