"""The rules that decide which bronze lines are valid sales.

Rules are applied in a fixed order so that every removed row has exactly one
reason: no customer, bad quantity, bad price, cancelled invoice.  NULL fails
every numeric test, and NaN is guarded explicitly because ``NaN > 0`` is true
in Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketflow import schemas

# Invoices whose text starts with this exact prefix are cancellations
# (case-sensitive and untrimmed).
CANCELLATION_PREFIX = "C"

# Reasons, in the order the rules are tested.
NO_CUSTOMER = "no_customer"
BAD_QUANTITY = "bad_quantity"
BAD_PRICE = "bad_price"
CANCELLED = "cancelled"
REASONS = (NO_CUSTOMER, BAD_QUANTITY, BAD_PRICE, CANCELLED)


def has_customer(customer_id: Column | None = None) -> Column:
    c = F.col("customer_id") if customer_id is None else customer_id
    return F.coalesce(c.isNotNull() & ~F.isnan(c), F.lit(False))


def positive_quantity(quantity: Column | None = None) -> Column:
    q = F.col("quantity") if quantity is None else quantity
    return F.coalesce(q > 0, F.lit(False))


def positive_price(price: Column | None = None) -> Column:
    p = F.col("price") if price is None else price
    return F.coalesce((p > 0) & ~F.isnan(p), F.lit(False))


def is_cancellation(invoice: Column | None = None, prefix: str = CANCELLATION_PREFIX) -> Column:
    """Exact-prefix cancellation test; a NULL invoice is not a cancellation."""
    i = F.col("invoice") if invoice is None else invoice
    return F.coalesce(i.startswith(prefix), F.lit(False))


def is_loose_cancellation(invoice: Column | None = None) -> Column:
    """Cancellation test tolerant of spelling: trimmed text starting with C or c."""
    i = F.col("invoice") if invoice is None else invoice
    return F.coalesce(F.upper(F.substring(F.trim(i), 1, 1)) == F.lit("C"), F.lit(False))


def removal_reason(prefix: str = CANCELLATION_PREFIX) -> Column:
    """First failing rule of a bronze row, NULL when the row is a valid sale."""
    return (
        F.when(~has_customer(), F.lit(NO_CUSTOMER))
        .when(~positive_quantity(), F.lit(BAD_QUANTITY))
        .when(~positive_price(), F.lit(BAD_PRICE))
        .when(is_cancellation(prefix=prefix), F.lit(CANCELLED))
    )


def is_valid_sale(prefix: str = CANCELLATION_PREFIX) -> Column:
    """Filter condition keeping valid sales.

    Written as plain comparisons so that Parquet receives them as pushed
    filters (a NULL comparison drops the row in a filter, as required); only
    the cancellation test needs its NULL made explicit, since a NULL invoice
    stays.
    """
    c, q, p = F.col("customer_id"), F.col("quantity"), F.col("price")
    return (
        c.isNotNull()
        & ~F.isnan(c)
        & (q > 0)
        & (p > 0)
        & ~F.isnan(p)
        & ~is_cancellation(prefix=prefix)
    )


def exact_price(price: Column | None = None, scale: int = 4) -> Column:
    """Unit price as an exact decimal, rounded half up to ``scale`` places."""
    p = F.col("price") if price is None else price
    return p.cast(f"decimal(18,{scale})")


def exact_amount(quantity: Column, price: Column, scale: int = 4) -> Column:
    """quantity x price, exact and unrounded, as decimal(38, scale)."""
    return (quantity.cast("decimal(20,0)") * price).cast(f"decimal(38,{scale})")


def whole_customer_id(customer_id: Column | None = None) -> Column:
    """Customer number held as a float, truncated to a whole number."""
    c = F.col("customer_id") if customer_id is None else customer_id
    return c.cast("bigint")


__all__ = [
    "CANCELLATION_PREFIX",
    "REASONS",
    "has_customer",
    "positive_quantity",
    "positive_price",
    "is_cancellation",
    "is_loose_cancellation",
    "removal_reason",
    "is_valid_sale",
    "exact_price",
    "exact_amount",
    "whole_customer_id",
    "schemas",
]
