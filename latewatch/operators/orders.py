"""Order validity filters and delivery outcome columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.functions.dates import days_between
from latewatch.operators.joins import join_lookup
from latewatch.sources.schemas import DELIVERED_AT, ESTIMATED_DELIVERY_AT, PURCHASED_AT

LABEL = "is_delayed"

# Statuses of an open order, in lifecycle order.
OPEN_STATUSES = ("created", "approved", "invoiced", "processing", "shipped")


def is_delivered() -> Column:
    """Check whether the order status is exactly 'delivered'."""
    return F.col("order_status") == "delivered"


def is_open() -> Column:
    """Check whether the order is still in progress."""
    return F.col("order_status").isin(*OPEN_STATUSES)


def has_timestamps() -> Column:
    """Check whether the purchase, delivery and estimated delivery timestamps are all non-null."""
    return (
        F.col(PURCHASED_AT).isNotNull()
        & F.col(DELIVERED_AT).isNotNull()
        & F.col(ESTIMATED_DELIVERY_AT).isNotNull()
    )


def has_valid_estimate() -> Column:
    """Check whether the estimated delivery is at or after the purchase; null if either timestamp is missing."""
    return F.col(ESTIMATED_DELIVERY_AT) >= F.col(PURCHASED_AT)


def has_valid_transit() -> Column:
    """Check whether the delivery is at or after the purchase; null if either timestamp is missing."""
    return F.col(DELIVERED_AT) >= F.col(PURCHASED_AT)


def has_outcome() -> Column:
    """Check whether the order was delivered and has valid timestamps."""
    return is_delivered() & has_valid_transit() & has_valid_estimate()


def outcome_columns() -> dict[str, Column]:
    """Return the duration columns and the late-delivery label. `delay_days` is transit time, not lateness."""
    return {
        "delay_days": days_between(PURCHASED_AT, DELIVERED_AT),
        "late_days_vs_estimate": days_between(ESTIMATED_DELIVERY_AT, DELIVERED_AT),
        "promised_lead_days": days_between(PURCHASED_AT, ESTIMATED_DELIVERY_AT),
        LABEL: (F.col(DELIVERED_AT) > F.col(ESTIMATED_DELIVERY_AT)).cast("int"),
    }


def order_outcomes(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join orders with a valid outcome to customers with a non-null state, and add the outcome columns."""
    valid_customers = customers.filter(F.col("customer_state").isNotNull())
    valid_orders = join_lookup(
        orders.filter(has_outcome()),
        valid_customers,
        ["customer_id"],
        spread_by="order_id",
        how="inner",
    )
    return valid_orders.withColumns(outcome_columns())


def order_exclusions(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the orders excluded by `order_outcomes`, each with the first matching exclusion reason."""
    customer_lookup = customers.select(
        "customer_id", "customer_state", F.lit(True).alias("has_account")
    )
    reason = (
        F.when(~is_delivered().eqNullSafe(True), "not_delivered")
        .when(~has_timestamps(), "missing_timestamp")
        .when(F.col("has_account").isNull(), "unknown_customer")
        .when(F.col("customer_state").isNull(), "missing_state")
        .when(~has_valid_transit(), "negative_transit")
        .when(~has_valid_estimate(), "negative_lead")
    )
    joined_df = join_lookup(
        orders, customer_lookup, ["customer_id"], spread_by="order_id"
    )
    return joined_df.select("order_id", "order_status", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )
