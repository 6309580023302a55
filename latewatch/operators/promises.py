"""Delivery SLA breach reporting, including overdue orders that are still undelivered."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.numbers import format_fixed_point, percentage
from latewatch.operators.joins import join_lookup
from latewatch.operators.medians import exact_medians
from latewatch.operators.orders import (
    LABEL,
    has_outcome,
    has_valid_estimate,
    is_open,
    outcome_columns,
)
from latewatch.sources.schemas import ESTIMATED_DELIVERY_AT
from latewatch.sources.scratch import materialize

GROUP_KEYS = ["customer_state", "due_month"]


def sla_report(
    orders: DataFrame, customers: DataFrame, cutoff: datetime.datetime
) -> DataFrame:
    """Report the SLA breach rate and its year-over-year change by state and due month, for orders due before `cutoff`.

    An order breaches the SLA if it was delivered late or is still open. Transit times cover delivered orders only.
    """
    is_due = F.col(ESTIMATED_DELIVERY_AT) < F.lit(cutoff.isoformat()).cast(
        "timestamp_ntz"
    )
    due_orders = orders.filter(
        is_due & (has_outcome() | is_open() & has_valid_estimate())
    )
    customer_states = customers.select("customer_id", "customer_state").dropna()
    outcome_cols = outcome_columns()
    facts = join_lookup(
        due_orders, customer_states, ["customer_id"], spread_by="order_id", how="inner"
    ).select(
        "customer_state",
        F.trunc(F.col(ESTIMATED_DELIVERY_AT).cast("date"), "month").alias("due_month"),
        *[
            F.when(has_outcome(), outcome_cols[name]).alias(name)
            for name in (LABEL, "delay_days")
        ],
    )
    facts = materialize(facts, "due-orders")

    late_count = F.count_if(F.col(LABEL) == 1)
    open_count = F.count_if(F.col(LABEL).isNull())
    totals = facts.groupBy(*GROUP_KEYS).agg(
        F.count("*").alias("due_orders"),
        late_count.alias("late_orders"),
        open_count.alias("open_orders"),
        percentage(late_count + open_count, F.count("*")).alias("breach_pct"),
        F.avg("delay_days").alias("avg_days"),
    )
    totals = materialize(totals, "promise-totals")
    prior_year = totals.select(
        "customer_state", F.add_months("due_month", 12), "breach_pct"
    ).toDF(*GROUP_KEYS, "before")
    medians = exact_medians(facts, GROUP_KEYS, {"median_days": F.col("delay_days")})
    duration_cols = ("avg_days", "median_days")
    return (
        totals.join(prior_year, GROUP_KEYS, "left")
        .join(medians, GROUP_KEYS, "left")
        .select(
            *totals.drop("avg_days").columns,
            (F.col("breach_pct") - F.col("before")).alias("change_on_year"),
            *duration_cols,
            *[
                format_fixed_point(F.col(name), 2).alias(f"{name}_text")
                for name in duration_cols
            ],
        )
    )
