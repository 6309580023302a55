"""Delivery performance reports over the feature table or a filtered subset of it."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.functions.dates import (
    MONTHS,
    SECONDS_PER_DAY,
    WEEKDAYS,
    days_between,
    month_name,
    seconds_between,
    weekday_name,
)
from latewatch.functions.decisions import delay_label
from latewatch.functions.geo import UNKNOWN_BAND
from latewatch.functions.numbers import format_fixed_point, percentage, seeded_hash
from latewatch.operators.medians import exact_medians, subtotal_medians
from latewatch.operators.orders import LABEL
from latewatch.session import create_local_dataframe
from latewatch.sources.schemas import (
    APPROVED_AT,
    DELIVERED_AT,
    SHIPPED_AT,
    PURCHASED_AT,
)
from latewatch.sources.scratch import materialize

# Delivery stages mapped to their start and end timestamp columns.
STAGES = {
    "approval": (PURCHASED_AT, APPROVED_AT),
    "handling": (APPROVED_AT, SHIPPED_AT),
    "carriage": (SHIPPED_AT, DELIVERED_AT),
}

ALL = "ALL"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


def order_count() -> Column:
    """Return an aggregate expression for the number of orders."""
    return F.count("*").alias("orders")


def delayed_rate() -> Column:
    """Return an aggregate expression for the percentage of late orders."""
    return percentage(F.sum(LABEL), F.count("*")).alias("delayed_rate")


@dataclass(frozen=True)
class ViewFilter:
    """Filter criteria for a report. An empty list matches no rows, and null distances are always excluded."""

    months: Sequence[str] = MONTHS
    weekdays: Sequence[str] = WEEKDAYS
    min_km: float = 0.0
    max_km: float = math.inf

    def apply(self, features: DataFrame) -> DataFrame:
        """Filter orders by month, weekday and distance range (inclusive)."""
        return features.filter(
            F.col("month").isin(list(self.months))
            & F.col("day_of_week").isin(list(self.weekdays))
            & F.col("distance_km").between(self.min_km, self.max_km)
        )


def filter_domains(features: DataFrame) -> DataFrame:
    """Return a single row with the available values for each report filter."""

    def collect_in_calendar_order(names: Sequence[str], column: str) -> Column:
        return F.array_intersect(F.lit(list(names)), F.collect_set(column))

    grouped = features.groupBy(
        "month", "day_of_week", "customer_state", "proxy_seller_state"
    )
    return grouped.agg(F.max("distance_km").alias("km")).agg(
        collect_in_calendar_order(MONTHS, "month").alias("months"),
        collect_in_calendar_order(WEEKDAYS, "day_of_week").alias("weekdays"),
        F.sort_array(F.collect_set("customer_state")).alias("customer_states"),
        F.sort_array(F.collect_set("proxy_seller_state")).alias("seller_states"),
        F.max("km").alias("max_distance_km"),
    )


def delivery_kpis(features: DataFrame) -> DataFrame:
    """Return a single row of delivery KPIs. The day metrics measure transit time, not lateness."""
    transit_counts = features.groupBy("delay_days").agg(
        order_count(), F.sum(LABEL).alias("late")
    )
    transit_counts = materialize(transit_counts, "transit-times")
    median = exact_medians(
        transit_counts, [], {"median_days": F.col("delay_days")}, weight="orders"
    )
    kpis = transit_counts.agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        percentage(F.sum("late"), F.sum("orders")).alias("delayed_pct"),
        (F.sum(F.col("delay_days") * F.col("orders")) / F.sum("orders")).alias(
            "avg_days"
        ),
    )
    return kpis.select(
        "*",
        median.scalar().alias("median_days"),
        F.concat(format_fixed_point(F.col("delayed_pct"), 2), F.lit("%")).alias(
            "delayed_text"
        ),
        F.format_number("orders", 0).alias("orders_text"),
    )


def delay_rate_by_weekday(features: DataFrame) -> DataFrame:
    """Return the delay rate for each of the seven purchase weekdays, or null for a day with no orders."""
    rates = features.groupBy((F.weekday(PURCHASED_AT) + 1).alias("day_num")).agg(
        order_count(), delayed_rate()
    )
    all_weekdays = features.sparkSession.range(1, len(WEEKDAYS) + 1, numPartitions=1)
    return (
        all_weekdays.select(F.col("id").cast("int").alias("day_num"))
        .join(rates, "day_num", "left")
        .select(
            weekday_name(F.col("day_num")).alias("day_of_week"),
            "day_num",
            "orders",
            "delayed_rate",
        )
        .fillna({"orders": 0})
    )


def delay_rate_by_month(features: DataFrame) -> DataFrame:
    """Return the delay rate for each calendar month that has purchases, aggregated across years."""
    rates = features.groupBy(F.month(PURCHASED_AT).alias("month_num")).agg(
        order_count(), delayed_rate()
    )
    return rates.select(
        "month_num",
        month_name(F.col("month_num")).alias("month"),
        "orders",
        "delayed_rate",
    )


def delay_histogram(features: DataFrame, bins: int = 50) -> DataFrame:
    """Count orders in equal-width bins of transit time. Only the last bin includes its upper edge.

    Binning uses integer microseconds, so rounding cannot put a value on an edge into the wrong bin.
    """
    spark = features.sparkSession
    micros = (seconds_between(PURCHASED_AT, DELIVERED_AT) * MICROS_PER_SECOND).cast(
        "long"
    )
    transit_counts = materialize(
        features.groupBy(micros.alias("micros")).agg(order_count()), "transit-times"
    )
    min_micros, max_micros = transit_counts.agg(
        F.min("micros"), F.max("micros")
    ).first()
    if min_micros is None:
        return create_local_dataframe(
            spark, [], "bin int, lo double, hi double, orders bigint"
        )
    if min_micros == max_micros:
        min_micros, max_micros = (
            min_micros - MICROS_PER_DAY // 2,
            max_micros + MICROS_PER_DAY // 2,
        )
    span = max_micros - min_micros

    def bin_edge(index: Column) -> Column:
        return (min_micros + index.cast("double") * span / bins) / MICROS_PER_DAY

    offset = (F.col("micros") - min_micros).cast(
        "long" if span * bins < 2**63 else "decimal(20,0)"
    )
    bin_number = F.least(
        F.call_function("div", offset * bins, F.lit(span)) + 1, F.lit(bins)
    )
    bin_counts = transit_counts.groupBy(bin_number.alias("id")).agg(
        F.sum("orders").alias("orders")
    )
    all_bins = (
        spark.range(1, bins + 1, numPartitions=1)
        .join(bin_counts, "id", "left")
        .fillna({"orders": 0})
    )
    return all_bins.select(
        F.col("id").cast("int").alias("bin"),
        bin_edge(F.col("id") - 1).alias("lo"),
        bin_edge(F.col("id")).alias("hi"),
        "orders",
    )


def delay_by_stage(features: DataFrame) -> DataFrame:
    """Compare the average duration of each delivery stage for late and on-time orders, per customer state.

    An order is included in a stage only if both timestamps are non-null and the duration is non-negative.
    """
    stages = [
        F.struct(F.lit(name).alias("stage"), days_between(*bounds).alias("days"))
        for name, bounds in STAGES.items()
    ]
    durations = features.select(
        "customer_state", LABEL, F.inline(F.array(*stages))
    ).filter(F.col("days") >= 0)
    on_time_days, late_days = (
        F.avg(F.when(F.col(LABEL) == label, F.col("days"))) for label in (0, 1)
    )
    return durations.groupBy("customer_state", "stage").agg(
        order_count(),
        F.sum(LABEL).alias("late_orders"),
        on_time_days.alias("on_time_days"),
        late_days.alias("late_days"),
        (late_days - on_time_days).alias("days_lost"),
    )


def distance_delay_sample(
    features: DataFrame, size: int = 5000, seed: int = 42
) -> DataFrame:
    """Deterministically sample the `size` orders with the smallest seeded hashes, or all if there are fewer."""
    points = features.select(
        "order_id",
        "distance_km",
        "delay_days",
        LABEL,
        delay_label(F.col(LABEL)).alias("label"),
    )
    return points.orderBy(seeded_hash("order_id", seed), "order_id").limit(size)


def risk_cube(features: DataFrame) -> DataFrame:
    """Aggregate delay rate and transit time over a cube of month, weekday and distance band."""
    dimensions = ["month", "day_of_week", "distance_band"]
    facts = features.select(*dimensions, "delay_days", LABEL).fillna(
        {"distance_band": UNKNOWN_BAND}
    )
    facts = materialize(facts, "cube-facts")

    def expand_grouping_sets(df: DataFrame, *value_columns: str) -> DataFrame:
        choices = [(F.col(name), F.lit(ALL).alias(name)) for name in dimensions]
        return df.select(
            F.inline(F.array(*[F.struct(*keys) for keys in product(*choices)])),
            *value_columns,
        )

    base_aggregates = facts.groupBy(*dimensions).agg(
        order_count(), F.sum(LABEL).alias("late"), F.sum("delay_days").alias("days")
    )
    totals = (
        expand_grouping_sets(base_aggregates, "orders", "late", "days")
        .groupBy(*dimensions)
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("late").alias("late_orders"),
            percentage(F.sum("late"), F.sum("orders")).alias("delayed_rate"),
            (F.sum("days") / F.sum("orders")).alias("avg_days"),
        )
    )
    medians = subtotal_medians(facts, dimensions, "delay_days", expand_grouping_sets)
    return totals.join(medians.withColumnRenamed("median", "median_days"), dimensions)


def seller_catchment_risk(features: DataFrame, sellers: DataFrame) -> DataFrame:
    """Aggregate orders by their nearest seller, including sellers with no orders."""
    catchments = (
        features.filter(F.col("proxy_seller_id").isNotNull())
        .groupBy(F.col("proxy_seller_id").alias("seller_id"))
        .agg(
            order_count(),
            F.count_distinct("customer_unique_id").alias("buyers"),
            delayed_rate(),
            F.avg("distance_km").alias("avg_distance_km"),
            F.max("distance_km").alias("max_distance_km"),
        )
    )
    all_sellers = sellers.select("seller_id", "seller_state").join(
        catchments, "seller_id", "left"
    )
    return all_sellers.fillna({"orders": 0, "buyers": 0})


def distance_delay_correlation(features: DataFrame) -> DataFrame:
    """Compute the correlation of distance with transit time and with lateness, per month and overall."""
    km_col = "distance_km"

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    def correlation(column: str) -> Column:
        pearson = F.try_divide(
            F.covar_pop(km_col, column), F.stddev_pop(km_col) * F.stddev_pop(column)
        )
        return F.when(has_variance(km_col) & has_variance(column), pearson)

    by_month = features.filter(F.col(km_col).isNotNull()).rollup("month")
    return by_month.agg(
        order_count(),
        correlation("delay_days").alias("corr_transit"),
        correlation(LABEL).alias("corr_late"),
        F.when(
            has_variance(km_col),
            F.try_divide(100 * F.covar_pop(km_col, "delay_days"), F.var_pop(km_col)),
        ).alias("days_per_100_km"),
    ).fillna({"month": ALL})
