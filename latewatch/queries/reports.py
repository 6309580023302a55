"""Queries that report late deliveries by location and time."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from latewatch.functions.dates import WEEKDAYS
from latewatch.operators import hotspots, lanes, promises, reports
from latewatch.operators.features import feature_table
from latewatch.operators.orders import LABEL
from latewatch.operators.reports import ViewFilter
from latewatch.plans import reporting
from latewatch.plans.feature_store import store_feature_table
from latewatch.queries.inputs import (
    create_temp_run_folder,
    read_features,
    read_outcomes,
)
from latewatch.sources.catalog import Sources, read_table, read_tables
from latewatch.sources.schemas import CUSTOMERS, GEOLOCATION, ORDERS

# Monday-to-Friday purchases in peak months with a shipping distance of at most 1,000 km.
PEAK_SEASON_VIEW = ViewFilter(
    months=("Feb", "Mar", "Nov", "Dec"), weekdays=WEEKDAYS[:5], max_km=1000.0
)

# Timestamp of the orders export; orders with an earlier promised delivery date count as due.
EXPORTED_AT = datetime.datetime(2025, 1, 1)


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available report filter values: months, weekdays, states and maximum distance."""
    return reports.filter_domains(read_features(spark, data_dir))


def filtered_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the orders that match the peak-season filter."""
    filtered_df = PEAK_SEASON_VIEW.apply(read_features(spark, data_dir))
    return filtered_df.select(
        "order_id", "month", "day_of_week", "distance_km", "delay_days", LABEL
    )


def risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table and all reports for its peak-season view, and return the combined metrics."""
    run = create_temp_run_folder(spark)
    store_feature_table(read_features(spark, data_dir), run)
    return reporting.risk_report(run, PEAK_SEASON_VIEW, f"{run.folder}/reports")


def delivery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order count, late rate, and mean and median transit days, with display labels."""
    return reports.delivery_kpis(read_outcomes(spark, data_dir))


def delay_rate_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late rate by purchase weekday."""
    return reports.delay_rate_by_weekday(read_outcomes(spark, data_dir))


def delay_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal late rate by purchase month."""
    return reports.delay_rate_by_month(read_outcomes(spark, data_dir))


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of transit time with 50 equal-width bins."""
    return reports.delay_histogram(read_outcomes(spark, data_dir))


def delay_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each state's late-order delays by stage: approval, handling and carrier transit."""
    return reports.delay_by_stage(read_outcomes(spark, data_dir))


def distance_delay_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of 5,000 orders for plotting distance against transit time."""
    return reports.distance_delay_sample(read_features(spark, data_dir))


def distance_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of distance with transit time and lateness, overall and by month."""
    return reports.distance_delay_correlation(read_features(spark, data_dir))


def risk_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate late rate and transit time for every combination of month, weekday and distance band."""
    return reports.risk_cube(read_features(spark, data_dir))


def seller_catchment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order volume, reach and late rate for each seller's catchment (where it is the nearest seller)."""
    sources = Sources.read(spark, data_dir)
    features_df = feature_table(
        sources, details=("proxy_seller_id", "customer_unique_id")
    )
    return reports.seller_catchment_risk(features_df, sources.sellers)


def sla_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report SLA breaches by state and month, including undelivered orders, with a year-over-year comparison."""
    return promises.sla_report(
        *read_tables(spark, data_dir, ORDERS, CUSTOMERS), EXPORTED_AT
    )


def late_delivery_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and rank contiguous areas with statistically significant clusters of late deliveries."""
    return hotspots.late_delivery_hotspots(
        read_outcomes(spark, data_dir), read_table(spark, data_dir, GEOLOCATION)
    )


def top_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 12 shipping lanes by order count."""
    return lanes.top_lanes(read_features(spark, data_dir))


def top_lane_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders on the top 12 lanes, for drilling down from a cell of the lane report."""
    orders_df = lanes.top_lane_orders(read_features(spark, data_dir))
    return orders_df.select(
        "order_id",
        "shipping_lane",
        "lane_rank",
        "distance_band",
        "late_days_vs_estimate",
        LABEL,
    )


def lane_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late rate, mean lateness and order volume by distance band for the top 12 lanes."""
    return lanes.lane_risk(read_features(spark, data_dir))


def lane_risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot lane risk into a lane-by-distance-band matrix for each metric."""
    return lanes.lane_risk_matrix(read_features(spark, data_dir))


def lane_heatmap_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the display label for each cell of the lane matrix."""
    return lanes.lane_heatmap_labels(read_features(spark, data_dir))


def lane_rolling_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lane's late rate over a trailing 28-day window to detect service drift."""
    return lanes.rolling_late_rate(read_features(spark, data_dir))


def lane_transit_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail transit time quantiles per lane to inform promised lead times."""
    return lanes.approximate_transit_quantiles(read_features(spark, data_dir))
