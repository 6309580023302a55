"""Queries for feature engineering, dataset splitting and preprocessing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latewatch.learning import encoding
from latewatch.learning.encoding import Encoder
from latewatch.learning.feature_sets import WITH_DISTANCE
from latewatch.operators import splits
from latewatch.operators.features import DETAIL_COLUMNS, FeatureBuilder
from latewatch.operators.holidays import default_calendar, with_purchase_calendar
from latewatch.operators.orders import LABEL
from latewatch.operators.splits import TRAIN, filter_splits
from latewatch.plans import feature_store
from latewatch.queries.inputs import (
    create_temp_run_folder,
    read_features,
    read_outcomes,
)
from latewatch.session import create_local_dataframe
from latewatch.sources.catalog import Sources, read_table, read_tables
from latewatch.sources.schemas import (
    APPROVED_AT,
    HOLIDAYS,
    ORDER_UPDATES,
    ORDERS,
    PURCHASED_AT,
)

DURATION_COLUMNS = ("delay_days", "late_days_vs_estimate", "promised_lead_days")


def order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive transit time, lateness, promised lead time and the late label for each valid order."""
    return read_outcomes(spark, data_dir).select(
        "order_id", "customer_state", *DURATION_COLUMNS, LABEL
    )


def purchase_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive weekday, month, hour, weekend and holiday features from each order's purchase time."""
    calendar_features_df = with_purchase_calendar(
        *read_tables(spark, data_dir, ORDERS, HOLIDAYS)
    )
    return calendar_features_df.select(
        "order_id",
        "day_of_week",
        "month",
        "month_num",
        "purchase_hour",
        "is_weekend",
        "is_holiday",
    )


def national_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the default holiday calendar for the purchase years, used when the input has no calendar."""
    return default_calendar(read_table(spark, data_dir, ORDERS)).select(
        "holiday_date", "holiday_name"
    )


def base_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join delivered orders to their customer's coordinates and nearest seller."""
    sources = Sources.read(spark, data_dir)
    return FeatureBuilder.build(sources).base_table(sources.orders)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the label and all features for each valid order, and return the stored table."""
    return feature_store.store_feature_table(
        read_features(spark, data_dir, *DETAIL_COLUMNS), create_temp_run_folder(spark)
    )


def feature_table_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full feature table to CSV and read back representative columns of each type."""
    export = feature_store.export_feature_table(
        read_features(spark, data_dir, *DETAIL_COLUMNS),
        create_temp_run_folder(spark).folder,
    )
    location_columns = (
        "customer_zip_code_prefix",
        "customer_city",
        "proxy_seller_state",
        "distance_km",
        "distance_band",
    )
    return export.read().select(
        "order_id", PURCHASED_AT, APPROVED_AT, *location_columns, LABEL
    )


def refresh_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table, then merge order updates incrementally to avoid a full rebuild."""
    updates_df = read_table(spark, data_dir, ORDER_UPDATES)
    refreshed_df = feature_store.refresh_feature_table(
        Sources.read(spark, data_dir), updates_df, create_temp_run_folder(spark)
    )
    route_columns = ("distance_km", "proxy_seller_id", "route_pair", "distance_band")
    return refreshed_df.select(
        "order_id",
        "customer_id",
        *DURATION_COLUMNS,
        LABEL,
        "is_holiday",
        *route_columns,
    )


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the label and the 14 model inputs, none of which leaks the target."""
    return WITH_DISTANCE.select(read_features(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number valid orders by purchase time, assigning the earliest 80% to train and the rest to test."""
    return splits.chronological_split(
        read_outcomes(spark, data_dir).select("order_id", PURCHASED_AT)
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split valid orders 64/16/20 with exact split sizes, stratified by label."""
    return splits.stratified_split(
        read_outcomes(spark, data_dir).select("order_id", LABEL)
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that correct the class imbalance in the stratified training split."""
    class_counts = splits.compute_split_sizes(read_outcomes(spark, data_dir))[TRAIN]
    weight_rows = zip(
        (0, 1),
        class_counts,
        class_counts.balanced_weights,
        class_counts.boosting_weights,
        strict=True,
    )
    return create_local_dataframe(
        spark,
        weight_rows,
        f"{LABEL} int, orders bigint, balanced_weight double, boosting_weight double",
    )


def _split_inputs_chronologically(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.chronological_split(
        WITH_DISTANCE.select(read_features(spark, data_dir), PURCHASED_AT)
    )


def numeric_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the imputation value, centre and scale of each numeric feature on the earliest 80% of orders."""
    return encoding.fit_numeric_scaling(
        filter_splits(_split_inputs_chronologically(spark, data_dir), TRAIN),
        WITH_DISTANCE.numeric,
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the imputation value and one-hot indices of each categorical feature on the earliest 80% of orders."""
    return encoding.build_category_vocabulary(
        filter_splits(_split_inputs_chronologically(spark, data_dir), TRAIN),
        WITH_DISTANCE.categorical,
    )


def encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all valid orders with an encoder fitted on the training split only."""
    inputs_df = _split_inputs_chronologically(spark, data_dir)
    encoded_df = Encoder.fit(filter_splits(inputs_df, TRAIN), WITH_DISTANCE).encode(
        inputs_df, WITH_DISTANCE.numeric
    )
    return encoded_df.select("order_id", "split", *WITH_DISTANCE.numeric, "hot_slots")
