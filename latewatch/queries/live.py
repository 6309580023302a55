"""Queries that replay a stored feed through a streaming job and return the final output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latewatch.learning.logistic import fit_logistic
from latewatch.operators.features import FeatureBuilder
from latewatch.operators.geocoding import SellerProxy
from latewatch.plans.training import train_and_save_model
from latewatch.queries.inputs import create_temp_run_folder
from latewatch.session import run_concurrently
from latewatch.sources.catalog import Sources, read_table, read_tables
from latewatch.sources.schemas import (
    CUSTOMERS,
    GEOLOCATION,
    ORDER_UPDATES,
    ORDERS,
    SELLERS,
)
from latewatch.streaming.feeds import Feed, replay_as_feed
from latewatch.streaming.model_quality import ModelQualityMonitor
from latewatch.streaming.monitors import create_daily_monitor, create_lane_monitor
from latewatch.streaming.orders import OrderUpserter, OverdueOrderMonitor
from latewatch.streaming.zip_lookup import ZipLookupStream


def _replay_order_updates(spark: SparkSession, data_dir: str) -> Feed:
    return replay_as_feed(
        read_table(spark, data_dir, ORDER_UPDATES), arrival="received_at"
    )


def merge_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each micro-batch of the change feed into a stored copy of the orders table."""
    upserter = OrderUpserter(spark, create_temp_run_folder(spark).folder)
    upserter.start(
        read_table(spark, data_dir, ORDERS), _replay_order_updates(spark, data_dir)
    ).awaitTermination()
    return upserter.result.read()


def overdue_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of open orders that are past their promised delivery date."""
    monitor = OverdueOrderMonitor(spark, create_temp_run_folder(spark).folder)
    monitor.start(
        read_table(spark, data_dir, ORDERS), _replay_order_updates(spark, data_dir)
    ).awaitTermination()
    return monitor.result.read()


def daily_late_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the feed's delivery count and late rate by day and customer state."""
    monitor = create_daily_monitor(
        read_table(spark, data_dir, CUSTOMERS), create_temp_run_folder(spark).folder
    )
    monitor.start(_replay_order_updates(spark, data_dir)).awaitTermination()
    return monitor.result.read().select(
        *monitor.keys, "orders", "late_orders", "delayed_rate"
    )


def lane_risk_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the feed's late rate and mean lateness by shipping lane and distance band."""
    customers_df, sellers_df, geolocation_df = read_tables(
        spark, data_dir, CUSTOMERS, SELLERS, GEOLOCATION
    )
    seller_proxy, feed = run_concurrently(
        spark,
        lambda: SellerProxy.build(customers_df, sellers_df, geolocation_df),
        lambda: _replay_order_updates(spark, data_dir),
    )
    monitor = create_lane_monitor(
        customers_df, seller_proxy, create_temp_run_folder(spark).folder
    )
    monitor.start(feed).awaitTermination()
    return monitor.result.read().select(
        *monitor.keys, "orders", "delayed_rate", "avg_late_days"
    )


def model_quality_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed's open orders and track the logistic model's weekly performance against actual outcomes."""
    sources = Sources.read(spark, data_dir)
    run = create_temp_run_folder(spark)
    builder, feed = run_concurrently(
        spark,
        lambda: FeatureBuilder.build(sources),
        lambda: _replay_order_updates(spark, data_dir),
    )
    train_and_save_model(
        builder.feature_table(sources.orders, details=()),
        fit_logistic,
        run.model_bundle.folder,
    )
    monitor = ModelQualityMonitor(
        builder, sources.orders, run.model_bundle.folder, run.folder
    )
    monitor.start(feed).awaitTermination()
    return monitor.result.read().drop("probabilities")


def geo_by_zip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the ZIP lookup from micro-batches of geolocation records."""
    stream = ZipLookupStream(spark, create_temp_run_folder(spark).folder)
    stream.start(
        replay_as_feed(read_table(spark, data_dir, GEOLOCATION))
    ).awaitTermination()
    return stream.result.read()
