"""Queries that validate, enrich and score what-if shipment requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.learning.feature_sets import ROUTE_INPUTS, WITH_DISTANCE
from latewatch.learning.logistic import fit_logistic
from latewatch.operators import scenarios
from latewatch.operators.drift import compute_input_drift
from latewatch.operators.features import FeatureBuilder
from latewatch.operators.geocoding import with_nearest_seller_distance
from latewatch.operators.scenarios import DEFAULTS, Gazetteer, OrderHistory, validate
from latewatch.operators.splits import TRAIN, chronological_split, filter_splits
from latewatch.plans import scoring
from latewatch.plans.feature_store import store_feature_table
from latewatch.plans.scoring import ScenarioScorer
from latewatch.plans.support import store_gazetteer, store_order_history
from latewatch.plans.training import train_and_save_model
from latewatch.queries.inputs import create_temp_run_folder, read_features
from latewatch.session import run_concurrently
from latewatch.sources.catalog import Sources, read_table
from latewatch.sources.schemas import PURCHASED_AT, SCENARIO_REQUESTS
from latewatch.sources.scratch import materialize
from latewatch.streaming.feeds import replay_as_feed
from latewatch.streaming.scoring import ScoringStream


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCENARIO_REQUESTS)


def _read_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate(_requests(spark, data_dir).distinct())


def _build_lookups(
    spark: SparkSession, data_dir: str
) -> list[Gazetteer | OrderHistory]:
    sources = Sources.read(spark, data_dir)
    builder = FeatureBuilder.build(sources)
    return run_concurrently(
        spark,
        lambda: Gazetteer.build(sources.geolocation, builder.proxy.geocoder.states),
        lambda: OrderHistory.build(builder.feature_table(sources.orders, details=())),
    )


def _build_logistic_scorer(spark: SparkSession, data_dir: str) -> ScenarioScorer:
    """Write features, lookups and a logistic model to a run folder, and load a scorer from it."""
    sources = Sources.read(spark, data_dir)
    run = create_temp_run_folder(spark)
    builder = FeatureBuilder.build(sources)
    features_df, _ = run_concurrently(
        spark,
        lambda: store_feature_table(
            builder.feature_table(sources.orders, details=()), run
        ),
        lambda: store_gazetteer(
            sources.geolocation, run, builder.proxy.geocoder.states
        ),
    )
    run_concurrently(
        spark,
        lambda: train_and_save_model(
            features_df, fit_logistic, run.model_bundle.folder
        ),
        lambda: store_order_history(run),
    )
    return ScenarioScorer.load(run, data_dir)


def validate_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate requests against the allowed ranges, apply defaults, and normalize ZIP and city fields."""
    lookup_keys = ("customer_zip", "seller_zip", "city_key")
    return _read_validated_requests(spark, data_dir).select(
        "scenario_id", "problem", *DEFAULTS, *lookup_keys
    )


def resolve_customer_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each request's customer and report the match source: ZIP prefix, history, state or default."""
    geocoded_df = scenarios.locate_customers(
        _read_validated_requests(spark, data_dir), *_build_lookups(spark, data_dir)
    )
    source_col = F.col("customer_source").alias("source")
    return geocoded_df.select(
        "scenario_id", "customer_state", "customer_lat", "customer_lng", source_col
    )


def resolve_seller_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each request's seller and report the match source: ZIP prefix, city, state or default."""
    geocoded_df = scenarios.locate_sellers(
        _read_validated_requests(spark, data_dir), *_build_lookups(spark, data_dir)
    )
    source_col = F.col("seller_source").alias("source")
    return geocoded_df.select(
        "scenario_id",
        "seller_state",
        "seller_city",
        "seller_lat",
        "seller_lng",
        source_col,
    )


def scenario_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the 14 model inputs for valid requests, with the customer and seller geocoding sources."""
    features_df = scenarios.scenario_features(
        _read_validated_requests(spark, data_dir), *_build_lookups(spark, data_dir)
    )
    return features_df.select(
        "scenario_id", *WITH_DISTANCE.columns, "customer_source", "seller_source"
    )


def complete_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing request features from typical historical values; `parcel_count` has no historical data."""
    feature_columns = ("purchase_hour", "customer_state", *ROUTE_INPUTS, "parcel_count")
    imputed_df = scenarios.complete_features(
        _requests(spark, data_dir), read_features(spark, data_dir), feature_columns
    )
    return imputed_df.select("scenario_id", *feature_columns).distinct()


def score_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests with a saved logistic model, returning delay probability, decision and confidence."""
    scorer = _build_logistic_scorer(spark, data_dir)
    return scoring.score_scenarios(
        _requests(spark, data_dir), scorer, create_temp_run_folder(spark).folder
    ).drop("submitted_at")


def score_scenario_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the requests as a stream and score each exactly once, despite duplicates and late arrivals."""
    scorer, feed = run_concurrently(
        spark,
        lambda: _build_logistic_scorer(spark, data_dir),
        lambda: replay_as_feed(_requests(spark, data_dir)),
    )
    stream = ScoringStream(spark, scorer, create_temp_run_folder(spark).folder)
    stream.start(feed).awaitTermination()
    return stream.scores().drop("threshold")


def scenario_lead_time_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each request's shortest promised lead time for which the logistic model predicts on-time delivery."""
    return _build_logistic_scorer(spark, data_dir).safe_lead_times(
        _requests(spark, data_dir).distinct()
    )


def explain_scenario_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's contribution to a request's delay risk and identify the top contributor."""
    return _build_logistic_scorer(spark, data_dir).explain(
        _requests(spark, data_dir).distinct()
    )


def scenario_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the requests and the training orders.

    Requests specify a seller while training uses the nearest one, so `nearest_distance_km` gives a comparable distance.
    """
    sources = Sources.read(spark, data_dir)
    builder = FeatureBuilder.build(sources)
    features_df = builder.feature_table(sources.orders, details=())
    geocoder = builder.proxy.geocoder
    split_df, *lookups = run_concurrently(
        spark,
        lambda: chronological_split(WITH_DISTANCE.select(features_df, PURCHASED_AT)),
        lambda: Gazetteer.build(sources.geolocation, geocoder.states),
        lambda: OrderHistory.build(features_df),
    )
    requests_df = scenarios.scenario_features(
        _read_validated_requests(spark, data_dir), *lookups
    )
    requests_df = materialize(
        requests_df.select("scenario_id", *WITH_DISTANCE.columns), "request-inputs"
    )
    return compute_input_drift(
        filter_splits(split_df, TRAIN).withColumn(
            "nearest_distance_km", F.col("distance_km")
        ),
        with_nearest_seller_distance(
            requests_df, sources.sellers, geocoder, "scenario_id"
        ),
        numeric=[*WITH_DISTANCE.numeric, "nearest_distance_km"],
        texts=WITH_DISTANCE.categorical,
    )
