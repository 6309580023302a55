"""Aggregation of raw geolocation records to one point per ZIP prefix, city and state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.functions.geo import great_circle_km, state_or_unknown
from latewatch.functions.numbers import finite_or_null
from latewatch.functions.text import normalize_city
from latewatch.operators.joins import join_lookup
from latewatch.operators.medians import exact_medians
from latewatch.operators.ranking import weighted_mode
from latewatch.sources.schemas import GEO_CITY, GEO_LAT, GEO_LNG, GEO_STATE, GEO_ZIP
from latewatch.sources.scratch import materialize

ZIP = "zip_code_prefix"
PLACE_KEYS = (ZIP, GEO_CITY, GEO_STATE)

# Distances to the ZIP prefix centroid below this threshold are just floating-point error.
NEGLIGIBLE_KM = 1e-6


def aggregate_places(geolocation: DataFrame) -> DataFrame:
    """Compute coordinate sums and counts per ZIP prefix, raw city name and state. Supports streaming input.

    The ZIP and city lookups are both built from these small partial aggregates instead of the raw records.
    """
    return geolocation.groupBy(F.col(GEO_ZIP).alias(ZIP), GEO_CITY, GEO_STATE).agg(
        F.count("*").alias("fixes"),
        F.sum(finite_or_null(GEO_LAT)).alias("lat_sum"),
        F.count(finite_or_null(GEO_LAT)).alias("lat_count"),
        F.sum(finite_or_null(GEO_LNG)).alias("lng_sum"),
        F.count(finite_or_null(GEO_LNG)).alias("lng_count"),
    )


def with_normalized_cities(place_aggregates: DataFrame) -> DataFrame:
    """Normalize city names so that variants differing only in case or surrounding whitespace match."""
    return place_aggregates.withColumn(GEO_CITY, normalize_city(GEO_CITY))


def _mean_coordinate(axis: str) -> Column:
    return F.try_divide(F.sum(f"{axis}_sum"), F.sum(f"{axis}_count"))


def zip_lookup(place_aggregates: DataFrame) -> DataFrame:
    """Return each ZIP prefix's centroid and its most frequent city and state, chosen independently."""
    is_prefix_total = (F.grouping(GEO_CITY) == 1) & (F.grouping(GEO_STATE) == 1)
    sum_cols = ("lat_sum", "lat_count", "lng_sum", "lng_count")
    subtotals = (
        place_aggregates.filter(F.col(ZIP).isNotNull())
        .groupingSets([[ZIP], [ZIP, GEO_CITY], [ZIP, GEO_STATE]], *PLACE_KEYS)
        .agg(
            F.sum("fixes").alias("fixes"),
            *[F.when(is_prefix_total, F.sum(name)).alias(name) for name in sum_cols],
        )
    )
    return subtotals.groupBy(ZIP).agg(
        _mean_coordinate("lat").alias(GEO_LAT),
        _mean_coordinate("lng").alias(GEO_LNG),
        weighted_mode(F.col(GEO_CITY), "fixes").alias(GEO_CITY),
        weighted_mode(F.col(GEO_STATE), "fixes").alias(GEO_STATE),
        F.max("fixes").alias("observations"),
    )


def build_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Return each ZIP prefix's centroid without reading the city and state columns."""
    by_zip = geolocation.filter(F.col(GEO_ZIP).isNotNull()).groupBy(
        F.col(GEO_ZIP).alias(ZIP)
    )
    return by_zip.agg(
        F.avg(finite_or_null(GEO_LAT)).alias("zip_lat"),
        F.avg(finite_or_null(GEO_LNG)).alias("zip_lng"),
    )


def build_city_lookup(place_aggregates: DataFrame) -> DataFrame:
    """Return each city's centroid, keyed by state and normalized city name."""
    normalized_df = with_normalized_cities(
        place_aggregates.dropna(subset=[GEO_STATE, GEO_CITY])
    )
    by_city = normalized_df.groupBy(
        F.col(GEO_STATE).alias("state"), F.col(GEO_CITY).alias("city")
    )
    return by_city.agg(
        _mean_coordinate("lat").alias("city_lat"),
        _mean_coordinate("lng").alias("city_lng"),
    )


def _key_by_state(geolocation: DataFrame) -> DataFrame:
    return geolocation.withColumnRenamed(GEO_STATE, "state").filter(
        F.col("state").isNotNull()
    )


def build_state_lookup(geolocation: DataFrame) -> DataFrame:
    """Return each state's exact median coordinates, which are robust to outliers."""
    measures = {
        "state_lat": finite_or_null(GEO_LAT),
        "state_lng": finite_or_null(GEO_LNG),
    }
    return exact_medians(_key_by_state(geolocation), ["state"], measures)


def build_approximate_state_lookup(
    geolocation: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate each state's median coordinates in a single pass."""
    accuracy = int(1 / rank_error)
    return (
        _key_by_state(geolocation)
        .groupBy("state")
        .agg(
            F.count("*").alias("observations"),
            F.percentile_approx(finite_or_null(GEO_LAT), 0.5, accuracy).alias(
                "state_lat"
            ),
            F.percentile_approx(finite_or_null(GEO_LNG), 0.5, accuracy).alias(
                "state_lng"
            ),
        )
    )


def approximate_distinct_locations(
    geolocation: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Estimate the number of distinct ZIP prefixes and points per state using theta sketches.

    A sketch is exact up to 2 ** `sketch_bits` values; above that, 14 bits give a relative error of about 0.8%.
    """

    def estimate_distinct(value: Column) -> Column:
        return F.theta_sketch_estimate(F.theta_sketch_agg(value, sketch_bits))

    point_hash = F.when(
        finite_or_null(GEO_LAT).isNotNull() & finite_or_null(GEO_LNG).isNotNull(),
        F.xxhash64(GEO_LAT, GEO_LNG),
    )
    return geolocation.groupBy(state_or_unknown(GEO_STATE).alias("state")).agg(
        F.count("*").alias("observations"),
        estimate_distinct(F.col(GEO_ZIP)).alias("distinct_zips"),
        estimate_distinct(point_hash).alias("distinct_points"),
    )


def coordinate_noise(geolocation: DataFrame, outlier_km: float = 50) -> DataFrame:
    """Measure the dispersion of each ZIP prefix's geolocation records around its centroid."""
    is_valid = (
        F.col(GEO_ZIP).isNotNull()
        & finite_or_null(GEO_LAT).isNotNull()
        & finite_or_null(GEO_LNG).isNotNull()
    )
    points = (
        geolocation.filter(is_valid)
        .groupBy(F.col(GEO_ZIP).alias(ZIP), GEO_LAT, GEO_LNG)
        .count()
    )
    centroids = materialize(build_zip_centroids(geolocation), "zip-points")
    distances = (
        join_lookup(points, centroids, [ZIP], spread_by=F.struct(GEO_LAT, GEO_LNG))
        .select(
            ZIP,
            "count",
            great_circle_km(GEO_LAT, GEO_LNG, "zip_lat", "zip_lng").alias("km"),
        )
        .withColumn(
            "km", F.when(F.col("km") < NEGLIGIBLE_KM, 0.0).otherwise(F.col("km"))
        )
    )
    distances = materialize(distances, "fix-distances")
    dispersion_stats = distances.groupBy(ZIP).agg(
        F.sum("count").alias("fixes"),
        F.count("*").alias("distinct_points"),
        F.max("km").alias("max_km"),
        F.sum(F.when(F.col("km") > outlier_km, F.col("count")).otherwise(0)).alias(
            "far_fixes"
        ),
    )
    medians = exact_medians(
        distances, [ZIP], {"median_km": F.col("km")}, weight="count"
    )
    return dispersion_stats.join(medians, ZIP).select(
        ZIP, "fixes", "distinct_points", "median_km", "max_km", "far_fixes"
    )
