"""Geocoding of customers and sellers, and spatial matching of customers to nearby sellers.

Coordinates are derived from ZIP prefixes and states, so many customers share the same point. Spatial
computations run once per distinct point and the results are joined back.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.numbers import finite_or_null
from latewatch.functions.text import strip
from latewatch.operators import places
from latewatch.operators.joins import join_lookup
from latewatch.operators.spatial import EXACT, SiteGrid, Tolerance
from latewatch.session import run_concurrently
from latewatch.sources.scratch import materialize

CUSTOMER_POINT = {"lat": "customer_lat", "lng": "customer_lng"}


@dataclass(frozen=True)
class Geocoder:
    """Coordinate lookup tables keyed by ZIP prefix and by state.

    Both are materialized once so that customers and sellers with the same prefix get bit-identical coordinates.
    """

    zips: DataFrame
    states: DataFrame

    @classmethod
    def build(cls, geolocation: DataFrame) -> Geocoder:
        """Build both lookup tables from raw geolocation records."""
        zips, states = run_concurrently(
            geolocation.sparkSession,
            lambda: materialize(places.build_zip_centroids(geolocation), "zip-points"),
            lambda: materialize(places.build_state_lookup(geolocation), "state-points"),
        )
        return cls(zips, states)

    def locate(self, df: DataFrame, role: str, id_col: str) -> DataFrame:
        """Add `<role>_lat` and `<role>_lng` from the ZIP prefix, each falling back to the state's coordinate."""
        zip_col = f"{role}_zip_code_prefix"
        state_col = f"{role}_state"
        joined_df = join_lookup(
            df,
            self.zips.withColumnRenamed(places.ZIP, zip_col),
            [zip_col],
            spread_by=id_col,
        )
        joined_df = join_lookup(
            joined_df,
            self.states.withColumnRenamed("state", state_col),
            [state_col],
            spread_by=id_col,
        )
        coord_cols = [
            F.coalesce(finite_or_null(f"zip_{axis}"), f"state_{axis}").alias(
                f"{role}_{axis}"
            )
            for axis in ("lat", "lng")
        ]
        return joined_df.select(*df.columns, *coord_cols)

    def positions(
        self, customers: DataFrame, sellers: DataFrame
    ) -> tuple[DataFrame, SiteGrid]:
        """Return the distinct customer coordinates and a grid index of seller locations."""
        geocoded_df = self.locate(customers, "customer", "customer_id").select(
            *CUSTOMER_POINT.values()
        )
        points, grid = run_concurrently(
            customers.sparkSession,
            lambda: materialize(
                geocoded_df.toDF(*CUSTOMER_POINT).dropna().distinct(), "customer-points"
            ),
            lambda: self.seller_grid(sellers),
        )
        return points, grid

    def seller_grid(self, sellers: DataFrame) -> SiteGrid:
        """Build a grid index of seller locations, each with its seller count and the seller with the lowest ID."""
        geocoded_df = self.locate(sellers, "seller", "seller_id").dropna(
            subset=["seller_lat", "seller_lng"]
        )
        sites = geocoded_df.groupBy(
            F.col("seller_lat").alias("lat"), F.col("seller_lng").alias("lng")
        ).agg(
            F.min(F.struct("seller_id", "seller_state")).alias("first"),
            F.count("*").alias("sellers"),
        )
        return SiteGrid.build(
            sites.select("first.*", "lat", "lng", "sellers"), weight="sellers"
        )


@dataclass(frozen=True)
class SellerProxy:
    """Nearest-seller lookup by customer location, used as a proxy because orders do not identify a seller."""

    geocoder: Geocoder
    matches: DataFrame

    @classmethod
    def build(
        cls,
        customers: DataFrame,
        sellers: DataFrame,
        geolocation: DataFrame,
        tolerance: Tolerance = EXACT,
    ) -> SellerProxy:
        """Geocode customers and sellers, then find the nearest seller for each distinct customer location."""
        geocoder = Geocoder.build(geolocation)
        points, grid = geocoder.positions(customers, sellers)
        nearest_df = grid.nearest(points, tolerance)
        matches = nearest_df.withColumnsRenamed(CUSTOMER_POINT).select(
            *CUSTOMER_POINT.values(),
            "distance_km",
            F.col("site.seller_id").alias("proxy_seller_id"),
            F.col("site.seller_state").alias("proxy_seller_state"),
        )
        return cls(geocoder, materialize(matches, "nearest-sellers"))

    def attach(self, df: DataFrame, id_col: str) -> DataFrame:
        """Add coordinates, the nearest seller and its distance to rows with a customer ZIP prefix and state."""
        geocoded_df = self.geocoder.locate(df, "customer", id_col)
        return join_lookup(
            geocoded_df, self.matches, list(CUSTOMER_POINT.values()), spread_by=id_col
        )


def with_nearest_seller_distance(
    df: DataFrame, sellers: DataFrame, geocoder: Geocoder, id_col: str
) -> DataFrame:
    """Add `nearest_distance_km` from any customer coordinates to the nearest seller. `df` should be cheap to rescan."""
    points = (
        df.select(*CUSTOMER_POINT.values()).toDF(*CUSTOMER_POINT).dropna().distinct()
    )
    nearest_df = (
        geocoder.seller_grid(sellers)
        .nearest(points)
        .select(*CUSTOMER_POINT, "distance_km")
    )
    lookup = materialize(
        nearest_df.toDF(*CUSTOMER_POINT.values(), "nearest_distance_km"),
        "nearest-distances",
    )
    return join_lookup(df, lookup, list(CUSTOMER_POINT.values()), spread_by=id_col)


def count_sellers_within_radii(
    customers: DataFrame,
    sellers: DataFrame,
    geocoder: Geocoder,
    radii_km: Sequence[int] = (50, 150),
) -> DataFrame:
    """Count the sellers within each radius of every geocoded customer."""
    points, grid = geocoder.positions(customers, sellers)
    counts = materialize(
        grid.count_within(points, radii_km).withColumnsRenamed(CUSTOMER_POINT),
        "sellers-in-reach",
    )
    coord_cols = list(CUSTOMER_POINT.values())
    geocoded_df = geocoder.locate(customers, "customer", "customer_id").dropna(
        subset=coord_cols
    )
    joined_df = join_lookup(geocoded_df, counts, coord_cols, spread_by="customer_id")
    count_cols = [
        F.expr(f"coalesce(within[{index}], 0) AS within_{km}_km")
        for index, km in enumerate(radii_km)
    ]
    return joined_df.select("customer_id", *count_cols)


def location_options(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """List the ZIP prefixes and cities available to a what-if request, sorted lexicographically.

    Values are deduplicated before collection, so list size scales with the number of locations, not accounts.
    """
    empty_city = F.lit("")
    seller_city = strip("seller_city")
    seller_zip = F.col("seller_zip_code_prefix")
    option_specs = {
        "customer_zip_by_state": (
            customers,
            "customer_state",
            empty_city,
            F.col("customer_zip_code_prefix"),
        ),
        "seller_city_by_state": (sellers, "seller_state", empty_city, seller_city),
        "seller_zip_by_state": (sellers, "seller_state", empty_city, seller_zip),
        "seller_zip_by_state_city": (sellers, "seller_state", seller_city, seller_zip),
    }
    option_dfs = [
        df.select(F.lit(kind), state, city, option.cast("string")).toDF(
            "kind", "state", "city", "option"
        )
        for kind, (df, state, city, option) in option_specs.items()
    ]
    distinct_df = reduce(DataFrame.unionByName, option_dfs).dropna().distinct()
    return distinct_df.groupBy("kind", "state", "city").agg(
        F.sort_array(F.collect_list("option")).alias("options")
    )
