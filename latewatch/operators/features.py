"""Feature engineering for orders.

The orders-to-customers join is the only large join, and its result is materialized so that it runs only once.
Coordinates, nearest sellers and holidays come from lookup tables that scale with the number of locations and
dates, not with the number of orders.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.functions.geo import route_columns, state_or_unknown
from latewatch.operators.geocoding import SellerProxy
from latewatch.operators.holidays import default_calendar, with_purchase_calendar
from latewatch.operators.joins import join_lookup
from latewatch.operators.medians import exact_medians
from latewatch.operators.orders import (
    has_outcome,
    has_valid_estimate,
    is_delivered,
    is_open,
    outcome_columns,
)
from latewatch.sources.catalog import Sources
from latewatch.sources.schemas import APPROVED_AT, CUSTOMERS, SHIPPED_AT, ORDERS
from latewatch.sources.scratch import materialize

DISTANCE_PROXY_NOTE = "Orders name no seller, so each distance is measured to the customer's nearest seller."

BASE_COLUMNS = (
    *ORDERS.columns,
    *CUSTOMERS.columns[1:],
    "customer_lat",
    "customer_lng",
    "distance_km",
    "proxy_seller_id",
    "proxy_seller_state",
    "distance_proxy_note",
)
FEATURE_COLUMNS = (
    *BASE_COLUMNS,
    "delay_days",
    "late_days_vs_estimate",
    "is_delayed",
    "day_of_week",
    "month",
    "month_num",
    "purchase_hour",
    "is_weekend",
    "promised_lead_days",
    "is_holiday",
    "route_pair",
    "seller_state_match",
    "distance_band",
)

# Base columns that no feature depends on. They account for most of the row size, so jobs request only those they need.
DETAIL_COLUMNS = (
    "customer_id",
    APPROVED_AT,
    SHIPPED_AT,
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_city",
    "proxy_seller_id",
)


@dataclass(frozen=True)
class FeatureBuilder:
    """Builds order features from the customer, nearest-seller and holiday lookup tables.

    If `calendar` is None, national holidays are generated for the purchase years in the input orders.
    """

    customers: DataFrame
    proxy: SellerProxy
    calendar: DataFrame | None

    @classmethod
    def build(cls, sources: Sources) -> FeatureBuilder:
        """Build the lookup tables once so that they can be reused across order datasets."""
        proxy = SellerProxy.build(
            sources.customers, sources.sellers, sources.geolocation
        )
        return cls(sources.customers, proxy, sources.holidays)

    def locate(self, orders: DataFrame) -> DataFrame:
        """Enrich orders with customer attributes, coordinates and the nearest seller, or null where unknown."""
        with_customers = join_lookup(
            orders, self.customers, ["customer_id"], spread_by="order_id"
        )
        return self.proxy.attach(with_customers, "order_id")

    def typical_distance(self, geocoded_df: DataFrame) -> Column:
        """Return the median `distance_km` across orders as a literal, for imputing missing distances."""
        distance_counts = (
            geocoded_df.filter(F.col("distance_km").isNotNull())
            .groupBy("distance_km")
            .count()
        )
        measures = {"typical_km": F.col("distance_km")}
        value_domain = self.proxy.matches.select("distance_km")
        (median,) = exact_medians(
            distance_counts, [], measures, weight="count", drawn_from=value_domain
        ).collect()[0]
        return F.lit(median).cast("double")

    def base_table(
        self, orders: DataFrame, details: Sequence[str] = DETAIL_COLUMNS
    ) -> DataFrame:
        """Return delivered orders with customer coordinates, the nearest seller and the requested `DETAIL_COLUMNS`."""
        geocoded_df = self._locate_once(orders.filter(is_delivered()), details)
        return fill_unknown_routes(geocoded_df, self.typical_distance(geocoded_df))

    def describe(self, base_df: DataFrame) -> DataFrame:
        """Drop base rows with a null customer state and add the duration, calendar and route features."""
        valid_df = base_df.filter(F.col("customer_state").isNotNull())
        calendar = (
            materialize(default_calendar(base_df), "holidays")
            if self.calendar is None
            else self.calendar
        )
        features_df = with_purchase_calendar(valid_df, calendar).withColumns(
            outcome_columns() | route_columns()
        )
        return _in_order(features_df, FEATURE_COLUMNS)

    def feature_table(
        self, orders: DataFrame, details: Sequence[str] = DETAIL_COLUMNS
    ) -> DataFrame:
        """Return one feature row for each order with a valid delivery outcome."""
        return self.describe(self.base_table(orders, details).filter(has_outcome()))

    def open_orders(self, orders: DataFrame) -> DataFrame:
        """Return features for open orders, imputing missing distances with the median of delivered orders."""
        geocoded_df = self._locate_once(
            orders.filter(is_delivered() | is_open() & has_valid_estimate()), details=()
        )
        median_km = self.typical_distance(geocoded_df.filter(is_delivered()))
        return self.describe(
            fill_unknown_routes(geocoded_df.filter(is_open()), median_km)
        )

    def _locate_once(self, orders: DataFrame, details: Sequence[str]) -> DataFrame:
        return materialize(
            self.locate(orders).drop(*set(DETAIL_COLUMNS) - set(details)),
            "located-orders",
        )


def _in_order(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` in the given order, skipping any that are missing from `df`."""
    available_columns = set(df.columns)
    return df.select(*[column for column in columns if column in available_columns])


def fill_unknown_routes(geocoded_df: DataFrame, median_km: Column) -> DataFrame:
    """Impute missing distances and seller states in geocoded orders and select the base columns."""
    imputed_columns = {
        "distance_km": F.coalesce("distance_km", median_km),
        "proxy_seller_state": state_or_unknown("proxy_seller_state"),
        "distance_proxy_note": F.lit(DISTANCE_PROXY_NOTE),
    }
    return _in_order(geocoded_df.withColumns(imputed_columns), BASE_COLUMNS)


def feature_table(
    sources: Sources, details: Sequence[str] = DETAIL_COLUMNS
) -> DataFrame:
    """Build the feature table from all orders in `sources`."""
    return FeatureBuilder.build(sources).feature_table(sources.orders, details)
