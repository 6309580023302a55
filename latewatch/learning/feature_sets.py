"""Model feature sets. All features are available at purchase time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from latewatch.operators.orders import LABEL

# Categorical (string) features; all others are numeric.
CATEGORICAL = (
    "day_of_week",
    "month",
    "customer_state",
    "proxy_seller_state",
    "distance_band",
    "route_pair",
)

# Order-level features and shipping route features.
ORDER_INPUTS = (
    "promised_lead_days",
    "purchase_hour",
    "is_holiday",
    "is_weekend",
    "day_of_week",
    "month",
    "customer_state",
)
ROUTE_INPUTS = (
    "distance_km",
    "proxy_seller_state",
    "distance_band",
    "route_pair",
    "seller_state_match",
    "customer_lat",
    "customer_lng",
)


@dataclass(frozen=True)
class FeatureSet:
    """A named, ordered set of feature columns."""

    name: str
    columns: tuple[str, ...]

    @property
    def numeric(self) -> list[str]:
        return [column for column in self.columns if column not in CATEGORICAL]

    @property
    def categorical(self) -> list[str]:
        return [column for column in self.columns if column in CATEGORICAL]

    def select(self, features_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the order ID, the label, the feature columns and any extra columns."""
        return features_df.select("order_id", LABEL, *self.columns, *extra_columns)


WITHOUT_DISTANCE = FeatureSet("Without Distance", ORDER_INPUTS)
WITH_DISTANCE = FeatureSet("With Distance", ORDER_INPUTS + ROUTE_INPUTS)
FEATURE_SETS = {
    feature_set.name: feature_set for feature_set in (WITHOUT_DISTANCE, WITH_DISTANCE)
}
