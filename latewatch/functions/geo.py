"""Great-circle distances, route labels and distance bands."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The mean radius of the Earth.
EARTH_RADIUS_KM = 6371.0088

# Inclusive upper bound of each distance band, in km.
DISTANCE_BANDS = {
    "0-50": 50,
    "50-150": 150,
    "150-300": 300,
    "300-600": 600,
    "600-1000": 1000,
    "1000+": math.inf,
}

UNKNOWN_STATE = "UNK"
UNKNOWN_BAND = "unknown"


def great_circle_km(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    """Return the haversine distance between two points given in degrees, or null if any coordinate is null."""
    lat_term = f"sin(radians({lat2} - {lat1}) / 2)"
    lng_term = f"sin(radians({lng2} - {lng1}) / 2)"
    haversine = f"pow({lat_term}, 2) + cos(radians({lat1})) * cos(radians({lat2})) * pow({lng_term}, 2)"
    return chord_to_km(F.expr(f"2 * sqrt(abs({haversine}))"))


def chord_to_km(chord: Column) -> Column:
    """Convert a chord length on the unit sphere to a great-circle distance in km."""
    return 2 * EARTH_RADIUS_KM * F.nanvl(F.asin(chord / 2), F.lit(math.pi / 2))


def km_to_chord(km: Column) -> Column:
    """Convert a great-circle distance in km to a chord length on the unit sphere."""
    return 2 * F.sin(F.least(km / (2 * EARTH_RADIUS_KM), F.lit(math.pi / 2)))


def unit_vector(lat: str, lng: str) -> dict[str, Column]:
    """Convert a point to x, y and z on the unit sphere, avoiding special cases at the poles and antimeridian."""
    return {
        "x": F.expr(f"cos(radians({lat})) * cos(radians({lng}))"),
        "y": F.expr(f"cos(radians({lat})) * sin(radians({lng}))"),
        "z": F.expr(f"sin(radians({lat}))"),
    }


def distance_band(distance_col: str = "distance_km") -> Column:
    """Return the band for a distance in km, or null if the distance is missing or negative."""
    when_clauses = " ".join(
        f"WHEN {distance_col} <= double('{max_km}') THEN '{name}'"
        for name, max_km in DISTANCE_BANDS.items()
    )
    return F.expr(f"CASE WHEN {distance_col} < 0 THEN null {when_clauses} END")


def state_or_unknown(state_col: str) -> Column:
    """Return the state, replacing null with `UNKNOWN_STATE`."""
    return F.coalesce(state_col, F.lit(UNKNOWN_STATE))


def shipping_lane() -> Column:
    """Return the origin-to-destination lane label used in reports: 'seller state -> customer state'."""
    return F.concat("proxy_seller_state", F.lit(" -> "), "customer_state").alias(
        "shipping_lane"
    )


def route_columns() -> dict[str, Column]:
    """Return the route features. Unlike `shipping_lane`, `route_pair` lists the customer state first."""
    return {
        "route_pair": F.concat("customer_state", F.lit("->"), "proxy_seller_state"),
        "seller_state_match": F.col("customer_state")
        .eqNullSafe(F.col("proxy_seller_state"))
        .cast("int"),
        "distance_band": distance_band(),
    }
