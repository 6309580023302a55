"""Tests on small synthetic datasets with hand-computed expected results."""

import math
from datetime import date

import pytest

from latewatch.operators import reports
from latewatch.queries import ingest, scenarios
from latewatch.session import create_local_dataframe
from latewatch.sources.schemas import (
    APPROVED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    SHIPPED_AT,
    ORDERS,
)
from tests import marketplace
from tests.helpers import assert_same_rows
from tests.marketplace import NOON, order

KM_PER_DEGREE = 6371.0088 * math.pi / 180
SCORE_SCHEMA = "order_id string, model_name string, feature_set string, split_name string, probability double, is_delayed int"


def make_request(
    request_id, customer_state, customer_zip, seller_state, seller_city, seller_zip
):
    return (
        request_id,
        NOON,
        5.0,
        9,
        0,
        "Monday",
        "Jan",
        customer_state,
        customer_zip,
        seller_state,
        seller_city,
        seller_zip,
    )


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write a dataset whose valid locations are all on the equator.

    Zip prefixes 1, 2 and 3 are at 1, 10 and 20 degrees east. The only seller with a known location is in prefix 1.
    """
    geolocation_rows = [(1, 0.0, lng, "Alfa", "AA") for lng in (0.0, 0.0, 3.0)] + [
        (2, 0.0, 10.0, "Beta", "AA")
    ]
    tables = {
        "geolocation": [
            *geolocation_rows,
            (3, 0.0, 20.0, "Gama", "BB"),
            (4, math.nan, 200.0, None, None),
        ],
        "shop_sellers": [("s1", 1, "alfa", "AA"), ("s2", None, None, "ZZ")],
        "shop_customers": [
            ("c1", "u", 1, "a", "AA"),
            ("c2", "u", 2, "b", "AA"),
            ("c3", None, 3, "g", "CC"),
        ],
        "shop_orders": [
            order("o1", "c1"),
            order("o2", "c2", transit=11),
            order("o3", "c3"),
            order("o4", "c3"),
            order("o5", "c1", transit=None),
            order("o6", "c1", transit=-2),
            order("o7", "nobody"),
            order("o8", "c1", status="shipped", lead=-1),
        ],
        "scenario_requests": [
            make_request("zip", "BB", "02", "QQ", "elsewhere", "3"),
            make_request("second", "AA", "99", "AA", " BETA ", ""),
            make_request("state", "BB", "", "AA", "Gama", None),
            *[make_request("global", "QQ", None, "", "", "77")] * 2,
        ],
    }
    return marketplace.write_tables(tmp_path_factory.mktemp("shop"), tables)


def test_resolves_customer_location_by_zip_history_state_or_default(spark, shop):
    expected = [
        ("zip", "BB", 0.0, 10.0, "zip"),
        ("second", "AA", 0.0, 5.5, "history"),
        ("state", "BB", 0.0, 20.0, "state"),
        ("global", "QQ", 0.0, 15.0, "global"),
    ]
    assert_same_rows(scenarios.resolve_customer_location(spark, shop), expected)


def test_resolves_seller_location_by_zip_city_state_or_default(spark, shop):
    expected = [
        ("zip", "BB", "gama", 0.0, 20.0, "zip"),
        ("second", "AA", "BETA", 0.0, 10.0, "city"),
        ("state", "AA", "Gama", 0.0, 1.5, "state"),
        ("global", "AA", "Unknown city", 0.0, 15.0, "global"),
    ]
    assert_same_rows(scenarios.resolve_seller_location(spark, shop), expected)


def test_imputes_missing_features(spark, shop):
    imputed_values = (14 * KM_PER_DEGREE, "AA", "1000+", "AA->AA", 0.5, 0.0, 15.0, 0)
    states = {"zip": "BB", "second": "AA", "state": "BB", "global": "QQ"}
    assert_same_rows(
        scenarios.complete_features(spark, shop),
        [
            (request_id, 9, state, *imputed_values)
            for request_id, state in states.items()
        ],
    )


def test_cleaning_funnel_reports_metrics_per_step(spark, shop):
    actual = {
        row.metric: (row.step, row.value)
        for row in ingest.cleaning_funnel(spark, shop).collect()
    }
    assert actual == {
        **{
            "raw_orders": (1, 8),
            "raw_customers": (1, 3),
            "raw_sellers": (1, 2),
            "raw_geolocation": (1, 6),
        },
        **{
            "delivered_orders": (2, 7),
            "complete_orders": (3, 6),
            "distinct_zips": (4, 4),
        },
        **{
            "customer_zip_coverage_pct": (5, 100),
            "seller_zip_coverage_pct": (6, 50),
            "distance_proxy": (7, None),
        },
        **{"model_ready_rows": (8, 4), "delayed_pct": (9, 25)},
    }


def test_quality_audit_counts_missing_and_invalid_values_per_column(spark, shop):
    violations_df = (
        ingest.source_quality_audit(spark, shop)
        .filter("missing + invalid > 0")
        .drop("table_name")
    )
    expected = [
        ("customer_id", 8, 0, 1),
        (SHIPPED_AT, 8, 1, 1),
        (DELIVERED_AT, 8, 1, 1),
        (ESTIMATED_DELIVERY_AT, 8, 0, 1),
    ]
    expected += [
        ("customer_unique_id", 3, 1, 0),
        ("seller_zip_code_prefix", 2, 1, 0),
        ("seller_city", 2, 1, 0),
    ]
    expected += [
        ("seller_state", 2, 0, 1),
        ("geolocation_lat", 6, 1, 0),
        ("geolocation_lng", 6, 0, 1),
    ]
    expected += [
        ("customer_state", 3, 0, 1),
        ("geolocation_city", 6, 1, 0),
        ("geolocation_state", 6, 1, 0),
    ]
    assert_same_rows(violations_df, expected)


def test_risk_cube_computes_median_per_grouping_set(spark):
    rows = [("Jan", "Monday", None, days, 0) for days in (1.0, 2.0, 2.0001, 2.0002)]
    rows.append(("Feb", "Monday", None, 13.0, 1))
    schema = "month string, day_of_week string, distance_band string, delay_days double, is_delayed int"
    metrics_by_month = {
        "Jan": (4, 0, 0.0, 1.750075, 2.00005),
        "Feb": (1, 1, 100.0, 13.0, 13.0),
    }
    metrics_by_month["ALL"] = (5, 1, 20.0, 4.00006, 2.0001)
    group_keys = [
        (day, band) for day in ("Monday", "ALL") for band in ("unknown", "ALL")
    ]
    expected = [
        (month, *group_key, *metrics)
        for month, metrics in metrics_by_month.items()
        for group_key in group_keys
    ]
    assert_same_rows(
        reports.risk_cube(create_local_dataframe(spark, rows, schema)), expected
    )


def test_delay_by_stage_attributes_delay_to_post_approval_stages(spark):
    rows = [
        (*order("a", transit=4), "AA", 0),
        (*order("b", transit=12), "AA", 1),
        (*order("c", transit=0.1), "AA", 0),
    ]
    orders = create_local_dataframe(
        spark, rows, f"{ORDERS.ddl}, customer_state string, is_delayed int"
    )
    stages = [("approval", 3, 1, 0.1, 0.1, 0.0), ("handling", 2, 1, 1.9, 5.9, 4.0)]
    stages.append(("carriage", 3, 1, 1.025, 6.0, 4.975))
    assert orders.filter(f"{SHIPPED_AT} < {APPROVED_AT}").count() == 1
    assert_same_rows(
        reports.delay_by_stage(orders), [("AA", *stage) for stage in stages]
    )


@pytest.fixture
def four_scores(spark):
    rows = [("a", 1.0, 1), ("b", 0.55, 0), ("c", 0.55, 1), ("d", 0.1, 0)]
    return create_local_dataframe(
        spark,
        [(order_id, "M", "F", "test", *rest) for order_id, *rest in rows],
        SCORE_SCHEMA,
    )
