"""Tests that approximate queries stay within their documented error bounds."""

import pandas as pd
import pytest

from latewatch.operators import places


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_within_rank_error(
    estimate, values: pd.Series, quantile: float, rank_error: float
) -> None:
    values = values.dropna()
    if values.empty:
        assert pd.isna(estimate)
        return
    assert values.min() - 1e-9 <= estimate <= values.max() + 1e-9
    assert (values < estimate - 1e-9).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values > estimate + 1e-9).sum() <= (1 - quantile + rank_error) * len(
        values
    ) + 1


def test_approximate_distinct_locations_is_within_tolerance_and_ignores_duplicates(
    spark,
):
    geolocation_df = spark.range(200_000).selectExpr(
        "id % 20000 AS geolocation_zip_code_prefix",
        "id / 7e3 AS geolocation_lat",
        "1D AS geolocation_lng",
        "'AA' AS geolocation_state",
    )
    without_duplicates = places.approximate_distinct_locations(
        geolocation_df.coalesce(1)
    ).first()
    with_duplicates = places.approximate_distinct_locations(
        geolocation_df.union(geolocation_df.repartition(3))
    ).first()
    assert (
        without_duplicates[2:]
        == with_duplicates[2:]
        == pytest.approx((20_000, 200_000), rel=0.03)
    )
