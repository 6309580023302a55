import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from latewatch.operators import medians
from latewatch.session import create_local_dataframe

RNG = random.Random(1)
GROUPS = {
    "even": [1.0, 2.0, 3.0, 10.0],
    "single": [5.0],
    "nothing": [None, None],
    "gaps": [None] * 50 + [1.0, 2.0, 9.0],
    "signs": [-1.0, -0.0, 0.0, 1e-320, 2.0, -3.0],
    "constant": [4.25] * 300,
    "two heaps": [1.0] * 150 + [1e9] * 150,
    "heap in the middle": [RNG.random() for _ in range(200)] + [0.5] * 200,
    "tight with outliers": [-23.5 + RNG.random() * 1e-9 for _ in range(900)]
    + [-23.49, 1e308, -1e308],
    "neighbouring doubles": [1 + step * 2**-52 for step in range(400)],
    "all magnitudes": [
        RNG.choice([-1, 1, 1]) * 10 ** RNG.uniform(-300, 300) for _ in range(500)
    ],
}


def reference_median(values):
    ordered = sorted(Fraction(value) for value in values if value is not None)
    return (
        float((ordered[(len(ordered) - 1) // 2] + ordered[len(ordered) // 2]) / 2)
        if ordered
        else None
    )


@pytest.fixture(params=["groups fit a task", "groups are too large"], autouse=True)
def group_limit(request, monkeypatch):
    if request.param == "groups are too large":
        monkeypatch.setattr(medians, "GROUP_LIMIT", 20)
        monkeypatch.setattr(medians, "SMALL_TABLE_BYTES", 0)


def test_medians_match_reference_on_edge_cases(spark):
    rows = [(name, value) for name, values in GROUPS.items() for value in values]
    df = create_local_dataframe(spark, rows, "g string, x double")
    actual = medians.exact_medians(
        df, ["g"], {"up": F.col("x"), "down": -F.col("x")}
    ).collect()
    assert {row.g: row.up for row in actual} == {
        name: reference_median(values) for name, values in GROUPS.items()
    }
    assert all(row.down == (row.up and -row.up) for row in actual)


def test_weighted_median_matches_median_of_repeated_rows(spark):
    weighted_rows = [
        (name, value, RNG.choice([1, 2, 40]))
        for name, values in GROUPS.items()
        for value in values
    ]
    df = create_local_dataframe(spark, weighted_rows, "g string, x double, n bigint")
    expected = {
        name: reference_median(
            [x for g, x, n in weighted_rows if g == name for _ in range(n)]
        )
        for name in GROUPS
    }
    for source_df in (None, df.select("x")):
        assert (
            dict(
                medians.exact_medians(
                    df, ["g"], {"median": F.col("x")}, "n", source_df
                ).collect()
            )
            == expected
        )


@pytest.mark.parametrize(
    "values", [[], GROUPS["tight with outliers"]], ids=["no rows", "many rows"]
)
def test_no_grouping_keys_returns_single_row(spark, values):
    df = create_local_dataframe(spark, [(value,) for value in values], "x double")
    assert medians.exact_medians(df, [], {"median": F.col("x")}).collect() == [
        (reference_median(values),)
    ]
