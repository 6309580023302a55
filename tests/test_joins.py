from collections import Counter

import pytest
from pyspark.sql import functions as F

from latewatch.operators.joins import hot_key_salts, join_lookup
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows, setting


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where 50% of rows share one join key and 10% have a null key."""
    return spark.range(6000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 10 > 1 THEN id END AS key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(3000).selectExpr("int(id) AS key", "id * 2 AS value")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(skewed, lookup, without_broadcasts, how):
    expected = skewed.join(lookup, "key", how).select("id", "key", "value")
    assert_same_rows(
        join_lookup(skewed, lookup, ["key"], "id", how), collect_rows(expected)
    )


def test_hot_key_is_spread_across_partitions(spark, skewed, lookup, without_broadcasts):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        rows = collect_rows(
            join_lookup(skewed, lookup, ["key"], "id").select(
                "key", F.spark_partition_id()
            )
        )
    assert (
        max(Counter(partition_id for _, partition_id in rows).values()) < len(rows) / 4
    )


def test_only_hot_keys_are_salted_in_proportion_to_frequency(spark, skewed):
    single_hot_key_df = spark.range(50_000).selectExpr("if(id % 4 = 0, 0, id) AS key")
    assert hot_key_salts(single_hot_key_df, F.col("key")) == {0: 16}
    assert hot_key_salts(skewed, F.coalesce("key", F.lit(-1))) == {7: 33, -1: 7}


def test_small_lookup_avoids_shuffle(skewed, lookup):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        join_lookup(skewed, lookup, ["key"], "id")
    )


def test_small_input_prefilters_large_lookup_with_semi_join(spark, skewed):
    large_lookup_df = spark.range(2_000_000).selectExpr("id AS key", "id * 2 AS value")
    joined_df = join_lookup(skewed, large_lookup_df, ["key"], "id")
    assert "LeftSemi, BuildRight" in get_physical_plan(joined_df)
    assert_same_rows(
        joined_df, collect_rows(skewed.withColumn("value", F.col("key") * 2))
    )
