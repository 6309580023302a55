from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from latewatch.operators import splits
from latewatch.operators.ranking import with_row_numbers
from latewatch.queries import features
from latewatch.session import create_local_dataframe
from tests.helpers import collect_rows, setting
from tests.marketplace import NOON


def make_labelled_orders(spark, num_orders: int, num_late: int):
    return spark.range(num_orders).selectExpr(
        "concat('o', id) AS order_id", f"int(id < {num_late}) AS is_delayed"
    )


def test_large_group_is_numbered_across_partitions(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, id % 7, 99) AS team")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        actual = with_row_numbers(df, [F.desc("id")], by=["team"]).toPandas()
    ids_by_team = actual.groupby("team")["id"]
    assert (actual["position"] == ids_by_team.rank(ascending=False)).all()
    assert (actual["group_size"] == ids_by_team.transform("size")).all()


def test_chronological_split_trains_on_earliest_orders_and_breaks_ties_by_id(spark):
    rows = [
        (order_id, NOON + timedelta(days=day))
        for order_id, day in zip("gfedcba", [0, 1, 2, 3, 4, 4, 4], strict=True)
    ]
    orders = create_local_dataframe(
        spark, rows, "order_id string, order_purchase_timestamp timestamp_ntz"
    )
    actual = splits.chronological_split(orders).orderBy("position").collect()
    assert "".join(row.order_id for row in actual) == "gfedabc"
    assert [row.split for row in actual] == ["train"] * 5 + ["test"] * 2


@pytest.mark.parametrize(
    ("size", "late", "sizes", "late_counts"),
    [
        (96_470, 7_826, (61_740, 15_436, 19_294), (5_009, 1_252, 1_565)),
        (1_001, 0, (640, 160, 201), (0, 0, 0)),
        (4, 2, (2, 1, 1), (1, 0, 1)),
    ],
)
def test_stratified_split_sizes_are_exact(spark, size, late, sizes, late_counts):
    split_df = splits.stratified_split(make_labelled_orders(spark, size, late))
    actual = {
        name: counts
        for name, *counts in split_df.groupBy("split")
        .agg(F.count("*"), F.sum("is_delayed"))
        .collect()
    }
    assert [actual[name] for name in ("train", "validation", "test")] == [
        *map(list, zip(sizes, late_counts))
    ]


def test_stratified_split_depends_only_on_seed(spark):
    orders = make_labelled_orders(spark, 2000, 200)
    baseline = sorted(collect_rows(splits.stratified_split(orders)))
    assert baseline == sorted(
        collect_rows(
            splits.stratified_split(
                orders.repartition(5).sortWithinPartitions("order_id")
            )
        )
    )
    assert baseline != sorted(collect_rows(splits.stratified_split(orders, seed=1)))
    counts_by_half = Counter(
        int(order_id[1:]) < 1000 for order_id, _, split in baseline if split == "test"
    )
    assert abs(counts_by_half[True] - counts_by_half[False]) < 80


def test_class_weights_with_empty_class():
    sizes = splits.ClassSizes(on_time=6, late=0)
    assert (sizes.balanced_weights, sizes.boosting_weights) == ([0.5, None], [1.0, 6.0])
