"""Quarterly walk-forward backtesting of the logistic regression model."""

from __future__ import annotations

import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.decisions import DEFAULT_THRESHOLD
from latewatch.functions.numbers import ratio_or_zero
from latewatch.learning.feature_sets import WITH_DISTANCE
from latewatch.learning.logistic import fit_logistic
from latewatch.learning.training_set import TrainingSet
from latewatch.operators.orders import LABEL
from latewatch.session import run_concurrently, create_local_dataframe
from latewatch.sources.schemas import DELIVERED_AT, PURCHASED_AT
from latewatch.sources.scratch import materialize

RESULT_SCHEMA = (
    "quarter_start date, train_rows bigint, test_rows bigint, late_rows bigint, "
    "true_positive bigint, false_positive bigint, f1_score double"
)


def quarterly_backtest(
    features_df: DataFrame, num_quarters: int = 4, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """For each of the latest quarters, train on orders delivered before it and test on orders purchased in it."""
    dated_df = features_df.withColumns(
        {
            "quarter_start": F.trunc(F.col(PURCHASED_AT).cast("date"), "quarter"),
            "known_on": F.col(DELIVERED_AT).cast("date"),
        }
    )
    orders = materialize(
        WITH_DISTANCE.select(dated_df, "quarter_start", "known_on"), "backtest-orders"
    )
    latest_quarters = (
        orders.select("quarter_start")
        .distinct()
        .orderBy(F.desc("quarter_start"))
        .limit(num_quarters)
        .collect()
    )
    spark = features_df.sparkSession
    results = run_concurrently(
        spark,
        *[
            partial(_backtest_quarter, orders, start, threshold)
            for (start,) in latest_quarters
        ],
    )
    return reduce(
        DataFrame.unionByName, results, create_local_dataframe(spark, [], RESULT_SCHEMA)
    )


def _backtest_quarter(
    orders: DataFrame, start: datetime.date, threshold: float
) -> DataFrame:
    """Return one result row for a quarter. Model metrics are null unless the training set has both classes."""
    training_set = TrainingSet.prepare(orders.filter(F.col("known_on") < start))
    test_df = orders.filter(F.col("quarter_start") == start)
    if training_set.has_both_classes:
        scored_df = fit_logistic(training_set).score(test_df)
    else:
        scored_df = test_df.withColumn("probability", F.lit(None).cast("double"))

    predicted_late = (F.col("probability") >= threshold).cast("int")
    true_positives = F.sum(predicted_late * F.col(LABEL))
    predicted_positives = F.sum(predicted_late)
    return scored_df.groupBy("quarter_start").agg(
        F.lit(training_set.size).cast("bigint").alias("train_rows"),
        F.count("*").alias("test_rows"),
        F.sum(LABEL).alias("late_rows"),
        true_positives.alias("true_positive"),
        (predicted_positives - true_positives).alias("false_positive"),
        F.when(
            predicted_positives.isNotNull(),
            ratio_or_zero(2 * true_positives, predicted_positives + F.sum(LABEL)),
        ).alias("f1_score"),
    )
