import pandas as pd
import pytest
from latewatch.learning.backtest import quarterly_backtest
from latewatch.queries import features
from tests.helpers import connect_duckdb


@pytest.fixture(scope="module")
def awkward_features(spark, awkward_dir):
    return features.feature_table(spark, awkward_dir)


def test_quarter_without_training_data_has_null_metrics(awkward_features):
    (row,) = quarterly_backtest(
        awkward_features.where("order_purchase_timestamp < '2024-04-01'")
    ).collect()
    assert row.train_rows == 0 < row.test_rows
    assert (row.true_positive, row.false_positive, row.f1_score) == (None, None, None)
