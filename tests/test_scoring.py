from dataclasses import replace

import numpy as np
import pytest
from latewatch.learning.encoding import Encoder, NumericInput
from latewatch.learning.feature_sets import FeatureSet
from latewatch.learning.lead_time import safe_lead_times
from latewatch.learning.logistic import LogisticModel
from latewatch.plans.scoring import ScenarioScorer, score_scenarios
from latewatch.session import create_local_dataframe
from latewatch.sources.catalog import read_table
from tests.exact_logistic import ReferenceLogisticModel
from tests.helpers import (
    assert_same_rows,
    run_reference_sql,
    split_features_chronologically,
)


@pytest.fixture(scope="module")
def exact(awkward_dir):
    return ReferenceLogisticModel(split_features_chronologically(awkward_dir)[0])


@pytest.fixture(scope="module")
def inputs(awkward_dir):
    return (
        run_reference_sql("scenario_features", awkward_dir)
        .set_index("scenario_id")
        .sort_index()
    )


@pytest.mark.parametrize(
    ("slope", "threshold"),
    [(-0.25, 0.5), (-0.01, 0.3), (0.25, 0.5), (0.0, 0.5), (-0.25, 0.0)],
)
def test_logistic_safe_lead_times_match_brute_force(spark, slope, threshold):
    feature_names = ("promised_lead_days", "distance_km")
    encoder = Encoder([NumericInput(name, fill=0.0) for name in feature_names], [])
    model = LogisticModel(
        FeatureSet("Two", feature_names),
        encoder,
        0.0,
        dict(zip(feature_names, (slope, 1.0), strict=True)),
    )
    base_logits = [-3.0, 0.0, 0.125, 0.2, 5.0, 29.9, 30.0, 1e300]
    lead_days = np.arange(241) / 2
    rows = [(str(logit), 1.0, logit) for logit in base_logits]
    scenarios = create_local_dataframe(
        spark, rows, "scenario_id string, promised_lead_days double, distance_km double"
    )
    expected = [
        (
            str(logit),
            next(
                iter(
                    lead_days[1 / (1 + np.exp(-logit - slope * lead_days)) < threshold]
                ),
                None,
            ),
        )
        for logit in base_logits
    ]
    assert_same_rows(
        safe_lead_times(scenarios, model, threshold).select(
            "scenario_id", "safe_lead_days"
        ),
        expected,
    )
