"""Per-feature explanations of logistic regression predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.numbers import format_fixed_point
from latewatch.learning.logistic import LogisticModel
from latewatch.learning.model import DelayModel


def explain(df: DataFrame, model: DelayModel) -> DataFrame:
    """Add `probability` and its formatted string, and decompose each row's log-odds into feature contributions.

    `base_log_odds` is the mean log-odds over the training set, and `contributions` holds each feature's offset
    from that baseline. `main_reason` is the feature with the largest positive contribution, or null if there is none.
    """
    if not isinstance(model, LogisticModel):
        raise TypeError(
            f"only the log-odds of a logistic model are a sum over inputs, not those of {model.model_name}"
        )
    terms = model.terms()
    mean_terms = _mean_contributions(model)
    feature_names = list(model.feature_set.columns)
    contributions = F.array(
        *[
            terms.get(name, F.lit(0.0)) - mean_terms.get(name, 0.0)
            for name in feature_names
        ]
    )
    scored_df = model.score_coded(model.encoder.with_codes(df)).withColumn(
        "contributions", contributions
    )
    max_contribution = F.array_max("contributions")
    return scored_df.select(
        *df.columns,
        "probability",
        F.concat(format_fixed_point(100 * F.col("probability"), 2), F.lit("%")).alias(
            "probability_text"
        ),
        F.lit(model.intercept + sum(mean_terms.values())).alias("base_log_odds"),
        "contributions",
        F.when(
            max_contribution > 0,
            F.lit(feature_names)[
                F.array_position("contributions", max_contribution) - 1
            ],
        ).alias("main_reason"),
    )


def _mean_contributions(model: LogisticModel) -> dict[str, float]:
    """Return each categorical feature's mean term over the training set. Numeric features are centered, so their mean is 0."""
    if not model.encoder.categorical:
        return {}
    categories_df = model.encoder.vocabulary.withColumns(
        {
            feature.code_column: F.col("slot") - feature.first_slot
            for feature in model.encoder.categorical
        }
    )
    terms, mean_exprs = model.terms(), []
    for feature in model.encoder.categorical:
        order_count = F.when(F.col("feature") == feature.name, F.col("orders"))
        mean_exprs.append(
            (F.sum(order_count * terms[feature.name]) / F.sum(order_count)).alias(
                feature.name
            )
        )
    return categories_df.agg(*mean_exprs).first().asDict()
