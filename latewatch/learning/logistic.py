"""Baseline model: class-balanced logistic regression trained with MLlib."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any, ClassVar

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.functions.numbers import constant_array
from latewatch.learning.model import DelayModel, sigmoid
from latewatch.learning.training_set import TrainingSet
from latewatch.operators.orders import LABEL

# MLlib's feature limit for Newton's method, and the iteration count at which it is considered not to converge.
MAX_NEWTON_FEATURES = 4096
MAX_NEWTON_STEPS = 50

# The remaining error is roughly the square of this step size, which is still above the floating-point
# noise of summing over very large datasets.
NEWTON_STEP_TOLERANCE = 0.001

# Small enough that the loss of a prior (penalty) row is quadratic to six digits.
PRIOR_FEATURE_VALUE = 0.001

# Maximum deviation from the optimum: relative error in the objective, and absolute error in any probability.
OBJECTIVE_TOLERANCE = 1e-4
PROBABILITY_TOLERANCE = 0.01


class NotConvergedError(RuntimeError):
    """Raised when a solver stops before reaching the optimum."""


@dataclass(frozen=True)
class LogisticModel(DelayModel):
    """Logistic regression with coefficients in encoded feature order, scored with native column expressions."""

    model_name: ClassVar[str] = "Logistic Regression"

    intercept: float
    coefficients: dict[str, float]

    def terms(self) -> dict[str, Column]:
        """Return each feature's contribution to the log-odds, for rows encoded by `encoder.with_codes`."""
        numeric_terms = {
            name: self.coefficients[name] * value
            for name, value in self.encoder.numbers().items()
        }
        category_coefficients = constant_array(
            list(self.coefficients.values())[len(numeric_terms) :], "double"
        )
        category_indices = self.encoder.slots()
        return numeric_terms | {
            name: F.coalesce(F.get(category_coefficients, index), F.lit(0.0))
            for name, index in category_indices.items()
        }

    def log_odds(self) -> Column:
        """Return the log-odds of a late delivery for encoded rows."""
        return sum(self.terms().values(), F.lit(self.intercept))

    def score_coded(self, encoded_df: DataFrame) -> DataFrame:
        return encoded_df.withColumn("probability", sigmoid(self.log_odds()))

    def save_parameters(self, directory: str) -> dict[str, Any]:
        return {"intercept": self.intercept, "coefficients": self.coefficients}

    def slope(self, name: str) -> float:
        """Return the change in log-odds per unit of a numeric feature, or 0 if the model doesn't use it."""
        return next(
            (
                self.coefficients[name] / feature.scale
                for feature in self.encoder.numeric
                if feature.name == name
            ),
            0.0,
        )


def fit_logistic(train: TrainingSet, max_iterations: int = 2000) -> LogisticModel:
    """Fit by minimising the class-weighted sum of log losses plus an L2 penalty of half the squared coefficients.

    Newton's method converges in about seven passes, even with rare categories. L-BFGS takes hundreds,
    so it is only a fallback for when there are too many features or Newton's method doesn't converge.
    Either result is validated, and `NotConvergedError` is raised if it is not the optimum.
    """
    if not train.has_both_classes:
        raise ValueError(
            "logistic regression needs both late and on-time orders to train on"
        )
    feature_names = train.encoder.encoded_names()
    training_df = _build_training_examples(train).persist()
    examples_df = training_df.select("label", "weight", "features")
    try:
        solution = _solve_newton(
            examples_df,
            train.size,
            len(feature_names),
            min(max_iterations, MAX_NEWTON_STEPS),
        )
        *coefficients, intercept = solution or _solve_lbfgs(
            examples_df, train.size, max_iterations
        )
        model = LogisticModel(
            train.feature_set,
            train.encoder,
            intercept,
            dict(zip(feature_names, coefficients, strict=True)),
        )
        _check_convergence(model, training_df)
    finally:
        training_df.unpersist()
    return model


def _build_training_examples(train: TrainingSet) -> DataFrame:
    """Return encoded rows with `label`, `weight` and a `features` vector ending in a 1 for the intercept."""
    weight = F.lit(train.class_sizes.balanced_weights)[F.col(LABEL)]
    weighted_df = train.coded().withColumns(
        {"label": F.col(LABEL).cast("double"), "weight": weight, "constant": F.lit(1.0)}
    )
    return train.encoder.with_vectors(
        weighted_df.drop("order_id", *train.feature_set.categorical),
        "features",
        "constant",
    )


def _check_convergence(model: LogisticModel, examples_df: DataFrame) -> None:
    """Estimate the remaining per-feature Newton steps in one pass, and raise if their effect exceeds the tolerances.

    Shifting all one-hot coefficients of a feature against the intercept changes only the penalty, which
    per-feature steps can't detect. Those coefficients have mean 0 at the optimum, so their mean is
    included in the error estimate.
    """
    numeric_values = model.encoder.numbers().values()
    category_indices = model.encoder.slots().values()
    coefficients = np.array([*model.coefficients.values(), 0.0])
    indices = [
        *map(F.lit, range(len(numeric_values))),
        *(index + len(numeric_values) for index in category_indices),
        F.lit(len(coefficients) - 1),
    ]
    values = [*numeric_values, *[F.lit(1.0)] * (len(category_indices) + 1)]
    entries = [
        F.struct(index.alias("place"), value.alias("x"))
        for index, value in zip(indices, values, strict=True)
    ]
    row_stats_df = model.score_coded(examples_df).select(
        F.array(*entries).alias("entries"),
        F.expr("weight * (probability - label) AS slope"),
        F.expr("weight * probability * (1 - probability) AS bend"),
        F.expr("-weight * ln(greatest(abs(1 - label - probability), 1e-300D)) AS loss"),
    )
    by_feature = (
        row_stats_df.select(F.inline("entries"), "slope", "bend", "loss")
        .filter("place IS NOT NULL")
        .groupBy("place")
    )
    sums = (
        by_feature.agg(
            F.expr("sum(slope * x)"), F.expr("sum(bend * x * x)"), F.sum("loss")
        )
        .toArrow()
        .sort_by("place")
    )
    loss_gradient, hessian_diagonal, loss = (
        column.to_numpy() for column in sums.columns[1:]
    )

    gradient = loss_gradient + coefficients
    newton_steps = np.abs(gradient) / (hessian_diagonal + 1)
    group_sizes = np.array(
        [1] * len(numeric_values)
        + [feature.size for feature in model.encoder.categorical]
        + [1]
    )
    group_starts = np.cumsum(group_sizes) - group_sizes
    group_means = np.where(
        group_starts >= len(numeric_values),
        np.add.reduceat(coefficients, group_starts) / group_sizes,
        0,
    )
    objective_gap = (
        np.abs(gradient) @ newton_steps + group_sizes @ group_means**2
    ) / (2 * loss[-1] + coefficients @ coefficients)
    # The sigmoid's slope is at most 1/4, so a probability changes by at most a quarter of the change in log-odds.
    probability_error = (
        np.maximum.reduceat(newton_steps, group_starts).sum()
        + np.abs(group_means).sum()
    ) / 4
    if not (
        objective_gap <= OBJECTIVE_TOLERANCE
        and probability_error <= PROBABILITY_TOLERANCE
    ):
        raise NotConvergedError(
            f"the fit is about {objective_gap:.2%} above its minimum, its scores up to {probability_error:.3f} off"
        )


def _solve_newton(
    examples_df: DataFrame, row_count: int, feature_count: int, max_steps: int
) -> list[float] | None:
    """Solve with iteratively reweighted least squares. Return None on too many features or non-convergence.

    The solver's built-in regularisation varies with its working weights, so the penalty is supplied as
    extra rows instead (Greenland's data augmentation prior). A row with label 0.5, one tiny feature value
    `e` and weight 4 / e^2 has a loss of half that feature's squared coefficient, plus a constant.
    """
    if feature_count >= MAX_NEWTON_FEATURES:
        return None
    prior_features = F.expr(
        f"transform(sequence(0, {feature_count}), position -> if(position = id, {PRIOR_FEATURE_VALUE}D, 0))"
    )
    prior_df = examples_df.sparkSession.range(feature_count, numPartitions=1).select(
        F.lit(0.5).alias("label"),
        F.lit(4 / PRIOR_FEATURE_VALUE**2).alias("weight"),
        array_to_vector(prior_features),
    )
    solver = GeneralizedLinearRegression(
        family="binomial",
        fitIntercept=False,
        weightCol="weight",
        maxIter=max_steps,
        tol=NEWTON_STEP_TOLERANCE,
    )
    # The solver's initial estimate grows with the weights and may overshoot. Scale them down to start near zero.
    fitted_model = solver.fit(
        examples_df.union(prior_df).withColumn("weight", F.col("weight") / row_count)
    )
    return (
        fitted_model.coefficients.toArray().tolist()
        if fitted_model.summary.numIterations < max_steps
        else None
    )


def _solve_lbfgs(
    examples_df: DataFrame, row_count: int, max_iterations: int
) -> list[float]:
    """Solve with L-BFGS. The weights sum to `row_count`, so the penalty on the mean loss is 1 / `row_count`."""
    solver = LogisticRegression(
        weightCol="weight",
        regParam=1 / row_count,
        standardization=False,
        maxIter=max_iterations,
        tol=1e-12,
    )
    fitted_model = solver.fit(examples_df)
    *coefficients, constant_coefficient = fitted_model.coefficients.toArray().tolist()
    return [*coefficients, constant_coefficient + fitted_model.intercept]
