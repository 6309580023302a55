"""Convert delay probabilities to predictions and human-readable labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 0.5

# Probabilities at or beyond these thresholds are reported as high confidence.
SURELY_ON_TIME, SURELY_LATE = 0.25, 0.75

EXPERIMENT_SEPARATOR = " | "


def has_valid_probability() -> Column:
    """Check that `probability` is in [0, 1]. NaN fails because Spark orders it above all other numbers."""
    return F.col("probability").between(0, 1)


def delay_label(is_late: Column) -> Column:
    """Map 1 to 'Delayed' and 0 to 'On time'."""
    return F.when(is_late == 1, "Delayed").when(is_late == 0, "On time")


def decision_columns(threshold: Column | float) -> dict[str, Column]:
    """Return the prediction, label and confidence columns, all null if `probability` is invalid."""
    probability = F.when(has_valid_probability(), F.col("probability"))
    prediction = (probability >= threshold).cast("int")
    is_high_confidence = (probability <= SURELY_ON_TIME) | (probability >= SURELY_LATE)
    return {
        "prediction": prediction,
        "label": delay_label(prediction),
        "confidence": F.when(is_high_confidence, "High").when(
            ~is_high_confidence, "Medium"
        ),
    }


def experiment_name() -> Column:
    """Concatenate the model name and feature set, returning null if either is null."""
    return F.concat("model_name", F.lit(EXPERIMENT_SEPARATOR), "feature_set").alias(
        "experiment"
    )
