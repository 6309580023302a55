"""Search for the shortest promised lead time that a model predicts will be met."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.learning.logistic import LogisticModel
from latewatch.learning.model import DelayModel

LEAD_TIME_COLUMN = "promised_lead_days"


def safe_lead_times(
    scenarios_df: DataFrame,
    model: DelayModel,
    threshold: float,
    step_days: float = 0.5,
    max_days: float = 120,
) -> DataFrame:
    """Return the shortest lead time per scenario whose delay probability is below the threshold.

    Lead times are searched from 0 in increments of `step_days`. Each scenario's candidates are generated,
    scored and aggregated within one task, so the exploded rows are never shuffled.
    """
    candidates_df = (
        model.encoder.with_codes(scenarios_df)
        .repartition(
            scenarios_df.sparkSession.sparkContext.defaultParallelism, "scenario_id"
        )
        .withColumns(
            {"requested": F.col(LEAD_TIME_COLUMN), LEAD_TIME_COLUMN: F.lit(0.0)}
        )
        .withColumn(
            "step",
            F.explode(
                _candidate_steps(model, threshold, step_days, int(max_days / step_days))
            ),
        )
        .withColumn(LEAD_TIME_COLUMN, F.col("step") * float(step_days))
        .transform(model.score_coded)
    )
    safe_lead_time = F.when(F.col("probability") < threshold, F.col(LEAD_TIME_COLUMN))
    return candidates_df.groupBy("scenario_id").agg(
        F.max("requested").alias(LEAD_TIME_COLUMN),
        F.min(safe_lead_time).alias("safe_lead_days"),
        (F.min(safe_lead_time) - F.max("requested")).alias("extra_days"),
        F.min_by("probability", safe_lead_time).alias("probability"),
    )


def _candidate_steps(
    model: DelayModel, threshold: float, step_days: float, max_step: int
) -> Column:
    """Return an array of steps that includes the first safe one, if any. Expects the lead time to be set to 0.

    Tree models are not monotonic, so every step must be scored. A logistic model's log-odds are linear
    in lead time, so the answer is either step 0 or next to where the log-odds cross the threshold.
    """
    if not isinstance(model, LogisticModel):
        return F.sequence(F.lit(0), F.lit(max_step))
    threshold_log_odds = F.ln(F.try_divide(F.lit(threshold), F.lit(1 - threshold)))
    crossing_step = F.try_divide(
        threshold_log_odds - model.log_odds(),
        F.lit(model.slope(LEAD_TIME_COLUMN) * step_days),
    )
    nearby_steps = [
        F.floor(F.least(F.greatest(crossing_step + offset, F.lit(0)), F.lit(max_step)))
        for offset in range(3)
    ]
    return F.array(F.lit(0), *nearby_steps)
