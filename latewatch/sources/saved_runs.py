"""Parse the artifacts of saved training runs: leaderboards, thresholds and feature importances."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.functions.decisions import DEFAULT_THRESHOLD, experiment_name

NAME_FIELDS = ("model_name", "feature_set")
METRIC_FIELDS = ("accuracy", "precision", "recall", "f1_score")
CONFUSION_MATRIX_FIELDS = (
    "true_negative",
    "false_positive",
    "false_negative",
    "true_positive",
)

# JSON keys that leaderboards have used for the threshold, in order of precedence.
THRESHOLD_KEYS = ("threshold", "decision_threshold")

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _with_parsed_entries(runs_df: DataFrame) -> DataFrame:
    """Parse `results_json` into an `entries` column, null unless it is a valid JSON array of objects.

    Values are kept as variants to distinguish missing keys from nulls and numbers from strings. Spark ignores
    trailing content after a JSON value, so the text is wrapped with a sentinel that parses only if there is none.
    """
    sentinel = F.md5("results_json")
    wrapped_json = F.concat(
        F.lit('{"entries":'), "results_json", F.lit(',"seal":"'), sentinel, F.lit('"}')
    )
    fields_ddl = ", ".join(
        f"{key}: variant"
        for key in (
            *NAME_FIELDS,
            *THRESHOLD_KEYS,
            *METRIC_FIELDS,
            *CONFUSION_MATRIX_FIELDS,
        )
    )
    parsed = F.from_json(
        wrapped_json,
        f"entries array<struct<{fields_ddl}>>, seal string",
        STRICT_JSON_OPTIONS,
    )
    is_valid = (F.col("parsed.seal") == sentinel) & F.forall(
        "parsed.entries", lambda entry: entry.isNotNull()
    )
    return runs_df.withColumn("parsed", parsed).withColumn(
        "entries", F.when(is_valid, F.col("parsed.entries"))
    )


def _variant_to_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _variant_to_double(value: Column) -> Column:
    return F.when(
        F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.cast("double"),
    )


def _variant_to_bigint(value: Column) -> Column:
    return F.when(_variant_to_double(value) % 1 == 0, value.try_cast("bigint"))


def parse_saved_results(runs_df: DataFrame) -> DataFrame:
    """Return one row per leaderboard entry, normalizing either threshold key to a `threshold` column."""
    entry = F.col("entry")

    def uses_key(key: str) -> Column:
        return F.exists("entries", lambda item: item[key].isNotNull()).alias(
            f"uses_{key}"
        )

    preferred_key, fallback_key = THRESHOLD_KEYS
    threshold = (
        F.when(F.col(f"uses_{preferred_key}"), _variant_to_double(entry[preferred_key]))
        .when(F.col(f"uses_{fallback_key}"), _variant_to_double(entry[fallback_key]))
        .otherwise(DEFAULT_THRESHOLD)
    )
    parsed_df = _with_parsed_entries(runs_df).select(
        "run_id", "entries", *map(uses_key, THRESHOLD_KEYS)
    )
    results_df = parsed_df.select(
        "*", F.posexplode("entries").alias("index", "entry")
    ).select(
        "run_id",
        (F.col("index") + 1).alias("position"),
        *[_variant_to_string(entry[key]).alias(key) for key in NAME_FIELDS],
        threshold.alias("threshold"),
        *[_variant_to_double(entry[key]).alias(key) for key in METRIC_FIELDS],
        *[_variant_to_bigint(entry[key]).alias(key) for key in CONFUSION_MATRIX_FIELDS],
    )
    return results_df.select(
        "run_id",
        "position",
        *NAME_FIELDS,
        experiment_name(),
        "threshold",
        *METRIC_FIELDS,
        *CONFUSION_MATRIX_FIELDS,
    )


def find_unreadable_runs(runs_df: DataFrame) -> DataFrame:
    """Return the runs whose leaderboard is missing or is not a valid JSON array of objects."""
    problem = F.when(F.col("results_json").isNull(), "missing").otherwise("malformed")
    return (
        _with_parsed_entries(runs_df)
        .filter(F.col("entries").isNull())
        .select("run_id", "saved_at", problem.alias("problem"))
    )


def resolve_scoring_thresholds(runs_df: DataFrame) -> DataFrame:
    """Return each run's saved threshold, falling back to its best model's leaderboard entry, then the default."""
    leaderboard_thresholds_df = (
        parse_saved_results(runs_df)
        .groupBy("run_id", F.col("experiment").alias("best_model_name"))
        .agg(F.min_by("threshold", "position").alias("listed"))
    )
    saved_threshold = F.when(~F.isnan("best_threshold"), F.col("best_threshold"))
    source = (
        F.when(saved_threshold.isNotNull(), "saved")
        .when(F.col("listed").isNotNull(), "results")
        .otherwise("default")
    )
    return runs_df.join(
        leaderboard_thresholds_df, ["run_id", "best_model_name"], "left"
    ).select(
        "run_id",
        F.coalesce(saved_threshold, "listed", F.lit(DEFAULT_THRESHOLD)).alias(
            "threshold"
        ),
        source.alias("source"),
    )


def rank_saved_features(runs_df: DataFrame, top_n: int = 15) -> DataFrame:
    """Rank each run's top features by importance. The array is sorted within each row to avoid a shuffle."""
    valid_importances = F.filter(
        "importances",
        lambda item: item["feature"].isNotNull()
        & (F.abs(item["importance"]) < math.inf),
    )
    with_sort_key = F.transform(
        valid_importances,
        lambda item: F.struct((-item["importance"]).alias("key"), item.alias("item")),
    )
    top_features_df = runs_df.select(
        "run_id",
        F.posexplode(F.slice(F.sort_array(with_sort_key), 1, top_n)).alias(
            "index", "entry"
        ),
    )
    return top_features_df.select(
        "run_id",
        (F.col("index") + 1).alias("rank"),
        "entry.item.feature",
        "entry.item.importance",
    )
