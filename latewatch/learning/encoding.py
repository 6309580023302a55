"""Feature preprocessing, fitted on training data only and applicable to any DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.functions.numbers import finite_or_null
from latewatch.learning.feature_sets import FeatureSet
from latewatch.operators.joins import join_lookup
from latewatch.operators.medians import exact_medians
from latewatch.operators.ranking import weighted_mode, with_row_numbers
from latewatch.session import broadcast_limit, run_concurrently
from latewatch.sources.scratch import materialize

VOCABULARY_SCHEMA = "feature string, category string, slot int, encoded_name string, orders bigint, is_fill boolean"

# Per-category overhead in a broadcast table, excluding the category string itself.
BYTES_PER_CATEGORY = 32


def fit_numeric_scaling(train_df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Compute each feature's median, and its mean and standard deviation after median imputation.

    The post-imputation statistics are derived from those of the observed values, which avoids an extra
    pass. Features with no observed values are omitted.
    """
    value_exprs = {name: finite_or_null(name).cast("double") for name in input_cols}
    summaries = [
        F.struct(
            F.lit(name).alias("feature"),
            F.lit(index).alias("index"),
            (F.count("*") - F.count(value)).alias("missing"),
            F.avg(value.isNull().cast("int")).alias("missing_share"),
            F.avg(value).alias("present_mean"),
            F.var_pop(value).alias("present_variance"),
            (F.min(value) == F.max(value)).alias("constant"),
        )
        for index, (name, value) in enumerate(value_exprs.items())
    ]
    medians = (
        exact_medians(train_df, [], value_exprs).select(F.array(*input_cols)).scalar()
    )
    missing_rate = F.col("missing_share")
    fill_offset = F.col("fill_value") - F.col("present_mean")
    variance = (1 - missing_rate) * (
        F.col("present_variance") + missing_rate * fill_offset * fill_offset
    )
    return (
        train_df.agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .filter(F.col("present_mean").isNotNull())
        .withColumn("fill_value", medians[F.col("index")])
        .select(
            "feature",
            "missing",
            "fill_value",
            (F.col("present_mean") + missing_rate * fill_offset).alias("mean"),
            F.when(F.col("constant"), 1.0).otherwise(F.sqrt(variance)).alias("scale"),
        )
    )


def build_category_vocabulary(
    train_df: DataFrame, input_cols: Sequence[str]
) -> DataFrame:
    """Assign each category a one-hot index (`slot`) and name, ordered by input column and then by category.

    Each feature's most frequent category is flagged `is_fill`, and its `orders` count includes the nulls.
    """
    unpivoted_df = train_df.select(*input_cols).unpivot(
        [], list(input_cols), "feature", "category"
    )
    counts_df = materialize(
        unpivoted_df.groupBy("feature", "category").count(), "category-tallies"
    )
    fill_values_df = counts_df.groupBy("feature").agg(
        weighted_mode(F.col("category"), "count").alias("fill"),
        F.sum(F.when(F.col("category").isNull(), F.col("count")).otherwise(0)).alias(
            "missing"
        ),
    )
    input_order = F.array_position(F.lit(list(input_cols)), F.col("feature"))
    is_fill = F.col("category") == F.col("fill")
    # Safe to broadcast: there is only one fill value per feature.
    return (
        with_row_numbers(counts_df.dropna(), [input_order, "category"])
        .join(F.broadcast(fill_values_df), "feature")
        .select(
            "feature",
            "category",
            (F.col("position") - 1).cast("int").alias("slot"),
            F.concat_ws("_", "feature", "category").alias("encoded_name"),
            (F.col("count") + F.when(is_fill, F.col("missing")).otherwise(0)).alias(
                "orders"
            ),
            is_fill.alias("is_fill"),
        )
    )


@dataclass(frozen=True)
class NumericInput:
    """Imputation and scaling parameters for a numeric feature."""

    name: str
    fill: float
    mean: float = 0.0
    scale: float = 1.0

    def encoded(self) -> Column:
        return (
            F.coalesce(finite_or_null(self.name), F.lit(self.fill)) - self.mean
        ) / self.scale


@dataclass(frozen=True)
class CategoricalInput:
    """Imputation value and vocabulary index range for a categorical feature."""

    name: str
    fill: str
    first_slot: int
    size: int
    text_bytes: int

    @property
    def code_column(self) -> str:
        return f"_{self.name}_code"


@dataclass(frozen=True)
class Encoder:
    """Fitted preprocessor that encodes a row as numeric features followed by one-hot indicators.

    `vocabulary` is kept as a materialized table and applied with joins, so it can be arbitrarily large.
    """

    numeric: list[NumericInput]
    categorical: list[CategoricalInput]
    vocabulary: DataFrame | None = field(default=None, compare=False)

    @classmethod
    def fit(cls, train_df: DataFrame, feature_set: FeatureSet) -> Encoder:
        """Fit imputation values, scaling and the vocabulary. Features with no observed training values are dropped."""

        def fit_numeric() -> list[NumericInput]:
            if not feature_set.numeric:
                return []
            scaling_df = fit_numeric_scaling(train_df, feature_set.numeric).select(
                "feature", "fill_value", "mean", "scale"
            )
            inputs_by_name = {
                row.feature: NumericInput(*row) for row in scaling_df.collect()
            }
            return [
                inputs_by_name[name]
                for name in feature_set.numeric
                if name in inputs_by_name
            ]

        def fit_categorical() -> tuple[list[CategoricalInput], DataFrame]:
            vocabulary_df = materialize(
                build_category_vocabulary(train_df, feature_set.categorical),
                "vocabulary",
            )
            stats_df = vocabulary_df.groupBy("feature").agg(
                F.max_by("category", "is_fill"),
                F.min("slot"),
                F.count("*"),
                F.sum(F.octet_length("category")),
            )
            categorical_inputs = [CategoricalInput(*row) for row in stats_df.collect()]
            return (
                sorted(categorical_inputs, key=lambda feature: feature.first_slot),
                vocabulary_df,
            )

        numeric, categorical_result = run_concurrently(
            train_df.sparkSession, fit_numeric, fit_categorical
        )
        return cls(numeric, *categorical_result)

    def save(self, folder: str) -> dict[str, Any]:
        """Write the vocabulary under `folder` and return the remaining parameters as a serializable dict."""
        if self.categorical:
            self.vocabulary.write.parquet(f"{folder}/vocabulary")
        return {
            "numeric": list(map(asdict, self.numeric)),
            "categorical": list(map(asdict, self.categorical)),
        }

    @classmethod
    def load(cls, spark: SparkSession, folder: str, params: dict[str, Any]) -> Encoder:
        """Load an encoder from `folder` and the parameters returned by `save`."""
        categorical = [CategoricalInput(**item) for item in params["categorical"]]
        vocabulary_df = (
            spark.read.schema(VOCABULARY_SCHEMA).parquet(f"{folder}/vocabulary")
            if categorical
            else None
        )
        return cls(
            [NumericInput(**item) for item in params["numeric"]],
            categorical,
            vocabulary_df,
        )

    def restricted_to(self, feature_set: FeatureSet) -> Encoder:
        """Return a copy limited to `feature_set`, equivalent to fitting on that subset of features."""
        return replace(
            self,
            numeric=[
                feature
                for feature in self.numeric
                if feature.name in feature_set.columns
            ],
            categorical=[
                feature
                for feature in self.categorical
                if feature.name in feature_set.columns
            ],
        )

    def unscaled(self) -> Encoder:
        """Return a copy with scaling disabled, for use with tree models."""
        return replace(
            self,
            numeric=[
                NumericInput(feature.name, feature.fill) for feature in self.numeric
            ],
        )

    def encoded_names(self) -> list[str]:
        """Collect the encoded feature names in vector order, for labeling model parameters."""
        vocabulary_df = self.vocabulary.filter(
            F.col("feature").isin([feature.name for feature in self.categorical])
        )
        one_hot_names = (
            vocabulary_df.select("slot", "encoded_name")
            .toArrow()
            .sort_by("slot")["encoded_name"]
            .to_pylist()
        )
        return [feature.name for feature in self.numeric] + one_hot_names

    def numbers(self) -> dict[str, Column]:
        """Return the imputed and scaled numeric feature columns."""
        return {feature.name: feature.encoded() for feature in self.numeric}

    def slots(self) -> dict[str, Column]:
        """Return each categorical feature's index among all one-hot indicators, null if unseen. Requires `with_codes`."""
        slots, offset = {}, 0
        for feature in self.categorical:
            slots[feature.name] = (
                F.nullif(feature.code_column, F.lit(feature.size)) + offset
            )
            offset += feature.size
        return slots

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add a category index column per categorical feature. Unseen categories get the last index plus one."""
        broadcast_threshold = broadcast_limit(df.sparkSession)
        salt_source = F.struct(*df.columns)
        # Join the largest lookup first, while the input may still be a plain table scan.
        for feature in sorted(self.categorical, key=lambda feature: -feature.size):
            codes_df = self.vocabulary.filter(F.col("feature") == feature.name).select(
                F.col("category").alias("_category"),
                (F.col("slot") - feature.first_slot).alias(feature.code_column),
            )
            df = df.withColumn(
                "_category", F.coalesce(feature.name, F.lit(feature.fill))
            )
            if (
                feature.text_bytes + BYTES_PER_CATEGORY * feature.size
                <= broadcast_threshold
            ):
                df = df.join(F.broadcast(codes_df), "_category", "left")
            else:
                df = join_lookup(df, codes_df, ["_category"], spread_by=salt_source)
            df = df.drop("_category")
        filled_codes = {
            feature.code_column: F.coalesce(feature.code_column, F.lit(feature.size))
            for feature in self.categorical
        }
        return df.withColumns(filled_codes)

    def with_vectors(
        self, indexed_df: DataFrame, output_col: str, *extra_cols: str
    ) -> DataFrame:
        """Add an MLlib vector of numeric features, one-hot indicators and `extra_cols`. Requires `with_codes`."""
        numeric_exprs = {
            f"_{name}_number": value for name, value in self.numbers().items()
        }
        code_cols = [feature.code_column for feature in self.categorical]
        one_hot_cols = [f"{code_col}_indicators" for code_col in code_cols]
        df = indexed_df.withColumns(numeric_exprs)
        for feature in self.categorical:
            # Set the cardinality in the column metadata so that MLlib does not scan the data to compute it.
            df = df.withMetadata(
                feature.code_column,
                {"ml_attr": {"type": "nominal", "num_vals": feature.size + 1}},
            )
        # The last index is reserved for unseen categories, so dropLast keeps an indicator for every known category.
        df = (
            OneHotEncoder(inputCols=code_cols, outputCols=one_hot_cols, dropLast=True)
            .fit(df)
            .transform(df)
        )
        assembler = VectorAssembler(
            inputCols=[*numeric_exprs, *one_hot_cols, *extra_cols], outputCol=output_col
        )
        return assembler.transform(df).select(*indexed_df.columns, output_col)

    def encode(self, df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
        """Encode numeric columns in place (null if dropped by `fit`) and add the active one-hot indices as `hot_slots`."""
        null_defaults = {name: F.lit(None).cast("double") for name in numeric_cols}
        hot_slots = F.array_compact(F.array(*self.slots().values()).cast("array<int>"))
        encoded_df = self.with_codes(df).withColumns(
            null_defaults | self.numbers() | {"hot_slots": hot_slots}
        )
        return encoded_df.select(*df.columns, "hot_slots")
