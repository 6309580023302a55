"""Base class and shared helpers for fitted models."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.functions.decisions import EXPERIMENT_SEPARATOR
from latewatch.learning.encoding import Encoder
from latewatch.learning.feature_sets import FeatureSet


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the logistic function."""
    return 1 / (1 + F.exp(-log_odds))


@dataclass(frozen=True)
class DelayModel(ABC):
    """A fitted classifier with its feature set and encoder."""

    model_name: ClassVar[str]

    feature_set: FeatureSet
    encoder: Encoder

    @property
    def experiment(self) -> str:
        """The experiment name shown on leaderboards: the model family and the feature set."""
        return f"{self.model_name}{EXPERIMENT_SEPARATOR}{self.feature_set.name}"

    def score(self, df: DataFrame) -> DataFrame:
        """Add a late-delivery `probability` column to a DataFrame that contains the model's features."""
        return self.score_coded(self.encoder.with_codes(df)).select(
            *df.columns, "probability"
        )

    @abstractmethod
    def score_coded(self, encoded_df: DataFrame) -> DataFrame:
        """Add a `probability` column to rows already encoded by `encoder.with_codes`."""

    @abstractmethod
    def save_parameters(self, directory: str) -> dict[str, Any]:
        """Return the model-specific fields that serialise as plain data, and write the rest to `directory`."""

    @classmethod
    def load_parameters(
        cls, directory: str, saved_params: dict[str, Any]
    ) -> dict[str, Any]:
        """Restore the model-specific fields from `directory` and the output of `save_parameters`."""
        return saved_params
