"""Independent reference implementation of logistic regression, using pandas and Newton's method on dense matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd

from latewatch.learning.feature_sets import WITH_DISTANCE


class ReferenceLogisticModel:
    def __init__(self, train: pd.DataFrame):
        self.train = train
        design_df = self.encode(train)
        features = design_df.to_numpy()
        labels = train["is_delayed"].to_numpy()
        sample_weights = (len(labels) / (2 * np.bincount(labels)))[labels]
        l2_penalty = (design_df.columns != "(intercept)").astype(float)
        coefficients = np.zeros(len(l2_penalty))
        for _ in range(25):
            probs = 1 / (1 + np.exp(-features @ coefficients))
            gradient = (
                features.T @ (sample_weights * (probs - labels))
                + l2_penalty * coefficients
            )
            hessian = (
                features.T * (sample_weights * probs * (1 - probs))
            ) @ features + np.diag(l2_penalty)
            coefficients -= np.linalg.solve(hessian, gradient)
        self.coefficients = pd.Series(coefficients, design_df.columns)

    def encode(self, df: pd.DataFrame) -> pd.DataFrame:
        columns = {"(intercept)": pd.Series(1.0, df.index)}
        for name in WITH_DISTANCE.numeric:
            median = self.train[name].median()
            imputed = self.train[name].fillna(median)
            columns[name] = (df[name].fillna(median) - imputed.mean()) / (
                imputed.std(ddof=0) or 1
            )
        for name in WITH_DISTANCE.categorical:
            imputed = df[name].fillna(self.train[name].mode()[0])
            columns |= {
                f"{name}_{value}": imputed == value
                for value in self.train[name].dropna().unique()
            }
        return pd.DataFrame(columns).astype(float)

    def probability(self, df: pd.DataFrame) -> pd.Series:
        return 1 / (1 + np.exp(-self.encode(df) @ self.coefficients))
