"""Feature elimination and prediction with any regressor of ``pyspark.ml``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulus.functions.columns import ref

VECTOR = "_features"


def _assembled(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``df`` with its features as a vector; a row that lacks one gets NaN there."""
    return VectorAssembler(inputCols=list(features), outputCol=VECTOR, handleInvalid="keep").transform(df)


@dataclass(frozen=True)
class FittedEstimator:
    """A fitted model with the features it was given, in their order."""

    model: Model
    features: list[str]

    def importances(self) -> np.ndarray:
        """How much each feature matters: its importance, or the size of its coefficient."""
        for name in ("featureImportances", "coefficients"):
            if hasattr(self.model, name):
                return np.abs(getattr(self.model, name).toArray())
        raise TypeError(f"{type(self.model).__name__} has neither importances nor coefficients")

    def predict(self, df: DataFrame, output: str) -> DataFrame:
        """``df`` with the predictions as column ``output``."""
        made = self.model.transform(_assembled(df, self.features))
        return made.select(*[ref(c) for c in df.columns], F.col(self.model.getPredictionCol()).alias(output))


def fit_estimator(estimator: Estimator, df: DataFrame, features: Sequence[str], target: str) -> FittedEstimator:
    """Fit ``estimator`` to the rows of ``df`` that have the target and every feature."""
    rows = df.select(*[ref(c).cast("double").alias(c) for c in [*features, target]]).dropna()
    settings = {estimator.getParam("featuresCol"): VECTOR, estimator.getParam("labelCol"): target}
    return FittedEstimator(estimator.fit(_assembled(rows, features), settings), list(features))


def eliminate_with(estimator: Estimator, df: DataFrame, features: Sequence[str], target: str, keep: int) -> FittedEstimator:
    """Refit without the least important feature until ``keep`` are left.

    The earlier feature goes on a tie.  Coefficients are compared as they are,
    so scale the features first for a linear estimator that doesn't.
    """
    fitted = fit_estimator(estimator, df, features, target)
    while len(fitted.features) > keep:
        least = int(np.argmin(fitted.importances()))
        left = [f for i, f in enumerate(fitted.features) if i != least]
        fitted = fit_estimator(estimator, df, left, target)
    return fitted
