"""Feature preprocessing as Spark ML stages, for use in pipelines that can be fitted, saved, loaded and extended."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from typing import Any

from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from flockwise.operators.features import select_features, filter_valid_rows
from flockwise.operators.scaling import (
    FeatureStats,
    count_out_of_range,
    fit_stats,
    scale,
)


class _FeatureStage(HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that operate on the feature columns ``inputCols`` and are persisted as their params."""

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._set(**params)


class FeatureSelector(_FeatureStage, Transformer):
    """Selects the feature columns and the passthrough columns in ``keepCols``."""

    keepCols = Param(
        Params._dummy(), "keepCols", "columns that pass through beside the features"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return select_features(
            dataset, self.getInputCols(), self.getOrDefault(self.keepCols)
        )


class NumberParser(_FeatureStage, Transformer):
    """Casts the features to doubles and drops rows with any non-numeric feature."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return filter_valid_rows(dataset, self.getInputCols())


class _ScalerStage(_FeatureStage):
    method = Param(Params._dummy(), "method", "minmax, zscore or unit_std")


class FeatureScaler(_ScalerStage, Estimator):
    """Fits the feature statistics used by the scaling ``method``."""

    def _fit(self, dataset: DataFrame) -> FeatureScalerModel:
        stats = {
            name: asdict(col_stats)
            for name, col_stats in fit_stats(dataset, self.getInputCols()).items()
        }
        return FeatureScalerModel(
            inputCols=self.getInputCols(),
            method=self.getOrDefault(self.method),
            stats=stats,
        )


class FeatureScalerModel(_ScalerStage, Model):
    """Outputs ``<feature>_scaled`` columns and ``n_outside``, the number of features outside the fitted range."""

    stats = Param(Params._dummy(), "stats", "the fitted statistics of each feature")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        saved_stats = self.getOrDefault(self.stats)
        stats = {
            name: FeatureStats(**saved_stats[name]) for name in self.getInputCols()
        }
        with_counts_df = dataset.selectExpr(
            "*", f"{count_out_of_range(stats)} AS n_outside"
        )
        scaled_df = scale(with_counts_df, stats, self.getOrDefault(self.method))
        return scaled_df.selectExpr("* EXCEPT (n_outside)", "n_outside")


def feature_chain(
    features: Sequence[str], keep: Sequence[str] = (), method: str = "minmax"
) -> Pipeline:
    """Build a pipeline that selects, parses and scales the features of a raw table."""
    feature_cols = list(features)
    return Pipeline(
        stages=[
            FeatureSelector(inputCols=feature_cols, keepCols=list(keep)),
            NumberParser(inputCols=feature_cols),
            FeatureScaler(inputCols=feature_cols, method=method),
        ]
    )
