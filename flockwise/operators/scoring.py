"""Inference with a saved model: validate raw rows, scale them with saved statistics and assign clusters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from flockwise.functions.columns import columns_except, quote
from flockwise.functions.vectors import pack
from flockwise.operators.assign import label_rows
from flockwise.operators.centers import Centers
from flockwise.operators.features import validate_features
from flockwise.operators.scaling import SCALERS, Stats


@dataclass(frozen=True)
class Scorer:
    """Holds scaling statistics, in feature order, and the centers fitted on data scaled with them using ``method``."""

    stats: Stats
    centers: Centers
    method: str = "minmax"

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns of a batch or streaming DataFrame with ``features``, ``cluster_id`` and ``dist``.

        Invalid rows are kept with a null cluster, and ``first_bad`` and ``cells`` give the reason. A feature whose
        saved range is empty or unknown defaults to 0.5. Values outside the range are not clipped.
        """
        scaled_expr = pack(
            f"if(first_bad IS NULL, coalesce({SCALERS[self.method](quote(name), col_stats)}, 0.5D), NULL)"
            for name, col_stats in self.stats.items()
        )
        validated_df = validate_features(df, list(self.stats))
        vectors_df = validated_df.selectExpr(
            *columns_except(validated_df, self.stats), f"{scaled_expr} AS features"
        )
        return label_rows(vectors_df, self.centers)
