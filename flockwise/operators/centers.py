"""Sets of cluster centers. They are the only data sent to every task, so their size is checked on load."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flockwise.functions import geometry
from flockwise.functions.vectors import is_vector
from flockwise.session import collect_bounded, local_table

# Maximum number of coordinates across all centers that share a pass over the points (32 MB).
MAX_MODEL_VALUES = 4_000_000


@dataclass(frozen=True, eq=False)
class Centers:
    """The centers of one model, sorted by ascending id so that ties go to the lowest id.

    ``dims`` restricts distances to that many leading dimensions. Means always cover all dimensions.
    A *label* is an index into the sorted centers; ``ids[label]`` is the cluster id.
    """

    ids: np.ndarray
    vectors: np.ndarray
    dims: int | None = None

    @classmethod
    def numbered(cls, vectors: np.ndarray) -> Centers:
        """Create centers with sequential ids starting at 0."""
        return cls(np.arange(len(vectors)), np.asarray(vectors, dtype=np.float64))

    def __len__(self) -> int:
        return len(self.ids)

    @property
    def width(self) -> int:
        """The length of each center vector."""
        return self.vectors.shape[1]

    @property
    def spacing(self) -> float:
        """The median nearest-neighbor distance between centers, estimated from a sample."""
        vectors = self.vectors[:, : self.dims]
        distances = geometry.distances(
            vectors[:: 1 + len(vectors) // 32, None, :], vectors
        )
        return (
            float(np.median(np.partition(distances, 1, axis=1)[:, 1]))
            if len(vectors) > 1
            else np.inf
        )

    def label(self, points: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest center."""
        return geometry.find_nearest_centers(
            points[:, : self.dims], self.vectors[:, : self.dims]
        )

    def distances(self, points: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the distance from each point to its assigned center."""
        assigned_centers = self.vectors.T[: self.dims].take(labels, axis=1).T
        return geometry.distances(points[:, : self.dims], assigned_centers)

    def moves_to(self, other: Centers) -> np.ndarray:
        """Return the distance from each center to the center at the same index in ``other``."""
        return geometry.distances(
            other.vectors[:, : self.dims], self.vectors[:, : self.dims]
        )

    def measured_over(self, dims: int | None) -> Centers:
        """Return a copy that computes distances over the first ``dims`` dimensions, or over all for ``None``."""
        if dims is not None and not 1 <= dims <= self.width:
            raise ValueError(f"dims must lie between 1 and {self.width}, not {dims}")
        return Centers(self.ids, self.vectors, dims)

    def moved_to(self, vectors: np.ndarray) -> Centers:
        """Return a copy with the same cluster ids and new center vectors."""
        return Centers(self.ids, vectors, self.dims)

    def moved_to_means(self, sizes: np.ndarray, sums: np.ndarray) -> Centers:
        """Return a copy with each center set to its cluster mean. Centers of empty clusters are unchanged."""
        return self.moved_to(
            np.divide(
                sums, sizes[:, None], out=self.vectors.copy(), where=sizes[:, None] > 0
            )
        )

    def subset(self, keep: np.ndarray) -> Centers:
        """Return the centers selected by the boolean mask ``keep``."""
        return Centers(self.ids[keep], self.vectors[keep], self.dims)


def max_centers(width: int) -> int:
    """Return the maximum number of centers of the given width that can be sent to tasks at once."""
    return MAX_MODEL_VALUES // width


def filter_valid_centers(df: DataFrame, width: int) -> DataFrame:
    """Keep the rows whose ``center`` has exactly ``width`` values, all finite."""
    return df.filter(is_vector("center", width))


def load_center_sets(df: DataFrame, width: int) -> dict[int, Centers]:
    """Load the centers of each configuration from a ``(config_id, cluster_id, center)`` DataFrame.

    Invalid centers are ignored, as are configurations with no valid centers. Exceeding ``max_centers`` raises
    ``TooLargeError``; use the ``waves`` module to process such an input in batches.
    """
    valid_df = filter_valid_centers(df, width).select(
        "config_id", "cluster_id", "center"
    )
    rows = collect_bounded(valid_df, "centers", max_centers(width))
    rows = rows.sort_by([("config_id", "ascending"), ("cluster_id", "ascending")])
    ids = rows["cluster_id"].to_numpy().astype(np.int64)
    vectors = geometry.as_matrix(rows["center"], width)
    configs = np.unique(
        rows["config_id"].to_numpy(), return_index=True, return_counts=True
    )
    return {
        int(config_id): Centers(
            ids[start : start + k], vectors[start : start + k].copy()
        )
        for config_id, start, k in zip(*configs, strict=True)
    }


def load_centers(df: DataFrame, width: int) -> Centers:
    """Load the valid centers from a ``(cluster_id, center)`` DataFrame. The result may be empty."""
    center_sets = load_center_sets(df.withColumn("config_id", lit(0)), width)
    return center_sets.get(0, Centers.numbered(np.empty((0, width))))


def center_sets_table(
    spark: SparkSession, center_sets: Mapping[int, Centers]
) -> DataFrame:
    """Convert center sets to ``(config_id, cluster_id, center)`` rows."""
    rows = (
        (config_id, cluster_id, center)
        for config_id, centers in center_sets.items()
        for cluster_id, center in zip(
            centers.ids.tolist(), centers.vectors.tolist(), strict=True
        )
    )
    return local_table(
        spark, rows, "config_id bigint, cluster_id bigint, center array<double>"
    )


def centers_table(spark: SparkSession, centers: Centers) -> DataFrame:
    """Convert one model's centers to ``(cluster_id, center)`` rows."""
    return center_sets_table(spark, {0: centers}).drop("config_id")


def configs_table(spark: SparkSession, center_sets: Mapping[int, Centers]) -> DataFrame:
    """Return one ``(config_id, k)`` row per configuration, where ``k`` is its number of centers."""
    rows = ((config_id, len(centers)) for config_id, centers in center_sets.items())
    return local_table(spark, rows, "config_id bigint, k int")
