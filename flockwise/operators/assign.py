"""Labeling points. None of these operators shuffles them.

A vectorized kernel picks each point's center and hands back only its position, usually a single byte. The center
itself comes from a broadcast join with a row per center, and the distance is computed in generated code.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from flockwise.functions import geometry
from flockwise.functions.columns import literal
from flockwise.functions.numbers import snap_to_zero
from flockwise.functions.vectors import distance, with_labels
from flockwise.operators.centers import Centers
from flockwise.operators.lloyd import Fit
from flockwise.session import local_table

_UNASSIGNED = -1


def _with_cluster_distance(
    labeled: DataFrame,
    label: str,
    centers: Centers,
    prefix: str = "",
    *,
    skip_missing: bool = False,
) -> DataFrame:
    """Add the id of the center at a position, and the distance to it. Both are null for ``_NOWHERE``."""
    rows = zip(
        range(len(centers)), centers.ids.tolist(), centers.vectors.tolist(), strict=True
    )
    table = local_table(
        labeled.sparkSession,
        rows,
        f"_label int, {prefix}cluster_id bigint, _center array<double>",
    )
    dist = distance(
        "features", "_center", centers.dims or centers.width, skip_missing=skip_missing
    )
    joined = labeled.join(broadcast(table), expr(f"{label} = _label"), "left")
    return joined.selectExpr(
        "* EXCEPT (_label, _center)",
        f"if(_label IS NULL, NULL, {dist}) AS {prefix}dist",
    )


def label_rows(rows: DataFrame, centers: Centers, prefix: str = "") -> DataFrame:
    """Add the nearest center's ``<prefix>cluster_id`` and the ``<prefix>dist`` to it; ties go to the lowest id.

    Both are null if a feature is null or not finite, or if there are no centers.
    """

    def nearest(points: np.ndarray) -> list[np.ndarray]:
        if not len(centers):
            return [np.full(len(points), _UNASSIGNED)]
        usable = np.isfinite(points).all(axis=1)
        return [
            np.where(
                usable,
                centers.label(np.where(usable[:, None], points, 0.0)),
                _UNASSIGNED,
            )
        ]

    labeled = with_labels(rows, nearest, centers.width, len(centers))
    return _with_cluster_distance(labeled, "_labels[0]", centers, prefix).drop(
        "_labels"
    )


def assign(points: DataFrame, centers: Centers, prefix: str = "") -> DataFrame:
    """The same for points, all of which get a cluster. Without centers there are no rows."""
    labeled = label_rows(points, centers, prefix)
    return labeled if len(centers) else labeled.filter("FALSE")


def assign_per_config(
    points: DataFrame, center_sets: Mapping[int, Centers], width: int
) -> DataFrame:
    """One row per point and configuration, with ``config_id``, ``cluster_id`` and ``dist``, from a single scan."""
    center_sets = {
        config_id: centers for config_id, centers in center_sets.items() if len(centers)
    }
    dims = {centers.dims or width for centers in center_sets.values()} or {width}
    if len(dims) > 1:
        raise ValueError(
            "all configurations must measure distances over the same dimensions"
        )

    def nearest(matrix: np.ndarray) -> list[np.ndarray]:
        return [centers.label(matrix) for centers in center_sets.values()]

    rows = (
        (place, label, config_id, *center)
        for place, (config_id, centers) in enumerate(center_sets.items())
        for label, center in enumerate(
            zip(centers.ids.tolist(), centers.vectors.tolist(), strict=True)
        )
    )
    schema = "_place int, _label int, config_id bigint, cluster_id bigint, _center array<double>"
    return (
        with_labels(
            points, nearest, width, max(map(len, center_sets.values()), default=0)
        )
        .selectExpr("* EXCEPT (_labels)", "posexplode(_labels) AS (_place, _label)")
        .join(
            broadcast(local_table(points.sparkSession, rows, schema)),
            ["_place", "_label"],
        )
        .selectExpr(
            "* EXCEPT (_place, _label, _center)",
            f"{distance('features', '_center', *dims)} AS dist",
        )
    )


def assign_with_margin(points: DataFrame, centers: Centers) -> DataFrame:
    """``assign``, plus the runner-up's ``second_cluster_id`` and ``second_dist``, and the ``margin`` between them."""

    def two_nearest(matrix: np.ndarray) -> list[np.ndarray]:
        second = np.full(len(matrix), _UNASSIGNED)
        first = centers.label(matrix) if len(centers) else second
        for label in np.unique(first) if len(centers) > 1 else []:
            among_others = centers.subset(np.arange(len(centers)) != label).label(
                matrix[first == label]
            )
            second[first == label] = among_others + (among_others >= label)
        return [first, second]

    labeled = with_labels(points, two_nearest, centers.width, len(centers)).filter(
        f"_labels[0] != {_UNASSIGNED}"
    )
    measured = _with_cluster_distance(
        _with_cluster_distance(labeled, "_labels[0]", centers),
        "_labels[1]",
        centers,
        "second_",
    )
    return measured.selectExpr("* EXCEPT (_labels)", "second_dist - dist AS margin")


def assign_by_known_features(rows: DataFrame, centers: Centers) -> DataFrame:
    """Place rows by their finite features alone: adds ``n_known``, and ``cluster_id`` and ``dist`` over these."""

    def nearest_and_known(points: np.ndarray) -> list[np.ndarray]:
        points = points[:, : centers.dims]
        vectors = centers.vectors[:, : centers.dims]
        n_known = np.isfinite(points).sum(axis=1)
        if not len(centers):
            return [np.full(len(points), _UNASSIGNED), n_known]
        tiles = geometry.split_into_tiles(points, len(centers))
        labels = [
            geometry.distances(tile[:, None, :], vectors, skip_missing=True).argmin(
                axis=1
            )
            for tile in tiles
        ]
        return [np.where(n_known > 0, np.concatenate(labels), _UNASSIGNED), n_known]

    labeled = with_labels(
        rows, nearest_and_known, centers.width, max(len(centers), centers.width)
    )
    measured = _with_cluster_distance(labeled, "_labels[0]", centers, skip_missing=True)
    return measured.selectExpr("* EXCEPT (_labels)", "int(_labels[1]) AS n_known")


def distances_to_all(points: DataFrame, centers: Centers) -> DataFrame:
    """One row per point and center, with ``cluster_id`` and ``dist``. Runs entirely in generated code."""
    rows = zip(centers.ids.tolist(), centers.vectors.tolist(), strict=True)
    every_center = literal(
        [{"cluster_id": cluster_id, "_center": center} for cluster_id, center in rows],
        "array<struct<cluster_id bigint, _center array<double>>>",
    )
    dist = distance("features", "_center", centers.dims or centers.width)
    return points.selectExpr("*", f"inline({every_center})").selectExpr(
        "* EXCEPT (_center)", f"{dist} AS dist"
    )


def join_new_means(points: DataFrame, fit: Fit) -> DataFrame:
    """A fit's last assignment: each point's ``cluster_id``, ``cluster_n``, and ``dist`` to the cluster's new mean.

    Points are not assigned again, even if another mean has come nearer.
    """
    means = local_table(
        points.sparkSession,
        fit.clusters(),
        "cluster_id bigint, _mean array<double>, cluster_n bigint",
    )
    dist = expr(distance("features", "_mean", fit.centers.dims or fit.centers.width))
    joined = (
        assign(points, fit.previous)
        .join(broadcast(means), "cluster_id")
        .withColumn("dist", dist)
    )
    return joined.withColumn("dist", expr(snap_to_zero("dist"))).drop("_mean")
