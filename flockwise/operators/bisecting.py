"""Bisecting k-means: a binary tree of clusters, in which every prefix of a path is a coarser cluster."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from flockwise.functions import geometry
from flockwise.functions.vectors import distance, with_labels
from flockwise.operators.blocks import PointBlocks
from flockwise.operators.centers import Centers
from flockwise.operators.lloyd import SINGLE_FIT, Fit, StopRule
from flockwise.operators.spread_seeding import overall_mean
from flockwise.operators.totals import cluster_totals
from flockwise.session import collect_bounded, local_table


class Node(NamedTuple):
    """A cluster in the tree. A point is routed to whichever of two sibling nodes has the nearer ``pivot``."""

    pivot: np.ndarray
    center: np.ndarray | None = None
    variance: np.ndarray | None = None
    n: int = 0


@dataclass(frozen=True, eq=False)
class ClusterTree:
    """Nodes keyed by path: the root is ``""``, and a node's children append ``"0"`` and ``"1"`` to its path."""

    nodes: Mapping[str, Node]

    @property
    def leaves(self) -> list[str]:
        """The sorted paths of the leaf nodes."""
        return sorted(path for path in self.nodes if path + "0" not in self.nodes)

    @property
    def ids(self) -> np.ndarray:
        """The leaf ids, which are indices into ``leaves``."""
        return np.arange(len(self.leaves))

    def label(self, points: np.ndarray) -> np.ndarray:
        """Traverse the tree and return the index of each point's leaf."""
        members = {"": np.arange(len(points))}
        for path in sorted(self.nodes):
            if path + "0" in self.nodes:
                indices = members.pop(path)
                branch = geometry.find_nearest_centers(
                    points[indices],
                    np.array([self.nodes[path + bit].pivot for bit in "01"]),
                )
                members |= {
                    path + "0": indices[branch == 0],
                    path + "1": indices[branch == 1],
                }
        labels = np.empty(len(points), np.intp)
        for label, path in enumerate(sorted(members)):
            labels[members[path]] = label
        return labels


def fit_tree(
    blocks: PointBlocks, max_leaves: int, stop_rule: StopRule = SINGLE_FIT
) -> ClusterTree:
    """Split clusters until there are ``max_leaves`` leaves, or until no leaf contains two distinct points.

    Candidate splits for all new leaves share the same passes, each a 2-means fit that runs until ``stop_rule`` is met.
    Candidates that reduce the squared error at least half as much as the best one are applied together, so the number
    of passes scales with the depth of the tree.
    """
    tree = _compute_leaf_stats(
        blocks, ClusterTree({"": Node(overall_mean(blocks).vectors[0])})
    )
    candidates: dict[str, tuple[Node, Node]] = {}
    new_leaves = [""]
    while (remaining_splits := max_leaves - len(tree.leaves)) > 0:
        candidates |= _try_splits(blocks, tree, new_leaves, stop_rule)
        if not candidates:
            break
        gains = {path: _split_gain(*children) for path, children in candidates.items()}
        ranked = sorted(gains, key=lambda path: (-gains[path], path))
        selected = [
            path
            for path in ranked[:remaining_splits]
            if gains[path] >= gains[ranked[0]] / 2
        ]
        children = {
            path + bit: node
            for path in selected
            for bit, node in zip("01", candidates.pop(path), strict=True)
        }
        tree = ClusterTree({**tree.nodes, **children})
        new_leaves = list(children)
    return tree


def _try_splits(
    blocks: PointBlocks, tree: ClusterTree, paths: list[str], stop_rule: StopRule
) -> dict[str, tuple[Node, Node]]:
    """Run 2-means in each given leaf, seeded at the mean +/- one standard deviation of its highest-variance feature."""
    fits, splits = {}, {}
    for path in paths:
        node = tree.nodes[path]
        if node.variance.any():
            offset = np.where(
                np.arange(blocks.width) == node.variance.argmax(),
                np.sqrt(node.variance),
                0.0,
            )
            fits[path] = Fit.start(
                Centers.numbered([node.center - offset, node.center + offset])
            )
    while fits:
        pivots = {
            path + bit: Node(pivot)
            for path, fit in fits.items()
            for bit, pivot in zip("01", fit.centers.vectors)
        }
        candidate_nodes = _compute_leaf_stats(
            blocks, ClusterTree({**tree.nodes, **pivots})
        ).nodes
        for path in list(fits):
            children = candidate_nodes[path + "0"], candidate_nodes[path + "1"]
            fits[path] = fits[path].advanced(
                np.array([[child.n, *child.n * child.center] for child in children])
            )
            if both_nonempty := fits[path].sizes.all():
                splits[path] = children
            if not both_nonempty or stop_rule.finished(fits[path]):
                del fits[path]
    return splits


def _split_gain(left: Node, right: Node) -> float:
    """Return how much a split reduces the total squared distance to the cluster means."""
    return (
        left.n
        * right.n
        / (left.n + right.n)
        * float(np.square(left.center - right.center).sum())
    )


def _compute_leaf_stats(blocks: PointBlocks, tree: ClusterTree) -> ClusterTree:
    """Compute each leaf's size, mean and variances in one pass, centering on the pivot for numerical stability."""
    pivots = np.array([tree.nodes[path].pivot for path in tree.leaves])

    def compute_moments(
        config_id: int, points: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        offsets = points.T - pivots.T.take(labels, axis=1)
        return np.concatenate([offsets, offsets * offsets]).T

    nodes = dict(tree.nodes)
    for path, pivot, totals in zip(
        tree.leaves,
        pivots,
        cluster_totals(blocks, {0: tree}, compute_moments)[0],
        strict=True,
    ):
        offset, mean_square = np.split(totals[1:] / max(1.0, totals[0]), 2)
        nodes[path] = Node(
            pivot,
            pivot + offset,
            np.maximum(mean_square - offset * offset, 0.0),
            int(totals[0]),
        )
    return ClusterTree(nodes)


def assign_leaves(points: DataFrame, tree: ClusterTree) -> DataFrame:
    """Add each point's leaf as ``path``, and its ``dist`` to the mean of that leaf."""
    width = len(tree.nodes[""].center)
    rows = (
        (label, path, tree.nodes[path].center.tolist())
        for label, path in enumerate(tree.leaves)
    )
    leaves_df = local_table(
        points.sparkSession, rows, "_leaf int, path string, _mean array<double>"
    )
    labeled_df = with_labels(
        points, lambda matrix: [tree.label(matrix)], width, len(tree.leaves)
    )
    joined_df = labeled_df.join(broadcast(leaves_df), expr("_labels[0] = _leaf"))
    return joined_df.selectExpr(
        "* EXCEPT (_labels, _leaf, _mean)",
        f"{distance('features', '_mean', width)} AS dist",
    )


def tree_table(spark: SparkSession, tree: ClusterTree) -> DataFrame:
    """Convert a tree to its storage format, a DataFrame with one row per node."""
    rows = (
        (
            path,
            path + "0" not in tree.nodes,
            node.n,
            node.center.tolist(),
            node.variance.tolist(),
            node.pivot.tolist(),
        )
        for path, node in sorted(tree.nodes.items())
    )
    schema = "path string, is_leaf boolean, n bigint, center array<double>, variance array<double>, pivot array<double>"
    return local_table(spark, rows, schema)


def load_tree(df: DataFrame) -> ClusterTree:
    """Load a tree from a DataFrame produced by ``tree_table``."""
    rows = collect_bounded(df, "tree nodes").to_pylist()
    vector_cols = ("pivot", "center", "variance")
    return ClusterTree(
        {
            row["path"]: Node(*[np.array(row[name]) for name in vector_cols], row["n"])
            for row in rows
        }
    )
