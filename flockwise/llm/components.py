"""Distributed connected components over an edge table, without collecting the edges on one machine."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
)

from flockwise.llm.corpus import Columns, map_batches
from flockwise.llm.scratch import ScratchDir

LINKS = "doc_id bigint, other_id bigint"

_BATCHES_AT_ONCE = 100


def connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each ``doc_id`` to the smallest id in its component, as ``other_id``. That root id gets no row.

    Each task first reduces its local edges to star graphs. Each node then takes its smallest neighbor as its parent,
    and edges are rewired to their endpoints' parents, which halves long paths. This repeats until only stars remain.
    """
    while True:
        edges = scratch.store(
            map_batches(edges.distinct(), _partition_star_edges, LINKS)
        )
        neighbors = edges.groupBy("doc_id").agg(
            F.min("other_id").alias("parent"), F.max("other_id").alias("last")
        )
        parents, n_conflicts = scratch.store_measuring(
            neighbors, count_if(col("parent") != col("last"))
        )
        other_parents = parents.select(
            col("doc_id").alias("other_id"), col("parent").alias("other_parent")
        )
        stars = parents.select("doc_id", col("parent").alias("other_id"))
        if not n_conflicts and stars.join(other_parents, "other_id", "semi").isEmpty():
            return stars

        ends = "parent", coalesce("other_parent", "other_id")
        df = edges.join(parents, "doc_id").join(other_parents, "other_id", "left")
        edges = df.select(explode(array("doc_id", greatest(*ends))), least(*ends)).toDF(
            "doc_id", "other_id"
        )


def update_components(
    components: DataFrame, edges: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Incrementally update a ``connected_components`` result with additional ``edges``.

    Each component is contracted to its root, so only edges between different components enter the iterations.
    """
    edges = _map_to_roots(
        _map_to_roots(edges, "doc_id", components), "other_id", components
    )
    cross_edges, n_cross_edges = scratch.store_measuring(
        edges.filter("doc_id != other_id"), count("*")
    )
    if not n_cross_edges:
        return components
    merged = connected_components(cross_edges, scratch)
    return _map_to_roots(components, "other_id", merged).unionByName(merged)


def _map_to_roots(edges: DataFrame, id_col: str, components: DataFrame) -> DataFrame:
    mapped = edges.join(components.toDF(id_col, "root"), id_col, "left").withColumn(
        id_col, coalesce("root", id_col)
    )
    return mapped.select("doc_id", "other_id")


def to_star_edges(
    src_ids: np.ndarray, dst_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each non-root id to the smallest id in its component, preserving connectivity."""
    ids, endpoints = np.unique(np.stack([src_ids, dst_ids]), return_inverse=True)
    roots = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    non_root = roots != np.arange(len(ids))
    return ids[non_root], ids[roots[non_root]]


def _partition_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch_group in itertools.batched(batches, _BATCHES_AT_ONCE):
        edges = pa.concat_batches(batch_group)
        yield to_star_edges(edges["doc_id"].to_numpy(), edges["other_id"].to_numpy())
