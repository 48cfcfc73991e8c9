"""Exact Jaccard similarity self-join on word shingles, returning connected components of documents.

Documents with identical shingle sets are deduplicated first. The pigeonhole filter in ``segment_index`` selects
candidates from the rest, and their full sets are compared in two steps, neither of which enumerates all pairs within a
component. First, each set is compared with the smallest-id member of each posting list it probes, which connects a
group of near-duplicates in linear time. Sets that remain disconnected are then grouped into packs and compared in
tiles (pairs of packs) of bounded size. Optional link counting uses the same tiling scheme.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    lit,
    mode,
    pmod,
    struct,
    xxhash64,
)

from flockwise.llm.arrays import parent_indices
from flockwise.llm.components import (
    LINKS,
    update_components,
    to_star_edges,
    connected_components,
)
from flockwise.llm.corpus import (
    Columns,
    map_batches,
    map_slices,
    deduplicate_by_id,
    select_texts,
)
from flockwise.llm.membership import semi_join_ids, anti_join_ids
from flockwise.llm.scratch import ScratchDir, stored, aggregate_by_key
from flockwise.llm.segment_index import LIST, find_candidate_ids, probe_index
from flockwise.llm.shingle_sets import Partitioning, ShingleSets
from flockwise.session import local_table

PACK_SHINGLES = 1 << 18

# Fixed per-set overhead added to the shingle count when sizing packs. It bounds the number of pairs in a tile.
_SET_WEIGHT = 256
_SHINGLES_AT_ONCE = 2048


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    pack_shingles: int = PACK_SHINGLES,
    *,
    count_links: bool = False,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component).

    Each document is represented by its distinct shingles of ``shingle_words`` words, as 64-bit hashes. Text is split
    on ASCII whitespace, with A-Z lowercased. Two documents are linked if their Jaccard similarity is at least
    ``threshold``. No candidate is dropped; a pair is skipped only if it is already connected.

    ``count_links`` adds ``n_links``, the number of other documents each one is linked to. This requires checking every
    candidate pair, so run time (but not task memory) is quadratic in the number of distinct sets in a component.

    A text shorter than ``shingle_words`` words yields one shingle. A null or blank text has an empty set and no links.
    Rows with a null id are dropped, and the rest are deduplicated by id, keeping the greatest text. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    partitioning = Partitioning(threshold)
    docs = deduplicate_by_id(select_texts(docs))

    def compute_profiles(batch: pa.RecordBatch) -> Columns:
        sets = ShingleSets.of_texts(batch["text"], shingle_words)
        tolerances = np.column_stack(
            [
                partitioning.tolerances(sets.sizes, as_guest)
                for as_guest in (False, True)
            ]
        )
        digests = list(map(xxhash.xxh3_128_digest, sets.to_column().tolist()))
        return batch["doc_id"], sets.sizes, tolerances.tolist(), digests

    def compute_shingle_sets(batch: pa.RecordBatch) -> Columns:
        sets = ShingleSets.of_texts(batch["text"], shingle_words)
        return batch["doc_id"], sets.sizes, sets.to_column()

    with ScratchDir(docs.sparkSession, "jaccard-join") as scratch:
        profiles = map_slices(
            docs,
            compute_profiles,
            "doc_id bigint, n_shingles bigint, tolerances array<int>, digest binary",
        )
        profiles, n_shingles = scratch.store_measuring(
            profiles, coalesce(F.sum("n_shingles"), lit(0))
        )
        profiles = scratch.store(_with_canonical_ids(profiles, scratch))
        is_canonical = col("doc_id") == col("original_id")

        canonical_docs = anti_join_ids(docs, profiles.filter(~is_canonical))
        candidate_ids = find_candidate_ids(
            canonical_docs,
            profiles.filter(is_canonical),
            n_shingles,
            shingle_words,
            partitioning,
        )
        sets = map_slices(
            semi_join_ids(docs, scratch.store(candidate_ids)),
            compute_shingle_sets,
            "doc_id bigint, n_shingles bigint, shingles binary",
        )
        sets = scratch.store(sets)
        members, probes = probe_index(sets, partitioning, scratch)
        roots = _find_components(
            sets, members, probes, partitioning, pack_shingles, scratch
        ).toDF("original_id", "root")

        component_id = coalesce("root", "original_id").alias("component_id")
        groups = profiles.join(roots, "original_id", "left").select(
            "original_id", "doc_id", "n_shingles", component_id
        )
        if count_links:
            copy_counts = profiles.groupBy(col("original_id").alias("doc_id")).agg(
                count("*").alias("copies")
            )
            link_counts = _count_links(
                sets,
                scratch.store(copy_counts),
                members,
                probes,
                partitioning,
                pack_shingles,
                scratch,
            )
            groups = groups.join(
                scratch.store(link_counts).toDF("original_id", "n_links"), "original_id"
            )
        return stored(groups.drop("original_id"), "near-copies")


def _with_canonical_ids(profiles: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Replace ``digest`` with ``original_id``, the smallest id with the same set. Empty sets keep their own id."""
    by_digest = profiles.filter("n_shingles > 0").groupBy("digest")
    digest_stats = by_digest.agg(F.min("doc_id").alias("first"), count("*").alias("n"))
    joined = profiles.join(
        scratch.store(digest_stats.filter("n > 1")), "digest", "left"
    )
    return joined.select(
        "doc_id",
        "n_shingles",
        "tolerances",
        coalesce("first", "doc_id").alias("original_id"),
    )


def _find_components(
    sets: DataFrame,
    members: DataFrame,
    probes: DataFrame,
    partitioning: Partitioning,
    pack_shingles: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return an edge from each non-root set to its root, the smallest id in its connected component."""
    min_member_ids = aggregate_by_key(members, LIST, F.min("doc_id").alias("other_id"))
    pairs = (
        probes.join(min_member_ids, LIST)
        .filter("doc_id > other_id")
        .select("doc_id", "other_id")
        .distinct()
    )
    other_sets = sets.select(
        col("doc_id").alias("other_id"), col("shingles").alias("other_shingles")
    )
    pairs = pairs.join(sets.drop("n_shingles"), "doc_id").join(other_sets, "other_id")
    links = map_batches(
        pairs,
        lambda batches: (
            _verify_candidate_pairs(batch, partitioning) for batch in batches
        ),
        LINKS,
    )
    star_edges = connected_components(links, scratch)

    entries = _cross_component_entries(members, probes, star_edges, scratch)
    tiles = _tiles(entries, sets, pack_shingles, scratch)
    return update_components(
        star_edges,
        map_batches(
            tiles, lambda batches: _links_in_tiles(batches, partitioning), LINKS
        ),
        scratch,
    )


def _count_links(
    sets: DataFrame,
    copy_counts: DataFrame,
    members: DataFrame,
    probes: DataFrame,
    partitioning: Partitioning,
    pack_shingles: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return ``doc_id`` and ``n_links`` per distinct set, weighted by ``copy_counts``. Tiles emit only partial sums."""
    empty_edges = local_table(sets.sparkSession, [], LINKS)
    entries = _cross_component_entries(members, probes, empty_edges, scratch)
    tiles = _tiles(entries, sets.join(copy_counts, "doc_id"), pack_shingles, scratch)
    near_match_counts = map_batches(
        tiles,
        lambda batches: _counts_in_tiles(batches, partitioning),
        "doc_id bigint, n bigint",
    )
    exact_match_counts = copy_counts.select("doc_id", (col("copies") - 1).alias("n"))
    return (
        near_match_counts.unionByName(exact_match_counts)
        .groupBy("doc_id")
        .agg(F.sum("n").alias("n_links"))
    )


def _verify_candidate_pairs(
    batch: pa.RecordBatch, partitioning: Partitioning
) -> Columns:
    intersection_sizes, total_sizes = np.zeros((2, batch.num_rows), np.int64)
    for row, pair in enumerate(zip(batch["shingles"], batch["other_shingles"])):
        left, right = (np.frombuffer(side.as_buffer(), np.uint64) for side in pair)
        intersection_sizes[row], total_sizes[row] = len(
            np.intersect1d(left, right, assume_unique=True)
        ), len(left) + len(right)
    return (
        batch.select(["doc_id", "other_id"])
        .filter(partitioning.are_linked(intersection_sizes, total_sizes))
        .columns
    )


def _cross_component_entries(
    members: DataFrame, probes: DataFrame, star_edges: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return member and probe entries, with their ``component``, for probed lists that span multiple components."""
    entries = members.withColumn("probes", lit(False))
    entries = entries.unionByName(probes.withColumn("probes", lit(True)))
    entries = entries.join(star_edges, "doc_id", "left").withColumn(
        "component", coalesce("other_id", "doc_id")
    )
    needs_comparison = bool_or("probes") & (F.min("component") != F.max("component"))
    posting_lists = aggregate_by_key(
        entries,
        LIST,
        F.min("component").alias("home"),
        needs_comparison.alias("is_open"),
    )
    entries = entries.join(posting_lists.filter("is_open"), LIST)
    return scratch.store(entries.select(*LIST, "doc_id", "probes", "component", "home"))


def _tiles(
    visits: DataFrame, sets: DataFrame, pack_shingles: int, scratch: ScratchDir
) -> DataFrame:
    """Return pairs of packs, with their ``sets``, where each pack probes a posting list that the other appears in."""
    packs = _assign_packs(visits, sets, pack_shingles, scratch)
    pack_entries = (
        visits.join(packs, "doc_id")
        .groupBy(*LIST, "pack", "large")
        .agg(bool_or("probes").alias("probes"))
    )
    pack_entries = scratch.store(pack_entries)
    # Packs of a list's dominant large component are already connected. Keep them on one join side to avoid pairing them.
    dominant_components = aggregate_by_key(
        pack_entries.filter("large IS NOT NULL"),
        LIST,
        mode("large", True).alias("large"),
    )
    other_entries = pack_entries.select(
        *LIST,
        *(col(name).alias(f"other_{name}") for name in ("pack", "large", "probes")),
    )
    sides = struct("pack", "probes"), expr(
        "struct(other_pack AS pack, other_probes AS probes)"
    )
    low, high = least(*sides), greatest(*sides)
    pairs = (
        pack_entries.join(dominant_components, [*LIST, "large"], "anti")
        .join(other_entries, LIST)
        .filter("(probes OR other_probes) AND (large = other_large) IS NOT TRUE")
        .groupBy(low["pack"].alias("low"), high["pack"].alias("high"))
        .agg((bool_or(low["probes"]) & bool_or(high["probes"])).alias("is_mutual"))
        .filter("is_mutual")
        .select(col("low").alias("pack"), col("high").alias("other_pack"))
    )
    packed_sets = collect_list(struct(*sets.drop("n_shingles").columns)).alias("sets")
    pack_contents = scratch.store(
        sets.join(packs, "doc_id").groupBy("pack").agg(packed_sets)
    )
    return pairs.join(pack_contents, "pack").join(
        pack_contents.toDF("other_pack", "other_sets"), "other_pack"
    )


def _assign_packs(
    visits: DataFrame, sets: DataFrame, pack_shingles: int, scratch: ScratchDir
) -> DataFrame:
    """Assign each set a ``pack``, co-locating sets from the same lists. Each ``large`` component gets its own packs."""
    locality_keys = visits.groupBy("doc_id", "component").agg(
        F.min("home").alias("home")
    )
    assignments = scratch.store(
        locality_keys.join(sets.select("doc_id", "n_shingles"), "doc_id")
    )
    n_packs = ceil(F.sum(col("n_shingles") + _SET_WEIGHT) / pack_shingles).alias(
        "n_packs"
    )
    large_components = (
        aggregate_by_key(assignments, ["component"], n_packs)
        .filter("n_packs > 1")
        .select(col("component").alias("large"))
    )
    assignments = assignments.join(
        large_components, col("component") == col("large"), "left"
    )
    assignments = assignments.withColumn("family", xxhash64("home", "large"))
    assignments = assignments.join(
        aggregate_by_key(assignments, ["family"], n_packs), "family"
    )
    pack = xxhash64("family", pmod(xxhash64("doc_id"), "n_packs")).alias("pack")
    return scratch.store(assignments.select("doc_id", pack, "large"))


def _links_in_tiles(
    batches: Iterator[pa.RecordBatch], partitioning: Partitioning
) -> Iterator[Columns]:
    for left, right, is_linked in _compare_tiles(batches, partitioning):
        rows, columns = np.nonzero(is_linked)
        yield to_star_edges(
            left.field("doc_id").to_numpy()[rows],
            right.field("doc_id").to_numpy()[columns],
        )


def _counts_in_tiles(
    batches: Iterator[pa.RecordBatch], partitioning: Partitioning
) -> Iterator[Columns]:
    for left, right, is_linked in _compare_tiles(batches, partitioning):
        is_self_pair = (
            left.field("doc_id").to_numpy()[:, None] == right.field("doc_id").to_numpy()
        )
        yield left.field("doc_id"), (is_linked & ~is_self_pair) @ right.field(
            "copies"
        ).to_numpy()
        # When a pack is paired with itself, both directions have already been counted.
        if not is_self_pair.any():
            yield right.field("doc_id"), left.field("copies").to_numpy() @ is_linked


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], partitioning: Partitioning
) -> Iterator[tuple[pa.StructArray, pa.StructArray, np.ndarray]]:
    """Yield the two packs of each tile and a boolean matrix marking which pairs of their sets are linked."""
    for batch in batches:
        for left, right in zip(batch["sets"], batch["other_sets"]):
            left_sets, right_sets = (
                ShingleSets.of_column(pack.values.field("shingles"))
                for pack in (left, right)
            )
            total_sizes = left_sets.sizes[:, None] + right_sets.sizes
            yield left.values, right.values, partitioning.are_linked(
                _intersection_sizes(left_sets, right_sets), total_sizes
            )


def _intersection_sizes(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices over the shingles common to both sides."""
    common = np.intersect1d(left.shingles, right.shingles)

    def iter_incidence_blocks(sets: ShingleSets) -> Iterator[np.ndarray]:
        order = np.argsort(sets.shingles)
        order = order[np.isin(sets.shingles[order], common)]
        rows = parent_indices(sets.sizes)[order]
        columns = np.searchsorted(common, sets.shingles[order])
        for start in range(0, len(common), _SHINGLES_AT_ONCE):
            block_slice = slice(
                *np.searchsorted(columns, [start, start + _SHINGLES_AT_ONCE])
            )
            matrix = np.zeros(
                (len(sets.sizes), min(_SHINGLES_AT_ONCE, len(common) - start)),
                np.float32,
            )
            matrix[rows[block_slice], columns[block_slice] - start] = 1
            yield matrix

    sizes = np.zeros((len(left.sizes), len(right.sizes)))
    for left_block, right_block in zip(
        iter_incidence_blocks(left), iter_incidence_blocks(right)
    ):
        sizes += left_block @ right_block.T
    return sizes.astype(np.int64)
