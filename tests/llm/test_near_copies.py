import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from flockwise.llm import components, near_copies, queries
from flockwise.llm.arrays import lengths_to_offsets
from flockwise.llm.near_copies import group_near_duplicates
from flockwise.llm.scratch import ScratchDir
from flockwise.llm.segment_index import LIST, allocate_probes, probe_index
from flockwise.llm.shingle_sets import Partitioning, ShingleSets
from flockwise.session import local_table, sql_setting
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    documents,
    replace_random_words,
    random_text,
)

COLUMNS = "n_shingles", "component_id"


def test_probe_allocation_avoids_expensive_segments():
    assert allocate_probes(
        np.array([900, 0, 1, 5]), np.array([0, 0, 50, 0]), 5
    ).tolist() == [0, 2, 1, 2]


@pytest.mark.parametrize("threshold", [0.5, 0.85])
def test_candidates_include_all_similar_pairs_in_both_directions(spark, threshold):
    rng = np.random.default_rng(0)
    partitioning = Partitioning(threshold)
    sets = set()
    for size in (3, 7, 12, 20, 29, 45, 90):
        universe = rng.integers(0, 2**64, size, np.uint64)
        sets |= {
            tuple(np.sort(universe[rng.random(size) < threshold**0.5]).tolist())
            for _ in range(40)
        }
    sets = sorted(sets - {()})
    packed = ShingleSets(
        np.array(sum(sets, ()), np.uint64), lengths_to_offsets(list(map(len, sets)))
    )
    table = {
        "doc_id": np.arange(len(sets)),
        "n_shingles": packed.sizes,
        "shingles": packed.to_column().tolist(),
    }
    with ScratchDir(spark, "test") as scratch:
        postings, probes = probe_index(
            spark.createDataFrame(pa.table(table)), partitioning, scratch
        )
        pairs = (
            probes.join(postings.withColumnRenamed("doc_id", "member"), LIST)
            .select("doc_id", "member")
            .distinct()
        )
        candidates = set(map(tuple, pairs.collect()))
        assert not probes.filter("deletion").isEmpty()
    similar_pairs = {
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in itertools.permutations(
            enumerate(map(set, sets)), 2
        )
        if len(left_set & right_set)
        >= partitioning.threshold * len(left_set | right_set)
    }
    assert len(similar_pairs) > 500 and similar_pairs <= candidates


@pytest.mark.parametrize(
    ("shingle_words", "threshold", "pack_shingles"),
    [(4, 0.85, 3000), (1, 0.7, 1 << 18)],
)
def test_grouping_near_similarity_threshold(
    spark, shingle_words, threshold, pack_shingles
):
    texts = [
        replace_random_words(random_text(length, length), seed, seed % 4)
        for length in (6, 30, 75, 130)
        for seed in range(50)
    ]
    base_words = random_text(7, 400).split()
    texts += [" ".join(base_words[start : start + 100]) for start in range(0, 300, 7)]
    texts += [
        " ".join(base_words[:length])
        for length in (1, 2, 3, 4, 5, 20, 23, 26, 40, 46, 55)
    ]
    random.Random(0).shuffle(texts)
    actual = collect_by_id(
        group_near_duplicates(
            documents(spark, texts), shingle_words, threshold, pack_shingles
        ),
        *COLUMNS,
    )
    assert actual == brute_force.near_duplicate_groups(
        dict(enumerate(texts)), shingle_words, threshold
    )


def test_edges_are_counted_once_across_blocks_and_once_per_duplicate(spark):
    texts = [
        replace_random_words(random_text(length, length), seed, seed % 4)
        for length in (6, 75, 130)
        for seed in range(40)
    ]
    texts += [
        replace_random_words(random_text(1, 3500), seed, 25 * seed) for seed in range(4)
    ]
    texts += texts[::7]
    groups = group_near_duplicates(
        documents(spark, texts), 4, 0.85, pack_shingles=3000, count_links=True
    )
    assert groups.columns == ["doc_id", *COLUMNS, "n_links"]
    assert collect_by_id(groups, *COLUMNS) == brute_force.near_duplicate_groups(
        dict(enumerate(texts)), 4, 0.85
    )
    assert collect_by_id(groups, "n_links") == brute_force.near_duplicate_counts(
        dict(enumerate(texts)), 4, 0.85
    )


def test_near_duplicates_with_shared_template_need_no_tiled_comparison(
    spark, monkeypatch
):
    tile_counts = []
    original_tiles = near_copies._tiles

    def tiles_spy(*args):
        tile_counts.append((tiles := original_tiles(*args)).count())
        return tiles

    monkeypatch.setattr(near_copies, "_tiles", tiles_spy)
    texts = [
        f"{random_text(0, 200)} {random_text(seed, 100)}" for seed in range(1, 201)
    ]
    texts += [f"{random_text(0, 290)} copy{i}" for i in range(400)]
    actual = collect_by_id(
        group_near_duplicates(documents(spark, texts), 4, 0.85), "component_id"
    )
    assert actual == {
        doc_id: (min(doc_id, 200),) for doc_id in range(600)
    } and tile_counts == [0]


def test_connected_components_with_edges_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "_BATCHES_AT_ONCE", 1)
    ids = random.Random(0).sample(range(-50, 1000), 60)
    edges = [
        *itertools.pairwise(ids[:40]),
        *((ids[40], other_id) for other_id in ids[40:]),
    ]
    with ScratchDir(spark, "test") as scratch, sql_setting(
        spark, "execution.arrow.maxBytesPerBatch", "16"
    ):
        actual = collect_by_id(
            components.connected_components(
                local_table(spark, edges, components.LINKS), scratch
            ),
            "other_id",
        )
    assert actual == {
        doc_id: (root,)
        for doc_id, root in brute_force.connected_components(ids, edges).items()
        if doc_id != root
    }


@pytest.mark.parametrize(
    "links", [[], [(3, 2), (6, 5)], [(3, 2), (6, 3), (9, 8), (0, 8), (21, 20)]]
)
def test_new_edges_merge_existing_components(spark, links):
    star_edges = [(2, 1), (3, 1), (5, 4), (6, 4), (8, 7), (11, 10)]
    with ScratchDir(spark, "test") as scratch:
        tables = (
            scratch.store(local_table(spark, rows, components.LINKS))
            for rows in (star_edges, links)
        )
        actual = collect_by_id(
            components.update_components(*tables, scratch), "other_id"
        )
    roots = brute_force.connected_components(list(range(22)), star_edges + links)
    assert actual == {
        doc_id: (root,) for doc_id, root in roots.items() if doc_id != root
    }


def test_edge_cases_and_empty_input(odd_docs, odd_texts, no_docs):
    assert collect_by_id(
        group_near_duplicates(odd_docs), *COLUMNS
    ) == brute_force.near_duplicate_groups(odd_texts, 5, 0.8)
    assert group_near_duplicates(no_docs).isEmpty()


def test_near_duplicate_counts_for_edge_cases_and_empty_input(
    odd_docs, odd_texts, no_docs
):
    assert collect_by_id(
        group_near_duplicates(odd_docs, count_links=True), "n_links"
    ) == brute_force.near_duplicate_counts(odd_texts, 5, 0.8)
    assert group_near_duplicates(no_docs, count_links=True).isEmpty()


def test_query_matches_brute_force(spark, medium_data, stored_texts):
    assert collect_by_id(
        queries.near_copies(spark, medium_data), *COLUMNS
    ) == brute_force.near_duplicate_groups(stored_texts, 4, 0.85)
