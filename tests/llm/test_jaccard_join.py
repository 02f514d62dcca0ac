"""Tests that the Jaccard join finds the same edges and components as a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tapedeck.llm import queries
from tapedeck.llm.components import connected_components
from tapedeck.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_join,
)
from tapedeck.llm.pigeonhole import allocate_budgets
from tapedeck.session import create_small_df
from tests.builders import collect_sorted
from tests.llm.brute_force import compute_jaccard_components, compute_jaccard_edges
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    apply_random_edits,
    frame,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)


def assert_components_match_brute_force(
    spark, docs, shingle_size, threshold, **options
):
    result_df = jaccard_components(
        frame(spark, docs), shingle_size, threshold, **options
    )
    expected = compute_jaccard_components(docs, shingle_size, threshold)
    assert Counter(
        collect_sorted(result_df, "doc_id", "n_shingles", "component_id")
    ) == Counter(expected)
    return Counter(component for _, _, component in expected)


def assert_edges_match_brute_force(spark, docs, shingle_size, threshold, **options):
    result = jaccard_join(frame(spark, docs), shingle_size, threshold, **options)
    expected_edges, expected_members = compute_jaccard_edges(
        docs, shingle_size, threshold
    )
    assert collect_sorted(result.links) == expected_edges
    assert Counter(
        collect_sorted(result.members, "doc_id", "representative_id", "n_links")
    ) == Counter(expected_members)
    return expected_edges


def test_edge_case_documents_match_brute_force(spark):
    assert (
        assert_components_match_brute_force(spark, make_edge_case_documents(), 5, 0.8)[
            15
        ]
        == 2
    )
    assert [
        edge[:2]
        for edge in assert_edges_match_brute_force(
            spark, make_edge_case_documents(), 5, 0.8
        )
    ] == [(7, 8), (15, 16)]


def test_threshold_boundary_in_every_size_band(spark):
    docs = []
    for size in range(10, 130):
        for n_dropped in (size // 10, size // 10 + 1):
            words = [f"{size}.{n_dropped}.{i}" for i in range(size)]
            docs += [
                (len(docs), " ".join(words)),
                (len(docs) + 1, " ".join(words[n_dropped:])),
            ]
    assert Counter(
        assert_components_match_brute_force(
            spark, docs, 1, 0.9, block_bytes=50_000
        ).values()
    ) == {2: 120, 1: 240}
    assert (
        len(assert_edges_match_brute_force(spark, docs, 1, 0.9, block_bytes=50_000))
        == 120
    )


def test_large_cluster_with_outliers_spans_multiple_tiles(spark, no_broadcasts):
    original = generate_text(1, 100)
    texts = [
        apply_random_edits(original, seed, 1 + seed % 7) for seed in range(240)
    ] + [generate_text(seed, 100) for seed in range(2, 99)]
    component_sizes = assert_components_match_brute_force(
        spark, list(enumerate(texts)), 3, 0.9, tile_shingles=4000, block_bytes=40_000
    )
    assert 50 < max(component_sizes.values()) < 200


def test_edges_are_deduplicated_across_tiles_and_counted_for_exact_duplicates(
    spark, no_broadcasts
):
    original = generate_text(1, 100)
    texts = [
        apply_random_edits(original, seed % 150, 1 + seed % 3) for seed in range(200)
    ]
    assert (
        len(
            assert_edges_match_brute_force(
                spark, list(enumerate(texts)), 3, 0.9, tile_shingles=4000
            )
        )
        > 1000
    )


def test_texts_with_same_id_share_highest_similarity_edge(spark):
    docs_df = frame(
        spark, [(1, "a b c d"), (1, "a b c d e"), (2, "A b c d e"), (3, None)]
    )
    result = jaccard_join(
        add_conflicting_columns(docs_df, "representative_id", "n_links", "copies"),
        1,
        0.8,
    )
    assert_conflicting_columns_preserved(result.members)
    assert collect_sorted(result.links) == [(1, 2, 5, 5, 1.0)]
    assert collect_sorted(result.members, "representative_id", "n_links") == [
        (1, 1),
        (1, 1),
        (2, 2),
        (3, 0),
    ]


def test_small_overlapping_sets_cluster_transitively(spark):
    rng = random.Random(5)
    docs = [
        (n, " ".join(rng.sample("abcdefghijklmnopq", rng.randint(1, 10))))
        for n in range(300)
    ]
    assert (
        20
        < len(
            assert_components_match_brute_force(
                spark, docs, 1, 0.65, tile_shingles=1500
            )
        )
        < 250
    )


def test_long_path_forms_single_component(spark):
    nodes = random.Random(1).sample(range(40), 40)
    edges_df = create_small_df(
        spark, [*pairwise(nodes), (50, 51), (51, 50), (60, 60)], "a long, b long"
    )
    assert collect_sorted(connected_components(edges_df)) == [
        *((node, 0) for node in range(1, 40)),
        (51, 50),
    ]


def test_allocate_budgets_picks_lowest_cost_increments():
    entries = np.array([0, 0, 0, 1, 1])
    budgets = np.array([3, 2])
    depths, free = allocate_budgets(
        entries, np.array([900, 0, 2, 0, 5]), np.array([0, 1, 7, 0, 5]), budgets
    )
    assert (depths.tolist(), free.tolist()) == ([0, 2, 1, 0, 0], [1, 2])


def test_preserves_extra_columns(spark):
    result_df = jaccard_components(
        add_conflicting_columns(
            frame(spark, [(2, "a b"), (1, "A  B")]), "component_id", "n_shingles"
        )
    )
    assert_conflicting_columns_preserved(result_df)
    assert collect_sorted(result_df, "n_shingles", "component_id") == [(1, 1), (1, 1)]


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    docs = [
        (2, "a b"),
        (1, "A B"),
        (1, "A B"),
        (3, "A B"),
        (4, ""),
        (5, ""),
        (6, None),
        (None, "a b"),
        (7, "c"),
    ]
    deduped_df = drop_near_duplicates(add_conflicting_columns(frame(spark, docs)))
    assert_conflicting_columns_preserved(deduped_df)
    assert collect_sorted(deduped_df, "doc_id") == [None, 1, 4, 5, 6, 7]


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_empty_or_null_input(spark, docs):
    assert_components_match_brute_force(spark, docs, 3, 0.9)
    assert_edges_match_brute_force(spark, docs, 3, 0.9)


def test_near_duplicate_components_query(spark, small_folder, small_corpus):
    assert collect_sorted(
        queries.near_duplicate_components(spark, small_folder)
    ) == compute_jaccard_components(small_corpus, 3, 0.9)
