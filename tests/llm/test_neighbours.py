"""Tests for nearest-neighbour recall against brute force and for the quantizer's error bounds."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tapedeck.llm import queries
from tapedeck.llm.neighbours import BitIndex, Quantizer
from tapedeck.session import create_small_df
from tests.builders import collect_sorted
from tests.llm.corpora import add_conflicting_columns


def make_vectors_df(spark, rows):
    return create_small_df(spark, list(rows), "vec_id long, embedding array<double>")


def validate_and_compute_recall(result_df, vectors, query_ids, k):
    """Validate the scores, ranks and ordering of the search results, then return recall@k."""
    hits, rows = 0, collect_sorted(result_df)
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, k + 1)
    ]
    for i, query_id in enumerate(query_ids):
        exact_scores = vectors @ vectors[query_id]
        exact_scores[query_id] = -np.inf
        _, _, ids, scores = map(list, zip(*rows[i * k : (i + 1) * k], strict=True))
        assert scores == sorted(scores, reverse=True) and scores == pytest.approx(
            exact_scores[ids], rel=1e-12
        )
        hits += len(set(ids) & set(np.argsort(-exact_scores)[:k]))
    return hits / len(rows)


def test_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(1)
    vectors = rng.normal(1, 1, (500, 48))
    directions = np.linalg.qr(rng.normal(size=(48, 48)))[0]
    quantizer = Quantizer.around(vectors.mean(axis=0), 256, seed=2)
    codes, scales, errors = quantizer.encode(pa.array(vectors.tolist())).flatten()
    estimates = quantizer.estimate(
        directions, quantizer.signs(codes), scales.to_numpy()
    )
    z_scores = (estimates - directions @ vectors.T) / errors.to_numpy()
    assert len(codes[0].as_py()) == 32
    assert (
        abs(z_scores.mean()) < 0.03
        and 0.9 < z_scores.std() < 1.05
        and (z_scores < -2.5).mean() < 0.01
    )


def test_recall_with_unequal_norms_across_blocks(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(0.5, 1, (3000, 40)) * rng.lognormal(0, 0.5, (3000, 1))
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    result_df = BitIndex.build(vectors_df, sample_size=100).search(
        vectors_df.filter("vec_id % 4 = 0"), 10, block_rows=500
    )
    assert validate_and_compute_recall(result_df, vectors, range(0, 3000, 4), 10) > 0.99


def test_index_save_load_round_trip(spark, tmp_path):
    vectors_df = make_vectors_df(
        spark, enumerate(np.random.default_rng(4).normal(size=(200, 8)).tolist())
    )
    index = BitIndex.build(vectors_df)
    index.save(str(tmp_path))
    assert collect_sorted(
        BitIndex.load(spark, str(tmp_path)).search(vectors_df, 3)
    ) == collect_sorted(index.search(vectors_df, 3))


def test_ties_are_broken_by_smallest_id(spark):
    vectors_df = make_vectors_df(
        spark, ((n, [0.1, 0.7] if n % 3 == 0 else [-0.01 * n, 0.1]) for n in range(300))
    )
    result_df = BitIndex.build(vectors_df).search(
        vectors_df.filter("vec_id = 3"), 3, block_rows=200
    )
    assert collect_sorted(result_df, "rank", "vec_id") == [(1, 0), (2, 6), (3, 9)]


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [0.0, -1e30]),
        (None, [9.0]),
        *enumerate(invalid_vectors, 4),
    ]
    vectors_df = add_conflicting_columns(
        make_vectors_df(spark, rows), "vector", "score", "query_id"
    )
    result_df = BitIndex.build(vectors_df).search(
        vectors_df.filter("vec_id NOT IN (2, 3)"), 20
    )
    assert collect_sorted(result_df) == [(1, 1, 2, 3.0), (1, 2, 3, -2e30)]


@pytest.mark.parametrize(("indexed", "asked"), [(0, 1), (1, 0), (1, 1)])
def test_search_returns_no_rows_without_candidates_or_queries(spark, indexed, asked):
    index = BitIndex.build(make_vectors_df(spark, [(1, [1.0])] * indexed))
    assert index.search(make_vectors_df(spark, [(1, [1.0])] * asked), 5).collect() == []


def test_nearest_vectors_query(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    assert table["vec_id"].to_pylist() == list(range(len(table)))
    result_df = queries.nearest_vectors(spark, str(data_root / "sf0.1"))
    assert (
        validate_and_compute_recall(
            result_df,
            np.array(table["embedding"].to_pylist()),
            range(0, len(table), 20),
            20,
        )
        > 0.99
    )
