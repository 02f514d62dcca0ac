"""Tests that suffix-array deduplication matches a brute-force comparison of all byte windows."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tapedeck.llm import queries
from tapedeck.llm.suffix_arrays import longest_previous_factors, suffix_array
from tapedeck.llm.suffix_dedup import remove_repeated_bytes
from tests.builders import collect_sorted
from tests.llm.brute_force import (
    compute_duplicate_masks,
    drop_masked,
    sha256,
    mask_to_spans,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    frame,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)


def assert_matches_brute_force(spark, docs, length, **options):
    binary_df = frame(spark, docs).withColumn("text", col("text").cast("binary"))
    rows = remove_repeated_bytes(binary_df, length, **options).collect()
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    assert Counter(
        (*row[:3], tuple(map(tuple, row.removed_spans))) for row in rows
    ) == Counter(
        (
            doc_id,
            None if text is None else bytes(drop_masked(content, mask)),
            len(content),
            tuple(mask_to_spans(mask)),
        )
        for (doc_id, text), (_, content), mask in zip(
            docs,
            encoded_docs,
            compute_duplicate_masks(encoded_docs, length),
            strict=True,
        )
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=12, max_size=60).map(bytes),
    st.integers(1, 12),
)
def test_longest_previous_factors_match_brute_force(text, depth):
    starts = np.arange(len(text) - depth + 1)
    order, lcp = suffix_array(np.frombuffer(text, np.uint8), starts, depth)
    prefixes = [text[start : start + depth] for start in starts]
    assert [prefixes[start] for start in order] == sorted(prefixes)
    match_lengths = [
        [
            len(os.path.commonprefix([prefixes[start], other]))
            for other in prefixes[:start]
        ]
        for start in order
    ]
    assert longest_previous_factors(order, lcp).tolist() == [
        max(lengths, default=0) for lengths in match_lengths
    ]


@pytest.mark.parametrize("options", [{}, {"block_bytes": 20_000, "hot_count": 2}])
def test_edge_case_documents_match_brute_force(spark, options):
    assert_matches_brute_force(spark, make_edge_case_documents(), 50, **options)


@pytest.mark.parametrize(("length", "hot_count"), [(2, 10**6), (11, 3), (14, 10**6)])
def test_random_texts_from_two_letter_alphabet_match_brute_force(
    spark, length, hot_count
):
    rng = random.Random(length)
    docs = [
        (rng.randrange(90), "".join(rng.choices("ab", k=rng.randrange(90))))
        for _ in range(120)
    ]
    assert_matches_brute_force(
        spark, docs, length, hot_count=hot_count, block_bytes=1500
    )


def test_high_frequency_passage_is_deduplicated(spark):
    passage = generate_text(0, 60)
    docs = [
        (
            n,
            f"{generate_text(n, 20)} {passage * (n % 3 == 0)} {generate_text(n + 1000, 20)}",
        )
        for n in range(1, 400)
    ]
    assert_matches_brute_force(spark, docs, 50, hot_count=20, block_bytes=20_000)


def test_string_input_preserves_partially_matched_multibyte_characters(spark):
    # In UTF-8, é shares its last byte with ĩ and its first byte with è.
    deduped_df = remove_repeated_bytes(frame(spark, [(1, "éabcdé"), (2, "ĩabcdè")]), 5)
    assert collect_sorted(deduped_df, "doc_id", "text") == [(1, "éabcdé"), (2, "ĩè")]


def test_preserves_extra_columns(spark):
    deduped_df = remove_repeated_bytes(
        add_conflicting_columns(
            frame(spark, [(1, "abc"), (2, "abcd")]), "N_BYTES", "removed_spans"
        ),
        3,
    )
    assert_conflicting_columns_preserved(deduped_df)
    assert collect_sorted(deduped_df, "text", "n_bytes") == [("abc", 3), ("d", 4)]


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_empty_or_null_input(spark, docs):
    assert_matches_brute_force(spark, docs, 50)


def test_repeated_bytes_query(spark, small_folder, small_corpus):
    docs = [(doc_id, text.encode()) for doc_id, text in small_corpus]
    assert collect_sorted(queries.repeated_bytes(spark, small_folder)) == [
        (
            doc_id,
            len(content),
            sum(mask),
            len(mask_to_spans(mask)),
            sha256(bytes(drop_masked(content, mask))),
        )
        for (doc_id, content), mask in zip(
            docs, compute_duplicate_masks(docs, 50), strict=True
        )
    ]
