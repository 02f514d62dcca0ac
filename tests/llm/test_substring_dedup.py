"""Tests that word-window deduplication is exact regardless of the count-min sketch's accuracy."""

import random
from collections import Counter

import numpy as np
import pytest

from tapedeck.llm import queries
from tapedeck.llm.count_min import CountMinSketch
from tapedeck.llm.substring_dedup import remove_repeated_windows
from tests.builders import collect_sorted
from tests.llm.brute_force import compute_duplicate_masks, drop_masked, sha256
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    frame,
    make_edge_case_documents,
    add_conflicting_columns,
)


def split_words(text):
    return tuple((text or "").encode().split())


def expected_rows(docs, window):
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in docs]
    docs_with_masks = zip(
        tokenized_docs, compute_duplicate_masks(tokenized_docs, window), strict=True
    )
    return [
        (doc_id, len(words), sum(mask), sha256(b" ".join(drop_masked(words, mask))))
        for (doc_id, words), mask in docs_with_masks
    ]


def assert_matches_brute_force(spark, docs, window, **options):
    rows = remove_repeated_windows(frame(spark, docs), window, **options).collect()
    actual = (
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            sha256(b" ".join(split_words(row.text))),
        )
        for row in rows
    )
    assert Counter(actual) == Counter(expected_rows(docs, window))


def test_merged_sketches_never_underestimate_and_rarely_overestimate():
    keys = np.arange(20_000, dtype=np.uint64)
    sketch = CountMinSketch(3, 80_000)
    for partition in (keys[:12_000], keys[10_000:]):
        sketch.add(partition, np.ones(len(partition)))
    errors = sketch.estimate(keys).astype(int) - (
        1 + ((keys >= 10_000) & (keys < 12_000))
    )
    assert errors.min() == 0 and (errors > 0).mean() < 0.02


@pytest.mark.parametrize(
    "options",
    [{}, {"block_bytes": 20_000, "sketch_depth": 1, "counters_per_window": 0.01}],
)
def test_edge_case_documents_match_brute_force(spark, options):
    assert_matches_brute_force(spark, make_edge_case_documents(), 13, **options)


@pytest.mark.parametrize("window", [2, 13])
def test_random_texts_from_two_word_vocabulary_match_brute_force(spark, window):
    rng = random.Random(window)
    docs = [
        (rng.randrange(90), " ".join(rng.choices("ab", k=rng.randrange(70))))
        for _ in range(120)
    ]
    assert_matches_brute_force(spark, docs, window, block_bytes=2000)


def test_preserves_whitespace_and_extra_columns(spark):
    docs_df = frame(
        spark, [(1, "a b c"), (2, " x\n\na\tb  c y \n"), (3, "A b c"), (4, None)]
    )
    deduped_df = remove_repeated_windows(
        add_conflicting_columns(docs_df, "n_words", "n_removed"), 3
    )
    assert_conflicting_columns_preserved(deduped_df)
    assert collect_sorted(deduped_df, "text", "n_removed") == [
        (None, 0),
        (" x\n\ny \n", 3),
        ("A b c", 0),
        ("a b c", 0),
    ]


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_empty_or_null_input(spark, docs):
    assert_matches_brute_force(spark, docs, 13)


def test_repeated_windows_query(spark, small_corpus, tmp_path):
    docs = [*small_corpus, (-1, " a\tb \n c  d\x0b\x0ce f\x1c\r"), (-2, None)]
    frame(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted(queries.repeated_windows(spark, str(tmp_path))) == sorted(
        expected_rows(docs, 13)
    )
