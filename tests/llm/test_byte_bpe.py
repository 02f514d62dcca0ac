"""Test that the backtracking BPE encoder matches tiktoken and that decoding restores the input."""

import base64
import time

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tapedeck.llm import queries
from tapedeck.llm.byte_bpe import ByteBpe
from tests.builders import evaluate, collect_sorted
from tests.llm.brute_force import sha256
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    frame,
    make_edge_case_documents,
    add_conflicting_columns,
)


def make_reference_encoder(vocabulary):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.ranks.splitlines())
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_file(queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_reference_encoder(vocabulary)


def encode_text(vocabulary, text):
    return vocabulary.encode_batch(pa.array([text]))[0].as_py()


@settings(deadline=None, database=None, max_examples=300)
@given(text=st.text(" \n\t\x00\x1c\x85 'stheraing01.-é日本́\U0001f600", max_size=80))
def test_matches_tiktoken_for_arbitrary_text(vocabulary, expected_ids, text):
    assert encode_text(vocabulary, text) == expected_ids(text)


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("aabb ", max_size=60),
)
def test_matches_tiktoken_for_arbitrary_vocabulary_including_unreachable_tokens(
    tokens, text
):
    entries = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    synthetic_vocabulary = ByteBpe(
        b"\n".join(
            b"%s %d" % (base64.b64encode(entry), rank)
            for rank, entry in enumerate(entries)
        )
    )
    assert encode_text(synthetic_vocabulary, text) == make_reference_encoder(
        synthetic_vocabulary
    )(text)


def test_matches_tiktoken_for_unicode_letters_newer_than_vocabulary(
    vocabulary, expected_ids
):
    text = "".join(
        f" a{chr(code_point)}'s 1{chr(code_point)}."
        for code_point in (0x88F, 0x1C89, 0x11DE0, 0x323B0, 0x10FFFF)
    )
    assert encode_text(vocabulary, text) == expected_ids(text)


def test_encodes_very_long_word_in_linear_time(vocabulary, expected_ids):
    assert encode_text(vocabulary, "aab" * 3000) == expected_ids("aab" * 3000)
    start_time = time.process_time()
    assert len(encode_text(vocabulary, "aab" * 200_000)) > 100_000
    assert time.process_time() - start_time < 20


def test_round_trips_edge_case_documents(spark, vocabulary, expected_ids):
    docs_df = add_conflicting_columns(
        frame(spark, [*make_edge_case_documents(), (1, "<|endoftext|>")])
    )
    round_trip_df = docs_df.withColumn("ids", vocabulary.encode("text")).withColumn(
        "decoded", vocabulary.decode("ids")
    )
    assert_conflicting_columns_preserved(round_trip_df)
    for row in round_trip_df.collect():
        assert (row.ids, row.decoded) == (
            expected_ids(row.text or ""),
            (row.text or "").encode(),
        )
    assert frame(spark, []).select(vocabulary.encode("text")).collect() == []


def test_unknown_ids_decode_to_null(spark, vocabulary):
    ids = [None, [None], [64, -1], [10**6], [], [64]]
    assert evaluate(spark, vocabulary.decode("x"), ids, "array<int>") == [
        None,
        None,
        None,
        None,
        b"",
        b"a",
    ]


def test_round_trip_query_matches_reference(
    spark, small_folder, small_corpus, expected_ids
):
    encoded = [
        (doc_id, np.array(expected_ids(text), "<u4"), text)
        for doc_id, text in small_corpus
    ]
    expected = [
        (doc_id, len(ids), sha256(ids.tobytes()), sha256(text.encode()))
        for doc_id, ids, text in encoded
    ]
    assert collect_sorted(queries.byte_bpe_round_trip(spark, small_folder)) == expected
