"""Tests that packed pieces match the tokenizers library's token IDs exactly and need no padding."""

import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tapedeck.llm import queries
from tapedeck.llm.packing import bucket_pieces, split_into_pieces
from tests.builders import collect_sorted
from tests.llm.corpora import (
    frame,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)

WORD_LEVEL_TOKENIZER = "word_bpe_49k.json"


def expected_pieces(docs, tokenizer_name, max_length):
    """Yield the expected (doc_id, start, length, doc_tokens, token_ids) for each piece."""
    tokenizer = Tokenizer.from_file(str(queries.tokenizer_file(tokenizer_name)))
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start = 0
        while start < len(token_ids):
            length = min(max_length, 1 << (len(token_ids) - start).bit_length() - 1)
            yield doc_id, start, length, len(token_ids), np.array(
                token_ids[start : start + length], "<u4"
            ).tobytes()
            start += length


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [(WORD_LEVEL_TOKENIZER, True), ("byte_bpe_50k.json", False)],
)
def test_edge_case_documents_match_reference_tokenizer(spark, name, word_by_word):
    docs = [
        *make_edge_case_documents(),
        (1, "IT'S ΟΔΟΣ é ́x y   a<|endoftext|>b 12\x1c3 İ"),
    ]
    docs_df = add_conflicting_columns(
        frame(spark, docs), "start", "length", "sequence_id"
    )
    pieces_df = split_into_pieces(
        docs_df,
        queries.tokenizer_file(name),
        2,
        max_length=256,
        word_by_word=word_by_word,
    )
    actual = collect_sorted(
        bucket_pieces(pieces_df), "doc_id", "start", "length", "doc_tokens", "token_ids"
    )
    assert Counter(actual) == Counter(expected_pieces(docs, name, 256))


def test_bucket_slots_are_contiguous_regardless_of_partitioning(spark):
    docs = [(n, generate_text(n, n)) for n in range(60)]
    baseline_df, repartitioned_df = (
        bucket_pieces(queries.training_pieces(frame(spark, docs, n))) for n in (1, 4)
    )
    assert collect_sorted(baseline_df) == collect_sorted(repartitioned_df)
    bucket_sizes = sorted(
        Counter(collect_sorted(baseline_df, "length")).items(), reverse=True
    )
    slots = [(length, slot) for length, size in bucket_sizes for slot in range(size)]
    assert collect_sorted(baseline_df, "sequence_id", "length", "bucket_slot") == [
        (n, *slot) for n, slot in enumerate(slots)
    ]


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_empty_or_null_input(spark, docs):
    assert collect_sorted(
        bucket_pieces(queries.training_pieces(frame(spark, docs))), "length"
    ) == [1] * len(docs)


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        split_into_pieces(
            frame(spark, []),
            queries.tokenizer_file(WORD_LEVEL_TOKENIZER),
            2,
            max_length=1000,
        )


def test_packed_sequences_query(spark, small_folder, small_corpus):
    packed_df = queries.packed_sequences(spark, small_folder)
    actual = collect_sorted(
        packed_df, "doc_id", "start", "length", "doc_tokens", "ids_crc32"
    )
    assert actual == [
        (*piece, zlib.crc32(token_ids))
        for *piece, token_ids in expected_pieces(
            small_corpus, WORD_LEVEL_TOKENIZER, 4096
        )
    ]
