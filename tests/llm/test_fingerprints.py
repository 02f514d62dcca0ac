"""Tests that chunking matches a byte-by-byte gear hash reference and is shift-resistant."""

import pytest
from xxhash import xxh3_64_intdigest

from tapedeck.llm.fingerprints import GEAR, chunk_fingerprint, containment
from tapedeck.session import create_small_df
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    frame,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)


def chunks(content, target):
    start, rolling_hash, gear = 0, 0, GEAR.tolist()
    for end, byte in enumerate(content, 1):
        rolling_hash = ((rolling_hash << 2) + gear[byte]) % 2**32
        size = end - start
        divisor = 2 * target if size < target else target // 2
        if (
            size == 4 * target
            or end == len(content)
            or (size >= max(16, target // 4) and rolling_hash < 2**32 // divisor)
        ):
            yield content[start:end]
            start, rolling_hash = end, 0


@pytest.mark.parametrize("target", [32, 64, 1024])
def test_edge_case_chunks_match_reference(spark, target):
    result_df = add_conflicting_columns(
        frame(spark, make_edge_case_documents())
    ).withColumn("chunks", chunk_fingerprint("text", target))
    assert_conflicting_columns_preserved(result_df)
    for row in result_df.collect():
        reference_chunks = chunks((row.text or "").encode(), target)
        expected = {
            xxh3_64_intdigest(chunk) >> 16 << 16 | len(chunk)
            for chunk in reference_chunks
        }
        assert row.chunks == sorted(row.chunks) and sorted(
            chunk % 2**64 for chunk in row.chunks
        ) == sorted(expected)


def test_containment_measures_shared_bytes_regardless_of_offset(spark):
    text = generate_text(1, 3000)
    other = generate_text(2, 3000)
    cases = [
        (text, text, 1),
        (text, f"x{text}", 1),
        (text, other, 0),
        (text, f"{other} {text} {other}", 1),
        (f"{other} {text}", text, 0.5),
        (f"{other} {text}", f"{text} {other}", 1),
        ("", None, 1),
        ("", text, 0),
        (text, "", 0),
    ]
    pairs_df = create_small_df(spark, cases, "a string, b string, share double")
    for actual, expected in pairs_df.select(
        containment(chunk_fingerprint("a"), chunk_fingerprint("b")), "share"
    ).collect():
        assert 0 <= actual <= 1 and actual == pytest.approx(expected, abs=0.03)


def test_empty_input(spark):
    assert frame(spark, []).select(chunk_fingerprint("text")).collect() == []
