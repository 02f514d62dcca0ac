"""Test that the block size comes from the caller and falls back to the session setting."""

import pytest

from tapedeck.llm.blocks import BLOCK_BYTES_SETTING, Blocks
from tapedeck.session import using_setting
from tests.llm.corpora import frame


def test_block_size_precedence_is_argument_then_setting_then_default(spark):
    docs_df = frame(spark, [(doc_id, "x" * 1000) for doc_id in range(10)], partitions=1)
    assert Blocks.write(docs_df, "doc_id", "text", None).shards == 1
    with using_setting(spark, BLOCK_BYTES_SETTING, "2k"):
        blocks = Blocks.write(docs_df, "doc_id", "text", None)
        assert (blocks.shards, blocks.stored.row_count) == (5, 5)
        assert Blocks.write(docs_df, "doc_id", "text", 4096).shards == 3


@pytest.mark.parametrize("size", ["0", "-1", "2g"])
def test_rejects_invalid_block_sizes(spark, size):
    with using_setting(spark, BLOCK_BYTES_SETTING, size), pytest.raises(
        ValueError, match="A block must hold"
    ):
        Blocks.write(frame(spark, []), "doc_id", "text", None)
