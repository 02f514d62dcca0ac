"""Remove word windows that already occur in an earlier document, using a count-min sketch as a prefilter.

Most windows occur only once, and grouping them all would shuffle a wide record for every word in the corpus.

1. Each block builds a sketch of its windows, and the sketches are merged. A sketch that can distinguish one occurrence
   from two grows with the corpus, so it is sharded by hash instead of broadcast. Each shard reports back to the blocks
   which of their windows have an estimated count above one. The sketch never underestimates, so no duplicate is missed.
2. Only these candidates are grouped exactly, which finds the earliest document of each and eliminates false positives.
3. Each block removes the windows that occur in an earlier document.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapedeck.llm.arrays import (
    chain_hashes,
    reduce_windows,
    label,
    min_by_label,
    lookup,
    make_records,
    span_mask,
)
from tapedeck.llm.blocks import Block, Blocks, ShardMessages
from tapedeck.llm.count_min import CountMinSketch
from tapedeck.llm.parcels import KEY_COUNT_DTYPE, shard_keys, count_keys
from tapedeck.llm.repeats import (
    MARK_DTYPE,
    REPEATED,
    SPANS_TYPE,
    covered_spans,
    remove_spans,
    deduplicate_within_block,
)
from tapedeck.llm.words import Words

_KEY_DTYPE = np.dtype([("key", "<u8")])
_WINDOW_DTYPE = np.dtype([("digest", "V16"), ("id", "<i8"), ("start", "<i4")])


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 13,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    sketch_depth: int = 3,
    counters_per_window: float = 4.0,
    block_bytes: int | None = None,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are identified by 128-bit digests
    and matched against the original input. Each removed word's trailing whitespace is also removed; all other
    whitespace is preserved.

    Null and short texts are left unchanged, and long texts are not truncated. Rows with the same id, such as duplicate
    rows, are not deduplicated against each other. Rows with a null id are left unchanged and do not affect other rows.
    Empty input yields empty output.

    Args:
        sketch_depth, counters_per_window: The number of sketch rows, and the counters per window in each row. With the
            defaults, about 1% of unique windows are false positives. These settings do not affect the result.
        block_bytes: The amount of text a task holds in memory at once. See :mod:`tapedeck.llm.blocks` for the default.

    Returns:
        All rows and columns of ``docs`` with the text deduplicated, plus ``n_words`` (original word count),
        ``n_removed`` (removed word count) and ``removed_spans`` (zero-based, end-exclusive byte offsets). Existing
        columns with these names are replaced.
    """
    if window < 2:
        raise ValueError("window must be at least 2")
    blocks = Blocks.write(docs, id_col, text_col, block_bytes)
    sketches = blocks.send(partial(_emit_sparse_sketch, window), KEY_COUNT_DTYPE)
    candidates = sketches.answer(
        partial(_merge_and_estimate, sketch_depth, counters_per_window), _KEY_DTYPE
    ).stored()
    marks = blocks.send(
        partial(_emit_candidate_windows, window), _WINDOW_DTYPE, candidates
    ).answer(_mark_duplicate_windows, MARK_DTYPE)
    return blocks.rewrite(
        partial(_remove_marked_windows, window),
        f"n_words long, n_removed long, removed_spans {SPANS_TYPE}",
        marks,
    )


def _window_hashes(
    window: int, block: Block, words: Words, n_halves: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the starting word index of each window, and one or both 64-bit halves of the window digests."""
    range_starts = words.offsets[:-1][block.has_id]
    range_ends = words.offsets[1:][block.has_id] - window + 1
    starts = np.flatnonzero(span_mask(len(words.codes), range_starts, range_ends))
    return starts, [
        reduce_windows(half[words.codes], window, chain_hashes)[starts]
        for half in words.digests()[:n_halves]
    ]


def _emit_sparse_sketch(window: int, block: Block) -> ShardMessages:
    """Emit a block's sketch as sparse (key, count) pairs, since nearly all of its counters are zero."""
    _, (hashes,) = _window_hashes(window, block, Words(block.data, block.offsets), 1)
    yield count_keys(shard_keys(hashes, block.shards))


def _merge_and_estimate(
    depth: int, counters_per_window: float, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sketch = CountMinSketch(depth, int(len(entries) * counters_per_window) + 1)
    sketch.add(entries["key"], np.minimum(entries["count"], 2))
    candidate_idx = np.flatnonzero(sketch.estimate(entries["key"]) > 1)
    return candidate_idx, make_records(_KEY_DTYPE, entries["key"][candidate_idx])


def _emit_candidate_windows(
    window: int, block: Block, suspects: np.ndarray
) -> ShardMessages:
    words = Words(block.data, block.offsets)
    starts, digest_halves = _window_hashes(window, block, words, 2)
    keys = shard_keys(digest_halves[0], block.shards)
    candidate_idx = np.flatnonzero(lookup(keys, suspects["key"]) >= 0)
    starts = starts[candidate_idx]
    digests = (
        np.column_stack([half[candidate_idx] for half in digest_halves])
        .view("V16")
        .ravel()
    )
    doc_ids = block.ids[np.searchsorted(words.offsets, starts, "right") - 1]
    is_representative, marks = deduplicate_within_block(digests, doc_ids, starts, 1)
    yield None, marks
    yield keys[candidate_idx][is_representative] >> 32, make_records(
        _WINDOW_DTYPE, digests, doc_ids, starts
    ).compress(is_representative)


def _mark_duplicate_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    duplicate_idx = np.flatnonzero(
        windows["id"] > min_by_label(label(windows["digest"]), windows["id"])
    )
    return duplicate_idx, make_records(
        MARK_DTYPE, windows["start"][duplicate_idx], 1, REPEATED
    )


def _remove_marked_windows(
    window: int, block: Block, marks: np.ndarray
) -> list[pa.Array]:
    words = Words(block.data, block.offsets)
    rows, starts, ends = covered_spans(marks, words.offsets, window)
    byte_offsets = np.append(words.starts, len(block.data))
    texts, spans = remove_spans(
        block,
        rows,
        byte_offsets[starts],
        np.minimum(byte_offsets[ends], block.offsets[rows + 1]),
    )
    n_removed = np.bincount(rows, ends - starts, len(block.ids)).astype(np.int64)
    return [texts, pa.array(words.counts), pa.array(n_removed), spans]
