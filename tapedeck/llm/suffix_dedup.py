"""Exact substring deduplication across documents, using suffix arrays and longest previous factors (LPF).

A single suffix array would be many times the size of the corpus, so the search is sharded without losing any matches.
The *anchor* (minimizer) of a window is the minimum hash of its half-length substrings. Identical windows have the same
anchor, so each anchor shard can sort its suffixes independently. Adjacent windows usually share an anchor, so they are
shuffled together as one short *excerpt*.

1. Count the anchors in each block. A window whose anchor is unique in the corpus cannot have a match.
2. Shuffle the excerpts of the remaining anchors to their shards, and build suffix, LCP and LPF arrays per shard.
3. In each block, remove the windows whose longest previous factor covers the whole window.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapedeck.llm.arrays import (
    GOLDEN_GAMMA,
    chain_hashes,
    expand_ranges,
    reduce_windows,
    lookup,
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    make_records,
    run_starts,
    slices_by_size,
    span_mask,
    mask_to_spans,
)
from tapedeck.llm.blocks import Block, Blocks, ShardMessages
from tapedeck.llm.parcels import (
    KEY_COUNT_DTYPE,
    shard_keys,
    count_keys,
    sum_counts_by_key,
)
from tapedeck.llm.repeats import (
    MARK_DTYPE,
    REPEATED,
    SPANS_TYPE,
    covered_spans,
    remove_spans,
    deduplicate_within_block,
)
from tapedeck.llm.suffix_arrays import (
    longest_previous_factors,
    substrings,
    suffix_array,
)

# A run of consecutive windows from one document that are routed to the same shard.
_RUN_DTYPE = np.dtype(
    [("key", "<u8"), ("id", "<i8"), ("start", "<i4"), ("count", "<i4")]
)

# Number of windows, runs or suffixes processed per batch, sized to fit in the CPU cache.
_STRIDE = 1 << 15


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 50,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    hot_count: int = 1 << 14,
    block_bytes: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that also occurs in a document with a smaller id.

    Substrings are matched byte for byte against the original input and never span documents. The first document keeps
    all its occurrences. Binary columns are cut at exact byte offsets; string columns keep partially covered characters.

    Null and short texts are unchanged, and long texts are processed in full. Rows with the same id, such as duplicate
    rows, are not deduplicated against each other. Rows with a null id are excluded from matching. Empty input produces
    empty output.

    Args:
        hot_count: Skew threshold. Windows whose anchor occurs more often than this are distributed across all shards
            by a hash of their full content.
        block_bytes: Bytes of text a task holds in memory at once; see :mod:`tapedeck.llm.blocks` for the default.
            Neither this nor ``hot_count`` affects the result.

    Returns:
        All rows and columns of ``docs`` with the text deduplicated, plus ``n_bytes`` (the original length) and
        ``removed_spans`` (maximal removed ranges, as zero-based byte offsets with exclusive ends). Existing columns
        with these names are overwritten.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    search = _DuplicateSearch(min_length, hot_count)
    blocks = Blocks.write(docs, id_col, text_col, block_bytes)
    shared_anchors = (
        blocks.send(search.count_anchors, KEY_COUNT_DTYPE)
        .answer(_find_shared_keys, KEY_COUNT_DTYPE)
        .stored()
    )
    marks = blocks.send(search.send_excerpts, search.excerpt, shared_anchors).answer(
        search.mark_repeats, MARK_DTYPE
    )
    return blocks.rewrite(
        search.cut, f"n_bytes long, removed_spans {SPANS_TYPE}", marks
    )


def _find_shared_keys(tallies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    (counts,) = sum_counts_by_key(tallies["key"], tallies["count"])
    shared_idx = np.flatnonzero(counts > 1)
    return shared_idx, make_records(
        KEY_COUNT_DTYPE, tallies["key"][shared_idx], counts[shared_idx]
    )


@dataclass(frozen=True)
class _DuplicateSearch:
    """Per-block and per-shard steps for finding duplicate windows of ``length`` bytes."""

    length: int
    hot_count: int

    @property
    def longest_run(self) -> int:
        """Maximum number of windows that contain the same occurrence of an anchor."""
        return self.length // 2 + 1

    @property
    def width(self) -> int:
        """Maximum excerpt length in bytes. All excerpts are padded to this width."""
        return self.length + self.longest_run - 1

    @property
    def excerpt(self) -> np.dtype:
        """Dtype of a run and its bytes. Identical windows share a bucket (``shelf``), so shards can sort in batches."""
        numeric_fields = [
            ("shelf", "u1"),
            ("id", "<i8"),
            ("start", "<i4"),
            ("count", "<i4"),
        ]
        return np.dtype([*numeric_fields, ("text", f"V{self.width}")])

    def count_anchors(self, block: Block) -> ShardMessages:
        yield count_keys(self._runs(block)["key"])

    def send_excerpts(self, block: Block, shared_anchors: np.ndarray) -> ShardMessages:
        runs = self._runs(block)
        runs = runs.compress(lookup(runs["key"], shared_anchors["key"]) >= 0)
        hot_keys = shared_anchors["key"][shared_anchors["count"] > self.hot_count]
        source = substrings(
            np.append(block.data, np.zeros(self.width, np.uint8)), self.width
        )
        for selected_runs, texts, marks in self._distinct(runs, source):
            is_hot = lookup(selected_runs["key"], hot_keys) >= 0
            yield None, marks
            yield self._addressed(selected_runs.compress(~is_hot), texts[~is_hot])
            for windows, window_texts, window_marks in self._distinct(
                self._split(selected_runs[is_hot], block), source
            ):
                yield None, window_marks
                yield self._addressed(windows, window_texts)

    def mark_repeats(self, excerpts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bucket_order = np.argsort(excerpts["shelf"], kind="stable")
        bucket_offsets = counts_to_offsets(np.bincount(excerpts["shelf"]))
        # The last column is always False, so a span of duplicates cannot extend into the next excerpt.
        is_duplicate = np.zeros((len(excerpts), self.longest_run + 1), bool)
        for bucket_slice in slices_by_size(
            np.bincount(excerpts["shelf"], excerpts["count"]).astype(np.int64), _STRIDE
        ):
            batch_idx = bucket_order[
                bucket_offsets[bucket_slice.start] : bucket_offsets[bucket_slice.stop]
            ]
            batch = excerpts.take(batch_idx)
            excerpt_idx = counts_to_segment_ids(batch["count"]).astype(np.int64)
            window_idx = expand_ranges(0, batch["count"])
            data = np.ascontiguousarray(batch["text"]).view(np.uint8)
            order, lcp = suffix_array(
                data, excerpt_idx * self.width + window_idx, self.length
            )
            matches = order[
                longest_previous_factors(
                    batch["id"].take(excerpt_idx[order]), lcp, self.length
                )
                > 0
            ]
            is_duplicate[batch_idx[excerpt_idx[matches]], window_idx[matches]] = True
        starts, ends = mask_to_spans(is_duplicate.ravel())
        excerpt_idx, window_idx = np.divmod(starts, is_duplicate.shape[1])
        return excerpt_idx, make_records(
            MARK_DTYPE,
            excerpts["start"][excerpt_idx] + window_idx,
            ends - starts,
            REPEATED,
        )

    def cut(self, block: Block, marks: np.ndarray) -> list[pa.Array]:
        rows, starts, ends = covered_spans(marks, block.offsets, self.length)
        if pa.types.is_string(block.rows["text"].type):
            is_continuation_byte = np.append(block.data >> 6 == 2, False)
            is_continuation_byte[block.offsets] = False
            for _ in range(3):
                starts = starts + is_continuation_byte[starts]
                ends = ends - is_continuation_byte[ends]
            rows, starts, ends = np.array([rows, starts, ends])[:, starts < ends]
        texts, spans = remove_spans(block, rows, starts, ends)
        return [texts, pa.array(np.diff(block.offsets)), spans]

    def _runs(self, block: Block) -> np.ndarray:
        """Group all windows in the block into runs that share an anchor."""
        window_ends = block.offsets[1:] - self.length + 1
        is_window = span_mask(
            len(block.data), block.offsets[:-1][block.has_id], window_ends[block.has_id]
        )
        starts = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        for offset in range(0, len(block.data) - self.length + 1, _STRIDE):
            byte_hashes = block.data[
                offset : offset + _STRIDE + self.length - 1
            ] * np.uint64(GOLDEN_GAMMA)
            hashes = reduce_windows(
                byte_hashes, self.length - self.longest_run + 1, chain_hashes
            )
            min_hashes = reduce_windows(
                hashes, self.longest_run, lambda left, right, _: np.minimum(left, right)
            )
            is_valid = is_window[offset : offset + len(min_hashes)]
            batch_starts = np.flatnonzero(
                is_valid & (run_starts(min_hashes) | run_starts(is_valid))
            )
            starts.append(offset + batch_starts)
            anchors.append(min_hashes[batch_starts])
        starts = np.concatenate(starts)
        keys = shard_keys(mix64(np.concatenate(anchors)), block.shards)
        rows = np.searchsorted(block.offsets, starts, "right") - 1
        ends = np.minimum(np.append(starts, len(block.data))[1:], window_ends[rows])

        # Periodic text can keep the same anchor indefinitely, so split long runs into chunks that fit an excerpt.
        chunk_counts = -((starts - ends) // self.longest_run)
        run_idx = counts_to_segment_ids(chunk_counts)
        starts = starts[run_idx] + expand_ranges(0, chunk_counts) * self.longest_run
        counts = np.minimum(ends[run_idx] - starts, self.longest_run)
        return make_records(
            _RUN_DTYPE, keys[run_idx], block.ids[rows][run_idx], starts, counts
        )

    def _split(self, runs: np.ndarray, block: Block) -> np.ndarray:
        """Split runs into single-window runs, keyed by a hash of the full window."""
        starts = expand_ranges(runs["start"], runs["count"])
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self.length):
            hashes = chain_hashes(hashes, block.data[starts + offset], 1)
        return make_records(
            _RUN_DTYPE,
            shard_keys(mix64(hashes), block.shards),
            np.repeat(runs["id"], runs["count"]),
            starts,
            1,
        )

    def _distinct(
        self, runs: np.ndarray, source: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Deduplicate runs in batches, yielding the runs to shuffle, their bytes, and marks for the rest."""
        runs = runs.take(np.argsort(runs["key"], kind="stable"))
        content_masks = (
            np.arange(self.width)
            < np.arange(self.longest_run + 1)[:, None] + self.length - 1
        )
        for offset in range(0, len(runs), _STRIDE):
            batch = runs[offset : offset + _STRIDE]
            padded = (
                source[batch["start"]].view(np.uint8)
                * content_masks.take(batch["count"], axis=0).ravel()
            )
            texts = padded.view(source.dtype)
            contents = make_records(
                np.dtype([("count", "<i4"), ("text", texts.dtype)]),
                batch["count"],
                texts,
            )
            keep_mask, marks = deduplicate_within_block(
                contents, batch["id"], batch["start"], batch["count"]
            )
            yield batch.compress(keep_mask), texts[keep_mask], marks

    def _addressed(
        self, runs: np.ndarray, texts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        buckets = runs["key"] & 0xFF
        return runs["key"] >> 32, make_records(
            self.excerpt, buckets, runs["id"], runs["start"], runs["count"], texts
        )
