"""Helpers to mark and remove byte or word windows that already occur in an earlier document."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapedeck.llm.arrays import (
    binary_array,
    expand_ranges,
    label,
    min_by_label,
    build_list_array,
    counts_to_offsets,
    make_records,
    run_starts,
    span_mask,
    mask_to_spans,
)
from tapedeck.llm.blocks import Block

SPANS_TYPE = "array<struct<start: long, end: long>>"

# A mark covers ``count`` windows of a block beginning at ``start``. They are duplicates if ``like`` is ``REPEATED``;
# otherwise they inherit the duplicate status of the windows beginning at position ``like``.
MARK_DTYPE = np.dtype([("start", "<i4"), ("count", "<i4"), ("like", "<i4")])
REPEATED = -1


def deduplicate_within_block(
    contents: np.ndarray,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray | int,
) -> tuple[np.ndarray, np.ndarray]:
    """Select one representative per group of identical window runs in a block, to compare with the rest of the corpus.

    The representative comes from the earliest document. Copies in later documents are always duplicates, and copies in
    the same document inherit its status. A block therefore never sends the same content twice, however frequent it is.

    Returns:
        A mask of the representative runs, and marks for all other runs.
    """
    labels = label(contents)
    in_earliest_doc = doc_ids == min_by_label(labels, doc_ids)
    representative_starts = min_by_label(
        labels, np.where(in_earliest_doc, starts, np.iinfo(np.int32).max)
    )
    is_representative = starts == representative_starts
    return is_representative, make_records(
        MARK_DTYPE,
        starts,
        counts,
        np.where(in_earliest_doc, representative_starts, REPEATED),
    ).compress(~is_representative)


def covered_spans(
    marks: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge duplicate windows into maximal spans and return (rows, starts, ends). Texts begin at ``offsets``."""
    duplicates = marks.compress(marks["like"] == REPEATED)
    references = marks.compress(marks["like"] != REPEATED)
    is_duplicate = span_mask(
        offsets[-1], duplicates["start"], duplicates["start"] + duplicates["count"]
    )
    targets = expand_ranges(references["start"], references["count"])
    sources = expand_ranges(references["like"], references["count"])
    while np.any(is_duplicate[targets] != is_duplicate[sources]):
        is_duplicate[targets] = is_duplicate[sources]

    starts, ends = mask_to_spans(is_duplicate)
    ends = ends + width - 1
    rows = np.searchsorted(offsets, starts, "right") - 1
    is_span_start = run_starts(rows)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    return rows[is_span_start], starts[is_span_start], ends[np.roll(is_span_start, -1)]


def remove_spans(
    block: Block, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Return the block's texts with the given byte spans removed, and those spans relative to each original text."""
    n_rows, texts = len(block.ids), block.rows["text"]
    lengths = np.diff(block.offsets) - np.bincount(rows, ends - starts, n_rows).astype(
        np.int64
    )
    cleaned_texts = binary_array(
        block.data[~span_mask(len(block.data), starts, ends)],
        counts_to_offsets(lengths),
    )
    spans = pa.StructArray.from_arrays(
        [starts - block.offsets[rows], ends - block.offsets[rows]], ["start", "end"]
    )
    return pc.if_else(texts.is_valid(), cleaned_texts, None).view(
        texts.type
    ), build_list_array(spans, rows, n_rows)
