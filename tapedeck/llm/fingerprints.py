"""Document fingerprinting with content-defined chunking, based on FastCDC (Xia et al., 2016).

A chunk ends where a rolling *gear* hash of the last few bytes has enough leading zeros. Boundaries depend on content
rather than offsets, so an insertion only changes nearby chunks. *Normalized chunking* uses a strict threshold before
the target size and a loose one after it, which narrows the chunk size distribution.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    lit,
    transform,
    try_divide,
)
from xxhash import xxh3_64_intdigest

from tapedeck.llm.arrays import (
    reduce_windows,
    build_list_array,
    mix64,
    raw_bytes,
    run_starts,
)
from tapedeck.llm.execution import map_batches

# The 32-bit hash shifts two bits per byte, giving a 16-byte window. Only a text's last chunk can be shorter than that.
GEAR = mix64(np.arange(256, dtype=np.uint64)).astype(np.uint32)
GEAR_WINDOW = 16

_LENGTH_MASK = 0xFFFF


def chunk_fingerprint(text: Column | str, target_bytes: int = 64) -> Column:
    """Return a text's distinct chunks as an ascending array of longs, each packing a 48-bit digest and 16-bit length.

    Identical texts have identical fingerprints, regardless of other rows or columns. Null or empty text produces an
    empty array, and long text is not truncated.

    Args:
        target_bytes: Target chunk size, a power of two from 32 to 8192. Chunks range from 1/4 to 4 times this size.
    """
    if target_bytes.bit_count() != 1 or not 32 <= target_bytes <= 8192:
        raise ValueError("target_bytes must be a power of two from 32 to 8192")
    texts = col(text) if isinstance(text, str) else text
    return map_batches(
        texts.cast("binary"),
        partial(_compute_fingerprints, target_bytes),
        "array<long>",
        1 << 17,
    )


def containment(fingerprint: Column | str, other: Column | str) -> Column:
    """Return the fraction (0 to 1) of the bytes in ``fingerprint`` that belong to chunks shared with ``other``.

    An empty text is only contained in another empty text. The result is null if either fingerprint is null.
    """
    ratio = try_divide(
        chunk_bytes(array_intersect(fingerprint, other)), chunk_bytes(fingerprint)
    )
    return coalesce(
        ratio, (array_size(fingerprint) == array_size(other)).cast("double")
    )


def chunk_bytes(fingerprint: Column | str) -> Column:
    """Return the total length in bytes of a fingerprint's distinct chunks."""
    return aggregate(
        fingerprint,
        lit(0).cast("long"),
        lambda acc, chunk: acc + chunk.bitwiseAND(_LENGTH_MASK),
    )


def format_fingerprint(fingerprint: Column | str) -> Column:
    """Format a fingerprint as space-separated hexadecimal values enclosed in braces."""
    return concat(
        lit("{"),
        array_join(transform(fingerprint, lambda chunk: F.hex(chunk)), " "),
        lit("}"),
    )


def chunk_ends(data: np.ndarray, offsets: np.ndarray, target: int) -> list[int]:
    """Return the chunk end offsets for the concatenated texts in ``data``, which are delimited by ``offsets``."""
    hashes = reduce_windows(
        GEAR[data], GEAR_WINDOW, lambda left, right, step: (left << 2 * step) + right
    )
    # One flag byte per position, set to 1 at candidate chunk boundaries.
    strict, loose = (
        bytes(GEAR_WINDOW) + (hashes < 2**32 // size).tobytes()
        for size in (2 * target, target // 2)
    )
    min_size = max(target // 4, GEAR_WINDOW)
    max_size = 4 * target
    ends = []
    for start, text_end in pairwise(offsets.tolist()):
        while start < text_end:
            end = strict.find(1, start + min_size, start + target)
            if end < 0:
                end = loose.find(1, start + target, start + max_size)
            start = min(end if end >= 0 else start + max_size, text_end)
            ends.append(start)
    return ends


def _compute_fingerprints(target: int, texts: pa.Array) -> pa.Array:
    data, offsets = raw_bytes(texts)
    content = data.tobytes()
    boundaries = [0, *chunk_ends(data, offsets, target)]
    digests = np.array(
        [xxh3_64_intdigest(content[start:end]) for start, end in pairwise(boundaries)],
        np.uint64,
    )
    chunks = digests.view(np.int64) & ~_LENGTH_MASK | np.diff(boundaries)
    row_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    chunks = chunks[np.lexsort((chunks, row_indices))]
    distinct_mask = run_starts(chunks) | run_starts(row_indices)
    return build_list_array(
        chunks[distinct_mask], row_indices[distinct_mask], len(texts)
    )
