"""NumPy and Arrow idioms that the operators' tasks share."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB

CombineFn = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, so that every bit depends on all others."""
    values = values + GOLDEN_GAMMA
    for shift, multiplier in ((30, _FIRST_MULTIPLIER), (27, _SECOND_MULTIPLIER)):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def scale_hashes(hashes: np.ndarray, choices: int | np.ndarray) -> np.ndarray:
    """Map the upper halves of 64-bit hashes evenly, and in order, onto ``range(choices)``."""
    scaled = hashes >> 32
    scaled *= np.asarray(choices, np.uint64)
    scaled >>= 32
    return scaled


def reduce_windows(values: np.ndarray, width: int, combine: CombineFn) -> np.ndarray:
    """One value for each window of ``width`` values, in about log2(width) passes.

    ``combine(left, right, step)`` merges the values of two windows that start ``step`` apart and may overlap.
    """
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], step)
        covered += step
    return values


def chain_hashes(left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    """For :func:`fold_windows`: a hash of two 64-bit hashes that depends on their order."""
    chained = left >> 29
    chained ^= left
    chained *= _FIRST_MULTIPLIER * (2 * step + 1) % 2**64
    chained += right
    return chained


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """For consecutive pieces of these sizes, the piece that each element lies in."""
    return np.repeat(np.arange(len(counts), dtype=np.int32), counts)


def expand_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The ranges of ``counts`` integers from ``starts`` on, one after the other."""
    offsets = counts_to_offsets(counts)
    expanded = np.repeat(starts - offsets[:-1], counts)
    expanded += np.arange(offsets[-1])
    return expanded


def run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each of ``size`` positions lies in one of some spans that do not overlap."""
    filled = starts < ends
    steps = np.zeros(size + 1, np.int8)
    steps[starts[filled]] = 1
    steps[ends[filled]] -= 1
    return np.cumsum(steps[:-1], dtype=np.int8).view(bool)


def mask_to_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def label(values: np.ndarray) -> np.ndarray:
    """Number the distinct values from 0, in order of appearance. Records are compared byte for byte."""
    if values.dtype.kind == "V":
        buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
        column = pa.Array.from_buffers(
            pa.binary(values.dtype.itemsize), len(values), [None, buffer]
        )
    else:
        column = pa.array(values)
    return column.dictionary_encode().indices.to_numpy()


def min_by_label(labels: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each element, the least value among the elements with its label."""
    least = np.empty(labels.max(initial=0) + 1, values.dtype)
    least[labels] = values
    np.minimum.at(least, labels, np.ascontiguousarray(values))
    return least[labels]


def lookup(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The position of each key in ``known``, or -1."""
    return (
        pc.index_in(pa.array(keys), value_set=pa.array(np.ascontiguousarray(known)))
        .fill_null(-1)
        .to_numpy()
    )


def make_records(dtype: np.dtype, *fields: np.ndarray | int) -> np.ndarray:
    """A structured array with the given fields, of which the first must be an array."""
    result = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        result[name] = values
    return result


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices whose sizes, the last element aside, add up to less than ``limit``."""
    cuts = np.flatnonzero(run_starts(counts_to_offsets(sizes)[:-1] // limit)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*cuts, len(sizes)]))


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary array, and the offsets of its values. A null has no bytes."""
    if len(texts) == texts.null_count:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`raw_bytes`, without copying the bytes."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def build_list_array(
    values: pa.Array | np.ndarray, owners: np.ndarray, size: int
) -> pa.Array:
    """One list for each of ``size`` owners, from values that are sorted by owner."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(np.bincount(owners, minlength=size)), pa.int32()),
        values,
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All elements of an array of lists of numbers, and how many each list has. A null has none."""
    return lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
