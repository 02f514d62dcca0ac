"""Signature generation for set similarity joins, using the partition filter of Deng, Li, Wen and Feng (2015).

Shingles are hash-partitioned into *segments*, which splits every set into subsets. Two sets above a Jaccard threshold
differ in at most H shingles. If each segment is assigned a depth of 0, 1 or 2 and the depths sum to H + 1, then by the
pigeonhole principle the sets differ in some segment by less than its depth. Depth 1 therefore probes for equal subsets,
and depth 2 also for subsets one deletion apart. Any such allocation finds every similar pair, so each set chooses one
that generates few candidates.

Sets of similar size must use the same segments, so sizes are bucketed into *bands*. A pair is matched in the band of
its larger set.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapedeck.llm.arrays import (
    CombineFn,
    chain_hashes,
    expand_ranges,
    reduce_windows,
    label,
    build_list_array,
    lookup,
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    raw_bytes,
    make_records,
    run_starts,
    scale_hashes,
)
from tapedeck.llm.blocks import Block, ShardMessages
from tapedeck.llm.parcels import shard_keys, count_keys, sum_counts_by_key
from tapedeck.llm.words import Words

# Inverted list lengths: how many sets have a subset as is (``whole``) and after one deletion (``shortened``).
# The lowest bit of a key distinguishes the two kinds of signature.
LIST_LENGTHS_DTYPE = np.dtype([("key", "<u8"), ("whole", "<u4"), ("shortened", "<u4")])

# A set is indexed under its ``listed`` signatures and looks up its ``probes``. ``oddity`` counts its zero-cost depth
# increments, i.e. those that add no candidates.
SIGNATURE_SCHEMA = (
    "n_shingles long, oddity long, probes array<long>, listed array<long>, text string"
)

_BAND_GROWTH = Fraction(3, 2)


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text in a batch, encoded as sorted integers."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @classmethod
    def hashed(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Encode shingles as 64-bit hashes that are consistent across tasks."""
        words = Words(*raw_bytes(pc.ascii_lower(texts)))
        shingles, counts = _shingles(
            words.digests()[0][words.codes], words.counts, width, chain_hashes
        )
        return cls._distinct(mix64(shingles), counts)

    @classmethod
    def exact(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Encode shingles as small collision-free ids, comparable only within this batch."""
        words = Words(*raw_bytes(pc.ascii_lower(texts)))
        return cls._distinct(
            *_shingles(words.codes + 1, words.counts, width, _label_pairs)
        )

    @classmethod
    def _distinct(cls, shingles: np.ndarray, counts: np.ndarray) -> "ShingleSets":
        offsets = counts_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first = run_starts(shingles)
        is_first[offsets[:-1][counts > 0]] = True
        return cls(
            shingles[is_first],
            offsets - np.searchsorted(np.flatnonzero(~is_first), offsets),
        )


def _shingles(
    words: np.ndarray, counts: np.ndarray, width: int, combine: CombineFn
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingles and the count per text. Non-empty texts that are too short are zero-padded to one shingle."""
    padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    padded = np.insert(words, np.repeat(np.cumsum(counts), padding), 0)
    shingle_counts = np.maximum(counts + padding - width + 1, 0)
    starts = expand_ranges(counts_to_offsets(counts + padding)[:-1], shingle_counts)
    return reduce_windows(padded, width, combine)[starts], shingle_counts


def _label_pairs(left: np.ndarray, right: np.ndarray, _: int) -> np.ndarray:
    return label(left.astype(np.int64) << 32 | right)


@dataclass(frozen=True)
class _Signatures:
    """The signatures of a block's *entries*. A set has one entry for each band it participates in.

    Attributes:
        sizes: The set size of each row.
        rows, budgets: Each entry's row index and the required sum of its depths.
        entries, whole: Each segment's entry index and the key of its subset.
        segments, shortened: Each shingle's segment index and the key of that subset with the shingle deleted.
    """

    sizes: np.ndarray
    rows: np.ndarray
    budgets: np.ndarray
    entries: np.ndarray
    whole: np.ndarray
    segments: np.ndarray
    shortened: np.ndarray


@dataclass(frozen=True)
class PartitionFilter:
    """Candidate filter for ``width``-word shingles and a Jaccard similarity of at least ``threshold``."""

    width: int
    threshold: Fraction

    def are_similar(
        self, overlap: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Check whether sets with the given sizes and overlap reach the threshold, using integer arithmetic."""
        return (
            overlap * self.threshold.denominator
            >= (size + other_sizes - overlap) * self.threshold.numerator
        )

    def count_signatures(self, block: Block) -> ShardMessages:
        """Emit key counts to the shards for every subset and its one-deletion neighbourhood."""
        signatures = self._signatures(block)
        yield count_keys(signatures.whole)
        yield count_keys(signatures.shortened)

    def sign(self, block: Block, list_lengths: np.ndarray) -> list[pa.Array]:
        """Build the ``SIGNATURE_SCHEMA`` columns. Sets that provably have no match get no signatures and null text."""
        signatures = self._signatures(block)
        n_rows = len(block.ids)
        subset_counts, deletion_counts = (
            np.append(list_lengths[name], np.uint32(0))
            for name in ("whole", "shortened")
        )
        list_idx = lookup(signatures.whole, list_lengths["key"])
        n_equal = np.maximum(subset_counts[list_idx], 1) - 1
        n_longer = deletion_counts[list_idx]
        n_shorter = subset_counts[lookup(signatures.shortened, list_lengths["key"])]
        matched_idx = np.flatnonzero(n_shorter)
        segments = signatures.segments[matched_idx]
        deletion_keys = signatures.shortened[matched_idx]
        n_neighbours = n_longer + np.bincount(
            segments, n_shorter[matched_idx], len(signatures.whole)
        )
        depths, zero_cost_steps = allocate_budgets(
            signatures.entries, n_equal, n_neighbours, signatures.budgets
        )

        # Every pair is found from both sides, so an entry with no candidates of its own need not be indexed.
        has_candidates = zero_cost_steps < signatures.budgets
        segment_rows = signatures.rows[signatures.entries]
        is_indexed = has_candidates[signatures.entries]
        probe_keys = _lists_by_row(
            n_rows,
            (segment_rows, signatures.whole, (depths > 0) & (n_equal > 0)),
            (segment_rows, signatures.whole ^ 1, (depths > 1) & (n_longer > 0)),
            (segment_rows[segments], deletion_keys ^ 1, depths[segments] > 1),
        )
        index_keys = _lists_by_row(
            n_rows,
            (segment_rows, signatures.whole, is_indexed & (list_idx >= 0)),
            (segment_rows[segments], deletion_keys, is_indexed[segments]),
        )
        zero_cost_totals = np.bincount(
            signatures.rows[has_candidates], zero_cost_steps[has_candidates], n_rows
        ).astype(np.int64)
        texts = pc.if_else(
            np.bincount(signatures.rows[has_candidates], minlength=n_rows) > 0,
            block.rows["text"],
            None,
        )
        return [
            pa.array(signatures.sizes),
            pa.array(zero_cost_totals),
            probe_keys,
            index_keys,
            texts,
        ]

    def _most_differences(
        self, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            (sizes + other_sizes)
            * (denominator - numerator)
            // (denominator + numerator)
        )

    def _band_tops(self) -> np.ndarray:
        """Return the maximum set size of each band. A set's larger matches fall in its own band or the next."""
        upper_bounds = [1]
        while upper_bounds[-1] < 2**32 / self.threshold:
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(_BAND_GROWTH, 1 / self.threshold))
            )
        return np.array(upper_bounds)

    def _signatures(self, block: Block) -> _Signatures:
        sets = ShingleSets.hashed(block.rows["text"], self.width)
        upper_bounds = self._band_tops()
        max_match_sizes = (
            sets.sizes * self.threshold.denominator // self.threshold.numerator
        )
        first_bands = np.searchsorted(upper_bounds, sets.sizes)
        band_counts = (
            np.searchsorted(upper_bounds, max_match_sizes) - first_bands + 1
        ) * (block.has_id & (sets.sizes > 0))
        rows = counts_to_segment_ids(band_counts)
        bands = expand_ranges(first_bands, band_counts)
        sizes = sets.sizes[rows]
        budgets = (
            self._most_differences(
                sizes, np.minimum(max_match_sizes[rows], upper_bounds[bands])
            )
            + 1
        )
        segment_counts = (
            self._most_differences(upper_bounds[bands], upper_bounds[bands]) + 1
        )

        shingles = sets.values[expand_ranges(sets.offsets[rows], sizes)]
        segments = scale_hashes(
            shingles, np.repeat(segment_counts.astype(np.uint64), sizes)
        ).view(np.int64)
        segments += np.repeat(counts_to_offsets(segment_counts)[:-1], sizes)
        # A subset's hash is a sum over its band, segment and shingles, so deleting a shingle just subtracts its hash.
        subset_hashes = mix64(
            expand_ranges(bands << 40, segment_counts).view(np.uint64)
        )
        np.add.at(subset_hashes, segments, shingles)
        subset_keys = shard_keys(subset_hashes, block.shards) >> 1 << 1
        deletion_keys = shard_keys(
            np.subtract(subset_hashes[segments], shingles, out=shingles), block.shards
        )
        deletion_keys |= 1
        return _Signatures(
            sets.sizes,
            rows,
            budgets,
            counts_to_segment_ids(segment_counts),
            subset_keys,
            segments,
            deletion_keys,
        )


def report_list_lengths(tallies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and inverted list lengths of signatures that have a match.

    A match is either two equal subsets, or a subset equal to a one-deletion variant of another.
    """
    keys, counts = tallies["key"], tallies["count"]
    is_deletion = (keys & 1).astype(bool)
    subset_counts, deletion_counts = sum_counts_by_key(
        keys | 1, counts * ~is_deletion, counts * is_deletion
    )
    matched_idx = np.flatnonzero(
        (subset_counts > 1) | ((subset_counts > 0) & (deletion_counts > 0))
    )
    return matched_idx, make_records(
        LIST_LENGTHS_DTYPE,
        keys[matched_idx],
        subset_counts[matched_idx],
        deletion_counts[matched_idx],
    )


def allocate_budgets(
    entries: np.ndarray,
    first_costs: np.ndarray,
    second_costs: np.ndarray,
    budgets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Allocate each entry's budget greedily, always choosing the depth increment that adds the fewest candidates.

    Args:
        entries: The entry index of each segment, in ascending order.
        first_costs, second_costs: The number of candidates a segment adds going from depth 0 to 1, and from 1 to 2.

    Returns:
        The depth of each segment and the number of zero-cost steps per entry. An entry whose zero-cost steps cover
        its budget has no candidates and is left at depth 0.
    """
    # A segment's second step can only be selected after its first, even if it is cheaper.
    second_costs = np.maximum(first_costs, second_costs)
    zero_cost_steps = sum(
        np.bincount(entries[costs == 0], minlength=len(budgets))
        for costs in (first_costs, second_costs)
    )
    segments = np.flatnonzero((zero_cost_steps < budgets)[entries])
    steps = np.tile(segments, 2)
    steps = steps[
        np.lexsort(
            (np.append(first_costs[segments], second_costs[segments]), entries[steps])
        )
    ]
    within_budget = (
        expand_ranges(0, np.bincount(entries[steps])) < budgets[entries[steps]]
    )
    return np.bincount(steps[within_budget], minlength=len(entries)), zero_cost_steps


def _lists_by_row(
    n_rows: int, *sources: tuple[np.ndarray, np.ndarray, np.ndarray]
) -> pa.Array:
    """Collect the selected keys from all (rows, keys, mask) sources into one list per row."""
    rows = np.concatenate([rows[mask] for rows, _, mask in sources])
    keys = np.concatenate([keys[mask] for _, keys, mask in sources])
    return build_list_array(
        keys[np.argsort(rows, kind="stable")].view(np.int64), rows, n_rows
    )
