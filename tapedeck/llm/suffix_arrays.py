"""Depth-limited suffix arrays and the longest previous factor (LPF) arrays derived from them."""

import numpy as np


def substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Return a view whose element ``i`` is the ``length`` bytes starting at ``i``. Elements sort lexicographically."""
    return np.ndarray(max(len(data) - length + 1, 0), f"V{length}", data, strides=1)


def suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes. Every suffix must be at least that long.

    Returns:
        The sort order, as indices into ``starts``, and the LCP array: the length of each suffix's longest common prefix
        with its predecessor, capped at ``depth``.
    """
    # A fast presort on the first eight bytes leaves little work for the adaptive sort on the full keys.
    presort_keys = substrings(np.append(data, np.zeros(7, np.uint8)), 8)[starts].view(
        ">u8"
    )
    order = np.argsort(presort_keys.astype(np.uint64))
    keys = substrings(data, depth)[starts[order]]
    key_order = np.argsort(keys, kind="stable")
    prefixes = keys.take(key_order).view(np.uint8).reshape(-1, depth)

    is_mismatch = np.ones((len(keys), depth + 1), bool)
    is_mismatch[1:, :depth] = prefixes[1:] != prefixes[:-1]
    return order[key_order], is_mismatch.argmax(axis=1)


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return, for each suffix, the length of the longest prefix it shares with a suffix at a smaller position.

    The best match is the nearest suffix with a smaller position on either side in suffix order, because common prefixes
    can only shrink with distance (Crochemore and Ilie, 2008).

    Args:
        positions: The position of each suffix, in suffix order. Suffixes at equal positions do not match each
            other, so passing document ids finds matches in earlier documents only.
        lcp: The LCP array.
        min_length: Factors shorter than this are pruned and reported as 0.
    """
    left_lcp = _shared_with_previous_smaller(positions, lcp, min_length)
    right_lcp = _shared_with_previous_smaller(
        positions[::-1].copy(), np.roll(lcp[::-1], 1), min_length
    )
    return np.maximum(left_lcp, right_lcp[::-1])


def _shared_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix at a smaller position, using pointer jumping."""
    previous = np.arange(-1, len(lcp) - 1)
    min_lcp = lcp.copy()
    active = np.flatnonzero(min_lcp >= min_length)
    while len(active := active[positions[previous[active]] >= positions[active]]):
        skipped = previous[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        previous[active] = previous[skipped]
        active = active[min_lcp[active] >= min_length]
    return min_lcp * (min_lcp >= min_length)
