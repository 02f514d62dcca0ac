"""The count-min sketch (Cormode and Muthukrishnan, 2005)."""

from collections.abc import Iterator
from functools import reduce

import numpy as np

from tapedeck.llm.arrays import mix64, scale_hashes


class CountMinSketch:
    """A ``depth`` by ``width`` table of 32-bit counters. Each 64-bit key hashes to one counter per row.

    Counters are additive, so sketches can be merged by element-wise addition in any order.
    """

    def __init__(self, depth: int, width: int) -> None:
        self.counters = np.zeros((depth, width), np.uint32)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        for row, buckets in self._cells(keys):
            np.add.at(row, buckets, counts.astype(np.uint32))

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        """Return an upper bound on each key's count, which is exact unless the key has a collision in every row."""
        return reduce(np.minimum, (row[buckets] for row, buckets in self._cells(keys)))

    def _cells(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for row in self.counters:
            keys = mix64(keys)
            yield row, scale_hashes(keys, len(row)).view(np.int64)
