"""Vectorised word splitting for batches of text."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tapedeck.llm.arrays import binary_array, counts_to_offsets

WHITESPACE = b" \t\n\v\f\r"


def is_one_of(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in ``byte_set``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_set for byte in range(256))), bool
    )


class Words:
    """Words (maximal runs of bytes not in ``separators``) of concatenated texts that start at ``text_offsets``.

    Attributes:
        starts, ends: The byte offsets of each word.
        offsets: The number of words before each text, followed by the total word count.
        counts: The number of words in each text.
    """

    def __init__(
        self, data: np.ndarray, text_offsets: np.ndarray, separators: bytes = WHITESPACE
    ) -> None:
        self._data = data
        self._inside = ~is_one_of(data, separators)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[text_offsets] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1]).astype(
            np.int32
        )
        self.ends = (
            np.flatnonzero(self._inside & ~continues_word[1:]).astype(np.int32) + 1
        )
        self.offsets = np.searchsorted(self.starts, text_offsets.astype(np.int32))
        self.counts = np.diff(self.offsets)

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words, as binary values."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy()

    def digests(self) -> np.ndarray:
        """Return two independent 64-bit hashes per vocabulary word, with shape ``(2, len(vocabulary))``."""
        digests = map(
            xxhash.xxh3_128_digest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return (
            np.fromiter(digests, "S16", len(self.vocabulary))
            .view("<u8")
            .reshape(-1, 2)
            .T.copy()
        )

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return binary_array(
            self._data[self._inside], counts_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
