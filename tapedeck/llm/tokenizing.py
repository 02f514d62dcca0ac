"""Encode batches of text as token ids, using a tokenizer definition from the ``tokenizers`` library."""

from collections.abc import Sequence
from functools import lru_cache
from itertools import batched
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tapedeck.llm.arrays import flatten_lists, build_list_array, raw_bytes
from tapedeck.llm.words import Words

_IDS = pa.list_(pa.uint32())
_WORDS_PER_CALL = 256
_MEMORY_BYTES = 48 << 20


class BatchTokenizer:
    """A tokenizer that applies no truncation or padding and adds no special tokens."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe_words = [ascii_lowercase, *filter(str.isalpha, added_tokens)]
        self._passes_plain_words = self._merge_words(probe_words) == self._encode_words(
            probe_words
        )
        self._forget_words()

    def by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text and return the flattened token ids and the token count per text."""
        encodings = (
            self._tokenizer.encode(text or "", add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return flatten_lists(
            pa.array(
                [np.array(encoding.ids, np.uint32) for encoding in encodings], _IDS
            )
        )

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`by_text`, but encode only uncached words. The tokenizer must split on and discard whitespace."""
        words = Words(*raw_bytes(texts))
        encoded = self._ids_of(words.vocabulary).take(words.codes)
        return encoded.values.to_numpy(), np.diff(
            encoded.offsets.to_numpy()[words.offsets]
        )

    def _ids_of(self, vocabulary: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget_words()
        # Hashing the batch vocabulary and scanning the cache is cheaper than the reverse.
        vocab_idx = (
            pc.index_in(self._words, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(vocabulary), -1)
        cache_idx[vocab_idx[vocab_idx >= 0]] = np.flatnonzero(vocab_idx >= 0)
        use_fast_path = pc.match_substring_regex(
            vocabulary.filter(cache_idx < 0), "^[a-z]+$"
        ).to_numpy(zero_copy_only=False)
        use_fast_path = use_fast_path & self._passes_plain_words
        misses = np.flatnonzero(cache_idx < 0)
        words, ids = [self._words], [self._ids]
        for indices, encode in (
            (misses[use_fast_path], self._merge_words),
            (misses[~use_fast_path], self._encode_words),
        ):
            cache_idx[indices] = sum(map(len, words)) + np.arange(len(indices))
            words.append(vocabulary.take(indices))
            texts = words[-1].cast(pa.string()).to_numpy(zero_copy_only=False)
            ids += map(encode, batched(texts, _WORDS_PER_CALL))
        self._words, self._ids = pa.concat_arrays(words), pa.concat_arrays(ids)
        return self._ids.take(cache_idx)

    def _encode_words(self, words: Sequence[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return build_list_array(
            np.array(encoding.ids, np.uint32),
            np.array(encoding.word_ids, np.int64),
            len(words),
        )

    def _merge_words(self, words: Sequence[str]) -> pa.Array:
        """Call the tokenizer's model directly. 4x faster, but only valid for words that preprocessing leaves as is."""
        tokenize = self._tokenizer.model.tokenize
        return pa.array(
            [[token.id for token in tokenize(word)] for word in words], _IDS
        )

    def _forget_words(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array([], _IDS)


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> BatchTokenizer:
    """Load the tokenizer once per Python worker, so that the worker's tasks share its word cache."""
    return BatchTokenizer(definition)
