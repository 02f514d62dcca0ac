"""Linear-time byte-level BPE that produces the same token ids as iterative pair merging.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*: encoding the
pair's bytes in isolation returns the same two tokens. The encoder scans left to right, greedily takes the longest
matching token, and backtracks to shorter tokens when a pair is incompatible. Dead-end positions are never revisited,
so the runtime stays linear even for a run of a million letters, where iterative merging is quadratic.

Bytes are represented as Latin-1 strings, one character per byte, because the Aho-Corasick automaton requires strings.
"""

import base64
from array import array
from collections.abc import Callable, Hashable
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tapedeck.llm.arrays import counts_to_offsets
from tapedeck.llm.execution import map_batches

# Standard pre-tokenization pattern for byte-level BPE: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Characters unassigned in Arrow's Unicode tables. The regex module classifies some as letters while tokenizer libraries
# do not, so the rare texts that contain one fall back to the slower `tokenizers` regex engine.
_UNASSIGNED_CHAR_PATTERN = r"[^\p{L}\p{N}\p{M}\p{P}\p{S}\p{Z}\p{Cc}\p{Cf}\p{Co}]"

_NO_TOKEN = -1
_MAX_CACHE_ENTRIES = 600_000
_MAX_CACHED_PIECE_LENGTH = 64


@dataclass(frozen=True)
class ByteBpe:
    """Byte-level BPE tokenizer exposed as column functions. Special tokens are treated as ordinary text.

    Each value is processed independently and without truncation. Row ids, duplicates and other columns have no effect.

    Attributes:
        ranks: Rank file contents. Each line holds a Base64-encoded token and its rank, which is also its token id.
        pattern: Pre-tokenization regex. Each match is encoded separately.
    """

    ranks: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a vocabulary from a ``.tiktoken`` file, which only needs to exist on the driver."""
        return cls(Path(path).read_bytes(), pattern)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Null or empty text gives an empty array, and invalid UTF-8 is read as U+FFFD."""
        return map_batches(make_valid_utf8(text), self.encode_batch, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Return null if the array is null or contains a null or unknown id."""
        return map_batches(
            col(ids) if isinstance(ids, str) else ids, self.decode_batch, "binary"
        )

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode one Arrow batch on an executor. See :meth:`encode`."""
        has_unassigned = pc.match_substring_regex(
            texts, _UNASSIGNED_CHAR_PATTERN
        ).to_pylist()
        encoded = list(
            map(
                _load_encoder(self).encode_text,
                texts.fill_null("").to_pylist(),
                has_unassigned,
            )
        )
        offsets = (
            counts_to_offsets(np.array([len(ids) for ids in encoded], np.int64)) // 4
        )
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), np.frombuffer(b"".join(encoded), np.int32)
        )

    def decode_batch(self, ids: pa.Array) -> pa.Array:
        """Decode one Arrow batch on an executor. See :meth:`decode`."""
        tokens = _load_encoder(self).token_bytes
        flat_ids = ids.flatten().fill_null(_NO_TOKEN).to_numpy()
        parts = tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(tokens)))
        )
        offsets = pa.array(
            counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy()), pa.int32()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, parts, mask=ids.is_null()), b""
        )


class _BoundedCache(dict):
    """Memoizes ``func`` for keys that satisfy ``should_cache``. The entire cache is cleared when it is full."""

    def __init__(
        self, func: Callable, should_cache: Callable[[Hashable], bool] = lambda _: True
    ) -> None:
        self._function = func
        self._worth_keeping = should_cache

    def __missing__(self, key: Hashable) -> object:
        result = self._function(key)
        if self._worth_keeping(key):
            if len(self) >= _MAX_CACHE_ENTRIES:
                self.clear()
            self[key] = result
        return result


class _Encoder:
    """BPE encoder that holds the Aho-Corasick automaton and caches for one vocabulary."""

    def __init__(self, ranks: bytes, pattern: str) -> None:
        lines = (line.split() for line in ranks.splitlines() if line.strip())
        self._ids = {
            base64.b64decode(token).decode("latin-1"): int(rank)
            for token, rank in lines
        }
        self._ids.pop("", None)
        if any(chr(byte) not in self._ids for byte in range(256)):
            raise ValueError("A byte-level vocabulary must have a token for every byte")
        self._tokens = [""] * (max(self._ids.values()) + 1)
        self._shorter = [_NO_TOKEN] * len(self._tokens)
        self._automaton = ahocorasick.Automaton()
        for token, rank in self._ids.items():
            prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
            self._tokens[rank] = token
            self._shorter[rank] = next(
                (self._ids[prefix] for prefix in prefixes if prefix in self._ids),
                _NO_TOKEN,
            )
            self._automaton.add_word(token, (rank, len(token) - 1))
        self._automaton.make_automaton()
        self._lengths = [len(token) for token in self._tokens]
        self._split = regex.compile(pattern).findall
        self._slow_split = Split(
            Regex(pattern), "removed", invert=True
        ).pre_tokenize_str
        self._compatible = _BoundedCache(self._survive_merging)
        self._pieces = _BoundedCache(
            self._encode_piece, lambda piece: len(piece) <= _MAX_CACHED_PIECE_LENGTH
        )
        self.token_bytes = pa.array(
            [token.encode("latin-1") or None for token in self._tokens], pa.binary()
        )

    def encode_text(self, text: str, has_unassigned: bool) -> bytes:
        """Return the token ids of ``text`` as packed 32-bit integers."""
        if has_unassigned:
            return b"".join(self._pieces[piece] for piece, _ in self._slow_split(text))
        return b"".join(
            map(self._pieces.__getitem__, self._split(text, concurrent=False))
        )

    def _encode_piece(self, piece: str) -> bytes:
        if not piece.isascii():
            piece = piece.encode().decode("latin-1")
        return array(
            "i", [self._ids[piece]] if piece in self._ids else self._backtrack(piece)
        ).tobytes()

    def _backtrack(self, piece: str) -> list[int]:
        lengths = self._lengths
        prefix_ids = self._shorter
        compatible = self._compatible
        size = len(piece)
        # Matches are ordered by end offset, so the last match for each start position is the longest.
        longest_match = [0] * (size + 1)
        for end, (token, last_byte_offset) in self._automaton.iter(piece):
            longest_match[end - last_byte_offset] = token

        stack = [_NO_TOKEN]
        position = 0
        token = longest_match[0]
        while position < size:
            if token == _NO_TOKEN:
                longest_match[position] = _NO_TOKEN
                position -= lengths[stack[-1]]
                token = prefix_ids[stack.pop()]
            elif (
                longest_match[position + lengths[token]] != _NO_TOKEN
                and compatible[stack[-1] << 32 | token]
            ):
                stack.append(token)
                position += lengths[token]
                token = longest_match[position]
            else:
                token = prefix_ids[token]
        return stack[1:]

    def _survive_merging(self, pair: int) -> bool:
        """Check whether BPE merges on a token pair's bytes reproduce the pair. The first token may be ``_NO_TOKEN``."""
        expected = [
            self._tokens[token]
            for token in (pair >> 32, pair & 0xFFFFFFFF)
            if token != _NO_TOKEN
        ]
        parts = list("".join(expected))
        sentinel_rank = len(self._tokens)
        while len(parts) > 1:
            ranks = [
                self._ids.get(left + right, sentinel_rank)
                for left, right in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == sentinel_rank:
                break
            merge_index = ranks.index(min_rank)
            parts[merge_index : merge_index + 2] = [self._tokens[min_rank]]
        return parts == expected


@lru_cache(maxsize=2)
def _load_encoder(vocabulary: ByteBpe) -> _Encoder:
    """Return the vocabulary's encoder, cached per Python worker so that tasks share its caches."""
    return _Encoder(vocabulary.ranks, vocabulary.pattern)
