"""Vectorized tokenization and token and n-gram hashing for Arrow batches of text."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tillworks.llm.arrays import sizes_to_offsets, splitmix64, concat_ranges

# Token separator bytes: ASCII whitespace, or every non-alphanumeric ASCII character.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOWERCASE_TABLE = bytes(range(256)).lower()
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Nulls are treated as empty strings."""
    filled = texts.fill_null("").cast(pa.large_string())
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def from_utf8_buffer(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets. Inverse of ``to_utf8_buffer``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def hash_strings(values: pa.Array, seed: int = 0) -> np.ndarray:
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        (xxh3_64_intdigest(value, seed) for value in encoded), np.uint64, len(values)
    ).view(np.int64)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return splitmix64(left * _HASH_MULTIPLIER + right)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return one hash per sliding window of ``size`` consecutive hashes."""
    num_windows = max(len(hashes) - size + 1, 0)
    windows = hashes[:num_windows].copy()
    for offset in range(1, size):
        windows *= _HASH_MULTIPLIER
        windows += hashes[offset : offset + num_windows]
    return splitmix64(windows)


@dataclass
class Words:
    """Flattened tokens of a batch of texts. The tokens of text ``i`` span ``bounds[i]`` to ``bounds[i + 1]``."""

    tokens: pa.Array
    bounds: np.ndarray
    byte_starts: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True
    ) -> "Words":
        """Tokenize the texts on ``separators``. ``lower`` only lowercases ASCII letters."""
        data, text_offsets = to_utf8_buffer(texts)
        in_token = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        continues_token = np.zeros(len(data) + 1, bool)
        continues_token[1:-1] = in_token[1:] & in_token[:-1]
        continues_token[text_offsets] = False
        starts = np.flatnonzero(in_token & ~continues_token[:-1])
        ends = np.flatnonzero(in_token & ~continues_token[1:])
        tokens = from_utf8_buffer(
            data.translate(_LOWERCASE_TABLE if lower else None, separators),
            sizes_to_offsets(ends - starts + 1),
        )
        return cls(tokens, np.searchsorted(starts, text_offsets), starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """The dictionary-encoded tokens, as ``(indices, vocabulary)``."""
        encoded = self.tokens.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    @cached_property
    def hashes(self) -> np.ndarray:
        indices, vocabulary = self.encoded
        return hash_strings(vocabulary)[indices]

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start position of every window of ``size`` tokens that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each token position to its text index and its token offset within that text."""
        text_indices = np.searchsorted(self.bounds, positions, "right") - 1
        return text_indices, positions - self.bounds[text_indices]
