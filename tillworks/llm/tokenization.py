"""Batched byte-level BPE tokenization that encodes each distinct word only once."""

import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillworks.llm.arrays import sizes_to_offsets, make_list_array
from tillworks.llm.words import from_utf8_buffer, to_utf8_buffer

WORD_CACHE_SIZE = 800_000
_LONG_WORD_THRESHOLD = 32
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


class BatchEncoder:
    """Produces the same token ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    The byte-level pre-tokenizer never merges a visible character with the whitespace after it, a letter with a full
    stop or comma, or a single newline with what follows. Texts can therefore be split at these boundaries and the
    segments encoded independently. With any other kind of tokenizer, texts are encoded whole.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered: list[tuple[pa.Array, pa.ListArray]] = []
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._words_are_independent = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and not any(
                token.lstrip or token.rstrip or re.search(r"[\s.,]", token.content)
                for token in added_tokens
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        data, text_offsets = to_utf8_buffer(texts)
        split_offsets = self._cuts(np.frombuffer(data, np.uint8), text_offsets)
        segments = from_utf8_buffer(data, split_offsets).dictionary_encode()
        ids = self._recall_or_encode(segments.dictionary).take(segments.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(split_offsets, text_offsets)
        ].astype(np.int64)

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._words_are_independent:
            # Printable ASCII and two-byte characters from U+00C0 onwards are never whitespace.
            is_printable = (data > 0x20) & (data < 0x7F)
            is_two_byte_lead = (data >= 0xC3) & (data <= 0xDF)
            is_newline = data == 0x0A
            is_visible_end = is_printable.copy()
            is_visible_end[1:] |= is_two_byte_lead[:-1]
            is_letter = (data >= ord("a")) & (data <= ord("z"))
            is_punctuation = (data == ord(".")) | (data == ord(","))
            is_boundary[1:-1] = (
                is_visible_end[:-1] & (is_newline[1:] | (data[1:] == 0x20))
            ) | (is_letter[:-1] & is_punctuation[1:])
            is_boundary[2:-1] |= (
                is_boundary[1:-2]
                & is_newline[1:-1]
                & (is_printable[2:] | is_two_byte_lead[2:])
            )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _recall_or_encode(self, segments: pa.Array) -> pa.ListArray:
        """Return the token ids of each distinct segment, encoding only cache misses.

        The cache is stored in Arrow arrays, which take a fifth of the memory of a dict.
        """
        cached_words = pa.chunked_array(
            [words for words, _ in self._remembered], segments.type
        )
        hit_indices = pc.index_in(cached_words, segments)
        cached_ids = pa.chunked_array(
            [ids for _, ids in self._remembered], _TOKEN_IDS_TYPE
        ).filter(hit_indices.is_valid())
        hit_indices = hit_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(segments)), hit_indices)
        words = segments.take(miss_indices)
        ids = self._encode_each(words)
        if (
            len(cached_words) < WORD_CACHE_SIZE
            and (
                is_short := pc.less(pc.binary_length(words), _LONG_WORD_THRESHOLD)
            ).true_count
        ):
            self._remembered.append((words.filter(is_short), ids.filter(is_short)))
        return pa.concat_arrays([*cached_ids.chunks, ids]).take(
            np.argsort(np.concatenate((hit_indices, miss_indices)))
        )

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        ids, sizes = array("I"), array("q")
        for word in words.to_numpy(zero_copy_only=False):
            word_token_ids = self._tokenizer.encode(word, add_special_tokens=False).ids
            ids.extend(word_token_ids)
            sizes.append(len(word_token_ids))
        return make_list_array(sizes_to_offsets(sizes), np.array(ids, np.uint32))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> BatchEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached per worker across tasks."""
    return BatchEncoder(definition)
