import os
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df, random_words, stored
from tillworks.llm import packing
from tillworks.llm.tokenization import BatchEncoder, encoder_for

TOKENIZER_JSON = Path(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE).read_text(
    "utf-8"
)
TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
FRAGMENTS = [
    "a",
    "It",
    "'s",
    "'",
    " ",
    "  ",
    "\n",
    "\t",
    "é",
    "à",
    "\xa0",
    " ",
    "\x85",
    "字",
    "9",
    ".",
    "\x1c",
]


def encode_text(text: str | None, tokenizer=TOKENIZER) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def ids_to_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def check_manifest(chunks, texts: dict, capacity: int) -> int:
    chunks_by_doc = defaultdict(list)
    chunks_by_sequence = defaultdict(list)
    for chunk in chunks:
        chunks_by_doc[chunk.doc_id].append(chunk)
        chunks_by_sequence[chunk.sequence_id].append(chunk)
    assert chunks_by_doc.keys() == texts.keys()
    for doc_id, doc_chunks in chunks_by_doc.items():
        ids, offset = [*encode_text(texts[doc_id]), 0], 0
        for chunk in sorted(doc_chunks, key=lambda chunk: chunk.start):
            expected_crc = zlib.crc32(ids_to_bytes(ids[offset : offset + chunk.length]))
            assert (chunk.start, chunk.ids_crc32, chunk.doc_tokens) == (
                offset,
                expected_crc,
                len(ids),
            )
            offset += chunk.length
        assert offset == len(ids)
    for sequence_chunks in chunks_by_sequence.values():
        offset = 0
        for chunk in sorted(sequence_chunks, key=lambda chunk: chunk.offset):
            assert chunk.offset == offset
            offset += chunk.length
        assert offset <= capacity
    return len(chunks_by_sequence)


@settings(max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids, offsets = encoder_for(TOKENIZER_JSON).encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        encode_text(text) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        "utf-8"
    )
    ids, _ = BatchEncoder(tokenizer_json).encode(pa.array(["Two  words,\nthree"]))
    assert ids.tolist() == encode_text(
        "Two  words,\nthree", Tokenizer.from_str(tokenizer_json)
    )


@given(st.lists(st.integers(1, 16), max_size=80))
def test_patterns_match_shortest_pack_first_reference(lengths):
    pack_lengths = []
    for length in sorted(lengths, reverse=True):
        if pack_lengths and min(pack_lengths) + length <= 16:
            pack_lengths[pack_lengths.index(min(pack_lengths))] += length
        else:
            pack_lengths.append(length)
    patterns = [
        pattern
        for pattern, count in packing.plan_patterns(Counter(lengths), 16)
        for _ in range(count)
    ]
    assert sorted(map(sum, patterns)) == sorted(pack_lengths)
    assert sorted(length for pattern in patterns for length in pattern) == sorted(
        lengths
    )


def test_planning_scales_to_large_counts_and_rejects_oversized_chunks():
    assert packing.plan_patterns({5: 10**12, 3: 10**12, 1: 8}, 8) == [
        ((5, 3), 10**12),
        ((1,) * 8, 1),
    ]
    with pytest.raises(ValueError):
        packing.plan_patterns({9: 1}, 8)


def test_packs_entire_corpus_with_under_one_percent_padding(spark, medium_shop):
    chunks = packing.pack_documents(spark, medium_shop).collect()
    sequence_count = check_manifest(
        chunks, dict(stored(medium_shop, "documents", "doc_id", "text")), 1024
    )
    assert sum(chunk.length for chunk in chunks) > 0.99 * 1024 * sequence_count


def test_edge_case_rows(spark):
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, " ".join(random_words(1, 60_000)), *["tied length"] * 40]
        )
    )
    docs = create_docs_df(spark, [*texts.items(), (3, "solo"), (None, "no id")])
    check_manifest(
        packing.build_packing_manifest(docs, capacity=64).collect(), texts, 64
    )
    assert packing.build_packing_manifest(create_docs_df(spark, [])).collect() == []


def test_sequences_contain_token_ids_and_are_padded_unless_length_is_power_of_two(
    spark,
):
    texts = ["a b c d e f", "a b c"]
    packed_df = packing.assign_chunks_to_sequences(
        packing.chunk_documents(create_docs_df(spark, texts), capacity=8), 8
    )
    sequences = (
        packing.assemble_sequences(packed_df, 8, pad_id=7)
        .orderBy("sequence_id")
        .collect()
    )
    expected = [
        ids_to_bytes([*encode_text(texts[0]), 0, 7]),
        ids_to_bytes([*encode_text(texts[1]), 0]),
    ]
    assert [bytes(row.ids) for row in sequences] == expected
    assert [(row.tokens, row.doc_ids, row.offsets) for row in sequences] == [
        (7, [0], [0]),
        (4, [1], [0]),
    ]
