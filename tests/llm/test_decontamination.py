import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_docs_df,
    lower,
    random_words,
    stored,
)
from tests.support import collect_sorted_rows
from tillworks.llm import decontamination
from tillworks.llm.suffix_array import SuffixArray, sort_suffixes
from tillworks.llm.words import Words

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL_CORPUS_STRATEGY = st.lists(
    st.lists(st.sampled_from("abc"), max_size=9), min_size=1, max_size=4
)


def brute_force_contamination(texts: dict, items: list[tuple]) -> dict:
    ngram_index, expected = defaultdict(set), {}
    for item_id, text in items:
        words = WORD_PATTERN.findall(lower(text))
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index[tuple(words[start : start + 13])].add(
                "" if item_id is None else str(item_id)
            )
    ngram_sizes = {len(ngram) for ngram in ngram_index}
    for doc_id, text in texts.items():
        words = WORD_PATTERN.findall(lower(text))
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        expected[doc_id] = (
            len(words),
            len(hit_positions),
            sorted(matched_ids),
            bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        )
    return expected


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@given(st.lists(st.integers(1, 2), min_size=2, max_size=60))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 0]
    assert sort_suffixes(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@given(SMALL_CORPUS_STRATEGY, SMALL_CORPUS_STRATEGY)
def test_suffix_array_finds_exactly_the_maximal_matches(docs, items):
    expected = []
    for doc_index, words in enumerate(docs):
        for item_index, item in enumerate(items):
            for start, item_start in np.ndindex(len(words), len(item)):
                pairs = [*zip(words[start:], item[item_start:]), (0, 1)]
                length = next(
                    index
                    for index, (doc_word, item_word) in enumerate(pairs)
                    if doc_word != item_word
                )
                extends_left = (
                    start and item_start and words[start - 1] == item[item_start - 1]
                )
                if length >= min(3, len(item)) and not extends_left:
                    expected.append((doc_index, start, length, item_index, item_start))
    doc_words, item_words = (
        Words.split(pa.array([" ".join(words) for words in corpus]))
        for corpus in (docs, items)
    )
    assert sorted(
        zip(*SuffixArray(doc_words).maximal_matches(item_words, 3).values())
    ) == sorted(expected)


def test_contamination_matches_brute_force(spark, medium_shop):
    texts = dict(stored(medium_shop, "documents", "doc_id", "text"))
    expected = brute_force_contamination(
        texts, stored(medium_shop, "benchmark", "item_id", "text")
    )
    actual = collect_by_id(decontamination.benchmark_contamination(spark, medium_shop))
    assert {doc_id: tuple(row)[1:6] for doc_id, row in actual.items()} == {
        doc_id: (
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, (n_words, n_hit, item_ids, contaminated) in expected.items()
    }
    assert any(row.contaminated for row in actual.values())


def test_edge_case_rows_with_multi_block_benchmark(spark):
    long_doc = random_words(1, 200_000)
    item = random_words(2, 20)
    items = [
        (9, " ".join(item)),
        (10, " ".join(item)),
        (10, " ".join(item)),
        (None, "SOLO!"),
        (4, None),
        (5, "?!"),
    ]
    items.append((6, " ".join(long_doc[-14:])))
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(long_doc),
        ", ".join(item[:12]),
        "-".join(item[3:]).upper(),
        " ".join(item[:7]),
    ]
    texts = dict(enumerate([*texts, " ".join(item[7:19])]))
    docs = create_docs_df(spark, texts.items())
    actual = collect_by_id(
        decontamination.find_contamination(
            docs, benchmark(spark, items), block_bytes=150
        )
    )
    assert {
        doc_id: (
            row.n_words,
            row.n_hit,
            sorted({match.item_id for match in row.matches}),
            row.contaminated,
        )
        for doc_id, row in actual.items()
    } == brute_force_contamination(texts, items)


def test_removes_docs_at_five_percent_overlap_and_preserves_other_rows(spark):
    item = random_words(2, 13)
    rows = [
        (1, " ".join(item + random_words(3, 247))),
        (2, " ".join(item + random_words(3, 248))),
        (3, None),
        (3, None),
        (None, "x"),
    ]
    docs = create_docs_df(spark, rows)
    benchmark_df = benchmark(spark, [(1, " ".join(item))])
    clean_df = decontamination.remove_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns and collect_sorted_rows(
        clean_df
    ) == collect_sorted_rows(docs.filter("NOT doc_id <=> 1"))
    longest_matches = decontamination.find_longest_matches(
        decontamination.find_contamination(docs, benchmark_df)
    )
    assert collect_sorted_rows(longest_matches) == [(1, 0, 13, "1", 0)]


def test_empty_tables(spark):
    assert (
        decontamination.find_contamination(
            create_docs_df(spark, []), benchmark(spark, [(1, "x")])
        ).collect()
        == []
    )
    assert (
        decontamination.remove_contaminated(
            create_docs_df(spark, ["x", None]), benchmark(spark, [])
        ).count()
        == 2
    )
