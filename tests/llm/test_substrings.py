import hashlib
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WHITESPACE_TOKEN_PATTERN,
    collect_by_id,
    create_docs_df,
    random_words,
    stored,
)
from tillworks.llm import substrings, tables


def brute_force_remove_repeats(texts: dict, window: int) -> dict:
    """Return each document's word count and the words left after removing repeated n-grams."""
    words_by_id = {
        doc_id: WHITESPACE_TOKEN_PATTERN.findall(text or "")
        for doc_id, text in texts.items()
    }
    ngrams_by_id = {
        doc_id: [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for doc_id, words in words_by_id.items()
    }
    counts = Counter(ngram for ngrams in ngrams_by_id.values() for ngram in ngrams)
    expected = {}
    for doc_id, words in words_by_id.items():
        starts = (
            start
            for start, ngram in enumerate(ngrams_by_id[doc_id])
            if counts[ngram] > 1
        )
        repeated_positions = {
            pos for start in starts for pos in range(start, start + window)
        }
        expected[doc_id] = len(words), [
            word for pos, word in enumerate(words) if pos not in repeated_positions
        ]
    return expected


def check(rows_by_id: dict, texts: dict, window: int) -> None:
    actual = {
        doc_id: (row.n_words, WHITESPACE_TOKEN_PATTERN.findall(row.text))
        for doc_id, row in rows_by_id.items()
    }
    assert actual == brute_force_remove_repeats(texts, window)
    for row in rows_by_id.values():
        assert row.n_removed == sum(repeat.end - repeat.start for repeat in row.repeats)
        assert all(
            previous.end < current.start
            for previous, current in zip(row.repeats, row.repeats[1:])
        )


def test_repeated_passages_match_brute_force(spark, medium_shop):
    expected = brute_force_remove_repeats(
        dict(stored(medium_shop, "documents", "doc_id", "text")), 35
    )
    assert {
        key: tuple(row)[1:]
        for key, row in collect_by_id(
            substrings.repeated_passages(spark, medium_shop)
        ).items()
    } == {
        doc_id: (
            word_count,
            word_count - len(remaining_words),
            hashlib.sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for doc_id, (word_count, remaining_words) in expected.items()
    }


@pytest.mark.parametrize(("window", "seed"), [(8, 3), (7, 12)])
def test_finds_all_repeats_when_most_anchors_are_shared(
    spark, many_tasks, monkeypatch, window, seed
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", 0)
    texts = {
        doc_id: " ".join(random_words(doc_id, doc_id, vocabulary=3))
        for doc_id in range(60)
    }
    check(
        collect_by_id(
            substrings.remove_repeats(
                create_docs_df(spark, texts.items()), window, seed
            )
        ),
        texts,
        window,
    )


def test_remove_repeats_handles_edge_cases(spark):
    long_words = random_words(1, 100_000)
    passage = random_words(2, 35)
    unique_text = " ".join(random_words(3, 50))
    texts = [
        *EDGE_CASE_TEXTS,
        unique_text,
        " ".join(long_words),
        " ".join(long_words[-35:]),
        " ".join(long_words[:34]),
        "again " * 36,
        "once " * 35,
    ]
    texts += [
        "first\n\n" + " ".join(passage) + "\tlast line\n",
        "\n".join(passage),
        " ".join(passage).upper(),
    ]
    texts = dict(enumerate(texts))
    rows_by_id = collect_by_id(
        substrings.remove_repeats(
            create_docs_df(
                spark,
                [
                    *texts.items(),
                    (len(EDGE_CASE_TEXTS), unique_text),
                    (None, unique_text),
                ],
            )
        )
    )
    check(rows_by_id, texts, 35)
    assert rows_by_id[len(texts) - 3].text == "first\n\nlast line\n"
    assert substrings.remove_repeats(create_docs_df(spark, [])).collect() == []
