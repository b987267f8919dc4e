import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WHITESPACE_TOKEN_PATTERN,
    collect_by_id,
    create_docs_df,
    lower,
    random_words,
    stored,
)
from tests.support import collect_sorted_rows
from tillworks.llm import count_filter, language_model

END = None


def tokens(text: str | None) -> list:
    return [*WHITESPACE_TOKEN_PATTERN.findall(lower(text)), END]


class ExactModel:
    """Reference n-gram model that computes the same estimates from dictionary counts, with no false positives."""

    def __init__(self, texts, order: int):
        self.order, self.counts = order, Counter()
        for text in texts:
            self.counts.update(ngram for ngrams in self.grams(text) for ngram in ngrams)
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.tokens = sum(unigram_counts)
        self.mass = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)

    def grams(self, text):
        padded = (END, *tokens(text))
        for end in range(2, len(padded) + 1):
            yield [
                padded[end - size : end] for size in range(1, min(self.order, end) + 1)
            ]

    def quantised(self, ngram) -> float:
        level = self.counts[ngram].bit_length()
        return math.sqrt(2 ** (level - 1) * (2**level - 1))

    def scores(self, text) -> tuple:
        counts = [self.counts[(token,)] for token in tokens(text)]
        score = 0
        for unigram, *higher_order_ngrams in self.grams(text):
            probability = (self.quantised(unigram) + 0.5) / self.mass
            for ngram in higher_order_ngrams:
                probability = (self.quantised(ngram) + 1000 * probability) / (
                    self.quantised(ngram[:-1]) + 1000
                )
            score += math.log10(min(probability, 1))
        return (
            len(counts),
            sum(map(bool, counts)),
            sum(math.log10((c + 0.5) / self.mass) for c in counts),
            score,
        )


def test_count_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(-(2**63), 2**63 - 1, (2, 50_000))
    counts = rng.zipf(1.5, len(keys))
    bits = count_filter.build_filter(keys, counts)
    level_errors = count_filter.probe_levels(bits, keys) - [
        int(count).bit_length() for count in counts
    ]
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.02
    assert (count_filter.probe_levels(bits, absent_keys) > 0).mean() < 0.02


def test_baseline_is_exact_and_model_outperforms_it_on_held_out_texts(
    spark, medium_shop
):
    texts = dict(stored(medium_shop, "documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference_model = ExactModel(
        (text for doc_id, text in texts.items() if doc_id not in held_out_ids), 2
    )
    actual = collect_by_id(language_model.language_model_scores(spark, medium_shop))
    expected = {}
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        *baseline, expected[doc_id] = reference_model.scores(texts[doc_id])
        assert (row.held_out, row.train_tokens) == (
            doc_id in held_out_ids,
            reference_model.tokens,
        )
        assert [row.n_tokens, row.n_known, row.base_score] == pytest.approx(baseline)
    model_score, baseline = (
        sum(actual[doc_id][name] for doc_id in held_out_ids)
        for name in ("score", "base_score")
    )
    assert model_score == pytest.approx(
        sum(expected[doc_id] for doc_id in held_out_ids), rel=0.005
    )
    assert model_score > 0.97 * baseline


@pytest.mark.parametrize("broadcast_bytes", [language_model.BROADCAST_BYTES, 0])
def test_trigram_model_scores_edge_case_rows_with_and_without_broadcast(
    spark, broadcast_bytes
):
    training_texts = [
        *EDGE_CASE_TEXTS,
        "solo",
        *(" ".join(random_words(seed, 200, 12)) for seed in range(10)),
    ]
    texts = [
        *training_texts,
        "w1 W2 unseen w3",
        " ".join(random_words(99, 100_000, 15)),
    ]
    reference_model = ExactModel(training_texts, 3)
    model = language_model.train_model(
        create_docs_df(spark, training_texts), 3, bits_per_insertion=2000
    )
    rows = [(None, "w1"), (-1, "w2"), (-1, "w2"), *enumerate(texts)]
    actual = collect_sorted_rows(
        language_model.score_texts(
            create_docs_df(spark, rows), model, broadcast_bytes=broadcast_bytes
        )
    )
    assert actual == [
        pytest.approx((doc_id, *reference_model.scores(text))) for doc_id, text in rows
    ]


@pytest.mark.parametrize("broadcast_bytes", [language_model.BROADCAST_BYTES, 0])
def test_bigrams_with_partial_hash_collision_are_counted_separately(
    spark, broadcast_bytes
):
    # The hash keys of these synthetic bigrams share a bucket and their low 32 bits.
    frequent_bigram = "w1210 w643"
    unseen_bigram = "w1038 w250"
    training_texts = [frequent_bigram, *unseen_bigram.split()] * 500
    model = language_model.train_model(
        create_docs_df(spark, training_texts), bits_per_insertion=2000
    )
    actual = collect_sorted_rows(
        language_model.score_texts(
            create_docs_df(spark, [unseen_bigram]),
            model,
            broadcast_bytes=broadcast_bytes,
        )
    )
    assert actual == [
        pytest.approx((0, *ExactModel(training_texts, 2).scores(unseen_bigram)))
    ]


def test_empty_tables(spark):
    model = language_model.train_model(create_docs_df(spark, []))
    assert collect_sorted_rows(
        language_model.score_texts(create_docs_df(spark, ["a b"]), model)
    ) == [(0, 3, 0, 0.0, 0.0)]
    assert language_model.score_texts(create_docs_df(spark, []), model).collect() == []
