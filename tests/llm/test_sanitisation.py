"""Tests for PII sanitisation. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_docs_df,
    random_words,
    stored,
)
from tests.support import collect_sorted_rows
from tillworks.llm import sanitisation, tables
from tillworks.llm.identifiers import IDENTIFIER_KINDS, make_named_entity_kind


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_digits = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force_identifiers(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def brute_force_terms(
    texts: list[str], max_disclosure: float = 0.8
) -> list[list[tuple]]:
    """Score every identifier-term pair and return (start, end, replacement) for each text's disclosing terms."""
    words_by_text = {text: set(re.findall("[a-z0-9]+", text)) for text in texts}
    terms_by_text = {
        text: words | {f"{word[:3]}*" for word in words}
        for text, words in words_by_text.items()
    }
    doc_frequency = Counter(term for text in texts for term in terms_by_text[text])
    texts_by_entity = defaultdict(list)
    risky_terms = set()
    for text in texts:
        for entity in {
            text[start:end] for _, start, end in brute_force_identifiers(text)
        }:
            texts_by_entity[entity].append(text)
    for entity_texts in texts_by_entity.values():
        information_content = math.log(len(texts) / len(entity_texts))
        for term, cooccurrences in Counter(
            term for text in entity_texts for term in terms_by_text[text]
        ).items():
            disclosure = (
                information_content + math.log(cooccurrences / doc_frequency[term])
            ) / information_content
            if (
                disclosure >= max_disclosure
                and sum(term in terms_by_text[text] for text in set(entity_texts)) >= 2
            ):
                risky_terms.update((text, term) for text in entity_texts)

    def find_term_spans(text: str):
        for match in re.finditer("[a-z0-9]+", text):
            if (text, match[0]) in risky_terms and not any(
                start <= match.start() < end
                for _, start, end in brute_force_identifiers(text)
            ):
                generalised = f"{match[0][:3]}*"
                yield *match.span(), (
                    "[TERM]"
                    if len(match[0]) <= 3 or (text, generalised) in risky_terms
                    else generalised
                )

    return [list(find_term_spans(text)) for text in texts]


def make_disclosure_corpus() -> list[str]:
    """Build a corpus where Zorblatt and Quixwell occur only with one email, but other texts share Zorblatt's prefix."""
    entity_texts = [
        f"Own{i} ZORBLATT of Quixwell is at Ada@example.org today" for i in range(4)
    ]
    return [
        *entity_texts,
        *(f"zorro of it is at own{i} today" for i in range(60)),
        "bob@example.org Quiet",
    ]


def test_pii_detection_matches_brute_force(spark, medium_shop):
    actual = collect_by_id(sanitisation.personal_data(spark, medium_shop))
    for doc_id, text in stored(medium_shop, "documents", "doc_id", "text"):
        spans, row = brute_force_identifiers(text), actual.pop(doc_id)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert [row[f"n_{kind}"] for kind in REFERENCE_PII_RULES] == [
            [span[0] for span in spans].count(k) for k in REFERENCE_PII_RULES
        ]
        assert row.base_sha256 == hashlib.sha256(
            serialised_spans.encode()
        ).hexdigest() and row.spans.startswith(serialised_spans)
    assert not actual


def test_adjacent_and_overlapping_identifiers_match_brute_force(spark):
    fragments = [
        *"@.-_ 😀é",
        "a@b.c",
        "+1",
        "25",
        "256",
        "1.2.3.4",
        "(0",
        "4111 1111 1111 1111",
        "5550",
    ]
    rng = random.Random(3)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    actual = collect_by_id(
        sanitisation.sanitise(create_docs_df(spark, texts), min_texts=len(texts) + 1)
    )
    for doc_id, text in enumerate(texts):
        spans = brute_force_identifiers(text)
        assert [tuple(span)[:3] for span in actual[doc_id].spans] == spans
        unmasked_chars = (
            char
            for i, char in enumerate(text)
            if not any(start <= i < end for _, start, end in spans)
        )
        assert re.sub(r"\[[A-Z]+]", "", actual[doc_id].text) == "".join(unmasked_chars)


def test_disclosure_is_pmi_normalised_by_entity_information_content(spark):
    texts = make_disclosure_corpus()
    actual = collect_by_id(
        sanitisation.compute_term_disclosures(create_docs_df(spark, texts)), "term"
    )
    assert actual["zorblatt"].disclosure == pytest.approx(1)
    assert actual["today"].disclosure == pytest.approx(
        math.log(65 * 4 / (4 * 64)) / math.log(65 / 4)
    )
    assert "own1" not in actual and "quiet" not in actual


@pytest.mark.parametrize("broadcast_bytes", [tables.BROADCAST_BYTES, 0])
def test_disclosing_terms_are_generalised_if_safe_and_otherwise_redacted(
    spark, many_tasks, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", broadcast_bytes)
    texts = make_disclosure_corpus()
    actual = collect_by_id(sanitisation.sanitise(create_docs_df(spark, texts)))
    assert actual[0].text == "Own0 zor* of [TERM] is at [EMAIL] today"
    assert [tuple(span)[:3] for span in actual[0].spans] == [
        ("email", 32, 47),
        ("term", 5, 13),
        ("term", 17, 25),
    ]
    assert [actual[doc_id].text for doc_id in range(4, 65)] == [
        *texts[4:64],
        "[EMAIL] Quiet",
    ]


def test_disclosing_terms_are_masked_regardless_of_distance_from_entity(spark):
    filler = "it is " * 500
    texts = [text.replace("Ada@", f"{filler}Ada@") for text in make_disclosure_corpus()]
    actual = collect_by_id(sanitisation.sanitise(create_docs_df(spark, texts)))
    assert actual[0].text == f"Own0 zor* of [TERM] is at {filler}[EMAIL] today"


@pytest.mark.parametrize("max_disclosure", [0.55, 0.8, 1.0])
def test_disclosing_terms_match_brute_force_over_full_texts(spark, max_disclosure):
    rng, texts = random.Random(5), []
    for doc_id in range(200):
        person_ids = rng.sample(range(40), rng.randrange(3))
        names = [
            f"{person_id % 30:03}name{person_id}"
            for person_id in person_ids
            if rng.random() < 0.9
        ]
        emails = [
            f"p{person_id}@example.org"
            for person_id in person_ids
            if rng.random() < 0.6
        ]
        texts.append(" ".join([*names, *random_words(doc_id, 100, 3000), *emails]))
    texts += texts[:30]
    actual = collect_by_id(
        sanitisation.sanitise(
            create_docs_df(spark, texts), max_disclosure=max_disclosure
        )
    )
    expected = brute_force_terms(texts, max_disclosure)
    term_spans = [
        [tuple(span)[1:] for span in actual[doc_id].spans if span.kind == "term"]
        for doc_id in range(len(texts))
    ]
    assert any(expected) and term_spans == expected


def test_redacts_every_name_in_recurring_contact_list(spark):
    contact_list = " ".join(
        [
            *(f"name{n}" for n in range(1000)),
            *(f"u{n}@example.org" for n in range(1000)),
        ]
    )
    actual = collect_by_id(
        sanitisation.sanitise(
            create_docs_df(
                spark,
                [
                    f"old {contact_list}",
                    f"new {contact_list}",
                    *make_disclosure_corpus(),
                ],
            )
        )
    )
    assert actual[0].text.split() == ["old", *["[TERM]"] * 1000, *["[EMAIL]"] * 1000]


def test_disclosing_term_inside_identifier_is_fully_redacted(spark):
    texts = [text.replace("Ada@", "zorblatt@") for text in make_disclosure_corpus()]
    assert (
        collect_by_id(sanitisation.sanitise(create_docs_df(spark, texts)))[0].text
        == "Own0 zor* of [TERM] is at [EMAIL] today"
    )


def test_masks_custom_named_entities(spark):
    texts = [
        text.replace("Ada@example.org", "ADA O'Voss")
        for text in make_disclosure_corpus()
    ]
    actual = collect_by_id(
        sanitisation.sanitise(
            create_docs_df(spark, texts),
            [*IDENTIFIER_KINDS, make_named_entity_kind(["Ada O'Voss", "orro"])],
        )
    )
    assert (actual[0].text, actual[9].text) == (
        "Own0 zor* of [TERM] is at [NAME] today",
        texts[9],
    )


def test_handles_edge_case_rows_and_ignores_exact_duplicates_as_disclosure_evidence(
    spark,
):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "7" * 300_000,
        "a" * 300_000 + "@",
        " ".join(random_words(1, 50_000)),
    ]
    many_emails = " ".join(f"u{i}@example.org" for i in range(3000))
    long_domain = "x@y" + ".z" * 50_000
    duplicate_rows = [(None, "Rare 10.0.0.1")] * 5
    docs = create_docs_df(
        spark,
        [
            *enumerate(clean_texts),
            (98, many_emails),
            (99, long_domain),
            *duplicate_rows,
        ],
    )
    sanitised_df = sanitisation.sanitise(docs)
    expected = [
        *[(None, "Rare [IP]")] * 5,
        *enumerate(clean_texts),
        (98, " ".join(["[EMAIL]"] * 3000)),
        (99, "[EMAIL]"),
    ]
    assert (
        sorted(sanitised_df.columns) == sorted(docs.columns)
        and collect_sorted_rows(sanitised_df, "doc_id", "text") == expected
    )
    assert sanitisation.sanitise(create_docs_df(spark, [])).collect() == []
