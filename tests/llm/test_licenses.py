import textwrap

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_docs_df,
    random_words,
    stored,
)
from tests.support import collect_sorted_rows
from tillworks.llm.license_catalog import CATALOG, LicenseCatalog, LicenseRule
from tillworks.llm.licenses import document_licenses, scan_licenses

LICENSE_STATEMENTS = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def build_license_notice(*sentences: str) -> str:
    return " ".join(
        CATALOG.wordings.get(sentence, [sentence])[0] for sentence in sentences
    )


def scan(spark, cases: dict, **options) -> dict:
    rows_by_id = collect_by_id(
        scan_licenses(create_docs_df(spark, list(cases)), **options)
    )
    return {text: rows_by_id[doc_id].licenses for doc_id, text in enumerate(cases)}


def test_detects_corpus_license_statements_and_ignores_unrelated_texts(
    spark, medium_shop
):
    actual = collect_by_id(document_licenses(spark, medium_shop))
    statement_count = 0
    for doc_id, text in stored(medium_shop, "documents", "doc_id", "text"):
        expected = {
            LICENSE_STATEMENTS[line]
            for line in text.splitlines()
            if line in LICENSE_STATEMENTS
        }
        statement_count += len(expected)
        assert expected <= set(actual[doc_id].licenses)
        assert (
            not actual[doc_id].licenses
            or "licen" in text.lower()
            or "rights" in text.lower()
        )
    assert statement_count > 10


def test_every_rule_matches_inline_and_in_wrapped_comments(spark):
    cases = {
        build_license_notice(*rule.sentences): [rule.license] for rule in CATALOG.rules
    }
    cases |= {
        textwrap.indent(textwrap.fill(text, 50), " * "): expected
        for text, expected in cases.items()
    }
    for rule in CATALOG.rules:
        if len(rule.sentences) == 1:
            cases |= {
                f"Intro. {text}\ncode()": [rule.license]
                for text in CATALOG.wordings[rule.sentences[0]]
            }
    assert scan(spark, cases) == cases


def test_matching_respects_sentence_order_gaps_and_boundaries(spark):
    cases = {
        build_license_notice(
            "bsd-grant", "1.", "bsd-source", "2.", "bsd-binary", "3.", "bsd-endorsement"
        ): ["BSD-3-Clause"],
        build_license_notice("bsd-grant", "bsd-binary", "bsd-source"): [],
        build_license_notice("mit-grant", "One. Two.", "mit-notice"): [],
        "This is not released under the MIT License.": [],
        "RELEASED  under MIT Licence!": ["MIT"],
        "Licensed under GPLv3. Licensed under GPLv3. Licensed under CC0 1.0.": [
            "CC0-1.0",
            "GPL-3.0",
        ],
    }
    assert scan(spark, cases) == cases


def test_supports_custom_catalog(spark):
    catalog = LicenseCatalog(
        {"keep": ["Keep out."], "staff": ["Staff only"]},
        [LicenseRule("Own", "reserved", ("keep", "staff"))],
    )
    cases = {"KEEP OUT! Staff only.": ["Own"], "Staff only. Keep out.": []}
    assert scan(spark, cases, catalog=catalog) == cases


def test_handles_edge_case_rows_and_reports_most_restrictive_category(spark):
    long_text = (
        ". ".join(random_words(1, 50_000))
        + ".\nLicensed under CC BY-NC 4.0.\nReleased under the MIT License."
    )
    docs = create_docs_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (98, build_license_notice("mit-notice")),
            (99, long_text),
            (None, None),
            (None, None),
        ],
    )
    assert collect_sorted_rows(scan_licenses(docs)) == [
        *(
            (doc_id, [], "none", [])
            for doc_id in (None, None, *range(len(EDGE_CASE_TEXTS)))
        ),
        (98, [], "none", ["mit-notice"]),
        (
            99,
            ["CC-BY-NC-4.0", "MIT"],
            "non_commercial",
            ["declares-CC-BY-NC-4.0", "declares-MIT"],
        ),
    ]
    assert scan_licenses(create_docs_df(spark, [])).collect() == []
