"""Detect licences by sentence matching (German, Manabe and Inoue, 2010), using only built-in Spark functions.

Each text is split into sentences, which are normalised and mapped to known licence sentence identifiers where possible.
Rules are applied to the identifier sequence in order of precedence. Each match consumes its sentences, so that
BSD-3-Clause doesn't also match as BSD-2-Clause. The scan runs in a single pass without a shuffle.
"""

import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_remove,
    array_union,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    transform,
    when,
)

from tillworks.llm.expressions import bind
from tillworks.llm.license_catalog import CATALOG, CATEGORIES, LicenseCatalog
from tillworks.llm.tables import read_table

# Maximum number of unknown sentences, such as clause numbers, allowed between two sentences of a rule.
MAX_GAP = 1
_SENTENCE_END_PATTERN = r"[.!?:;](?<!\bv\.)(?<!identifier:)[^\s\p{L}\p{N}]{0,8}+\s"
# A line break ends a sentence in lists and footers, but not in wrapped paragraphs, so each text is split both ways.
_BOUNDARY_PATTERNS = (
    rf"{_SENTENCE_END_PATTERN}|\n",
    rf"{_SENTENCE_END_PATTERN}|\n[^\n\p{{L}}\p{{N}}]*+\n",
)
# Articles, whitespace and punctuation (including comment markers) are ignored when comparing sentences.
_NOISE_PATTERN = r"\b(?:the|an?)\b|[^\p{L}\p{N}]+"
# Most texts contain none of these keywords and skip sentence splitting entirely.
_PREFILTER_KEYWORDS = ("licen", "right", "under", "domain")


def _normalize_wording(sentence: str) -> str:
    return regex.sub(_NOISE_PATTERN, "", sentence.lower().replace("licence", "license"))


def _normalize_sentence_column(lower_case: Column) -> Column:
    return regexp_replace(
        replace(lower_case, lit("licence"), lit("license")), _NOISE_PATTERN, ""
    )


def _get_prefilter_keywords(catalog: LicenseCatalog) -> list[str]:
    """Return the default keywords, plus the longest word of each catalog sentence that isn't already covered."""
    keywords = list(_PREFILTER_KEYWORDS)
    for wording in (
        wording.lower()
        for wordings in catalog.wordings.values()
        for wording in wordings
    ):
        if not any(keyword in wording for keyword in keywords):
            keywords.append(max(regex.findall(r"[\p{L}\p{N}]+", wording), key=len))
    return keywords


def _build_identifier_sequences(lower_case: Column, catalog: LicenseCatalog) -> Column:
    """Return the line-based and paragraph-based identifier sequences, as strings like ``<><mit-grant><mit-notice>``."""
    ids_by_wording = {
        _normalize_wording(text): sentence_id
        for sentence_id, wordings in catalog.wordings.items()
        for text in wordings
    }
    id_map = str_to_map(
        lit(
            "\n".join(
                f"{text} {sentence_id}" for text, sentence_id in ids_by_wording.items()
            )
        ),
        lit("\n"),
        lit(" "),
    )

    def encode_sentences(sentences: Column) -> Column:
        normalized = array_remove(transform(sentences, _normalize_sentence_column), "")
        return concat(
            lit("<"),
            array_join(transform(normalized, lambda text: id_map[text]), "><", ""),
            lit(">"),
        )

    return transform(
        array(*(split(lower_case, boundary) for boundary in _BOUNDARY_PATTERNS)),
        encode_sentences,
    )


def _find_matching_rules(
    sequence: Column, catalog: LicenseCatalog, max_gap: int
) -> Column:
    """Return the indices of the catalog rules that match the sequence."""
    for rule_index, rule in enumerate(catalog.rules):
        pattern = f"(?:<>){{0,{max_gap}}}".join(
            rf"<\Q{sentence_id}\E>" for sentence_id in rule.sentences
        )
        sequence = regexp_replace(sequence, pattern, f"<#{rule_index}>")
    return regexp_extract_all(sequence, lit("<#([0-9]+)>")).cast("array<int>")


def _scan_text(lower_case: Column, catalog: LicenseCatalog, max_gap: int) -> Column:
    def match_sequence(sequence: Column) -> Column:
        sentence_ids = regexp_extract_all(sequence, lit("<([^<>]+)>"))
        return struct(
            _find_matching_rules(sequence, catalog, max_gap).alias("rules"),
            sentence_ids.alias("sentences"),
        )

    sentences_by_rule = array(*(lit(list(rule.sentences)) for rule in catalog.rules))

    def merge_matches(matches: Column) -> Column:
        # Add a line-based match only if it includes a sentence that no paragraph-based match used.
        line_rules = matches[0].rules
        paragraph_rules = matches[1].rules
        used_sentences = flatten(
            transform(
                array_distinct(paragraph_rules),
                lambda rule_index: sentences_by_rule[rule_index],
            )
        )
        line_rules = array_distinct(line_rules)
        extra_rules = F.filter(
            line_rules,
            lambda rule_index: size(
                array_except(sentences_by_rule[rule_index], used_sentences)
            )
            > 0,
        )
        sentence_ids = array_distinct(flatten(reverse(matches["sentences"])))
        return struct(
            array_union(paragraph_rules, extra_rules).alias("rules"),
            sentence_ids.alias("sentences"),
        )

    has_keyword = exists(
        lit(_get_prefilter_keywords(catalog)),
        lambda keyword: lower_case.contains(keyword),
    )
    empty_result = struct(array().alias("rules"), array().alias("sentences"))
    matches = transform(
        _build_identifier_sequences(lower_case, catalog), match_sequence
    )
    return when(has_keyword, bind(matches, merge_matches)).otherwise(empty_result)


def scan_licenses(
    docs: DataFrame, catalog: LicenseCatalog = CATALOG, max_gap: int = MAX_GAP
) -> DataFrame:
    """Return each row's ``doc_id``, sorted ``licenses``, most restrictive ``category`` and matched ``sentences``.

    ``sentences`` lists all known sentences found, even those that don't complete a rule. Texts without a licence,
    including null or empty texts, get the category ``none``. Licences are deduplicated within each row. Duplicate rows
    and rows with a null id are scanned normally.
    """
    scan_result = bind(
        lower(col("text").cast("string")),
        lambda lower_case: _scan_text(lower_case, catalog, max_gap),
    )
    spdx_ids = lit([rule.license for rule in catalog.rules])
    category_ranks = lit([CATEGORIES.index(rule.category) for rule in catalog.rules])
    max_category_rank = array_max(
        transform("found.rules", lambda rule_index: category_ranks[rule_index])
    )
    return docs.select("doc_id", scan_result.alias("found")).select(
        "doc_id",
        sort_array(
            array_distinct(
                transform("found.rules", lambda rule_index: spdx_ids[rule_index])
            )
        ).alias("licenses"),
        lit(["none", *CATEGORIES])[coalesce(max_category_rank + 1, lit(0))].alias(
            "category"
        ),
        "found.sentences",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
