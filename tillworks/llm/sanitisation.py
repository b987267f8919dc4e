"""Information-theoretic sanitisation of personal data (Sánchez and Batet, 2016), using only built-in Spark functions.

Masking an identifier isn't enough if it can be inferred from context. Every identifier found in the corpus is a
protected entity e with information content ``IC(e) = -log p(e)``. A term t that co-occurs with e in a document discloses
``PMI(e; t) = log(p(e, t) / (p(e) p(t)))`` of that information, where each p is a fraction of all documents. If the ratio
of PMI to IC(e) reaches a threshold, the term is generalised to its prefix in the documents that mention e, or redacted
if the prefix also reaches the threshold. Documents without an identifier are left unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    least,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    md5,
    octet_length,
    printf,
    regexp_extract_all,
    rtrim,
    sha2,
    size,
    struct,
    substring,
    to_json,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from tillworks.llm.expressions import bind, find_all, replace_spans
from tillworks.llm.identifiers import IDENTIFIER_KINDS, IdentifierKind, find_identifiers
from tillworks.llm.tables import (
    broadcast_if_small,
    join_findings,
    materialize_and_clean_up,
    read_table,
)
from tillworks.operators.joins import lookup
from tillworks.scratch import materialize

# A term is sanitised if it discloses at least this fraction of an entity's information content.
MAX_DISCLOSURE = 0.8
# A reader can link a term to a masked entity only if the two also co-occur in another text.
MIN_TEXTS = 2
GENERALISATION_PREFIX_LENGTH = 3
_TERM_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = f"{_TERM_CHAR_PATTERN}++"


def _extract_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0))


def _generalise_term(term: Column) -> Column:
    """Return the term's prefix class: its leading characters followed by ``*``."""
    return concat(substring(term, 1, GENERALISATION_PREFIX_LENGTH), lit("*"))


def _with_prefix_classes(terms: Column) -> Column:
    return bind(
        terms,
        lambda bound_terms: concat(
            bound_terms, array_distinct(transform(bound_terms, _generalise_term))
        ),
    )


def _text_hash() -> Column:
    return unhex(md5("text"))


def _explode_terms() -> Column:
    return explode(_with_prefix_classes(_extract_terms(col("text")))).alias("term")


def _explode_entities() -> Column:
    return explode(array_distinct("spans.entity")).alias("entity")


def _find_texts_with_identifiers(
    docs: DataFrame, kinds: Sequence[IdentifierKind]
) -> DataFrame:
    """Return each distinct text that contains an identifier, with its ``spans`` and row count (``copies``)."""
    grouped_texts = docs.filter(size(find_identifiers(col("text"), kinds)) > 0).groupBy(
        "text"
    )
    return grouped_texts.agg(count("*").alias("copies")).select(
        _text_hash().alias("text_hash"),
        "text",
        "copies",
        find_identifiers(col("text"), kinds).alias("spans"),
    )


def _find_recurring_entities(pii_texts: DataFrame, min_texts: int) -> DataFrame:
    """Return each ``entity`` in at least ``min_texts`` texts, with ``entity_docs`` and a 128-bit ``digest`` of the texts."""
    digest = array(
        *(bit_xor(xxhash64(lit(seed), "text_hash")) for seed in range(2))
    ).alias("digest")
    mentions = pii_texts.select("text_hash", "copies", _explode_entities())
    entity_stats = mentions.groupBy("entity").agg(
        F.sum("copies").alias("entity_docs"), count("*").alias("texts"), digest
    )
    return entity_stats.filter(col("texts") >= min_texts).drop("texts")


def _compute_disclosures(
    docs: DataFrame,
    pii_texts: DataFrame,
    entities: DataFrame,
    min_texts: int,
    min_disclosure: float = float("-inf"),
) -> DataFrame:
    """Return the entity-term pairs for ``entities`` whose document-level ``disclosure`` is at least ``min_disclosure``."""
    information_content = log(lit(float(docs.count())) / col("entity_docs"))

    def compute_disclosure(shared_docs: Column) -> Column:
        pmi = information_content + log(shared_docs / col("term_docs"))
        return coalesce(try_divide(pmi, information_content), lit(0.0))

    entities = broadcast_if_small(
        materialize(entities.select("entity", "entity_docs")), octet_length("entity")
    )
    mentions = lookup(
        pii_texts.select("text_hash", "copies", _explode_entities()),
        entities,
        "entity",
        "inner",
    )
    mentions = materialize(mentions)
    text_terms = join_findings(
        pii_texts.select("text_hash", "text"),
        mentions.select("text_hash"),
        "text_hash",
        "left_semi",
    )
    text_terms = text_terms.select("text_hash", _explode_terms())

    candidate_terms = (
        text_terms.groupBy("term")
        .count()
        .filter(col("count") >= min_texts)
        .select("term")
    )
    candidate_terms = broadcast_if_small(
        materialize(candidate_terms), octet_length("term")
    )
    doc_frequencies = (
        docs.select(_explode_terms()).groupBy("term").agg(count("*").alias("term_docs"))
    )
    doc_frequencies = broadcast_if_small(
        materialize(doc_frequencies.join(candidate_terms, "term", "left_semi")),
        octet_length("term"),
    )

    # The smaller document frequency bounds a pair's co-occurrence count. Prune pairs that can't reach the threshold.
    can_reach_threshold = (
        compute_disclosure(least("entity_docs", "term_docs")) >= min_disclosure
    )
    cooccurrences = lookup(
        lookup(text_terms, doc_frequencies, "term", "inner"),
        mentions,
        "text_hash",
        "inner",
        can_reach_threshold,
    )
    pairs = cooccurrences.groupBy("entity", "entity_docs", "term", "term_docs")
    pairs = pairs.agg(F.sum("copies").alias("shared_docs"), count("*").alias("texts"))
    pairs = pairs.filter(col("texts") >= min_texts).select(
        "entity", "entity_docs", "term", "shared_docs", "term_docs"
    )
    return pairs.withColumn(
        "disclosure", compute_disclosure(col("shared_docs"))
    ).filter(col("disclosure") >= min_disclosure)


def compute_term_disclosures(
    docs: DataFrame,
    kinds: Sequence[IdentifierKind] = IDENTIFIER_KINDS,
    min_texts: int = MIN_TEXTS,
) -> DataFrame:
    """Compute the ``disclosure`` (PMI / IC) and document counts for each ``entity`` and ``term`` or prefix class.

    Pairs that co-occur in fewer than ``min_texts`` distinct texts are excluded, since any rare word would otherwise
    appear to disclose the entities in its text. An entity mentioned in every document has no information to disclose.
    """
    docs = docs.select(col("text").cast("string"))
    pii_texts = materialize(_find_texts_with_identifiers(docs, kinds))
    return _compute_disclosures(
        docs, pii_texts, _find_recurring_entities(pii_texts, min_texts), min_texts
    )


def _find_disclosing_terms(
    docs: DataFrame,
    kinds: Sequence[IdentifierKind],
    max_disclosure: float,
    min_texts: int,
) -> DataFrame:
    """Return a ``replacements`` map per ``text_hash`` for the terms that disclose any entity in that text."""
    pii_texts = materialize(_find_texts_with_identifiers(docs, kinds))
    # Entities in exactly the same texts (e.g. a recurring address list) share disclosing terms, so keep one per group.
    entity_groups = _find_recurring_entities(pii_texts, min_texts).groupBy(
        "digest", "entity_docs"
    )
    disclosures = _compute_disclosures(
        docs,
        pii_texts,
        entity_groups.agg(F.min("entity").alias("entity")),
        min_texts,
        max_disclosure,
    )
    disclosing_pairs = materialize(disclosures.select("entity", "term"))
    entities = broadcast_if_small(
        materialize(disclosing_pairs.select("entity").distinct()),
        octet_length("entity"),
    )
    mentions = pii_texts.select("text_hash", _explode_entities())
    affected_texts = pii_texts.join(
        mentions.join(entities, "entity", "left_semi"), "text_hash", "left_semi"
    )
    # Join on term first to limit fan-out: a term discloses few entities, but many terms can disclose one entity.
    text_terms = affected_texts.select("text_hash", _explode_terms())
    disclosing_terms = lookup(text_terms, disclosing_pairs, "term", "inner").join(
        mentions, ["text_hash", "entity"], "left_semi"
    )
    prefix_classes = disclosing_terms.groupBy(
        "text_hash", _generalise_term(rtrim("term", lit("*"))).alias("general")
    )
    prefix_classes = prefix_classes.agg(
        collect_set("term").alias("terms"),
        bool_or(col("term").endswith("*")).alias("unsafe"),
    )
    terms = prefix_classes.select(
        "text_hash", "general", "unsafe", explode("terms").alias("term")
    ).filter("term != general")
    should_redact = col("unsafe") | (length("term") <= GENERALISATION_PREFIX_LENGTH)
    entry = struct("term", when(should_redact, "[TERM]").otherwise(col("general")))
    return terms.groupBy("text_hash").agg(
        map_from_entries(collect_list(entry)).alias("replacements")
    )


def _make_span(kind: Column, match: Column, replacement: Column) -> Column:
    fields = {
        "kind": kind,
        "start": match.start,
        "end": match.end,
        "replacement": replacement,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def sanitise(
    docs: DataFrame,
    kinds: Sequence[IdentifierKind] = IDENTIFIER_KINDS,
    max_disclosure: float = MAX_DISCLOSURE,
    min_texts: int = MIN_TEXTS,
) -> DataFrame:
    """Return every row with its ``text`` sanitised and the ``spans`` replaced in the original text.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``replacement``. Identifier spans
    come first, ordered by kind and start, and use placeholders such as ``[EMAIL]``. Disclosing terms follow with kind
    ``term``. To protect names as well, add a kind from ``identifiers.make_named_entity_kind`` to ``kinds``.

    A null text stays null and has no spans. Row ids are ignored: duplicate rows are all counted and sanitised identically.
    """
    rows = docs.drop("spans").select(
        struct("*").alias("doc"), col("text").cast("string")
    )
    disclosing_terms = materialize_and_clean_up(
        docs.sparkSession,
        lambda: _find_disclosing_terms(
            rows.select("text"), kinds, max_disclosure, min_texts
        ),
    )
    row_bytes = 4 * octet_length(to_json("replacements"))
    rows = join_findings(
        rows.withColumn("text_hash", _text_hash()),
        disclosing_terms,
        "text_hash",
        "left",
        row_bytes,
    )
    text = col("text")
    replacements = col("replacements")

    identifier_spans = transform(
        find_identifiers(text, kinds),
        lambda match: _make_span(match.kind, match, printf(lit("[%S]"), match.kind)),
    )
    term_spans = transform(
        when(replacements.isNotNull(), find_all(text, _TERM_PATTERN)).otherwise(
            array()
        ),
        lambda match: _make_span(lit("term"), match, replacements[lower(match.value)]),
    )

    def append_term_spans(masked_spans: Column) -> Column:
        def needs_replacement(term: Column) -> Column:
            overlaps = exists(
                masked_spans,
                lambda span: (span.start < term.end) & (term.start < span.end),
            )
            return term.replacement.isNotNull() & ~overlaps

        return concat(masked_spans, F.filter(term_spans, needs_replacement))

    docs_with_spans = rows.withColumn(
        "spans", bind(identifier_spans, append_term_spans)
    ).select("doc.*", "spans")
    return docs_with_spans.withColumn(
        "text", replace_spans(col("text").cast("string"), col("spans"))
    )


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, a digest of its identifier spans, and all sanitised spans."""

    def count_identifiers(kind_name: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind_name))
            .cast("long")
            .alias(f"n_{kind_name}")
        )

    return sanitise(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(count_identifiers(kind.name) for kind in IDENTIFIER_KINDS),
        sha2(
            _format_spans(F.filter("spans", lambda span: span.kind != "term")), 256
        ).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )
