"""Detects direct identifiers (PII) in text: email and IP addresses, card and phone numbers. Built-in functions only."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
)

from tillworks.llm.expressions import bind, find_all


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = aggregate(
        transform(split(reverse(_extract_digits(value)), ""), luhn_term),
        lit(0),
        lambda acc, x: acc + x,
    )
    return when(
        length(_extract_digits(value)).between(16, 19), checksum % 10 == 0
    ).otherwise(False)


@dataclass(frozen=True)
class IdentifierKind:
    """Detection rules for one kind of identifier.

    ``cue`` is a prefilter that must be true for every text containing a match. Matches that fail ``valid`` are
    dropped, and ``canonical`` normalises equivalent forms to one value.
    """

    name: str
    cue: Callable[[Column], Column]
    pattern: str
    valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]


# The possessive quantifiers and lookbehinds don't change what matches. They prevent quadratic backtracking and
# stack overflows on long runs.
IDENTIFIER_KINDS = (
    IdentifierKind(
        "email",
        lambda text: text.contains("@"),
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        lower,
    ),
    IdentifierKind(
        "ip",
        lambda text: text.rlike("[0-9]"),
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_valid_ipv4,
        lower,
    ),
    IdentifierKind(
        "card",
        lambda text: text.rlike("[0-9]"),
        r"[0-9](?:[\x20-]?[0-9])++",
        _is_valid_card_number,
        _extract_digits,
    ),
    IdentifierKind(
        "phone",
        lambda text: text.contains("+"),
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
        _extract_digits,
    ),
)


def make_named_entity_kind(names: Sequence[str]) -> IdentifierKind:
    """Build a ``name`` identifier kind that matches any of the given phrases as whole words, ignoring case."""
    escaped_names = (
        "".join(rf"\x{{{ord(char):X}}}" for char in name)
        for name in sorted(names, key=len, reverse=True)
    )
    pattern = rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{'|'.join(filter(None, escaped_names)) or '(?!)'})(?![\p{{L}}\p{{N}}])"
    return IdentifierKind(
        "name", lambda text: lit(True), pattern, lambda value: lit(True), lower
    )


def find_identifiers(
    text: Column, kinds: Sequence[IdentifierKind] = IDENTIFIER_KINDS
) -> Column:
    """Return an array of ``kind``, ``start``, ``end`` and canonical ``entity`` structs, ordered by kind, then start."""

    def find_spans(kind: IdentifierKind, text: Column) -> Column:
        def build_span(match: Column) -> Column:
            entity = concat(lit(f"{kind.name}:"), kind.canonical(match.value))
            fields = {
                "kind": lit(kind.name),
                "start": match.start,
                "end": match.end,
                "entity": entity,
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        valid_matches = F.filter(
            find_all(text, kind.pattern), lambda match: kind.valid(match.value)
        )
        return when(kind.cue(text), transform(valid_matches, build_span)).otherwise(
            array()
        )

    return bind(
        coalesce(text, lit("")),
        lambda bound_text: concat(*(find_spans(kind, bound_text) for kind in kinds)),
    )
