"""Blank checks and case normalization for raw strings. Only U+0020 is trimmed, and only ASCII changes case."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, translate, trim, when


def is_filled(text: Column | str) -> Column:
    """Return true for non-blank values. Null input yields null, so this is intended for filters."""
    return trim(text) != ""


def is_blank(text: Column | str) -> Column:
    """Return true for null, empty or space-only strings. Never returns null."""
    return coalesce(trim(text) == "", lit(True))


def empty_to_null(text: Column) -> Column:
    return when(text != "", text)


def normalize_upper(text: Column | str) -> Column:
    """Trim spaces and uppercase ASCII letters."""
    return translate(trim(text), ascii_lowercase, ascii_uppercase)


def normalize_lower(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)
