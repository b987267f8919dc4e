"""Normalize malformed strings to their standard format. Ambiguous values are left unchanged."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_replace, translate, trim, when

from tillworks.functions.text import empty_to_null, normalize_upper

# Alternative date formats sent by point-of-sale systems, each with its regex replacement to yyyy-MM-dd.
_DATE_REWRITES = (
    (r"\A([0-9]{4})/([0-9]{2})/([0-9]{2})\z", "$1-$2-$3"),
    (r"\A([0-9]{2})-([0-9]{2})-([0-9]{4})\z", "$3-$2-$1"),
    (
        r"\A([0-9]{4}-[0-9]{2}-[0-9]{2}) (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z",
        "$1",
    ),
)
_UNPADDED_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# "1,250" matches neither pattern, as its comma could be a decimal or a thousands separator.
_DECIMAL_COMMA_PATTERN = r"\A[0-9]+,[0-9]{1,2}\z"
_THOUSANDS_SEPARATOR_PATTERN = r"\A[0-9]{1,3}(?:,[0-9]{3})++\.[0-9]+\z"


def _apply_rewrites(text: Column, rewrites: Iterable[tuple[str, str]]) -> Column:
    for pattern, replacement in rewrites:
        text = regexp_replace(text, pattern, replacement)
    return text


def parse_date_leniently(text: Column) -> Column:
    """Trim and parse ``yyyy-M-d``, ``yyyy/MM/dd``, ``dd-MM-yyyy`` or ``yyyy-MM-dd HH:mm:ss``. Null if invalid."""
    date_str = _apply_rewrites(trim(text), _DATE_REWRITES)
    return when(date_str.rlike(_UNPADDED_DATE_PATTERN), date_str.try_cast("date"))


def mend_date(text: Column) -> Column:
    return coalesce(parse_date_leniently(text).cast("string"), text)


def mend_price(text: Column) -> Column:
    """Normalize separators: ``12,50`` becomes ``12.50`` and ``1,250.00`` becomes ``1250.00``."""
    trimmed = trim(text)
    return (
        when(trimmed.rlike(_DECIMAL_COMMA_PATTERN), translate(trimmed, ",", "."))
        .when(trimmed.rlike(_THOUSANDS_SEPARATOR_PATTERN), translate(trimmed, ",", ""))
        .otherwise(text)
    )


def mend_count(text: Column) -> Column:
    """Strip an all-zero fractional part: ``2.0`` becomes ``2``."""
    return regexp_replace(text, r"\A *([0-9]+)\.0+ *\z", "$1")


def normalize_foreign_key(text: Column) -> Column:
    """Trim and uppercase a key to match how IDs are issued. Blank keys become null."""
    return empty_to_null(normalize_upper(text))
