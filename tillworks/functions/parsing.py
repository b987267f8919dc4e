"""Parse strings into typed values. Invalid input yields null, regardless of the session's ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillworks.functions.sql import identifier, literal

# The pattern a string must match before it is cast. A plain cast would accept "2025-1-5 noon" as a date.
# Doubles accept anything Spark can cast, including exponents, NaN and Infinity.
_TYPE_PATTERNS = {
    "int": r"\A\s*[+-]?[0-9]+\s*\z",
    "double": None,
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}
SUPPORTED_TYPES = tuple(_TYPE_PATTERNS)


def parse_column(column: str, data_type: str) -> Column:
    """Parse a string column as one of ``SUPPORTED_TYPES``."""
    quoted_col = identifier(column)
    pattern = _TYPE_PATTERNS[data_type]
    cast_expr = f"try_cast({quoted_col} AS {data_type})"
    return expr(
        f"CASE WHEN {quoted_col} RLIKE {literal(pattern)} THEN {cast_expr} END"
        if pattern
        else cast_expr
    )
