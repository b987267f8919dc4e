"""Expressions for parsing uploaded CSV text into lines and fields.

Spark's CSV reader applies one schema to all files and doesn't expose a line's field count. Upload
validation needs each file's own schema and field counts, so these expressions parse the raw text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from tillworks.functions.sql import literal
from tillworks.functions.text import empty_to_null, is_filled

# Matches the content of a quoted field. Possessive quantifiers prevent a regex stack overflow on long fields.
_QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = f',((?:"{_QUOTED_CONTENT_PATTERN}"?)?[^,]*+)'
_QUOTED_FIELD_PATTERN = f'(?s)"({_QUOTED_CONTENT_PATTERN})"?(.*)'
_LEADING_MARK = "\\A\N{BYTE ORDER MARK}"
_LINE_ENDS = r"[\r\n]+"


def split_lines(content: Column) -> Column:
    """Split text into non-blank lines, removing line terminators and any leading byte-order mark (BOM)."""
    return F.filter(
        split(regexp_replace(content, _LEADING_MARK, ""), _LINE_ENDS), is_filled
    )


def _unquote(field: Column) -> Column:
    quoted, suffix = (
        regexp_extract(field, _QUOTED_FIELD_PATTERN, group) for group in (1, 2)
    )
    return when(
        field.startswith('"'), concat(replace(quoted, lit('""'), lit('"')), suffix)
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a CSV line, preserving empty fields and quoted commas. An unclosed quote runs to the end of the line."""
    fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN))
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def get_field_by_name(name: Column | str, header: Column, fields: Column) -> Column:
    """Return the field for the first header column equal to ``name``, or null if it is missing or empty."""
    return empty_to_null(get(fields, (array_position(header, name) - 1).cast("int")))


def split_lines_sql(content: str) -> str:
    """Return the SQL equivalent of ``split_lines``, for use in views."""
    without_bom = f"regexp_replace({content}, {literal(_LEADING_MARK)}, '')"
    return f"filter(split({without_bom}, {literal(_LINE_ENDS)}), piece -> trim(piece) != '')"


def split_fields_sql(line: str) -> str:
    """Return the SQL equivalent of ``split_fields``, for use in views."""
    quoted, suffix = (
        f"regexp_extract(cell, {literal(_QUOTED_FIELD_PATTERN)}, {group})"
        for group in (1, 2)
    )
    unquoted = (
        f"""if(startswith(cell, '"'), replace({quoted}, '""', '"') || {suffix}, cell)"""
    )
    fields = f"regexp_extract_all(',' || {line}, {literal(_FIELD_PATTERN)})"
    return f"""if(contains({line}, '"'), transform({fields}, cell -> {unquoted}), split({line}, ','))"""
