"""Column expressions that find and replace text spans in near-linear time, using only built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_zip,
    call_function,
    coalesce,
    concat,
    element_at,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark would re-evaluate it at each reference inside a lambda."""
    return transform(F.array(value), lambda bound: func(bound))[0]


def prefix_sums(values: Column) -> Column:
    """Return the prefix sums of a non-empty array. Doubling the stride avoids copying the array once per element."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - stride), lit(0)),
        )

    return bind(
        values,
        lambda array: aggregate(
            sequence(lit(0), log2(size(array)).cast("int")), array, scan_step
        ),
    )


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``start``, ``end`` and ``value``. Offsets are in code points."""

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_sums(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        )
        spans = zip_with(
            values,
            ends,
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return when(size(values) > 0, spans).otherwise(F.array())

    return bind(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def between(characters: Column, start: Column, end: Column) -> Column:
    """Return the text in ``[start, end)`` of a character array. ``substring`` would rescan the text on every call."""
    start = greatest(start, lit(0))
    return array_join(F.slice(characters, start + 1, greatest(end - start, lit(0))), "")


def replace_spans(text: Column, spans: Column) -> Column:
    """Substitute each span's ``replacement``. Overlapping spans emit every replacement and drop all covered text."""

    def splice(parts: Column) -> Column:
        # With starts and ends sorted independently, the uncovered text lies between each end and the next start.
        def build_segment(span: Column, index: Column) -> Column:
            previous_end = coalesce(get(parts.ends, index - 1), lit(0))
            return concat(
                between(parts.characters, previous_end, span.start), span.replacement
            )

        suffix = between(
            parts.characters, element_at(parts.ends, -1), size(parts.characters)
        )
        return concat(array_join(transform(parts.spans, build_segment), ""), suffix)

    replacements = arrays_zip(spans.start, spans.replacement).cast(
        "array<struct<start: int, replacement: string>>"
    )
    parts = struct(
        split(text, "").alias("characters"),
        sort_array(replacements).alias("spans"),
        sort_array(spans["end"]).alias("ends"),
    )
    return when(size(spans) > 0, bind(parts, splice)).otherwise(text)
