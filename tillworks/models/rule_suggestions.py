"""Profiles well-formed rows and suggests validation rules to catch outliers that currently pass.

A rare value is not necessarily invalid: a single web shop or carrier bag can account for a fifth of sales. Frequency
is therefore measured both in rows and in the sales lines that reference them, and allowed-value lists exclude only
spelling variants and overlong values. Each suggestion is a declaration that ``declared_rule`` accepts unchanged.
"""

import json
import re
from collections.abc import Iterator
from datetime import date
from functools import reduce
from itertools import groupby
from operator import or_
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    inline,
    least,
    lit,
    percentile,
    percentile_approx,
    sort_array,
    sqrt,
    struct,
    translate,
    trim,
    try_divide,
    when,
)

from tillworks.datasets import DATASETS, union_per_dataset
from tillworks.functions.numbers import is_finite
from tillworks.functions.sql import identifier
from tillworks.functions.text import normalize_lower, is_filled
from tillworks.operators.frames import empty_dataframe
from tillworks.operators.joins import lookup
from tillworks.operators.rules import Dataset, Field, NotBlank, declared_rule
from tillworks.operators.screening import semi_join_keys
from tillworks.operators.validation import filter_well_formed
from tillworks.plans.retail import sales, staged
from tillworks.scratch import materialize
from tillworks.sources.raw import open_source

# Minimum share of rows that must satisfy a rule, both historically and as estimated for future loads.
MIN_SUPPORT = 0.95
# Minimum share of rows or sales lines for a format to be common. Also the share a range may exclude at each tail.
MIN_COMMON_SHARE = 0.005
# Factor by which ranges extend beyond the typical values, and allowed values may exceed the typical length.
RANGE_MARGIN = 4
_FORMAT_CHAR_CLASSES = {"9": "[0-9]", "A": "[A-Z]", "a": "[a-z]"}
_UNPADDED_PATTERN = r"(?s)\S(.*\S)?"
_SUGGESTION_SCHEMA = (
    "column_name string, rule string, declaration string, learned_from bigint, past_support double,"
    " flagged_rows bigint, flagged_newest bigint, sales_lines_lost bigint, example string"
)


def _format_to_regex(form: str) -> str:
    """Convert a format mask such as ``AA-9999`` to a regular expression."""
    runs = (
        (_FORMAT_CHAR_CLASSES.get(char) or re.escape(char), len(list(run)))
        for char, run in groupby(form)
    )
    return "".join(
        atom if length == 1 else f"{atom}{{{length}}}" for atom, length in runs
    )


def _count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("rows", "sales_lines")]


def _filter_by_coverage(
    entries: DataFrame, column_stats: DataFrame
) -> dict[str, list[str]]:
    """Return each column's entries if their leave-one-out (Good-Turing) row coverage reaches ``MIN_SUPPORT``."""
    covered_rows = F.sum(when(col("rows") > 1, col("rows"))).alias("covered")
    entry_lists = entries.groupBy("column_name").agg(
        sort_array(collect_list("entry")).alias("entries"), covered_rows
    )
    supported = entry_lists.join(column_stats, "column_name").filter(
        col("covered") >= MIN_SUPPORT * col("all.rows")
    )
    return dict(supported.select("column_name", "entries").collect())


def _infer_allowed_values(
    values: DataFrame, column_stats: DataFrame
) -> dict[str, list[str]]:
    """Return the most frequent spelling of each value for every categorical column.

    A column is categorical if its cardinality after normalization is at most twice the square root of its row count.
    """
    candidates = values.join(column_stats, "column_name").filter(
        F.length("value") <= RANGE_MARGIN * col("usual_length")
    )
    most_frequent = F.max(struct("rows", col("value").alias("entry"))).alias(
        "commonest"
    )
    spellings = candidates.groupBy("column_name", "all", normalize_lower("value")).agg(
        most_frequent
    )
    categorical_columns = (
        spellings.groupBy("column_name", "all")
        .count()
        .filter(col("count") <= 2 * sqrt("all.rows"))
    )
    allowed_values = spellings.join(
        broadcast(categorical_columns.select("column_name")), "column_name"
    )
    return _filter_by_coverage(
        allowed_values.select("column_name", "commonest.*"), column_stats
    )


def _infer_common_formats(
    format_counts: DataFrame, column_stats: DataFrame
) -> dict[str, list[str]]:
    unpadded = format_counts.filter(trim("value") == col("value")).withColumnRenamed(
        "value", "entry"
    )
    share = greatest(
        *(try_divide(name, f"all.{name}") for name in ("rows", "sales_lines"))
    )
    return _filter_by_coverage(
        unpadded.join(column_stats, "column_name").filter(share >= MIN_COMMON_SHARE),
        column_stats,
    )


def _count_cells(
    history: DataFrame, columns: list[str], group_expr: Column
) -> DataFrame:
    """Materialize row and sales line counts of non-blank cells, by column and ``group_expr`` applied to ``value``."""
    cells = history.unpivot(["sales_lines"], columns, "column_name", "value").filter(
        is_filled("value")
    )
    keyed_cells = cells.withColumns({"value": group_expr, "rows": lit(1)})
    return materialize(
        keyed_cells.groupBy("column_name", "value").agg(*_count_aggregates())
    )


def _suggest_text_rules(
    history: DataFrame, dataset: Dataset, row_count: int
) -> Iterator[dict]:
    """Yield rule declarations for the string columns.

    Format masks preserve length and padding, so raw values are only needed for allowed-value lists, which are not
    suggested for ID columns.
    """
    columns = [column for column in dataset.columns if column not in dataset.types]
    format_mask = translate(
        "value",
        digits + ascii_uppercase + ascii_lowercase,
        "9" * 10 + "A" * 26 + "a" * 26,
    )
    format_counts = _count_cells(history, columns, format_mask)
    aggregates = (
        struct(*_count_aggregates()).alias("all"),
        F.sum(when(trim("value") == col("value"), col("rows")).otherwise(0)).alias(
            "unpadded"
        ),
        percentile(F.length("value"), MIN_SUPPORT, col("rows")).alias("usual_length"),
    )
    # Safe to broadcast: one row per column.
    column_stats = broadcast(
        materialize(format_counts.groupBy("column_name").agg(*aggregates))
    )
    id_columns = {dataset.id_column, *(rule.column for rule in dataset.references)}
    non_id_columns = [column for column in columns if column not in id_columns]
    allowed_values = (
        _infer_allowed_values(
            _count_cells(history, non_id_columns, col("value")), column_stats
        )
        if non_id_columns
        else {}
    )
    formats = _infer_common_formats(format_counts, column_stats)
    required_columns = {
        rule.column for rule in dataset.rules if isinstance(rule, NotBlank)
    }
    for column, non_blank, unpadded_count, _ in sorted(column_stats.collect()):
        if column not in required_columns and non_blank.rows >= row_count * MIN_SUPPORT:
            yield {"rule": "not_blank", "column": column}
        if column in allowed_values:
            yield {"rule": "one_of", "column": column, "values": allowed_values[column]}
        elif column in formats:
            yield {
                "rule": "matches",
                "column": column,
                "pattern": "|".join(map(_format_to_regex, formats[column])),
            }
        elif unpadded_count >= non_blank.rows * MIN_SUPPORT:
            yield {"rule": "matches", "column": column, "pattern": _UNPADDED_PATTERN}


def _infer_range(history: DataFrame, measure: Column, sales_lines: int) -> Row:
    """Return percentile bounds for ``measure``, widened to include any row with a significant share of sales lines."""
    percentiles = percentile_approx(measure, [MIN_COMMON_SHARE, 1 - MIN_COMMON_SHARE])
    high_volume_value = when(
        col("sales_lines") > max(1, MIN_COMMON_SHARE * sales_lines), measure
    )
    return history.agg(
        least(percentiles[0], F.min(high_volume_value)),
        greatest(percentiles[1], F.max(high_volume_value)),
    ).first()


def _suggest_range_rules(
    history: DataFrame, dataset: Dataset, sales_lines: int
) -> Iterator[dict]:
    for column, dtype in dataset.types.items():
        measure = (
            datediff("load_date", column)
            if dtype == "date"
            else when(is_finite(column), col(column))
        )
        low, high = _infer_range(history, measure, sales_lines)
        if low is not None and dtype == "date" and low >= 0:
            yield {
                "rule": "recent",
                "column": column,
                "days": _round_two_significant_digits(high * RANGE_MARGIN),
            }
        elif low is not None and dtype != "date":
            low = _round_two_significant_digits(low / RANGE_MARGIN)
            high = _round_two_significant_digits(high * RANGE_MARGIN)
            yield {
                "rule": "between",
                "column": column,
                "low": max(low, 1) if dtype == "int" else low,
                "high": high,
            }


def _round_two_significant_digits(number: float) -> float:
    return type(number)(float(f"{number:.2g}"))


def suggest_rules(
    raw: DataFrame,
    staged_df: DataFrame,
    fact: DataFrame,
    dataset: Dataset,
    latest_load: date,
) -> DataFrame:
    """Infer rules from all well-formed ``raw`` rows loaded before ``latest_load`` and evaluate them on ``staged_df``.

    ``learned_from`` counts the profiled rows. ``flagged_rows`` counts the staged rows that a rule would reject,
    ``flagged_newest`` those of them loaded on or after ``latest_load``, and ``sales_lines_lost`` the fact rows that
    would be dropped as a result. ``past_support`` is the share of earlier staged rows that satisfy the rule.
    """
    key = dataset.id_column
    is_historical = col("load_date") < latest_load.isoformat()
    sales_counts = materialize(fact.groupBy(key).agg(count("*").alias("sales_lines")))
    history = (
        filter_well_formed(raw, dataset)
        .filter(is_historical)
        .select(*dataset.columns, "load_date")
    )
    history = materialize(
        lookup(history, sales_counts, key).fillna({"sales_lines": 0}), packed=True
    )
    row_count, sales_lines = history.agg(count("*"), F.sum("sales_lines")).first()
    declarations = [
        *_suggest_text_rules(history, dataset, row_count),
        *_suggest_range_rules(history, dataset, sales_lines or 0),
    ]
    if not declarations:
        return empty_dataframe(raw.sparkSession, _SUGGESTION_SCHEMA)

    def violates_rule(declaration: dict) -> Column:
        rule = declared_rule(declaration)
        return expr(
            rule.broken(Field.of(rule.column, dict(staged_df.dtypes)[rule.column]))
        )

    historical_staged_count = staged_df.filter(is_historical).count()
    flagged = materialize(
        staged_df.filter(reduce(or_, map(violates_rule, declarations)))
    )

    def evaluate_rule(declaration: dict) -> Column:
        rule = declared_rule(declaration)
        is_violation = violates_rule(declaration)
        return struct(
            lit(rule.column).alias("column_name"),
            lit(declaration["rule"]).alias("rule"),
            lit(json.dumps(declaration, ensure_ascii=False)).alias("declaration"),
            lit(row_count).cast("bigint").alias("learned_from"),
            (
                1
                - try_divide(
                    count_if(is_violation & is_historical), lit(historical_staged_count)
                )
            ).alias("past_support"),
            count_if(is_violation).alias("flagged_rows"),
            count_if(is_violation & ~is_historical).alias("flagged_newest"),
            coalesce(F.sum(when(is_violation, col("sales_lines"))), lit(0)).alias(
                "sales_lines_lost"
            ),
            F.min(
                when(is_violation, col(identifier(rule.column)).cast("string"))
            ).alias("example"),
        )

    flagged_with_sales = lookup(
        flagged, semi_join_keys(sales_counts, flagged.select(key)), key
    )
    evaluations = flagged_with_sales.agg(
        array(*map(evaluate_rule, declarations)).alias("trials")
    )
    return evaluations.select(inline("trials")).filter(
        col("past_support") >= MIN_SUPPORT
    )


def suggest_validation_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest patterns, ranges and allowed values per dataset, with the staged rows and sales each would reject."""
    source = open_source(spark, data_dir)
    latest_load = source.newest_load(*DATASETS)
    fact = materialize(
        sales(source).select(*(dataset.id_column for dataset in DATASETS)), packed=True
    )
    return union_per_dataset(
        lambda dataset: suggest_rules(
            source.rows(dataset), staged(source, dataset), fact, dataset, latest_load
        )
    )
