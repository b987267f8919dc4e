"""Applies a dataset's validation rules to its rows.

Field rules are evaluated right after the scan, so columns that only they need are never shuffled. The
duplicate and foreign-key rules each need one join, against a side aggregated to one row per key, so a
skewed key is never concentrated in a single task. For large tables, only the keys are shuffled to find
duplicate and unknown keys, and only the rows that may have such a key take part in the joins.
"""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, bool_or, count, expr, isnotnull, isnull, lit

from tillworks.functions.parsing import parse_column
from tillworks.functions.sql import identifier, literal
from tillworks.operators.frames import union_all
from tillworks.operators.joins import lookup, mark_present
from tillworks.operators.ranking import first_row_per_group
from tillworks.operators.rules import (
    ARRIVAL_COLUMNS,
    Dataset,
    Field,
    FieldRule,
    References,
    Unique,
)
from tillworks.operators.screening import (
    FIRST_KEY,
    hash_keys_like,
    is_large,
    key_hash,
    lookup_sequentially,
    materialize_if_text,
    bloom_split,
)
from tillworks.scratch import materialize

REASON_COLUMN = "error_reason"

# Maps each 1-based rule number to the SQL condition under which a row violates that rule.
_Conditions = dict[int, str]
_ParentKeys = dict[References, DataFrame]


class _PrefilterResult(NamedTuple):
    """Rows that may violate a duplicate or foreign-key rule and, for large tables, the unknown keys and other rows."""

    suspects: DataFrame
    unknown: _ParentKeys | None = None
    clear: DataFrame | None = None


def check(
    rows: DataFrame,
    dataset: Dataset,
    parents: Mapping[str, DataFrame] | None = None,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Return the rows unchanged, plus ``error_reason``: the first rule each row violates, or null.

    ``parents`` maps each referenced dataset's name to its rows. ``seen`` holds keys that arrived
    before all of ``rows``. The dataset's arrival columns must uniquely order rows that share a key.
    """

    def apply_field_rules(df: DataFrame) -> DataFrame:
        parsed_df, conditions = _field_conditions(df, dataset)
        return parsed_df.selectExpr(
            *_quoted_column_names(df),
            f"{_first_violation_sql(conditions)} AS _field_rule",
        )

    def with_reason(df: DataFrame, rule_number_sql: str) -> DataFrame:
        return df.selectExpr(
            *_quoted_column_names(rows),
            f"{_reason_sql(dataset, rule_number_sql)} AS {REASON_COLUMN}",
        )

    def apply_all_rules(
        joined_df: DataFrame, relational_conditions: _Conditions
    ) -> DataFrame:
        return with_reason(
            joined_df,
            f"least(_field_rule, {_first_violation_sql(relational_conditions)})",
        )

    known_keys = _known_keys(rows, dataset, parents or {})
    suspect_df, unknown_keys, clear_df = _prefilter(rows, dataset, known_keys, seen)
    if clear_df is None:
        return apply_all_rules(
            *_relational_conditions(apply_field_rules(rows), dataset, known_keys, seen)
        )
    checked_df = apply_all_rules(
        *_prefiltered_conditions(
            apply_field_rules(suspect_df), dataset, unknown_keys, seen
        )
    )
    return materialize(checked_df, packed=True).union(
        with_reason(apply_field_rules(clear_df), "_field_rule")
    )


def uses_prefilter(rows: DataFrame, dataset: Dataset) -> bool:
    """Return whether ``check`` reads these rows eagerly and materializes its joins, leaving only scans in the plan."""
    return bool(dataset.unique or dataset.references) and is_large(rows)


def with_broken_rules(
    rows: DataFrame, dataset: Dataset, parents: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Return the rows unchanged, plus ``broken``: the ascending, 1-based numbers of all rules each row violates."""
    parsed_df, field_conditions = _field_conditions(rows, dataset)
    field_checked_df = parsed_df.selectExpr(
        *_quoted_column_names(rows),
        f"{_all_violations_sql(field_conditions)} AS _field_rules",
    )
    joined_df, relational_conditions = _relational_conditions(
        field_checked_df, dataset, _known_keys(rows, dataset, parents or {}), None
    )
    return joined_df.selectExpr(
        *_quoted_column_names(rows),
        f"sort_array(_field_rules || {_all_violations_sql(relational_conditions)}) AS broken",
    )


def check_fields(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Return typed rows, plus ``error_reason``: the first field rule each row violates, or null. Does not shuffle."""
    parsed_df, conditions = _field_conditions(rows, dataset)
    typed_exprs = (
        f"{field.value} AS {field.raw}" for field in _fields(rows, dataset).values()
    )
    return parsed_df.selectExpr(
        *typed_exprs,
        f"{_reason_sql(dataset, _first_violation_sql(conditions))} AS {REASON_COLUMN}",
    )


def first_arrivals(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the earliest row for each non-blank key, whether or not it is valid."""
    suspect_df, _, clear_df = _prefilter(rows, dataset.without_references(), {})
    deduplicated_df = _deduplicate_by_key(suspect_df.drop(FIRST_KEY), dataset)
    return (
        deduplicated_df
        if clear_df is None
        else materialize(deduplicated_df).union(
            _filter_non_blank(clear_df, dataset.unique.columns)
        )
    )


def valid_rows(
    rows: DataFrame, dataset: Dataset, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Keep and cast the raw rows that pass every rule. The key and foreign keys must be required string columns."""
    known_keys = _known_keys(rows, dataset, parents)
    suspect_df, unknown_keys, clear_df = _prefilter(rows, dataset, known_keys)
    for rule, unknown_df in (unknown_keys or {}).items():
        known_keys[rule] = lookup(
            suspect_df.select(identifier(rule.column)),
            unknown_df,
            rule.column,
            "left_anti",
        )
    valid_df = filter_valid_rows(
        _deduplicate_by_key(check_fields(suspect_df.drop(FIRST_KEY), dataset), dataset)
    )
    for rule, known_df in known_keys.items():
        valid_df = lookup(valid_df, known_df.distinct(), rule.column, "left_semi")
    return (
        valid_df
        if clear_df is None
        else materialize(valid_df).union(filter_well_formed(clear_df, dataset))
    )


def cast_columns(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Replace raw strings with parsed values."""
    return rows.withColumns(_parsed_columns(dataset))


def filter_valid_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows that pass every rule, without casting them."""
    return checked_df.filter(isnull(REASON_COLUMN)).drop(REASON_COLUMN)


def staged_rows(checked_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the raw rows that pass every rule, cast to their declared types."""
    return cast_columns(filter_valid_rows(checked_df), dataset)


def rejected_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows that violate a rule, with their rejection reason."""
    return checked_df.filter(isnotnull(REASON_COLUMN))


def filter_well_formed(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the raw rows that pass the field rules, cast to their declared types."""
    return filter_valid_rows(check_fields(rows, dataset))


def _quoted_column_names(rows: DataFrame) -> list[str]:
    return [identifier(column) for column in rows.columns if column != REASON_COLUMN]


def _parsed_columns(dataset: Dataset, prefix: str = "") -> dict[str, Column]:
    return {
        prefix + column: parse_column(column, dtype)
        for column, dtype in dataset.types.items()
    }


def _fields(rows: DataFrame, dataset: Dataset) -> dict[str, Field]:
    return {
        column: Field.of(
            column, dtype, f"_parsed_{column}" if column in dataset.types else None
        )
        for column, dtype in rows.dtypes
        if column != REASON_COLUMN
    }


def _filter_non_blank(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    dtypes = dict(rows.dtypes)
    return rows.filter(
        " AND ".join(Field.of(column, dtypes[column]).filled for column in columns)
    )


def _first_violation_sql(conditions: _Conditions) -> str:
    branches = " ".join(
        f"WHEN {condition} THEN {rule_number}"
        for rule_number, condition in conditions.items()
    )
    return f"CASE {branches} END" if branches else "int(NULL)"


def _all_violations_sql(conditions: _Conditions) -> str:
    array_exprs = (
        f"if({condition}, array({rule_number}), array())"
        for rule_number, condition in conditions.items()
    )
    return " || ".join(["CAST(array() AS array<int>)", *array_exprs])


def _reason_sql(dataset: Dataset, rule_number_sql: str) -> str:
    """Build SQL that maps a rule number to its reason, or to null if the number is null.

    Avoids ``element_at``, which Spark infers as non-nullable here, causing it to drop the null filters.
    """
    reasons = ", ".join(literal(rule.reason) for rule in dataset.rules)
    return (
        f"get(array({reasons}), {rule_number_sql} - 1)" if reasons else "string(NULL)"
    )


def _arrival_order(dataset: Dataset) -> list[str]:
    """Return ascending sort expressions for arrival order, nulls last. The standard columns are never null."""
    sort_exprs = []
    for column in dataset.arrival:
        if column not in ARRIVAL_COLUMNS:
            sort_exprs.append(f"isnull({identifier(column)})")
        sort_exprs.append(identifier(column))
    return sort_exprs


def _arrival_struct_sql(dataset: Dataset) -> str:
    return f"struct({', '.join(_arrival_order(dataset))})"


def _is_duplicate_sql(dataset: Dataset) -> str:
    """Build the condition that a row, joined with ``_duplicate_keys``, is not the first occurrence of its key."""
    return f"_seen OR {_arrival_struct_sql(dataset)} > _first_arrival"


def _field_conditions(
    rows: DataFrame, dataset: Dataset
) -> tuple[DataFrame, _Conditions]:
    """Parse each typed column once, keeping the raw string, and build the field rules' violation conditions."""
    fields = _fields(rows, dataset)
    numbered_rules = enumerate(dataset.rules, start=1)
    conditions = {
        rule_number: rule.broken(fields[rule.column])
        for rule_number, rule in numbered_rules
        if isinstance(rule, FieldRule)
    }
    return rows.withColumns(_parsed_columns(dataset, "_parsed_")), conditions


def _deduplicate_by_key(rows: DataFrame, dataset: Dataset) -> DataFrame:
    key_columns = dataset.unique.columns
    order_by = [expr(sort_expr) for sort_expr in _arrival_order(dataset)]
    return first_row_per_group(
        _filter_non_blank(rows, key_columns),
        [identifier(column) for column in key_columns],
        order_by,
    )


def _known_keys(
    rows: DataFrame, dataset: Dataset, parents: Mapping[str, DataFrame]
) -> _ParentKeys:
    """Return the parent keys for each foreign key, renamed and cast to match the child column."""
    dtypes, known_keys = dict(rows.dtypes), {}
    for rule in dataset.references:
        child_column = identifier(rule.column)
        parent_column = identifier(rule.parent_column or rule.column)
        known_keys[rule] = parents[rule.parent].selectExpr(
            f"try_cast({parent_column} AS {dtypes[rule.column]}) AS {child_column}"
        )
    return known_keys


def _unknown_keys(rows: DataFrame, column: str, known_df: DataFrame) -> DataFrame:
    """Return the column's distinct non-blank values that are missing from ``known_df``."""
    key = identifier(column)
    occurrences = (
        _filter_non_blank(rows, [column])
        .selectExpr(key, "true AS _unknown")
        .union(known_df.selectExpr(key, "false"))
    )
    return (
        occurrences.groupBy(key)
        .agg(bool_and("_unknown").alias("_unknown"))
        .filter("_unknown")
        .select(key)
    )


def _duplicate_key_hashes(
    rows: DataFrame, rule: Unique, seen: DataFrame | None
) -> DataFrame:
    """Return the hashes of keys in ``rows`` that occur more than once, counting occurrences in ``seen``."""
    occurrences = _filter_non_blank(rows, rule.columns).select(
        key_hash(rule.columns), lit(True).alias("new")
    )
    if seen is not None:
        seen_hashes = hash_keys_like(rows, seen.select(*map(identifier, rule.columns)))
        occurrences = occurrences.union(seen_hashes.withColumn("new", lit(False)))
    is_duplicate = count("*") > 1 if seen is None else (count("*") > 1) & bool_or("new")
    return (
        occurrences.groupBy("hash")
        .agg(is_duplicate.alias("repeated"))
        .filter("repeated")
        .select("hash")
    )


def _prefilter(
    rows: DataFrame,
    dataset: Dataset,
    known_keys: _ParentKeys,
    seen: DataFrame | None = None,
) -> _PrefilterResult:
    """Prefilter a large table by foreign keys, then by unique key. ``suspects`` includes all rows of a duplicate key."""
    if not uses_prefilter(rows, dataset):
        return _PrefilterResult(rows)
    rows = materialize_if_text(rows)
    unknown_keys = {
        rule: materialize(_unknown_keys(rows, rule.column, known_df))
        for rule, known_df in known_keys.items()
    }
    keys = [unknown_df.columns for unknown_df in unknown_keys.values()]
    hashes = [hash_keys_like(rows, unknown_df) for unknown_df in unknown_keys.values()]
    if dataset.unique:
        keys.append(dataset.unique.columns)
        hashes.append(_duplicate_key_hashes(rows, dataset.unique, seen))
    suspect_df, clear_df = bloom_split(rows, keys, union_all(hashes))
    return _PrefilterResult(
        materialize(suspect_df, packed=True), unknown_keys, clear_df
    )


def _prefiltered_conditions(
    suspect_df: DataFrame,
    dataset: Dataset,
    unknown_keys: _ParentKeys,
    seen: DataFrame | None,
) -> tuple[DataFrame, _Conditions]:
    """Like ``_relational_conditions``, but each prefiltered row skips the joins before the first one it may match."""
    lookups, conditions = [], {}
    for rule, unknown_df in unknown_keys.items():
        rule_number = dataset.rules.index(rule) + 1
        lookups.append(
            (rule.column, unknown_df.withColumn(f"_orphan_{rule_number}", lit(True)))
        )
        conditions[rule_number] = f"_orphan_{rule_number}"
    if rule := dataset.unique:
        lookups.append(
            (
                rule.columns,
                _duplicate_keys(suspect_df, rule, _arrival_struct_sql(dataset), seen),
            )
        )
        conditions[dataset.rules.index(rule) + 1] = _is_duplicate_sql(dataset)
    return lookup_sequentially(suspect_df, lookups), dict(sorted(conditions.items()))


def _relational_conditions(
    rows: DataFrame, dataset: Dataset, known_keys: _ParentKeys, seen: DataFrame | None
) -> tuple[DataFrame, _Conditions]:
    """Join the lookups needed by the duplicate and foreign-key rules, and build their violation conditions."""
    joined_df = rows
    conditions = {}
    dtypes = dict(rows.dtypes)
    for rule_number, rule in enumerate(dataset.rules, start=1):
        if isinstance(rule, Unique):
            joined_df = lookup(
                joined_df,
                _duplicate_keys(rows, rule, _arrival_struct_sql(dataset), seen),
                rule.columns,
            )
            conditions[rule_number] = _is_duplicate_sql(dataset)
        elif isinstance(rule, References):
            child_field = Field.of(rule.column, dtypes[rule.column])
            joined_df = mark_present(
                joined_df, known_keys[rule], f"_has_parent_{rule_number}"
            )
            conditions[rule_number] = (
                f"_has_parent_{rule_number} IS NULL AND {child_field.filled}"
            )
    return joined_df, conditions


def _duplicate_keys(
    rows: DataFrame, rule: Unique, arrival: str, seen: DataFrame | None
) -> DataFrame:
    """Return the keys in ``rows`` that are duplicated or were ``_seen`` before, with their ``_first_arrival``."""
    key_columns = [identifier(column) for column in rule.columns]
    occurrences = rows.selectExpr(*key_columns, f"{arrival} AS _arrival")
    if seen is not None:
        occurrences = union_all([occurrences, seen.select(*key_columns)])
    agg_exprs = (
        "min(_arrival) AS _first_arrival",
        "count(_arrival) AS _new_copies",
        "count(*) AS _copies",
    )
    return (
        _filter_non_blank(occurrences, rule.columns)
        .groupBy(*key_columns)
        .agg(*map(expr, agg_exprs))
        .filter("_new_copies > 0 AND _copies > 1")
        .selectExpr(*key_columns, "_first_arrival", "_copies > _new_copies AS _seen")
    )
