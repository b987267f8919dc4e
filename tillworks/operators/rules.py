"""Declarative validation rules, and dataset definitions made up of columns and an ordered list of rules."""

import re
from collections.abc import Mapping
from dataclasses import KW_ONLY, dataclass, replace

from tillworks.functions.parsing import SUPPORTED_TYPES
from tillworks.functions.sql import identifier, literal

# Arrival order is by load date folder, then by position in upload order.
ARRIVAL_COLUMNS = ("load_date", "line_id")


@dataclass(frozen=True)
class Field:
    """SQL expressions for a field's raw value, parsed value and non-blank check."""

    raw: str
    value: str
    filled: str

    @classmethod
    def of(
        cls, column: str, dtype: str = "string", parsed_col: str | None = None
    ) -> "Field":
        """Build a field for a column of type ``dtype``, taking the parsed value from ``parsed_col`` if given."""
        raw = identifier(column)
        not_blank = f"trim({raw}) != ''" if dtype == "string" else f"{raw} IS NOT NULL"
        return cls(raw, identifier(parsed_col or column), not_blank)


@dataclass(frozen=True)
class Rule:
    """Base class for row validation rules. ``message`` overrides the default rejection reason."""

    _: KW_ONLY
    message: str | None = None

    @property
    def reason(self) -> str:
        return self.message or self.standard_reason()

    def standard_reason(self) -> str:
        raise NotImplementedError


@dataclass(frozen=True)
class FieldRule(Rule):
    """A rule that validates a single field."""

    column: str

    def broken(self, field: Field) -> str:
        """Return a SQL predicate that is true when the field violates the rule. A null result counts as passing."""
        raise NotImplementedError


@dataclass(frozen=True)
class NotBlank(FieldRule):
    def standard_reason(self) -> str:
        return f"{self.column} is null or blank"

    def broken(self, field: Field) -> str:
        return f"({field.filled}) IS NOT TRUE"


@dataclass(frozen=True)
class Parses(FieldRule):
    """Non-blank values must parse as ``int``, ``double`` or ``date``, which becomes the staged type."""

    type: str

    def __post_init__(self):
        if self.type not in SUPPORTED_TYPES:
            raise ValueError(
                f"Unknown type {self.type!r}; choose from {SUPPORTED_TYPES}"
            )

    def standard_reason(self) -> str:
        if self.type == "date":
            return f"{self.column} format invalid, expected yyyy-MM-dd"
        return f"invalid {self.column} data type"

    def broken(self, field: Field) -> str:
        return f"{field.value} IS NULL AND {field.filled}"


@dataclass(frozen=True)
class Positive(FieldRule):
    """Values must be greater than 0. NaN and infinity pass; add ``Finite`` to reject them."""

    def standard_reason(self) -> str:
        return f"{self.column} must be greater than 0"

    def broken(self, field: Field) -> str:
        return f"{field.value} <= 0"


@dataclass(frozen=True)
class Finite(FieldRule):
    def standard_reason(self) -> str:
        return f"{self.column} must be finite"

    def broken(self, field: Field) -> str:
        return f"abs({field.value}) >= double('infinity')"


@dataclass(frozen=True)
class Between(FieldRule):
    """Values must be within the inclusive bounds. Specify dates as ``yyyy-MM-dd`` strings."""

    low: float | str
    high: float | str

    def standard_reason(self) -> str:
        return f"{self.column} must be between {self.low} and {self.high}"

    def broken(self, field: Field) -> str:
        return f"{field.value} NOT BETWEEN {literal(self.low)} AND {literal(self.high)}"


@dataclass(frozen=True)
class Recent(FieldRule):
    """The date must be on the row's load date or at most ``days`` days before it."""

    days: int

    def standard_reason(self) -> str:
        return f"{self.column} must be within {self.days} days before load_date"

    def broken(self, field: Field) -> str:
        return (
            f"datediff(load_date, {field.value}) NOT BETWEEN 0 AND {literal(self.days)}"
        )


@dataclass(frozen=True)
class Matches(FieldRule):
    """Non-blank values must fully match the regular expression."""

    pattern: str

    def standard_reason(self) -> str:
        return f"{self.column} has an unexpected form"

    def broken(self, field: Field) -> str:
        anchored_pattern = literal(rf"\A(?:{self.pattern})\z")
        return f"{field.filled} AND {field.raw} NOT RLIKE {anchored_pattern}"


@dataclass(frozen=True)
class OneOf(FieldRule):
    """Non-blank values must be one of the allowed ``values``."""

    values: tuple[str, ...]

    def standard_reason(self) -> str:
        return f"{self.column} is not an allowed value"

    def broken(self, field: Field) -> str:
        return f"{field.filled} AND {field.raw} NOT IN ({', '.join(map(literal, self.values))})"


@dataclass(frozen=True)
class Unique(Rule):
    """Unique key constraint: only the first row to arrive per key may pass, even if another rule rejects that row."""

    columns: tuple[str, ...]

    def standard_reason(self) -> str:
        return f"duplicate {', '.join(self.columns)}"


@dataclass(frozen=True)
class References(Rule):
    """Foreign key constraint: non-blank values must exist in the parent column, which defaults to the same name."""

    column: str
    parent: str
    parent_column: str | None = None

    def standard_reason(self) -> str:
        return f"invalid {self.column} foreign key"


RULE_KINDS = {
    "not_blank": NotBlank,
    "parses": Parses,
    "positive": Positive,
    "finite": Finite,
    "between": Between,
    "recent": Recent,
    "matches": Matches,
    "one_of": OneOf,
    "unique": Unique,
    "references": References,
}


def _lists_to_tuples(declaration: Mapping) -> dict:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in declaration.items()
    }


def declared_rule(declaration: Mapping) -> Rule:
    """Build a rule from a JSON declaration such as ``{"rule": "positive", "column": "price"}``."""
    kwargs = _lists_to_tuples(declaration)
    kind = kwargs.pop("rule", None)
    if kind not in RULE_KINDS:
        raise ValueError(f"Unknown rule {kind!r}; choose from {sorted(RULE_KINDS)}")
    return RULE_KINDS[kind](**kwargs)


@dataclass(frozen=True)
class Dataset:
    """A dataset's expected columns and ordered rules. ``arrival`` defines the row order (ascending, nulls last)."""

    name: str
    columns: tuple[str, ...]
    rules: tuple[Rule, ...]
    optional: tuple[str, ...] = ()
    arrival: tuple[str, ...] = ARRIVAL_COLUMNS

    def __post_init__(self):
        if not re.fullmatch(r"\w[\w-]*", self.name):
            raise ValueError(
                f"A dataset's name becomes a folder name, so it can't be {self.name!r}"
            )
        if sum(isinstance(rule, Unique) for rule in self.rules) > 1:
            raise ValueError(f"{self.name} declares more than one key")

    @classmethod
    def declared(cls, declaration: Mapping) -> "Dataset":
        """Build a dataset from a JSON declaration whose keys match the fields of this class."""
        rules = tuple(declared_rule(rule) for rule in declaration["rules"])
        return cls(**{**_lists_to_tuples(declaration), "rules": rules})

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(column for column in self.columns if column not in self.optional)

    @property
    def unique(self) -> Unique | None:
        return next((rule for rule in self.rules if isinstance(rule, Unique)), None)

    @property
    def id_column(self) -> str:
        """The name of the key column. Requires a single-column unique key."""
        (column,) = self.unique.columns
        return column

    @property
    def field_rules(self) -> list[FieldRule]:
        return [rule for rule in self.rules if isinstance(rule, FieldRule)]

    @property
    def references(self) -> list[References]:
        return [rule for rule in self.rules if isinstance(rule, References)]

    @property
    def types(self) -> dict[str, str]:
        """The staged type of each parsed column."""
        return {
            rule.column: rule.type for rule in self.rules if isinstance(rule, Parses)
        }

    def with_rules(self, *rules: Rule) -> "Dataset":
        """Return a copy of this dataset with ``rules`` appended."""
        return replace(self, rules=self.rules + rules)

    def allowing_duplicates(self) -> "Dataset":
        return replace(
            self, rules=tuple(rule for rule in self.rules if rule is not self.unique)
        )

    def without_references(self) -> "Dataset":
        return replace(
            self,
            rules=tuple(
                rule for rule in self.rules if not isinstance(rule, References)
            ),
        )
