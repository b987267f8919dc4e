"""Spark SQL quoting and escaping, for rule conditions and statements that can't be parameterized."""

import re


def identifier(name: str) -> str:
    """Quote an identifier, preserving any dots or backticks that came from a file header."""
    if "${" in name:
        raise ValueError(f"Spark would read a variable into the name {name!r}")
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float) -> str:
    """Format a string or number as a SQL literal. Also escapes ``${...}``, which Spark substitutes even in quotes."""
    if isinstance(value, str):
        return "'" + re.sub(r"[\\']|(?<=\$)\{", r"\\\g<0>", value) + "'"
    return f"double('{value}')" if isinstance(value, float) else str(int(value))
