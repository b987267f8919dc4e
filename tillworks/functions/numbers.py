"""Helpers for amounts, which may be NaN or infinite because the price validation rules allow both."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when


def is_finite(amount: Column | str) -> Column:
    """Check that the amount is neither NaN nor infinite. Spark orders NaN above infinity, so one comparison suffices."""
    return F.abs(amount) < float("inf")


def round_to_cents(amount: Column | str) -> Column:
    """Round half up to two decimals. Used in rankings so that summation order can't break a tie."""
    return F.round(amount, 2)


def sum_where(condition: Column, amount: Column) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, or return 0 if none match."""
    return coalesce(F.sum(when(condition, amount)), lit(0))
