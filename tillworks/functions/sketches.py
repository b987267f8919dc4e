"""Distinct-count sketches with a fixed precision, so that any two stored sketches can be merged."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg

_LOG2_REGISTERS = 14


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate values into a HyperLogLog sketch of at most 16 KiB, with a standard error of about 0.8%."""
    return hll_sketch_agg(column, _LOG2_REGISTERS)
