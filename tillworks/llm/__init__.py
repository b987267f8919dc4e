"""Operators that prepare a text corpus for training a language model. Nothing else in tillworks depends on them.

All operators handle edge cases the same way. Null text is treated as an empty string, and an empty table yields an
empty result. Unused input columns have no effect, and are overwritten if they share a name with an output column.
Row-level operators return a result for every row, including duplicates and rows without an ID. Cross-row operators
first deduplicate their input with ``tables.deduplicate_by_id``.
"""
