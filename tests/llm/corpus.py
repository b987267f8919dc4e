"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq

WHITESPACE_TOKEN_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row size count bucket key doc matches n_words contaminated root column family spans terms text_hash copies "
    "start length ids offset rank score grade expected_severity positions repeats component_id held_out sentences "
    "replacements original found graded states"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "solo",
    "Ünï 字 😀 İ x",
    "a\x00b c\x1fd",
    "trailing  \n\n spaces  ",
]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def random_words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def create_docs_df(spark, rows, add_conflicting_columns: bool = True):
    """Build a DataFrame from (id, text) tuples or plain texts, with optional extra columns to test name collisions."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    docs = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3), "doc_id long, text string"
    )
    return docs.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in [*CONFLICTING_COLUMNS, "odd.name"]
            if add_conflicting_columns
        ),
    )


def collect_by_id(df, key_column: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key_column] for row in rows}) == len(rows)
    return {row[key_column]: row for row in rows}


def stored(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(Path(data_dir, f"{table}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )
