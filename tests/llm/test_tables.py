import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import create_docs_df
from tests.support import collect_sorted_rows
from tillworks.llm import tables


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_non_broadcast_join_is_exact_with_saturated_prefilter(spark, monkeypatch, how):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(tables, "SCREEN_KEYS", 1)
    docs_df = create_docs_df(
        spark,
        [
            (None, "a"),
            (3, None),
            (4, "b"),
            *((doc_id, f"t{doc_id}") for doc_id in range(-9, 600)),
        ],
    )
    docs_df = docs_df.withColumns(
        {"doc_id": col("doc_id").cast("int"), "block": lit(1), "word_0": lit(2)}
    )
    findings_df = spark.range(0, 450, 3).selectExpr("id AS doc_id", "id * 2 AS finding")
    actual_df = tables.join_findings(docs_df, findings_df, "doc_id", how)
    expected_df = docs_df.join(findings_df, "doc_id", how)
    assert actual_df.dtypes == expected_df.dtypes and collect_sorted_rows(
        actual_df
    ) == collect_sorted_rows(expected_df)


def test_unmatched_rows_skip_the_shuffle(spark, monkeypatch):
    shuffled_row_counts = []
    original_lookup = tables.lookup

    def lookup_spy(left, *args):
        shuffled_row_counts.append(left.count())
        return original_lookup(left, *args)

    monkeypatch.setattr(tables, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(tables, "lookup", lookup_spy)
    docs_df, findings_df = (
        spark.range(0, 100_000, step).toDF("doc_id") for step in (1, 100)
    )
    assert (
        tables.join_findings(docs_df, findings_df, "doc_id", "left_anti").count()
        == 99_000
    )
    assert 1000 <= sum(shuffled_row_counts) < 1500
