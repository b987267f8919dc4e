import pytest

from tests.support import assert_same_table, duckdb_table
from tillworks.llm.crosscheck import load_query_sql
from tillworks.llm.decontamination import benchmark_contamination
from tillworks.llm.jaccard import near_copy_groups
from tillworks.llm.search import nearest_embeddings
from tillworks.llm.substrings import repeated_passages


@pytest.mark.parametrize(
    "query",
    [benchmark_contamination, near_copy_groups, repeated_passages, nearest_embeddings],
)
def test_query_matches_reference_sql(spark, small_shop, query):
    assert_same_table(
        query(spark, small_shop).toArrow(),
        duckdb_table(small_shop, load_query_sql(query)),
    )
