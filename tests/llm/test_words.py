import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import WHITESPACE_TOKEN_PATTERN, lower
from tests.support import collect_sorted_rows
from tillworks.llm.arrays import slice_by_size
from tillworks.llm.tables import deduplicate_by_id
from tillworks.llm.tasks import pack_by_bucket, unpack_fields
from tillworks.llm.words import Words


@given(st.lists(st.none() | st.text("aB é字\t\n\x00\x0b\xa0", max_size=12), max_size=6))
def test_batch_tokenization_matches_per_text_tokenization(texts):
    words = Words.split(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [
        words.tokens[start:end].to_pylist()
        for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [WHITESPACE_TOKEN_PATTERN.findall(lower(text)) for text in texts]


@given(st.lists(st.integers(0, 30)))
def test_slices_cover_input_and_only_singletons_exceed_limit(sizes):
    chunks = [
        sizes[chunk_slice]
        for chunk_slice in slice_by_size(np.array(sizes, np.int64), 20)
    ]
    assert sum(chunks, []) == sizes
    assert all(sum(chunk) <= 20 or len(chunk) == 1 for chunk in chunks)


def test_pack_and_unpack_groups_records_by_bucket():
    packed = pack_by_bucket(np.array([300, 1, 300, 1]), value=np.array([5, 6, 7, 8]))
    assert packed.to_pydict() == {"bucket": [1, 300], "value": [[6, 8], [5, 7]]}
    assert unpack_fields(pa.table(packed), "value")[0].tolist() == [6, 8, 5, 7]


def test_deduplicate_by_id_keeps_max_text(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, "c"), (2, "c"), (None, "d"), (3, None)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    assert collect_sorted_rows(deduplicate_by_id(docs_df)) == [
        (1, "b"),
        (2, "c"),
        (3, None),
    ]
