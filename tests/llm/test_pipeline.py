import struct
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_docs_df,
    random_words,
    stored,
)
from tests.llm.test_packing import TOKENIZER
from tillworks.scratch import materialize


def test_each_stage_handles_its_target_rows_and_preserves_edge_case_texts(
    spark, medium_shop
):
    base_words, (benchmark_text,) = (
        random_words(1, 200),
        stored(medium_shop, "benchmark", "text")[0],
    )
    clean_texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, " ".join(base_words), " ".join(random_words(2, 30_000))]
        )
    )
    # The toxic text and the email address are synthetic test data.
    dirty_texts = {
        101: "stupid worthless idiot clown",
        102: " ".join(base_words[5:]),
        103: benchmark_text,
        104: "Mail ada@example.org",
    }
    docs = create_docs_df(
        spark,
        [*clean_texts.items(), *dirty_texts.items(), (3, "solo"), (None, "no id")],
    )
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    input_dtypes, dropped_ids = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, medium_shop))
        assert output_df.dtypes == input_dtypes
        dropped_ids.append(
            {
                row.doc_id
                for row in docs.select("doc_id")
                .exceptAll(output_df.select("doc_id"))
                .collect()
            }
        )
        docs = output_df
    assert dropped_ids == [{101}, {102, 3, None}, {103}, set()]
    assert collect_by_id(docs)[104].n_chars == len("Mail [EMAIL]")

    token_ids_by_doc = defaultdict(list)
    for chunk in (
        corpus_pipeline.pack(spark, docs, medium_shop).orderBy("start").collect()
    ):
        token_ids_by_doc[chunk.doc_id] += struct.unpack(f"<{chunk.length}I", chunk.ids)
    expected = {
        **{doc_id: text or "" for doc_id, text in clean_texts.items()},
        104: "Mail [EMAIL]",
    }
    assert {
        doc_id: TOKENIZER.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == expected


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_produces_empty_output(spark, small_shop, name, stage):
    assert stage(spark, create_docs_df(spark, []), small_shop).collect() == []


def test_end_to_end_run_keeps_most_documents_and_removes_duplicates(spark, small_shop):
    texts = dict(stored(small_shop, "documents", "doc_id", "text"))
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, small_shop).collect()
    }
    assert (
        0.7 * len(texts)
        < len(packed_ids)
        == len({texts[doc_id] for doc_id in packed_ids})
        < len(texts)
    )
