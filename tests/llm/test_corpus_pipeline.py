"""The password in this file is synthetic test data."""

import pytest

import corpus_pipeline
from tests.llm.corpus import generate_prose
from tests.support import as_multiset, make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = generate_prose(100, 40)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    texts = [
        generate_prose(10),
        "too short",
        generate_prose(10).title(),
        f"{generate_prose(11)} {BENCHMARK_ITEM}",
        f"{generate_prose(12)} password: hunter22",
        None,
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "en", None, text and len(text))
        for doc_id, text in enumerate(texts)
    ]
    make_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    benchmark_df = make_df(spark, "item_id bigint, text string", [(0, BENCHMARK_ITEM)])
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, data_dir, library):
    rows = corpus_pipeline.run(spark, data_dir).collect()
    expected_texts = {
        0: generate_prose(10),
        4: f"{generate_prose(12)} password: [SECRET]",
    }
    expected = [
        (doc_id, *library.encode(text).ids) for doc_id, text in expected_texts.items()
    ]
    assert as_multiset((row.doc_id, *row.ids) for row in rows) == as_multiset(expected)


def test_mask_secrets_preserves_schema_and_updates_n_chars(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    masked_df = corpus_pipeline.mask_secrets(spark, docs, data_dir)
    assert masked_df.dtypes == docs.dtypes
    assert masked_df.filter("n_chars IS DISTINCT FROM length(text)").isEmpty()


@pytest.mark.parametrize("number, rows_left", list(enumerate([6, 8, 12, 12, 12])))
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, data_dir, odd_docs, no_docs, number, rows_left
):
    _, stage = corpus_pipeline.STAGES[number]
    result_df = stage(spark, odd_docs, data_dir)
    assert len(result_df.collect()) == rows_left
    assert (
        stage is corpus_pipeline.encode_documents or result_df.dtypes == odd_docs.dtypes
    )
    assert stage(spark, no_docs, data_dir).collect() == []
