"""Tests that each pipeline stage removes exactly the documents it targets. The low-quality texts are synthetic."""

import pytest

import corpus_pipeline
from feedwright.llm.token_shards import TokenShards
from feedwright.scratch import written_out
from tests.llm.samples import documents, generate_text


def write_pipeline_inputs(spark, data_dir, docs_df, labels, benchmark_items):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, tokenizer):
    texts = {doc_id: generate_text(doc_id, 1500 + 10 * doc_id) for doc_id in range(60)}
    texts |= {doc_id: f"BUY{doc_id}!! ### " * doc_id for doc_id in range(60, 90)}
    texts |= {
        100: texts[1],
        101: texts[2] + " Mo.",
        102: f"{generate_text(102, 1600)} {generate_text(999, 18)}",
    }
    docs_df = documents(
        spark, [(doc_id, text, f"s{doc_id % 3}") for doc_id, text in texts.items()]
    )
    data_dir = write_pipeline_inputs(
        spark,
        tmp_path,
        docs_df,
        [(doc_id, int(doc_id < 60)) for doc_id in range(90)],
        [(1, generate_text(999, 18))],
    )

    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = written_out(stage(spark, docs_df, data_dir), name)
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert ids_by_stage[:3] == [
        [*range(60), 100, 101, 102],
        [*range(60), 102],
        [*range(60)],
    ]
    assert len(set(ids_by_stage[3])) < 60 and len(set(ids_by_stage[3])) < len(
        ids_by_stage[3]
    )

    output_rows = corpus_pipeline.run(spark, data_dir).orderBy("start").collect()
    assert [row.doc_id for row in output_rows] == ids_by_stage[3]
    stored_docs = TokenShards(spark, output_rows[0].folder).documents().collect()
    assert all(
        tokenizer.decode(row.ids[:-1]) == texts[row.doc_id] for row in stored_docs
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_preserve_schema_and_values_of_edge_case_rows(
    spark, tmp_path, odd_documents, stage
):
    data_dir = write_pipeline_inputs(
        spark,
        tmp_path,
        odd_documents,
        [(5, 1), (6, 1), (None, 0), (7, None)],
        [(1, "one")],
    )
    result_df = stage(spark, odd_documents, data_dir)
    assert result_df.dtypes == odd_documents.dtypes
    assert set() < set(result_df.collect()) <= set(odd_documents.collect())


def test_quality_filter_keeps_all_documents_without_labels(
    spark, tmp_path, odd_documents
):
    data_dir = write_pipeline_inputs(spark, tmp_path, odd_documents, [], [])
    assert (
        corpus_pipeline.keep_good_quality(spark, odd_documents, data_dir).count()
        == odd_documents.count()
    )


def test_empty_tables(spark, tmp_path, no_documents):
    assert corpus_pipeline.run(
        spark, write_pipeline_inputs(spark, tmp_path, no_documents, [], [])
    ).isEmpty()
