"""Tests for the corpus pipeline. The toxic text and email address are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.support import edge_case_rows, as_multiset, corpus, generate_text
from txnrisk.llm.corpus import store


def write_corpus_tables(spark, data_dir, rows, labels):
    corpus(spark, rows).selectExpr("*", "length(text) AS n_chars").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(1, generate_text(999, 30))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_applies_expected_changes_with_edge_case_rows(spark, tmp_path):
    toxic_rows = [
        (i, f"{generate_text(i, 20)} you nincompoop {generate_text(1000 + i, 20)}")
        for i in range(100, 140)
    ]
    clean_rows = [(i, generate_text(i, 100)) for i in range(200, 300)]
    near_dup_row = (400, f"{clean_rows[0][1]} too")
    contaminated_row = (401, f"{generate_text(401, 50)} {generate_text(999, 30)}")
    email_row = (402, "to a@example.org")
    rows = [
        *toxic_rows,
        *clean_rows,
        near_dup_row,
        contaminated_row,
        email_row,
        *edge_case_rows(),
    ]
    data_dir = write_corpus_tables(
        spark, tmp_path, rows, [(i, int(i < 200)) for i, _ in toxic_rows + clean_rows]
    )

    docs, stage_diffs = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = store(stage(spark, docs, data_dir))
        assert (
            result_df.dtypes == docs.dtypes
            and result_df.filter("NOT n_chars <=> length(text)").isEmpty()
        )
        before, after = (
            as_multiset(df.select("doc_id", "text").collect())
            for df in (docs, result_df)
        )
        docs = result_df
        stage_diffs.append((before - after, after - before))
    assert stage_diffs == [
        (as_multiset(toxic_rows), as_multiset([])),
        (
            as_multiset([near_dup_row, (7, generate_text(1, 60)), (13, "ONE")]),
            as_multiset([]),
        ),
        (as_multiset([contaminated_row]), as_multiset([])),
        (as_multiset([email_row]), as_multiset([(402, "to <EMAIL>")])),
    ]
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert packed_df.filter("length(ids) != 4 * length").isEmpty()
    assert as_multiset(
        packed_df.filter("start = 0").select("doc_id").collect()
    ) == as_multiset(docs.select("doc_id").collect())


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_corpus_and_empty_text(spark, tmp_path, rows):
    packed_df = corpus_pipeline.run(
        spark, write_corpus_tables(spark, tmp_path, rows, [(1, 0), (2, 1)])
    )
    assert sorted(packed_df.select("doc_id", "length").collect()) == [
        (doc_id, 1) for doc_id, _ in rows
    ]
