"""Test operator scalability: bounded group sizes, no unnecessary shuffles, and recovery from executor loss."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from tests.llm.support import as_multiset, corpus, generate_text, overlapping_rows
from tests.support.faults import losing_executors
from txnrisk.llm import queries
from txnrisk.llm.near_duplicates import near_duplicate_groups
from txnrisk.llm.quality import assess_quality
from txnrisk.llm.recompression import remove_repeated_passages
from txnrisk.llm.suffix_dedup import remove_repeated_bytes
from txnrisk.llm.suffix_runs import SuffixRun


def test_results_are_unchanged_by_executor_loss(spark):
    docs_df = corpus(spark, overlapping_rows(1, 200) * 2)

    def run_operators():
        operators = [
            remove_repeated_bytes,
            remove_repeated_passages,
            near_duplicate_groups,
        ]
        with ThreadPoolExecutor(len(operators)) as pool:
            return list(
                pool.map(
                    lambda operator: as_multiset(operator(docs_df).collect()), operators
                )
            )

    baseline = run_operators()
    with losing_executors(spark) as losses:
        assert run_operators() == baseline
    assert losses


def test_results_do_not_depend_on_arrow_batch_size(spark):
    def run_operator(session, operator):
        return as_multiset(
            operator(corpus(session, overlapping_rows(1, 100) * 2)).collect()
        )

    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "500")
    operators = [
        remove_repeated_bytes,
        remove_repeated_passages,
        near_duplicate_groups,
        assess_quality,
    ]
    with ThreadPoolExecutor(2 * len(operators)) as pool:
        baseline, small_batch_results = (
            pool.map(partial(run_operator, session), operators)
            for session in (spark, small_batch_session)
        )
        assert list(baseline) == list(small_batch_results)


def test_duplicate_suffixes_are_pruned_before_merge(spark, monkeypatch):
    def merge_with_size_limit(merge, length, payloads):
        run = merge(length, payloads)
        if len(run) > 500:
            raise MemoryError(f"{len(run)} suffixes in one task")
        return run

    class SizeLimitedSuffixRun(SuffixRun):
        merge = staticmethod(partial(merge_with_size_limit, SuffixRun.merge))

    monkeypatch.setattr("txnrisk.llm.suffix_dedup.SuffixRun", SizeLimitedSuffixRun)
    text = generate_text(1, 50)
    deduped_df = remove_repeated_bytes(
        corpus(spark, [(doc_id, text) for doc_id in range(20_000)])
    )
    assert deduped_df.filter("length(kept) > 0").select("doc_id").collect() == [(0,)]


@pytest.mark.parametrize(
    "query",
    [queries.page_texts, queries.benchmark_contamination, queries.toxicity_scores],
)
def test_row_wise_operators_have_no_shuffle_and_one_python_eval(
    spark, sample_dir, capsys, query
):
    query(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
