import hashlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import support
from tests.llm.support import (
    edge_case_rows,
    as_multiset,
    corpus,
    generate_text,
    overlapping_rows,
    words_of,
)
from txnrisk.llm import exchange, queries, recompression
from txnrisk.llm.exchange import ShufflePlan
from txnrisk.llm.recompression import (
    compute_core_hashes,
    iter_levels,
    remove_repeated_passages,
    partition_alphabet,
)
from txnrisk.llm.texts import Texts


def brute_force_passage_dedup(rows, window):
    texts = [(doc_id, tuple(words_of(text))) for doc_id, text in rows]
    return [
        (
            doc_id,
            len(words),
            support.as_spans(removed),
            " ".join(w for pos, w in enumerate(words) if pos not in removed),
        )
        for (doc_id, words), removed in zip(
            texts, support.repeated_positions(texts, window), strict=True
        )
    ]


def test_edge_cases_match_brute_force(spark):
    rows = edge_case_rows()
    assert as_multiset(
        remove_repeated_passages(corpus(spark, rows)).collect()
    ) == as_multiset(brute_force_passage_dedup(rows, 13))


@pytest.mark.parametrize(
    ("window", "route"), [(1, None), (13, ShufflePlan(2, hops=2)), (30, None)]
)
def test_every_plan_matches_brute_force(spark, window, route):
    rows = overlapping_rows(window, 150)
    deduped_df = remove_repeated_passages(corpus(spark, rows), window, route=route)
    assert as_multiset(deduped_df.collect()) == as_multiset(
        brute_force_passage_dedup(rows, window)
    )


def test_minimum_duplicate_length_is_thirteen_words(spark):
    words = generate_text(1, 40).split()
    rows = [
        (1, " ".join(words)),
        (2, "\n".join(["A", *words[:13], "B"])),
        (3, " ".join(["C", *words[20:32], "D"])),
    ]
    deduped_texts = {
        row.doc_id: row.text
        for row in remove_repeated_passages(corpus(spark, rows)).collect()
    }
    assert deduped_texts == {1: rows[0][1], 2: "A B", 3: rows[2][1]}


def test_span_joins_do_not_shuffle_texts(spark, monkeypatch, capsys):
    def find_spans_spy(df, *args):
        captured_dfs.append(df)
        return exchange.find_spans(df, *args)

    captured_dfs = []
    rows = overlapping_rows(3, 100)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "37")
    monkeypatch.setattr(recompression, "find_spans", find_spans_spy)
    deduped_df = remove_repeated_passages(corpus(session, rows))
    for joined_df in (captured_dfs[-1], deduped_df):
        joined_df.explain()
        plan_above_scan, text_scan, *_ = capsys.readouterr().out.split("FileScan")
        assert "SortMergeJoin" in plan_above_scan and "Exchange" not in plan_above_scan
        assert "text#" in text_scan.splitlines()[0]
    assert as_multiset(deduped_df.collect()) == as_multiset(
        brute_force_passage_dedup(rows, 13)
    )
    assert not session.catalog.listTables(pattern="bucketed_*")


@pytest.mark.parametrize("copies", [1, 2])
def test_wave_shuffle_bytes_per_word_are_bounded_regardless_of_duplication(
    spark, monkeypatch, copies
):
    bytes_sent = spark.sparkContext.accumulator(0)
    cumulative_bytes = [0]
    original_store = exchange.store

    class ByteCountingShufflePlan(ShufflePlan):
        def send(self, records, hop, source):
            blocks = ShufflePlan.send(self, records, hop, source)
            if not isinstance(records, exchange.Spans):
                bytes_sent.add(blocks["payload"].nbytes)
            return blocks

    def store_spy(wave):
        stored = original_store(wave)
        cumulative_bytes.append(bytes_sent.value)
        return stored

    monkeypatch.setattr(exchange, "store", store_spy)
    rows = list(enumerate([generate_text(seed, 500) for seed in range(100)] * copies))
    deduped_df = remove_repeated_passages(
        corpus(spark, rows), route=ByteCountingShufflePlan(5)
    )
    assert as_multiset(deduped_df.collect()) == as_multiset(
        brute_force_passage_dedup(rows, 13)
    )
    assert 0 < np.diff(cumulative_bytes).max() < 6.5 * 500 * len(rows)


def test_core_hash_collisions_do_not_change_results(spark, monkeypatch):
    def cores_with_truncated_hashes(
        batches, original_cores=recompression._cores, **kwargs
    ):
        for columns in original_cores(batches, **kwargs):
            columns[0] &= 2**38 - 1
            yield columns

    monkeypatch.setattr(recompression, "_cores", cores_with_truncated_hashes)
    rows = overlapping_rows(4, 100)
    assert as_multiset(
        remove_repeated_passages(corpus(spark, rows)).collect()
    ) == as_multiset(brute_force_passage_dedup(rows, 13))


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_passages(corpus(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = [
        (
            doc_id,
            word_count,
            word_count - len(words_of(deduped)),
            hashlib.sha256(deduped.encode()).hexdigest(),
        )
        for doc_id, word_count, _, deduped in brute_force_passage_dedup(
            support.sample_rows(sample_dir), 13
        )
    ]
    assert as_multiset(
        queries.repeated_passages(spark, sample_dir).collect()
    ) == as_multiset(expected)


@pytest.mark.parametrize("seed", range(20))
def test_equal_windows_have_equal_core_hashes_regardless_of_context(seed):
    texts = [text for _, text in overlapping_rows(seed, 200)]
    window = 2 + seed
    splits = np.random.default_rng(seed).random((4, 128)) < 0.5
    core_hashes = compute_core_hashes(Texts.of(pa.array(texts)).words(), splits, window)
    windows = [
        tuple(w[start : start + window])
        for w in map(words_of, texts)
        for start in range(len(w) - window + 1)
    ]
    assert (
        len(set(zip(windows, core_hashes, strict=True)))
        == len(set(windows))
        < len(windows)
    )


def test_periodic_text_compresses_to_one_symbol():
    words = Texts.of(pa.array(["tick tick tock " * 100])).words()
    *_, runs = iter_levels(words, [])
    pair_counts = np.zeros((128, 128), np.int64)
    np.add.at(pair_counts, (runs.classes()[:-1], runs.classes()[1:]), 1)
    assert [
        len(level.names)
        for level in iter_levels(words, [partition_alphabet(pair_counts)])
    ] == [300, 200, 100, 1]
