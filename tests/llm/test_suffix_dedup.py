import hashlib
import os

import numpy as np
import pytest

from tests.llm.support import (
    as_spans,
    edge_case_rows,
    as_multiset,
    corpus,
    generate_text,
    repeated_positions,
    sample_rows,
    overlapping_rows,
)
from txnrisk.llm import queries
from txnrisk.llm.exchange import ShufflePlan, plan_shuffle
from txnrisk.llm.loser_trees import as_strings, merge_runs, adjacent_prefix_lengths
from txnrisk.llm.suffix_dedup import remove_repeated_bytes


def brute_force_byte_dedup(rows, min_length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    return [
        (
            doc_id,
            len(text),
            as_spans(removed),
            bytes(byte for pos, byte in enumerate(text) if pos not in removed),
        )
        for (doc_id, text), removed in zip(
            texts, repeated_positions(texts, min_length), strict=True
        )
    ]


def test_edge_cases_match_brute_force(spark):
    rows = edge_case_rows()
    assert as_multiset(
        remove_repeated_bytes(corpus(spark, rows)).collect()
    ) == as_multiset(brute_force_byte_dedup(rows, 50))


@pytest.mark.parametrize(
    ("length", "plan"),
    [
        (17, {}),
        (50, {}),
        (30, {"route": ShufflePlan(3, hops=2)}),
        (30, {"crowded_above": 2, "sample_share": 1.0}),
    ],
    ids=["shortest", "usual", "two hops", "crowded heads"],
)
def test_every_plan_matches_brute_force(spark, length, plan):
    rows = overlapping_rows(length, 150)
    deduped_df = remove_repeated_bytes(corpus(spark, rows), length, **plan)
    assert as_multiset(deduped_df.collect()) == as_multiset(
        brute_force_byte_dedup(rows, length)
    )


def test_periodic_texts_match_brute_force(spark):
    rows = [(doc_id, text * 30) for doc_id, text in overlapping_rows(2)] + [
        (1, "-" * 300_000),
        (2, "a" + "-" * 200_000),
    ]
    assert as_multiset(
        remove_repeated_bytes(corpus(spark, rows), 20).collect()
    ) == as_multiset(brute_force_byte_dedup(rows, 20))


def test_minimum_duplicate_length_is_fifty_bytes(spark):
    text = generate_text(1, 30).encode("ascii", "ignore").decode()
    rows = [
        (1, text),
        (2, f"#{text[5:55]}#"),
        (3, f"#{text[60:109]}%"),
        (4, text[:25]),
        (5, text[25:50]),
    ]
    removed = {
        row.doc_id: row.removed
        for row in remove_repeated_bytes(corpus(spark, rows, 1)).collect()
    }
    assert removed == {1: [], 2: [(1, 51)], 3: [], 4: [], 5: []}


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_bytes(corpus(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = [
        (
            doc_id,
            byte_count,
            byte_count - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, byte_count, spans, deduped in brute_force_byte_dedup(
            sample_rows(sample_dir), 50
        )
    ]
    assert as_multiset(
        queries.repeated_bytes(spark, sample_dir).collect()
    ) == as_multiset(expected)


@pytest.mark.parametrize(
    ("runs", "longest"), [(1, 1), (1, 900), (2, 50), (37, 200), (700, 3)]
)
def test_loser_tree_merge_returns_sort_order_and_common_prefix_lengths(runs, longest):
    rng = np.random.default_rng(runs)
    parts = [
        rng.integers(0, 2, (rng.integers(longest) + 1, 10), np.uint8)
        for _ in range(runs)
    ]
    parts = [part[np.argsort(as_strings(part))] for part in parts]
    rows = np.vstack(parts)
    run_ids = np.repeat(range(runs), list(map(len, parts)))
    order, prefix_lengths = merge_runs(
        rows, np.hstack([adjacent_prefix_lengths(part) for part in parts]), run_ids
    )
    expected = sorted(row.tobytes() for row in rows)
    assert sorted(order) == list(range(len(rows)))
    assert [row.tobytes() for row in rows[order]] == expected
    assert list(prefix_lengths) == [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *expected], expected, strict=False)
    ]


def test_large_corpus_uses_more_hops_instead_of_smaller_shuffle_blocks(spark):
    assert plan_shuffle(spark, 1000) == ShufflePlan(1000, 1)
    shuffle_plan = plan_shuffle(spark, 25_000_000)
    assert shuffle_plan.hops == 3 and shuffle_plan.fan_out**3 >= 25_000_000
