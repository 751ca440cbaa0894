import numpy as np
import pytest

from tests.llm.support import (
    edge_case_rows,
    as_multiset,
    corpus,
    generate_text,
    sample_rows,
)
from txnrisk.llm import queries, simhash
from txnrisk.llm.decontamination import Matching, drop_contaminated, find_contamination


def create_benchmark_df(spark, items):
    return spark.createDataFrame(
        [(*item, "x") for item in items], "item_id long, text string, doc_id string"
    )


def collect_matched_item_ids(matches_df):
    return {
        row.doc_id: [match.item_id for match in row.matches]
        for row in matches_df.collect()
        if row.matches
    }


@pytest.mark.parametrize("shard_bytes", [2_000_000, 20_000])
def test_detects_exact_matches_at_any_length_and_offset(spark, shard_bytes):
    items = [
        (size, generate_text(100 + size, size)) for size in [*range(5, 90), 300, 1000]
    ]
    rows = [
        (
            10 * i + offset,
            f"{generate_text(1, offset)} {text} {generate_text(2, offset % 2)}",
        )
        for i, text in items
        for offset in range(10)
    ]
    matches_df = find_contamination(
        corpus(spark, rows),
        create_benchmark_df(spark, items),
        Matching(shard_bytes=shard_bytes),
    )
    assert collect_matched_item_ids(matches_df) == {
        doc_id: [doc_id // 10] for doc_id, _ in rows
    }


def test_detects_edited_copies_but_not_reordered_words_or_fragments(spark):
    items = [(i, generate_text(100 + i, 40 + i % 30)) for i in range(100)]
    rows = []
    for i, text in items:
        words, edit_index = text.split(), i % 40
        edited_words = [
            *words[:edit_index],
            *["Changed"] * (i % 3),
            *words[edit_index + 1 :],
        ]
        rows += [
            (
                i,
                f"{generate_text(i, 50)} {', '.join(edited_words).replace('a', 'A')}! {generate_text(1, 9)}",
            )
        ]
        rows += [
            (1000 + i, " ".join(reversed(words))),
            (2000 + i, f"{' '.join(words[:25])} {generate_text(2, 40)}"),
        ]
    matches_df = find_contamination(
        corpus(spark, rows), create_benchmark_df(spark, items)
    )
    assert collect_matched_item_ids(matches_df) == {i: [i] for i, _ in items}


def test_downweights_shingles_shared_by_many_items(spark):
    instruction = generate_text(1, 60)
    items = [(i, f"{instruction} {generate_text(100 + i, 10)}") for i in range(30)]
    docs = corpus(
        spark, [(1, f"{instruction} {generate_text(2, 10)}"), (2, items[7][1])]
    )
    assert collect_matched_item_ids(
        find_contamination(docs, create_benchmark_df(spark, items))
    ) == {2: [7]}


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark):
    item = generate_text(100, 20)
    clean_rows = edge_case_rows()
    benchmark_df = create_benchmark_df(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "one")]
    )
    docs = corpus(
        spark,
        [
            *clean_rows,
            (50, f"{generate_text(2, 100_000)} {item}"),
            (None, item),
            (None, item),
        ],
    )
    matches_df = find_contamination(docs, benchmark_df)
    assert matches_df.count() == len(clean_rows) + 3 and collect_matched_item_ids(
        matches_df
    ) == {50: [None, 1], None: [None, 1]}
    assert as_multiset(drop_contaminated(docs, benchmark_df).collect()) == as_multiset(
        corpus(spark, clean_rows).collect()
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            corpus(spark, []), create_benchmark_df(spark, [(1, generate_text(1, 20))])
        ).collect()
        == []
    )
    assert find_contamination(
        corpus(spark, [(1, "a")]), create_benchmark_df(spark, [])
    ).collect() == [(1, [])]


def test_contamination_report_on_sample_data(spark, sample_dir):
    items = [row.text for row in queries.read(spark, sample_dir, "benchmark").collect()]
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in sample_rows(sample_dir)
    ]
    report_df = queries.benchmark_contamination(spark, sample_dir)
    assert as_multiset(
        report_df.select("doc_id", "contaminated").collect()
    ) == as_multiset(expected)


@pytest.mark.parametrize("radius", [0, 3, 4, 11])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=50, dtype=np.uint64)
    probes = np.repeat(fingerprints, 100) ^ simhash.votes_to_fingerprints(
        rng.random((5000, 64)) < (radius + 0.5) / 64
    )
    expected = set(
        zip(
            *np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius),
            strict=True,
        )
    )
    assert (
        set(simhash.HammingIndex(fingerprints, radius).search(probes))
        == expected
        != set()
    )
