import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    edge_case_rows,
    as_multiset,
    corpus,
    lower_ascii,
    generate_text,
    rank_of,
    sample_rows,
    words_of,
)
from txnrisk.llm import queries
from txnrisk.llm.minhash import Similarity
from txnrisk.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from txnrisk.llm.texts import Texts


def get_shingles(text):
    words = words_of(lower_ascii(text))
    return {
        " ".join(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_near_duplicates(rows, threshold_pct):
    shingle_sets, labels, inverted_index = (
        [get_shingles(text) for _, text in rows],
        list(range(len(rows))),
        defaultdict(list),
    )
    for row_index, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(row_index)
    for a, b in {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }:
        if labels[a] != labels[b] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold_pct * len(shingle_sets[a] | shingle_sets[b]):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    min_doc_ids = {
        group: min(
            (row[0] for row, label in zip(rows, labels, strict=True) if label == group),
            key=rank_of,
        )
        for group in set(labels)
    }
    return [
        (row[0], len(shingle_set), min_doc_ids[group], row[0] == min_doc_ids[group])
        for row, shingle_set, group in zip(rows, shingle_sets, labels, strict=True)
    ]


def family(seed, num_variants):
    """Generate texts by editing a few words of an earlier text, so many pairs fall near the similarity threshold."""
    rng = random.Random(seed)
    texts = [generate_text(seed, 150).split()]
    for _ in range(num_variants):
        words = list(rng.choice(texts[: rng.choice([1, 5, num_variants])]))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(["this", "that"])
        texts.append(words)
    return list(
        zip(
            rng.sample(range(10 * num_variants), len(texts)),
            map(" ".join, texts),
            strict=True,
        )
    )


def test_edge_case_rows_match_brute_force(spark):
    rows = edge_case_rows()
    assert as_multiset(
        near_duplicate_groups(corpus(spark, rows)).collect()
    ) == as_multiset(brute_force_near_duplicates(rows, 80))


@pytest.mark.parametrize("tile_shingles", [1_000_000, 8_000])
def test_large_loosely_connected_cluster_matches_brute_force(spark, tile_shingles):
    rows = family(1, 400)
    groups_df = near_duplicate_groups(
        corpus(spark, rows), Similarity(0.85), tile_shingles
    )
    assert as_multiset(groups_df.collect()) == as_multiset(
        brute_force_near_duplicates(rows, 85)
    )


def test_similarity_threshold_is_inclusive(spark):
    words_a = generate_text(1, 104).split()
    words_b = generate_text(2, 104).split()
    rows = list(
        enumerate(map(" ".join, [words_a, words_a[:89], words_b, words_b[:88]]))
    )
    groups_df = near_duplicate_groups(corpus(spark, rows), Similarity(0.85))
    assert sorted(groups_df.collect()) == [
        (0, 100, 0, True),
        (1, 85, 0, False),
        (2, 100, 2, True),
        (3, 84, 3, True),
    ]


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (3, text),
        (3, text),
        (4, f"{text} more"),
        (None, text),
        (4, other_text),
        (6, None),
        (7, None),
        (None, ""),
    ]
    docs = corpus(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected_df = corpus(
        spark, [(3, text), (4, other_text), (6, None), (7, None), (None, "")]
    )
    assert as_multiset(deduplicated_df.collect()) == as_multiset(expected_df.collect())


def test_handles_empty_corpus(spark):
    assert near_duplicate_groups(corpus(spark, [])).collect() == []


def test_near_duplicate_report_on_sample_data(spark, sample_dir):
    expected = brute_force_near_duplicates(sample_rows(sample_dir), 85)
    assert as_multiset(
        queries.near_duplicate_components(spark, sample_dir).collect()
    ) == as_multiset(expected)


@pytest.mark.parametrize(("shared", "survivors"), [(85, 300), (55, 0)])
def test_sequential_test_keeps_similar_pairs_and_prunes_dissimilar_pairs(
    shared, survivors
):
    config = Similarity(0.85)
    texts = [generate_text(seed, 104).split() for seed in range(300)]
    batches = (
        Texts.of(pa.array([" ".join(words[: size + 4]) for words in texts]))
        for size in (100, shared)
    )
    full_signatures, prefix_signatures = (
        config.signatures(*config.shingle_sets(batch)) for batch in batches
    )
    assert np.mean(full_signatures == prefix_signatures) == pytest.approx(
        shared / 100, abs=0.01
    )
    assert len(config.survivors(full_signatures, prefix_signatures)) == survivors
