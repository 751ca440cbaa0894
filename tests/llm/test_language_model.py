import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

from tests.llm.support import (
    edge_case_rows,
    corpus,
    lower_ascii,
    generate_text,
    rank_of,
    sample_rows,
    words_of,
)
from txnrisk.llm import queries
from txnrisk.llm.language_model import (
    ModelConfig,
    score_documents,
    train_language_model,
)
from txnrisk.llm.log_bilinear import LogBilinear


def tokenize(text):
    return [*words_of(lower_ascii(text)), None]


def compute_expected_base_scores(rows, training_rows):
    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    freqs_per_doc = [
        (doc_id, [counts[token] for token in tokenize(text)]) for doc_id, text in rows
    ]
    return [
        (
            i,
            len(freqs),
            sum(map(bool, freqs)),
            sum(log10((c + 1) / smoothed_total) for c in freqs),
        )
        for i, freqs in freqs_per_doc
    ]


def assert_base_columns(scored_rows, expected):
    actual = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scored_rows
    ]
    actual, expected = (
        sorted(rows, key=lambda row: (rank_of(row[0]), row[1]))
        for rows in (actual, expected)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-9
    )
    assert all(-np.inf < row.score < 0 for row in scored_rows)


def random_network():
    rng = np.random.default_rng(0)
    network = LogBilinear.untrained(
        7, rng.dirichlet(np.ones(5)), context=2, dimensions=3
    )
    return network.with_weights(rng.normal(0, 0.5, network.flattened().size))


@pytest.mark.parametrize("sent_counts", [5, 500_000])
def test_scores_edge_case_rows_with_broadcast_or_joined_counts(spark, sent_counts):
    rows = edge_case_rows()
    model = train_language_model(
        corpus(spark, rows[::2]), ModelConfig(sent_counts=sent_counts)
    )
    assert_base_columns(
        score_documents(corpus(spark, rows), model).collect(),
        compute_expected_base_scores(rows, rows[::2]),
    )


def test_handles_empty_corpus(spark):
    model = train_language_model(corpus(spark, []))
    assert score_documents(corpus(spark, []), model).collect() == []
    assert_base_columns(
        score_documents(corpus(spark, [(1, "a b")]), model).collect(), [(1, 3, 0, 0.0)]
    )


def test_model_learns_word_order(spark):
    words = generate_text(1, 30).split()
    model = train_language_model(
        corpus(spark, [(i, " ".join(words[i % 7 :] * 20)) for i in range(400)], 1)
    )
    docs = corpus(spark, [(0, " ".join(words)), (1, " ".join(reversed(words)))])
    forward_row, reversed_row = sorted(score_documents(docs, model).collect())
    assert forward_row.base_score == pytest.approx(reversed_row.base_score)
    assert (
        forward_row.score > forward_row.base_score / 4
        and reversed_row.score < reversed_row.base_score
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    rows = sample_rows(sample_dir)
    scored_rows = queries.language_model_scores(spark, sample_dir).collect()
    training_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    assert_base_columns(scored_rows, compute_expected_base_scores(rows, training_rows))
    assert {row.doc_id for row in scored_rows if not row.held_out} == {
        doc_id for doc_id, _ in training_rows
    }
    assert {row.train_tokens for row in scored_rows} == {
        sum(len(tokenize(text)) for _, text in training_rows)
    }
    assert (
        sum(
            row.score - row.base_score - 0.2 * row.n_tokens
            for row in scored_rows
            if row.held_out
        )
        > 0
    )


def test_probabilities_sum_to_one_in_every_context():
    for context in ([0, 0], [3, 6], [6, 3]):
        log_probs = random_network().log_probabilities(
            np.tile(np.c_[context], 5), np.arange(5)
        )
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_nce_loss_gradients_match_finite_differences():
    network = random_network()
    rng = np.random.default_rng(1)
    contexts = rng.integers(7, size=(2, 6))
    targets = rng.integers(5, size=6)
    noise = rng.integers(5, size=(2, 4))

    def nce_loss(weights):
        model = network.with_weights(weights)
        predictions = (
            model.inputs[contexts].astype(float) * model.positions[:, None]
        ).sum(axis=0)
        odds = np.exp(predictions @ model.outputs.T + model.bias) / 4
        return sum(
            np.log1p(1 / odds[t, targets[t]]) + np.log1p(odds[t, noise[t // 3]]).sum()
            for t in range(6)
        )

    params = network.flattened()
    numeric_grads = [
        (nce_loss(params + step) - nce_loss(params - step)) / 0.02
        for step in np.eye(params.size) * 0.01
    ]
    analytic_grads = np.concatenate(
        [grad.ravel() for grad in network.gradients(contexts, targets, noise)]
    )
    assert analytic_grads == pytest.approx(np.array(numeric_grads), abs=1e-3)
