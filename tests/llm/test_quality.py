from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    edge_case_rows,
    as_multiset,
    corpus,
    generate_text,
    sample_rows,
    overlapping_rows,
    words_of,
)
from txnrisk.llm import queries
from txnrisk.llm.quality import assess_quality, drop_low_quality
from txnrisk.llm.quantile_sketch import QuantileSketches

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force_quality_metrics(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts, n_symbols = Counter(ngrams), sum(
        character in "#*$%&|<>" for character in text or ""
    )
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_edge_case_metrics_match_brute_force(spark):
    repetitive_text = (
        f"{generate_text(1, 5)} {generate_text(2, 39)} {generate_text(1, 5)}"
    )
    rows = [
        *edge_case_rows(),
        *overlapping_rows(1),
        (30, "a|b\n \n \na|b\na|b \n\n"),
        (31, repetitive_text),
        (32, f"{repetitive_text} x"),
    ]
    quality_df = assess_quality(corpus(spark, rows))
    assert as_multiset(quality_df.select(*BASE_COLUMNS).collect()) == as_multiset(
        brute_force_quality_metrics(*row) for row in rows
    )
    assert quality_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_thresholds_fall_back_from_source_to_language_to_corpus(spark):
    def generate_table_text(seed):
        return generate_text(seed, 40).replace(" ", "| ")

    rows = [(i, generate_text(i, 40), "en", "news") for i in range(300)] + [
        (300 + i, generate_table_text(i), "en", None) for i in range(30)
    ]
    rows += [
        (-1, generate_table_text(1), "en", "news"),
        (-2, generate_table_text(2), "en", "small"),
        (-3, generate_text(3, 40), None, "news"),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string"
    )
    results_by_id = {
        row.doc_id: row for row in assess_quality(docs, min_group=30).collect()
    }
    rejected = {i: row.outliers for i, row in results_by_id.items() if not row.kept}
    assert rejected == {-1: ["symbols_per_word"], -2: ["symbols_per_word"]}
    assert [results_by_id[i].limits_from for i in (300, -1, -2, -3)] == [
        "source",
        "source",
        "lang",
        "corpus",
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_no_data_for_fitting_thresholds(spark, rows):
    assert [row.kept for row in assess_quality(corpus(spark, rows)).collect()] == [
        False
    ] * len(rows)
    assert drop_low_quality(corpus(spark, rows)).collect() == []


def test_filter_preserves_full_rows_with_duplicate_ids(spark):
    valid_rows = [(i, generate_text(i, 40)) for i in range(50)] + [
        (1, generate_text(1, 40)),
        (None, generate_text(50, 60_000)),
    ]
    low_quality_rows = [
        (1, generate_text(1, 40).replace(" ", "| ")),
        (None, "la " * 50),
        (2, None),
        (3, ""),
    ]
    assert as_multiset(
        drop_low_quality(corpus(spark, valid_rows + low_quality_rows)).collect()
    ) == as_multiset(corpus(spark, valid_rows).collect())


def test_filter_plan_has_no_hash_shuffle_and_one_python_udf(spark, sample_dir, capsys):
    drop_low_quality(queries.read(spark, sample_dir, "documents")).explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning" not in plan and plan.count("ArrowEvalPython") == 1


def test_quality_predictions_match_sample_labels(spark, sample_dir):
    quality_df = queries.quality_verdicts(spark, sample_dir)
    assert as_multiset(quality_df.select(*BASE_COLUMNS).collect()) == as_multiset(
        brute_force_quality_metrics(*row) for row in sample_rows(sample_dir)
    )
    labelled_df = quality_df.filter("NOT base_failed").join(
        queries.read(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] > 0.98 and pass_rate_by_label[0] < 0.1


def test_merged_sketches_preserve_quantile_accuracy(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 2, 3000), np.zeros(500))
    df = spark.createDataFrame(
        [(i % 7, float(value)) for i, value in enumerate(values)],
        "part int, value double",
    )
    quantiles = {"low": 0.1, "median": 0.5, "high": 0.99}
    [(count, *estimates)] = (
        QuantileSketches.of(df, ["part"], "value")
        .merged([])
        .quantiles(quantiles)
        .collect()
    )
    assert count == len(values)
    assert estimates == pytest.approx(
        np.quantile(values, list(quantiles.values()), method="inverted_cdf"), rel=0.005
    )
