import zlib

from pyspark.sql import functions as F

from tests.llm.support import edge_case_rows, as_multiset, corpus, generate_text
from txnrisk.llm import queries, toxicity
from txnrisk.llm.toxicity import (
    ToxicityConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)

# The abusive texts are synthetic test data.
INSULTS = ["blockhead", "nincompoop", "scoundrel"]
TRAINING_ROWS = [
    (
        i,
        f"{generate_text(i, 30)} {INSULTS[i % 3] * (i % 4 == 0)} {generate_text(1000 + i, i % 50)}",
    )
    for i in range(400)
]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def train_test_model(spark, config=ToxicityConfig()):
    labels = [(i, int(i % 4 == 0)) for i, _ in TRAINING_ROWS] + [
        (None, 1),
        (1, None),
        (0, 0),
        (9999, 1),
        (500, 1),
    ]
    return train_toxicity(
        corpus(spark, [*TRAINING_ROWS, (None, "x"), (500, None)]),
        create_labels_df(spark, labels),
        config,
    )


def test_detects_unseen_misspellings_and_insults_at_end_of_long_texts(spark):
    toxic_texts = [
        "what a Blockheadd!",
        f"{generate_text(-1, 20)} nincompooop",
        f"{generate_text(-2, 50_000)} SCOUNDREL",
    ]
    clean_rows = edge_case_rows()
    model = train_test_model(spark)
    docs_df = corpus(spark, [*enumerate(toxic_texts, 100), *clean_rows])
    scores = score_toxicity(docs_df, model).collect()
    assert sorted(row.doc_id for row in scores if row.score >= 0.7) == [100, 101, 102]
    assert len(scores) == len(clean_rows) + 3 and all(
        0 <= row.score <= 1 for row in scores
    )
    assert [row.score for row in scores if row.doc_id in (9, 10, 11)] == [0, 0, 0]
    assert as_multiset(drop_toxic(docs_df, model).collect()) == as_multiset(
        corpus(spark, clean_rows).collect()
    )


def test_distinct_insults_score_higher_than_one_repeated_ambiguous_term(spark):
    def make_text(seed, is_toxic, gap):
        keywords = INSULTS if is_toxic else [INSULTS[seed % 3] * (seed % 8 == 1)] * 3
        return " ".join(
            f"{word} {generate_text(3 * seed + pos, gap)}"
            for pos, word in enumerate(keywords)
        )

    train_df = corpus(spark, [(i, make_text(i, i % 4 == 0, 20)) for i in range(400)])
    model = train_toxicity(
        train_df, create_labels_df(spark, [(i, int(i % 4 == 0)) for i in range(400)])
    )
    test_df = corpus(
        spark, [(1, make_text(801, True, 30)), (2, make_text(801, False, 30))]
    )
    assert [row.doc_id for row in drop_toxic(test_df, model).collect()] == [2]


def test_training_sample_respects_document_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda texts, *_: texts.to_pylist())
    assert 40 < len(train_test_model(spark, ToxicityConfig(max_documents=50))) <= 50
    assert (
        7000
        < len("".join(train_test_model(spark, ToxicityConfig(max_bytes=9000))).encode())
        <= 9000
    )


def test_model_trained_without_labels_rejects_nothing(spark):
    model = train_toxicity(corpus(spark, []), create_labels_df(spark, []))
    assert score_toxicity(corpus(spark, []), model).collect() == []
    assert sorted(
        score_toxicity(corpus(spark, [(1, "a"), (2, None)]), model).collect()
    ) == [(1, 0.5), (2, 0.0)]


def test_precision_and_recall_on_held_out_sample_labels(spark, large_sample_dir):
    scores_df = queries.toxicity_scores(spark, large_sample_dir)
    labels_df = queries.read(spark, large_sample_dir, "labels")
    rows = scores_df.join(labels_df, "doc_id").filter(F.col("held_out")).collect()
    assert all(
        zlib.crc32(str(row.doc_id).encode()) % 3 == 1
        and row.predicted == (row.score >= 0.7)
        for row in rows
    )
    true_positives = sum(row.predicted * row.toxic for row in rows)
    assert true_positives > 0.9 * sum(
        row.predicted for row in rows
    ) and true_positives > 0.9 * sum(row.toxic for row in rows)
