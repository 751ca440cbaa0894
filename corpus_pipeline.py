"""Five-stage pipeline that turns raw documents into packed training sequences using `txnrisk.llm`.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the `labels` and
`benchmark` tables. Every stage except the last preserves its input columns, regardless of their names. Null text is
treated as empty: it is never flagged as toxic, duplicate or contaminated, stays null, and is packed as a single EOS
token. Duplicate rows are reduced to one. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.corpus import store
from txnrisk.llm.decontamination import drop_contaminated
from txnrisk.llm.near_duplicates import drop_near_duplicates
from txnrisk.llm.personal_data import sanitise
from txnrisk.llm.queries import pack_documents, read
from txnrisk.llm.toxicity import drop_toxic, train_toxicity
from txnrisk.plans.scratch import LoopState


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    return drop_toxic(docs, train_toxicity(docs, read(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and terms that could reveal it, then recompute `n_chars` if the column is present."""
    redacted_df = sanitise(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, returning each chunk's token ids and position in a 2,048-token sequence."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    loop_state = LoopState()
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), replacing=loop_state)
    return docs
