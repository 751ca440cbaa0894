"""Queries that run each operator with its production settings on the full tables in a data directory.

Each query returns a report with one row per document, page or chunk. Texts are reported as digests.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import packing
from txnrisk.llm.corpus import in_fold
from txnrisk.llm.decontamination import find_contamination
from txnrisk.llm.html_text import extract_main_text
from txnrisk.llm.identifiers import KINDS
from txnrisk.llm.language_model import score_documents, train_language_model
from txnrisk.llm.minhash import Similarity
from txnrisk.llm.near_duplicates import near_duplicate_groups
from txnrisk.llm.personal_data import find_personal_data
from txnrisk.llm.quality import assess_quality
from txnrisk.llm.recompression import remove_repeated_passages
from txnrisk.llm.suffix_dedup import remove_repeated_bytes
from txnrisk.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity, train_toxicity
from txnrisk.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind and all PII spans that would be redacted."""
    pii_df = find_personal_data(read(spark, data_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return pii_df.select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and highest match similarity."""
    matches_df = find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return matches_df.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("similarity"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and its language and source thresholds."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assessed_df = assess_quality(read(spark, data_dir, "documents"))
    return assessed_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity from 0 to 1. Labels for a third of the documents are held out of training."""
    docs = read(spark, data_dir, "documents")
    is_held_out = in_fold(3, 1)
    scores_df = score_toxicity(
        docs, train_toxicity(docs, read(spark, data_dir, "labels").filter(~is_held_out))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-word windows seen in an earlier document, and hash the remaining text."""
    deduped_df = remove_repeated_passages(read(spark, data_dir, "documents"), window=13)
    return deduped_df.select(
        "doc_id", "n_words", _n_removed(), F.sha2("text", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a count-only baseline and under the language model.

    One seventh of the documents are held out of training.
    """
    docs = read(spark, data_dir, "documents")
    is_held_out = in_fold(7, 2)
    model = train_language_model(docs.filter(~is_held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 50-byte substrings seen in an earlier document, and hash the remaining bytes."""
    deduped_df = remove_repeated_bytes(read(spark, data_dir, "documents"), length=50)
    n_spans = F.size("removed").cast("long").alias("n_spans")
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        _n_removed(),
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum id in each document's connected component, linking texts at an 85% similarity threshold."""
    return near_duplicate_groups(
        read(spark, data_dir, "documents"), Similarity(threshold=0.85)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length."""
    return extract_main_text(read(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 2,048-token training sequences."""
    return pack_documents(read(spark, data_dir, "documents"), with_ids=False)


def pack_documents(
    docs: DataFrame, with_ids: bool = True, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack `docs`, returning each chunk's token id checksum and sequence position.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    chunks_df = packing.tokenize_and_chunk(
        docs, str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)
    )
    metadata_cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    token_cols = ["ids"] * with_ids
    packed_df = packing.pack_chunks(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).select(
            *metadata_cols, *token_cols
        )
    )
    return packed_df.select(*metadata_cols, "sequence_id", "offset", *token_cols)


def _n_removed() -> Column:
    return F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    ).alias("n_removed")
