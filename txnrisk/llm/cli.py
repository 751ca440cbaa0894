"""Run one corpus operator, reading and writing Parquet. The output directory must not already exist."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from txnrisk.llm import language_model, packing, toxicity
from txnrisk.llm.decontamination import Matching, drop_contaminated
from txnrisk.llm.html_text import extract_main_text
from txnrisk.llm.minhash import Similarity
from txnrisk.llm.near_duplicates import drop_near_duplicates
from txnrisk.llm.personal_data import Policy, sanitise
from txnrisk.llm.quality import drop_low_quality
from txnrisk.llm.recompression import remove_repeated_passages
from txnrisk.llm.suffix_dedup import remove_repeated_bytes
from txnrisk.session import build_session


def extract(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Extract the main text of web pages as documents, using page_id as doc_id."""
    return extract_main_text(pages, threshold).withColumnRenamed("page_id", "doc_id")


def filter_quality(
    docs: DataFrame, fence: float = 3.0, min_group: int = 100
) -> DataFrame:
    """Drop documents that are quality outliers for their language and source."""
    return drop_low_quality(docs, fence=fence, min_group=min_group)


def filter_toxic(
    docs: DataFrame, labels: DataFrame, toxic_from: float = toxicity.TOXICITY_THRESHOLD
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop those it classifies as toxic from the corpus."""
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, labels), toxic_from)


def deduplicate(docs: DataFrame, threshold: float = Similarity.threshold) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs, Similarity(threshold))


def cut_passages(docs: DataFrame, words: int = 13) -> DataFrame:
    """Remove word sequences that also appear in an earlier document."""
    return remove_repeated_passages(docs, words)


def cut_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove byte sequences that also appear in an earlier document."""
    return remove_repeated_bytes(docs, length)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, threshold: float = Matching.threshold
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, benchmark, Matching(threshold))


def redact(docs: DataFrame, max_disclosure: float = Policy.max_disclosure) -> DataFrame:
    """Redact personal data (PII) and the terms that disclose it."""
    return sanitise(docs, Policy(max_disclosure))


def score(docs: DataFrame, training_docs: DataFrame) -> DataFrame:
    """Score documents with a language model trained on a separate corpus."""
    return language_model.score_documents(
        docs, language_model.train_language_model(training_docs)
    )


def pack(
    docs: DataFrame, tokenizer: str, tokens: int = packing.SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize the documents and pack them into padded training sequences."""
    return packing.assemble_sequences(
        packing.pack_chunks(
            packing.tokenize_and_chunk(docs, tokenizer, tokens), tokens
        ),
        tokens,
    )


FILTERS = (filter_quality, filter_toxic, deduplicate, decontaminate)
COMMANDS = (extract, *FILTERS, cut_passages, cut_bytes, redact, score, pack)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one option per command parameter. DataFrame parameters take a Parquet path."""
    parser = argparse.ArgumentParser("python -m txnrisk.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        sub = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            option = "--" + name.replace("_", "-")
            if parameter.annotation is DataFrame:
                sub.add_argument(option, required=True, metavar="PARQUET")
            elif parameter.default is parameter.empty:
                sub.add_argument(option, required=True, type=parameter.annotation)
            else:
                sub.add_argument(
                    option,
                    type=parameter.annotation,
                    default=parameter.default,
                    help="(%(default)s)",
                )
        sub.add_argument("--output", required=True, metavar="FOLDER")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    output_path = options.pop("output")
    spark = build_session("txnrisk-llm")
    param_types = inspect.get_annotations(command)
    input_dfs = {
        name: spark.read.parquet(path)
        for name, path in options.items()
        if param_types[name] is DataFrame
    }
    command(**options | input_dfs).write.parquet(output_path)
