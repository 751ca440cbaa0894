import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.llm.support import generate_text
from txnrisk.llm.cli import main
from txnrisk.llm.queries import TOKENIZER_FILE


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command and return its output directory. Dict options are written to Parquet and passed as paths."""

    def run_command(command, **options):
        arguments = [command, f"--output={tmp_path / command}"]
        for name, value in options.items():
            if isinstance(value, dict):
                pq.write_table(
                    pa.table(value), value := tmp_path / f"{command}-{name}.parquet"
                )
            arguments.append(f"--{name.replace('_', '-')}={value}")
        main(arguments)
        return tmp_path / command

    return run_command


def column(output_dir, column_name):
    return pq.read_table(output_dir).sort_by("doc_id")[column_name].to_pylist()


def test_end_to_end_from_html_to_packed_sequences(run):
    # The email address is synthetic.
    texts = [
        f"{generate_text(1, 30)} ann@example.com",
        f"{generate_text(1, 30)} ann@example.com",
        generate_text(2, 30),
    ]
    docs_dir = run(
        "extract",
        pages={
            "page_id": [1, 2, 3],
            "url": ["u"] * 3,
            "html": [f"<p>{text}" for text in texts],
        },
    )
    docs_dir = run("deduplicate", docs=docs_dir)
    docs_dir = run(
        "decontaminate",
        docs=docs_dir,
        benchmark={"item_id": [1], "text": [generate_text(2, 20)]},
    )
    docs_dir = run("redact", docs=docs_dir)
    assert column(docs_dir, "text") == [f"{generate_text(1, 30)} <EMAIL>"]
    packed_dir = run(
        "pack",
        docs=docs_dir,
        tokenizer=Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE,
        tokens=1000,
    )
    [sequence] = pq.read_table(packed_dir).to_pylist()
    assert sequence["ids"][sequence["n_tokens"] - 1] == 1


def test_filter_cut_and_score_commands(run):
    text = generate_text(1, 20)
    docs = {
        "doc_id": [1, 2, 3],
        "text": [text, text, "short"],
        "lang": ["en"] * 3,
        "source": ["web"] * 3,
    }
    assert column(run("filter-quality", docs=docs), "doc_id") == [1, 2]
    assert column(
        run("filter-toxic", docs=docs, labels={"doc_id": [1], "toxic": [0]}), "doc_id"
    ) == [1, 2, 3]
    assert column(run("cut-passages", docs=docs, words=20), "text") == [
        text,
        "",
        "short",
    ]
    assert column(run("cut-bytes", docs=docs), "kept") == [text.encode(), b"", b"short"]
    assert column(
        run("score", docs=docs, training_docs={"text": [text]}), "n_known"
    ) == [21, 21, 1]


def test_does_not_overwrite_existing_output(run):
    pages = {"page_id": [1], "url": ["u"], "html": ["<p>a"]}
    output_dir = run("extract", pages=pages)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("extract", pages=pages | {"html": ["<p>b"]})
    assert column(output_dir, "text") == ["a"]
