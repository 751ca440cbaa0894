"""Tests for PII detection and redaction. All addresses, numbers and names in this file are synthetic."""

import hashlib
import random
import re

from tests.llm.support import (
    edge_case_rows,
    as_multiset,
    corpus,
    generate_text,
    sample_rows,
)
from txnrisk.llm import queries
from txnrisk.llm.personal_data import Policy, find_personal_data, sanitise


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits):
    return (
        sum(digits[::-2])
        + sum([0, 2, 4, 6, 8, 1, 3, 5, 7, 9][digit] for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_expected_spans(text):
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_detected_identifiers_match_reference_patterns(spark):
    fragments = [
        *"@@..+- (_aé😀\n",
        "b.c",
        "1.",
        "25.",
        "256",
        "0007.",
        "555",
        "+1",
        "4111 1111 1111 1111",
        "000000",
    ]
    rng = random.Random(0)
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(0, 40)))) for i in range(8000)
    ]
    expected = [(doc_id, find_expected_spans(text)) for doc_id, text in rows]
    assert {span[0] for _, spans in expected for span in spans} == set(
        REFERENCE_PATTERNS
    )
    actual = find_personal_data(corpus(spark, rows)).collect()
    assert as_multiset(
        (row.doc_id, [span for span in row.spans if span.kind != "term"])
        for row in actual
    ) == as_multiset(expected)


def test_generalises_or_removes_quasi_identifiers(spark):
    rows = [(i, f"the cartwheel {generate_text(i, 10)}") for i in range(300)]
    rows += [
        (-i, f"é the Cartographer of Zyxwell, ann@example.org, wrote note{i}")
        for i in (1, 2, 3)
    ]
    rows += [
        (-4, "é of Zyxwell"),
        (-5, "the Cartographer 10.0.0.1"),
        *((400 + i, "é of wrote") for i in range(30)),
    ]
    results_by_id = {
        row.doc_id: row for row in find_personal_data(corpus(spark, rows)).collect()
    }
    assert results_by_id[-1].text == "é the Car… of …, <EMAIL>, wrote note1"
    assert results_by_id[-1].spans == [
        ("term", 6, 18),
        ("term", 22, 29),
        ("email", 31, 46),
    ]
    assert results_by_id[-5].text == "the Cartographer <IP>"
    assert {doc_id for doc_id, row in results_by_id.items() if row.spans} == {
        -1,
        -2,
        -3,
        -5,
    }


def test_redacts_edge_case_rows_and_preserves_schema(spark):
    long_word = "a" * 500_000
    long_number = "7" * 200_000
    pii_rows = [
        (None, "to +1 (202) 555-0143"),
        *[(40, "Jo Doe, jo doer")] * 2,
        (40, f"{long_word} {long_number} a@b.c"),
    ]
    expected = [
        (None, "to <PHONE>"),
        *[(40, "<NAME>, jo doer")] * 2,
        (40, f"{long_word} {long_number} <EMAIL>"),
    ]
    docs = corpus(spark, edge_case_rows() + pii_rows)
    redacted_df = sanitise(docs, Policy(protected_names=("jo doe",)))
    assert redacted_df.dtypes == docs.dtypes
    assert as_multiset(redacted_df.collect()) == as_multiset(
        corpus(spark, edge_case_rows() + expected).collect()
    )


def test_handles_empty_corpus(spark):
    assert find_personal_data(corpus(spark, [])).collect() == []


def test_pii_report_on_sample_data(spark, sample_dir):
    results_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, sample_dir).collect()
    }
    for doc_id, text in sample_rows(sample_dir):
        spans, row = find_expected_spans(text), results_by_id.pop(doc_id)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if not span.startswith("term")
        ] == (serialized_spans or [""])
    assert not results_by_id
