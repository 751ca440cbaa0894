"""Helpers for building small test corpora. All generated text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, included to test for name collisions.
CLASHING_NAMES = [
    "rank",
    "variant",
    "row",
    "count",
    "node",
    "score",
    "kept",
    "spans",
    "starts",
    "length",
    "offset",
]

Row = tuple[int | None, str | None]


def corpus(
    spark: SparkSession, rows: Sequence[Row], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text`, null `lang` and `source`, and the `CLASHING_NAMES` columns."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    table = pa.table({"doc_id": ids, "text": texts})
    extra_cols = dict.fromkeys(
        ["lang", "source"], F.lit(None).cast("string")
    ) | dict.fromkeys(CLASHING_NAMES, F.lit("x"))
    return (
        spark.createDataFrame(table).repartition(num_partitions).withColumns(extra_cols)
    )


def sample_rows(data_dir: str) -> list[Row]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, num_words: int) -> str:
    """Generate `num_words` random words. Texts from different seeds have no word sequences in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoprstuäé", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def edge_case_rows() -> list[Row]:
    """Return rows with nulls, empty and very long texts, duplicate texts/ids/rows, repetition and unusual characters."""
    shared_text = generate_text(1, 60)
    long_text = generate_text(2, 60_000)
    return [
        (5, f"{generate_text(3, 20)} {shared_text} {generate_text(4, 20)}"),
        (-2, f"{shared_text}\n\t{generate_text(5, 30)}"),
        (7, shared_text),
        (7, shared_text),
        (8, generate_text(6, 40)),
        (8, f"{generate_text(6, 40)} {shared_text}"),
        (None, f"{generate_text(7, 30)} {shared_text}"),
        (None, generate_text(7, 30)),
        (None, None),
        (9, None),
        (10, ""),
        (11, " \n\t\r\x0b\x0c"),
        (12, "one"),
        (13, "ONE"),
        (14, long_text),
        (15, f"{generate_text(8, 10)} {long_text[-3000:]}"),
        (16, "la " * 500),
        (17, "la " * 14 + "di da " * 40),
        (18, "di da " * 7),
        (19, "x" * 100_000),
        (20, "x" * 99_999 + "y " + "\0" * 70),
        (21, "\0" * 60 + " É é 😀 " * 20),
        (2**62, " É é 😀 " * 15),
    ]


def overlapping_rows(seed: int, count: int = 40) -> list[Row]:
    """Generate texts from a tiny vocabulary so that they have many overlaps of varying length."""
    rng, texts = random.Random(seed), ["a b"]
    for _ in range(count):
        prefix = " ".join(
            rng.choices(["a", "b", "cc", "é"], [5, 5, 1, 1], k=rng.randint(0, 60))
        )
        source = rng.choice(texts)
        texts.append(
            f"{prefix} {source[rng.randrange(len(source)) :][: rng.randint(0, 120)]}"
        )
    return [(rng.randrange(3 * count), text) for text in texts]


def rank_of(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def repeated_positions(
    sequences: Sequence[tuple[int | None, Sequence]], window_size: int
) -> list[set[int]]:
    """Find by brute force each sequence's positions covered by a window that also occurs in a lower-id sequence."""
    min_rank_by_window = {}
    for doc_id, items in sorted(sequences, key=lambda row: rank_of(row[0])):
        for start in range(len(items) - window_size + 1):
            min_rank_by_window.setdefault(
                items[start : start + window_size], rank_of(doc_id)
            )
    return [
        {
            position
            for start in range(len(items) - window_size + 1)
            if min_rank_by_window[items[start : start + window_size]] < rank_of(doc_id)
            for position in range(start, start + window_size)
        }
        for doc_id, items in sequences
    ]


def as_spans(positions: set[int]) -> tuple[tuple[int, int], ...]:
    starts = sorted(position for position in positions if position - 1 not in positions)
    return tuple(
        zip(
            starts,
            sorted(p + 1 for p in positions if p + 1 not in positions),
            strict=True,
        )
    )


def as_multiset(rows: Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )
