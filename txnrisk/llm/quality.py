"""Filter documents using quality rules with adaptive thresholds per language and source.

Text metrics are computed in a single pass. Quantile sketches of six signals are built per language and source, then
rolled up to the language and corpus levels. Each group's thresholds are Tukey's fences around its own quartiles.
Unlike fixed percentile cutoffs, these reject nothing from a clean source. The thresholds are then joined to the rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.values import evaluate_once
from txnrisk.llm import arrays
from txnrisk.llm.corpus import broadcast_if_small, store, text_or_empty
from txnrisk.llm.quantile_sketch import QuantileSketches
from txnrisk.llm.texts import Texts, Words, block_slices

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# The characters that count as symbols.
SYMBOLS = b"#*$%&|<>"

_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
]

# Ordered from finest to coarsest; a row uses the thresholds of the first group that is large enough.
_GROUPINGS = {"source": ["lang", "source"], "lang": ["lang"], "corpus": []}


@dataclass(frozen=True)
class Signal:
    """A quality signal: the ratio of two counts, and whether to flag low or high outliers.

    `least_spread` is a floor on the interquartile range (IQR), which is zero when most documents share one value.
    """

    name: str
    count: str
    per: str
    least_spread: float
    too_low: bool = False
    too_high: bool = True


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.5, too_low=True),
    Signal("symbols_per_word", "n_symbols", "n_words", 0.03),
    Signal("duplicate_line_share", "n_dup_lines", "n_lines", 0.1),
    Signal("repeated_word_share", "n_repeat_words", "n_words", 0.06),
    Signal("capital_share", "n_capitals", "word_chars", 0.05),
    Signal(
        "letter_share", "n_letters", "word_chars", 0.07, too_low=True, too_high=False
    ),
)


def assess_quality(
    docs: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    fence: float = 3.0,
    min_group: int = 100,
) -> DataFrame:
    """Return `doc_id`, the text counts, `base_failed`, `kept`, `outliers` and `limits_from` for each input row.

    A text fails the base rules if it has fewer than 10 words, or over 20% of them are in repeated 5-word windows; a
    null text has no words. Thresholds are fitted on the remaining texts at `fence` times the IQR beyond the quartiles,
    and are inclusive. `outliers` lists the signals outside them. A `lang` and `source` group with fewer than
    `min_group` such texts falls back to the language thresholds, then to the corpus thresholds; null is treated as a
    regular language or source. Ids are only passed through, duplicate rows each count, and other columns are ignored.
    """
    signals_df = _with_signals(
        store(_compute_text_metrics(docs, F.col("doc_id").cast("long"))), signals
    )
    assessed_df = _apply_thresholds(
        signals_df, _fit_thresholds(signals_df, signals, fence, min_group), signals
    )
    return assessed_df.select(
        "doc_id", *_COUNT_COLUMNS, "base_failed", "kept", "outliers", "limits_from"
    )


def drop_low_quality(
    docs: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    fence: float = 3.0,
    min_group: int = 100,
) -> DataFrame:
    """Return the rows that pass `assess_quality`, preserving all columns and duplicate rows.

    Text metrics are recomputed during filtering to avoid joining the results back to the documents.
    """
    thresholds = _fit_thresholds(
        _with_signals(store(_compute_text_metrics(docs)), signals),
        signals,
        fence,
        min_group,
    )
    signals_df = _with_signals(
        _compute_text_metrics(docs, F.struct("*").alias("row")), signals
    )
    return (
        _apply_thresholds(signals_df, thresholds, signals)
        .filter("kept")
        .select("row.*")
    )


def _compute_text_metrics(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Return the passthrough columns, a hashed key for each grouping, and the text counts."""
    group_keys = [
        F.xxhash64(F.to_json(F.struct(F.lit(name), *keys))).alias(name)
        for name, keys in _GROUPINGS.items()
    ]
    counts = F.arrow_udf(
        _measure_texts, ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    )(text_or_empty())
    return (
        docs.select(
            *passthrough_cols, *group_keys, evaluate_once(counts).alias("counts")
        )
        .select("*", "counts.*")
        .drop("counts")
    )


def _with_signals(metrics_df: DataFrame, signals: Sequence[Signal]) -> DataFrame:
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    ratios = {signal.name: F.try_divide(signal.count, signal.per) for signal in signals}
    return metrics_df.withColumns(
        {"base_failed": (F.col("n_words") < MIN_WORDS) | is_repetitive, **ratios}
    )


def _fit_thresholds(
    df: DataFrame, signals: Sequence[Signal], fence: float, min_group: int
) -> dict[str, DataFrame]:
    """Compute and materialize a threshold table for each grouping."""
    values_df = df.filter("NOT base_failed").unpivot(
        list(_GROUPINGS), [s.name for s in signals], "signal", "value"
    )
    sketches = QuantileSketches.of(values_df, [*_GROUPINGS, "signal"], "value")
    sketches = replace(sketches, buckets=store(sketches.buckets))
    return {
        grouping: store(
            _limits(
                sketches.merged([grouping, "signal"]),
                signals,
                fence,
                min_group if keys else 0,
            )
        )
        for grouping, keys in _GROUPINGS.items()
    }


def _apply_thresholds(
    df: DataFrame, thresholds: dict[str, DataFrame], signals: Sequence[Signal]
) -> DataFrame:
    """Join the thresholds to the rows, and add `outliers`, `limits_from` and `kept`."""
    for grouping, thresholds_df in thresholds.items():
        df = df.join(broadcast_if_small(thresholds_df), grouping, "left")
    limits = F.coalesce(*(f"{grouping}_limits" for grouping in thresholds))
    names = [signal.name for signal in signals]
    outliers = (
        F.when(~F.col(name).between(limits[name]["low"], limits[name]["high"]), name)
        for name in names
    )
    assessed_df = df.withColumns(
        {
            "outliers": F.array_compact(F.array(*outliers)),
            "limits_from": limits["grouping"],
        }
    )
    return assessed_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("outliers") == 0)
    )


def _limits(
    sketches: QuantileSketches, signals: Sequence[Signal], fence: float, min_group: int
) -> DataFrame:
    """Return one row per group that meets `min_group`, with a struct of each signal's `low` and `high` thresholds."""
    grouping, signal_bounds = sketches.keys[0], []
    for signal in signals:
        margin = fence * F.greatest(
            F.col("upper") - F.col("lower"), F.lit(signal.least_spread)
        )
        low = F.col("lower") - margin if signal.too_low else F.lit(-np.inf)
        high = F.col("upper") + margin if signal.too_high else F.lit(np.inf)
        is_signal = F.col("signal") == signal.name
        bounds = F.max(F.when(is_signal, low)).alias("low"), F.max(
            F.when(is_signal, high)
        ).alias("high")
        signal_bounds.append(F.struct(*bounds).alias(signal.name))
    quartiles_df = sketches.quantiles({"lower": 0.25, "upper": 0.75}).filter(
        F.col("size") >= min_group
    )
    limits = F.struct(F.lit(grouping).alias("grouping"), *signal_bounds)
    return quartiles_df.groupBy(grouping).agg(limits.alias(f"{grouping}_limits"))


def _measure_texts(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [_measure_block(texts[block_slice]) for block_slice in block_slices(texts)]
    )


def _measure_block(texts: pa.Array) -> pa.StructArray:
    words = Texts.of(texts).words()
    encoded_texts = texts.cast(pa.binary()).to_pylist()
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in encoded_texts
        ]
    )
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in encoded_texts
    ]
    n_upper, n_lower = (
        byte_counts[:, ord(first_letter) :][:, :26].sum(axis=1) for first_letter in "Aa"
    )
    counts = {
        "n_words": words.counts,
        # In UTF-8, 0x80-0xBF are continuation bytes, and bytes from 0xC0 start a non-ASCII character.
        "word_chars": arrays.row_sums(words.ends - words.starts, words.offsets)
        - byte_counts[:, 0x80:0xC0].sum(axis=1),
        "n_symbols": byte_counts[:, list(SYMBOLS)].sum(axis=1),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": list(map(len, lines_per_text)),
        "n_letters": n_upper + n_lower + byte_counts[:, 0xC0:].sum(axis=1),
        "n_capitals": n_upper,
    }
    return pa.record_batch(counts).to_struct_array()


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by a window occurring more than once in that text."""
    starts, offsets = words.windows(REPEAT_WINDOW)
    window_ids, _ = arrays.first_seen(
        words.window_hashes(starts, REPEAT_WINDOW)
        + arrays.offsets_to_row_indices(offsets).view(np.uint64)
    )
    repeat_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_covered = arrays.spans_to_mask(
        *arrays.merge_spans(repeat_starts, repeat_starts + REPEAT_WINDOW), len(words)
    )
    return arrays.row_sums(is_covered, words.offsets)
