"""Redact personal data (PII) and any terms from which it could be inferred using the corpus.

The disclosure metric follows Sánchez and Batet, "C-sanitized: A Privacy Model for Document Redaction and Sanitization"
(2016). An entity mentioned in n of N documents has information content log(N / n). The amount a term discloses is
their pointwise mutual information, log(N * documents with both / (n * documents with the term)). A term that reaches
the disclosure threshold is generalised to its stem, or removed if the stem also reaches the threshold.

Entities are pattern-matched identifiers and any protected names supplied by the caller. A term co-occurs with an entity
only within the context window of a mention, which keeps the number of pairs linear in the number of mentions.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm import arrays
from txnrisk.llm.corpus import ROW_KEY, with_row_key, store
from txnrisk.llm.identifiers import (
    IDENTIFIER_HINT,
    Span,
    normalize_identifier,
    find_identifiers,
)
from txnrisk.llm.texts import Texts, Words, blocks

STEM_CHARACTERS = 3

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
_MENTION_SCHEMA = "rank long, variant long, entity long, terms array<long>"

# Byte length of a UTF-8 character, indexed by the upper four bits of its first byte.
_CHARACTER_BYTES = np.array([1] * 12 + [2, 2, 3, 4])


@dataclass(frozen=True)
class Policy:
    """Settings that determine which entities and terms are redacted.

    A term is redacted if it discloses at least the fraction `max_disclosure` of an entity's information content, and
    occurs within `context_words` of that entity in at least `min_support` documents; the document being sanitised is
    not evidence on its own. `protected_names` are also entities, matched case-insensitively as whole words.
    """

    max_disclosure: float = 0.9
    min_support: int = 2
    context_words: int = 20
    protected_names: tuple[str, ...] = ()

    def hint(self) -> Column:
        """Return a cheap prefilter that is true for every text containing an entity."""
        return F.col("text").rlike(
            f"{IDENTIFIER_HINT}|(?iu:{self._names})" if self._names else IDENTIFIER_HINT
        )

    def entities(self, text: str) -> list[Span]:
        name_matches = (
            re.finditer(rf"(?i)(?<!\w)(?:{self._names})(?!\w)", text)
            if self._names
            else []
        )
        return find_identifiers(text) + [
            Span("name", *match.span()) for match in name_matches
        ]

    @property
    def _names(self) -> str:
        return "|".join(
            map(
                re.escape,
                sorted(filter(None, self.protected_names), key=len, reverse=True),
            )
        )


def find_personal_data(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return each input row's `doc_id`, redacted `spans` (sorted by start, then kind) and sanitised `text`.

    A span's kind is email, ip, card, phone, name or term. A term is redacted throughout any document in which it occurs
    near the entity it discloses, so null texts and texts without entities are unchanged. Ids may be null or
    duplicated; every row counts as a document. Other columns are ignored.
    """
    return _detect_and_redact(docs, policy).select("row.doc_id", "spans", "row.text")


def sanitise(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Replace entities with placeholders like `<EMAIL>` and redact disclosing terms, keeping all rows and columns."""
    return _detect_and_redact(docs, policy).select("row.*")


def _detect_and_redact(docs: DataFrame, policy: Policy) -> DataFrame:
    """Return each `row` with its text sanitised, and its `spans`. Only texts that pass the prefilter are shuffled."""
    keyed_docs = with_row_key(docs)
    candidates = keyed_docs.filter(policy.hint())
    clean_docs = keyed_docs.filter(~policy.hint())
    candidates_with_terms = candidates.join(
        _find_disclosing_terms(keyed_docs, candidates, policy), ROW_KEY, "left"
    )
    redact_udf = F.arrow_udf(
        lambda texts, terms: _redact_batch(texts, terms, policy),
        f"text string, spans {_SPANS_TYPE}",
    )
    redactions = candidates_with_terms.select(
        "row", redact_udf("text", "disclosing").alias("hidden")
    )
    redacted_docs = redactions.select(
        F.col("row").withField("text", F.col("hidden.text")).alias("row"),
        "hidden.spans",
    )
    return redacted_docs.union(clean_docs.select("row", F.array().cast(_SPANS_TYPE)))


def _find_disclosing_terms(
    keyed_docs: DataFrame, candidates: DataFrame, policy: Policy
) -> DataFrame:
    """For each row key, collect as `disclosing` the terms and stems that reach the threshold for a nearby entity.

    Duplicate documents mention an entity in the same context, so each distinct context is exploded only once.
    """
    mentions = candidates.select(*ROW_KEY, "text").mapInArrow(
        partial(_extract_mentions, policy), _MENTION_SCHEMA
    )
    mentions = store(mentions.withColumn("context", F.xxhash64("terms")))
    entity_counts = mentions.groupBy("entity").agg(F.count("*").alias("with_entity"))
    entity_counts = store(
        entity_counts.filter(F.col("with_entity") >= policy.min_support)
    )
    contexts = store(
        mentions.join(entity_counts, "entity")
        .groupBy("entity", "with_entity", "context", "terms")
        .count()
    )
    context_terms = contexts.withColumn("term", F.explode("terms"))
    cooccurrences = context_terms.groupBy("entity", "with_entity", "term").agg(
        F.sum("count").alias("with_both")
    )
    partial_counts = keyed_docs.select("text").mapInArrow(
        _count_terms, "term long, documents long"
    )
    term_counts = partial_counts.groupBy("term").agg(
        F.sum("documents").alias("with_term")
    )

    information_content = F.log(float(keyed_docs.count()) / F.col("with_entity"))
    mutual_information = information_content + F.log(
        F.col("with_both") / F.col("with_term")
    )
    is_disclosing = (mutual_information > 0) & (
        mutual_information >= policy.max_disclosure * information_content
    )
    disclosures = (
        cooccurrences.filter(F.col("with_both") >= policy.min_support)
        .join(term_counts, "term")
        .filter(is_disclosing)
    )
    disclosing_terms = context_terms.join(
        store(disclosures.select("entity", "term")), ["entity", "term"]
    )
    disclosing_terms = store(
        disclosing_terms.groupBy("entity", "context").agg(
            F.collect_list("term").alias("disclosing")
        )
    )
    mentions_by_row = mentions.join(disclosing_terms, ["entity", "context"]).groupBy(
        *ROW_KEY
    )
    return store(
        mentions_by_row.agg(F.flatten(F.collect_list("disclosing")).alias("disclosing"))
    )


def _hash_terms_and_stems(words: Words) -> np.ndarray:
    """Return two rows of hashes: one for the words and one for their stems (the first `STEM_CHARACTERS` characters)."""
    ends = words.starts
    for _ in range(STEM_CHARACTERS):
        ends = np.minimum(ends + _CHARACTER_BYTES[words.data[ends] >> 4], words.ends)
    stems = Words(words.data, words.starts, ends, words.offsets)
    return np.stack([words.hashes, ~stems.hashes]).view(np.int64)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the document frequency of each term and stem."""

    def count_batch(words: Words) -> pa.RecordBatch:
        terms = _hash_terms_and_stems(words).ravel()
        term_ids, first_indices = arrays.first_seen(terms)
        term_doc_keys = np.sort(
            term_ids << 32 | np.tile(arrays.offsets_to_row_indices(words.offsets), 2)
        )
        doc_frequencies = np.bincount(
            term_doc_keys[arrays.run_start_mask(term_doc_keys)] >> 32
        )
        return pa.record_batch(
            {"term": terms[first_indices], "documents": doc_frequencies}
        )

    return arrays.preaggregate_counts(
        count_batch(texts.terms()) for _, texts in blocks(batches)
    )


class _ParsedText:
    """A text's entity spans, and its non-entity terms with their code point offsets."""

    def __init__(self, text: str, policy: Policy):
        self.entities = policy.entities(text)
        words = Texts.of(pa.array([text])).terms()
        byte_to_char = arrays.counts_to_offsets(words.data & 0xC0 != 0x80)
        starts = byte_to_char[words.starts]
        ends = byte_to_char[words.ends]
        is_entity = np.zeros(len(text), bool)
        for span in self.entities:
            is_entity[span.start : span.end] = True
        term_mask = ~(is_entity[starts] | is_entity[ends - 1])
        self.starts = starts[term_mask]
        self.ends = ends[term_mask]
        self.terms = _hash_terms_and_stems(words)[:, term_mask]


def _extract_mentions(
    policy: Policy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per (document, entity) pair, with the distinct terms and stems in the entity's context windows."""
    for batch, _ in blocks(batches):
        contexts = {}
        for row_index, text in enumerate(batch["text"].to_pylist()):
            parsed = _ParsedText(text, policy)
            for span in parsed.entities:
                word_index = np.searchsorted(parsed.starts, span.start)
                context_terms = parsed.terms[
                    :,
                    max(0, word_index - policy.context_words) : word_index
                    + policy.context_words,
                ]
                entity_hash = (
                    xxhash.xxh3_64_intdigest(normalize_identifier(text, span).encode())
                    - 2**63
                )
                contexts.setdefault((row_index, entity_hash), set()).update(
                    context_terms.ravel().tolist()
                )
        if contexts:
            row_indices, entity_hashes = zip(*contexts, strict=True)
            terms = pa.array(map(list, contexts.values()), pa.list_(pa.int64()))
            keys = batch.select(ROW_KEY).take(list(row_indices))
            yield keys.append_column("entity", pa.array(entity_hashes)).append_column(
                "terms", terms
            )


def _redact_batch(
    texts: pa.Array, disclosing_terms: pa.Array, policy: Policy
) -> pa.Array:
    results = (
        _redact_text(text.as_py(), terms.as_py() or [], policy)
        for text, terms in zip(texts, disclosing_terms, strict=True)
    )
    return pa.array(
        results,
        pa.struct({"text": pa.string(), "spans": pa.list_(pa.struct(_SPAN_FIELDS))}),
    )


def _redact_text(
    text: str, disclosing_terms: list[int], policy: Policy
) -> tuple[str, list[Span]]:
    """Return the sanitised text and the redacted spans. Overlapping spans share the first span's replacement."""
    replacements = {span: f"<{span.kind.upper()}>" for span in policy.entities(text)}
    if disclosing_terms:
        parsed = _ParsedText(text, policy)
        term_discloses, stem_discloses = np.isin(parsed.terms, disclosing_terms)
        for word_index in np.flatnonzero(term_discloses):
            start = int(parsed.starts[word_index])
            end = int(parsed.ends[word_index])
            has_safe_stem = (
                end - start > STEM_CHARACTERS and not stem_discloses[word_index]
            )
            replacements[Span("term", start, end)] = (
                text[start : start + STEM_CHARACTERS] + "…" if has_safe_stem else "…"
            )
    spans = sorted(replacements, key=lambda span: span.start)
    parts = []
    cursor = 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], replacements[span]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:], spans
