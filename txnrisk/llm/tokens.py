"""Encode texts as token ids, caching the ids of each distinct word when the tokenizer's rules allow it."""

import json
import re
import string
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from txnrisk.llm.arrays import to_binary_array, counts_to_offsets
from txnrisk.llm.texts import block_slices

# An encoder clears its word cache once it exceeds this size.
MAX_CACHED_WORDS = 1_500_000

_SPLIT_BYTES = 16_000_000
_WORDS_PER_CALL = 200
_TRAILING_PUNCTUATION = string.punctuation.replace("_", "")
# Latin, Greek and Cyrillic letters that remain a single letter after normalization, which excludes "İ".
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ώЀ-џ]+$"

# Normalizers that neither operate across whitespace nor remove it.
_LOWERCASE = {"type": "Lowercase"}
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    _LOWERCASE,
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]

# Pre-tokenizers that split on and drop all whitespace, and also split between letters and punctuation.
_WORD_PRE_TOKENIZERS = [
    {"type": "Whitespace"},
    {"type": "BertPreTokenizer"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


def get_encoder_factory(tokenizer_json: str) -> Callable[[], "TextEncoder"]:
    """Return a factory for the fastest encoder that produces exactly the same ids as the given tokenizer."""
    config = json.loads(tokenizer_json)

    def get_steps(section: str, list_key: str) -> list[dict]:
        return (
            config[section].get(list_key, [config[section]])
            if config.get(section)
            else []
        )

    normalizers = get_steps("normalizer", "normalizers")
    model = config["model"]
    if not (
        all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and any(
            step in _WORD_PRE_TOKENIZERS
            for step in get_steps("pre_tokenizer", "pretokenizers")[:1]
        )
        and all(
            re.fullmatch(r"[<\[]\S+", token["content"])
            for token in config["added_tokens"]
        )
    ):
        return partial(TextEncoder, tokenizer_json)
    suffix = model.get("end_of_word_suffix")
    word_end_ids = (
        [
            token_id
            for token, token_id in model["vocab"].items()
            if token.endswith(suffix)
        ]
        if suffix
        else []
    )
    return partial(
        WordEncoder,
        tokenizer_json,
        _LOWERCASE in normalizers,
        np.array(word_end_ids, np.int64),
    )


class TextEncoder:
    """A tokenizer that adds no special tokens and neither pads nor truncates."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and per-text token counts for each block of `texts`."""
        return (self._ask(texts[rows].to_pylist()) for rows in block_slices(texts))

    def _ask(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), "<u4"), np.fromiter(
            map(len, ids), np.int64
        )


class WordEncoder(TextEncoder):
    """A caching encoder for tokenizers that encode each word of a text independently."""

    def __init__(
        self, tokenizer_json: str, ignore_case: bool, word_end_ids: np.ndarray
    ):
        super().__init__(tokenizer_json)
        self._ignores_case, self._ends_word = ignore_case, np.zeros(
            self._tokenizer.get_vocab_size(), bool
        )
        self._ends_word[word_end_ids] = True
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in (
            texts[rows].cast(pa.string()) for rows in block_slices(texts, _SPLIT_BYTES)
        ):
            words = pc.ascii_split_whitespace(chunk)
            text_offsets = words.offsets.to_numpy()
            words = words.values.dictionary_encode()
            cache_indices = self._look_up(self._halves(words.dictionary))
            entry_ids, entry_offsets = _flatten_ids(self._ids.take(cache_indices))
            word_ids = to_binary_array(entry_ids, entry_offsets[::2])
            for rows in block_slices(chunk):
                bounds = text_offsets[rows.start : rows.stop + 1]
                ids, offsets = _flatten_ids(
                    word_ids.take(words.indices[bounds[0] : bounds[-1]])
                )
                yield ids, np.diff(offsets[bounds - bounds[0]]).astype(np.int64)

    def _halves(self, words: pa.Array) -> pa.Array:
        """Split each word into two cache entries: its letters and trailing punctuation, or the whole word and "".

        This lets variants such as "The" and "the," share one tokenizer call.
        """
        stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
        is_plain = pc.match_substring_regex(stems, _PLAIN_WORD_PATTERN)
        if self._ignores_case:
            words = pc.if_else(is_plain, pc.ascii_lower(words), words)
        lengths = pc.binary_length(words)
        split_points = pc.if_else(is_plain, pc.binary_length(stems), lengths)
        offsets = counts_to_offsets(
            np.column_stack([split_points, pc.subtract(lengths, split_points)]).ravel()
        )
        return to_binary_array(
            np.frombuffer(words.buffers()[2] or b"", np.uint8), offsets
        ).view(pa.string())

    def _look_up(self, entries: pa.Array) -> np.ndarray:
        """Return the cache index of each entry, tokenizing and caching any misses."""
        if len(self._entries) > MAX_CACHED_WORDS:
            self._forget()
        encoded = entries.dictionary_encode()
        # Build the hash table on the small input and probe it with the cache, to avoid building one on the large side.
        matches = (
            pc.index_in(self._entries, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        is_alpha = pc.utf8_is_alpha(encoded.dictionary).to_numpy(zero_copy_only=False)
        for tokenize, mask in ((self._ask, ~is_alpha), (self._ask_as_one, is_alpha)):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[misses] = len(self._entries) + np.arange(len(misses))
            self._remember(encoded.dictionary.take(misses), tokenize)
        return cache_indices[encoded.indices.to_numpy()]

    def _remember(
        self,
        entries: pa.Array,
        tokenize: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
    ) -> None:
        results = (
            tokenize(entries[i:][:_WORDS_PER_CALL].to_pylist())
            for i in range(0, len(entries), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    to_binary_array(ids, counts_to_offsets(sizes))
                    for ids, sizes in results
                ),
            ]
        )
        self._entries = pa.concat_arrays([self._entries, entries])

    def _ask_as_one(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize `words` as one joined string, which costs half as much as tokenizing them individually.

        Falls back to individual words unless the result has exactly one end-of-word token per word.
        """
        if self._ends_word.any():
            ids, _ = self._ask([" ".join(words)])
            if len(ends := np.flatnonzero(self._ends_word[ids])) == len(words):
                return ids, np.diff(ends, prepend=-1)
        return self._ask(words)

    def _forget(self) -> None:
        self._entries, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())


def _flatten_ids(rows: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token ids and each row's offset in it. `rows` must be newly built, not a slice."""
    _, offsets, data = rows.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(rows) + 1) // 4
    return np.frombuffer(data or b"", "<u4", offsets[-1]), offsets
