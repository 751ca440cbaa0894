import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    edge_case_rows,
    as_multiset,
    corpus,
    generate_text,
    sample_rows,
)
from txnrisk.llm import queries
from txnrisk.llm.packing import (
    assemble_sequences,
    best_fit,
    tokenize_and_chunk,
    pack_chunks,
)


def tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows, path, capacity):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), capacity):
            yield doc_id, start, len(ids[start : start + capacity]), len(ids), ids[
                start : start + capacity
            ].tobytes()


def get_validated_sequence_lengths(packed_chunks):
    """Yield each sequence's length, asserting that its chunks are contiguous from offset 0."""
    sequences = defaultdict(list)
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for chunks in sequences.values():
        *offsets, total = accumulate((chunk.length for chunk in chunks), initial=0)
        assert [chunk.offset for chunk in chunks] == offsets
        yield total


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_token_ids_match_full_text_tokenization(spark, name):
    rows = [
        *edge_case_rows(),
        (30, "It's ΟΔΟΣ é ́x İ. a_ 12,5\x1c<|endoftext|>a <|startoftext|> \x85 'll "),
    ]
    packed_chunks = pack_chunks(
        tokenize_and_chunk(corpus(spark, rows), tokenizer_path(name), 512),
        512,
        shard_pieces=100,
    ).collect()
    assert as_multiset(chunk[:5] for chunk in packed_chunks) == as_multiset(
        expected_pieces(rows, tokenizer_path(name), 512)
    )
    assert max(get_validated_sequence_lengths(packed_chunks)) == 512


def test_sequences_contain_their_chunks_and_are_padded(spark):
    docs = corpus(spark, [(i, generate_text(i, i)) for i in range(25)])
    packed_df = pack_chunks(tokenize_and_chunk(docs, tokenizer_path(), 64), 64)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 64, pad_id=-1).collect()
    }
    for chunk in packed_df.collect():
        assert sequences[chunk.sequence_id].ids[chunk.offset :][: chunk.length] == list(
            np.frombuffer(chunk.ids, "<u4")
        )
    for row in sequences.values():
        assert row.ids[row.n_tokens :] == [-1] * (
            0 if row.n_tokens.bit_count() == 1 else 64 - row.n_tokens
        )


def test_colliding_columns_are_preserved_or_overwritten(spark):
    chunks_df = spark.createDataFrame(
        [(5, "a", "b", "c"), (3, "d", "e", "f")], ["length", "row", "piece", "offset"]
    )
    assert sorted(pack_chunks(chunks_df, 8).collect()) == [
        (3, "d", "e", 0, 5),
        (5, "a", "b", 0, 0),
    ]


def test_handles_empty_corpus(spark):
    assert queries.pack_documents(corpus(spark, [])).collect() == []


def test_packs_sample_data_with_minimal_padding(spark, sample_dir):
    packed_chunks = queries.packed_pieces(spark, sample_dir).collect()
    expected = expected_pieces(sample_rows(sample_dir), tokenizer_path(), 2048)
    assert as_multiset(chunk[:5] for chunk in packed_chunks) == as_multiset(
        (*row[:3], zlib.crc32(row[4]), row[3]) for row in expected
    )
    lengths = list(get_validated_sequence_lengths(packed_chunks))
    assert max(lengths) == 2048 and np.mean(lengths) > 0.99 * 2048


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_selects_fullest_sequence_with_enough_space(capacity):
    lengths = sorted(
        random.Random(capacity).choices(range(1, capacity + 1), k=500), reverse=True
    )
    free_space = {}
    for length, sequence_id, offset in zip(
        lengths, *best_fit(lengths, capacity), strict=True
    ):
        best_fit_space = min(
            (space for space in free_space.values() if space >= length),
            default=capacity,
        )
        assert (
            free_space.get(sequence_id, capacity) == best_fit_space == capacity - offset
        )
        free_space[sequence_id] = best_fit_space - length


def test_best_fit_rejects_oversized_chunk():
    with pytest.raises(ValueError, match="does not fit"):
        best_fit([9], 8)
