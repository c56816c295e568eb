from __future__ import annotations

import os
import random
import struct
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_rows
from tickerloom.llm import queries, tokens
from tickerloom.llm.packing import assemble_sequences, pack_pieces, plan_packing
from tickerloom.llm.tokens import Vocabulary, tokenize_into_pieces
from tickerloom.llm.training_rows import training_rows

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
PIECES_SCHEMA = "doc_id BIGINT, piece INT, length BIGINT"


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_pieces(rows, capacity: int, name: str = WORD_BPE) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return pieces


def pack_sequentially(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Return the (sequence_id, offset) of each piece. `lengths` must be sorted in descending order."""
    placements, sequence_lengths = {}, []

    def assign_piece(piece: int, sequence_id: int) -> None:
        sequence_lengths.extend([0] * (sequence_id == len(sequence_lengths)))
        placements[piece] = sequence_id, sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += lengths[piece]

    large_pieces = [
        piece for piece, length in enumerate(lengths) if 3 * length > capacity
    ]
    while large_pieces:
        assign_piece(large_pieces.pop(0), len(sequence_lengths))
        if candidate_pieces := [
            piece
            for piece in large_pieces
            if sequence_lengths[-1] + lengths[piece] <= capacity
        ]:
            large_pieces.remove(candidate_pieces[0])
            assign_piece(candidate_pieces[0], len(sequence_lengths) - 1)
    for piece in range(len(placements), len(lengths)):
        candidate_sequences = [
            sequence_id
            for sequence_id, used in enumerate(sequence_lengths)
            if used + lengths[piece] <= capacity
        ]
        assign_piece(
            piece,
            max(
                candidate_sequences,
                key=sequence_lengths.__getitem__,
                default=len(sequence_lengths),
            ),
        )
    return [placements[piece] for piece in range(len(lengths))]


@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=80)
        )
    )
)
def test_histogram_plan_matches_sequential_packing(case):
    capacity = case[0]
    lengths = sorted(case[1], reverse=True)
    placements = [
        (run.first_sequence + sequence_index, run.offset + slot * run.length)
        for run in sorted(
            plan_packing(Counter(lengths), capacity), key=lambda run: -run.length
        )
        for sequence_index in range(run.sequences)
        for slot in range(run.each)
    ]
    assert placements == pack_sequentially(lengths, capacity)


def test_trillion_piece_plan_is_compact_with_minimal_padding():
    rng = random.Random(1)
    counts = {
        length: rng.randint(1, 10**12 // (length + 300)) for length in range(1, 4097)
    }
    runs = plan_packing(counts, 4096)
    num_sequences = max(run.first_sequence + run.sequences for run in runs)
    assert len(runs) < 5 * 4096
    assert sum(run.sequences * run.each for run in runs) == sum(counts.values())
    assert num_sequences * 4096 < 1.0001 * sum(
        length * count for length, count in counts.items()
    )


def test_large_pieces_are_paired_and_small_pieces_use_best_fit(spark):
    lengths = [8, 7, 6, 5, 5, 4, 3, 1, 12]
    packed_df = pack_pieces(
        create_df(
            spark,
            PIECES_SCHEMA,
            [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        ),
        12,
    )
    placements = [
        (1, 0),
        (2, 0),
        (3, 0),
        (2, 7),
        (3, 6),
        (1, 8),
        (4, 0),
        (3, 11),
        (0, 0),
    ]
    assert [row[-2:] for row in sorted(collect_rows(packed_df))] == placements


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, like_a_cluster):
    rng = random.Random(2)
    rows = [
        (doc_id, 0, 7 if doc_id % 3 else rng.randint(1, 50)) for doc_id in range(900)
    ]
    rows.sort(key=lambda row: -row[2])
    placements = pack_sequentially([length for *_, length in rows], 50)
    pieces_df = with_conflicting_columns(
        create_df(spark, PIECES_SCHEMA, rows)
    ).repartition(5)
    packed_df = pack_pieces(pieces_df, 50).select(
        "doc_id", "row_no", "sequence_id", "offset"
    )
    assert_rows_equal(
        packed_df,
        [(row[0], "row_no", *placement) for row, placement in zip(rows, placements)],
    )


@pytest.mark.parametrize("length", [None, 0, 13])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(create_df(spark, PIECES_SCHEMA, [(1, 0, 3), (2, 0, length)]), 12)


FRAGMENTS = [
    *" \t\n\x0b\x0c\r\x1c\x85\xa0\u2003's\u03a3\u0130e\u0301\u1100\u1161 1.\x00",
    "<|endoftext|>",
    "'ll",
]
FRAGMENTS += [",", "...", ".)", "Word", "unthinkably"]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    encode = tokens._CachingWordEncoder(tokenizer(WORD_BPE))
    for batch in (texts[:1], texts):
        ids, offsets = encode(pa.array(batch))
        expected = [
            tokenizer(WORD_BPE).encode(text, add_special_tokens=False).ids
            for text in batch
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected


def test_punctuation_splitting_preserves_token_ids_for_unicode_letters():
    characters = pa.array(
        [
            chr(code_point)
            for code_point in range(0x110000)
            if not 0xD800 <= code_point <= 0xDFFF
        ]
    )
    letters = characters.filter(
        pc.match_substring_regex(characters, r"\p{Ll}|\p{Lu}")
    ).to_pylist()
    text = " ".join(f"{letter}. a{letter},b {letter}" for letter in letters)
    ids, _ = tokens._CachingWordEncoder(tokenizer(WORD_BPE))(pa.array([text]))
    assert np.array_equal(ids, tokenizer(WORD_BPE).encode(text).ids)


def test_per_word_encoding_handles_added_token_inside_word():
    extended_tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_BPE))
    extended_tokenizer.add_tokens(["zqz"])
    texts = ["one leftzqzright, two.", "zqz three leftzqzright", "two zqz"]
    encode = tokens._CachingWordEncoder(extended_tokenizer)
    ids, offsets = encode(pa.array(texts))
    assert [chunk.tolist() for chunk in np.split(ids, offsets[1:-1])] == [
        extended_tokenizer.encode(text).ids for text in texts
    ]


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 500)
    encode = tokens._CachingWordEncoder(tokenizer(WORD_BPE))
    for text in (generate_text(seed, 40) for seed in range(8)):
        assert (
            encode(pa.array([text]))[0].tolist() == tokenizer(WORD_BPE).encode(text).ids
        )


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        tokenize_into_pieces(
            create_documents_df(spark, []),
            Vocabulary(get_tokenizer_path(BYTE_BPE), 1, by_word=True),
            8,
        )


@pytest.mark.parametrize(("name", "by_word"), [(WORD_BPE, True), (BYTE_BPE, False)])
def test_edge_case_documents_round_trip_through_sequences(spark, name, by_word):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (50, "twice"), (50, "twice")]
    rows += [(51, "a " * 255), (52, "a " * 256)]
    expected = reference_pieces(rows, 256, name)
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, rows),
        Vocabulary(get_tokenizer_path(name), 1, by_word),
        256,
    )
    assert_rows_equal(pieces_df, expected)

    unpacked_pieces = []
    for sequence in assemble_sequences(pack_pieces(pieces_df, 256)).collect():
        assert len(sequence.ids) == 4 * sequence.length <= 4 * 256
        end_offsets = [
            *(piece.offset for piece in sequence.pieces[1:]),
            sequence.length,
        ]
        for piece, end in zip(sequence.pieces, end_offsets):
            unpacked_pieces.append(
                (
                    piece.doc_id,
                    piece.piece,
                    bytes(sequence.ids[4 * piece.offset : 4 * end]),
                )
            )
    assert_rows_equal(
        unpacked_pieces, [(doc_id, piece, ids) for doc_id, piece, *_, ids in expected]
    )


def test_handles_empty_input_and_invalid_utf8(spark):
    vocabulary = Vocabulary(get_tokenizer_path(WORD_BPE), 1, by_word=True)
    assert_rows_equal(
        assemble_sequences(
            pack_pieces(
                tokenize_into_pieces(create_documents_df(spark, []), vocabulary, 8), 8
            )
        ),
        [],
    )
    # The second byte is invalid UTF-8 on purpose.
    invalid_utf8_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert_rows_equal(
        tokenize_into_pieces(invalid_utf8_df, vocabulary, 8),
        reference_pieces([(1, "a\ufffdb")], 8),
    )


def test_packing_query_packs_all_documents_with_minimal_padding(spark, small_market):
    pieces = reference_pieces(
        read_table_rows(small_market, "documents", "doc_id", "text"), 4096
    )
    pieces.sort(key=lambda piece: (-piece[3], *piece[:2]))
    lengths = [piece[3] for piece in pieces]
    placements = pack_sequentially(lengths, 4096)
    packed_df = queries.packed_documents(spark, small_market)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert_rows_equal(
        packed_df,
        [
            (*piece[:4], zlib.crc32(piece[4]), *placement)
            for piece, placement in zip(pieces, placements)
        ],
    )
    assert max(placements)[0] <= sum(lengths) // 4096 + 1


def test_training_rows_are_padded_and_reset_positions_per_piece(spark, monkeypatch):
    monkeypatch.setattr("tickerloom.llm.training_rows._BLOCK_TOKENS", 6)
    tokenized_docs = [
        [10, 11, 12, 13, 14, 1],
        [20, 21, 22, 1],
        [30, 31, 1],
        [40, 1],
        [1],
    ]
    rows = [
        (doc_id, 0, len(ids), struct.pack(f"<{len(ids)}I", *ids))
        for doc_id, ids in enumerate(tokenized_docs)
    ]
    sequences_df = assemble_sequences(
        pack_pieces(
            spark.createDataFrame(rows, f"{PIECES_SCHEMA}, ids BINARY").coalesce(1), 6
        )
    )
    expected = [
        (0, [10, 11, 12, 13, 14, 1], [0, 1, 2, 3, 4, 5], [1, 1, 1, 1, 1, 1]),
        (1, [20, 21, 22, 1, 40, 1], [0, 1, 2, 3, 0, 1], [1, 1, 1, 1, 2, 2]),
        (2, [30, 31, 1, 1, -7, -7], [0, 1, 2, 0, 0, 0], [1, 1, 1, 2, 0, 0]),
    ]
    assert_rows_equal(training_rows(sequences_df.coalesce(1), 6, pad_id=-7), expected)
    assert_rows_equal(training_rows(sequences_df.limit(0), 6, pad_id=0), [])
    with pytest.raises(Exception, match="6 tokens doesn't fit"):
        training_rows(sequences_df, 5, pad_id=0).collect()
