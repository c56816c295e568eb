"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from tickerloom.llm.expressions import null_to_empty
from tickerloom.llm.text_arrays import (
    counts_to_offsets,
    concat_ranges,
    slice_by_size,
    iter_text_chunks,
)

TOKEN_DTYPE = np.dtype("<u4")

_CHUNK_BYTES = 4 << 20
_CALL_BYTES = 4 << 10
_REMEMBERED_BYTES = 8 << 20
_PROBE_TEXT = " It's\t12 a  \u0301b.\r\n\x0b\x0cEnd, e.g.,so... "


@dataclass(frozen=True)
class Vocabulary:
    """A `tokenizers` file and its end-of-text token id. Only the driver needs access to the file.

    Set `by_word` only if the tokenizer drops ASCII whitespace but no letters, never merges across that whitespace, and
    never merges a lowercase letter with a following period or comma. Each task then encodes each distinct word once,
    which produces the same ids several times faster.
    """

    path: str
    end_id: int
    by_word: bool = False


def _load(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets that delimit each text."""
    encoded = [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_DTYPE)
        for text in texts.to_pylist()
    ]
    return np.concatenate(encoded), counts_to_offsets([len(ids) for ids in encoded])


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split texts on whitespace and between a lowercase letter and a following period or comma."""
    separated = pc.replace_substring_regex(
        texts.cast(pa.string()), r"(\p{Ll})([.,])", r"\1 \2"
    )
    return pc.ascii_split_whitespace(separated)


def _build_word_end_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of the token ids that can end a word, all False if the vocabulary has no end-of-word suffix."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab()
    is_end = np.zeros(max(vocabulary.values()) + 1, bool)
    if suffix:
        is_end[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        is_end[list(tokenizer.get_added_tokens_decoder())] = True
    return is_end


class _CachingWordEncoder:
    """An equivalent of `_encode_texts` backed by a bounded cache of word encodings."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._is_end = _build_word_end_mask(tokenizer)
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        word_lists = _split_words(texts)
        n_cached = len(self._words)
        # Dictionary encoding orders values by first occurrence, so cached words keep their indices.
        encoded = pa.concat_arrays(
            [self._words, word_lists.flatten()]
        ).dictionary_encode()
        self._learn(encoded.dictionary[n_cached:])
        self._words, word_indices = (
            encoded.dictionary,
            encoded.indices[n_cached:].to_numpy(),
        )
        starts, counts = self._spans[word_indices].T
        return (
            self._ids[concat_ranges(starts, counts)],
            counts_to_offsets(counts)[word_lists.offsets],
        )

    def _learn(self, words: pa.Array) -> None:
        is_plain = (
            pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False) & self._is_end.any()
        )
        ids = [self._ids]
        spans = np.empty((len(words), 2), np.int64)
        next_offset = len(self._ids)
        for mask, encode in (
            (is_plain, self._encode_plain),
            (~is_plain, self._encode_any),
        ):
            indices = np.flatnonzero(mask)
            selected_words = words.filter(mask)
            for word_slice in slice_by_size(
                pc.binary_length(selected_words).to_numpy(), _CALL_BYTES
            ):
                new_ids, counts = encode(selected_words[word_slice].to_pylist())
                spans[indices[word_slice]] = np.column_stack(
                    [next_offset + counts_to_offsets(counts)[:-1], counts]
                )
                ids.append(new_ids)
                next_offset += len(new_ids)
        self._ids, self._spans = np.concatenate(ids), np.concatenate(
            [self._spans, spans]
        )

    def _encode_any(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the words and the token count per word."""
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoded.ids, TOKEN_DTYPE), np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words like `_encode_any`, but use end-of-word tokens to avoid offset tracking."""
        (encoded,) = self._tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoded.ids, TOKEN_DTYPE)
        ends = np.flatnonzero(self._is_end[ids])
        return (
            (ids, np.diff(ends, prepend=-1))
            if len(ends) == len(words)
            else self._encode_any(words)
        )

    def _forget(self) -> None:
        self._words, self._ids, self._spans = (
            pa.array([], pa.string()),
            np.empty(0, TOKEN_DTYPE),
            np.empty((0, 2), np.int64),
        )


def _validate_word_encoding(tokenizer: Tokenizer) -> None:
    probe = pa.array([_PROBE_TEXT])
    if not np.array_equal(
        _CachingWordEncoder(tokenizer)(probe)[0], _encode_texts(tokenizer, probe)[0]
    ):
        raise ValueError(
            "This tokenizer encodes white space or joins words, so it cannot be applied by word."
        )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, max_length: int
) -> pa.RecordBatch:
    """Split the concatenated token `ids` into per-document pieces of at most `max_length` tokens."""
    n_pieces = -(-sizes // max_length)
    doc_indices = np.repeat(np.arange(len(sizes)), n_pieces)
    piece_indices = concat_ranges(np.zeros_like(sizes), n_pieces)
    lengths = np.minimum(sizes[doc_indices] - piece_indices * max_length, max_length)
    offsets = (counts_to_offsets(lengths) * TOKEN_DTYPE.itemsize).astype(np.int32)
    return pa.RecordBatch.from_pydict(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(lengths),
                [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
            ),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, max_length: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and return rows of doc_id, piece, start, length and ids without a shuffle.

    `ids` holds little-endian uint32 values. Only documents longer than `max_length` tokens are split, into as many
    full pieces as needed plus a remainder. Null or empty text produces just `end_id`, and invalid UTF-8 is replaced
    with U+FFFD. Rows are processed independently: duplicates and null doc_ids are preserved, and empty input produces
    no rows. Other columns are ignored.
    """
    if max_length < 1:
        raise ValueError("A piece must hold at least one token.")
    tokenizer_json = Path(vocabulary.path).read_text(encoding="utf-8")
    if vocabulary.by_word:
        _validate_word_encoding(_load(tokenizer_json))
    tokenizer_json_bc = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            if encode is None:
                tokenizer = _load(tokenizer_json_bc.value)
                encode = (
                    _CachingWordEncoder(tokenizer)
                    if vocabulary.by_word
                    else partial(_encode_texts, tokenizer)
                )
            ids, offsets = encode(chunk["text"])
            yield _split_into_pieces(
                chunk["doc_id"],
                np.insert(ids, offsets[1:], vocabulary.end_id),
                np.diff(offsets) + 1,
                max_length,
            )

    texts = docs.select("doc_id", make_valid_utf8(null_to_empty("text")).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        tokenize_partition,
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )
