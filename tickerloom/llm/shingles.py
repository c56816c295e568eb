"""Vectorized computation of word n-gram (shingle) sets as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tickerloom.llm.text_arrays import (
    NOT_WHITE_SPACE,
    Words,
    find_words,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
)

_LENGTH_BITS = 7
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _hash_words(words: Words) -> np.ndarray:
    """Hash each word in 8-byte blocks, mixing in each block's distance from the end of the word."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(words.data), "<u8", padded, strides=(1,))
    n_blocks = (words.lengths + 7) >> 3
    offsets = 8 * concat_ranges(np.zeros_like(n_blocks), n_blocks)
    remaining = np.repeat(words.lengths, n_blocks) - offsets
    blocks = (
        uint64_view[np.repeat(words.begins, n_blocks) + offsets]
        & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    prefix_sums = np.cumsum(
        _splitmix64_finalize(_splitmix64_finalize(blocks) + remaining.view(np.uint64))
    )
    return np.diff(prefix_sums[np.cumsum(n_blocks) - 1], prepend=np.uint64(0))


def build_shingle_sets(
    texts: pa.Array, width: int, longest_first: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct n-gram hashes, concatenated, and their counts. Requires at least one text.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `width` words produces a single
    n-gram of all its words, and a text with no words produces none. With `longest_first`, the high bits of each hash
    encode the length so that longer n-grams sort first.
    """
    words = find_words(texts, NOT_WHITE_SPACE)
    n_words = np.diff(words.firsts)
    starts = words.firsts[:-1] + (width - 1) * np.arange(len(texts))
    positions = concat_ranges(starts, n_words)
    n_positions = starts[-1] + n_words[-1]

    def reduce_windows(word_values: np.ndarray, multiplier: int) -> np.ndarray:
        # Zero-pad after each text so that n-grams never cross text boundaries.
        padded = np.zeros(n_positions + width, np.uint64)
        result = np.zeros(n_positions, np.uint64)
        padded[positions] = word_values
        for shift in range(width):
            result *= np.uint64(multiplier)
            result += padded[shift : shift + n_positions]
        return result

    hashes = _splitmix64_finalize(
        reduce_windows(_hash_words(words), 0x9E3779B97F4A7C15)
    )
    if longest_first:
        lengths = np.minimum(reduce_windows(words.lengths, 1), (1 << _LENGTH_BITS) - 1)
        hashes = ~lengths << (64 - _LENGTH_BITS) | hashes >> _LENGTH_BITS
    counts = np.maximum(n_words - width + 1, n_words > 0)
    hashes = hashes[concat_ranges(starts, counts)]
    offsets = counts_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        hashes[start:end].sort()
    distinct_mask = run_start_mask(hashes)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return hashes[distinct_mask], np.diff(counts_to_offsets(distinct_mask)[offsets])
