"""Vectorized 64-bit fingerprinting of byte spans, words and word shingles."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from creditloom.llm.kernels.arrays import (
    changes,
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# LOW_BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit load.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit fingerprint over all bytes of each span."""
    windows = read_uint64_windows(data)
    hashes = mix64(
        windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    num_extra_chunks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, num_extra_chunks)
    offsets = 8 * concat_ranges(1, num_extra_chunks)
    chunks = (
        windows[starts[span_idx] + offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    np.add.at(
        hashes, span_idx, mix64(chunks + offsets.astype(np.uint64) * GOLDEN_GAMMA)
    )
    return mix64(hashes)


def find_word_spans(
    is_word_byte: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the start and length of each run of word bytes, and the word count per text."""
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return starts, ends - starts, np.diff(np.searchsorted(starts, offsets))


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle fingerprints, flattened, and the count per text.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_size`` words yields one shingle; a text with no words yields none.
    """
    data, offsets = flatten_bytes(texts)
    data = data | (((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5)
    starts, lengths, word_counts = find_word_spans(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    word_hashes = np.concatenate(
        [hash_spans(data, starts, lengths), np.zeros(shingle_size, np.uint64)]
    )

    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0
    )
    shingle_starts = concat_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
    available_words = np.repeat(word_counts, shingle_counts)
    shingles = np.zeros(len(shingle_starts), np.uint64)
    for position in range(shingle_size):
        shingles = (shingles ^ (shingles >> 32)) * GOLDEN_GAMMA
        shingles += word_hashes[position:][shingle_starts] * (
            position < available_words
        )

    for start, end in pairwise(lengths_to_offsets(shingle_counts).tolist()):
        shingles[start:end].sort()
    text_indices = lengths_to_row_indices(shingle_counts)
    is_distinct = changes(text_indices, shingles)
    return shingles[is_distinct], np.bincount(
        text_indices[is_distinct], minlength=len(texts)
    )
