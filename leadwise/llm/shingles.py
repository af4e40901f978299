"""Vectorized hashing of texts into sets of word shingles, represented as 64-bit tokens."""

from collections.abc import Sequence

import numpy as np

from leadwise.llm.arrays import GOLDEN_GAMMA, mix64, group_offsets, expand_groups

WHITE_SPACE = b"\t\n\v\f\r"
_NORMALIZATION_TABLE = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE)).lower()


def _hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash, computed in 8-byte chunks, and each text's word count."""
    buffer = b" ".join([b"", *texts, b" " * 8]).translate(_NORMALIZATION_TABLE)
    in_word = np.frombuffer(buffer, np.uint8) != ord(" ")
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    word_counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)

    uint64_windows = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    chunk_counts = (ends - starts + 7) // 8
    word_indices, chunk_indices = expand_groups(chunk_counts)
    positions = starts[word_indices] + 8 * chunk_indices
    remaining_bytes = (ends[word_indices] - positions).astype(np.uint64)
    chunks = uint64_windows[positions] << np.uint64(8) * (
        8 - np.minimum(remaining_bytes, 8)
    )
    hashes = mix64(mix64(chunks) + remaining_bytes * GOLDEN_GAMMA)
    return np.add.reduceat(hashes, group_offsets(chunk_counts)), word_counts


def shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of the `width`-word shingles in each UTF-8 text.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A text with fewer than
    `width` words yields a single token for all of them, and a text with no words yields none.
    """
    hashes, word_counts = _hash_words(texts)
    # Zero-pad each text so that a short text's only shingle doesn't include words from the next.
    padded = np.insert(hashes, np.repeat(np.cumsum(word_counts), width), 0)
    tokens = np.zeros(len(padded) - width + 1, np.uint64)
    for position in range(width):
        tokens = tokens * GOLDEN_GAMMA + padded[position : position + len(tokens)]
    tokens = mix64(tokens)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    token_sets = []
    for offset, count in zip(
        group_offsets(word_counts + width).tolist(),
        shingle_counts.tolist(),
        strict=True,
    ):
        doc_tokens = np.sort(tokens[offset : offset + count])
        token_sets.append(
            np.concatenate(
                [doc_tokens[:1], doc_tokens[1:][doc_tokens[1:] != doc_tokens[:-1]]]
            )
        )
    return token_sets
