"""Word shingles of a text, as integer keys for indexing and as word tuples for exact verification."""

import string

import numpy as np
import pyarrow as pa

from lakelearn.llm.batches import lengths_to_offsets, utf8_bytes
from lakelearn.llm.words import (
    find_words,
    make_fold_table,
    ngram_hashes,
    sorted_distinct,
)

WHITESPACE_FOLD_TABLE = make_fold_table(string.whitespace)


def shingle_keys(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle keys in ascending order. Long shingles, which tend to be rare, sort first."""
    data, offsets = utf8_bytes(texts)
    words = find_words(data, offsets, WHITESPACE_FOLD_TABLE)
    keys = _encode_keys(words.hashes, words.lengths, width)
    word_offsets = np.searchsorted(words.starts, offsets).tolist()
    return [
        (
            sorted_distinct(keys[start : end - width + 1])
            if end - start >= width
            else _encode_keys(
                words.hashes[start:end], words.lengths[start:end], max(end - start, 1)
            )
        )
        for start, end in zip(word_offsets, word_offsets[1:])
    ]


def shingle_set(text: str, width: int) -> set[tuple[bytes, ...]]:
    words = text.encode().lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def _encode_keys(hashes: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    offsets = lengths_to_offsets(lengths)
    inverted_lengths = 127 - np.minimum(offsets[width:] - offsets[:-width], 127)
    return (inverted_lengths << 56) | (
        ngram_hashes(hashes, width) >> np.uint64(8)
    ).view(np.int64)
