"""Vectorised 64-bit hashing of the words and word n-grams in a batch of texts, using NumPy."""

import string
from typing import NamedTuple

import numpy as np

from lakelearn.llm.batches import lengths_to_offsets, concat_ranges

SPACE = ord(" ")

# The multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """Parallel arrays of each word's byte offset, byte length and hash."""

    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray


def make_fold_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases ASCII letters and maps ``separators`` to spaces."""
    replacements = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(), replacements.encode()
    )


def find_words(data: np.ndarray, offsets: np.ndarray, fold_table: bytes) -> Words:
    """Normalise ``data`` with ``fold_table``, then locate and hash the words of the texts delimited by ``offsets``."""
    folded = data.tobytes().translate(fold_table) + b" "
    in_word = np.frombuffer(folded, np.uint8) != SPACE
    continues_word = in_word & np.roll(in_word, 1)
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word)
    lengths = np.flatnonzero(in_word[:-1] & ~continues_word[1:]) + 1 - starts
    return Words(starts, lengths, span_hashes(folded, starts, lengths))


def span_hashes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash non-empty byte spans in 8-byte blocks, truncating the last block at the end of the span."""
    block_counts = (lengths + 7) // 8
    block_offsets = lengths_to_offsets(block_counts)
    block_indices = concat_ranges(0, block_counts)
    blocks = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)[
        np.repeat(starts, block_counts) + 8 * block_indices
    ]
    blocks[block_offsets[1:] - 1] <<= (8 * (-lengths & 7)).view(np.uint64)
    sums = np.add.reduceat(
        mix_hash(blocks + block_indices.view(np.uint64) * GOLDEN), block_offsets[:-1]
    )
    return mix_hash(sums + lengths.view(np.uint64))


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` words, indexed by the position of its first word."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for shift in range(1, width):
        combined *= GOLDEN
        combined += hashes[shift : shift + count]
    return mix_hash(combined)


def mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * MIX_1
    values = (values ^ (values >> np.uint64(27))) * MIX_2
    return values ^ (values >> np.uint64(31))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate ``values``. Several times faster than the hash-based ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
