"""Tokenization with a ``tokenizers`` vocabulary, cached to avoid re-encoding repeated words."""

import json
import string
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lakelearn.llm.batches import utf8_bytes
from lakelearn.llm.words import span_hashes

ID_TYPE = np.dtype("<u4")

# A worker resets its cache at this many pieces, or when the cached text and token ids reach this many bytes.
CACHE_PIECES = 1 << 21
CACHE_BYTES = 56 << 20
ENCODE_BATCH_SIZE = 256

# Byte classes. Control characters and the UTF-8 lead bytes C2 and E1 to E3 may start a whitespace character.
OTHER, LETTER, PUNCTUATION, MAYBE_BLANK, SPACE, LINE_FEED = range(6)
BYTE_CLASSES = np.full(256, OTHER, np.uint8)
BYTE_CLASSES[list(string.ascii_letters.encode())] = LETTER
BYTE_CLASSES[list(string.punctuation.encode())] = PUNCTUATION
BYTE_CLASSES[[*range(0x20), 0xC2, 0xE1, 0xE2, 0xE3]] = MAYBE_BLANK
BYTE_CLASSES[ord(" ")] = SPACE
BYTE_CLASSES[ord("\n")] = LINE_FEED


class CachingTokenizer:
    """A caching tokenizer whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE pre-tokenizes text with a fixed regex before applying merges. When followed by a visible
    character, a space starts a token and a line feed is a token of its own. Tokens also never span from a
    letter into punctuation or whitespace. Splitting at these boundaries leaves few distinct pieces to
    encode. Other tokenizer types, and texts that contain an added token, are encoded without splitting.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self._added = [token["content"] for token in config.get("added_tokens", [])]
        self._can_cut = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        )
        self._cache = _PieceCache(CACHE_PIECES)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = utf8_bytes(texts)
        piece_offsets = self._cuts(texts, data, offsets)
        pieces = pa.LargeStringArray.from_buffers(
            len(piece_offsets) - 1, pa.py_buffer(piece_offsets), pa.py_buffer(data)
        )
        pieces = pieces.dictionary_encode()
        encoded = self._encode_distinct(pieces.dictionary).take(pieces.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(piece_offsets, offsets)],
        )

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._can_cut:
            classes = np.frombuffer(data.tobytes().translate(BYTE_CLASSES), np.uint8)
            before_visible = (classes[1:] < MAYBE_BLANK) & ~is_boundary[1:-1]
            is_boundary[:-2] |= before_visible & (classes[:-1] >= SPACE)
            is_boundary[1:-1] |= before_visible & (classes[:-1] == LINE_FEED)
            is_boundary[1:-1] |= (classes[:-1] == LETTER) & (
                (classes[1:] == PUNCTUATION) | (classes[1:] >= SPACE)
            )
            for token in self._added:
                for text_index in np.flatnonzero(pc.match_substring(texts, token)):
                    is_boundary[offsets[text_index] + 1 : offsets[text_index + 1]] = (
                        False
                    )
        return np.flatnonzero(is_boundary)

    def _encode_distinct(self, pieces: pa.Array) -> pa.ListArray:
        """Encode and insert the cache misses, then read the token ids of all pieces from the cache."""
        if not self._cache.has_room(len(pieces)):
            self._cache = _PieceCache(max(CACHE_PIECES, len(pieces)))
        rows, slots = self._cache.find(pieces)
        misses = np.flatnonzero(rows == 0)
        for start in range(0, len(misses), ENCODE_BATCH_SIZE):
            indices = misses[start : start + ENCODE_BATCH_SIZE]
            batch = pieces.take(indices)
            rows[indices] = self._cache.add(
                batch, self._encode_each(batch), slots[indices]
            )
        return self._cache.ids(rows)

    def _encode_each(self, pieces: pa.Array) -> pa.ListArray:
        words = [
            piece.decode(errors="replace")
            for piece in pieces.cast(pa.large_binary()).to_numpy(False)
        ]
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, np.array(encoding.ids, ID_TYPE))


class _PieceCache:
    """A linear-probing hash table that maps up to ``limit`` pieces to their token ids.

    It grows in place to avoid holding two copies in memory. Row 0 is a sentinel for an empty slot or a cache miss.
    """

    def __init__(self, limit: int):
        self._slots = np.zeros(2 * limit, np.int32)
        self._rows = 1
        self._text = array("B")
        self._text_borders = array("q", [0, 0])
        self._ids = array("I")
        self._id_borders = array("i", [0, 0])

    def has_room(self, pieces: int) -> bool:
        used_bytes = len(self._text) + len(self._ids) * self._ids.itemsize
        return used_bytes < CACHE_BYTES and self._rows + pieces <= len(self._slots) // 2

    def find(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's row and the last slot probed. Hash collisions are resolved by comparing bytes."""
        data, offsets = utf8_bytes(pieces)
        slots = (
            span_hashes(data.tobytes(), offsets[:-1], np.diff(offsets))
            % len(self._slots)
        ).view(np.int64)
        cached = pa.LargeStringArray.from_buffers(
            self._rows, pa.py_buffer(self._text_borders), pa.py_buffer(self._text)
        )
        pending = np.flatnonzero(self._slots[slots])
        while len(pending):
            pending = pending[
                np.asarray(
                    pc.not_equal(
                        cached.take(self._slots[slots[pending]]), pieces.take(pending)
                    )
                )
            ]
            slots[pending] = (slots[pending] + 1) % len(self._slots)
            pending = pending[self._slots[slots[pending]] > 0]
        return self._slots[slots], slots

    def add(self, pieces: pa.Array, ids: pa.ListArray, slots: np.ndarray) -> np.ndarray:
        """Insert pieces and return their rows. If several collide on a slot, all but the last miss on the next lookup."""
        data, offsets = utf8_bytes(pieces)
        self._text_borders.frombytes((len(self._text) + offsets[1:]).tobytes())
        self._id_borders.frombytes(
            (len(self._ids) + ids.offsets.to_numpy()[1:]).tobytes()
        )
        self._text.frombytes(data.tobytes())
        self._ids.frombytes(ids.values.to_numpy().tobytes())
        rows = self._slots[slots] = self._rows + np.arange(len(pieces))
        self._rows += len(pieces)
        return rows

    def ids(self, rows: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.asarray(self._id_borders), np.asarray(self._ids)
        ).take(rows)
