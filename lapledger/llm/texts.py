"""Utilities for storing text batches as flat byte arrays, tokenizing them and computing 64-bit word hashes."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from lapledger.llm.ragged import (
    split_by_size,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

SLICE_BYTES = 2 * 2**20

# Per-row overhead added to the text size, so that a slice of many empty texts is also bounded.
_ROW_BYTES = 256

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def byte_class(chars: str, beyond_ascii: bool = False) -> bytes:
    """Build a ``TextBuffer.mask`` lookup table matching the ASCII ``chars`` and, optionally, all non-ASCII bytes."""
    return bytes(
        chr(byte) in chars if byte < 128 else beyond_ascii for byte in range(256)
    )


WHITESPACE = byte_class(string.whitespace)
_ALPHANUMERIC = byte_class(string.ascii_letters + string.digits, beyond_ascii=True)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as every operator expects."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices small enough to process at once, without splitting any text."""
    return split_by_size(pc.binary_length(texts).to_numpy() + _ROW_BYTES, slice_bytes)


def map_text_column(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to size-bounded slices of ``sanitize_text(text)``."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_text_slices(batch, slice_bytes):
                yield func(batch[row_slice])
        # The Python worker is reused across tasks, so release unused memory before it goes idle.
        pa.default_memory_pool().release_unused()

    return arrow_udf(map_slices, return_type)(sanitize_text(text))


@dataclass(frozen=True)
class TextBuffer:
    """The concatenated UTF-8 bytes of a batch of texts."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBuffer:
        """Build a buffer from an Arrow string or binary array with no nulls."""
        binary = texts.cast(pa.large_binary())
        _, offsets_buffer, data = binary.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        return cls(
            data[offsets[0] : offsets[-1]].to_pybytes() if data else b"",
            offsets - offsets[0],
        )

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    def mask(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes matched by a ``byte_class`` lookup table."""
        return np.frombuffer(self.raw.translate(lookup_table), bool)

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.raw),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)


@dataclass(frozen=True)
class WordSpans:
    """Byte spans within ``raw``. The spans of text ``i`` have indices ``offsets[i]`` to ``offsets[i + 1] - 1``."""

    raw: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def where(
        cls, texts: TextBuffer, mask: np.ndarray, split_points: np.ndarray | None = None
    ) -> WordSpans:
        """Build spans from runs of bytes selected by ``mask``, split at text boundaries and before ``split_points``."""
        continues_span = np.zeros(len(mask) + 1, bool)
        continues_span[1:-1] = mask[1:] & mask[:-1]
        continues_span[texts.offsets] = False
        if split_points is not None:
            continues_span[split_points] = False
        starts = np.flatnonzero(mask & ~continues_span[:-1])
        inclusive_ends = np.flatnonzero(mask & ~continues_span[1:])
        return cls(
            texts.raw,
            starts,
            inclusive_ends + 1 - starts,
            np.searchsorted(starts, texts.offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        return offsets_to_parent_indices(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.raw, self.starts, self.lengths)


def tokenize_whitespace(texts: TextBuffer) -> WordSpans:
    """Split texts on ASCII whitespace and lowercase ASCII letters."""
    return WordSpans.where(
        TextBuffer(texts.raw.lower(), texts.offsets), ~texts.mask(WHITESPACE)
    )


def tokenize_alphanumeric(strings: pa.Array) -> WordSpans:
    """Split texts into lowercase alphanumeric words. Each Chinese or Japanese character is a separate word."""
    texts = TextBuffer.of(pc.utf8_lower(strings))
    data = texts.data
    word_mask = texts.mask(_ALPHANUMERIC).copy()
    lead_indices = np.flatnonzero(data >= 0xC2)
    # Treat U+0080 to U+00BF and U+2000 to U+2FFF (spaces, quotes, dashes and symbols) as separators.
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        word_mask[
            lead_indices[data[lead_indices] == lead_byte, None] + np.arange(width)
        ] = False
    cjk_starts = lead_indices[
        (data[lead_indices] >= 0xE3) & (data[lead_indices] <= 0xE9)
    ]
    return WordSpans.where(
        texts, word_mask, np.concatenate([cjk_starts, cjk_starts + 3])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_spans(raw: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span in 8-byte blocks."""
    windows = np.ndarray(len(raw) + 1, "<u8", raw + bytes(8), strides=(1,))
    hashes = (
        mix64(windows[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _HASH_MULTIPLIER
    )
    long_spans = np.flatnonzero(lengths > 8)
    num_extra_blocks = (lengths[long_spans] - 1) >> 3
    spans = np.repeat(long_spans, num_extra_blocks)
    block_offsets = 8 * concat_ranges(1, num_extra_blocks)
    blocks = (
        windows[starts[spans] + block_offsets]
        & _BYTE_PREFIX_MASKS[np.minimum(lengths[spans] - block_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(mix64(blocks) + block_offsets.astype(np.uint64)),
        lengths_to_offsets(num_extra_blocks)[:-1],
    )
    return hashes


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's word n-grams, in order, and their offsets.

    A non-empty text with fewer than ``n`` words produces a single n-gram of all its words.
    """
    word_counts = np.diff(offsets)
    # Zero-pad each text so that n-grams don't cross text boundaries.
    padded = np.insert(hashes, np.repeat(offsets[1:], n - 1), 0)
    num_windows = max(len(padded) - n + 1, 0)
    ngrams = padded[:num_windows].copy()
    for shift in range(1, n):
        ngrams *= _HASH_MULTIPLIER
        ngrams += padded[shift : shift + num_windows]
    ngram_counts = np.maximum(word_counts - n + 1, np.minimum(word_counts, 1))
    return mix64(
        ngrams[
            concat_ranges(
                offsets[:-1] + np.arange(len(word_counts)) * (n - 1), ngram_counts
            )
        ]
    ), lengths_to_offsets(ngram_counts)
