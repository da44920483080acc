"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Every value is split into chunks, least significant bits first. Level 0 holds the first chunk of every value,
level 1 the second chunk of those that need one, and so on. A bitmap per level marks which values continue,
and a value's rank (the number of set bits before it) is its position in the next level. A rank directory
with one entry per 512 bits makes that a constant-time lookup.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

CHUNK_WIDTHS = (1, 2, 4, 8)

_WORDS_PER_RANK = 8
_BITS_PER_RANK = 64 * _WORDS_PER_RANK

# Per-value overhead on every level but the last: a continuation bit plus the amortized rank directory entry.
_CONTINUATION_BITS = 1 + 32 / _BITS_PER_RANK


@dataclass(frozen=True)
class Level:
    """One level of bit-packed ``chunks``, ``width`` bits each. ``continues`` and ``ranks`` are empty on the last level."""

    width: int
    chunks: np.ndarray
    continues: np.ndarray
    ranks: np.ndarray

    def chunks_at(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self.width
        return (self.chunks[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            2**self.width - 1
        )

    def continues_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.continues.view(np.uint8)[positions >> 3] >> (positions & 7)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set continuation bits before each position, using one directory entry and at most eight words."""
        blocks, bit_offsets = np.divmod(positions, _BITS_PER_RANK)
        words = self.continues.reshape(-1, _WORDS_PER_RANK)[blocks]
        full_word_counts = np.bitwise_count(words) * (
            np.arange(_WORDS_PER_RANK) < (bit_offsets >> 6)[:, None]
        )
        low_bits_mask = (
            np.uint64(1) << (bit_offsets & 63).astype(np.uint64)
        ) - np.uint64(1)
        partial_word_counts = np.bitwise_count(
            self.continues[positions >> 6] & low_bits_mask
        )
        return (
            full_word_counts.sum(axis=1, dtype=np.int64)
            + partial_word_counts
            + self.ranks[blocks]
        )


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    chunks_per_byte = 8 // width
    packed = np.zeros(-(-len(chunks) // chunks_per_byte), np.uint8)
    for slot in range(chunks_per_byte):
        slot_chunks = chunks[slot::chunks_per_byte]
        packed[: len(slot_chunks)] |= slot_chunks << (slot * width)
    return packed


def _unpack(packed: np.ndarray, width: int, start: int, stop: int) -> np.ndarray:
    chunks_per_byte = 8 // width
    packed_slice = packed[start // chunks_per_byte : -(-stop // chunks_per_byte)]
    slots = [
        (packed_slice >> (slot * width)) & (2**width - 1)
        for slot in range(chunks_per_byte)
    ]
    return np.stack(slots, axis=1).ravel()[start % chunks_per_byte :][: stop - start]


def choose_chunk_widths(frequencies: np.ndarray) -> tuple[int, ...]:
    """Return the chunk widths that minimize the encoded size when value ``v`` occurs ``frequencies[v]`` times."""
    required_bits = max(len(frequencies) - 1, 1).bit_length()

    @cache
    def minimize_cost(encoded_bits: int) -> tuple[float, tuple[int, ...]]:
        if encoded_bits >= required_bits:
            return 0, ()
        n_values = int(frequencies[2**encoded_bits if encoded_bits else 0 :].sum())
        candidates = []
        for width in CHUNK_WIDTHS:
            cost, widths = minimize_cost(encoded_bits + width)
            candidates.append(
                (
                    cost + n_values * (width + _CONTINUATION_BITS * bool(widths)),
                    (width, *widths),
                )
            )
        return min(candidates)

    return minimize_cost(0)[1]


@dataclass(frozen=True)
class DirectlyAddressableCodes:
    levels: tuple[Level, ...]

    @classmethod
    def encode(
        cls, values: np.ndarray, widths: tuple[int, ...]
    ) -> DirectlyAddressableCodes:
        """Encode fewer than 2**32 unsigned values that fit in ``sum(widths)`` bits."""
        levels = []
        for depth, width in enumerate(widths, 1):
            chunks = _pack(values.astype(np.uint8) & (2**width - 1), width)
            high_bits = values >> width
            n_blocks = len(values) // _BITS_PER_RANK + 1 if depth < len(widths) else 0
            flags = np.zeros(n_blocks * _BITS_PER_RANK, bool)
            flags[: len(values)] = high_bits[: len(flags)]
            words = np.packbits(flags, bitorder="little").view("<u8")
            block_counts = (
                np.bitwise_count(words).reshape(-1, _WORDS_PER_RANK).sum(axis=1)
            )
            levels.append(
                Level(
                    width,
                    chunks,
                    words,
                    (block_counts.cumsum() - block_counts).astype("<u4"),
                )
            )
            values = high_bits.compress(high_bits > 0)
        if len(values):
            raise ValueError(f"a value needs more than {sum(widths)} bits")
        return cls(tuple(levels))

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Decode the values at ``positions``. Each lookup reads only its own chunks and one bitmap block per level."""
        values = np.zeros(len(positions), np.int64)
        rows = np.arange(len(positions))
        shift = 0
        for level in self.levels:
            values[rows] |= level.chunks_at(positions) << shift
            if len(level.continues):
                has_next = level.continues_at(positions)
                rows = rows[has_next]
                positions = level.rank(positions[has_next])
                shift = shift + level.width
        return values

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in ``[start, stop)``. The range stays contiguous, so each level needs two rank queries."""
        level = self.levels[0]
        remaining = DirectlyAddressableCodes(self.levels[1:])
        values = _unpack(level.chunks, level.width, start, stop).astype(np.uint32)
        if remaining.levels:
            continued_indices = np.flatnonzero(
                _unpack(level.continues.view(np.uint8), 1, start, stop).view(bool)
            )
            values[continued_indices] |= (
                remaining.between(*level.rank(np.array([start, stop]))) << level.width
            )
        return values
