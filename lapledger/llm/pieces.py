"""Cached tokenization that encodes each distinct word in a corpus only once."""

import os
import string
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapledger.llm.ragged import to_lists
from lapledger.llm.texts import WHITESPACE, TextBuffer, byte_class, hash_spans

# Rebuilding the cache's hash table is a fixed cost per slice, so tokenizers use larger slices than other operators.
TOKENIZER_SLICE_BYTES = 3 * 2**20

_PUNCTUATION = ".,;:!?"
_IS_PUNCTUATION = byte_class(_PUNCTUATION)
_IS_LETTER = byte_class(string.ascii_letters)

# Letters, digits, and all UTF-8 lead bytes except the four that can start a Unicode whitespace character.
_STARTS_WORD = bytes(
    chr(byte).isalnum() if byte < 128 else byte not in (0xC2, 0xE1, 0xE2, 0xE3)
    for byte in range(256)
)


def read_tokenizer(name: str, tokenizer_dir: str | None = None) -> str:
    """Read a tokenizer's JSON from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def are_tokens_split_safe(added_tokens: Iterable[dict]) -> bool:
    """Return whether a tokenizer's added tokens match the same way after a text is split into pieces."""
    return not any(
        any(token[flag] for flag in ("single_word", "lstrip", "rstrip"))
        or token["content"][0] not in string.punctuation
        or set(token["content"]) & set(_PUNCTUATION + string.whitespace)
        for token in added_tokens
    )


def _split_into_pieces(texts: TextBuffer) -> tuple[pa.Array, np.ndarray]:
    """Pre-tokenize the texts, returning a flat array of pieces and each text's offset into it."""
    is_boundary = np.zeros(len(texts.raw) + 1, bool)
    is_boundary[:-2] = texts.mask(WHITESPACE)[:-1] & texts.mask(_STARTS_WORD)[1:]
    is_boundary[texts.offsets[1:] - 1] = False
    is_boundary[1:-1] |= texts.mask(_IS_LETTER)[:-1] & texts.mask(_IS_PUNCTUATION)[1:]
    is_boundary[texts.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return TextBuffer(texts.raw, bounds).to_arrow().view(pa.string()), np.searchsorted(
        bounds, texts.offsets
    )


class PieceCache:
    """Encodes texts piece by piece and caches each piece's token ids.

    A piece starts at the last whitespace character before a word, or at punctuation that follows a letter.
    Results are exact for tokenizers that also split there, including all that split words by character class.
    The cache stops growing at ``max_bytes`` of text, by which point it holds the most frequent pieces.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], pa.ListArray],
        max_bytes: int = 12 * 2**20,
    ) -> None:
        self._encode_pieces = encode_pieces
        self._max_bytes = max_bytes
        # The empty piece never occurs, so it serves as a sentinel that gives every lookup an entry to compare with.
        self._pieces = pa.array([""])
        self._ids = pa.array([[]], pa.list_(pa.int32()))
        self._hashes = np.zeros(1, np.uint64)
        self._rows = np.zeros(1, np.int32)

    def encode(self, strings: pa.Array) -> pa.ListArray:
        pieces, offsets = _split_into_pieces(TextBuffer.of(strings))
        dict_encoded = pieces.dictionary_encode()
        ids_per_piece = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_lists(ids_per_piece.values, ids_per_piece.offsets.to_numpy()[offsets])

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.ListArray:
        """Return each piece's token ids, encoding any that are not cached.

        Pieces are looked up by hash and verified by text, so a hash collision only causes a cache miss.
        """
        texts = TextBuffer.of(distinct_pieces)
        hashes = hash_spans(texts.raw, texts.offsets[:-1], np.diff(texts.offsets))
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        rows = np.empty(len(order), np.int64)
        rows[order] = self._rows.take(positions, mode="clip")
        is_miss = pc.not_equal(self._pieces.take(rows), distinct_pieces).to_numpy(
            zero_copy_only=False
        )
        new_pieces = distinct_pieces.filter(is_miss)
        rows[is_miss] = len(self._pieces) + np.arange(len(new_pieces))

        words = new_pieces.to_numpy(zero_copy_only=False).tolist()
        encoded_batches = [
            self._encode_pieces(words[start : start + 2048])
            for start in range(0, len(words), 2048)
        ]
        ids = pa.concat_arrays([self._ids, *encoded_batches])
        if self._pieces.nbytes < self._max_bytes:
            self._pieces, self._ids = pa.concat_arrays([self._pieces, new_pieces]), ids
            self._hashes = np.insert(
                self._hashes, positions[is_miss[order]], hashes[order[is_miss[order]]]
            )
            self._rows = np.insert(
                self._rows, positions[is_miss[order]], rows[order[is_miss[order]]]
            )
        return ids.take(rows)
