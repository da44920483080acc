"""Byte-level BPE encoding and decoding using the vocabulary and merges from a ``tokenizer.json``."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from lapledger.llm.pieces import (
    TOKENIZER_SLICE_BYTES,
    PieceCache,
    are_tokens_split_safe,
)
from lapledger.llm.ragged import split_by_size, lengths_to_offsets
from lapledger.llm.texts import TextBuffer, map_text_column

# Splits text into contractions, letters, digits, other symbols and whitespace. Merges never cross these boundaries.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_NO_SYMBOL = -1


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next code point from U+0100."""
    fallback_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 32
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model.get("type") != "BPE"
        or any(map(model.get, unsupported_options))
        or config.get("normalizer")
    ):
        raise ValueError("only plain BPE models without a normalizer are supported")
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError(
            "only the byte-level pre-tokenizer without a prefix space is supported"
        )
    if not are_tokens_split_safe(config["added_tokens"]):
        raise ValueError(
            "only added tokens like <this>, without white space or sentence punctuation, are supported"
        )


class BytePairCodec:
    """BPE codec matching the ``tokenizers`` library's output, without truncation, padding or special token insertion."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        _check_supported(config)
        vocabulary = config["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._byte_ids = [vocabulary[character] for character in alphabet]
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Pre-tokenize with the library's regex engine, because character classes depend on the Unicode version.
        self._words = Split(Regex(_PRETOKENIZE_PATTERN), "isolated")

        char_to_byte = {character: byte for byte, character in enumerate(alphabet)}
        id_to_bytes = {
            token_id: (
                token.encode()
                if not char_to_byte.keys() >= set(token)
                else bytes(map(char_to_byte.get, token))
            )
            for token, token_id in (vocabulary | self._added).items()
        }
        # Unknown IDs map to an extra empty entry after the highest token ID.
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token IDs (empty for null or empty text). Added tokens map to their own IDs."""
        return map_text_column(
            text,
            PieceCache(self.encode_pieces).encode,
            "array<int>",
            TOKENIZER_SLICE_BYTES,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs. Null arrays, null IDs and unknown IDs decode as empty; invalid UTF-8 becomes U+FFFD."""

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for row_slice in split_by_size(
                    batch.value_lengths().fill_null(0).to_numpy(), 2**20
                ):
                    yield self.decode_lists(batch[row_slice])

        return arrow_udf(decode_batches, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode the text in a single Python UDF, returning a struct of ``ids`` and ``decoded``."""
        cache = PieceCache(self.encode_pieces)

        def encode_and_decode(strings: pa.Array) -> pa.Array:
            ids = cache.encode(strings)
            return pa.StructArray.from_arrays(
                [ids, self.decode_lists(ids)], ["ids", "decoded"]
            )

        return map_text_column(
            text,
            encode_and_decode,
            "struct<ids: array<int>, decoded: string>",
            TOKENIZER_SLICE_BYTES,
        )

    def encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        return pa.array(
            [self._encode_piece(piece) for piece in pieces], pa.list_(pa.int32())
        )

    def decode_lists(self, id_lists: pa.ListArray) -> pa.Array:
        unknown_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = TextBuffer.of(
            self._spellings.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        joined = TextBuffer(
            tokens.raw,
            tokens.offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        return pa.array(
            [raw.decode(errors="replace") for raw in joined.to_arrow().to_pylist()],
            pa.string(),
        )

    def _encode_piece(self, piece: str) -> list[int]:
        ids = []
        for part in self._added_pattern.split(piece):
            if part in self._added:
                ids.append(self._added[part])
            else:
                for word, _ in self._words.pre_tokenize_str(part):
                    ids += self._merge(word.encode())
        return ids

    def _merge(self, word: bytes) -> list[int]:
        """Apply merges in ascending rank order, breaking ties left to right, in O(n log n) for an n-byte word.

        Symbols are stored in a doubly linked list, and a heap holds the (rank, position) of every mergeable
        adjacent pair. A merge invalidates the neighbouring pairs, whose stale entries are skipped when popped.
        """
        get_rank = self._ranks.get
        merges = self._merges
        byte_ids = self._byte_ids
        # A single trailing sentinel covers both ends of the list, as index n and index -1.
        symbols = [byte_ids[byte] for byte in word] + [_NO_SYMBOL]
        next_links = list(range(1, len(word) + 2))
        prev_links = list(range(-1, len(word)))
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, zip(symbols, symbols[1:])))
            if rank is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            left, right, merged = merges[rank]
            right_pos = next_links[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            symbols[pos], symbols[right_pos] = merged, _NO_SYMBOL
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (rank := get_rank((symbols[prev_pos], merged))) is not None:
                heappush(heap, (rank, prev_pos))
            if (rank := get_rank((merged, symbols[next_pos]))) is not None:
                heappush(heap, (rank, pos))
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]
