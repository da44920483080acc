"""Token storage using directly addressable codes (DACs), giving trainers random access without block decoding.

A store is a directory with binary files under ``shards`` and a Parquet table ``index``. The index has one row
per shard: its ``file``, its ``documents`` and ``tokens`` counts, and its ``start`` token offset in the corpus.
Each task attempt writes uniquely named files, and only the attempts that Spark accepts are indexed,
so a lost executor at worst leaves orphaned files.

A shard file contains ``MAGIC``, the section count, the section sizes in bytes, and the sections, each padded to
a multiple of eight bytes; all integers are little-endian. The sections are the document ids (int64), their null
mask (uint8), their token offsets (int64), the token ids by descending frequency (uint32) and the chunk
widths (uint8), followed by each level's chunks, continuation bitmap and rank directory. The levels encode
each token's frequency rank, so frequent tokens get short codes.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, ceil, col, explode, lit, sequence, xxhash64
from tokenizers import Tokenizer

from lapledger.filesystem import resolve_hadoop_path
from lapledger.functions.arithmetic import floor_div
from lapledger.llm.dac import DirectlyAddressableCodes, Level, choose_chunk_widths
from lapledger.llm.pieces import (
    TOKENIZER_SLICE_BYTES,
    PieceCache,
    are_tokens_split_safe,
)
from lapledger.llm.ragged import split_by_size, from_lists, lengths_to_offsets, to_lists
from lapledger.llm.texts import sanitize_text, iter_text_slices
from lapledger.operators.ordered import partition_ordered_groups, total
from lapledger.scratch import materialize

MAGIC = b"TOKDAC01"

_SECTION_TYPES = ("<i8", "?", "<i8", "<u4", "u1")
_LEVEL_TYPES = ("u1", "<u8", "<u4")

# The pre-tokenizer step that keeps only contractions, runs of letters, single digits and runs of other symbols.
_SPLIT_BY_CLASS = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# A rare single-token word, inserted between pieces to mark their boundaries in the encoded output.
_SEPARATOR = " ^ "

# Normalizer steps that process each word independently of its context.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def build_library_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build an encoder backed by the ``tokenizers`` library, with no truncation, padding or added special tokens.

    If the tokenizer is known to process words independently, results are cached so each distinct word is encoded once.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_each(texts: list[str]) -> pa.ListArray:
        return pa.array(
            [tokenizer.encode(text, add_special_tokens=False).ids for text in texts],
            pa.list_(pa.int32()),
        )

    def encode_batched(pieces: list[str]) -> pa.ListArray:
        """Batch pieces to amortize call overhead, or encode them individually if any yields the separator id."""
        joined = [
            _SEPARATOR.join(pieces[i : i + 128]) + _SEPARATOR
            for i in range(0, len(pieces), 128)
        ]
        ids, _ = from_lists(encode_each(joined))
        ends = np.flatnonzero(ids == separator_ids[0])
        if len(ends) != len(pieces):
            return encode_each(pieces)
        return to_lists(np.delete(ids, ends), np.append(0, ends - np.arange(len(ends))))

    separator_ids = tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
    if len(separator_ids) == 1 and _is_wordwise(json.loads(tokenizer_json)):
        return PieceCache(encode_batched).encode
    return lambda strings: encode_each(strings.to_pylist())


def _is_wordwise(spec: dict) -> bool:
    def get_steps(stage: dict | None, key: str) -> list[dict]:
        return stage.get(key, [stage]) if stage else []

    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps(spec["normalizer"], "normalizers")
        )
        and get_steps(spec["pre_tokenizer"], "pretokenizers")[:1] == [_SPLIT_BY_CLASS]
        and are_tokens_split_safe(spec["added_tokens"])
    )


@dataclass(frozen=True)
class Shard:
    """A contiguous range of documents. Document ``i`` spans tokens ``offsets[i]`` to ``offsets[i + 1] - 1``."""

    doc_ids: pa.Array
    offsets: np.ndarray
    by_frequency: np.ndarray
    codes: DirectlyAddressableCodes

    @classmethod
    def of(cls, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> Shard:
        counts = np.bincount(ids)
        by_frequency = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        frequency_ranks = np.zeros(len(counts), np.min_scalar_type(len(by_frequency)))
        frequency_ranks[by_frequency] = np.arange(len(by_frequency))
        codes = DirectlyAddressableCodes.encode(
            frequency_ranks[ids], choose_chunk_widths(counts[by_frequency])
        )
        return cls(doc_ids, offsets, by_frequency.astype("<u4"), codes)

    @classmethod
    def open(cls, location: str) -> Shard:
        """Open a shard. Local files are memory-mapped and paged in on demand; remote files are read in full."""
        filesystem, path = fs.FileSystem.from_uri(location)
        with (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        ) as file:
            content = np.frombuffer(file.read_buffer(), np.uint8)
        if content[:8].tobytes() != MAGIC:
            raise ValueError(f"{location} is not a token shard")
        header_size = 16 + 8 * int(content[8:16].view("<i8")[0])
        sizes = content[16:header_size].view("<i8")
        starts = header_size + lengths_to_offsets(sizes + -sizes % 8)
        if starts[-1] != len(content):
            raise ValueError(f"{location} is incomplete")
        dtypes = _SECTION_TYPES + _LEVEL_TYPES * len(sizes)
        sections = [
            content[start : start + size].view(dtype)
            for start, size, dtype in zip(starts, sizes, dtypes)
        ]
        doc_ids, nulls, offsets, by_frequency, widths, *rest = sections
        levels = tuple(
            Level(int(width), *rest[3 * depth : 3 * depth + 3])
            for depth, width in enumerate(widths)
        )
        return cls(
            pa.array(doc_ids, mask=nulls),
            offsets,
            by_frequency,
            DirectlyAddressableCodes(levels),
        )

    def save(self, location: str) -> None:
        nulls = self.doc_ids.is_null().to_numpy(zero_copy_only=False)
        widths = [level.width for level in self.codes.levels]
        arrays = [
            self.doc_ids.fill_null(0).to_numpy(),
            nulls,
            self.offsets,
            self.by_frequency,
            widths,
        ]
        arrays += [
            array
            for level in self.codes.levels
            for array in (level.chunks, level.continues, level.ranks)
        ]
        dtypes = _SECTION_TYPES + _LEVEL_TYPES * len(widths)
        sections = [
            np.asarray(array, dtype).tobytes() for array, dtype in zip(arrays, dtypes)
        ]
        filesystem, path = fs.FileSystem.from_uri(location)
        with filesystem.open_output_stream(path) as file:
            file.write(
                MAGIC + np.array([len(sections), *map(len, sections)], "<i8").tobytes()
            )
            for section in sections:
                file.write(section + bytes(-len(section) % 8))

    def tokens_at(self, positions: np.ndarray | list[int]) -> np.ndarray:
        """Return the token ids at the given shard positions, in constant time per lookup."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= self.offsets[-1])).any():
            raise IndexError(f"the shard has {self.offsets[-1]} tokens")
        return self.by_frequency[self.codes.at(positions)]

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at shard positions ``start`` to ``stop - 1``."""
        if not 0 <= start <= stop <= self.offsets[-1]:
            raise IndexError(f"the shard has {self.offsets[-1]} tokens")
        return self.by_frequency[self.codes.between(start, stop)]


def _pack_shards(
    encoded: Iterator[tuple[pa.Array, pa.ListArray]], end_id: int, shard_tokens: int
) -> Iterator[Shard]:
    """Pack (doc ids, token ids) batches into shards of up to ``shard_tokens``; a longer document gets its own shard."""

    def build_shard(doc_slice: slice) -> Shard:
        ids, offsets = from_lists(tokens[doc_slice])
        return Shard.of(
            doc_ids[doc_slice],
            np.insert(ids, offsets[1:], end_id),
            offsets + np.arange(len(offsets)),
        )

    doc_ids, tokens = pa.array([], pa.int64()), pa.array([], pa.list_(pa.int32()))
    for batch_doc_ids, batch_tokens in encoded:
        doc_ids, tokens = pa.concat_arrays([doc_ids, batch_doc_ids]), pa.concat_arrays(
            [tokens, batch_tokens]
        )
        *full_slices, remainder = split_by_size(
            tokens.value_lengths().to_numpy() + 1, shard_tokens
        )
        yield from map(build_shard, full_slices)
        doc_ids, tokens = doc_ids[remainder], tokens[remainder]
    if len(doc_ids):
        yield build_shard(slice(None))


def _write_shards(
    folder: str,
    tokenizer: Broadcast,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Workers keep broadcast values across tasks, so storing the encoder there reuses it and its word cache.
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = build_library_encoder(tokenizer.value["json"])
    encode = tokenizer.value["encoder"]
    encoded = (
        (batch["doc_id"][doc_slice], encode(batch["text"][doc_slice]))
        for batch in batches
        for doc_slice in iter_text_slices(batch["text"], TOKENIZER_SLICE_BYTES)
    )
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    for shard_index, shard in enumerate(_pack_shards(encoded, end_id, shard_tokens)):
        name = f"{partition_id:08d}-{shard_index:08d}-{attempt_id}.dac"
        shard.save(f"{folder}/{name}")
        yield pa.record_batch(
            {
                "file": [name],
                "documents": [len(shard.doc_ids)],
                "tokens": [int(shard.offsets[-1])],
            }
        )


def _read_shards(
    folder: str, columns: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        shard = Shard.open(f"{folder}/{entry['file']}")
        for doc_slice in split_by_size(np.diff(shard.offsets), 2**20):
            bounds = shard.offsets[doc_slice.start : doc_slice.stop + 1]
            ids, offsets = shard.tokens(bounds[0], bounds[-1]), bounds - bounds[0]
            decoded = {
                "doc_id": shard.doc_ids[doc_slice],
                "start": entry["start"] + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids_crc32": [
                    zlib.crc32(doc_tokens)
                    for doc_tokens in np.split(ids, offsets[1:-1])
                ],
                "ids": to_lists(ids.view(np.int32), offsets),
            }
            yield pa.record_batch(decoded).select(columns)


def _lookup_tokens(folder: str, wanted: pa.Table) -> pa.Table:
    shard = Shard.open(f"{folder}/{wanted['file'][0]}")
    indices = wanted["within"].to_numpy()
    doc_ids = shard.doc_ids.take(np.searchsorted(shard.offsets, indices, "right") - 1)
    return pa.table(
        {
            "position": wanted["position"],
            "doc_id": doc_ids,
            "id": shard.tokens_at(indices).view(np.int32),
        }
    )


class TokenStore:
    """A token store. Its directory must be accessible to all executors, on a filesystem Spark and Arrow support."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        filesystem, shards_path = resolve_hadoop_path(spark, f"{self.folder}/shards")
        self._shards = (
            filesystem.makeQualified(shards_path)
            .toUri()
            .toASCIIString()
            .replace("s3a://", "s3://", 1)
        )

    def write(
        self,
        documents: DataFrame,
        tokenizer_json: str,
        end_id: int,
        shard_tokens: int = 2**22,
    ) -> None:
        """Tokenize each ``text`` in full, append ``end_id``, and store the token ids in ascending ``doc_id`` order.

        A null or empty text yields only the end id. Every row is stored: null ids sort first, and duplicate ids
        are ordered by text hash. Empty input gives an empty store. Raises ``FileExistsError`` if the store exists.
        """
        filesystem, index_path = resolve_hadoop_path(self.spark, f"{self.folder}/index")
        if filesystem.exists(index_path):
            raise FileExistsError(f"{self.folder} already holds a token store")
        filesystem.mkdirs(resolve_hadoop_path(self.spark, f"{self.folder}/shards")[1])

        # Sort before tokenizing: the sort samples its input and would otherwise run the tokenizer twice.
        texts = documents.select(
            col("doc_id").cast("long"), sanitize_text("text").alias("text")
        )
        ordered = texts.orderBy("doc_id", xxhash64("text"))
        tokenizer = self.spark.sparkContext.broadcast({"json": tokenizer_json})
        write_partition = partial(
            _write_shards, self._shards, tokenizer, end_id, shard_tokens
        )
        shards = materialize(
            ordered.mapInArrow(
                write_partition, "file string, documents long, tokens long"
            )
        )
        ordered_shards = partition_ordered_groups(
            shards.withColumn("store", lit(0)), ["store"], ["file"]
        )
        ordered_shards.with_earlier(start=total("tokens")).rows.drop(
            "store"
        ).write.parquet(f"{self.folder}/index")

    def index(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/index")

    def read(self, with_ids: bool = True) -> DataFrame:
        """Decode each document to a row of ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and optionally ``ids``.

        ``start`` is the document's token offset in the corpus, and the CRC covers the ids as 32-bit integers.
        """
        dtypes = {
            "doc_id": "long",
            "start": "long",
            "n_tokens": "long",
            "ids_crc32": "long",
        }
        dtypes |= {"ids": "array<int>"} if with_ids else {}
        # Index rows are tiny but refer to large shards, so Spark must not coalesce these partitions by size.
        repartitioned = self.index().repartition(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")), "file"
        )
        schema = ", ".join(f"{name} {dtype}" for name, dtype in dtypes.items())
        return repartitioned.mapInArrow(
            partial(_read_shards, self._shards, list(dtypes)), schema
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``doc_id`` and token ``id`` at each distinct corpus ``position``.

        Only the required shards are opened, and only the requested tokens are decoded. Null and
        out-of-range positions are dropped.
        """
        folder = self._shards
        index = self.index()
        start = col("start")
        # Bucket positions and shards by the average shard length to give the range join an equi-join key.
        bucket_size = index.agg(ceil(avg("tokens"))).first()[0] or 1
        shard_buckets = sequence(
            floor_div(start, bucket_size),
            floor_div(start + col("tokens") - 1, bucket_size),
        )
        requested = (
            positions.select(col("position").cast("long"))
            .where(col("position") >= 0)
            .distinct()
        )
        return (
            requested.withColumn("stretch", floor_div(col("position"), bucket_size))
            .join(index.withColumn("stretch", explode(shard_buckets)), "stretch")
            .withColumn("within", col("position") - start)
            .where(col("within").between(0, col("tokens") - 1))
            .select("file", "position", "within")
            .groupBy("file")
            .applyInArrow(
                lambda group: _lookup_tokens(folder, group),
                "position long, doc_id long, id int",
            )
        )

    def shard_at(self, position: int) -> tuple[Shard, int]:
        """Return the shard containing a corpus position, and the position's offset within that shard."""
        entry = (
            self.index()
            .where((position - col("start")).between(0, col("tokens") - 1))
            .first()
        )
        if entry is None:
            raise IndexError(f"the store has no token at {position}")
        return Shard.open(f"{self._shards}/{entry['file']}"), position - entry["start"]
