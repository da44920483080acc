"""File-based tables with atomic appends and overwrites.

Plain ``mode("overwrite")`` empties the directory before writing, so it loses the table if the job
fails or reads from that same table. Plain ``mode("append")`` accepts conflicting types that break every
later read. Here each write goes to a new directory, ``<location>/generation=G/batch=B``, and is committed
by a ``_SUCCESS`` marker. The table consists of the committed batches of the latest generation.

Superseded batches are retained, so a DataFrame remains a snapshot of the table at the time it was read.
Readers that load the location directly also see them until they are expired. Concurrent writers are not supported.
"""

import logging
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lapledger import filesystem
from lapledger.operators.columns import (
    align_to_schema,
    create_empty_df,
    union_by_name,
    merge_schemas,
)
from lapledger.operators.joins import build_range_filter, find_existing_keys, unstored

logger = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"
BATCH_PATH_PATTERN = re.compile(r"/generation=(\d+)/batch=(\d+)$")

# Batch directories written by this process. No other directory is ever deleted.
_written_by_process: set[str] = set()


class _Batch(NamedTuple):
    generation: int
    number: int

    @classmethod
    def at(cls, path: str) -> "_Batch":
        return cls(*map(int, BATCH_PATH_PATTERN.search(path).groups()))


class Table:
    """A table backed by Parquet or ORC files at ``location``.

    ``schema`` is used for reads before the table exists. Plain data files already at the location are
    its initial rows. ``seed`` supplies the initial rows from another source instead, which creates a
    writable, zero-copy clone of a table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | None = None,
        seed: DataFrame | None = None,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self._declared = schema
        self._seed = seed
        self._format = file_format
        self._known_schema: tuple[_Batch, StructType] | None = None
        self._listed: list[_Batch] = []

    def exists(self) -> bool:
        """Return False only if the location is missing or empty. An unreadable location raises an error."""
        return self._stored() is not None

    def read(self) -> DataFrame:
        """Read all rows, merging batch schemas. A missing table reads as empty if it has a declared schema."""
        df = self._stored()
        if df is not None:
            return df
        if self._declared is None:
            raise FileNotFoundError(f"no table at {self.location}")
        return create_empty_df(self.spark, self._declared)

    def read_or_create(self, initial_df: DataFrame) -> DataFrame:
        """Read the table, first creating it from ``initial_df`` if it doesn't exist."""
        if not self.exists():
            self.append(initial_df)
        return self.read()

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows and return them as written.

        Columns are matched by name, and new ones are added to the schema. Type conflicts are rejected
        before anything is written.
        """
        return self._append(df, self._stored(), if_any=False)

    def append_if_any(self, df: DataFrame) -> DataFrame:
        """Like ``append``, but leave an existing table unchanged if ``df`` is empty."""
        return self._append(df, self._stored(), if_any=True)

    def append_missing(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Append rows whose key isn't in the table yet. ``df`` must be materialized and unique per key.

        The lookup is limited to the range of the last key column in ``df``, and each written partition is sorted by it.
        """
        existing_df = self._stored()
        if existing_df is not None:
            df = unstored(
                df,
                find_existing_keys(
                    df,
                    existing_df.where(build_range_filter(df, key_cols[-1])),
                    key_cols,
                ),
                key_cols,
            )
        return self._append(
            df.sortWithinPartitions(key_cols[-1]), existing_df, if_any=True
        )

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Replace the data and schema, and return the new table. ``df`` may be derived from this table."""
        return self._write(df, replace=True)

    def compact(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """If the table has multiple batches, apply ``transform`` to all rows and rewrite them as one batch."""
        if len(self._current_batches()) > 1:
            self.overwrite(transform(self.read()))

    def unused_folders(self) -> list[str]:
        """List the paths the table doesn't need: superseded or uncommitted batches, and superseded initial files."""
        current_batches = self._current_batches()
        all_batches = map(
            _Batch.at,
            filesystem.glob(self.spark, f"{self.location}/generation=*/batch=*"),
        )
        superseded_files = (
            self._plain_entries()
            if current_batches and current_batches[-1].generation > 0
            else []
        )
        return superseded_files + [
            self._folder(batch)
            for batch in sorted(set(all_batches) - set(current_batches))
        ]

    def expire(self) -> list[str]:
        """Delete the superseded batches written by this process, and return the remaining unused paths.

        Those are left for their owner to delete. DataFrames read before the overwrite become invalid.
        """
        remaining_paths = []
        for path in self.unused_folders():
            if path in _written_by_process:
                self._remove_own(path)
            else:
                remaining_paths.append(path)
        return remaining_paths

    def _remove_own(self, path: str) -> None:
        _written_by_process.remove(path)
        fs, hadoop_path = filesystem.resolve_hadoop_path(self.spark, path)
        fs.delete(hadoop_path, True)

    def _folder(self, batch: _Batch) -> str:
        return f"{self.location}/generation={batch.generation}/batch={batch.number}"

    def _current_batches(self) -> list[_Batch]:
        markers = filesystem.glob(
            self.spark, f"{self.location}/generation=*/batch=*/{SUCCESS_MARKER}"
        )
        committed_batches = sorted(
            _Batch.at(marker.removesuffix(f"/{SUCCESS_MARKER}")) for marker in markers
        )
        self._listed = [
            batch
            for batch in committed_batches
            if batch.generation == committed_batches[-1].generation
        ]
        return self._listed

    def _append(
        self, df: DataFrame, existing_df: DataFrame | None, if_any: bool
    ) -> DataFrame:
        if existing_df is None:
            return self._write(df, replace=False)
        return self._write(
            align_to_schema(df, merge_schemas(existing_df.schema, df.schema)),
            replace=False,
            if_any=if_any,
        )

    def _write(self, df: DataFrame, replace: bool, if_any: bool = False) -> DataFrame:
        # An append has just listed the batches to resolve their schema, so reuse that listing.
        current_batches = self._current_batches() if replace else self._listed
        generation = (current_batches[-1].generation if current_batches else 0) + int(
            replace
        )
        batch = _Batch(
            generation, current_batches[-1].number + 1 if current_batches else 1
        )
        while filesystem.exists(self.spark, batch_path := self._folder(batch)):
            batch = _Batch(generation, batch.number + 1)
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).save(batch_path, self._format)
        _written_by_process.add(batch_path)
        written_df = self.spark.read.load(batch_path, self._format, df.schema)
        if if_any and written_df.isEmpty():
            self._remove_own(batch_path)
            return create_empty_df(self.spark, written_df.schema)
        filesystem.create_file(self.spark, f"{batch_path}/{SUCCESS_MARKER}")
        logger.info("wrote %s", batch_path)
        self._known_schema = (batch, written_df.schema)
        return written_df

    def _stored(self) -> DataFrame | None:
        batches = self._current_batches()
        initial_df = (
            None if batches and batches[-1].generation > 0 else self._starting_rows()
        )
        if not batches:
            return initial_df
        cached_schema = (
            self._known_schema[1]
            if self._known_schema and self._known_schema[0] == batches[-1]
            else None
        )
        written_df = self.spark.read.load(
            [*map(self._folder, batches)], self._format, cached_schema, mergeSchema=True
        )
        self._known_schema = (batches[-1], written_df.schema)
        return (
            written_df
            if initial_df is None
            else union_by_name([initial_df, written_df])
        )

    def _starting_rows(self) -> DataFrame | None:
        if self._seed is not None:
            return self._seed
        paths = self._plain_entries()
        return (
            self.spark.read.load(
                paths, self._format, mergeSchema=True, basePath=self.location
            )
            if paths
            else None
        )

    def _plain_entries(self) -> list[str]:
        names = filesystem.list_directory(self.spark, self.location)
        if "_delta_log" in names:
            raise ValueError(
                f"{self.location} holds a Delta table; open it as a DeltaTable or import it"
            )
        return [
            f"{self.location}/{name}"
            for name in names
            if not name.startswith(("_", ".", "generation="))
        ]
