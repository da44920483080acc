"""Append-based upsert tables for streaming micro-batches."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lapledger.operators.joins import build_range_filter, lookup_join
from lapledger.operators.ranking import last_per_key
from lapledger.sources.tables import Table


def compact_table(
    table: Table,
    sort_column: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Compact a table's batches into a single sorted batch in a new generation.

    Data replaced by this process's previous compaction is expired first. The delay gives readers time to finish.
    """
    table.expire()
    table.compact(lambda df: transform(df).orderBy(sort_column))


def get_affected_rows(
    stored_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return stored rows whose key is in the materialized batch, scanning only its range of the last key column."""
    in_range_df = stored_df.where(build_range_filter(batch_df, key[-1]))
    return lookup_join(
        in_range_df, batch_df.select(*key).distinct(), key, "left_semi"
    ).select(*stored_df.columns)


@dataclass(frozen=True)
class UpsertTable:
    """Merge-on-read table: each micro-batch appends its changed rows, and reads return the latest row per key.

    Replaying a batch is idempotent. Rows are versioned by batch ID, so the table is tied to a single
    checkpoint. Rows are sorted by the last key column, and lookups scan only the batch's range of that
    column, so it should be the column in which a batch's values are most tightly clustered.
    """

    log: Table
    key: Sequence[str]

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append the rows under ``batch_id`` and return them as written."""
        versioned_df = df.withColumn("batch_id", lit(batch_id).cast("long"))
        return self.log.append(versioned_df.sortWithinPartitions(self.key[-1])).drop(
            "batch_id"
        )

    def read(self) -> DataFrame:
        return last_per_key(self.log.read(), self.key, ["batch_id"]).drop("batch_id")

    def before_batch(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Return the latest rows written before ``batch_id``, ignoring any previous attempt at this batch.

        Only keys in ``batch_df`` are looked up. It must be materialized and have the table's columns.
        """
        if not self.log.exists():
            return batch_df.limit(0)
        previous_df = get_affected_rows(
            self.log.read().where(col("batch_id") < batch_id), batch_df, self.key
        )
        return last_per_key(previous_df, self.key, ["batch_id"]).drop("batch_id")

    def compact(self) -> None:
        """Remove superseded rows from the log, except those needed to replay the last batch."""

        def drop_superseded(log_df: DataFrame) -> DataFrame:
            in_last_batch = col("batch_id") == log_df.agg(F.max("batch_id")).first()[0]
            flagged_df = log_df.withColumn("_last", in_last_batch)
            return last_per_key(flagged_df, [*self.key, "_last"], ["batch_id"]).drop(
                "_last"
            )

        compact_table(self.log, self.key[-1], drop_superseded)
