"""The four stored tables that a sync maintains."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapledger.operators.columns import union_with_label
from lapledger.schemas import STORED_TABLES, TableSpec
from lapledger.sources.delta import DeltaTable
from lapledger.sources.tables import Table

TABLE_FORMATS = {"parquet": Table, "orc": Table, "delta": DeltaTable}

# Generic aliases for any table's key columns. Only the effort table uses the second one.
ROW_KEY = ("first_id", "second_id")


class Snapshot(NamedTuple):
    """A point-in-time view of the four tables, unaffected by later writes."""

    ledger: DataFrame
    history: DataFrame
    efforts: DataFrame
    details: DataFrame

    def items(self) -> list[tuple[TableSpec, DataFrame]]:
        return list(zip(STORED_TABLES, self))

    def stacked_keys(self) -> DataFrame:
        """Union all tables into one DataFrame of ``table_name``, ``account_id``, ``ingested_at`` and ``ROW_KEY``."""

        def select_keys(spec: TableSpec, df: DataFrame) -> DataFrame:
            key_columns = [
                col(column).alias(alias) for column, alias in zip(spec.key, ROW_KEY)
            ]
            return df.select("account_id", "ingested_at", *key_columns)

        return union_with_label(
            "table_name",
            {spec.name: select_keys(spec, df) for spec, df in self.items()},
        )


class Lake(NamedTuple):
    """The tables of known activity ids, activity history, efforts and effort details."""

    ledger: Table
    history: Table
    efforts: Table
    details: Table

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        locations: Mapping[str, str],
        table_format: str = "parquet",
    ) -> Lake:
        """Build a lake in one of the ``TABLE_FORMATS`` from a mapping of table name to location."""
        open_table = partial(
            TABLE_FORMATS[table_format], spark, file_format=table_format
        )
        return cls(
            *[open_table(locations[spec.name], spec.schema) for spec in STORED_TABLES]
        )

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, table_format: str = "parquet"
    ) -> Lake:
        """Build a lake with each table located at ``<root>/<table name>``."""
        return cls.at(
            spark,
            {spec.name: f"{root}/{spec.name}" for spec in STORED_TABLES},
            table_format,
        )

    def items(self) -> list[tuple[TableSpec, Table]]:
        return list(zip(STORED_TABLES, self))

    def snapshot(self) -> Snapshot:
        """Open all four tables. Raises if any of them exists but can't be read."""
        return Snapshot(*[table.read() for table in self])
