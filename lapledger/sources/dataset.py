"""A read-only directory of landed responses and stored tables, for reports and dry runs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lapledger.filesystem import list_directory
from lapledger.schemas import LISTING, STORED_TABLES, Endpoint, TableSpec
from lapledger.scratch import new_scratch_path
from lapledger.sources.api import LandedApi
from lapledger.sources.lake import Lake, Snapshot
from lapledger.sources.responses import usable
from lapledger.sources.tables import Table


class Dataset:
    """A directory of tables: either a sync's output root or an export with ``<table name>.parquet`` entries.

    It is never written to. Jobs that modify tables get a working copy in a new workspace under the
    checkpoint directory; the copy references the original files and stores only what the job writes.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = str(path).rstrip("/")
        self._entries = list_directory(spark, self.folder)
        if not self._entries:
            raise FileNotFoundError(f"no tables in {self.folder}")

    def responses(self, endpoint: Endpoint) -> DataFrame:
        return self._read(endpoint.table, endpoint.response_schema)

    def stored(self, spec: TableSpec) -> DataFrame:
        return self._read(spec.name, spec.schema)

    def snapshot(self) -> Snapshot:
        return Snapshot(*map(self.stored, STORED_TABLES))

    def listings(self) -> DataFrame:
        """Return the valid listing responses with parsed payloads."""
        return usable(self.responses(LISTING), LISTING)

    @property
    def api(self) -> LandedApi:
        return LandedApi(self.responses)

    @cached_property
    def workspace(self) -> str:
        return new_scratch_path(self.spark, "workspace")

    def working_table(self, spec: TableSpec) -> Table:
        """Return a writable copy of one stored table."""
        return Table(
            self.spark, f"{self.workspace}/{spec.name}", spec.schema, self.stored(spec)
        )

    def working_lake(self) -> Lake:
        """Return writable copies of all four stored tables."""
        return Lake(*map(self.working_table, STORED_TABLES))

    def output(self, name: str) -> Table:
        """Return an output table in the workspace, which doesn't exist until the first write."""
        return Table(self.spark, f"{self.workspace}/{name}")

    def _export(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        if f"{table_name}.parquet" in self._entries:
            return self.spark.read.schema(schema).parquet(self._export(table_name))
        return Table(self.spark, f"{self.folder}/{table_name}", schema).read()
