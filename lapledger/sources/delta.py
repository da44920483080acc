"""Delta Lake tables. Requires a session with the Delta package."""

from pyspark.sql import DataFrame

from lapledger.filesystem import list_directory
from lapledger.scratch import materialize
from lapledger.sources.tables import Table


class DeltaTable(Table):
    """A ``Table`` that commits through the Delta transaction log instead of batch directories.

    An overwrite only adds a version; the old files remain until the table's owner vacuums them.
    """

    def _stored(self) -> DataFrame | None:
        if not list_directory(self.spark, self.location):
            return None
        # Pin the version, or the DataFrame would reflect later writes and pre-write counts would be wrong.
        version = self.spark.sql(
            f"DESCRIBE HISTORY delta.`{self.location}` LIMIT 1"
        ).first()["version"]
        return self.spark.read.load(self.location, "delta", versionAsOf=version)

    def _write(self, df: DataFrame, replace: bool, if_any: bool = False) -> DataFrame:
        if replace:
            df.write.save(self.location, "delta", "overwrite", overwriteSchema=True)
            return self.read()
        df = materialize(df)
        if not (if_any and df.isEmpty()):
            df.write.save(self.location, "delta", "append", mergeSchema=True)
        return df
