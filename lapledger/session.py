"""A Spark session configured for these jobs.

Any other session works too. Unless it allows duplicate keys in variants, though, a job that reads an optional
field such as ``commute`` rejects a response in which that field is an object with a duplicate key.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A response body can be 60 kB, so the default of 4,096 rows could take 250 MB per task.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Duplicate keys are valid JSON, including inside an optional field that is parsed as a variant.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # A single run or micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # All sessions in the application run the same code, so per-session class loaders only slow down compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Plan descriptions are regenerated after every stage for the Spark UI, which is disabled.
    "spark.sql.ui.explainMode": "simple",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("lapledger").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
