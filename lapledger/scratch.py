"""Intermediate results, written to the cluster's shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lapledger.filesystem import resolve_hadoop_path

_scope: ContextVar[list | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lapledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/lapledger/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, using ``spark`` if given and its own session otherwise.

    This truncates the lineage like a checkpoint, but later steps benefit from column pruning and
    Spark knows the actual size when it picks a join strategy. The files are deleted when the enclosing
    ``scratch_scope`` exits, or on application exit if there is none.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    cleanup_paths = _scope.get()
    if cleanup_paths is None:
        fs.deleteOnExit(hadoop_path)
    else:
        cleanup_paths.append((fs, hadoop_path))
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's ``materialize`` files on exit, so that they don't accumulate in long-running jobs."""
    cleanup_paths: list = []
    token = _scope.set(cleanup_paths)
    try:
        yield
    finally:
        _scope.reset(token)
        for fs, hadoop_path in cleanup_paths:
            fs.delete(hadoop_path, True)


@contextmanager
def shuffle_files_released(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up shuffle files as soon as each job ends, instead of waiting for garbage collection.

    This suits a chain of ``materialize`` steps, which never reuse an earlier shuffle.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)
