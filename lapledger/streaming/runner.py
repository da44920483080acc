"""Run streaming jobs that process responses as they land."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from lapledger import filesystem
from lapledger.operators.columns import create_empty_df, union_by_name
from lapledger.schemas import Endpoint
from lapledger.scratch import scratch_scope
from lapledger.sources.responses import ResponseReader
from lapledger.sources.tables import BATCH_PATH_PATTERN, SUCCESS_MARKER

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_ARRIVAL_SCHEMA = "endpoint string, path string"


@dataclass(frozen=True)
class Inbox:
    """A streaming source for Parquet files that land anywhere under ``<root>/<endpoint's table>``.

    Spark's file source would read a table's batch before it is fully committed. The stream therefore carries
    only the paths of new files, and each micro-batch reads the committed ones. Uncommitted files are listed in
    a manifest in a directory that the stream also watches, which requeues them for a later micro-batch.

    If ``max_files`` is None, each micro-batch takes all new files, which keeps the batches in arrival order.
    """

    spark: SparkSession
    root: str
    max_files: int | None = None

    def arrivals(self, endpoints: Sequence[Endpoint], deferred_dir: str) -> DataFrame:
        """Stream the ``endpoint`` and ``path`` of new files and of files requeued in ``deferred_dir``."""

        def watch_directory(path: str, file_format: str, schema: str) -> DataFrame:
            fs, hadoop_path = filesystem.resolve_hadoop_path(self.spark, path)
            fs.mkdirs(hadoop_path)
            options = (
                {} if self.max_files is None else {"maxFilesPerTrigger": self.max_files}
            )
            return self.spark.readStream.load(
                path, file_format, schema, recursiveFileLookup=True, **options
            )

        def watch_endpoint(endpoint: Endpoint) -> DataFrame:
            files = watch_directory(
                f"{self.root}/{endpoint.table}", "binaryFile", _FILE_SCHEMA
            )
            return files.select(lit(endpoint.name).alias("endpoint"), "path")

        return union_by_name(
            [
                *map(watch_endpoint, endpoints),
                watch_directory(deferred_dir, "json", _ARRIVAL_SCHEMA),
            ]
        )

    def open(self, arrivals: DataFrame, manifest_path: str) -> ResponseReader | None:
        """Return a reader for a micro-batch's committed files, if any, and record the rest at ``manifest_path``.

        Only file paths are collected to the driver, where the stream already tracks them. A retried
        micro-batch defers the same files.
        """

        @cache
        def is_uncommitted(path: str) -> bool:
            return bool(BATCH_PATH_PATTERN.search(path)) and not filesystem.exists(
                self.spark, f"{path}/{SUCCESS_MARKER}"
            )

        files = set(arrivals.collect())
        uncommitted_files = {
            file for file in files if is_uncommitted(file.path.rsplit("/", 1)[0])
        }
        if filesystem.exists(self.spark, f"{manifest_path}/{SUCCESS_MARKER}"):
            uncommitted_files |= set(
                self.spark.read.json(manifest_path, _ARRIVAL_SCHEMA).collect()
            )
        elif deferred_paths := [
            file.path
            for file in uncommitted_files
            if filesystem.exists(self.spark, file.path)
        ]:
            arrivals.where(col("path").isin(deferred_paths)).coalesce(1).write.json(
                manifest_path, "append"
            )
        committed_files = sorted(files - uncommitted_files)

        def read_responses(endpoint: Endpoint) -> DataFrame:
            paths = [
                file.path for file in committed_files if file.endpoint == endpoint.name
            ]
            schema = endpoint.response_schema
            return (
                self.spark.read.schema(schema).parquet(*paths)
                if paths
                else create_empty_df(self.spark, schema)
            )

        return read_responses if committed_files else None


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that watches endpoints in an inbox and passes each micro-batch of responses to a handler."""

    inbox: Inbox
    endpoints: Sequence[Endpoint]
    handle_batch: Callable[[ResponseReader, int], None]
    compact: Callable[[], None]
    """Compacts the job's small files. Runs every ``compact_every`` batches so that later batches don't slow down."""
    compact_every: int = 50

    def start(
        self, checkpoint_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint. Runs every ``trigger_interval`` if given, otherwise until caught up."""
        deferred_dir = f"{checkpoint_dir}/waiting"

        def process_batch(arrivals: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                if read_responses := self.inbox.open(
                    arrivals, f"{deferred_dir}/{batch_id}"
                ):
                    self.handle_batch(read_responses, batch_id)
                    if (batch_id + 1) % self.compact_every == 0:
                        self.compact()

        writer = self.inbox.arrivals(
            self.endpoints, deferred_dir
        ).writeStream.foreachBatch(process_batch)
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.start(checkpointLocation=checkpoint_dir)

    def catch_up(self, checkpoint_dir: str) -> None:
        """Process all data that has landed since the checkpoint, then stop."""
        self.start(checkpoint_dir).awaitTermination()


def land_in_waves(
    read_responses: ResponseReader,
    endpoints: Sequence[Endpoint],
    root: str,
    waves: int = 3,
) -> Iterator[int]:
    """Replay stored responses into an ``Inbox`` in ``waves`` chunks, unchanged and in ``response_id`` order.

    This backfills a new stream from the existing history. Yields after each chunk is written.
    """
    response_ids = union_by_name(
        read_responses(endpoint).select("response_id") for endpoint in endpoints
    )
    quantiles = [(chunk_index + 1) / waves for chunk_index in range(waves)]
    bounds = (
        response_ids.agg(percentile_approx("response_id", quantiles, 100)).first()[0]
        or [0] * waves
    )[:-1]
    for chunk_index, (lower_bound, upper_bound) in enumerate(
        zip([None, *bounds], [*bounds, None])
    ):
        for endpoint in endpoints:
            df = read_responses(endpoint)
            df = (
                df
                if lower_bound is None
                else df.where(col("response_id") > lower_bound)
            )
            df = (
                df
                if upper_bound is None
                else df.where(col("response_id") <= upper_bound)
            )
            df.write.parquet(f"{root}/{endpoint.table}/wave-{chunk_index}")
        yield chunk_index
