"""Start streaming queries and replay stored data through them in batches."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from policymill.session import sql_settings
from policymill.sources import files
from policymill.sources.scratch import Workspace

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_BYTES_PER_STATE_PARTITION = 128 * 1024 * 1024


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    Attributes:
        progress_folder: Checkpoint location. A job restarted with the same location resumes from its checkpoint.
        trigger: Arguments for `DataStreamWriter.trigger`. By default the job processes all available data and stops.
        partitions: Number of shuffle and state partitions, fixed on the first run. Defaults to the session setting.
    """

    progress_folder: str
    trigger: Mapping[str, Any] = field(default_factory=lambda: {"availableNow": True})
    partitions: int | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query with the RocksDB state store, so state size isn't limited by the executor heap."""
        settings = {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        }
        if self.partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        with sql_settings(spark, settings):
            return (
                writer.option("checkpointLocation", self.progress_folder)
                .trigger(**self.trigger)
                .start()
            )


def build_append_writer(stream_df: DataFrame, output_path: str) -> DataStreamWriter:
    """Build a writer for Spark's Parquet file sink, whose commit log guarantees exactly-once output."""
    return stream_df.writeStream.format("parquet").option("path", output_path)


class StreamReplay:
    """Replays stored data through a streaming job, for backfills or to test restart recovery.

    Write the data to `staging`, in directories `batch=0` to `batch=<batches - 1>`. `run` then moves them into `inbox`
    one at a time and runs the job to completion for each, so every later batch resumes from the checkpoint.
    """

    def __init__(self, workspace: Workspace, num_batches: int = 3):
        self._spark = workspace.spark
        self._progress = workspace.folder("progress")
        self.batches = num_batches
        self.staging = workspace.folder("staging")
        self.inbox = files.make_folder(workspace.spark, workspace.folder("inbox"))

    def stage_table(self, df: DataFrame, schema: StructType) -> DataFrame:
        """Randomly split the rows into staged batches, and return the streaming DataFrame that will read them."""
        typed_df = df.select(
            *[F.col(column.name).cast(column.dataType) for column in schema]
        )
        batched_df = typed_df.withColumn(
            "batch", F.floor(F.rand(seed=0) * self.batches)
        )
        batched_df.write.parquet(self.staging, partitionBy="batch")
        return self._spark.readStream.schema(schema).parquet(
            self.inbox, recursiveFileLookup=True
        )

    def run(self, start_job: Callable[[StreamOptions], StreamingQuery]) -> None:
        """Replay all staged batches through the job started by `start_job`."""
        staged_bytes = files.size_in_bytes(self._spark, self.staging)
        default_parallelism = self._spark.sparkContext.defaultParallelism
        num_partitions = max(
            math.ceil(staged_bytes / _BYTES_PER_STATE_PARTITION), default_parallelism
        )
        for batch_id in range(self.batches):
            batch_dir = files.make_folder(
                self._spark, f"{self.staging}/batch={batch_id}"
            )
            files.move(self._spark, batch_dir, f"{self.inbox}/batch-{batch_id}")
            start_job(
                StreamOptions(self._progress, partitions=num_partitions)
            ).awaitTermination()
