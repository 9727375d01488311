"""Utilities for reading input tables as streams and running checkpointed streaming queries."""

from collections.abc import Callable
from math import ceil
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from matchlake.runtime import ScratchTable, output_folder, stored_meanwhile
from matchlake.schemas import INPUT_TABLES
from matchlake.session import settings
from matchlake.sources import storage
from matchlake.sources.inputs import Inputs
from matchlake.sources.lake import Lake

BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
BATCHES_PER_COMPACTION = 50
FILE_POLL_SECONDS = 10

# Without a watermark, state is never evicted, so it must be stored off-heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = Lock()


class StreamingContext:
    """Manages the inputs, lake and checkpoint of a streaming job.

    With ``interval``, such as ``"5 minutes"``, the job keeps running and polls for new files.
    Without it, the job stops after processing all available data.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        out_dir: str | None = None,
        interval: str | None = None,
    ):
        out_dir = output_folder(spark, out_dir)
        self.spark = spark
        self.inputs = Inputs(spark, data_dir)
        self.lake = Lake.within(spark, out_dir)
        self.folder = f"{out_dir}/streams/{name}"
        self.interval = interval
        self._single_files: list[str] = []

    def stream(self, table_name: str) -> DataFrame:
        """Read a table as a file stream, processing the existing backlog in a few micro-batches."""
        path = self.inputs.path(table_name)
        if storage.is_file(self.spark, path):
            self._single_files.append(table_name)
            path = self._land(table_name)
        schema = INPUT_TABLES[table_name]
        backlog_size = len(self.spark.read.schema(schema).parquet(path).inputFiles())
        files_per_batch = (
            min(ceil(backlog_size / BACKLOG_BATCHES), MAX_FILES_PER_BATCH)
            or MAX_FILES_PER_BATCH
        )
        return (
            self.spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(path)
        )

    def run(self, writer: DataStreamWriter) -> None:
        """Start or resume the query and block until it terminates."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        # A query copies the session's settings when it starts and persists them in its checkpoint.
        with _QUERY_START_LOCK, settings(self.spark, self._state_settings()):
            query = writer.start()
        try:
            while not query.awaitTermination(FILE_POLL_SECONDS):
                for table_name in self._single_files:
                    self._land(table_name)
        finally:
            query.stop()

    def for_each_batch(
        self,
        stream_df: DataFrame,
        batch_fn: Callable[[DataFrame], object],
        compact_fn: Callable[[], object] | None = None,
    ) -> None:
        """Run ``batch_fn``, which must be idempotent, on each micro-batch's new or updated rows."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with stored_meanwhile(batch_df, self.spark) as materialized_df:
                batch_fn(materialized_df)
            if compact_fn and (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
                compact_fn()

        self.run(stream_df.writeStream.outputMode("update").foreachBatch(process_batch))

    def _state_settings(self) -> dict[str, str]:
        conf = self.spark.conf
        sc = self.spark.sparkContext
        state_conf = {
            key: conf.get(key, default) for key, default in STATE_STORE_DEFAULTS.items()
        }
        if sc.master.startswith("local"):
            # Cap the count: state partitions are never coalesced, and each commits in every micro-batch.
            num_partitions = min(
                int(conf.get("spark.sql.shuffle.partitions")), sc.defaultParallelism
            )
            state_conf["spark.sql.shuffle.partitions"] = str(num_partitions)
        return state_conf

    def _land(self, table_name: str) -> str:
        """Copy a single-file table to a landing directory and return the glob pattern to stream from.

        A file stream cannot track changes to a single file, so each version of the file gets a
        subdirectory containing only the rows not already landed by earlier versions.
        """
        landing_dir = f"{self.folder}/landing/{table_name}"
        version_dir = f"{landing_dir}/version-{storage.get_file_version(self.spark, self.inputs.path(table_name))}"
        if not storage.exists(self.spark, version_dir):
            df = self.inputs[table_name]
            if storage.glob(self.spark, landing_dir, "version-*"):
                df = df.exceptAll(
                    self.spark.read.schema(df.schema).parquet(
                        f"{landing_dir}/version-*"
                    )
                )
            num_files = BACKLOG_BATCHES * self.spark.sparkContext.defaultParallelism
            staging = ScratchTable(
                df.repartition(num_files), beside=f"{landing_dir}/next"
            )
            storage.rename(self.spark, staging.path, version_dir)
        return f"{landing_dir}/version-*"
